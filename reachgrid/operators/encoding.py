"""One-hot vocabulary and feature vectors of the feature rows.

Blocks come in a fixed order (rep, specialty, product, week_day).  Each block's
categories are its distinct values in code-point order, none dropped; weekdays
(and months, where used) are always listed in full so any slot can be encoded.
Reps grow with the log, so the vocabulary is a table that rows are joined with.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoderModel, OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachgrid.functions.calendar import WEEK_DAYS
from reachgrid.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from reachgrid.sources.tables import stored

# Blocks whose categories are known beforehand and always listed in full.
FULL_BLOCKS = {"week_day": list(WEEK_DAYS), "month": [str(m) for m in range(1, 13)]}
# Blocks of up to so many categories are broadcast; larger ones are left to Spark's own size check.
SMALL_BLOCK = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """Fitted one-hot vocabulary: (feature, category, index, position) rows, and the size of each block in order."""

    table: DataFrame
    sizes: dict[str, int]

    @property
    def width(self) -> int:
        """Number of indicator positions (W)."""
        return sum(self.sizes.values())


def _categories(blocks: Sequence[str]) -> Column:
    """Array of a row's (feature, category) pairs."""
    return F.array(*[F.struct(F.lit(b).alias("feature"), F.col(b).cast("string").alias("category")) for b in blocks])


def fit_vocabulary(rows: DataFrame, blocks: Sequence[str] = CATEGORICAL_FEATURES) -> Vocabulary:
    """Number the distinct categories of each block over the feature rows.

    Categories are sorted over many tasks. Each task's first number comes from
    the counts of the tasks before it, a table with a row per task and block.
    """
    full = rows.sparkSession.createDataFrame([(b, c) for b in blocks for c in FULL_BLOCKS.get(b, [])], "feature string, category string")
    distinct = rows.select(F.inline(_categories(blocks))).unionByName(full).where(F.col("category").isNotNull()).distinct()
    ordered = stored(distinct.repartitionByRange("feature", "category").withColumn("part", F.spark_partition_id()), "categories")
    place = F.array_position(F.array(*[F.lit(b) for b in blocks]), F.col("feature"))
    earlier = Window.orderBy("place", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ordered.groupBy("feature", "part").agg(F.count("*").alias("n")).withColumn("place", place)
    firsts = counts.select("feature", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")).withColumn(
        "block_first", F.min("first").over(Window.partitionBy("feature")))
    own = F.row_number().over(Window.partitionBy("feature", "part").orderBy("category")) - 1
    table = stored(ordered.join(F.broadcast(firsts), ["feature", "part"]).withColumn("own", own).select(
        "feature", "category", (F.col("first") - F.col("block_first") + F.col("own")).cast("int").alias("index"),
        (F.col("first") + F.col("own")).cast("int").alias("position")), "vocabulary")
    sizes = {r["feature"]: r["count"] for r in table.groupBy("feature").count().collect()}
    return Vocabulary(table, {b: sizes.get(b, 0) for b in blocks})


def look_up(rows: DataFrame, table: DataFrame, sizes: dict[str, int], feature: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row's category of ``feature`` in ``table``; null where it isn't listed."""
    key = f"_{feature}_category"
    part = table.where(F.col("feature") == feature).select(F.col("category").alias(key), F.col(value).alias(name))
    if sizes[feature] <= SMALL_BLOCK:
        part = F.broadcast(part)
    return rows.join(part, F.col(feature).cast("string") == F.col(key), "left").drop(key)


def one_hot_encode(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(visit_id, feature, category, index, position): four rows per feature row."""
    long = rows.select("visit_id", F.inline(_categories(list(vocab.sizes))))
    return long.join(vocab.table, ["feature", "category"]).select("visit_id", "feature", "category", "index", "position")


def assemble_entries(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Non-zero layout of each unscaled model vector as (visit_id, position, value) rows."""
    indicators = one_hot_encode(rows, vocab).select("visit_id", "position", F.lit(1.0).alias("value"))
    numeric = F.array(*[F.struct(F.lit(vocab.width + i).alias("position"), F.col(c).cast("double").alias("value"))
                        for i, c in enumerate(NUMERIC_FEATURES)])
    return indicators.unionByName(rows.select("visit_id", F.inline(numeric)))


def encoder_model(rows: DataFrame, vocab: Vocabulary) -> OneHotEncoderModel:
    """OneHotEncoder fitted on the vocabulary sizes (no category dropped)."""
    sizes = rows.sparkSession.createDataFrame([tuple(float(n - 1) for n in vocab.sizes.values())],
                                              ", ".join(f"{b}_idx double" for b in vocab.sizes))
    encoder = OneHotEncoder(inputCols=[f"{b}_idx" for b in vocab.sizes], outputCols=[f"{b}_vec" for b in vocab.sizes],
                            dropLast=False, handleInvalid="error")
    return encoder.fit(sizes)


def feature_vectors(rows: DataFrame, vocab: Vocabulary, numeric_cols: list[str]) -> DataFrame:
    """Add ``features``: the one-hot blocks, then ``numeric_cols``, as one sparse vector."""
    encoder = encoder_model(rows, vocab)
    for block in vocab.sizes:
        rows = look_up(rows, vocab.table, vocab.sizes, block, "index", f"{block}_idx").withColumn(
            f"{block}_idx", F.col(f"{block}_idx").cast("double"))
    assembler = VectorAssembler(inputCols=[f"{b}_vec" for b in vocab.sizes] + numeric_cols, outputCol="features")
    return assembler.transform(encoder.transform(rows))


# DuckDB statements of the vocabulary and encodings over a relation ``feat``
# of feature rows.
_VOCABULARY_CTE = """vals AS (
  SELECT 'rep' AS feature, rep AS category FROM feat
  UNION SELECT 'specialty', specialty FROM feat
  UNION SELECT 'product', product FROM feat
  UNION SELECT 'week_day', week_day FROM feat
  UNION SELECT 'week_day', d FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'),
                                          ('Friday'), ('Saturday'), ('Sunday')) t(d)),
ranked AS (SELECT feature, category,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INT) AS index
  FROM vals WHERE category IS NOT NULL),
sizes AS (SELECT feature, count(*) AS n,
  CASE feature WHEN 'rep' THEN 0 WHEN 'specialty' THEN 1 WHEN 'product' THEN 2 ELSE 3 END AS ord
  FROM ranked GROUP BY feature),
offs AS (SELECT feature, n, coalesce(sum(n) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM sizes),
vocab AS (SELECT r.feature, r.category, r.index, CAST(r.index + o.off AS INT) AS position
  FROM ranked r JOIN offs o USING (feature))"""

ENCODER_VOCABULARY_SQL = f"""WITH {_VOCABULARY_CTE} SELECT feature, category, index, position FROM vocab"""

ONE_HOT_ENCODE_SQL = f"""WITH {_VOCABULARY_CTE},
long AS (SELECT visit_id, 'rep' AS feature, rep AS category FROM feat
  UNION ALL SELECT visit_id, 'specialty', specialty FROM feat
  UNION ALL SELECT visit_id, 'product', product FROM feat
  UNION ALL SELECT visit_id, 'week_day', week_day FROM feat)
SELECT l.visit_id, l.feature, l.category, v.index, v.position FROM long l JOIN vocab v USING (feature, category)"""

ASSEMBLE_FEATURES_SQL = f"""WITH {_VOCABULARY_CTE},
w AS (SELECT CAST(sum(n) AS INT) AS width FROM sizes),
long AS (SELECT visit_id, 'rep' AS feature, rep AS category FROM feat
  UNION ALL SELECT visit_id, 'specialty', specialty FROM feat
  UNION ALL SELECT visit_id, 'product', product FROM feat
  UNION ALL SELECT visit_id, 'week_day', week_day FROM feat)
SELECT l.visit_id, v.position, 1.0 AS value FROM long l JOIN vocab v USING (feature, category)
UNION ALL SELECT visit_id, (SELECT width FROM w), CAST(activity_minute AS DOUBLE) FROM feat
UNION ALL SELECT visit_id, (SELECT width FROM w) + 1, CAST(n_visits AS DOUBLE) FROM feat
UNION ALL SELECT visit_id, (SELECT width FROM w) + 2, success_rate FROM feat"""
