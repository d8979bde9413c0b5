"""Exact copies of texts, found by sorting the corpus by content.

Sampled splitters range-partition the rows by the first characters of the
normalised text and its hash, every partition sorts externally, and equal texts
then stand next to each other: comparing neighbours in full gives the groups, and
the smallest identifier of a group stays. Splitters are short however long the
texts are. Everything runs as DataFrame operations.

Defined results: a null text counts as empty, and empty texts are equal. Texts
are equal when they agree after every run of white space is replaced by one
space. Of rows with equal text and equal identifier, one stays. A null identifier
counts as larger than any other. Other columns of the input are passed through
untouched or ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch

#: Texts are looked at for skew when so many rows share one.
HOT_ROWS = 1_000
#: Only the most frequent texts can hold more than a thousandth of all rows each.
HOT_TEXTS = 1_000
#: Sorted runs over which the rows of such a text are spread.
HOT_RUNS = 64


def normalised(text: Column) -> Column:
    """Text with every run of white space as one space; single spaces need no replacement."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _sorted_runs(docs: DataFrame, id_col: str, text_col: str, carried: Column | None) -> DataFrame:
    """Each row with its run: equal texts next to each other, the smallest identifier first.

    A text has one run, but for the hottest texts, whose rows are spread over
    HOT_RUNS runs (``spread`` is then set).
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *([carried.alias("row")] if carried is not None else []))
    key = F.xxhash64(normalised(F.col("text")))
    frequent = [r[0] for r in rows.select(key.alias("key")).groupBy("key").count().where(F.col("count") >= HOT_ROWS)
                .orderBy(F.desc("count"), "key").limit(HOT_TEXTS).collect()]
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(HOT_RUNS)) + 1
    rows = (rows.withColumn("lead", F.substring(normalised(F.col("text")), 1, 48))
            .withColumn("key", key)
            .withColumn("spread", F.when(F.col("key").isin(frequent), spread).otherwise(F.lit(0).cast("long"))))
    run = ["lead", "key", *["spread"] * bool(frequent)]
    rows = rows.repartitionByRange(*run).withColumn("content", normalised(F.col("text")))
    group = Window.partitionBy(*run, "content")
    order = group.orderBy(F.col("doc_id").asc_nulls_last())
    return (rows.withColumn("place", F.row_number().over(order))
            .withColumn("run_id", F.first("doc_id").over(order))
            .withColumn("run_size", F.count(F.lit(1)).over(group))
            .withColumn("text_sha256", F.sha2(F.encode("content", "UTF-8"), 256)))


def _joined_runs(runs: DataFrame) -> DataFrame:
    """The hottest texts' runs put together: at most HOT_TEXTS rows."""
    return (runs.where("spread > 0 and place = 1").groupBy(F.col("text_sha256").alias("hot_text"))
            .agg(F.min("run_id").alias("all_id"), F.sum("run_size").alias("all_size"),
                 F.min(F.struct(F.col("run_id").isNull(), "run_id", "spread"))["spread"].alias("all_spread")))


def copy_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text)."""
    columns = ["doc_id", "text_sha256", "spread", "place", "run_id", "run_size"]
    runs = Scratch(spark).table(_sorted_runs(docs, id_col, text_col, None).select(*columns), "runs")
    hot = F.broadcast(_joined_runs(runs))
    whole = F.col("hot_text").isNull()
    return (runs.join(hot, (F.col("text_sha256") == F.col("hot_text")) & (F.col("spread") > 0), "left")
            .select("doc_id", F.when(whole, F.col("run_id")).otherwise(F.col("all_id")).alias("keep_id"),
                    F.when(whole, F.col("run_size")).otherwise(F.col("all_size")).alias("group_size"),
                    ((F.col("place") == 1) & (whole | (F.col("spread") == F.col("all_spread")))).alias("kept"),
                    "text_sha256"))


def without_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    runs = _sorted_runs(docs, id_col, text_col, F.struct(*[docs[c] for c in docs.columns]))
    first = runs.where("place = 1").select("row", "text_sha256", "spread", "place", "run_id", "run_size")
    first = Scratch(spark).table(first, "first_rows")
    hot = F.broadcast(_joined_runs(first))
    return (first.join(hot, (F.col("text_sha256") == F.col("hot_text")) & (F.col("spread") > 0), "left")
            .where(F.col("hot_text").isNull() | (F.col("spread") == F.col("all_spread"))).select("row.*"))
