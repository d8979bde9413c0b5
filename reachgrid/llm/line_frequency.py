"""Quality rules for texts, and removal of lines that many documents of a host share.

Menus, notices and other boilerplate repeat across the pages of a host. Every line is
normalised (white space, case and numbers) and hashed, and each hash is counted once for
each document of the host that has it. Lines found in too many documents are removed, and a
document that loses most of its words is rejected, as are documents that break the plain
rules on their own: too short, or full of passages that it repeats itself.

All of it runs on DataFrame functions. Texts are read once; what follows moves only
hashes and counts of lines. A line that a third of all documents share is one counter,
summed before it is shuffled.

Defined results: a null or empty text has no words, so it fails the rules. A null host counts
as one host. Every row is a document, repeated rows and identifiers included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words in each window that is looked for a second time in the same text.
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """When a line counts as boilerplate, and when a document is rejected."""

    line_documents: int = 10  #: a line in more documents of its host is removed ...
    line_share: float = 0.001  #: ... if these are also more than this share of the host's documents
    least_words: int = 20  #: fewer words, before or after lines are removed, are too few
    repeated_percent: int = 30  #: most words, in hundredths, that may stand in repeated windows
    removed_percent: int = 50  #: most words, in hundredths, that removed lines may take away


def _joined(hashes: Column, step: int) -> Column:
    """Hash of each element and the one ``step`` places after it."""
    ahead = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), ahead), F.slice(hashes, F.lit(step + 1), ahead), lambda a, b: F.xxhash64(a, b))


def _pairwise(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step`` of each element and the next one."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(2), n), step)


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words of ``words`` inside windows found twice or more.

    Each step is a column of its own, so that Spark works it out once.
    """
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):  # hashes of 2, 4 and 8 (WINDOW) consecutive words
        rows = rows.withColumn("hashes", _joined(F.col("hashes"), step))
    repeated = F.size(F.array_distinct("hashes")) < F.size("hashes")
    placed = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    rows = rows.withColumn("placed", F.when(repeated, placed))
    equal = _pairwise(F.col("placed"), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])))
    rows = rows.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda p: p.isNotNull())))))
    steps = _pairwise(F.col("places"), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(steps, F.lit(WINDOW), lambda total, n: total + n), F.lit(0)))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``measures`` (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) and ``line_words``, the words of each line."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text")).withColumn("lines", F.split("text", "\n"))
    rows = rows.withColumn("line_words", F.transform("lines", lambda line: F.array_remove(F.split(line, SPACE), "")))
    full = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = _with_repeated_words(rows.withColumns({"full": full, "words": F.flatten("line_words")}))
    measures = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("full") - F.size(F.array_distinct("full")), "n_repeat_words": F.col("n_repeat_words")}
    return rows.select("row", "line_words", F.struct(*[value.cast("long").alias(name) for name, value in measures.items()]).alias("measures"))


def judge_documents(spark: SparkSession, docs: DataFrame, host_col: str = "source", text_col: str = "text", limits: Limits | None = None) -> DataFrame:
    """All columns of ``docs`` as ``row``, their ``measures``, ``removed_words``, ``base_failed`` and ``kept``.

    ``base_failed`` says that the text breaks a rule by itself; ``kept`` also asks that
    enough of it is left without the host's boilerplate.
    """
    limits, scratch = limits or Limits(), Scratch(spark)
    line = lambda words: F.struct(
        F.xxhash64(F.col(f"row.`{host_col}`"), F.lower(F.regexp_replace(F.array_join(words, " "), "[0-9]+", "0"))).alias("hash"),
        F.size(words).alias("words"))
    kept_columns = [c for c in docs.columns if c != text_col]
    slim = with_measures(docs, text_col).select(
        F.monotonically_increasing_id().alias("place"), F.struct(*[F.col(f"row.`{c}`").alias(c) for c in kept_columns]).alias("row"), "measures",
        F.transform(F.filter("line_words", lambda words: F.size(words) > 0), line).alias("lines"))
    measured = scratch.table(slim, "measured")

    host = F.xxhash64(F.col(f"row.`{host_col}`"))
    hosts = measured.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("documents"))
    seen = measured.select(host.alias("host"), F.explode(F.array_distinct("lines.hash")).alias("hash"))
    counts = seen.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limits.line_documents)
    boilerplate = counts.join(hosts, "host").where(F.col("n") > limits.line_share * F.col("documents")).select("hash")
    boilerplate = scratch.table(boilerplate, "boilerplate")

    lines = measured.select("place", F.explode("lines").alias("line")).select("place", "line.hash", "line.words")
    removed = lines.join(boilerplate, "hash", "left_semi").groupBy("place").agg(F.sum("words").alias("removed_words"))
    rows = measured.drop("lines").join(removed, "place", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    n, gone = F.col("measures.n_words"), F.col("removed_words")
    failed = (n < limits.least_words) | (100 * F.col("measures.n_repeat_words") > limits.repeated_percent * n)
    enough = (n - gone >= limits.least_words) & (100 * gone <= limits.removed_percent * n)
    return rows.select("row", "measures", "removed_words", failed.alias("base_failed"), (~failed & enough).alias("kept"))
