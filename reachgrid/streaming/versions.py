"""The current version of every call, kept as change sets of a stream of exports.

Call exports stream in as files, in any batches and any order of arrival. Each
micro-batch is reduced to the newest version of each of its calls and written as a change set;
a call's current version is the newest one over all change sets. Exact repeats and
older versions change nothing, and a version that replaces another needs no correction of
earlier sets. So a batch costs as much as its own rows, however many calls came
before it, and a stopped query resumes from its checkpoint without losing or repeating anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.sources.call_log import CALL_LOG_SCHEMA, latest_per_key

# Files are taken together up to this size, so many small exports don't make as many batches.
BATCH_SIZE = 1 << 30


def read_call_stream(spark: SparkSession, path: str, schema=CALL_LOG_SCHEMA, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Stream the Parquet files of the call log, or of another table with its ``schema``."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size).parquet(path)


def latest_versions(versions: DataFrame, key: str = "visit_id") -> DataFrame:
    """The newest version of each call; at equal time the lower ``_rank`` wins."""
    return latest_per_key(versions, key, [F.col("exported_at").desc(), F.col("_rank")])


def with_rank(df: DataFrame, rank: int = 0) -> DataFrame:
    """Tag versions with a source rank (lower wins when exported at the same time)."""
    return df.withColumn("_rank", F.lit(rank).cast("int"))
