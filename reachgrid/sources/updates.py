"""CRM sync updates: upserts and deletes merged into the call table by visit_id.

Every row of the log and of the updates is a version of a call.  The version
with the latest ``exported_at`` wins; at equal time an update beats a log row.
A winning delete removes the call.  Because the winner is a pure function of
the set of versions, merging again or in another batch order changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgrid.sources.call_log import CALL_COLUMNS, CALL_LOG_SCHEMA, latest_per_key

UPDATE_SCHEMA = T.StructType(
    [CALL_LOG_SCHEMA["visit_id"], T.StructField("op", T.StringType()), CALL_LOG_SCHEMA["exported_at"]]
    + [f for f in CALL_LOG_SCHEMA.fields if f.name not in ("visit_id", "exported_at")])

MERGED_COLUMNS = CALL_COLUMNS + ["version_source"]


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read the updates table with its declared schema."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(path)


def versions(log: DataFrame, updates: DataFrame) -> DataFrame:
    """All versions of all calls: call columns plus op, version_source and a tie-break rank."""
    from_log = log.select(*CALL_COLUMNS, F.lit("upsert").alias("op"), F.lit("log").alias("version_source"))
    from_updates = updates.select(*CALL_COLUMNS, "op", F.lit("update").alias("version_source"))
    return from_log.unionByName(from_updates).withColumn(
        "_source_rank", F.when(F.col("version_source") == "update", 0).otherwise(1))


def winning_versions(all_versions: DataFrame) -> DataFrame:
    """One row per visit_id: the latest version, updates first on equal time."""
    return latest_per_key(all_versions, "visit_id", [F.col("exported_at").desc(), F.col("_source_rank")])


def upserted(table: DataFrame | None, log: DataFrame, updates: DataFrame) -> DataFrame:
    """The call table (``op`` marks deleted calls) after the log's and the updates' versions are merged into it.

    Deleted calls stay as rows, so an older version that arrives later doesn't bring them back.
    """
    news = versions(log, updates)
    if table is not None:
        rank = F.when(F.col("version_source") == "update", 0).otherwise(1)
        news = news.unionByName(table.withColumn("_source_rank", rank))
    return winning_versions(news).select(*MERGED_COLUMNS, "op")


def merge_updates(log: DataFrame, updates: DataFrame) -> DataFrame:
    """The call table after applying the updates: winners that are not deletes."""
    return upserted(None, log, updates).where(F.col("op") != "delete").select(*MERGED_COLUMNS)


MERGE_CALL_UPDATES_SQL = """WITH v AS (
  SELECT visit_id, rep, contact_id, contact_name, specialty, product, visit_date_raw, activity_time, outcome,
    dial_sec, talk_sec, call_type, note, source_file, source_row, exported_at, 'upsert' AS op,
    'log' AS version_source, 1 AS r FROM call_log
  UNION ALL
  SELECT visit_id, rep, contact_id, contact_name, specialty, product, visit_date_raw, activity_time, outcome,
    dial_sec, talk_sec, call_type, note, source_file, source_row, exported_at, op, 'update', 0 FROM call_updates),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY exported_at DESC, r) = 1)
SELECT visit_id, rep, contact_id, contact_name, specialty, product, visit_date_raw, activity_time, outcome,
  dial_sec, talk_sec, call_type, note, source_file, source_row, exported_at, version_source
FROM w WHERE op <> 'delete'"""
