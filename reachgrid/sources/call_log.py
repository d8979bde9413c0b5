"""The call log: declared schema, reading, and the current version of each call.

The log is an append-only export: a call (visit_id) can appear several times,
as exact repeats (a file loaded twice) or as later re-exports with a later
``exported_at``.  The current version of a call is its row with the latest
``exported_at``; rows equal in (visit_id, exported_at) are equal in every
column, so which of them is kept does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALL_LOG_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("rep", T.StringType()),
    T.StructField("contact_id", T.LongType()),
    T.StructField("contact_name", T.StringType()),
    T.StructField("specialty", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("visit_date_raw", T.StringType()),
    T.StructField("activity_time", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("dial_sec", T.DoubleType()),
    T.StructField("talk_sec", T.DoubleType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.IntegerType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

CALL_COLUMNS = [f.name for f in CALL_LOG_SCHEMA.fields]

# Outcome values: a connected call and a missed one.
REACHED = "reached"
MISSED = "missed"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_call_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw call log with its declared schema (no inference)."""
    return spark.read.schema(CALL_LOG_SCHEMA).parquet(path)


def latest_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """Keep one row per key: the first in ``order``.

    ``row_number() == 1`` lets Spark run a partial group limit before the
    shuffle, so repeated keys are cut down map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def current_calls(log: DataFrame) -> DataFrame:
    """One row per visit_id: the version with the latest exported_at."""
    return latest_per_key(log, "visit_id", [F.col("exported_at").desc()])


def load_current_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calls of the call log stored in ``data_dir``."""
    return current_calls(read_call_log(spark, table_path(data_dir, "call_log")))


# DuckDB text of the same rule, used by the SQL statements that check queries.
CURRENT_CALLS_SQL = """cur AS (
  SELECT * FROM call_log
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY exported_at DESC) = 1
)"""


def calls_sql(body: str, raw: bool = False) -> str:
    """A DuckDB statement over relations ``cur`` (current calls, or every raw row
    when ``raw``) and ``dated`` (the same with calendar columns)."""
    from reachgrid.functions.calendar import DATED_CALLS_SQL

    cur = "cur AS (SELECT * FROM call_log)" if raw else CURRENT_CALLS_SQL
    return f"WITH {cur}, {DATED_CALLS_SQL}\nSELECT * FROM (\n{body}\n) AS result"


def export_files(data_dir: str, name: str) -> str:
    """Glob of the export files of table ``name`` in ``data_dir``, for file streams."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"
