"""Streaming jobs over the call exports: each takes (spark, data_dir) and returns the result table.

Every job reads the call log (and the CRM updates) as file streams and hands each
micro-batch to a ``foreachBatch`` sink. Sinks write the newest version of each of the
batch's calls under the batch id with overwrite, so a replayed batch rewrites the same
files and nothing is applied twice. Result tables fold those change sets: they keep each
call's newest version, and counts are taken over these.
Nothing is ever dropped for lateness: there is no watermark, because rows
may arrive months after the call.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.functions.calendar import parse_visit_date, weekday_index, weekday_table
from reachgrid.operators import quality
from reachgrid.operators.calendar_ops import with_calendar
from reachgrid.operators.features import name_stats, reached_flag, with_contact_stats
from reachgrid.operators.models import LinearModel, score
from reachgrid.session import job_folder
from reachgrid.sources.call_log import CALL_COLUMNS, export_files
from reachgrid.sources.tables import stored
from reachgrid.sources.updates import UPDATE_SCHEMA
from reachgrid.streaming.versions import latest_versions, read_call_stream, with_rank


# Layout of the change sets; a change that old checkpoints
# cannot resume from gets a new number, so it starts from a fresh checkpoint.
STATE_FORMAT = 4


def stream_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Checkpoint and change-set folder of a streaming job."""
    return f"{job_folder(spark, data_dir, job)}/format-{STATE_FORMAT}"


def run_to_end(changes: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available, then stop; resumes from ``checkpoint`` on a rerun."""
    query = (changes.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def fold_stream(versions: DataFrame, folder: str, columns: Sequence[str], prepare: Callable[[DataFrame], DataFrame] = lambda calls: calls) -> DataFrame:
    """Run the stream to its end; the current version of every call, with what ``prepare`` makes of ``columns``.

    A batch's rows reach the sink as they are, so columns must be chosen before it for the files' others not to be read.
    """
    changes = f"{folder}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(latest_versions(batch)), changes, batch_id)

    run_to_end(versions.select("visit_id", "exported_at", "_rank", *columns), sink, f"{folder}/checkpoint")
    return latest_versions(versions.sparkSession.read.parquet(changes))


def _call_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rank(read_call_stream(spark, export_files(data_dir, "call_log")))


_OTHERS = [c for c in CALL_COLUMNS if c not in ("visit_id", "exported_at")]


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream to the end; the current version of every call with its reason."""
    folder = stream_folder(spark, data_dir, "stream_ingest_calls")
    return fold_stream(_call_versions(spark, data_dir), folder, _OTHERS, quality.with_reason)


def stream_ingest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the clean current call table up to date from the export stream."""
    return _ingested(spark, data_dir).where(F.col("reason").isNull()).select(
        "visit_id", "rep", "contact_id", "contact_name", "specialty", "product", "visit_date", "week_day",
        "activity_minute", "outcome", "dial_sec", "talk_sec", "exported_at")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine kept beside the streamed clean table: calls whose current version is bad."""
    return _ingested(spark, data_dir).where(F.col("reason").isNotNull()).select(*CALL_COLUMNS, "reason")


def stream_contact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-contact calls and reach rate kept current while exports stream in."""
    folder = stream_folder(spark, data_dir, "stream_contact_stats")
    current = fold_stream(_call_versions(spark, data_dir), folder, ["contact_name", "outcome"])
    return name_stats(current).select("contact_name", F.col("n_visits").alias("calls"), "successes", "success_rate")


def stream_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and successes per weekday maintained from the export stream."""
    folder = stream_folder(spark, data_dir, "stream_weekday_counts")
    day = weekday_index(parse_visit_date(F.col("visit_date_raw"))["visit_date"])
    current = fold_stream(_call_versions(spark, data_dir), folder, ["visit_date_raw", "outcome"],
                          lambda calls: calls.withColumn("day_idx", day).drop("visit_date_raw"))
    sums = current.groupBy("day_idx").agg(F.count("*").alias("calls"), F.sum(reached_flag()).alias("successes"))
    return (weekday_table(spark).join(F.broadcast(sums), "day_idx", "left")
            .select("day_idx", "week_day", F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
                    F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes")))


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed CRM upserts and deletes to the call table by visit_id."""
    folder = stream_folder(spark, data_dir, "stream_merge_updates")
    log = with_rank(read_call_stream(spark, export_files(data_dir, "call_log")), 1).select(
        *CALL_COLUMNS, F.lit("upsert").alias("op"), F.lit("log").alias("version_source"), "_rank")
    updates = with_rank(read_call_stream(spark, export_files(data_dir, "call_updates"), UPDATE_SCHEMA), 0).select(
        *CALL_COLUMNS, "op", F.lit("update").alias("version_source"), "_rank")
    current = fold_stream(log.unionByName(updates), folder, [*_OTHERS, "op", "version_source"])
    return current.where(F.col("op") != "delete").select(
        "visit_id", "rep", "contact_id", "contact_name", "specialty", "product", "visit_date_raw",
        "activity_time", "outcome", "dial_sec", "talk_sec", "exported_at", "version_source")


def stream_score_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-model probability of every current call, kept current as contacts' counts change.

    Change sets hold call versions without scores; the table adds the contacts' counts,
    so a new call rescores the contact's earlier calls without rewriting them.
    """
    from reachgrid.plans.training import fixed_model

    model: LinearModel = fixed_model(spark, data_dir)
    folder = stream_folder(spark, data_dir, "stream_score_calls")
    columns = ["contact_name", "specialty", "product", "visit_date_raw", "activity_time", "outcome"]
    current = fold_stream(_call_versions(spark, data_dir), folder, columns,
                          lambda calls: with_calendar(calls).drop("visit_date_raw", "activity_time"))
    calls = with_contact_stats(stored(current, "current_calls"))
    usable = calls.where(F.col("visit_date").isNotNull() & F.col("activity_minute").isNotNull())
    return score(usable, model).select("visit_id", "contact_name", "probability")


# DuckDB statements of the batch answers the streamed tables must equal.
STREAM_INGEST_CALLS_SQL = """SELECT visit_id, rep, contact_id, contact_name, specialty, product, visit_date, week_day,
  activity_minute, outcome, dial_sec, talk_sec, exported_at
FROM dated WHERE contact_id IS NOT NULL AND outcome IN ('reached', 'missed')
  AND visit_date IS NOT NULL AND activity_minute IS NOT NULL"""

STREAM_CONTACT_STATS_SQL = """SELECT contact_name, count(*) AS calls,
  CAST(sum(CASE WHEN outcome = 'reached' THEN 1 ELSE 0 END) AS BIGINT) AS successes,
  sum(CASE WHEN outcome = 'reached' THEN 1 ELSE 0 END) / count(*) AS success_rate
FROM cur GROUP BY contact_name"""

STREAM_WEEKDAY_COUNTS_SQL = """SELECT CAST(d.day_idx AS INT) AS day_idx, d.week_day, count(x.visit_id) AS calls,
  count(CASE WHEN x.outcome = 'reached' THEN 1 END) AS successes
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
             (5, 'Saturday'), (6, 'Sunday')) d(day_idx, week_day)
LEFT JOIN dated x ON x.day_idx = d.day_idx GROUP BY 1, 2"""

STREAM_QUARANTINE_SQL = """SELECT visit_id, rep, contact_id, contact_name, specialty, product, visit_date_raw,
  activity_time, outcome, dial_sec, talk_sec, call_type, note, source_file, source_row, exported_at, reason FROM (
  SELECT *, CASE WHEN contact_id IS NULL THEN 'no_contact_id'
    WHEN outcome IS NULL OR outcome NOT IN ('reached', 'missed') THEN 'bad_outcome'
    WHEN visit_date IS NULL THEN 'bad_date' WHEN activity_minute IS NULL THEN 'bad_time' END AS reason
  FROM dated) WHERE reason IS NOT NULL"""

STREAM_MERGE_UPDATES_SQL = """SELECT visit_id, rep, contact_id, contact_name, specialty, product, visit_date_raw,
  activity_time, outcome, dial_sec, talk_sec, exported_at, version_source FROM ({merged}) m"""


def _score_calls_sql() -> str:
    from reachgrid.plans.training import PREDICT_PROBABILITY_SQL

    return (f"SELECT p.visit_id, c.contact_name, p.probability FROM ({PREDICT_PROBABILITY_SQL}) p "
            "JOIN cur c USING (visit_id)")


STREAM_SCORE_CALLS_SQL = _score_calls_sql()
