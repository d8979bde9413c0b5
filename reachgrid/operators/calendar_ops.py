"""Per-call calendar columns and the date repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgrid.functions.calendar import (
    activity_minute,
    day28_date,
    parse_visit_date,
    week_day_name,
    weekday_index,
)


def with_calendar(calls: DataFrame) -> DataFrame:
    """Add visit_date, moved, day_idx, week_day and activity_minute to calls."""
    parsed = parse_visit_date(F.col("visit_date_raw"))
    return (calls
            .withColumn("_parsed", parsed)
            .withColumns({
                "visit_date": F.col("_parsed.visit_date"),
                "moved": F.col("_parsed.moved"),
            })
            .drop("_parsed")
            .withColumns({
                "day_idx": weekday_index(F.col("visit_date")),
                "week_day": week_day_name(F.col("visit_date")),
                "activity_minute": activity_minute(F.col("activity_time")),
            }))


def repair_dates(calls: DataFrame) -> DataFrame:
    """visit_id, raw text, repaired date and whether the day was moved to month end."""
    return with_calendar(calls).select("visit_id", "visit_date_raw", "visit_date", "moved")


def repair_dates_day28(calls: DataFrame) -> DataFrame:
    """The literal repair: typed dotted dates become the 28th of their month."""
    return calls.select("visit_id", "visit_date_raw",
                        day28_date(F.col("visit_date_raw")).alias("visit_date"))


def calendar_features(calls: DataFrame) -> DataFrame:
    """Date, weekday index and name, and minute of day of each call."""
    return with_calendar(calls).select("visit_id", "visit_date", "day_idx", "week_day",
                                       "activity_minute")


def invalid_dates(calls: DataFrame) -> DataFrame:
    """Date texts that are not valid as written, with their call count and repair."""
    dated = with_calendar(calls).where(F.col("visit_date_raw").isNotNull())
    bad = dated.where(F.col("visit_date").isNull() | F.col("moved"))
    return (bad.groupBy("visit_date_raw")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.first("visit_date").alias("visit_date"))
            .select("visit_date_raw", "visits",
                    F.when(F.col("visit_date").isNotNull(), F.lit("moved"))
                    .otherwise(F.lit("unreadable")).alias("kind"),
                    "visit_date"))


REPAIR_DATES_SQL = """SELECT visit_id, visit_date_raw, visit_date, moved FROM dated"""

CALENDAR_FEATURES_SQL = """SELECT visit_id, visit_date, day_idx, week_day, activity_minute FROM dated"""

INVALID_DATES_SQL = """SELECT visit_date_raw, CAST(count(*) AS BIGINT) AS visits,
  CASE WHEN any_value(visit_date) IS NOT NULL THEN 'moved' ELSE 'unreadable' END AS kind,
  any_value(visit_date) AS visit_date
FROM dated WHERE visit_date_raw IS NOT NULL AND (visit_date IS NULL OR moved)
GROUP BY visit_date_raw"""

REPAIR_DATES_DAY28_SQL = r"""SELECT visit_id, visit_date_raw,
  CASE WHEN regexp_matches(visit_date_raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})$')
        AND TRY_CAST(split_part(visit_date_raw, '.', 2) AS INT) BETWEEN 1 AND 12
        AND TRY_CAST(split_part(visit_date_raw, '.', 3) AS INT) >= 1
       THEN make_date(TRY_CAST(split_part(visit_date_raw, '.', 3) AS INT),
                      TRY_CAST(split_part(visit_date_raw, '.', 2) AS INT), 28)
       WHEN regexp_matches(visit_date_raw, '^(\d{4})-(\d{2})-(\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$')
       THEN TRY_CAST(substr(visit_date_raw, 1, 10) AS DATE) END AS visit_date
FROM cur"""
