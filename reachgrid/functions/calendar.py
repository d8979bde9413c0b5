"""Calendar expressions: call dates typed in mixed formats, minutes of day, weekdays.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never throw under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English weekday names, Monday first; the index is Spark's weekday() (0 = Monday).
WEEK_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# A date cell exported as text: yyyy-MM-dd, optionally followed by a space and a time.
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
# A date typed by hand: d.M.yyyy with one- or two-digit day and month.
DOTTED_DATE = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$"
# The same with year 1 or later, month 1-12 and day 1-31.
VALID_ISO_DATE = r"^(?!0000)\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
VALID_DOTTED_DATE = r"^(0?[1-9]|[12]\d|3[01])\.(0?[1-9]|1[0-2])\.(?!0000)\d{4}$"
# A time of day from 0:00 to 23:59: H:mm or H:mm:ss.
TIME_OF_DAY = r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$"


def _date_parts(raw: Column) -> tuple[Column, Column, Column, Column, Column]:
    """(is_iso, is_dotted, year, month, day) of a raw date text; parts are null when unreadable."""
    is_iso = raw.rlike(ISO_DATE)
    is_dotted = raw.rlike(DOTTED_DATE)
    year = (F.when(is_iso, F.regexp_extract(raw, ISO_DATE, 1))
            .when(is_dotted, F.regexp_extract(raw, DOTTED_DATE, 3)).cast("int"))
    month = (F.when(is_iso, F.regexp_extract(raw, ISO_DATE, 2))
             .when(is_dotted, F.regexp_extract(raw, DOTTED_DATE, 2)).cast("int"))
    day = (F.when(is_iso, F.regexp_extract(raw, ISO_DATE, 3))
           .when(is_dotted, F.regexp_extract(raw, DOTTED_DATE, 1)).cast("int"))
    return is_iso, is_dotted, year, month, day


def parse_visit_date(raw: Column) -> Column:
    """Struct(visit_date date, moved boolean) of a raw call date.

    Reads yyyy-MM-dd (with an optional time, ignored) or d.M.yyyy.  With month
    1-12 and day 1-31, a day past the month's end becomes the month's last day
    and ``moved`` is true; anything else gives a null date.

    Spark repeats an expression wherever it is used, so each pattern also checks the
    ranges and is matched once; the parts are then cut out by their place.
    """
    iso = F.substring(raw, 1, 7).try_cast("date"), F.substring(raw, 9, 2).cast("int")
    month_year = F.concat(F.substring(F.substring_index(raw, ".", -1), 1, 4), F.lit("-"),
                          F.substring_index(F.substring_index(raw, ".", 2), ".", -1))
    dotted = month_year.try_cast("date"), F.substring_index(raw, ".", 1).cast("int")

    def either(value: Callable[[Column, Column], Column]) -> Column:
        return F.when(raw.rlike(VALID_ISO_DATE), value(*iso)).when(raw.rlike(VALID_DOTTED_DATE), value(*dotted))

    visit_date = either(lambda first, day: F.least(F.date_add(first, day - 1), F.last_day(first)))
    moved = either(lambda first, day: day > F.dayofmonth(F.last_day(first)))
    return F.struct(visit_date.alias("visit_date"), F.coalesce(moved, F.lit(False)).alias("moved"))


def day28_date(raw: Column) -> Column:
    """The literal repair: every dotted text date becomes the 28th of its month.

    ISO date cells are kept when they name a real day; everything else is null.
    """
    is_iso, is_dotted, year, month, day = _date_parts(raw)
    ok = (year >= 1) & month.between(1, 12)
    first = F.when(ok, F.make_date(year, month, F.lit(1)))
    month_days = F.dayofmonth(F.last_day(first))
    iso_ok = is_iso & day.between(1, 31) & (day <= month_days)
    return (F.when(is_dotted & ok, F.date_add(first, 27))
            .when(iso_ok, F.date_add(first, day - 1)))


def activity_minute(raw: Column) -> Column:
    """60 * hour + minute of an H:mm or H:mm:ss text (seconds dropped), else null."""
    hour = F.substring_index(raw, ":", 1).cast("int")
    minute = F.substring(F.substring_index(F.substring_index(raw, ":", 2), ":", -1), 1, 2).cast("int")
    return F.when(raw.rlike(TIME_OF_DAY), hour * 60 + minute)


def weekday_index(date: Column) -> Column:
    """0 = Monday ... 6 = Sunday, null with the date."""
    return F.weekday(date).cast("int")


def week_day_name(date: Column) -> Column:
    """Full English weekday name ('Tuesday', not 'Tue'), independent of the JVM locale."""
    names = F.array(*[F.lit(d) for d in WEEK_DAYS])
    return F.when(date.isNotNull(), F.element_at(names, F.weekday(date) + 1))


def weekday_table(spark: SparkSession) -> DataFrame:
    """Seven-row dimension (day_idx int, week_day string), Monday first."""
    return spark.createDataFrame([(i, d) for i, d in enumerate(WEEK_DAYS)],
                                 "day_idx int, week_day string")


# DuckDB text of the same date, minute and weekday rules over a relation
# ``cur`` of calls, adding visit_date, moved, day_idx, week_day and
# activity_minute; the SQL statements that check queries build on it.
DATED_CALLS_SQL = r"""parts AS (
  SELECT *,
    CASE WHEN regexp_matches(visit_date_raw, '^(\d{4})-(\d{2})-(\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$')
           THEN TRY_CAST(substr(visit_date_raw, 1, 4) AS INT)
         WHEN regexp_matches(visit_date_raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})$')
           THEN TRY_CAST(split_part(visit_date_raw, '.', 3) AS INT) END AS _y,
    CASE WHEN regexp_matches(visit_date_raw, '^(\d{4})-(\d{2})-(\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$')
           THEN TRY_CAST(substr(visit_date_raw, 6, 2) AS INT)
         WHEN regexp_matches(visit_date_raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})$')
           THEN TRY_CAST(split_part(visit_date_raw, '.', 2) AS INT) END AS _m,
    CASE WHEN regexp_matches(visit_date_raw, '^(\d{4})-(\d{2})-(\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$')
           THEN TRY_CAST(substr(visit_date_raw, 9, 2) AS INT)
         WHEN regexp_matches(visit_date_raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})$')
           THEN TRY_CAST(split_part(visit_date_raw, '.', 1) AS INT) END AS _d,
    CASE WHEN regexp_matches(activity_time, '^(\d{1,2}):(\d{2})(:(\d{2}))?$')
          AND TRY_CAST(regexp_extract(activity_time, '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 1) AS INT) <= 23
          AND TRY_CAST(regexp_extract(activity_time, '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 2) AS INT) <= 59
          AND coalesce(TRY_CAST(regexp_extract(activity_time, '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 4) AS INT), 0) <= 59
         THEN CAST(60 * TRY_CAST(regexp_extract(activity_time, '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 1) AS INT)
                   + TRY_CAST(regexp_extract(activity_time, '^(\d{1,2}):(\d{2})(:(\d{2}))?$', 2) AS INT) AS INT)
    END AS activity_minute
  FROM cur
), dated0 AS (
  SELECT *,
    CASE WHEN _y >= 1 AND _m BETWEEN 1 AND 12 AND _d BETWEEN 1 AND 31
         THEN make_date(_y, _m, 1) + CAST(least(_d, day(last_day(make_date(_y, _m, 1)))) - 1 AS INTEGER) END AS visit_date,
    CASE WHEN _y >= 1 AND _m BETWEEN 1 AND 12 AND _d BETWEEN 1 AND 31
         THEN _d > day(last_day(make_date(_y, _m, 1))) ELSE false END AS moved
  FROM parts
), dated AS (
  SELECT *, CAST(isodow(visit_date) - 1 AS INT) AS day_idx, dayname(visit_date) AS week_day FROM dated0
)"""
