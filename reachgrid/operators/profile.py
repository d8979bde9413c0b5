"""Profiles of the call log: counts per contact, rep and weekday, sizes and extremes.

Every profile is an aggregate over the current calls.  Aggregates are grouped
so that Spark combines map-side before any shuffle, which keeps the hot
switchboard contact (a tenth of all rows or more) from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.functions.calendar import WEEK_DAYS, weekday_table
from reachgrid.operators.calendar_ops import with_calendar
from reachgrid.sources.call_log import REACHED



def join_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side (each side is exactly one row)."""
    return left.join(F.broadcast(right), how="cross")


def _is_reached() -> F.Column:
    return F.col("outcome") == F.lit(REACHED)


def _count_reached() -> F.Column:
    return F.count_if(F.coalesce(_is_reached(), F.lit(False)))


def contact_stats(calls: DataFrame, key: str = "contact_name") -> DataFrame:
    """Calls and share of connected calls per contact name, most called first."""
    return (calls.groupBy(key)
            .agg(F.count("*").alias("visits"), _count_reached().alias("successes"))
            .withColumn("success_rate", F.col("successes") / F.col("visits"))
            .orderBy(F.desc("visits"), F.asc(key)))


def contact_stats_by_id(calls: DataFrame) -> DataFrame:
    """Calls, reach share, name spellings and reps per contact id."""
    return (calls.where(F.col("contact_id").isNotNull())
            .groupBy("contact_id")
            .agg(F.count("*").alias("visits"),
                 _count_reached().alias("successes"),
                 F.count_distinct("contact_name").alias("names"),
                 F.count_distinct("rep").alias("reps"))
            .withColumn("success_rate", F.col("successes") / F.col("visits"))
            .select("contact_id", "visits", "successes", "success_rate", "names", "reps"))


def single_visit_contacts(calls: DataFrame) -> DataFrame:
    """Number of contact names and of contact ids with exactly one call."""
    by_name = (calls.groupBy("contact_name").agg(F.count("*").alias("n"))
               .agg(F.count_if(F.col("n") == 1).alias("by_name")))
    by_id = (calls.where(F.col("contact_id").isNotNull())
             .groupBy("contact_id").agg(F.count("*").alias("n"))
             .agg(F.count_if(F.col("n") == 1).alias("by_id")))
    return join_single_rows(by_name, by_id)


def visits_by_rep(calls: DataFrame) -> DataFrame:
    """Calls, connected calls and distinct contacts of each rep."""
    return (calls.groupBy("rep")
            .agg(F.count("*").alias("visits"),
                 _count_reached().alias("successes"),
                 F.count_distinct("contact_id").alias("contacts")))


def _per_weekday(spark: SparkSession, counts: DataFrame, value: str) -> DataFrame:
    """Align counts keyed by day_idx to all seven weekdays, zero-filled."""
    return (weekday_table(spark).join(F.broadcast(counts), "day_idx", "left")
            .select("day_idx", "week_day", F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
            .orderBy("day_idx"))


def visits_by_weekday(calls: DataFrame) -> DataFrame:
    """Calls per weekday, Monday to Sunday, always seven rows."""
    counts = (with_calendar(calls).where(F.col("day_idx").isNotNull())
              .groupBy("day_idx").agg(F.count("*").alias("visits")))
    return _per_weekday(calls.sparkSession, counts, "visits")


def successes_by_weekday(calls: DataFrame) -> DataFrame:
    """Connected calls per weekday (a count, not a rate), always seven rows."""
    counts = (with_calendar(calls).where(F.col("day_idx").isNotNull())
              .groupBy("day_idx").agg(_count_reached().alias("successes")))
    return _per_weekday(calls.sparkSession, counts, "successes")


def rep_success_rates(calls: DataFrame) -> DataFrame:
    """Calls and share of connected calls per rep, compared as stored and without smoothing."""
    return (calls.groupBy("rep").agg(F.count("*").alias("calls"), _count_reached().alias("successes"))
            .withColumn("success_rate", F.col("successes") / F.col("calls")))


def month_of_year_effect(calls: DataFrame) -> DataFrame:
    """Calls and share of connected calls per calendar month over all years, always twelve rows."""
    counts = (with_calendar(calls).where(F.col("visit_date").isNotNull()).groupBy(F.month("visit_date").alias("month"))
              .agg(F.count("*").alias("n"), _count_reached().alias("hits")))
    return calls.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month")).join(F.broadcast(counts), "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("long").alias("calls"), F.coalesce("hits", F.lit(0)).cast("long").alias("successes"),
        (F.col("hits") / F.col("n")).alias("success_rate"))


def max_durations(calls: DataFrame) -> DataFrame:
    """Longest dialling and talk time; null and NaN are ignored."""
    def clean(c: str) -> F.Column:
        return F.when(~F.isnan(F.col(c)), F.col(c))
    return calls.agg(F.max(clean("dial_sec")).alias("max_dial_sec"),
                     F.max(clean("talk_sec")).alias("max_talk_sec"))


def working_hours(calls: DataFrame) -> DataFrame:
    """Earliest and latest call minute per rep, plus one total row over all reps."""
    return (with_calendar(calls)
            .rollup("rep")
            .agg(F.min("activity_minute").alias("earliest_minute"),
                 F.max("activity_minute").alias("latest_minute"),
                 F.grouping("rep").alias("_total"))
            .select(F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("rep")).alias("rep"),
                    (F.col("_total") == 1).alias("is_total"),
                    F.col("earliest_minute").cast("int"), F.col("latest_minute").cast("int")))


def max_rep_load(calls: DataFrame) -> DataFrame:
    """Calls of the busiest rep, which rep (smallest name on ties) and how many tie."""
    per_rep = calls.groupBy("rep").agg(F.count("*").alias("n"))
    by_load = per_rep.groupBy("n").agg(F.count("*").alias("reps_at_max"), F.min("rep").alias("rep"))
    return (by_load.orderBy(F.desc("n")).limit(1)
            .select(F.col("n").alias("max_visits"), "rep", "reps_at_max"))


def rep_weekday_matrix(calls: DataFrame) -> DataFrame:
    """One row per rep with its calls on each weekday and its calls without a date."""
    dated = with_calendar(calls)
    aggs = [F.count_if(F.col("day_idx") == i).alias(d.lower()) for i, d in enumerate(WEEK_DAYS)]
    aggs.append(F.count_if(F.col("day_idx").isNull()).alias("no_date"))
    return dated.groupBy("rep").agg(*aggs)


def class_balance(calls: DataFrame) -> DataFrame:
    """Calls per outcome value (null is its own row) and their share of all calls."""
    counts = calls.groupBy("outcome").agg(F.count("*").alias("calls"))
    # One row per distinct outcome value: a handful of rows, summed in one task.
    total = F.sum("calls").over(Window.partitionBy())
    return counts.select("outcome", "calls", (F.col("calls") / total).alias("share"))


def log_summary(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Raw rows, current calls, distinct reps, contact names and contact ids."""
    raw = log.agg(F.count("*").alias("raw_rows"))
    cur = calls.agg(F.count("*").alias("calls"),
                    F.count_distinct("rep").alias("reps"),
                    F.count_distinct("contact_name").alias("contact_names"),
                    F.count_distinct("contact_id").alias("contact_ids"))
    return join_single_rows(raw, cur)


def namesake_contacts(calls: DataFrame) -> DataFrame:
    """Contact names shared by several contact ids."""
    per_pair = calls.groupBy("contact_name", "contact_id").agg(F.count("*").alias("n"))
    return (per_pair.groupBy("contact_name")
            .agg(F.count("contact_id").alias("contact_ids"),
                 F.sum("n").alias("visits"),
                 F.max(F.when(F.col("contact_id").isNotNull(), F.col("n"))).alias("_top"))
            .where(F.col("contact_ids") >= 2)
            .select("contact_name", "contact_ids", F.col("visits").cast("bigint"),
                    (F.col("_top") / F.col("visits")).alias("top_id_share")))


def contacts_with_several_reps(calls: DataFrame) -> DataFrame:
    """Contacts called by two or more reps, with the rep holding most of their calls."""
    per_pair = (calls.where(F.col("contact_id").isNotNull())
                .groupBy("contact_id", "rep").agg(F.count("*").alias("n")))
    return (per_pair.groupBy("contact_id")
            .agg(F.count("*").alias("reps"),
                 F.sum("n").alias("visits"),
                 F.min(F.struct(F.negative(F.col("n")), F.col("rep")))["rep"].alias("top_rep"))
            .where(F.col("reps") >= 2)
            .select("contact_id", "reps", F.col("visits").cast("bigint"), "top_rep"))


def successful_visits(calls: DataFrame) -> DataFrame:
    """Calls whose current version connected."""
    return calls.where(_is_reached()).select(
        "visit_id", "rep", "contact_id", "contact_name", "specialty", "product",
        "visit_date_raw", "activity_time", "dial_sec", "talk_sec", "exported_at")


def fill_missing(calls: DataFrame) -> DataFrame:
    """Dialling and talk times with null or NaN replaced by 0.0; outcome untouched."""
    def missing(c: str) -> F.Column:
        return F.col(c).isNull() | F.isnan(F.col(c))
    return calls.select(
        "visit_id", "outcome",
        F.when(missing("dial_sec"), F.lit(0.0)).otherwise(F.col("dial_sec")).alias("dial_sec"),
        F.when(missing("talk_sec"), F.lit(0.0)).otherwise(F.col("talk_sec")).alias("talk_sec"),
        (missing("dial_sec").cast("int") + missing("talk_sec").cast("int")).alias("filled"))


def null_audit(log: DataFrame) -> DataFrame:
    """Per column of the raw log: null count, NaN count (double columns) and a flag."""
    double_cols = {f.name for f in log.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = []
    for name in log.columns:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        nan = F.count_if(F.isnan(F.col(name))) if name in double_cols else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"{name}__nans"))
    wide = log.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"),
                              F.col(f"{n}__nulls").alias("nulls"),
                              F.col(f"{n}__nans").alias("nans")) for n in log.columns])
    return (wide.select(F.inline(rows))
            .withColumn("has_missing", (F.col("nulls") + F.col("nans")) > 0))


def approx_contacts_per_rep(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct contact ids per rep (1% relative error)."""
    return (calls.groupBy("rep")
            .agg(F.approx_count_distinct("contact_id", rsd).cast("bigint").alias("contacts_est")))


QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of dial time and of connected talk time."""
    def clean(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))
    values = (calls.where(clean("dial_sec"))
              .select(F.lit("dial_sec").alias("measure"), F.col("dial_sec").alias("value"))
              .unionByName(calls.where(clean("talk_sec") & _is_reached())
                           .select(F.lit("talk_sec").alias("measure"), F.col("talk_sec").alias("value"))))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = (values.groupBy("measure")
           .agg(F.count("*").alias("n"),
                F.percentile_approx("value", qs, accuracy).alias("vals")))
    return est.select("measure", "n", F.posexplode("vals").alias("i", "value")).select(
        "measure", F.element_at(qs, F.col("i") + 1).alias("q"), "n", "value")


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per call month: rows, rows later than 7 and 30 days, and the longest delay."""
    dated = with_calendar(log).where(F.col("visit_date").isNotNull())
    start = F.col("visit_date").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", start, F.col("exported_at")) / F.lit(86400e6)
    return (dated.withColumn("delay_days", delay)
            .groupBy(F.date_format("visit_date", "yyyy-MM").alias("call_month"))
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("delay_days") > 7).alias("late_7d"),
                 F.count_if(F.col("delay_days") > 30).alias("late_30d"),
                 F.max("delay_days").alias("max_delay_days")))


def duplicate_visits(log: DataFrame) -> DataFrame:
    """visit_ids with several log rows: copies, versions, whether content changed."""
    content = [c for c in log.columns if c not in ("visit_id", "exported_at", "source_file", "source_row")]
    # Distinct structs treat null as equal to null and NaN as equal to NaN.
    fingerprint = F.struct(*content)
    return (log.groupBy("visit_id")
            .agg(F.count("*").alias("copies"),
                 F.count_distinct("exported_at").alias("versions"),
                 F.count_distinct(fingerprint).alias("_contents"),
                 F.max_by("outcome", "exported_at").alias("latest_outcome"))
            .where(F.col("copies") >= 2)
            .select("visit_id", "copies", "versions", (F.col("_contents") > 1).alias("changed"),
                    "latest_outcome"))


# DuckDB statements of the same reports over ``cur`` (current calls),
# ``dated`` (current calls with calendar columns) or ``call_log`` (raw rows).
_REACHED_SQL = "CAST(sum(CASE WHEN outcome = 'reached' THEN 1 ELSE 0 END) AS BIGINT)"

CONTACT_STATS_SQL = f"""SELECT contact_name, count(*) AS visits, {_REACHED_SQL} AS successes,
  {_REACHED_SQL} / count(*) AS success_rate
FROM cur GROUP BY contact_name"""

CONTACT_STATS_BY_ID_SQL = f"""SELECT contact_id, count(*) AS visits, {_REACHED_SQL} AS successes,
  {_REACHED_SQL} / count(*) AS success_rate,
  count(DISTINCT contact_name) AS names, count(DISTINCT rep) AS reps
FROM cur WHERE contact_id IS NOT NULL GROUP BY contact_id"""

SINGLE_VISIT_CONTACTS_SQL = """SELECT
  (SELECT count(*) FROM (SELECT contact_name FROM cur GROUP BY 1 HAVING count(*) = 1)) AS by_name,
  (SELECT count(*) FROM (SELECT contact_id FROM cur WHERE contact_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)) AS by_id"""

VISITS_BY_REP_SQL = f"""SELECT rep, count(*) AS visits, {_REACHED_SQL} AS successes,
  count(DISTINCT contact_id) AS contacts FROM cur GROUP BY rep"""

_WEEKDAYS_SQL = """days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'),
  (3, 'Thursday'), (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_idx, week_day))"""

VISITS_BY_WEEKDAY_SQL = f"""WITH {_WEEKDAYS_SQL}
SELECT CAST(d.day_idx AS INT) AS day_idx, d.week_day,
  CAST(count(x.visit_id) AS BIGINT) AS visits
FROM days d LEFT JOIN dated x ON x.day_idx = d.day_idx GROUP BY 1, 2"""

SUCCESSES_BY_WEEKDAY_SQL = f"""WITH {_WEEKDAYS_SQL}
SELECT CAST(d.day_idx AS INT) AS day_idx, d.week_day,
  CAST(count(CASE WHEN x.outcome = 'reached' THEN 1 END) AS BIGINT) AS successes
FROM days d LEFT JOIN dated x ON x.day_idx = d.day_idx GROUP BY 1, 2"""

MAX_DURATIONS_SQL = """SELECT max(CASE WHEN NOT isnan(dial_sec) THEN dial_sec END) AS max_dial_sec,
  max(CASE WHEN NOT isnan(talk_sec) THEN talk_sec END) AS max_talk_sec FROM cur"""

WORKING_HOURS_SQL = """SELECT rep, false AS is_total, min(activity_minute) AS earliest_minute,
  max(activity_minute) AS latest_minute FROM dated GROUP BY rep
UNION ALL
SELECT NULL, true, min(activity_minute), max(activity_minute) FROM dated"""

MAX_REP_LOAD_SQL = """WITH per_rep AS (SELECT rep, count(*) AS n FROM cur GROUP BY rep)
SELECT max(n) AS max_visits, arg_min(rep, rep) FILTER (WHERE n = (SELECT max(n) FROM per_rep)) AS rep,
  count(*) FILTER (WHERE n = (SELECT max(n) FROM per_rep)) AS reps_at_max FROM per_rep"""

REP_WEEKDAY_MATRIX_SQL = """SELECT rep,
  count(*) FILTER (WHERE day_idx = 0) AS monday, count(*) FILTER (WHERE day_idx = 1) AS tuesday,
  count(*) FILTER (WHERE day_idx = 2) AS wednesday, count(*) FILTER (WHERE day_idx = 3) AS thursday,
  count(*) FILTER (WHERE day_idx = 4) AS friday, count(*) FILTER (WHERE day_idx = 5) AS saturday,
  count(*) FILTER (WHERE day_idx = 6) AS sunday, count(*) FILTER (WHERE day_idx IS NULL) AS no_date
FROM dated GROUP BY rep"""

CLASS_BALANCE_SQL = """SELECT outcome, count(*) AS calls, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY outcome"""

LOG_SUMMARY_SQL = """SELECT (SELECT count(*) FROM call_log) AS raw_rows, count(*) AS calls,
  count(DISTINCT rep) AS reps, count(DISTINCT contact_name) AS contact_names,
  count(DISTINCT contact_id) AS contact_ids FROM cur"""

NAMESAKE_CONTACTS_SQL = """SELECT contact_name, count(DISTINCT contact_id) AS contact_ids, count(*) AS visits,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM cur c2 WHERE c2.contact_name = c.contact_name
     AND c2.contact_id IS NOT NULL GROUP BY c2.contact_id)) / count(*) AS top_id_share
FROM cur c GROUP BY contact_name HAVING count(DISTINCT contact_id) >= 2"""

CONTACTS_WITH_SEVERAL_REPS_SQL = """WITH pairs AS (
  SELECT contact_id, rep, count(*) AS n FROM cur WHERE contact_id IS NOT NULL GROUP BY 1, 2)
SELECT contact_id, count(*) AS reps, CAST(sum(n) AS BIGINT) AS visits,
  arg_min(rep, (-n, rep)) AS top_rep
FROM pairs GROUP BY contact_id HAVING count(*) >= 2"""

SUCCESSFUL_VISITS_SQL = """SELECT visit_id, rep, contact_id, contact_name, specialty, product,
  visit_date_raw, activity_time, dial_sec, talk_sec, exported_at FROM cur WHERE outcome = 'reached'"""

FILL_MISSING_SQL = """SELECT visit_id, outcome,
  CASE WHEN dial_sec IS NULL OR isnan(dial_sec) THEN 0.0 ELSE dial_sec END AS dial_sec,
  CASE WHEN talk_sec IS NULL OR isnan(talk_sec) THEN 0.0 ELSE talk_sec END AS talk_sec,
  CAST((CASE WHEN dial_sec IS NULL OR isnan(dial_sec) THEN 1 ELSE 0 END)
     + (CASE WHEN talk_sec IS NULL OR isnan(talk_sec) THEN 1 ELSE 0 END) AS INT) AS filled
FROM cur"""

NULL_AUDIT_SQL = """WITH counts AS (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE visit_id IS NULL) AS visit_id, count(*) FILTER (WHERE rep IS NULL) AS rep,
    count(*) FILTER (WHERE contact_id IS NULL) AS contact_id,
    count(*) FILTER (WHERE contact_name IS NULL) AS contact_name,
    count(*) FILTER (WHERE specialty IS NULL) AS specialty, count(*) FILTER (WHERE product IS NULL) AS product,
    count(*) FILTER (WHERE visit_date_raw IS NULL) AS visit_date_raw,
    count(*) FILTER (WHERE activity_time IS NULL) AS activity_time,
    count(*) FILTER (WHERE outcome IS NULL) AS outcome, count(*) FILTER (WHERE dial_sec IS NULL) AS dial_sec,
    count(*) FILTER (WHERE talk_sec IS NULL) AS talk_sec, count(*) FILTER (WHERE call_type IS NULL) AS call_type,
    count(*) FILTER (WHERE note IS NULL) AS note, count(*) FILTER (WHERE source_file IS NULL) AS source_file,
    count(*) FILTER (WHERE source_row IS NULL) AS source_row,
    count(*) FILTER (WHERE exported_at IS NULL) AS exported_at FROM call_log)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls),
nans AS (SELECT 'dial_sec' AS column_name, count(*) FILTER (WHERE isnan(dial_sec)) AS nans FROM call_log
  UNION ALL SELECT 'talk_sec', count(*) FILTER (WHERE isnan(talk_sec)) FROM call_log)
SELECT c.column_name, CAST(c.nulls AS BIGINT) AS nulls, CAST(coalesce(n.nans, 0) AS BIGINT) AS nans,
  c.nulls + coalesce(n.nans, 0) > 0 AS has_missing
FROM counts c LEFT JOIN nans n USING (column_name)"""

LATE_ARRIVALS_SQL = """SELECT strftime(visit_date, '%Y-%m') AS call_month, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(exported_at) - epoch_us(CAST(visit_date AS TIMESTAMP)) > 7 * 86400000000) AS late_7d,
  count(*) FILTER (WHERE epoch_us(exported_at) - epoch_us(CAST(visit_date AS TIMESTAMP)) > 30 * 86400000000) AS late_30d,
  max((epoch_us(exported_at) - epoch_us(CAST(visit_date AS TIMESTAMP))) / 86400000000.0) AS max_delay_days
FROM dated WHERE visit_date IS NOT NULL GROUP BY 1"""

DUPLICATE_VISITS_SQL = """SELECT visit_id, count(*) AS copies, count(DISTINCT exported_at) AS versions,
  count(DISTINCT (rep, contact_id, contact_name, specialty, product, visit_date_raw, activity_time, outcome,
                  dial_sec, talk_sec, call_type, note)) > 1 AS changed,
  first(outcome ORDER BY exported_at DESC) AS latest_outcome
FROM call_log GROUP BY visit_id HAVING count(*) >= 2"""
