"""Per-call model features: contact statistics, calendar columns and the label.

The contact statistics are frequency and target-rate encodings keyed by the
exact contact name.  They are computed as a grouped aggregate (combined
map-side) and joined back, rather than as a window, so a contact holding a
large share of the rows is never sorted in one task.  The aggregate is written as a
table first: only then can adaptive execution split that contact's join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachgrid.operators.calendar_ops import with_calendar
from reachgrid.sources.call_log import MISSED, REACHED
from reachgrid.sources.tables import stored

FEATURE_COLUMNS = ["rep", "activity_minute", "n_visits", "success_rate", "specialty", "product", "week_day"]
NUMERIC_FEATURES = ["activity_minute", "n_visits", "success_rate"]
CATEGORICAL_FEATURES = ["rep", "specialty", "product", "week_day"]


def reached_flag() -> F.Column:
    """1 for a connected call, 0 otherwise (null outcome included)."""
    return F.when(F.col("outcome") == F.lit(REACHED), 1).otherwise(0)


def name_stats(calls: DataFrame, key: str = "contact_name") -> DataFrame:
    """(key, n_visits, successes, success_rate) over the given calls, own outcomes included."""
    return (calls.groupBy(key)
            .agg(F.count("*").alias("n_visits"), F.sum(reached_flag()).cast("bigint").alias("successes"))
            .withColumn("success_rate", F.col("successes") / F.col("n_visits")))


def with_contact_stats(calls: DataFrame, key: str = "contact_name") -> DataFrame:
    """Add n_visits and success_rate of each call's contact, computed over ``calls``."""
    stats = stored(name_stats(calls, key).select(key, "n_visits", "success_rate"), "contact_stats")
    return calls.join(stats, key, "left")


def label_column(positive: str = REACHED, negative: str = MISSED) -> F.Column:
    """1.0 for the positive outcome, 0.0 for the negative one, null otherwise."""
    return (F.when(F.col("outcome") == F.lit(positive), F.lit(1.0))
            .when(F.col("outcome") == F.lit(negative), F.lit(0.0)))


def frequency_encode(calls: DataFrame) -> DataFrame:
    """Each call with its contact name's number of calls."""
    return with_contact_stats(calls).select("visit_id", "contact_name", "n_visits")


def target_rate_encode(calls: DataFrame) -> DataFrame:
    """Each call with its contact name's share of connected calls, own outcome included."""
    return with_contact_stats(calls).select("visit_id", "contact_name", "success_rate")


def label_encode(calls: DataFrame, positive: str = REACHED, negative: str = MISSED) -> DataFrame:
    """Calls with a known outcome and their 1.0 / 0.0 label; other outcomes are left out."""
    return (calls.withColumn("label", label_column(positive, negative))
            .where(F.col("label").isNotNull())
            .select("visit_id", "outcome", "label"))


def feature_table(calls: DataFrame) -> DataFrame:
    """Every call projected to the seven model features and the label, missing values kept."""
    return (with_calendar(with_contact_stats(calls))
            .withColumn("label", label_column())
            .select("visit_id", *FEATURE_COLUMNS, "label"))


def build_features(calls: DataFrame) -> DataFrame:
    """The model's feature rows: calls with a known outcome, date, minute and specialty.

    Contact statistics are taken over all calls before the filter, as the
    model was designed (the rate includes the row's own outcome).
    """
    return (with_calendar(with_contact_stats(calls))
            .withColumn("label", label_column())
            .where(F.col("label").isNotNull() & F.col("visit_date").isNotNull()
                   & F.col("activity_minute").isNotNull() & F.col("specialty").isNotNull())
            .select("visit_id", "contact_id", "contact_name", "rep", "activity_minute",
                    "n_visits", "success_rate", "specialty", "product", "week_day", "label"))


def attach_contact_stats(calls: DataFrame, cutoff: str = "2024-07-01") -> DataFrame:
    """Leak-free contact features: statistics of calls dated before ``cutoff``
    attached to calls dated on or after it (0 and 0.0 for unseen names)."""
    dated = with_calendar(calls).where(F.col("visit_date").isNotNull())
    cut = F.to_date(F.lit(cutoff))
    history = stored(name_stats(dated.where(F.col("visit_date") < cut)), "contact_history")
    later = dated.where(F.col("visit_date") >= cut).select("visit_id", "contact_name")
    return (later.join(history, "contact_name", "left")
            .select("visit_id", "contact_name",
                    F.coalesce(F.col("n_visits"), F.lit(0)).cast("bigint").alias("prior_visits"),
                    F.coalesce(F.col("success_rate"), F.lit(0.0)).alias("prior_success_rate")))


def with_past(rows: DataFrame, dated: DataFrame, key: str, calls: str, rate: str) -> DataFrame:
    """Add the number of calls of the row's ``key`` on earlier days, and the share of them that connected.

    Calls are first counted per key and day, so a running sum sees one row a day
    however many calls a key has. Keys without earlier calls get 0 and 0.0.
    """
    before = Window.partitionBy(key).orderBy("visit_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = dated.where(F.col("visit_date").isNotNull()).groupBy(key, "visit_date").agg(
        F.count("*").alias("n"), F.sum(reached_flag()).alias("reached"))
    past = stored(daily.select(key, "visit_date", F.sum("n").over(before).alias(calls),
                               (F.sum("reached").over(before) / F.sum("n").over(before)).alias(rate)), "past")
    return rows.join(past, [key, "visit_date"], "left").withColumns({
        calls: F.coalesce(calls, F.lit(0)).cast("long"), rate: F.coalesce(rate, F.lit(0.0))})


def build_leak_free_features(calls: DataFrame) -> DataFrame:
    """The model's feature rows with statistics of each call's past only, the rep's reach rate and the month."""
    # Written once, as the rows and both histories start from the dated calls.
    dated = stored(with_calendar(calls).withColumn("label", label_column()).select(
        "visit_id", "visit_date", "contact_id", "contact_name", "rep", "activity_minute", "specialty", "product", "week_day", "outcome", "label"), "dated_calls")
    rows = dated.where(F.col("label").isNotNull() & F.col("visit_date").isNotNull()
                       & F.col("activity_minute").isNotNull() & F.col("specialty").isNotNull())
    rows = with_past(rows, dated, "contact_name", "prior_visits", "prior_success_rate")
    rows = with_past(rows, dated, "rep", "rep_prior_calls", "rep_prior_success_rate")
    return rows.select("visit_id", "visit_date", "contact_id", "contact_name", "rep", "activity_minute", "prior_visits",
                       "prior_success_rate", "rep_prior_calls", "rep_prior_success_rate", "specialty", "product", "week_day",
                       F.month("visit_date").alias("month"), "label")


_STATS_SQL = """stats AS (SELECT contact_name, count(*) AS n_visits,
  CAST(sum(CASE WHEN outcome = 'reached' THEN 1 ELSE 0 END) AS BIGINT) AS successes FROM cur GROUP BY 1)"""

FREQUENCY_ENCODE_SQL = f"""WITH {_STATS_SQL}
SELECT c.visit_id, c.contact_name, s.n_visits FROM cur c JOIN stats s USING (contact_name)"""

TARGET_RATE_ENCODE_SQL = f"""WITH {_STATS_SQL}
SELECT c.visit_id, c.contact_name, s.successes / s.n_visits AS success_rate
FROM cur c JOIN stats s USING (contact_name)"""

LABEL_ENCODE_SQL = """SELECT visit_id, outcome, CASE WHEN outcome = 'reached' THEN 1.0 ELSE 0.0 END AS label
FROM cur WHERE outcome IN ('reached', 'missed')"""

FEATURE_TABLE_SQL = f"""WITH {_STATS_SQL}
SELECT d.visit_id, d.rep, d.activity_minute, s.n_visits, s.successes / s.n_visits AS success_rate,
  d.specialty, d.product, d.week_day,
  CASE WHEN d.outcome = 'reached' THEN 1.0 WHEN d.outcome = 'missed' THEN 0.0 END AS label
FROM dated d JOIN stats s USING (contact_name)"""

BUILD_FEATURES_SQL = f"""WITH {_STATS_SQL}
SELECT d.visit_id, d.contact_id, d.contact_name, d.rep, d.activity_minute, s.n_visits,
  s.successes / s.n_visits AS success_rate, d.specialty, d.product, d.week_day,
  CASE WHEN d.outcome = 'reached' THEN 1.0 ELSE 0.0 END AS label
FROM dated d JOIN stats s USING (contact_name)
WHERE d.outcome IN ('reached', 'missed') AND d.visit_date IS NOT NULL
  AND d.activity_minute IS NOT NULL AND d.specialty IS NOT NULL"""

ATTACH_CONTACT_STATS_SQL = """WITH hist AS (
  SELECT contact_name, count(*) AS n, sum(CASE WHEN outcome = 'reached' THEN 1 ELSE 0 END) AS s
  FROM dated WHERE visit_date < DATE '2024-07-01' GROUP BY 1)
SELECT d.visit_id, d.contact_name, CAST(coalesce(h.n, 0) AS BIGINT) AS prior_visits,
  coalesce(h.s / h.n, 0.0) AS prior_success_rate
FROM dated d LEFT JOIN hist h USING (contact_name) WHERE d.visit_date >= DATE '2024-07-01'"""


def feature_rows_sql(body: str) -> str:
    """A DuckDB statement whose ``body`` reads the feature rows as ``feat``."""
    from reachgrid.sources.call_log import calls_sql

    return calls_sql(f"WITH feat AS ({BUILD_FEATURES_SQL}) SELECT * FROM ({body}) AS q")
