"""Report jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

They read the call log from ``data_dir``, keep the current version of each
call where the report is about calls, and run one profile operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgrid.operators import calendar_ops, profile
from reachgrid.sources.call_log import load_current_calls, read_call_log, table_path


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_call_log(spark, table_path(data_dir, "call_log"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw log, repeats included."""
    return profile.null_audit(_log(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calls with missing dial and talk times set to 0.0."""
    return profile.fill_missing(load_current_calls(spark, data_dir))


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired call date of every current call."""
    return calendar_ops.repair_dates(load_current_calls(spark, data_dir))


def repair_dates_day28(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal day-28 repair of every current call's date."""
    return calendar_ops.repair_dates_day28(load_current_calls(spark, data_dir))


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts that are not valid as written."""
    return calendar_ops.invalid_dates(load_current_calls(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, weekday and minute of day of every current call."""
    return calendar_ops.calendar_features(load_current_calls(spark, data_dir))


def successful_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calls that connected."""
    return profile.successful_visits(load_current_calls(spark, data_dir))


def namesake_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact names shared by several contact ids."""
    return profile.namesake_contacts(load_current_calls(spark, data_dir))


def contacts_with_several_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts called by more than one rep."""
    return profile.contacts_with_several_reps(load_current_calls(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calls per outcome value."""
    return profile.class_balance(load_current_calls(spark, data_dir))


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size summary of the log."""
    return profile.log_summary(_log(spark, data_dir), load_current_calls(spark, data_dir))


def contact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and reach share per contact name, most called first."""
    return profile.contact_stats(load_current_calls(spark, data_dir))


def contact_stats_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and reach share per contact id."""
    return profile.contact_stats_by_id(load_current_calls(spark, data_dir))


def single_visit_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts called exactly once, by name and by id."""
    return profile.single_visit_contacts(load_current_calls(spark, data_dir))


def visits_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and connected calls per rep."""
    return profile.visits_by_rep(load_current_calls(spark, data_dir))


def visits_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per weekday."""
    return profile.visits_by_weekday(load_current_calls(spark, data_dir))


def successes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected calls per weekday."""
    return profile.successes_by_weekday(load_current_calls(spark, data_dir))


def max_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest dial and talk time."""
    return profile.max_durations(load_current_calls(spark, data_dir))


def working_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest call minute per rep and overall."""
    return profile.working_hours(load_current_calls(spark, data_dir))


def max_rep_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of the busiest rep."""
    return profile.max_rep_load(load_current_calls(spark, data_dir))


def rep_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of each rep on each weekday."""
    return profile.rep_weekday_matrix(load_current_calls(spark, data_dir))


def approx_contacts_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contacts per rep."""
    return profile.approx_contacts_per_rep(load_current_calls(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of dial and connected talk time."""
    return profile.approx_duration_quantiles(load_current_calls(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late log rows arrive after the call, per call month."""
    return profile.late_arrivals(_log(spark, data_dir))


def duplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """visit_ids with several log rows."""
    return profile.duplicate_visits(_log(spark, data_dir))


def rep_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rep's current calls that connected."""
    return profile.rep_success_rates(load_current_calls(spark, data_dir))


def month_of_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calls and reach rate per calendar month."""
    return profile.month_of_year_effect(load_current_calls(spark, data_dir))
