"""Date repair, minutes, weekday counts and profiles on the hand-worked log and the odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import HAND_LOG, call_rows, duckdb_rows, rows

from reachgrid.operators import calendar_ops, profile
from reachgrid.operators.profile import (
    CONTACT_STATS_SQL,
    MAX_REP_LOAD_SQL,
    NULL_AUDIT_SQL,
    REP_WEEKDAY_MATRIX_SQL,
    VISITS_BY_WEEKDAY_SQL,
    WORKING_HOURS_SQL,
)
from reachgrid.plans import reports
from reachgrid.sources.call_log import calls_sql, current_calls


@pytest.fixture()
def hand(spark):
    return call_rows(spark, HAND_LOG)


def test_repair_dates_clamp_and_day28(hand):
    got = {r["visit_id"]: r for r in calendar_ops.repair_dates(hand).collect()}
    assert got[2]["visit_date"] == dt.date(2023, 2, 28) and got[2]["moved"]
    assert got[5]["visit_date"] == dt.date(2023, 3, 15) and not got[5]["moved"]
    day28 = {r["visit_id"]: r["visit_date"] for r in calendar_ops.repair_dates_day28(hand).collect()}
    assert day28[2] == dt.date(2023, 2, 28)
    assert day28[5] == dt.date(2023, 3, 28)
    assert day28[1] == dt.date(2023, 2, 27)


def test_odd_date_and_time_texts(spark):
    texts = [(1, "31.04.2024", "8:05"), (2, "0000-00-00", "24:00:00"), (3, "n/a", "07:59:60"),
             (4, "", None), (5, None, "19:23:59"), (6, "2023/13/45", "x"), (7, "2024-02-29 00:00:00", "23:59")]
    records = [(i, "A", i, "N", "S", "P", d, t, "missed", 1.0, 1.0) for i, d, t in texts]
    got = {r["visit_id"]: r for r in calendar_ops.calendar_features(call_rows(spark, records)).collect()}
    assert got[1]["visit_date"] == dt.date(2024, 4, 30) and got[1]["week_day"] == "Tuesday"
    assert got[1]["activity_minute"] == 485
    assert all(got[i]["visit_date"] is None for i in (2, 3, 4, 5, 6))
    assert got[2]["activity_minute"] is None and got[3]["activity_minute"] is None
    assert got[5]["activity_minute"] == 1163
    assert got[7]["visit_date"] == dt.date(2024, 2, 29) and got[7]["day_idx"] == 3


def test_a_filter_on_dates_matches_each_pattern_once(hand):
    dated = calendar_ops.with_calendar(hand).where("visit_date is not null and activity_minute is not null")
    plan = dated.select("visit_id")._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("RLIKE") <= 3  # two patterns of dates and one of times
    assert dated.count() == 6


def test_minutes_and_weekdays(hand):
    minutes = {r["visit_id"]: r["activity_minute"] for r in calendar_ops.calendar_features(hand).collect()}
    assert [minutes[i] for i in range(1, 7)] == [480, 510, 1163, 720, 555, 600]
    assert [r["visits"] for r in profile.visits_by_weekday(hand).collect()] == [2, 1, 2, 0, 1, 0, 0]
    assert [r["successes"] for r in profile.successes_by_weekday(hand).collect()] == [1, 0, 0, 0, 1, 0, 0]


def test_contact_stats_and_single_visits(hand):
    stats = {r["contact_name"]: (r["visits"], r["success_rate"]) for r in profile.contact_stats(hand).collect()}
    assert stats == {"N1": (3, pytest.approx(1 / 3)), "N2": (1, 1.0), "N3": (2, 0.0)}
    single = profile.single_visit_contacts(hand).collect()[0]
    assert (single["by_name"], single["by_id"]) == (1, 3)


def test_working_hours_and_null_audit(hand):
    hours = {(r["rep"], r["is_total"]): (r["earliest_minute"], r["latest_minute"])
             for r in profile.working_hours(hand).collect()}
    assert hours == {("A", False): (480, 555), ("B", False): (600, 1163), (None, True): (480, 1163)}
    flagged = {r["column_name"] for r in profile.null_audit(hand).collect() if r["has_missing"]}
    assert flagged == {"talk_sec", "note"}


def test_current_version_wins(spark):
    old = dt.datetime(2024, 1, 1)
    new = dt.datetime(2024, 2, 1)
    records = [
        (1, "A", 1, "N", "S", "P", "2024-01-01", "09:00:00", "reached", 1.0, 5.0, old),
        (1, "A", 1, "N", "S", "P", "2024-01-01", "09:00:00", "missed", 1.0, 0.0, new),
        (1, "A", 1, "N", "S", "P", "2024-01-01", "09:00:00", "missed", 1.0, 0.0, new),
        (2, "A", 1, "N", "S", "P", "2024-01-01", "09:00:00", "reached", 1.0, 5.0, old),
    ]
    calls = current_calls(call_rows(spark, records))
    assert rows(calls.select("visit_id", "outcome")) == [(1, "missed"), (2, "reached")]
    assert [r["visit_id"] for r in profile.successful_visits(calls).collect()] == [2]


@pytest.mark.parametrize("name,sql", [
    ("contact_stats", calls_sql(CONTACT_STATS_SQL)),
    ("visits_by_weekday", calls_sql(VISITS_BY_WEEKDAY_SQL)),
    ("working_hours", calls_sql(WORKING_HOURS_SQL)),
    ("max_rep_load", calls_sql(MAX_REP_LOAD_SQL)),
    ("rep_weekday_matrix", calls_sql(REP_WEEKDAY_MATRIX_SQL)),
    ("null_audit", NULL_AUDIT_SQL),
])
def test_reports_match_duckdb_on_odd_tables(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    job = getattr(reports, name)
    assert rows(job(spark, odd)) == duckdb_rows(odd, sql)


def test_reports_match_duckdb_small(spark, small_dir):
    assert rows(reports.contact_stats(spark, small_dir)) == duckdb_rows(small_dir, calls_sql(CONTACT_STATS_SQL))


def test_name_variants_laws(spark):
    import unicodedata

    from pyspark.sql import functions as F

    from reachgrid.functions.names import normalize_name, normalize_text

    # Made-up contact names: one person spelled four ways.
    nfc = "Dr. Gül Şahin"
    spellings = [nfc, unicodedata.normalize("NFD", nfc), "  DR. GÜL ŞAHIN ", "Dr.  Gül   Şahin"]
    assert len({normalize_text(s) for s in spellings}) == 1
    # No locale rules: dotless and dotted i stay distinct, and I folds to i.
    assert normalize_text("Işık") != normalize_text("Isik")
    assert normalize_text("IŞIK") == "işik"
    records = [(i + 1, "A", 100 + (i % 2), s, "S", "P", "2024-01-01", "09:00:00", "missed", 1.0, 0.0)
               for i, s in enumerate(spellings + ["Dr. Other"])]
    names = (call_rows(spark, records).select("contact_name").distinct()
             .withColumn("norm_name", normalize_name(F.col("contact_name"))))
    groups = {r["norm_name"]: r["k"] for r in names.groupBy("norm_name").agg(F.count("*").alias("k")).collect()}
    assert groups == {normalize_text(nfc): 4, "dr. other": 1}


def test_past_statistics_read_the_calls_once(spark):
    from reachgrid.operators import features

    looked_at = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            looked_at.add(batch.num_rows)
            yield batch

    log = call_rows(spark, HAND_LOG)
    rows = features.build_leak_free_features(log.coalesce(1).mapInArrow(watched, log.schema)).collect()
    assert {r["visit_id"] for r in rows} == {1, 2, 3, 4, 5, 6}
    assert looked_at.value == len(HAND_LOG)
