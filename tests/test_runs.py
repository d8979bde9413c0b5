"""Queries that write tables keep out of each other's way; schedule rules are checked on broken schedules."""

from reachgrid.operators import candidates
from reachgrid.plans import scheduling
from reachgrid.plans.scheduling import validate_schedule


def test_validation_finds_each_broken_rule(spark):
    grid = candidates.slot_grid(spark)
    slots = {(r.day_idx, r.slot_idx): r for r in grid.collect()}
    calls = spark.createDataFrame([(1, 10, "a"), (2, 20, "a"), (3, 30, "a")], "visit_id long, contact_id long, rep string")

    def violations(*rows):
        rows = [(v, c, rep, d, s, slots[d, s].week_day, slots[d, s].slot_minute if on_grid else -1.0) for v, c, rep, d, s, on_grid in rows]
        schedule = spark.createDataFrame(rows, "visit_id long, contact_id long, rep string, day_idx int, slot_idx int, week_day string, slot_minute double")
        return {r["check"]: r.violations for r in validate_schedule(schedule, calls, grid).collect()}

    good = [(1, 10, "a", 0, 0, True), (2, 20, "a", 0, 1, True), (3, 30, "a", 0, 2, True)]
    assert set(violations(*good).values()) == {0}
    assert violations(*good, (1, 10, "a", 1, 0, True))["contact_twice"] == 1
    assert violations(*good[:2], (3, 30, "a", 0, 1, True))["rep_slot_twice"] == 1
    assert violations(*good[:2], (9, 30, "a", 0, 2, True))["unknown_call"] == 1
    assert violations(*good[:2], (3, 30, "a", 0, 2, False))["off_grid"] == 1
    # Two bookings in one slot leave all other slots free for contact 30.
    assert violations((1, 10, "a", 0, 0, True), (2, 20, "a", 0, 0, True))["bookable_left"] == len(slots) - 1


def test_top_candidates_with_many_equal_calls(spark):
    # 3,000 made-up calls tie, so contact, rep and slot decide the order.
    bases = spark.range(3000).selectExpr("id as visit_id", "2999 - id as contact_id", "'a' as rep", "0D as base", "0L as base_i")
    gains = spark.range(4).selectExpr("cast(id as int) as day_idx", "'Monday' as week_day", "0 as slot_idx", "0D as slot_minute",
                                      "0D as gain", "0L as gain_i", "cast(id + 1 as int) as rank")
    rows = candidates.top_candidates(bases, gains, 10).orderBy("rank").collect()
    assert [(r.contact_id, r.day_idx) for r in rows] == [(i // 4, i % 4) for i in range(10)]
