"""Greedy booking: both distributed algorithms equal a sequential greedy scan."""

from __future__ import annotations

import pathlib
import random

import pytest
from reachgrid.operators.candidates import score_candidates

PAIR_SCHEMA = "contact_id long, rep string, visit_id long, base double, base_i long"
GAIN_SCHEMA = "day_idx int, week_day string, slot_idx int, slot_minute double, gain double, gain_i long, rank int"
CAND_SCHEMA = "contact_id long, rep string, day_idx int, slot_idx int, visit_id long, key long, logit double"


def gains_frame(spark, gains):
    ranked = sorted(range(len(gains)), key=lambda i: (-gains[i], i))
    rows = [(0, "Monday", i, 480.0 + i, float(g), int(g), ranked.index(i) + 1) for i, g in enumerate(gains)]
    return spark.createDataFrame(rows, GAIN_SCHEMA)


def sequential(cands):
    """The literal rule: best first, skip when the contact or rep slot is taken."""
    order = sorted(cands, key=lambda c: (-c[5], c[0], c[1], c[2], c[3], c[4]))
    done_c, done_s, out = set(), set(), set()
    for c in order:
        if c[0] in done_c or (c[1], c[2], c[3]) in done_s:
            continue
        done_c.add(c[0])
        done_s.add((c[1], c[2], c[3]))
        out.add((c[0], c[1], c[3]))
    return out


def candidates_of(pairs, gains):
    return [(c, r, 0, s, v, b + g, float(b + g)) for c, r, v, b in pairs for s, g in enumerate(gains)]


def updated_plainly(old, pairs, gains):
    """Keep bookings whose contact and rep still have a call, then scan the rest best first."""
    known = {(c, r) for c, r, _, _ in pairs}
    kept = {(c, r, s) for c, r, s in old if (c, r) in known}
    contacts, slots = {c for c, _, _ in kept}, {(r, s) for _, r, s in kept}
    free = [x for x in candidates_of(pairs, gains) if x[0] not in contacts and (x[1], x[3]) not in slots]
    now, before = kept | sequential(free), {c for c, _, _ in old}
    status = lambda b: "kept" if b in kept else "moved" if b[0] in before else "new"
    return {(*b, status(b)) for b in now} | {(*b, "dropped") for b in old if b[0] not in {c for c, _, _ in now}}


def test_equal_scores_are_written_side_by_side(spark, scratch):
    from pyspark.sql import functions as F

    from reachgrid.operators import candidates

    calls = spark.range(6_000).select(F.col("id").alias("visit_id"), F.col("id").alias("contact_id"), F.lit("A").alias("rep"),
                                      F.sqrt(F.pmod(F.xxhash64("id"), F.lit(500)).cast("double")).alias("base"), F.lit(0).cast("long").alias("base_i"))
    gains = gains_frame(spark, list(range(200))).withColumn("gain", F.sin("gain"))
    size = {}
    for name, rows in (("as_given", calls), ("ordered", candidates.by_base(calls))):
        path = f"{scratch}/{name}"
        candidates.score_candidates(rows, gains).select("visit_id", "slot_idx", "logit", "probability").write.parquet(path)
        assert spark.read.parquet(path).distinct().count() == 6_000 * 200
        size[name] = sum(f.stat().st_size for f in pathlib.Path(path).glob("*.parquet"))
    assert size["ordered"] < size["as_given"] / 2
