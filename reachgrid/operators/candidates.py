"""The weekly slot grid and the call x slot candidates the schedule chooses from.

A candidate pairs a logged call with a slot: the call's rep, product,
specialty and contact statistics are kept, its weekday and minute are
replaced by the slot's.  Under an additive model the candidate's logit is
``base(call) + gain(slot)``; ordering keys hold both parts as integers in
units of 1e-9, so sums and ties are exact and every call ranks the slots in
the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.functions.calendar import WEEK_DAYS
from reachgrid.operators.features import with_contact_stats
from reachgrid.operators.models import LinearModel, sigmoid

# Grid of the weekly schedule: 200 evenly spaced slots a day, both ends included,
# from minute 480 (08:00) to minute 1163 (19:23), the observed working day.
FIRST_MINUTE = 480
LAST_MINUTE = 1163
SLOTS_PER_DAY = 200
# Logits are compared in integer units of 1e-9 (nine decimals).
SCALE = 1_000_000_000


def slot_grid(spark: SparkSession, first: float = FIRST_MINUTE, last: float = LAST_MINUTE,
              per_day: int = SLOTS_PER_DAY) -> DataFrame:
    """(day_idx, week_day, slot_idx, slot_minute): 7 x ``per_day`` slots, Monday first."""
    names = F.array(*[F.lit(d) for d in WEEK_DAYS])
    step_den = max(per_day - 1, 1)
    return (spark.range(7 * per_day)
            .select((F.col("id") / per_day).cast("int").alias("day_idx"),
                    (F.col("id") % per_day).cast("int").alias("slot_idx"))
            .select("day_idx", F.element_at(names, F.col("day_idx") + 1).alias("week_day"), "slot_idx",
                    (F.lit(float(first)) + F.col("slot_idx") * F.lit(float(last - first)) / F.lit(float(step_den)))
                    .alias("slot_minute")))


def small_grid(spark: SparkSession) -> DataFrame:
    """Two slots a day, at the first and the last minute of the working day."""
    return slot_grid(spark, FIRST_MINUTE, LAST_MINUTE, 2)


def scaled(c: Column) -> Column:
    """A logit part as an exact integer in units of 1e-9."""
    return F.round(c * F.lit(float(SCALE))).cast("long")


def slot_gains(grid: DataFrame, model: LinearModel) -> DataFrame:
    """Grid with ``gain`` (slot weekday weight + minute weight x slot minute), ``gain_i`` and ``rank``.

    rank orders slots by gain descending, then day_idx, slot_idx.  The grid is
    a fixed-size dimension (7 x slots per day), ranked in one task.
    """
    gain = F.col("day_gain") + F.lit(model.numeric.get("activity_minute", 0.0)) * F.col("slot_minute")
    w = Window.orderBy(F.desc("gain_i"), "day_idx", "slot_idx")
    return (model.with_sum(grid, "day_gain", ["week_day"]).withColumn("gain", gain).drop("day_gain").withColumn("gain_i", scaled(F.col("gain")))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def call_bases(calls: DataFrame, model: LinearModel) -> DataFrame:
    """Current calls with a contact id, their contact statistics and ``base`` / ``base_i``.

    base is the logit without the slot's weekday and minute: intercept, rep,
    specialty and product weights and the contact statistics' weights.
    """
    # Contact statistics count every current call of the name, with or without an id.
    rows = with_contact_stats(calls).where(F.col("contact_id").isNotNull())
    rows = model.with_sum(rows, "base", ["rep", "specialty", "product", "n_visits", "success_rate"], model.intercept)
    return rows.withColumn("base_i", scaled(F.col("base")))


def expand_candidates(calls: DataFrame, grid: DataFrame) -> DataFrame:
    """Every call with a contact id paired with every slot (the grid is broadcast: fixed size)."""
    return (calls.where(F.col("contact_id").isNotNull())
            .select("visit_id", "contact_id", "rep")
            .crossJoin(F.broadcast(grid.select("day_idx", "week_day", "slot_idx", "slot_minute"))))


def by_base(bases: DataFrame) -> DataFrame:
    """Calls in the order of their base, over all tasks.

    Calls with the same base have the same score in every slot. Written side by side, these
    repeated scores take a fraction of the space.
    """
    tasks = int(bases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = bases.select("visit_id", "contact_id", "rep", "base", "base_i")
    return own.repartitionByRange(tasks, "base", "visit_id").sortWithinPartitions("base", "rep", "visit_id")


def score_candidates(bases: DataFrame, gains: DataFrame, *keep: str) -> DataFrame:
    """Every (call, slot) with logit = base + gain, its exact key and probability, and the call's columns ``keep``."""
    cand = bases.select("visit_id", "contact_id", "rep", "base", "base_i", *keep).crossJoin(
        F.broadcast(gains.select("day_idx", "week_day", "slot_idx", "slot_minute", "gain", "gain_i", "rank")))
    return (cand.withColumn("logit", F.col("base") + F.col("gain"))
            .withColumn("key", F.col("base_i") + F.col("gain_i"))
            .withColumn("probability", sigmoid(F.col("logit"))))


def order_struct() -> Column:
    """The schedule's total order as a struct to minimise: key desc, then contact, rep, day, slot, visit."""
    return F.struct(F.negative(F.col("key")).alias("neg_key"), F.col("contact_id"), F.col("rep"),
                    F.col("day_idx"), F.col("slot_idx"), F.col("visit_id"))


def top_candidates(bases: DataFrame, gains: DataFrame, k: int = 1000) -> DataFrame:
    """The k best candidates in the total order, without expanding every call to every slot.

    A candidate can only be among the best k if its call is among the first k
    calls and its slot among the first k slots in the same order: otherwise k
    candidates come before it on the same slot or call.
    """
    best_calls = bases.orderBy(F.desc("base_i"), "contact_id", "rep", "visit_id").limit(k)
    best_slots = gains.orderBy(F.desc("gain_i"), "day_idx", "slot_idx").limit(k)
    cand = score_candidates(best_calls, best_slots)
    w = Window.orderBy(F.desc("key"), "contact_id", "rep", "day_idx", "slot_idx", "visit_id")
    return (cand.orderBy(F.desc("key"), "contact_id", "rep", "day_idx", "slot_idx", "visit_id").limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "visit_id", "contact_id", "rep", "day_idx", "slot_idx", "probability"))


def best_visit_per_contact_rep(bases: DataFrame) -> DataFrame:
    """Per (contact, rep): the call with the largest base (smallest visit_id on ties) and the pair's calls."""
    best = F.min(F.struct(F.negative(F.col("base_i")).alias("nb"), F.col("visit_id"), F.col("base")))
    return (bases.groupBy("contact_id", "rep")
            .agg(best.alias("_b"), F.count("*").alias("calls"))
            .select("contact_id", "rep", F.col("_b.visit_id").alias("visit_id"),
                    F.col("_b.base").alias("base"), F.col("_b.nb").alias("_nb"), "calls")
            .withColumn("base_i", F.negative(F.col("_nb"))).drop("_nb"))


def best_candidate_per_contact(pairs: DataFrame, gains: DataFrame) -> DataFrame:
    """Each contact's first candidate in the total order, ignoring other contacts.

    Every call ranks slots alike, so a contact's best candidate is its best
    (contact, rep) pair at the top-ranked slot.
    """
    top = gains.where(F.col("rank") == 1)
    cand = score_candidates(pairs, top)
    best = F.min(F.struct(order_struct().alias("o"), F.col("probability")))
    return (cand.groupBy("contact_id").agg(best.alias("_b"))
            .select("contact_id", F.col("_b.o.visit_id").alias("visit_id"), F.col("_b.o.rep").alias("rep"),
                    F.col("_b.o.day_idx").alias("day_idx"), F.col("_b.o.slot_idx").alias("slot_idx"),
                    F.col("_b.probability").alias("probability")))


# DuckDB text of the fixed model's candidate parts over ``cur``: call bases,
# slot gains (grid of {per_day} slots a day) and the exact integer keys.
_FIXED_PARTS_SQL = """w AS (SELECT * FROM model_weights),
stats AS (SELECT contact_name, count(*) AS n_visits,
  sum(CASE WHEN outcome = 'reached' THEN 1 ELSE 0 END) AS successes FROM cur GROUP BY 1),
calls AS (SELECT c.visit_id, c.contact_id, c.rep, c.specialty, c.product, s.n_visits,
  s.successes / s.n_visits AS success_rate FROM cur c JOIN stats s USING (contact_name)
  WHERE c.contact_id IS NOT NULL),
bases AS (SELECT calls.*,
  (SELECT weight FROM w WHERE feature = 'intercept')
  + ((((0.0 + 0.0) + coalesce(ws.weight, 0.0)) + coalesce(wp.weight, 0.0))
     + (SELECT weight FROM w WHERE feature = 'n_visits') * n_visits)
  + (SELECT weight FROM w WHERE feature = 'success_rate') * success_rate AS base
  FROM calls LEFT JOIN w ws ON ws.feature = 'specialty' AND ws.category = calls.specialty
  LEFT JOIN w wp ON wp.feature = 'product' AND wp.category = calls.product),
bases_i AS (SELECT *, CAST(round(base * 1000000000.0) AS BIGINT) AS base_i FROM bases),
grid AS (SELECT CAST(d.day_idx AS INT) AS day_idx, d.week_day, CAST(s.slot_idx AS INT) AS slot_idx,
  480.0 + (s.slot_idx * 683.0) / {den} AS slot_minute
  FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
               (5, 'Saturday'), (6, 'Sunday')) d(day_idx, week_day), range({per_day}) s(slot_idx)),
gains AS (SELECT grid.*, coalesce(wd.weight, 0.0)
    + (SELECT weight FROM w WHERE feature = 'activity_minute') * slot_minute AS gain
  FROM grid LEFT JOIN w wd ON wd.feature = 'week_day' AND wd.category = grid.week_day),
gains_i AS (SELECT *, CAST(round(gain * 1000000000.0) AS BIGINT) AS gain_i,
  CAST(row_number() OVER (ORDER BY CAST(round(gain * 1000000000.0) AS BIGINT) DESC, day_idx, slot_idx) AS INT) AS rank
  FROM gains),
cand AS (SELECT b.visit_id, b.contact_id, b.rep, g.day_idx, g.slot_idx, b.base + g.gain AS logit,
  b.base_i + g.gain_i AS key FROM bases_i b, gains_i g)"""

FULL_GRID_PARTS_SQL = _FIXED_PARTS_SQL.format(per_day=200, den="199.0")
SMALL_GRID_PARTS_SQL = _FIXED_PARTS_SQL.format(per_day=2, den="1.0")

SLOT_GAIN_RANKING_SQL = f"""WITH {FULL_GRID_PARTS_SQL}
SELECT day_idx, slot_idx, slot_minute, gain, rank FROM gains_i"""

TOP_CANDIDATES_SQL = f"""WITH {FULL_GRID_PARTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY key DESC, contact_id, rep, day_idx, slot_idx, visit_id) AS INT) AS rank,
  visit_id, contact_id, rep, day_idx, slot_idx, 1.0 / (1.0 + exp(-logit)) AS probability
FROM cand ORDER BY key DESC, contact_id, rep, day_idx, slot_idx, visit_id LIMIT 1000"""

BEST_VISIT_PER_CONTACT_REP_SQL = f"""WITH {FULL_GRID_PARTS_SQL}
SELECT contact_id, rep, arg_min(visit_id, (-base_i, visit_id)) AS visit_id,
  arg_min(base, (-base_i, visit_id)) AS base, count(*) AS calls FROM bases_i GROUP BY contact_id, rep"""

BEST_CANDIDATE_PER_CONTACT_SQL = f"""WITH {FULL_GRID_PARTS_SQL}
SELECT contact_id, visit_id, rep, day_idx, slot_idx, 1.0 / (1.0 + exp(-logit)) AS probability FROM cand
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY key DESC, rep, day_idx, slot_idx, visit_id) = 1"""

OPEN_CANDIDATES_SQL = f"""WITH {SMALL_GRID_PARTS_SQL},
ranked AS (SELECT *,
  row_number() OVER (PARTITION BY contact_id ORDER BY key DESC, rep, day_idx, slot_idx, visit_id) AS rc,
  row_number() OVER (PARTITION BY rep, day_idx, slot_idx ORDER BY key DESC, contact_id, visit_id) AS rs
  FROM cand),
sure AS (SELECT * FROM ranked WHERE rc = 1 AND rs = 1)
SELECT visit_id, contact_id, rep, day_idx, slot_idx, logit FROM cand
WHERE contact_id NOT IN (SELECT contact_id FROM sure)
  AND NOT EXISTS (SELECT 1 FROM sure s WHERE s.rep = cand.rep AND s.day_idx = cand.day_idx
                  AND s.slot_idx = cand.slot_idx)"""

SLOT_GRID_SQL = """WITH b AS (SELECT CAST(min(activity_minute) AS DOUBLE) AS lo, CAST(max(activity_minute) AS DOUBLE) AS hi
  FROM dated)
SELECT CAST(d.day_idx AS INT) AS day_idx, d.week_day, CAST(s.slot_idx AS INT) AS slot_idx,
  b.lo + s.slot_idx * (b.hi - b.lo) / 199.0 AS slot_minute
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
             (5, 'Saturday'), (6, 'Sunday')) d(day_idx, week_day), range(200) s(slot_idx), b"""
