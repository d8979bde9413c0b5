"""Slot scoring and scheduling jobs: each takes (spark, data_dir) and returns a DataFrame.

The fixed model (``model_weights``) or the fitted undersampled logistic model
scores every current call in every slot of the weekly grid; the schedule books
the best call and slot pairs first, each contact at most once and each rep
slot at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.operators import assignment, candidates, rounded_booking
from reachgrid.operators.models import LinearModel
from reachgrid.plans.training import fixed_model
from reachgrid.session import run_folder
from reachgrid.sources.catalog import catalog_of
from reachgrid.sources.call_log import load_current_calls
from reachgrid.sources.tables import overwrite_table, stored


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calls with the columns that a schedule uses, written once: several steps start from them."""
    calls = load_current_calls(spark, data_dir)
    return stored(calls.select("visit_id", "contact_id", "contact_name", "rep", "specialty", "product", "outcome"), "current_calls")


def _bases(spark: SparkSession, data_dir: str, model: LinearModel, calls: DataFrame | None = None) -> DataFrame:
    return candidates.call_bases(_calls(spark, data_dir) if calls is None else calls, model)


def _gains(spark: SparkSession, model: LinearModel, small: bool = False) -> DataFrame:
    grid = candidates.small_grid(spark) if small else candidates.slot_grid(spark)
    return candidates.slot_gains(grid, model)


def slot_gain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,400 slots ranked by what the fixed model adds for calling then."""
    gains = _gains(spark, fixed_model(spark, data_dir))
    return gains.select("day_idx", "slot_idx", "slot_minute", "gain", "rank")


def expand_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current call with a contact id in every slot of the weekly grid."""
    return candidates.expand_candidates(load_current_calls(spark, data_dir), candidates.slot_grid(spark))


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-model logit and probability of every call and slot pair."""
    model = fixed_model(spark, data_dir)
    return candidates.score_candidates(candidates.by_base(_bases(spark, data_dir, model)), _gains(spark, model)).select(
        "visit_id", "day_idx", "slot_idx", "logit", "probability")


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thousand best call and slot pairs in the schedule's total order."""
    model = fixed_model(spark, data_dir)
    return candidates.top_candidates(_bases(spark, data_dir, model), _gains(spark, model), 1000)


def _pairs(spark: SparkSession, data_dir: str, model: LinearModel, calls: DataFrame | None = None) -> DataFrame:
    return candidates.best_visit_per_contact_rep(_bases(spark, data_dir, model, calls))


def best_visit_per_contact_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact and rep, the call whose own features score best under the fixed model."""
    return _pairs(spark, data_dir, fixed_model(spark, data_dir)).select(
        "contact_id", "rep", "visit_id", "base", "calls")


def best_candidate_per_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's single best call and slot, ignoring other contacts."""
    model = fixed_model(spark, data_dir)
    return candidates.best_candidate_per_contact(_pairs(spark, data_dir, model), _gains(spark, model))


def book_schedule(spark: SparkSession, data_dir: str, model: LinearModel, calls: DataFrame | None = None) -> DataFrame:
    """Greedy weekly schedule under an additive model (one row per booked contact)."""
    pairs = _pairs(spark, data_dir, model, calls)
    return assignment.schedule_additive(pairs, _gains(spark, model))


def schedule_calls(spark: SparkSession, data_dir: str, calls: DataFrame | None = None) -> DataFrame:
    """Book the fixed-model weekly schedule of ``calls``, by default the log's current ones, and write it as a table."""
    schedule = book_schedule(spark, data_dir, fixed_model(spark, data_dir), calls)
    return catalog_of(spark, data_dir).replace({"schedule": schedule})["schedule"]


def schedule_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fixed-model schedule partitioned by weekday and read it back."""
    schedule = schedule_calls(spark, data_dir)
    return catalog_of(spark, data_dir).replace({"schedule_by_day": schedule}, partition_by=["week_day"])["schedule_by_day"]


def update_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the fixed-model schedule up to date with the CRM sync's corrections and write the new one."""
    from reachgrid.plans.cleaning import merge_call_updates

    model = fixed_model(spark, data_dir)
    bases = candidates.call_bases(merge_call_updates(spark, data_dir), model).where("contact_name is not null and rep is not null")
    pairs = stored(candidates.best_visit_per_contact_rep(bases), "pairs")
    changes = stored(assignment.update_schedule(schedule_calls(spark, data_dir), pairs, _gains(spark, model)), "schedule_changes")
    catalog_of(spark, data_dir).replace({"updated_schedule": changes.where("status != 'dropped'")})
    return changes


def greedy_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy matching of contacts to rep slots on a two-slot-a-day grid."""
    model = fixed_model(spark, data_dir)
    booked = assignment.additive_bookings(_pairs(spark, data_dir, model), _gains(spark, model, small=True))
    return booked.select("contact_id", "rep", "day_idx", "slot_idx", "visit_id", "logit")


def open_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates still open after one round of sure bookings on the small grid."""
    model = fixed_model(spark, data_dir)
    gains = _gains(spark, model, small=True)
    bases = stored(_bases(spark, data_dir, model).select("visit_id", "contact_id", "rep", "base", "base_i"), "call_bases")
    # A call that isn't the best of its contact and rep is never first, so only the best ones are put in every slot.
    sure = assignment.sure_bookings(candidates.score_candidates(candidates.best_visit_per_contact_rep(bases), gains))
    return assignment.open_after(bases, gains, stored(sure, "sure_bookings")).select(
        "visit_id", "contact_id", "rep", "day_idx", "slot_idx", "logit")


def unscheduled_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts the fixed-model schedule leaves out."""
    calls = _calls(spark, data_dir)
    schedule = schedule_calls(spark, data_dir, calls)
    return (calls.where(F.col("contact_id").isNotNull()).join(schedule.select("contact_id"), "contact_id", "left_anti")
            .groupBy("contact_id")
            .agg(F.count("*").alias("calls"), F.count_distinct("rep").alias("reps")))


def schedule_load_by_rep_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and expected connected calls per rep and day."""
    return (schedule_calls(spark, data_dir).groupBy("rep", "day_idx", "week_day")
            .agg(F.count("*").alias("bookings"), F.sum("probability").alias("expected_reached"),
                 F.min("slot_minute").alias("first_minute"), F.max("slot_minute").alias("last_minute")))


def schedule_expected_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and expected connected calls per weekday, seven rows."""
    from reachgrid.functions.calendar import weekday_table

    per_day = (schedule_calls(spark, data_dir).groupBy("day_idx")
               .agg(F.count("*").alias("bookings"), F.sum("probability").alias("expected_reached")))
    return (weekday_table(spark).join(F.broadcast(per_day), "day_idx", "left")
            .select("day_idx", "week_day",
                    F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
                    F.coalesce(F.col("expected_reached"), F.lit(0.0)).alias("expected_reached"),
                    (F.col("expected_reached") / F.col("bookings")).alias("mean_probability")))


def validate_schedule(schedule: DataFrame, calls: DataFrame, grid: DataFrame) -> DataFrame:
    """Violations of each booking rule (all zero for a correct schedule).

    bookable_left counts (call, slot) candidates whose contact and rep slot
    are both free, as calls of unbooked contacts times their rep's free
    slots, without expanding calls to slots.
    """
    spark = schedule.sparkSession
    n_slots = grid.count()
    contact_twice = schedule.groupBy("contact_id").count().where("count > 1").agg(F.count("*").alias("v"))
    rep_slot_twice = (schedule.groupBy("rep", "day_idx", "slot_idx").count().where("count > 1")
                      .agg(F.count("*").alias("v")))
    known = calls.select("visit_id", "contact_id", "rep").distinct()
    unknown = schedule.join(known, ["visit_id", "contact_id", "rep"], "left_anti").agg(F.count("*").alias("v"))
    off_grid = (schedule.join(F.broadcast(grid), ["day_idx", "slot_idx", "week_day", "slot_minute"], "left_anti")
                .agg(F.count("*").alias("v")))
    free = (calls.where(F.col("contact_id").isNotNull())
            .join(schedule.select("contact_id"), "contact_id", "left_anti")
            .groupBy("rep").agg(F.count("*").alias("calls"))
            .join(schedule.join(F.broadcast(grid), ["day_idx", "slot_idx"], "left_semi")
                  .groupBy("rep").agg(F.count_distinct("day_idx", "slot_idx").alias("booked")), "rep", "left")
            .agg(F.sum(F.col("calls") * (F.lit(n_slots) - F.coalesce(F.col("booked"), F.lit(0)))).alias("v")))
    parts = [("contact_twice", contact_twice), ("rep_slot_twice", rep_slot_twice),
             ("unknown_call", unknown), ("off_grid", off_grid), ("bookable_left", free)]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check"), F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out if out is not None else spark.createDataFrame([], "check string, violations bigint")


def schedule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fixed-model schedule against its rules."""
    calls = _calls(spark, data_dir)
    return validate_schedule(schedule_calls(spark, data_dir, calls), calls, candidates.slot_grid(spark))


def fitted_schedule_model(spark: SparkSession, data_dir: str, calls: DataFrame | None = None) -> LinearModel:
    """Fit the undersampled logistic model, save it, and return it in raw feature units."""
    from reachgrid.plans.training import fit_balanced, prepare_training

    fitted = fit_balanced(prepare_training(spark, data_dir, calls=calls))
    folder = run_folder(spark, data_dir, "schedule_model")
    overwrite_table(fitted.scaled.to_frame(spark), f"{folder}/coefficients", read_back=False)
    overwrite_table(fitted.raw.to_frame(spark), f"{folder}/raw_weights", read_back=False)
    return fitted.raw


def score_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rebalanced model, score every current call in every slot and write the scores."""
    model = fitted_schedule_model(spark, data_dir)
    scored = candidates.score_candidates(candidates.by_base(_bases(spark, data_dir, model)), _gains(spark, model)).select(
        "visit_id", "contact_id", "rep", "day_idx", "slot_idx", "probability")
    return overwrite_table(scored, run_folder(spark, data_dir, "slot_scores"))


def end_to_end_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow: clean, features, fit, score the weekly grid and write the schedule by weekday.

    The log is read once; every step starts from the same written table of current calls.
    Bookings are ordered by the fitted probability, rounded to nine decimals.
    """
    from reachgrid.plans.cleaning import clean_current_calls

    catalog = catalog_of(spark, data_dir)
    calls = stored(load_current_calls(spark, data_dir), "current_calls")
    clean_current_calls(calls, catalog)
    model = fitted_schedule_model(spark, data_dir, calls)
    schedule = rounded_booking.schedule_by_probability(candidates.call_bases(calls, model), _gains(spark, model))
    return catalog.replace({"weekly_schedule": schedule}, partition_by=["week_day"])["weekly_schedule"]


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly grid of 7 x 200 slots spanning the log's working day (earliest to latest call minute)."""
    from reachgrid.operators.calendar_ops import with_calendar
    from reachgrid.operators.profile import join_single_rows

    bounds = (with_calendar(load_current_calls(spark, data_dir))
              .agg(F.min("activity_minute").cast("double").alias("_lo"),
                   F.max("activity_minute").cast("double").alias("_hi")))
    per_day = candidates.SLOTS_PER_DAY
    slots = spark.range(7 * per_day).select((F.col("id") / per_day).cast("int").alias("day_idx"),
                                            (F.col("id") % per_day).cast("int").alias("slot_idx"))
    names = F.array(*[F.lit(d) for d in candidates.WEEK_DAYS])
    return join_single_rows(slots, bounds).select(
        "day_idx", F.element_at(names, F.col("day_idx") + 1).alias("week_day"), "slot_idx",
        (F.col("_lo") + F.col("slot_idx") * (F.col("_hi") - F.col("_lo")) / F.lit(float(per_day - 1)))
        .alias("slot_minute"))


def schedule_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds the fixed-model schedule needed: per round, pairs whose booking changed and pairs booked."""
    model = fixed_model(spark, data_dir)
    _, history = assignment.settle_rounds(_pairs(spark, data_dir, model), _gains(spark, model))
    # One row per round.
    return spark.createDataFrame(history, "round int, changed_pairs bigint, booked_pairs bigint")
