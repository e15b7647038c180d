"""Fleet analytics over the raw log and over the motion tables.

Raw-log profiles group the events directly; utilisation views group the report
intervals, cycles and totals. All groupings use algebraic aggregates (count, sum,
min, max, sketches), so Spark combines them map-side before the shuffle and a hot
machine, program or account never lands whole in one task. Windows are only used
per machine-day, per day or per machine, whose sizes are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolpath.functions.exprs import (
    KEY,
    excluded_user,
    is_moving,
    is_stop,
    micros_between,
    milli_minutes,
    mmin_mean_round2,
    mmin_round2,
    mmin_to_min,
    program_label,
    round_even,
    truncate_hour,
    truncate_minute,
    week_start,
)
from toolpath.functions.joins import as_dimension
from toolpath.operators.sequence import WINDOW
from toolpath.session import shared_folder
from toolpath.settings import Settings

# -- raw log ----------------------------------------------------------------------------

COPY_COLUMNS = ("event_time", "g_code", "x_pos", "y_pos", "fro", "user_name", "machine")


def timed_machine_rows(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_time").isNotNull() & F.col("machine").isNotNull()).withColumn(
        "report_date", F.to_date("event_time")
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Groups of identical lines uploaded more than once (nulls equal to nulls)."""
    g = events.groupBy(*COPY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )
    return g.filter(F.col("copies") >= 2)


def late_events(events: DataFrame) -> DataFrame:
    """Machine-days that received lines in an upload more than a day after the event."""
    e = timed_machine_rows(events)
    late = F.datediff("batch_date", "report_date") > 1
    g = e.groupBy("machine", "report_date").agg(
        F.count_if(late).alias("late_rows"),
        F.count(F.lit(1)).alias("all_rows"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )
    return g.filter(F.col("late_rows") > 0)


def event_quality_profile(events: DataFrame, settings: Settings) -> DataFrame:
    """Volume, missing fields, excluded and placeholder rows and equal timestamps per machine-day.

    Equal timestamps are counted in two steps: rows per exact time, then per day the
    rows whose time is shared. Both steps combine map-side.
    """
    e = timed_machine_rows(events)
    per_time = e.groupBy("machine", "report_date", "event_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("x_pos").isNull() | F.col("y_pos").isNull()).alias("null_position"),
        F.count_if(F.col("g_code").isNull()).alias("null_program"),
        F.count_if(F.col("user_name").isNull()).alias("null_user"),
        F.count_if(excluded_user("user_name", settings.excluded_users)).alias("excluded"),
        F.count_if(F.col("g_code") == F.lit(settings.no_program)).alias("no_program"),
    )
    return per_time.groupBy("machine", "report_date").agg(
        F.sum("n").alias("n_rows"),
        F.sum("null_position").alias("null_position"),
        F.sum("null_program").alias("null_program"),
        F.sum("null_user").alias("null_user"),
        F.sum("excluded").alias("excluded"),
        F.sum("no_program").alias("no_program"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("same_time"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def excluded_user_activity(events: DataFrame, settings: Settings) -> DataFrame:
    """Rows of excluded accounts per machine-day and account."""
    e = timed_machine_rows(events).filter(excluded_user("user_name", settings.excluded_users))
    return e.groupBy("machine", "report_date", "user_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def unlisted_machines(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Machines that log rows but are not on the roster."""
    e = events.filter(F.col("machine").isNotNull())
    e = as_dimension(roster).join(e, "machine", "left_anti", ["machine"])
    return e.groupBy("machine").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.to_date("event_time")).alias("days"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def normal_user_form(c) -> F.Column:
    """Account name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def user_name_variants(events: DataFrame) -> DataFrame:
    """Raw account names that share a normal form with another raw name."""
    names = (
        events.filter(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("normal_form", normal_user_form(F.col("user_name")))
    )
    forms = names.groupBy("normal_form").agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") >= 2)
    return names.join(forms, "normal_form").select("user_name", "normal_form", "n_rows", "variants")


def approx_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per machine and week."""
    e = timed_machine_rows(events)
    return e.groupBy("machine", week_start("report_date").alias("week_start")).agg(
        F.approx_count_distinct("user_name", rsd).alias("users_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# -- scoped events and steps -----------------------------------------------------------------


def feed_override_summary(ordered: DataFrame, seq=WINDOW) -> DataFrame:
    """Feed-rate override use per machine-day: range, mean, share off 100 % and changes."""
    fro = F.col("fro")
    o = seq.shift(ordered, "step_no", {"_prev": "fro"}, -1)
    prev = F.col("_prev")
    o = o.withColumn("_changed", fro.isNotNull() & prev.isNotNull() & (fro != prev))
    return o.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(fro.isNull()).alias("fro_null"),
        F.min("fro").alias("fro_min"),
        F.max("fro").alias("fro_max"),
        F.avg("fro").alias("fro_avg"),
        F.count_if(fro.isNotNull() & (fro != 100)).alias("off_100"),
        F.count_if("_changed").alias("changes"),
    )


def machine_day_span(ordered: DataFrame) -> DataFrame:
    """First and last event per machine-day, the span in minutes, events and operators."""
    g = ordered.groupBy(*KEY).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_name").alias("users"),
    )
    return g.select(
        *KEY, "first_event", "last_event",
        mmin_to_min(milli_minutes("first_event", "last_event")).alias("span_min"),
        "events", "users",
    )


def axis_travel(steps: DataFrame) -> DataFrame:
    """Distance per axis travelled in moving steps; stops and resets add nothing."""
    moving = ~F.col("is_stopped")
    return steps.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.when(moving, F.abs("dx"))), F.lit(0.0)).alias("x_travel_mm"),
        F.coalesce(F.sum(F.when(moving, F.abs("dy"))), F.lit(0.0)).alias("y_travel_mm"),
        F.count_if(moving & F.col("end_time").isNotNull()).alias("moving_steps"),
    )


def approx_gap_quantiles(steps: DataFrame, max_gap_s: float, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the time between events per machine, and the exact share under the gap limit."""
    s = steps.filter(F.col("dt_s").isNotNull())
    q = F.percentile_approx("dt_s", [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("machine").agg(
        F.count(F.lit(1)).alias("steps"),
        q.alias("_q"),
        F.count_if(F.col("dt_s") <= F.lit(max_gap_s)).alias("_le"),
    )
    return g.select(
        "machine", "steps",
        F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s"),
        (F.col("_le") / F.col("steps")).alias("share_le_gap"),
    )


# -- intervals, cycles and totals ------------------------------------------------------------


def closed_stops(intervals: DataFrame) -> DataFrame:
    """Closed intervals with velocity exactly 0, with their length in microseconds."""
    i = intervals.filter(F.col("end_time").isNotNull() & (F.col("vel") == 0))
    return i.withColumn("_us", micros_between("start_time", "end_time"))


STOP_BINS = ((10, "<10s"), (60, "10s-1m"), (300, "1-5m"), (1800, "5-30m"))


def stop_duration_histogram(intervals: DataFrame) -> DataFrame:
    """Stops per machine, week and fixed length bin, with their total minutes."""
    s = closed_stops(intervals)
    secs = F.col("_us") / F.lit(1e6)
    b = F.when(secs < STOP_BINS[0][0], STOP_BINS[0][1])
    for limit, label in STOP_BINS[1:]:
        b = b.when(secs < limit, label)
    b = b.otherwise(">=30m")
    g = s.groupBy("machine", week_start("report_date").alias("week_start"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("stops"), F.sum("_us").alias("_us")
    )
    return g.select(
        "machine", "week_start", "bin", "stops",
        (F.rint(F.col("_us") / F.lit(60000.0)) / F.lit(1000.0) + F.lit(0.0)).alias("total_min"),
    )


def approx_stop_duration_percentiles(intervals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of stop length per machine and week."""
    s = closed_stops(intervals).withColumn("_s", F.col("_us") / F.lit(1e6))
    g = s.groupBy("machine", week_start("report_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("stops"), F.percentile_approx("_s", [0.5, 0.95], accuracy).alias("_q")
    )
    return g.select("machine", "week_start", "stops", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"))


def longest_stops(rep: DataFrame, k: int = 5) -> DataFrame:
    """The k longest closed stops of each machine-day (a top-k report).

    Two steps keep a machine-day with very many stops off a single task: the k longest
    of each clock hour first, then the day's k longest among those at most 24 * k
    candidates. The order (length, then start time) is total, so the result is exact.
    """
    s = closed_stops(rep).withColumn("_hour", F.hour("start_time"))
    order = [F.col("_us").desc(), F.col("start_time").asc()]
    per_hour = Window.partitionBy(*KEY, "_hour").orderBy(*order)
    cand = s.withColumn("_r", F.row_number().over(per_hour)).filter(F.col("_r") <= k)
    w = Window.partitionBy(*KEY).orderBy(*order)
    r = cand.withColumn("stop_rank", F.row_number().over(w)).filter(F.col("stop_rank") <= k)
    return r.select(
        *KEY, "stop_rank", "interval_id", "start_time", "end_time", "dur_min", "user_name", "g_code"
    )


def hourly_utilisation(intervals: DataFrame) -> DataFrame:
    """Moving and stopped seconds per machine, day and clock hour, cutting intervals at each hour."""
    i = intervals.filter(F.col("end_time").isNotNull())
    hours = F.sequence(
        truncate_hour("start_time"),
        truncate_hour("end_time"),
        F.expr("INTERVAL 1 HOUR"),
    )
    p = i.select(*KEY, "start_time", "end_time", "vel", F.explode(hours).alias("_h"))
    lo = F.greatest("start_time", "_h")
    hi = F.least("end_time", F.col("_h") + F.expr("INTERVAL 1 HOUR"))
    p = p.withColumn("_us", micros_between(lo, hi)).filter(F.col("_us") > 0)
    g = p.groupBy(*KEY, F.hour("_h").alias("hour")).agg(
        F.coalesce(F.sum(F.when(is_moving("vel"), F.col("_us"))), F.lit(0)).alias("_m"),
        F.coalesce(F.sum(F.when(is_stop("vel"), F.col("_us"))), F.lit(0)).alias("_s"),
    )
    return g.select(
        *KEY, "hour", (F.col("_m") / F.lit(1e6)).alias("moving_s"), (F.col("_s") / F.lit(1e6)).alias("stopped_s")
    )


def shift_utilisation(intervals: DataFrame, shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """Moving and stopped seconds within each planned shift of a listed machine.

    Intervals end at midnight, so a shift meets those of its machine on the dates it spans; only the
    part inside the shift counts. Overlapping and repeated shifts each count in full.
    """
    planned = as_dimension(roster).join(shifts.filter("shift_end > shift_start"), "machine", "left_semi", ["machine"])
    dates = F.explode(F.sequence(F.to_date("shift_start"), F.to_date("shift_end"))).alias("report_date")
    i = intervals.filter(F.col("end_time").isNotNull()).select(*KEY, "start_time", "end_time", "vel")
    inside = micros_between(F.greatest("start_time", "shift_start"), F.least("end_time", "shift_end"))
    met = planned.select("shift_id", "machine", "shift_start", "shift_end", dates).join(i, [*KEY]).withColumn("_us", inside)
    sums = met.filter("_us > 0").groupBy("shift_id").agg(
        F.sum(F.when(is_moving("vel"), F.col("_us"))).alias("_m"), F.sum(F.when(is_stop("vel"), F.col("_us"))).alias("_s")
    )
    seconds = lambda c: (F.coalesce(c, F.lit(0)) / F.lit(1e6))
    return planned.join(sums, "shift_id", "left").select(
        "shift_id", "machine", "shift_name", "shift_start", "shift_end",
        seconds("_m").alias("moving_s"), seconds("_s").alias("stopped_s"),
    )


def program_setup_time(events: DataFrame, intervals: DataFrame, settings: Settings) -> DataFrame:
    """Per machine-day and program: first load, first motion after it, and the seconds between (0 if loaded while moving)."""
    loads = events.filter(F.col("g_code").isNotNull() & (F.col("g_code") != F.lit(settings.no_program)))
    loads = loads.groupBy(*KEY, "g_code").agg(F.min("event_time").alias("first_load"))
    moving = intervals.filter(is_moving("vel") & (F.col("end_time") > F.col("start_time")))
    moving = moving.groupBy(*KEY, "g_code").agg(F.min("start_time").alias("first_motion"))
    wait = micros_between(F.col("first_load"), F.col("first_motion"))
    return loads.join(moving, [*KEY, "g_code"], "left").select(
        "machine", "report_date", "g_code", "first_load", "first_motion",
        F.when(wait < 0, F.lit(0.0)).otherwise(wait / F.lit(1e6)).alias("setup_s"),
    )


def concurrent_motion(intervals: DataFrame) -> DataFrame:
    """Seconds of each day in which exactly one, two or more machines moved, and when that was first so.

    Intervals are cut at each clock hour and swept hour by hour, so that no task holds a whole day of the fleet.
    """
    i = intervals.filter(is_moving("vel") & (F.col("end_time") > F.col("start_time")))
    hours = F.explode(F.sequence(truncate_hour("start_time"), truncate_hour("end_time"), F.expr("INTERVAL 1 HOUR")))
    cut = i.select("report_date", "start_time", "end_time", hours.alias("_h"))
    lo, hi = F.greatest("start_time", "_h"), F.least("end_time", F.col("_h") + F.expr("INTERVAL 1 HOUR"))
    marks = F.explode(F.array(F.struct(lo.alias("at"), F.lit(1).alias("n")), F.struct(hi.alias("at"), F.lit(-1).alias("n"))))
    changes = cut.filter(hi > lo).select("report_date", "_h", marks.alias("m")).groupBy("report_date", "_h", "m.at").agg(F.sum("m.n").alias("n"))
    w = Window.partitionBy("report_date", "_h").orderBy("at")
    spans = changes.withColumn("machines_moving", F.sum("n").over(w)).withColumn("_until", F.lead("at").over(w))
    return spans.filter("machines_moving > 0 and _until is not null").groupBy("report_date", "machines_moving").agg(
        (F.sum(micros_between(F.col("at"), F.col("_until"))) / F.lit(1e6)).alias("seconds"), F.min("at").alias("first_at")
    )


def operator_overlaps(intervals: DataFrame) -> DataFrame:
    """Seconds in which one account was active on two machines at once, per day and pair of machines.

    Intervals are cut at each minute and meet only within the same account and minute, so a shared account
    with a third of all rows is spread over many tasks. The pieces are written out once for both sides.
    """
    shared_folder(intervals.sparkSession)
    i = intervals.filter(F.col("user_name").isNotNull() & (F.col("end_time") > F.col("start_time")))
    minutes = F.explode(F.sequence(truncate_minute("start_time"), truncate_minute("end_time"), F.expr("INTERVAL 1 MINUTE")))
    cut = i.select("user_name", *KEY, "start_time", "end_time", is_moving("vel").alias("moving"), minutes.alias("_m"))
    lo, hi = F.greatest("start_time", "_m"), F.least("end_time", F.col("_m") + F.expr("INTERVAL 1 MINUTE"))
    pieces = cut.select("user_name", *KEY, "_m", lo.alias("lo"), hi.alias("hi"), "moving").filter("hi > lo").checkpoint()
    a, b = (
        pieces.select("user_name", "report_date", "_m", *[F.col(c).alias(f"{c}_{side}") for c in ("machine", "lo", "hi", "moving")])
        for side in "ab"
    )
    both = a.join(b, ["user_name", "report_date", "_m"]).filter("machine_a < machine_b AND lo_a < hi_b AND lo_b < hi_a")
    start, us = F.greatest("lo_a", "lo_b"), micros_between(F.greatest("lo_a", "lo_b"), F.least("hi_a", "hi_b"))
    return both.groupBy("user_name", "report_date", "machine_a", "machine_b").agg(
        (F.sum(us) / F.lit(1e6)).alias("overlap_s"),
        (F.sum(F.when(F.col("moving_a") & F.col("moving_b"), us).otherwise(0)) / F.lit(1e6)).alias("both_moving_s"),
        F.min(start).alias("first_overlap"),
    )


def user_daily_activity(rep: DataFrame) -> DataFrame:
    """Per account and day: intervals, machines, and moving and stopped minutes."""
    g = rep.groupBy("user_name", "report_date").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_distinct("machine").alias("machines"),
        F.coalesce(F.sum(F.when(is_moving("vel"), F.col("dur_mmin"))), F.lit(0)).alias("_m"),
        F.coalesce(F.sum(F.when(is_stop("vel"), F.col("dur_mmin"))), F.lit(0)).alias("_s"),
    )
    return g.select(
        "user_name", "report_date", "intervals", "machines",
        mmin_round2("_m").alias("motion_min"), mmin_round2("_s").alias("stop_min"),
    )


def operator_program_matrix(rep: DataFrame) -> DataFrame:
    """Moving minutes per account and program over the whole log."""
    m = rep.filter(is_moving("vel"))
    g = m.groupBy("user_name", "g_code").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.coalesce(F.sum("dur_mmin"), F.lit(0)).alias("_m"),
        F.count_distinct("report_date").alias("days"),
    )
    return g.select("user_name", "g_code", "intervals", mmin_round2("_m").alias("motion_min"), "days")


def program_weights(rep: DataFrame) -> DataFrame:
    """Moving thousandths of a minute per raw program (null programs ignored)."""
    m = rep.filter(is_moving("vel") & F.col("g_code").isNotNull() & F.col("dur_mmin").isNotNull())
    return m.groupBy("g_code").agg(F.sum("dur_mmin").alias("_w"))


def approx_program_heavy_hitters(rep: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Programs with at least ``min_share`` of all moving time.

    One pass groups moving time by program (combined map-side, so the hot
    placeholder program costs one partial sum per task); the grouped table, one row
    per program, is checkpointed and its total read as a scalar.
    """
    w = program_weights(rep).checkpoint(eager=True)
    total = w.agg(F.sum("_w")).first()[0]
    if not total:
        return w.select("g_code", F.lit(0.0).alias("motion_min_approx"), F.lit(0.0).alias("share")).limit(0)
    t = F.lit(float(total))
    return w.filter(F.col("_w") >= t * F.lit(min_share)).select(
        "g_code", mmin_to_min("_w").alias("motion_min_approx"), (F.col("_w") / t).alias("share")
    )


def cycle_rollup(cycles: DataFrame, keys: list, settings: Settings | None = None) -> DataFrame:
    """Cycle count and mean cycle minutes over any grouping of named cycles."""
    c = cycles.filter(F.col("g_code").isNotNull())
    return c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cycles"),
        F.sum("operation_mmin").alias("_d"),
        F.sum("motion_mmin").alias("_m"),
        F.sum("stop_mmin").alias("_s"),
        F.max("operation_mmin").alias("_max"),
    )


def program_fleet_summary(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Per raw program over all machines and days: cycles, machines, days and mean minutes."""
    c = cycles.filter(F.col("g_code").isNotNull())
    g = c.groupBy("g_code").agg(
        F.count(F.lit(1)).alias("n_cycles"),
        F.count_distinct("machine").alias("machines"),
        F.count_distinct("report_date").alias("days"),
        F.sum("operation_mmin").alias("_d"),
        F.sum("motion_mmin").alias("_m"),
        F.sum("stop_mmin").alias("_s"),
    )
    return g.select(
        "g_code",
        program_label("g_code", settings.label_strip, settings.no_program, settings.no_program_summary_label).alias(
            "program_label"
        ),
        "n_cycles", "machines", "days",
        mmin_mean_round2("_d", "n_cycles").alias("avg_duration_min"),
        mmin_mean_round2("_m", "n_cycles").alias("avg_motion_min"),
        mmin_mean_round2("_s", "n_cycles").alias("avg_stop_min"),
    )


def program_cycle_trend(cycles: DataFrame) -> DataFrame:
    """Weekly cycle count, mean and longest cycle per raw program."""
    g = cycle_rollup(cycles, ["g_code", week_start("report_date").alias("week_start")])
    return g.select(
        "g_code", "week_start", "n_cycles",
        mmin_mean_round2("_d", "n_cycles").alias("avg_duration_min"),
        mmin_to_min("_max").alias("max_duration_min"),
    )


def program_changeovers(cycles: DataFrame, seq=WINDOW) -> DataFrame:
    """Cycles whose program differs (null-safely) from the previous cycle's."""
    c = seq.shift(cycles, "cycle_id", {"from_g_code": "g_code"}, -1)
    return c.filter((F.col("cycle_id") > 0) & ~F.col("g_code").eqNullSafe(F.col("from_g_code"))).select(
        *KEY, "cycle_id", "from_g_code", F.col("g_code").alias("to_g_code"), "start_time"
    )


def production_batches(cycles: DataFrame, seq=WINDOW) -> DataFrame:
    """Stretches of consecutive cycles with one program per machine, across days, numbered from 1.

    Stretches are found within each machine-day first. Joining them across days then takes one row
    per machine-day: whether the day goes on with the program the day before ended with.
    """
    c = seq.shift(cycles, "cycle_id", {"_before": "g_code"}, -1)
    changed = (F.col("cycle_id") > 0) & ~F.col("g_code").eqNullSafe(F.col("_before"))
    c = seq.running_sum(c.withColumn("_changed", changed.cast("long")), "_changed", "cycle_id", "_part", "start_time")
    parts = c.groupBy(*KEY, "_part").agg(
        F.min("g_code").alias("g_code"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("n_cycles"), F.sum("motion_mmin").alias("_m"), F.sum("stop_mmin").alias("_s"),
    )
    program = F.struct("g_code")
    days = parts.groupBy(*KEY).agg(
        F.max("_part").alias("_last"), F.min_by(program, "_part").alias("_opens"), F.max_by(program, "_part").alias("_ends")
    )
    by_day = Window.partitionBy("machine").orderBy("report_date")
    # A struct that holds a null program equals another one; a missing day before equals none.
    goes_on = F.coalesce(F.lag("_ends").over(by_day).eqNullSafe(F.col("_opens")), F.lit(False))
    days = days.withColumn("_first", F.when(goes_on, 0).otherwise(1))
    earlier = F.sum(F.col("_last") + F.col("_first")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*KEY, (F.coalesce(earlier, F.lit(0)) + F.col("_first")).alias("_offset"))
    numbered = parts.join(days, [*KEY]).withColumn("batch_no", F.col("_part") + F.col("_offset"))
    return numbered.groupBy("machine", "batch_no").agg(
        F.min("g_code").alias("g_code"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("work_days"), F.sum("n_cycles").alias("n_cycles"),
        mmin_to_min(F.sum("_m")).alias("motion_min"), mmin_to_min(F.sum("_s")).alias("stop_min"),
    )


def top_machines_by_motion(totals: DataFrame, k: int = 3) -> DataFrame:
    """Each day's k active machines with the most moving time (a top-k report)."""
    a = totals.filter(F.col("coverage") == "active")
    w = Window.partitionBy("report_date").orderBy(F.col("motion_min").desc(), F.col("roster_pos").asc())
    r = a.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= k)
    return r.select("report_date", "place", "machine", "motion_min", "operation_min", "n_cycles")


def machine_idle_streaks(totals: DataFrame, settings: Settings, min_days: int = 2) -> DataFrame:
    """Maximal runs of consecutive report days on which a roster machine was idle."""
    t = totals.filter(F.weekday("report_date").isin(list(settings.report_days)))
    t = t.withColumn("_idle", F.col("coverage") != "active")
    by_date = Window.partitionBy("machine").orderBy("report_date")
    by_state = Window.partitionBy("machine", "_idle").orderBy("report_date")
    t = t.withColumn("_grp", F.row_number().over(by_date) - F.row_number().over(by_state))
    g = t.filter("_idle").groupBy("machine", "_grp").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )
    return g.filter(F.col("days") >= min_days).select("machine", "first_date", "last_date", "days")


def weekly_machine_utilisation(figures: DataFrame) -> DataFrame:
    """Weekly operating, moving and stopped minutes, cycles and motion share per machine."""
    g = figures.groupBy("machine", week_start("report_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("operation_mmin").alias("_o"),
        F.sum("motion_mmin").alias("_m"),
        F.sum("stop_mmin").alias("_s"),
        F.sum("n_cycles").alias("n_cycles"),
    )
    g = g.select(
        "machine", "week_start", "active_days",
        mmin_round2("_o").alias("operation_min"), mmin_round2("_m").alias("motion_min"),
        mmin_round2("_s").alias("stop_min"), "n_cycles",
    )
    share = F.when(F.col("operation_min") != 0, round_even(F.col("motion_min") / F.col("operation_min"), 4))
    return g.withColumn("motion_share", share)


def fleet_daily_utilisation(totals: DataFrame, figures: DataFrame) -> DataFrame:
    """Per day: roster machines by coverage, and the active machines' combined figures."""
    counts = totals.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("machines"),
        F.count_if(F.col("coverage") == "active").alias("active"),
        F.count_if(F.col("coverage") == "no_events").alias("idle"),
        F.count_if(F.col("coverage") == "only_excluded").alias("only_excluded"),
    )
    sums = figures.groupBy("report_date").agg(
        F.sum("operation_mmin").alias("_o"),
        F.sum("motion_mmin").alias("_m"),
        F.sum("stop_mmin").alias("_s"),
        F.sum("n_cycles").alias("n_cycles"),
    )
    j = counts.join(sums, "report_date", "left")
    return j.select(
        "report_date", "machines", "active", "idle", "only_excluded",
        mmin_round2("_o").alias("operation_min"), mmin_round2("_m").alias("motion_min"),
        mmin_round2("_s").alias("stop_min"), "n_cycles",
    )


def machine_day_load(scoped: DataFrame) -> DataFrame:
    """Rows per scoped machine-day, its share of all scoped rows, and its rank by size.

    Sizes the keys every motion window partitions by: the largest machine-days decide
    whether the chunked sequence strategy is needed. The total is one scalar; the rank
    is per calendar day (a machine-day's rank among that day's machines).
    """
    g = scoped.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    ).checkpoint(eager=True)
    total = g.agg(F.sum("events")).first()[0] or 0
    w = Window.partitionBy("report_date").orderBy(F.col("events").desc(), F.col("machine").asc())
    return g.select(
        *KEY, "events",
        (F.col("events") / F.lit(float(total) if total else None)).alias("share_of_log"),
        F.row_number().over(w).alias("day_rank"),
        "first_event", "last_event",
    )
