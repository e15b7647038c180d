"""Events to steps: scope, ordering, pairing, measuring and classifying.

Every window here is partitioned by the machine-day key, so the whole chain from
events to intervals needs one hash exchange on (machine, report_date); later windows
and aggregates on that key prefix reuse its partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolpath.functions.exprs import KEY, excluded_user, nan_to_null, r3, seconds_between, state_change_flag
from toolpath.functions.joins import as_dimension
from toolpath.operators.sequence import WINDOW
from toolpath.settings import Settings


def machine_day_window(order: str | list[str]):
    order = [order] if isinstance(order, str) else order
    return Window.partitionBy(*KEY).orderBy(*order)


def with_report_date(events: DataFrame) -> DataFrame:
    """Adds the calendar day of each event and drops rows without a time."""
    return events.filter(F.col("event_time").isNotNull()).withColumn("report_date", F.to_date("event_time"))


def filter_report_date(events: DataFrame, day) -> DataFrame:
    """Rows of one wall-clock day, as a half-open time range so Parquet statistics apply."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return events.filter((F.col("event_time") >= start) & (F.col("event_time") < end)).withColumn(
        "report_date", F.lit(day).cast("date")
    )


def filter_machines(events: DataFrame, roster: DataFrame, keep_position: bool = False) -> DataFrame:
    """Rows of listed machines (exact names); unlisted and null machines drop out."""
    r = as_dimension(roster)
    if keep_position:
        return r.join(events, "machine", "inner", ["machine", "roster_pos"])
    return r.join(events, "machine", "left_semi", ["machine"])


def exclude_users(events: DataFrame, excluded: tuple[str, ...]) -> DataFrame:
    """Drops rows of excluded accounts; rows with a null user stay."""
    return events.filter(~excluded_user("user_name", excluded))


def scope_events(events: DataFrame, roster: DataFrame, settings: Settings) -> DataFrame:
    """Events every motion job works on: timed, listed machine, not an excluded account."""
    e = with_report_date(events)
    e = filter_machines(e, roster)
    return exclude_users(e, settings.excluded_users)


def order_events(scoped: DataFrame, seq=WINDOW) -> DataFrame:
    """Numbers each machine-day's events by (event_time, seq): the order of all later steps."""
    return seq.number(scoped, ["event_time", "seq"], "step_no", "event_time")


def pair_steps(ordered: DataFrame, seq=WINDOW) -> DataFrame:
    """Pairs each event with the next one of its machine-day; the day's last has null ends.

    Neighbours are taken in the order of the numbering, so that one sort serves both. ``seq`` stays, since
    the later steps go by that order too.
    """
    base = ordered.select(*KEY, "step_no", "event_time", "seq", "g_code", "user_name", "x_pos", "y_pos")
    following = {"end_time": "event_time", "_x_next": "x_pos", "_y_next": "y_pos"}
    paired = seq.shift(base, "step_no", following, 1, ["event_time", "seq"])
    return paired.select(
        *KEY, "step_no", F.col("event_time").alias("start_time"), "end_time",
        nan_to_null("x_pos").alias("x_start"), nan_to_null("y_pos").alias("y_start"),
        nan_to_null("_x_next").alias("x_end"), nan_to_null("_y_next").alias("y_end"),
        "g_code", "user_name", "x_pos", "y_pos", "seq",
    )


def step_deltas(steps: DataFrame) -> DataFrame:
    """Elapsed seconds and per-axis displacement rounded to 3 decimals."""
    return steps.withColumns(
        {
            "dt_s": seconds_between("start_time", "end_time"),
            "dx": r3(F.col("x_end") - F.col("x_start")),
            "dy": r3(F.col("y_end") - F.col("y_start")),
        }
    )


def step_velocity(steps: DataFrame) -> DataFrame:
    """Per-axis velocity from the rounded displacement; null for a zero or missing time."""
    dt = F.col("dt_s")
    return steps.withColumns(
        {
            "x_vel": r3(F.when(dt != 0, F.col("dx") / dt)),
            "y_vel": r3(F.when(dt != 0, F.col("dy") / dt)),
        }
    )


def gap_stops(steps: DataFrame, max_gap_s: float) -> DataFrame:
    """A step longer than the gap limit is a stop; a step with no end is not."""
    return steps.withColumn("gap_stop", F.coalesce(F.col("dt_s") > F.lit(max_gap_s), F.lit(False)))


def jump_stops(steps: DataFrame, max_speed: float) -> DataFrame:
    """An implausibly fast step is a manual coordinate reset, so a stop.

    With equal timestamps the velocity is undefined: a step that moved is a reset,
    one that did not is moving.
    """
    m = F.lit(max_speed)

    def over(c):
        return F.coalesce(F.abs(F.col(c)) > m, F.lit(False))

    def nonzero(c):
        return F.coalesce(F.col(c) != 0, F.lit(False))

    instant = F.coalesce(F.col("dt_s") == 0, F.lit(False)) & (nonzero("dx") | nonzero("dy"))
    return steps.withColumn("jump_stop", over("x_vel") | over("y_vel") | instant).withColumn(
        "is_stopped", F.col("gap_stop") | F.col("jump_stop")
    )


COORDS = ("x_start", "y_start", "x_end", "y_end")


def mask_stopped_coords(df: DataFrame, state: str = "is_stopped") -> DataFrame:
    """Zeroes the four start/end coordinates of stopped rows; velocities stay."""
    return df.withColumns({c: F.when(F.col(state), F.lit(0.0)).otherwise(F.col(c)) for c in COORDS})


def state_runs(
    df: DataFrame, state: str, order: str, run_col: str, seq=WINDOW, time_col: str = "start_time",
    sorted_by: list[str] | None = None,
) -> DataFrame:
    """Gaps and islands: a 1-based id that rises each time ``state`` changes along ``order``."""
    d = seq.shift(df, order, {"_prev": state}, -1, sorted_by)
    d = d.withColumn("_flag", state_change_flag(state, F.col("_prev"))).drop("_prev")
    return seq.running_sum(d, "_flag", order, run_col, time_col, sorted_by).drop("_flag")


def classify_steps(steps: DataFrame, settings: Settings, seq=WINDOW) -> DataFrame:
    """pair_steps output to fully measured, classified and masked steps with run ids."""
    s = step_deltas(steps)
    s = step_velocity(s)
    s = gap_stops(s, settings.max_gap_s)
    s = jump_stops(s, settings.max_speed)
    s = mask_stopped_coords(s)
    return state_runs(s, "is_stopped", "step_no", "run_id", seq, sorted_by=["start_time", "seq"])


def motion_steps(events: DataFrame, roster: DataFrame, settings: Settings, seq=WINDOW) -> DataFrame:
    """The full step table of the motion job, one row per scoped event."""
    steps = pair_steps(order_events(scope_events(events, roster, settings), seq), seq)
    return classify_steps(steps, settings, seq)


STEP_COLUMNS = (
    "machine", "report_date", "step_no", "start_time", "end_time", "x_pos", "y_pos",
    "x_start", "y_start", "x_end", "y_end", "dt_s", "dx", "dy", "x_vel", "y_vel",
    "gap_stop", "jump_stop", "is_stopped", "run_id", "g_code", "user_name",
)
