"""Steps to runs to intervals.

Two grouping passes, both on the machine-day key plus a run id, so they reuse the
partitioning of the step windows. They cannot be fused: the minimum-run rule needs
run lengths, and program voting counts steps in the first pass but runs in the
second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolpath.functions.exprs import KEY, first_non_null, last_non_null, r3, seconds_between
from toolpath.operators.sequence import WINDOW
from toolpath.operators.steps import COORDS, mask_stopped_coords, state_runs
from toolpath.settings import Settings


def resolve_program(g_code: str, order: str, no_program: str) -> Column:
    """The first row's program, even if null; past the placeholder, the most frequent one.

    The placeholder itself votes, nulls do not, and a tie goes to the smallest text.
    """
    first = F.min_by(F.col(g_code), F.col(order))
    return F.when(first == F.lit(no_program), F.mode(F.col(g_code), True)).otherwise(first)


def collapse_runs(steps: DataFrame, settings: Settings) -> DataFrame:
    """One row per run of steps: bounds, coordinates, state, user and program."""
    return steps.groupBy(*KEY, "run_id").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        first_non_null("x_start", "step_no").alias("x_start"),
        first_non_null("y_start", "step_no").alias("y_start"),
        last_non_null("x_end", "step_no").alias("x_end"),
        last_non_null("y_end", "step_no").alias("y_end"),
        F.bool_or("is_stopped").alias("is_stopped"),
        first_non_null("user_name", "step_no").alias("user_name"),
        resolve_program("g_code", "step_no", settings.no_program).alias("g_code"),
        F.count(F.lit(1)).alias("steps"),
    )


def mask_short_runs(runs: DataFrame, min_run_s: float) -> DataFrame:
    """Run length in seconds; runs under the minimum lose their coordinates."""
    r = runs.withColumn("run_s", seconds_between("start_time", "end_time"))
    short = F.coalesce(F.col("run_s") < F.lit(min_run_s), F.lit(False))
    return r.withColumns({c: F.when(short, F.lit(0.0)).otherwise(F.col(c)) for c in COORDS})


def run_velocity(runs: DataFrame) -> DataFrame:
    """Net displacement over run length, per axis (not path length)."""
    t = F.col("run_s")
    r = runs.withColumns(
        {"dx": r3(F.col("x_end") - F.col("x_start")), "dy": r3(F.col("y_end") - F.col("y_start"))}
    )
    return r.withColumns(
        {"x_vel": r3(F.when(t != 0, F.col("dx") / t)), "y_vel": r3(F.when(t != 0, F.col("dy") / t))}
    )


def clamp_velocity(runs: DataFrame, limit: float) -> DataFrame:
    """An axis velocity beyond the limit becomes 0, not the limit; axes are independent."""
    m = F.lit(limit)
    return runs.withColumns(
        {c: F.when(F.abs(F.col(c)) > m, F.lit(0.0)).otherwise(F.col(c)) for c in ("x_vel", "y_vel")}
    )


def signed_speed(runs: DataFrame) -> DataFrame:
    """Euclidean speed signed by X, or by Y where the X velocity is 0."""
    x, y = F.col("x_vel"), F.col("y_vel")
    sign = F.when(x != 0, F.signum(x)).otherwise(F.signum(y))
    return runs.withColumn("vel", r3(F.sqrt(x * x + y * y)) * sign + F.lit(0.0))


def reclassify_stationary(runs: DataFrame) -> DataFrame:
    """A run with zero net speed is a stop; stops lose their coordinates."""
    r = runs.withColumn("is_stopped", F.col("is_stopped") | F.coalesce(F.col("vel") == 0, F.lit(False)))
    return mask_stopped_coords(r)


def measure_runs(runs: DataFrame, settings: Settings) -> DataFrame:
    """collapse_runs output through the minimum-run, velocity, clamp and speed rules."""
    r = mask_short_runs(runs, settings.min_run_s)
    r = run_velocity(r)
    r = clamp_velocity(r, settings.velocity_limit)
    r = signed_speed(r)
    return reclassify_stationary(r)


def number_intervals(runs: DataFrame, seq=WINDOW) -> DataFrame:
    """Gives consecutive runs of one state the same interval_id."""
    return state_runs(runs, "is_stopped", "run_id", "interval_id", seq, "start_time")


def merge_runs(runs: DataFrame, settings: Settings, seq=WINDOW) -> DataFrame:
    """Consecutive runs of one state merge into the final moving and stopped intervals."""
    return number_intervals(runs, seq).groupBy(*KEY, "interval_id").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        first_non_null("x_start", "run_id").alias("x_start"),
        first_non_null("y_start", "run_id").alias("y_start"),
        last_non_null("x_end", "run_id").alias("x_end"),
        last_non_null("y_end", "run_id").alias("y_end"),
        F.avg("vel").alias("vel"),
        resolve_program("g_code", "run_id", settings.no_program).alias("g_code"),
        first_non_null("user_name", "run_id").alias("user_name"),
    ).withColumn("is_open", F.col("end_time").isNull())


INTERVAL_COLUMNS = (
    "machine", "report_date", "interval_id", "start_time", "end_time", "x_start", "y_start",
    "x_end", "y_end", "vel", "g_code", "user_name", "is_open",
)
