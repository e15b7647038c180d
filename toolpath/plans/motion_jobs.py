"""Motion jobs over a plant folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the plant's tables (see ``toolpath.sources.tables``).
Jobs that must store their result write it under a fresh store folder (see
``toolpath.session``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from toolpath.functions.exprs import KEY
from toolpath.operators import cycles, reports, runs, steps
from toolpath.plans.motion import MotionPlan
from toolpath.session import new_store
from toolpath.sources.store import store_by_date
from toolpath.sources.tables import EVENT_COLUMNS, Plant

DEFAULT_DAY = dt.date(2024, 9, 10)


def _plan(spark: SparkSession, root: str) -> MotionPlan:
    return MotionPlan.from_plant(spark, root)


# -- event filters ---------------------------------------------------------------------


def filter_report_date(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Event rows of one wall-clock day."""
    ev = Plant(spark, root).events.select(*EVENT_COLUMNS)
    return steps.filter_report_date(ev, day)


def filter_machines(spark: SparkSession, root: str) -> DataFrame:
    """Event rows of roster machines, with their roster position."""
    plant = Plant(spark, root)
    ev = plant.events.select(*EVENT_COLUMNS)
    return steps.filter_machines(ev, plant.roster, keep_position=True).select(*EVENT_COLUMNS, "roster_pos")


def exclude_users(spark: SparkSession, root: str) -> DataFrame:
    """Event rows not logged by an excluded account."""
    plant = Plant(spark, root)
    return steps.exclude_users(plant.events.select(*EVENT_COLUMNS), plant.settings().excluded_users)


def order_events(spark: SparkSession, root: str) -> DataFrame:
    """Scoped events numbered in time order within each machine-day."""
    return _plan(spark, root).ordered.select(
        *KEY, "step_no", "seq", "event_time", "x_pos", "y_pos", "g_code", "user_name"
    )


# -- steps -----------------------------------------------------------------------------

STEP_KEY = (*KEY, "step_no")


def pair_steps(spark: SparkSession, root: str) -> DataFrame:
    """Each event paired with the next event of its machine-day."""
    return _plan(spark, root).paired.select(
        *STEP_KEY, "start_time", "end_time", "x_start", "y_start", "x_end", "y_end", "g_code", "user_name"
    )


def step_deltas(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).steps.select(*STEP_KEY, "dt_s", "dx", "dy")


def step_velocity(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).steps.select(*STEP_KEY, "x_vel", "y_vel")


def gap_stops(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).steps.select(*STEP_KEY, "dt_s", "gap_stop")


def jump_stops(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).steps.select(*STEP_KEY, "gap_stop", "jump_stop", "is_stopped")


def mask_stopped_coords(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).steps.select(
        *STEP_KEY, "is_stopped", "x_start", "y_start", "x_end", "y_end", "x_vel", "y_vel"
    )


def state_runs(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).steps.select(*STEP_KEY, "is_stopped", "run_id")


def coordinate_resets(spark: SparkSession, root: str) -> DataFrame:
    """Steps judged to be manual coordinate resets, with raw (unmasked) positions."""
    p = _plan(spark, root)
    s = steps.step_velocity(steps.step_deltas(p.paired))
    s = steps.jump_stops(steps.gap_stops(s, p.settings.max_gap_s), p.settings.max_speed)
    return s.filter("jump_stop").select(
        *STEP_KEY, "start_time", "end_time", "x_start", "y_start", "x_end", "y_end", "x_vel", "y_vel"
    )


def motion_steps(spark: SparkSession, root: str) -> DataFrame:
    """The step table, stored partitioned by report_date and read back."""
    plan = _plan(spark, root)
    df = plan.steps.select(*steps.STEP_COLUMNS)
    return store_by_date(df, new_store(spark, "steps"), plan.dates, ["machine", "step_no"])


# -- runs ------------------------------------------------------------------------------

RUN_KEY = (*KEY, "run_id")


def resolve_program(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).collapsed.select(*RUN_KEY, "g_code")


def collapse_runs(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).collapsed.select(
        *RUN_KEY, "start_time", "end_time", "x_start", "y_start", "x_end", "y_end",
        "is_stopped", "user_name", "g_code", "steps",
    )


def mask_short_runs(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return runs.mask_short_runs(p.collapsed, p.settings.min_run_s).select(
        *RUN_KEY, "run_s", "x_start", "y_start", "x_end", "y_end"
    )


def run_velocity(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    r = runs.run_velocity(runs.mask_short_runs(p.collapsed, p.settings.min_run_s))
    return r.select(*RUN_KEY, "dx", "dy", "x_vel", "y_vel")


def clamp_velocity(spark: SparkSession, root: str, limit: float | None = None) -> DataFrame:
    """Run axis velocities with values beyond ``limit`` (default: max_speed) set to 0."""
    p = _plan(spark, root)
    r = runs.run_velocity(runs.mask_short_runs(p.collapsed, p.settings.min_run_s))
    lim = p.settings.max_speed if limit is None else limit
    return runs.clamp_velocity(r, lim).select(*RUN_KEY, "x_vel", "y_vel")


def signed_speed(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).runs.select(*RUN_KEY, "vel")


def reclassify_stationary(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).runs.select(
        *RUN_KEY, "is_stopped", "vel", "x_start", "y_start", "x_end", "y_end"
    )


def merge_runs(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).intervals.select(*runs.INTERVAL_COLUMNS)


def motion_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The interval table, stored partitioned by report_date and read back."""
    plan = _plan(spark, root)
    df = plan.intervals.select(*runs.INTERVAL_COLUMNS)
    return store_by_date(df, new_store(spark, "intervals"), plan.dates, ["machine", "interval_id"])


# -- intervals to report figures -------------------------------------------------------

INTERVAL_KEY = (*KEY, "interval_id")


def interval_durations(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).report_intervals.select(
        *INTERVAL_KEY, "start_time", "end_time", "vel", "g_code", "user_name", "dur_min"
    )


def direction_changes(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).report_intervals.select(*INTERVAL_KEY, "dir", "dir_change")


def cycle_ids(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).report_intervals.select(*INTERVAL_KEY, "dir_change", "cycle_id")


def operation_time(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).figures.select(*KEY, "operation_min", "operation_hr")


def motion_stop_time(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).figures.select(*KEY, "motion_min", "motion_hr", "stop_min", "stop_hr")


def cycle_count(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).figures.select(*KEY, "n_cycles", "reversals")


def machine_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).coverage.select("report_date", "machine", "roster_pos", "coverage")


def machine_day_totals(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).totals


def cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).cycles.select(
        *KEY, "cycle_id", "duration_min", "motion_min", "stop_min", "g_code"
    )


def program_summary(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return cycles.program_summary(p.cycles, p.settings)


def order_report(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    s = cycles.program_summary(p.cycles, p.settings)
    return reports.order_report(s, p.roster).select("report_date", "machine", "g_code", "roster_pos", "line_no")


def cycle_detail(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return reports.cycle_detail(p.report_intervals, p.settings)


def program_labels(spark: SparkSession, root: str) -> DataFrame:
    plant = Plant(spark, root)
    return reports.program_labels(plant.events, plant.settings())


def position_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.position_series(_plan(spark, root).ordered)


def position_series_downsampled(spark: SparkSession, root: str) -> DataFrame:
    return reports.position_series_downsampled(_plan(spark, root).ordered)


def velocity_series(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return reports.velocity_series(p.intervals, p.sequence)


def turning_points(spark: SparkSession, root: str) -> DataFrame:
    return reports.turning_points(_plan(spark, root).report_intervals)

