"""Fleet analytics jobs over a plant folder; each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toolpath.operators import analytics
from toolpath.plans.motion import MotionPlan
from toolpath.sources.tables import Plant


def _plan(spark: SparkSession, root: str) -> MotionPlan:
    return MotionPlan.from_plant(spark, root)


# -- raw log -----------------------------------------------------------------------------


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_events(Plant(spark, root).events)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_events(Plant(spark, root).events)


def event_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    plant = Plant(spark, root)
    return analytics.event_quality_profile(plant.events, plant.settings())


def excluded_user_activity(spark: SparkSession, root: str) -> DataFrame:
    plant = Plant(spark, root)
    return analytics.excluded_user_activity(plant.events, plant.settings())


def unlisted_machines(spark: SparkSession, root: str) -> DataFrame:
    plant = Plant(spark, root)
    return analytics.unlisted_machines(plant.events, plant.roster)


def user_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_name_variants(Plant(spark, root).events)


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_users(Plant(spark, root).events)


# -- scoped events and steps ---------------------------------------------------------------


def feed_override_summary(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return analytics.feed_override_summary(p.ordered, p.sequence)


def machine_day_span(spark: SparkSession, root: str) -> DataFrame:
    return analytics.machine_day_span(_plan(spark, root).ordered)


def axis_travel(spark: SparkSession, root: str) -> DataFrame:
    return analytics.axis_travel(_plan(spark, root).steps)


def approx_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return analytics.approx_gap_quantiles(p.steps, p.settings.max_gap_s)


# -- intervals, cycles and totals ------------------------------------------------------------


def stop_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stop_duration_histogram(_plan(spark, root).intervals)


def approx_stop_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_stop_duration_percentiles(_plan(spark, root).intervals)


def longest_stops(spark: SparkSession, root: str) -> DataFrame:
    return analytics.longest_stops(_plan(spark, root).report_intervals)


def hourly_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_utilisation(_plan(spark, root).intervals)


def user_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_daily_activity(_plan(spark, root).report_intervals)


def operator_program_matrix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.operator_program_matrix(_plan(spark, root).report_intervals)


def approx_program_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_program_heavy_hitters(_plan(spark, root).report_intervals)


def program_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return analytics.program_fleet_summary(p.cycles, p.settings)


def program_cycle_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.program_cycle_trend(_plan(spark, root).cycles)


def program_changeovers(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return analytics.program_changeovers(p.cycles, p.sequence)


def top_machines_by_motion(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_machines_by_motion(_plan(spark, root).totals)


def machine_idle_streaks(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return analytics.machine_idle_streaks(p.totals, p.settings)


def weekly_machine_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekly_machine_utilisation(_plan(spark, root).figures)


def fleet_daily_utilisation(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return analytics.fleet_daily_utilisation(p.totals, p.figures)


def machine_day_load(spark: SparkSession, root: str) -> DataFrame:
    return analytics.machine_day_load(_plan(spark, root).scoped)


# -- staffing and planning -------------------------------------------------------------------


def shift_utilisation(spark: SparkSession, root: str) -> DataFrame:
    plant = Plant(spark, root)
    return analytics.shift_utilisation(_plan(spark, root).intervals, plant.table("shift_calendar"), plant.roster)


def program_setup_time(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return analytics.program_setup_time(p.scoped, p.intervals, p.settings)


def concurrent_motion(spark: SparkSession, root: str) -> DataFrame:
    return analytics.concurrent_motion(_plan(spark, root).intervals)


def operator_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.operator_overlaps(_plan(spark, root).intervals)


def production_batches(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return analytics.production_batches(p.cycles, p.sequence)
