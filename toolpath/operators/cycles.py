"""Intervals to durations, reversals, work cycles and per-day figures.

A work cycle ends at each direction reversal: the sign of an interval's velocity is
compared with the interval two rows back, which skips the stop between two passes.
All windows and groupings keep the machine-day key as prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolpath.functions.exprs import (
    KEY,
    first_non_null,
    hours_from_minutes,
    is_moving,
    is_stop,
    milli_minutes,
    mmin_mean_round2,
    mmin_round2,
    mmin_to_min,
    program_label,
)
from toolpath.operators.sequence import WINDOW
from toolpath.settings import Settings


def interval_durations(intervals: DataFrame) -> DataFrame:
    """Duration in thousandths of a minute (exact) and in minutes to 3 decimals."""
    return intervals.withColumn("dur_mmin", milli_minutes("start_time", "end_time")).withColumn(
        "dur_min", mmin_to_min("dur_mmin")
    )


def direction_changes(intervals: DataFrame, seq=WINDOW) -> DataFrame:
    """Sign of velocity, and whether it is opposite to the sign two intervals back."""
    i = intervals.withColumn("dir", F.signum("vel").cast("int"))
    i = seq.shift(i, "interval_id", {"_back2": "dir"}, -2)
    return i.withColumn("dir_change", F.coalesce(F.abs(F.col("dir") - F.col("_back2")) == 2, F.lit(False))).drop(
        "_back2"
    )


def cycle_ids(intervals: DataFrame, seq=WINDOW) -> DataFrame:
    """0-based running count of reversals: the cycle each interval belongs to."""
    return seq.running_sum(intervals, F.col("dir_change").cast("long"), "interval_id", "cycle_id", "start_time")


def report_intervals(intervals: DataFrame, seq=WINDOW) -> DataFrame:
    """Intervals with durations, reversal flags and cycle ids: the input of every report table."""
    return cycle_ids(direction_changes(interval_durations(intervals), seq), seq)


def _split_sums():
    moving = F.when(is_moving("vel"), F.col("dur_mmin"))
    stopped = F.when(is_stop("vel"), F.col("dur_mmin"))
    return (
        F.coalesce(F.sum("dur_mmin"), F.lit(0)).alias("operation_mmin"),
        F.coalesce(F.sum(moving), F.lit(0)).alias("motion_mmin"),
        F.coalesce(F.sum(stopped), F.lit(0)).alias("stop_mmin"),
    )


def day_figures(rep: DataFrame) -> DataFrame:
    """Operating, moving and stopped time and cycle count per machine-day."""
    agg = rep.groupBy(*KEY).agg(
        *_split_sums(),
        (F.max("cycle_id") + 1).alias("n_cycles"),
        F.sum(F.col("dir_change").cast("long")).alias("reversals"),
    )
    return agg.withColumns(
        {
            "operation_min": mmin_round2("operation_mmin"),
            "motion_min": mmin_round2("motion_mmin"),
            "stop_min": mmin_round2("stop_mmin"),
        }
    ).withColumns(
        {
            "operation_hr": hours_from_minutes("operation_min"),
            "motion_hr": hours_from_minutes("motion_min"),
            "stop_hr": hours_from_minutes("stop_min"),
        }
    )


def cycle_summary(rep: DataFrame) -> DataFrame:
    """Per cycle: total, moving and stopped minutes (unrounded) and the first program."""
    agg = rep.groupBy(*KEY, "cycle_id").agg(
        *_split_sums(),
        first_non_null("g_code", "interval_id").alias("g_code"),
        first_non_null("user_name", "interval_id").alias("user_name"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    )
    return agg.withColumns(
        {
            "duration_min": mmin_to_min("operation_mmin"),
            "motion_min": mmin_to_min("motion_mmin"),
            "stop_min": mmin_to_min("stop_mmin"),
        }
    )


def program_summary(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Per machine-day and raw program: cycle count and mean cycle minutes to 2 decimals."""
    agg = (
        cycles.filter(F.col("g_code").isNotNull())
        .groupBy(*KEY, "g_code")
        .agg(
            F.count(F.lit(1)).alias("n_cycles"),
            F.sum("operation_mmin").alias("_d"),
            F.sum("motion_mmin").alias("_m"),
            F.sum("stop_mmin").alias("_s"),
        )
    )
    return agg.select(
        *KEY,
        "g_code",
        program_label("g_code", settings.label_strip, settings.no_program, settings.no_program_summary_label).alias(
            "program_label"
        ),
        "n_cycles",
        mmin_mean_round2("_d", "n_cycles").alias("avg_duration_min"),
        mmin_mean_round2("_m", "n_cycles").alias("avg_motion_min"),
        mmin_mean_round2("_s", "n_cycles").alias("avg_stop_min"),
    )
