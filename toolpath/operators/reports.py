"""Report tables: coverage, headline totals, cycle detail, labels and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolpath.functions.exprs import (
    KEY,
    clock_hm,
    excluded_user,
    is_moving,
    mmin_round2,
    program_label,
    truncate_minute,
)
from toolpath.functions.joins import as_dimension, frame
from toolpath.operators.sequence import WINDOW
from toolpath.session import shared_folder
from toolpath.settings import Settings

TOTAL_COLUMNS = (
    "report_date", "machine", "roster_pos", "coverage", "operation_min", "operation_hr",
    "motion_min", "motion_hr", "stop_min", "stop_hr", "n_cycles",
)


def roster_calendar(days: DataFrame, roster: DataFrame) -> DataFrame:
    """Every roster machine on every given day.

    The distinct days, bounded by the calendar, are read and each roster row expands over exactly
    those, so a machine whose clock is centuries off adds one day and not the time between. The
    output is the report grid itself: it grows with machines times days, never with events.
    """
    found = sorted(r[0] for r in days.select(F.col("report_date").cast("string")).distinct().collect())
    dates = F.explode(F.split(F.lit(",".join(found)), ",").cast("array<date>")) if found else F.lit(None).cast("date")
    grid = frame(roster).select(dates.alias("report_date"), "machine", "roster_pos")
    return grid if found else grid.limit(0)


def day_counts(events: DataFrame, settings: Settings) -> DataFrame:
    """Timed rows per day and machine, all and without excluded accounts, from one read of the log.

    Stored, since several questions are answered from them: which days have data, which machines
    were active, and how large the largest machine-day is.
    """
    shared_folder(events.sparkSession)
    return events.filter(F.col("event_time").isNotNull()).groupBy(
        F.to_date("event_time").alias("report_date"), "machine"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~excluded_user("user_name", settings.excluded_users)).alias("kept"),
    ).checkpoint()


def machine_coverage(daily: DataFrame, roster: DataFrame) -> DataFrame:
    """For each day with data and roster machine: active, only_excluded or no_events; from ``day_counts``."""
    roster = as_dimension(roster)
    days = daily.select("report_date").distinct()
    counts = roster.join(daily, "machine", "left_semi", ["machine"])
    grid = roster_calendar(days, roster)
    cov = grid.join(counts, ["report_date", "machine"], "left")
    coverage = (
        F.when(F.col("kept") > 0, "active").when(F.col("rows") > 0, "only_excluded").otherwise("no_events")
    )
    return cov.select("report_date", "machine", "roster_pos", coverage.alias("coverage"))


def machine_day_totals(coverage: DataFrame, figures: DataFrame) -> DataFrame:
    """Headline figures per roster machine and day with data; null unless active."""
    f = figures.select(
        *KEY, "operation_min", "operation_hr", "motion_min", "motion_hr", "stop_min", "stop_hr", "n_cycles"
    )
    t = coverage.join(f, ["report_date", "machine"], "left")
    active = F.col("coverage") == "active"
    vals = {c: F.when(active, F.col(c)) for c in TOTAL_COLUMNS[4:]}
    return t.withColumns(vals).select(*TOTAL_COLUMNS)


def cycle_detail(rep: DataFrame, settings: Settings) -> DataFrame:
    """One report line per interval: cycle number, clock times, minutes, state, user, label."""
    return rep.select(
        *KEY,
        "interval_id",
        (F.col("cycle_id") + 1).alias("cycle_no"),
        clock_hm("start_time").alias("start_hm"),
        clock_hm("end_time").alias("end_hm"),
        mmin_round2("dur_mmin").alias("duration_min"),
        F.when(is_moving("vel"), "MOVIMIENTO").otherwise("DETENIDO").alias("state"),
        "user_name",
        program_label("g_code", settings.label_strip, settings.no_program, settings.no_program_detail_label).alias(
            "program_label"
        ),
    )


def program_labels(events: DataFrame, settings: Settings) -> DataFrame:
    """Summary and detail labels of every distinct raw program name."""
    g = events.select("g_code").filter(F.col("g_code").isNotNull()).distinct()
    return g.select(
        "g_code",
        program_label("g_code", settings.label_strip, settings.no_program, settings.no_program_summary_label).alias(
            "summary_label"
        ),
        program_label("g_code", settings.label_strip, settings.no_program, settings.no_program_detail_label).alias(
            "detail_label"
        ),
    )


def position_series(ordered: DataFrame) -> DataFrame:
    """Raw X/Y positions over time of the scoped, ordered events."""
    return ordered.select(*KEY, "step_no", "event_time", "x_pos", "y_pos")


def position_series_downsampled(ordered: DataFrame) -> DataFrame:
    """One point per machine and wall-clock minute: the minute's first position."""
    o = ordered.withColumn("minute", truncate_minute("event_time"))
    return o.groupBy(*KEY, "minute").agg(
        F.min_by("x_pos", "step_no").alias("x_pos"),
        F.min_by("y_pos", "step_no").alias("y_pos"),
        F.count(F.lit(1)).alias("events"),
    )


def velocity_series(intervals: DataFrame, seq=WINDOW) -> DataFrame:
    """Each interval's speed held from its start to the next interval's start."""
    i = seq.shift(intervals.select(*KEY, "interval_id", "start_time", "vel"), "interval_id", {"to_time": "start_time"}, 1)
    return i.select(*KEY, "interval_id", F.col("start_time").alias("from_time"), "to_time", "vel")


def turning_points(rep: DataFrame) -> DataFrame:
    """Start times of reversing intervals, with the cycle each one opens."""
    return rep.filter("dir_change").select(*KEY, "interval_id", F.col("start_time").alias("turn_time"), "cycle_id")


def order_report(summary: DataFrame, roster: DataFrame) -> DataFrame:
    """Report line numbers per date: roster position, then raw program by code point."""
    s = as_dimension(roster).join(summary, "machine", "inner", ["machine", "roster_pos"])
    w = Window.partitionBy("report_date").orderBy("roster_pos", "g_code")
    return s.withColumn("line_no", F.row_number().over(w).cast("long"))
