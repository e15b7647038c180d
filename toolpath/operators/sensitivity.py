"""How far report figures depend on the gap and run-length limits."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolpath.functions.exprs import is_moving, micros_between
from toolpath.operators import cycles, runs, steps
from toolpath.operators.sequence import WINDOW
from toolpath.settings import Settings

MAX_GAPS_S = (2.0, 3.0, 5.0, 10.0)
MIN_RUNS_S = (5.0, 10.0, 20.0, 30.0)


def threshold_sensitivity(
    paired: DataFrame, settings: Settings, seq=WINDOW, max_gaps_s: tuple = MAX_GAPS_S, min_runs_s: tuple = MIN_RUNS_S
) -> DataFrame:
    """Per machine and pair of limits: moving and standing seconds and number of cycles over all days.

    ``paired`` are the steps before they are classified. Steps are judged under every gap limit where they
    lie, since the log is dealt by machine and day only once. Each of the far fewer runs is then judged under
    every length limit, as if by machines of their own whose name includes the limits.
    """
    named = lambda name, values: F.explode(F.array(*map(F.lit, values))).alias(name)
    limits = replace(settings, min_run_s=F.col("machine.run"))

    def judged(gap: float) -> DataFrame:
        found = runs.collapse_runs(steps.classify_steps(paired, replace(settings, max_gap_s=gap), seq), settings)
        return found.withColumn("machine", F.struct("machine", F.lit(gap).alias("gap")))

    collapsed = reduce(DataFrame.union, map(judged, max_gaps_s))
    machine = F.struct("machine.machine", "machine.gap", F.col("_run").alias("run"))
    measured = runs.measure_runs(collapsed.select("*", named("_run", min_runs_s)).withColumn("machine", machine).drop("_run"), limits)
    intervals = cycles.report_intervals(runs.merge_runs(measured, limits, seq), seq)
    length = F.coalesce(micros_between("start_time", "end_time"), F.lit(0))
    daily = intervals.groupBy("machine", "report_date").agg(
        F.sum(F.when(is_moving("vel"), length).otherwise(0)).alias("_moving"),
        F.sum(F.when(is_moving("vel"), 0).otherwise(length)).alias("_standing"),
        (F.max("cycle_id") + 1).alias("_cycles"),
    )
    return daily.groupBy("machine").agg(
        (F.sum("_moving") / 1e6).alias("motion_s"), (F.sum("_standing") / 1e6).alias("stop_s"), F.sum("_cycles").alias("n_cycles")
    ).select(
        "machine.machine", F.col("machine.gap").alias("max_gap_s"), F.col("machine.run").alias("min_run_s"), "motion_s", "stop_s", "n_cycles"
    )
