"""The motion job: whole event log to steps, runs and intervals for every machine-day.

``MotionPlan`` builds each stage once, lazily, so that a job asking for several stages
gets one logical plan per stage sharing the same scan and exchange.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from toolpath.functions.exprs import KEY
from toolpath.functions.joins import Dimension, as_dimension
from toolpath.operators import cycles, reports, runs, steps
from toolpath.operators import sequence as sequencing
from toolpath.settings import Settings
from toolpath.sources.tables import Plant


class MotionPlan:
    """Stages of the motion job over one event log, roster and settings."""

    def __init__(self, events: DataFrame, roster: "DataFrame | Dimension", settings: Settings, sequence=None):
        """``sequence`` is a strategy from ``toolpath.operators.sequence``; by default it is
        chosen from the size of the largest machine-day."""
        self.events = events
        self.roster = as_dimension(roster)
        self.settings = settings
        self._sequence = sequence

    @classmethod
    def from_plant(cls, spark: SparkSession, root: str, settings: Settings | None = None, sequence=None) -> "MotionPlan":
        plant = Plant(spark, root)
        return cls(plant.events, plant.roster, settings or plant.settings(), sequence)

    def with_events(self, events: DataFrame) -> "MotionPlan":
        return MotionPlan(events, self.roster, self.settings, self._sequence)

    @cached_property
    def scoped(self) -> DataFrame:
        return steps.scope_events(self.events, self.roster, self.settings)

    @cached_property
    def day_counts(self) -> DataFrame:
        return reports.day_counts(self.events, self.settings)

    @cached_property
    def dates(self) -> list:
        """Every day with data, in scope or not: the days that a run over these events covers."""
        return sorted(r[0] for r in self.day_counts.select("report_date").distinct().collect())

    @cached_property
    def sequence(self):
        if self._sequence is not None:
            return self._sequence
        return sequencing.auto_sequence(self.roster.join(self.day_counts, "machine", "left_semi", ["machine"]))

    @cached_property
    def ordered(self) -> DataFrame:
        return steps.order_events(self.scoped, self.sequence)

    @cached_property
    def paired(self) -> DataFrame:
        return steps.pair_steps(self.ordered, self.sequence)

    @cached_property
    def steps(self) -> DataFrame:
        return steps.classify_steps(self.paired, self.settings, self.sequence)

    @cached_property
    def collapsed(self) -> DataFrame:
        return runs.collapse_runs(self.steps, self.settings)

    @cached_property
    def runs(self) -> DataFrame:
        return runs.measure_runs(self.collapsed, self.settings)

    @cached_property
    def run_intervals(self) -> DataFrame:
        """Which interval each run became part of."""
        return runs.number_intervals(self.runs, self.sequence).select(*KEY, "run_id", "interval_id")

    @cached_property
    def intervals(self) -> DataFrame:
        return runs.merge_runs(self.runs, self.settings, self.sequence)

    @cached_property
    def report_intervals(self) -> DataFrame:
        return cycles.report_intervals(self.intervals, self.sequence)

    @cached_property
    def figures(self) -> DataFrame:
        return cycles.day_figures(self.report_intervals)

    @cached_property
    def cycles(self) -> DataFrame:
        return cycles.cycle_summary(self.report_intervals)

    @cached_property
    def coverage(self) -> DataFrame:
        return reports.machine_coverage(self.day_counts, self.roster)

    @cached_property
    def totals(self) -> DataFrame:
        return reports.machine_day_totals(self.coverage, self.figures)


def motion_intervals(events: DataFrame, roster: DataFrame, settings: Settings) -> DataFrame:
    """Moving and stopped intervals of every listed machine and day."""
    return MotionPlan(events, roster, settings).intervals.select(*runs.INTERVAL_COLUMNS)


def motion_steps(events: DataFrame, roster: DataFrame, settings: Settings) -> DataFrame:
    """The classified step table of every listed machine and day."""
    return MotionPlan(events, roster, settings).steps.select(*steps.STEP_COLUMNS)
