"""The chunked strategy for very large machine-days gives exactly the window results."""

import pytest

from compare import data_dir
from toolpath.operators import analytics, reports
from toolpath.operators.sequence import WINDOW, ChunkedSequence, auto_sequence
from toolpath.plans.motion import MotionPlan
from toolpath.sources.tables import Plant


def _same(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_chunked_equals_window(spark, scale):
    plant = Plant(spark, data_dir(scale))
    s = plant.settings()
    # Ten-minute chunks put many chunk boundaries inside every machine-day.
    w = MotionPlan(plant.events, plant.roster, s, WINDOW)
    c = MotionPlan(plant.events, plant.roster, s, ChunkedSequence(600, chunk_rows=50))
    _same(w.steps.select(*sorted(w.steps.columns)), c.steps.select(*sorted(w.steps.columns)))
    _same(w.intervals, c.intervals.select(*w.intervals.columns))
    cols = sorted(w.report_intervals.columns)
    _same(w.report_intervals.select(*cols), c.report_intervals.select(*cols))
    _same(reports.velocity_series(w.intervals, WINDOW), reports.velocity_series(c.intervals, c.sequence))
    _same(w.totals, c.totals)
    _same(analytics.feed_override_summary(w.ordered, WINDOW), analytics.feed_override_summary(c.ordered, c.sequence))
    _same(analytics.program_changeovers(w.cycles, WINDOW), analytics.program_changeovers(c.cycles, c.sequence))


def test_auto_picks_chunks_only_for_a_hot_machine_day(spark):
    plant = Plant(spark, data_dir("sf0.001"))
    counts = MotionPlan(plant.events, plant.roster, plant.settings()).day_counts
    assert auto_sequence(counts).name == "window"
    assert auto_sequence(counts, hot_key_rows=10).name == "chunked"


def test_tasks_grow_with_the_log(spark):
    """What one task sorts stays the same however long the log is."""
    counts = spark.createDataFrame([("M1", 30), ("M2", 50)], "machine string, kept long")
    events = spark.range(80).selectExpr("concat('M', id % 2) AS machine", "date_add(DATE'2024-09-02', CAST(id % 2 AS INT)) AS report_date", "id")
    numbered = auto_sequence(counts, task_rows=2).number(events, ["id"], "step_no", "id")
    assert numbered.rdd.getNumPartitions() == 40
    assert [r.step_no for r in numbered.orderBy("id").collect()] == [i // 2 + 1 for i in range(80)]


def test_tasks_of_a_long_log_are_not_merged(spark):
    """Small shuffle blocks can hold millions of narrow rows, so their size must not decide."""
    counts = spark.createDataFrame([("M1", 30), ("M2", 50)], "machine string, kept long")
    events = spark.range(80).selectExpr("concat('M', id % 20) AS machine", "date_add(DATE'2024-09-02', CAST(id % 2 AS INT)) AS report_date", "id")
    numbered = auto_sequence(counts, task_rows=20).number(events, ["id"], "step_no", "id")
    assert numbered.rdd.getNumPartitions() >= 4
