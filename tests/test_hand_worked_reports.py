"""Reports on the hand-worked day of ``test_golden_day``, with every expected value written out by hand."""

import datetime as dt

import pytest

from test_golden_day import GOLDEN, events_from, hm
from toolpath.functions.exprs import KEY
from toolpath.operators import analytics, cycles, reports
from toolpath.plans import backfill
from toolpath.plans.motion import MotionPlan
from toolpath.settings import Settings

DAY, MONDAY, B = dt.date(2024, 1, 2), dt.date(2024, 1, 1), "B (ala 2.5).tap"


@pytest.fixture(scope="module")
def plan(spark):
    roster = spark.createDataFrame([("M1", 1), ("M2", 2)], "machine string, roster_pos long")
    return MotionPlan(events_from(spark, GOLDEN), roster, Settings())


def rows(df, *drop):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_series(plan):
    assert rows(reports.velocity_series(plan.intervals), *KEY) == [
        (1, hm("08:00:00"), hm("08:00:12"), 10.0), (2, hm("08:00:12"), hm("08:01:12"), 0.0), (3, hm("08:01:12"), hm("08:01:24"), -5.0),
        (4, hm("08:01:24"), hm("08:01:25"), 0.0), (5, hm("08:01:25"), None, -2.0),
    ]
    assert rows(reports.position_series_downsampled(plan.ordered), *KEY) == [(hm("08:00:00"), 0.0, 0.0, 7), (hm("08:01:00"), 130.0, 0.0, 10)]


def test_order_report(plan):
    lines = reports.order_report(cycles.program_summary(plan.cycles, plan.settings), plan.roster)
    assert rows(lines.select("roster_pos", "line_no", "g_code")) == [(1, 1, "A.tap"), (1, 2, B)]


def test_totals_as_of_an_upload(spark, plan):
    """Without the lines of 08:01, the day ends in a stop of half a minute."""
    uploaded = plan.events.selectExpr("*", "if(event_time < '2024-01-02 08:01', date'2024-01-03', date'2024-01-05') as batch_date")
    known = MotionPlan(backfill.upload_snapshot(uploaded, dt.date(2024, 1, 4)), plan.roster, plan.settings)
    got = {r.machine: (r.operation_min, r.motion_min, r.stop_min, r.n_cycles) for r in backfill.totals_for(known).collect()}
    assert got == {"M1": (0.7, 0.2, 0.5, 1), "M2": (None, None, None, None)}


def test_stops_and_hours(plan):
    stops = analytics.longest_stops(plan.report_intervals).select("stop_rank", "interval_id", "dur_min", "user_name")
    assert rows(stops) == [(1, 2, 1.0, "op1"), (2, 4, 0.017, "op2")]
    assert rows(analytics.hourly_utilisation(plan.intervals), *KEY) == [(8, 36.0, 61.0)]


def test_operators_and_programs(plan):
    assert rows(analytics.user_daily_activity(plan.report_intervals)) == [("op1", DAY, 2, 1, 0.2, 1.0), ("op2", DAY, 3, 1, 0.4, 0.02)]
    assert rows(analytics.operator_program_matrix(plan.report_intervals)) == [("op1", "A.tap", 1, 0.2, 1), ("op2", B, 2, 0.4, 1)]
    assert rows(analytics.program_changeovers(plan.cycles), *KEY) == [(1, "A.tap", B, hm("08:01:12"))]
    assert rows(analytics.program_fleet_summary(plan.cycles, plan.settings)) == [
        ("A.tap", "A", 1, 1, 1, 1.2, 0.2, 1.0), (B, "B", 1, 1, 1, 0.42, 0.4, 0.02)
    ]
    assert rows(analytics.program_cycle_trend(plan.cycles)) == [("A.tap", MONDAY, 1, 1.2, 1.2), (B, MONDAY, 1, 0.42, 0.417)]


def test_fleet_figures(plan):
    assert rows(analytics.weekly_machine_utilisation(plan.figures)) == [("M1", MONDAY, 1, 1.62, 0.6, 1.02, 2, 0.3704)]
    assert rows(analytics.fleet_daily_utilisation(plan.totals, plan.figures)) == [(DAY, 2, 1, 1, 0, 1.62, 0.6, 1.02, 2)]
    assert rows(analytics.top_machines_by_motion(plan.totals)) == [(DAY, 1, "M1", 0.6, 1.62, 2)]


def test_idle_streaks_go_on_over_days_without_reports(spark):
    """Saturday and Monday are consecutive report days; a single idle day is no streak."""
    states = {"M1": {5: "active", 6: "no_events", 7: "no_events", 8: "only_excluded", 9: "active", 10: "no_events"}, "M2": {d: "active" for d in range(5, 11)}}
    table = [(dt.date(2024, 1, day), machine, state) for machine, days in states.items() for day, state in days.items()]
    totals = spark.createDataFrame(table, "report_date date, machine string, coverage string")
    assert rows(analytics.machine_idle_streaks(totals, Settings())) == [("M1", dt.date(2024, 1, 6), dt.date(2024, 1, 8), 2)]
