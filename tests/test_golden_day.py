"""A hand-worked day of one machine: every stage's result is known exactly."""

import datetime as dt

import pytest

from toolpath.operators import cycles, reports
from toolpath.plans.motion import MotionPlan
from toolpath.settings import Settings

# Made-up log lines for the test: time, program, X, Y, feed override, user, machine.
GOLDEN = """\
2024-01-02 08:00:00,No File Loaded.,0,0,100,op1,M1
2024-01-02 08:00:03,A.tap,30,0,100,op1,M1
2024-01-02 08:00:06,A.tap,60,0,100,op1,M1
2024-01-02 08:00:09,A.tap,90,0,100,op1,M1
2024-01-02 08:00:12,A.tap,120,0,100,op1,M1
2024-01-02 08:00:14,A.tap,999,999,100,ADMIN,M1
2024-01-02 08:00:40,A.tap,120,0,100,op1,M1
2024-01-02 08:00:42,A.tap,130,0,100,op1,M1
2024-01-02 08:01:12,B (ala 2.5).tap,130,0,100,op2,M1
2024-01-02 08:01:15,B (ala 2.5).tap,121,12,100,op2,M1
2024-01-02 08:01:18,B (ala 2.5).tap,112,24,100,op2,M1
2024-01-02 08:01:21,B (ala 2.5).tap,103,36,100,op2,M1
2024-01-02 08:01:24,B (ala 2.5).tap,94,48,100,op2,M1
2024-01-02 08:01:25,B (ala 2.5).tap,0,0,100,op2,M1
2024-01-02 08:01:28,B (ala 2.5).tap,0,-6,100,op2,M1
2024-01-02 08:01:31,B (ala 2.5).tap,0,-12,100,op2,M1
2024-01-02 08:01:34,B (ala 2.5).tap,0,-18,100,op2,M1
2024-01-02 08:01:37,B (ala 2.5).tap,0,-24,100,op2,M1
"""

SCHEMA = (
    "seq long, event_time timestamp_ntz, g_code string, x_pos double, y_pos double, fro double, "
    "user_name string, machine string"
)


def events_from(spark, text):
    rows = []
    for i, line in enumerate(text.strip().splitlines(), 1):
        t, g, x, y, f, u, m = line.split(",")
        rows.append((i, dt.datetime.fromisoformat(t), g, float(x), float(y), float(f), u or None, m))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def plan(spark):
    roster = spark.createDataFrame([("M1", 1), ("M2", 2)], "machine string, roster_pos long")
    return MotionPlan(events_from(spark, GOLDEN), roster, Settings())


def hm(s):
    return dt.datetime.fromisoformat(f"2024-01-02 {s}")


def test_intervals(plan):
    rows = plan.intervals.orderBy("interval_id").collect()
    got = [
        (r.interval_id, r.start_time, r.end_time, (r.x_start, r.y_start), (r.x_end, r.y_end), r.vel, r.g_code, r.user_name)
        for r in rows
    ]
    assert got == [
        (1, hm("08:00:00"), hm("08:00:12"), (0.0, 0.0), (120.0, 0.0), 10.0, "A.tap", "op1"),
        (2, hm("08:00:12"), hm("08:01:12"), (0.0, 0.0), (0.0, 0.0), 0.0, "A.tap", "op1"),
        (3, hm("08:01:12"), hm("08:01:24"), (130.0, 0.0), (94.0, 48.0), -5.0, "B (ala 2.5).tap", "op2"),
        (4, hm("08:01:24"), hm("08:01:25"), (0.0, 0.0), (0.0, 0.0), 0.0, "B (ala 2.5).tap", "op2"),
        (5, hm("08:01:25"), hm("08:01:37"), (0.0, 0.0), (0.0, -24.0), -2.0, "B (ala 2.5).tap", "op2"),
    ]


def test_cycles_and_reversals(plan):
    rows = plan.report_intervals.orderBy("interval_id").collect()
    assert [r.dur_mmin for r in rows] == [200, 1000, 200, 17, 200]
    assert [r.dir_change for r in rows] == [False, False, True, False, False]
    assert [r.cycle_id for r in rows] == [0, 0, 1, 1, 1]
    turns = reports.turning_points(plan.report_intervals).collect()
    assert [(t.turn_time, t.cycle_id) for t in turns] == [(hm("08:01:12"), 1)]


def test_totals_and_coverage(plan):
    t = {r.machine: r for r in plan.totals.collect()}
    m1 = t["M1"]
    assert (m1.coverage, m1.operation_min, m1.operation_hr) == ("active", 1.62, 0.03)
    assert (m1.motion_min, m1.motion_hr, m1.stop_min, m1.stop_hr, m1.n_cycles) == (0.6, 0.01, 1.02, 0.02, 2)
    assert t["M2"].coverage == "no_events" and t["M2"].operation_min is None


def test_cycle_and_program_summary(plan):
    c = {r.cycle_id: (r.duration_min, r.motion_min, r.stop_min, r.g_code) for r in plan.cycles.collect()}
    assert c == {0: (1.2, 0.2, 1.0, "A.tap"), 1: (0.417, 0.4, 0.017, "B (ala 2.5).tap")}
    p = {r.program_label: (r.n_cycles, r.avg_duration_min, r.avg_motion_min, r.avg_stop_min)
         for r in cycles.program_summary(plan.cycles, plan.settings).collect()}
    assert p == {"A": (1, 1.2, 0.2, 1.0), "B": (1, 0.42, 0.4, 0.02)}


def test_cycle_detail_lines(plan):
    d = reports.cycle_detail(plan.report_intervals, plan.settings).orderBy("interval_id").collect()
    assert [(r.cycle_no, r.start_hm, r.end_hm, r.duration_min, r.state) for r in d] == [
        (1, "08:00", "08:00", 0.2, "MOVIMIENTO"),
        (1, "08:00", "08:01", 1.0, "DETENIDO"),
        (2, "08:01", "08:01", 0.2, "MOVIMIENTO"),
        (2, "08:01", "08:01", 0.02, "DETENIDO"),
        (2, "08:01", "08:01", 0.2, "MOVIMIENTO"),
    ]


def test_result_does_not_depend_on_input_order(spark, plan):
    shuffled = plan.events.orderBy("event_time", ascending=False).repartition(7)
    other = MotionPlan(shuffled, plan.roster, plan.settings)
    assert other.intervals.exceptAll(plan.intervals).count() == 0
    assert plan.intervals.exceptAll(other.intervals).count() == 0
