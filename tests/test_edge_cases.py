"""Threshold boundaries and the rules for nulls, ties, equal times and empty cases."""

import datetime as dt

from pyspark.sql import functions as F

from test_golden_day import SCHEMA
from toolpath.operators import cycles
from toolpath.operators.reports import day_counts, machine_coverage
from toolpath.plans.motion import MotionPlan
from toolpath.settings import Settings

T0 = dt.datetime(2024, 1, 2, 8, 0, 0)


def run(spark, points, machine="M1", user="op1", program="A.tap"):
    """points: (seconds after 08:00, x, y[, program[, user]]) for one machine."""
    rows = []
    for i, p in enumerate(points, 1):
        sec, x, y = p[:3]
        g = p[3] if len(p) > 3 else program
        u = p[4] if len(p) > 4 else user
        rows.append((i, T0 + dt.timedelta(seconds=sec), g, float(x), float(y), 100.0, u, machine))
    ev = spark.createDataFrame(rows, SCHEMA)
    roster = spark.createDataFrame([("M1", 1), ("M2", 2)], "machine string, roster_pos long")
    return MotionPlan(ev, roster, Settings())


def first_step(plan):
    return plan.steps.orderBy("step_no").first()


def test_gap_limit_is_strict(spark):
    assert first_step(run(spark, [(0, 0, 0), (3, 1, 0)])).is_stopped is False
    assert first_step(run(spark, [(0, 0, 0), (3.001, 1, 0)])).is_stopped is True


def test_speed_limit_is_strict_on_either_sign(spark):
    assert first_step(run(spark, [(0, 0, 0), (1, 50, 0)])).jump_stop is False
    assert first_step(run(spark, [(0, 0, 0), (1, 50.001, 0)])).jump_stop is True
    assert first_step(run(spark, [(0, 0, 0), (1, 0, -50.001)])).jump_stop is True


def test_equal_timestamps(spark):
    moved = first_step(run(spark, [(0, 0, 0), (0, 5, 0)]))
    assert moved.is_stopped is True and moved.x_vel is None
    still = first_step(run(spark, [(0, 0, 0), (0, 0, 0)]))
    assert still.is_stopped is False and still.x_vel is None


def test_both_axes_at_the_limit(spark):
    p = run(spark, [(0, 0, 0)] + [(3 * i, 150 * i, 150 * i) for i in range(1, 5)])
    vel = p.intervals.orderBy("interval_id").first().vel
    assert vel == 70.711


def test_minimum_run_length_is_strict(spark):
    kept = run(spark, [(0, 0, 0), (2.5, 10, 0), (5, 20, 0), (7.5, 30, 0), (10, 40, 0), (40, 40, 0)])
    assert kept.intervals.orderBy("interval_id").first().vel == 4.0
    short = run(spark, [(0, 0, 0), (2.5, 10, 0), (5, 20, 0), (7.5, 30, 0), (9.999, 40, 0), (40, 40, 0)])
    assert short.intervals.orderBy("interval_id").first().vel == 0.0


def test_out_and_back_is_a_stop(spark):
    p = run(spark, [(0, 0, 0), (3, 10, 0), (6, 20, 0), (9, 10, 0), (12, 0, 0), (40, 0, 0)])
    first = p.intervals.orderBy("interval_id").first()
    assert first.vel == 0.0 and first.end_time == T0 + dt.timedelta(seconds=40)


def test_open_interval_after_a_stop(spark):
    p = run(spark, [(0, 0, 0), (30, 0, 0)])
    last = p.intervals.orderBy(F.col("interval_id").desc()).first()
    assert last.is_open is True and last.end_time is None and last.vel is None
    t = p.totals.filter("machine = 'M1'").first()
    assert t.operation_min == 0.5 and t.n_cycles == 1


def test_program_vote(spark):
    def program_of(progs):
        pts = [(i * 3, i * 10, 0, g) for i, g in enumerate(progs)]
        return p_first_run(run(spark, pts))

    def p_first_run(plan):
        return plan.collapsed.orderBy("run_id").first().g_code

    nf = "No File Loaded."
    assert program_of([nf, "B", "A"]) == "A"
    assert program_of([nf, nf, "A"]) == nf
    assert program_of(["B", "A", "A"]) == "B"
    assert program_of([None, "A"]) is None


def test_null_user_kept_and_first_non_null_reported(spark):
    p = run(spark, [(0, 0, 0, "A.tap", None), (3, 10, 0, "A.tap", "op7"), (6, 20, 0, "A.tap", "op8")])
    assert p.collapsed.orderBy("run_id").first().user_name == "op7"


def test_reversal_hidden_by_a_null_velocity(spark):
    iv = spark.createDataFrame(
        [("M1", dt.date(2024, 1, 2), i + 1, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 1), v)
         for i, v in enumerate([1.0, 0.0, None, 0.0, -1.0])],
        "machine string, report_date date, interval_id long, start_time timestamp_ntz, end_time timestamp_ntz, vel double",
    )
    rep = cycles.report_intervals(iv)
    assert rep.agg(F.max("cycle_id")).first()[0] == 0
    two = cycles.report_intervals(iv.filter("interval_id in (1, 2, 5)").withColumn(
        "interval_id", F.when(F.col("interval_id") == 5, 3).otherwise(F.col("interval_id"))))
    assert two.agg(F.max("cycle_id")).first()[0] == 1


def test_only_excluded_and_unlisted_machines(spark):
    rows = [(1, T0, "A.tap", 0.0, 0.0, 100.0, "ADMIN", "M1"), (2, T0, "A.tap", 0.0, 0.0, 100.0, "op1", "M9")]
    ev = spark.createDataFrame(rows, SCHEMA)
    roster = spark.createDataFrame([("M1", 1), ("M2", 2)], "machine string, roster_pos long")
    cov = {r.machine: r.coverage for r in MotionPlan(ev, roster, Settings()).totals.collect()}
    assert cov == {"M1": "only_excluded", "M2": "no_events"}


def test_steps_never_cross_midnight(spark):
    p = run(spark, [(15 * 3600 + 3599, 0, 0), (15 * 3600 + 3601, 1, 0)])
    s = p.steps.collect()
    assert len(s) == 2 and all(r.end_time is None for r in s)


def test_a_wrong_clock_adds_one_day(spark):
    roster = spark.createDataFrame([("M1", 1), ("M2", 2)], "machine string, roster_pos long")
    days = [dt.date(1970, 1, 1), dt.date(2024, 9, 2), dt.date(9999, 12, 31)]
    events = spark.createDataFrame([(dt.datetime(d.year, d.month, d.day, 8), "M1", "ana") for d in days], "event_time timestamp_ntz, machine string, user_name string")
    got = {(r.report_date, r.machine): r.coverage for r in machine_coverage(day_counts(events, Settings()), roster).collect()}
    assert got == {(d, m): c for d in days for m, c in [("M1", "active"), ("M2", "no_events")]}
