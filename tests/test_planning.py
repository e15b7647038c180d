"""Shift, setup and concurrency figures, worked out by hand. Machines and times are made up for the test."""

import datetime as dt

from compare import data_dir
from toolpath.operators import analytics
from toolpath.plans import analytics_jobs
from toolpath.settings import Settings

DAY = dt.date(2024, 9, 2)
INTERVALS = "machine string, report_date date, start_time timestamp_ntz, end_time timestamp_ntz, vel double, g_code string"


def at(hour, minute=0, day=2):
    return dt.datetime(2024, 9, day, hour, minute)


def intervals(spark):
    rows = [("M1", DAY, at(8), at(9, 30), 5.0, "A"), ("M1", DAY, at(9, 30), at(10), 0.0, "A"), ("M1", DAY, at(10), None, None, "A"),
            ("M2", DAY, at(9), at(11), None, "B"), ("M1", dt.date(2024, 9, 3), at(0, 0, 3), at(1, 0, 3), 2.0, "A")]
    return spark.createDataFrame(rows, INTERVALS)


def test_shifts(spark):
    shifts = [(1, "M1", "day", at(9), at(9, 45)), (2, "M1", "night", at(22), at(0, 30, 3)), (3, "M1", "wrong", at(9), at(8)),
              (4, "M3", "unlisted", at(9), at(10)), (5, "M2", None, at(12), at(13)), (6, "M1", "day", at(9), at(9, 45))]
    table = spark.createDataFrame(shifts, "shift_id long, machine string, shift_name string, shift_start timestamp_ntz, shift_end timestamp_ntz")
    roster = spark.createDataFrame([("M1", 1), ("M2", 2)], "machine string, roster_pos long")
    got = {r.shift_id: (r.moving_s, r.stopped_s) for r in analytics.shift_utilisation(intervals(spark), table, roster).collect()}
    assert got == {1: (1800.0, 900.0), 6: (1800.0, 900.0), 2: (1800.0, 0.0), 5: (0.0, 0.0)}


def test_setup(spark):
    events = [("M1", DAY, at(7, 50), "A"), ("M1", DAY, at(7), "No File Loaded."), ("M1", DAY, at(7), None), ("M2", DAY, at(9, 5), "B"), ("M2", DAY, at(9), "C")]
    table = spark.createDataFrame(events, "machine string, report_date date, event_time timestamp_ntz, g_code string")
    got = {(r.machine, r.g_code): r.setup_s for r in analytics.program_setup_time(table, intervals(spark), Settings()).collect()}
    assert got == {("M1", "A"): 600.0, ("M2", "B"): 0.0, ("M2", "C"): None}


def test_concurrency(spark):
    got = {(r.report_date.day, r.machines_moving): (r.seconds, r.first_at) for r in analytics.concurrent_motion(intervals(spark)).collect()}
    assert got == {(2, 1): (9000.0, at(8)), (2, 2): (1800.0, at(9)), (3, 1): (3600.0, at(0, 0, 3))}


def test_overlaps(spark):
    columns = "user_name string, machine string, report_date date, start_time timestamp_ntz, end_time timestamp_ntz, vel double"
    rows = [("ana", "M1", DAY, at(8), at(9), 5.0), ("ana", "M2", DAY, at(8, 30), at(8, 45), 0.0), ("ana", "M2", DAY, at(8, 45), at(10), None),
            ("ana", "M3", DAY, at(10), at(11), 1.0), ("Ana", "M3", DAY, at(8), at(9), 1.0), (None, "M3", DAY, at(8), at(9), 1.0),
            ("ana", "M4", DAY, at(8), None, None), ("ana", "M5", dt.date(2024, 9, 3), at(8, 0, 3), at(9, 0, 3), 1.0)]
    got = analytics.operator_overlaps(spark.createDataFrame(rows, columns)).collect()
    assert [tuple(r) for r in got] == [("ana", DAY, "M1", "M2", 1800.0, 900.0, at(8, 30))]


def test_batches(spark):
    columns = "machine string, report_date date, cycle_id long, g_code string, start_time timestamp_ntz, end_time timestamp_ntz, motion_mmin long, stop_mmin long"
    programs = {2: ["A", "A", None], 3: [None], 5: [None, "B"], 6: ["A"], 7: ["A", "B", "A"]}
    rows = [("M1", dt.date(2024, 9, day), i, g, at(8 + i, 0, day), None if day == 7 else at(9 + i, 0, day), 1500, 500)
            for day, of_day in programs.items() for i, g in enumerate(of_day)]
    table = spark.createDataFrame(rows, columns)
    expected = [("A", at(8), at(10), 1, 2), (None, at(10), at(9, 0, 5), 3, 3), ("B", at(9, 0, 5), at(10, 0, 5), 1, 1),
                ("A", at(8, 0, 6), at(9, 0, 6), 2, 2), ("B", at(9, 0, 7), None, 1, 1), ("A", at(10, 0, 7), None, 1, 1)]
    got = [tuple(r) for r in analytics.production_batches(table).orderBy("batch_no").collect()]
    assert got == [("M1", i + 1, *e, e[-1] * 1.5, e[-1] * 0.5) for i, e in enumerate(expected)]


def test_laws_on_given_tables(spark):
    root = data_dir("sf0.01")
    for r in analytics_jobs.shift_utilisation(spark, root).collect():
        assert r.moving_s + r.stopped_s <= (r.shift_end - r.shift_start).total_seconds() + 1e-6
    by_day = {}
    for r in analytics_jobs.concurrent_motion(spark, root).collect():
        by_day[r.report_date] = by_day.get(r.report_date, 0) + r.machines_moving * r.seconds
    hours = analytics_jobs.hourly_utilisation(spark, root).groupBy("report_date").sum("moving_s").collect()
    assert {r[0]: round(r[1], 3) for r in hours if r[1]} == {d: round(s, 3) for d, s in by_day.items()}
    assert analytics_jobs.program_setup_time(spark, root).count() > 0
