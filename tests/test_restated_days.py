"""Late uploads and report status, worked out by hand. Machines and times are made up for the test."""

import datetime as dt

from toolpath.plans import backfill
from toolpath.settings import Settings

EVENTS = (
    "seq long, event_time timestamp_ntz, g_code string, x_pos double, y_pos double, fro double, "
    "user_name string, machine string, batch_date date"
)


def day(n):
    return dt.date(2024, 9, n)


def moving(machine, on, first_s, last_s, uploaded):
    """A straight move of 1 mm/s from 08:00, logged every two seconds."""
    start = dt.datetime(2024, 9, on, 8)
    return [
        (on * 10_000 + s, start + dt.timedelta(seconds=s), "A", float(s), 0.0, 100.0, "ana", machine, day(uploaded))
        for s in range(first_s, last_s + 1, 2)
    ]


def test_late_lines_restate_reported_days_only(spark):
    rows = [
        *moving("M1", 2, 0, 60, 2), *moving("M1", 2, 62, 120, 6),  # a second minute came after the report
        *moving("M1", 3, 0, 60, 3), *moving("M1", 3, 62, 120, 6),  # the report was sent again after it came
        *moving("M1", 4, 0, 60, 6),  # nothing was there at the time of the report
        *moving("M1", 5, 0, 60, 5), *moving("M1", 5, 62, 120, 6),  # never reported
    ]
    sent = [(2, 3), (3, 4), (3, 7), (4, 5)]
    ledger = spark.createDataFrame(
        [(day(d), dt.datetime(2024, 9, at, 6)) for d, at in sent], "report_date date, recorded_at timestamp_ntz"
    )
    roster = spark.createDataFrame([("M1", 1, None)], "machine string, roster_pos long, display_name string")
    found = backfill.restate_late_days(spark.createDataFrame(rows, EVENTS), roster, Settings(), ledger)
    got = {
        (r.report_date.day, r.machine): (r.old_operation_min, r.new_operation_min, r.old_n_cycles, r.new_n_cycles)
        for r in found.collect()
    }
    assert got == {(2, "M1"): (1.0, 2.0, 1, 1), (4, "M1"): (None, 1.0, None, 1)}


def test_recomputed_dates_replace_their_rows(spark):
    schema = "report_date date, machine string, n_cycles long"
    stored = spark.createDataFrame([(day(2), "M1", 1), (day(2), "M2", 2), (day(3), "M1", 3)], schema)
    fresh = spark.createDataFrame([(day(2), "M1", 9), (day(4), "M1", 4), (day(3), "M1", 7)], schema)
    dates = spark.createDataFrame([(day(2),), (day(4),), (day(4),)], "report_date date")
    got = sorted((r.report_date.day, r.machine, r.n_cycles) for r in backfill.upsert_totals(stored, fresh, dates).collect())
    assert got == [(2, "M1", 9), (3, "M1", 3), (4, "M1", 4)]
