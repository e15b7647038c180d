"""Wall-clock results do not depend on the session time zone, even across a DST change."""

import datetime as dt

from test_golden_day import SCHEMA
from toolpath.operators import analytics, reports
from toolpath.plans.motion import MotionPlan
from toolpath.settings import Settings


def test_same_results_under_a_daylight_saving_zone(spark):
    # Made-up events for the test, spanning the hour that does not exist in New York on 2024-03-10.
    t0 = dt.datetime(2024, 3, 10, 1, 58, 0)
    rows, x = [], 0.0
    for i in range(120):
        x += 10.0 if (i // 20) % 2 == 0 else -10.0
        sec = i * 3 if i < 60 else i * 3 + 40
        rows.append((i + 1, t0 + dt.timedelta(seconds=sec), "A.tap", x, 0.0, 100.0, "op1", "M1"))
    ev = spark.createDataFrame(rows, SCHEMA)
    roster = spark.createDataFrame([("M1", 1)], "machine string, roster_pos long")

    def results():
        p = MotionPlan(ev, roster, Settings())
        return (
            sorted(p.intervals.collect()),
            sorted(p.totals.collect()),
            sorted(analytics.hourly_utilisation(p.intervals).collect()),
            sorted(reports.position_series_downsampled(p.ordered).collect()),
        )

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = results()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = results()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ny
    hours = {r.hour for r in utc[2]}
    assert hours == {1, 2}
