"""A store that outlives a run: each run returns its own days, and days that became empty are cleared."""

import datetime as dt

import pytest

from compare import data_dir
from test_plans import physical_plan
from toolpath.plans import backfill, motion_jobs
from toolpath.plans.motion import MotionPlan
from toolpath.settings import Settings
from toolpath.sources.store import read_store
from toolpath.sources.tables import Plant


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("spark.toolpath.store", str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset("spark.toolpath.store")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", [motion_jobs.motion_intervals, motion_jobs.motion_steps])
def test_a_shorter_log_returns_only_its_days(spark, store, tmp_path, job):
    root = data_dir("sf0.001")
    whole = rows(job(spark, root))
    shorter = tmp_path / "plant"
    for name in ("machine_roster", "plant_settings"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{shorter}/{name}.parquet")
    log = spark.read.parquet(f"{root}/machine_events.parquet").where("event_time < '2024-09-12'")
    log.write.parquet(f"{shorter}/machine_events.parquet")
    again = rows(job(spark, str(shorter)))
    spark.conf.unset("spark.toolpath.store")
    assert again == rows(job(spark, str(shorter)))
    assert 0 < len(again) < len(whole)


def plant_rows(spark, *events):
    schema = "seq long, event_time timestamp_ntz, g_code string, x_pos double, y_pos double, user_name string, machine string"
    return spark.createDataFrame([(i, t, "a.tap", x, 0.0, user, "M1") for i, (t, x, user) in enumerate(events)], schema)


def test_emptied_days_are_cleared_and_others_kept(spark, tmp_path):
    roster = spark.createDataFrame([("M1", 1)], "machine string, roster_pos long")
    first, second, third = (dt.datetime(2024, 9, d, 8) for d in (2, 3, 4))
    settings, root = Settings(), str(tmp_path / "report")
    backfill.store_report_tables(MotionPlan(plant_rows(spark, (first, 0.0, "ana"), (second, 0.0, "ana"), (third, 0.0, "ana")), roster, settings), root)
    # The second day's only rows now belong to an excluded account; the third day is not in this log.
    changed = plant_rows(spark, (first, 1.0, "ana"), (second, 0.0, settings.excluded_users[0]))
    tables = backfill.store_report_tables(MotionPlan(changed, roster, settings), root)
    assert [(r.report_date, r.x_start) for r in tables["intervals"].collect()] == [(first.date(), 1.0)]
    assert {r.report_date: r.coverage for r in tables["totals"].collect()} == {first.date(): "active", second.date(): "only_excluded"}
    stored = read_store(spark, f"{root}/intervals", tables["intervals"].schema)
    assert {r.report_date for r in stored.collect()} == {first.date(), third.date()}


def test_totals_read_the_log_twice(spark):
    """Once for the counts, which are stored, and once for the intervals."""
    plant = Plant(spark, data_dir("sf0.001"))
    plan = physical_plan(MotionPlan(plant.events, plant.roster, plant.settings()).totals)
    assert plan.count("machine_events.parquet") == 1
