"""Physical plan shape of the motion chain."""

import contextlib
import io
import re

from compare import data_dir
from toolpath.operators.sequence import WINDOW
from toolpath.plans.motion import MotionPlan
from toolpath.settings import Settings
from toolpath.sources.tables import Plant


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_chain_has_one_shuffle_no_python_and_partitioned_windows(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plant = Plant(spark, data_dir("sf0.01"))
        plan = physical_plan(MotionPlan(plant.events, plant.roster, plant.settings()).intervals)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    blocks = re.findall(r"^\(\d+\) (\w+)[^\n]*\n(.*?)(?=^\(\d+\) |\Z)", plan, re.M | re.S)
    exchanges = [b for name, b in blocks if name == "Exchange"]
    assert len(exchanges) == 1 and "hashpartitioning(machine" in exchanges[0]
    assert any(name == "BroadcastHashJoin" for name, _ in blocks)
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)
    windows = [b for name, b in blocks if name == "Window"]
    assert windows and all(re.search(r"Arguments: .*\[machine#\d+, report_date#\d+\]", b) for b in windows)
    assert "PushedFilters: [IsNotNull(event_time)" in plan


def test_steps_are_sorted_once(spark):
    events = spark.range(9).selectExpr(
        "id as seq", "timestamp_ntz'2024-01-02 08:00:00' + make_dt_interval(0, 0, 0, id) as event_time", "'A.tap' as g_code",
        "double(id) as x_pos", "0D as y_pos", "100D as fro", "'op1' as user_name", "'M1' as machine",
    )
    roster = spark.createDataFrame([("M1", 1)], "machine string, roster_pos long")
    plan = physical_plan(MotionPlan(events, roster, Settings(), WINDOW).steps)
    assert len(re.findall(r"^\(\d+\) Sort\b", plan, re.M)) == 1
