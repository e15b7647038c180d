"""Catch-up runs: stored tables, ledger progress, reruns and cleared dates."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir
from toolpath.plans import backfill
from toolpath.sources.tables import Plant


def test_two_part_backfill_equals_one_part(spark, tmp_path):
    plant = Plant(spark, data_dir("sf0.01"))
    s = plant.settings()
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    backfill.incremental_backfill(spark, plant.events, plant.roster, s, plant.ledger, plant.sync_marks, one)
    backfill.incremental_backfill(spark, plant.events, plant.roster, s, plant.ledger, plant.sync_marks, two, max_dates=7)
    backfill.incremental_backfill(spark, plant.events, plant.roster, s, plant.ledger, plant.sync_marks, two)
    a = spark.read.parquet(f"{one}/totals")
    b = spark.read.parquet(f"{two}/totals")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    ledger = spark.read.parquet(backfill.ledger_path(two))
    recorded = ledger.filter(F.col("has_data").isNotNull())
    assert recorded.groupBy("report_date").count().filter("count > 1").count() == 0
