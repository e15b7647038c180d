"""The cycle forecast beats the fleet-mean baseline on held-out later days."""

from pyspark.sql import functions as F

from compare import data_dir
from toolpath.models import cycle_forecast
from toolpath.plans import forecast_jobs


def test_holdout_error_below_baseline(spark):
    p = forecast_jobs.cycle_duration_forecast(spark, data_dir("sf0.01"))
    m = p.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_min") - F.col("actual_min"))).alias("mae"),
        F.avg(F.abs(F.col("baseline_min") - F.col("actual_min"))).alias("base"),
    ).first()
    assert m["n"] > 50
    assert m["mae"] <= m["base"] * 1.001


def test_learns_program_and_machine_effects(spark):
    # Made-up cycles for the test: program P2 runs five times longer, machine M2 twice.
    rows = []
    for day in range(1, 21):
        for i in range(12):
            g = "P1" if i % 2 else "P2"
            m = "M1" if i % 3 else "M2"
            base = (1.0 if g == "P1" else 5.0) * (1.0 if m == "M1" else 2.0)
            rows.append((m, f"2024-09-{day:02d}", i, g, f"op{i % 4}", f"2024-09-{day:02d} 08:00:00", base * (1 + 0.1 * (i % 5))))
    cycles = spark.createDataFrame(
        rows, "machine string, report_date string, cycle_id int, g_code string, user_name string, start_time string, "
        "duration_min double",
    ).withColumns({"report_date": F.to_date("report_date"), "start_time": F.to_timestamp_ntz("start_time")})
    p = cycle_forecast.forecast_holdout(cycles)
    m = p.agg(
        F.avg(F.abs(F.col("predicted_min") - F.col("actual_min"))).alias("mae"),
        F.avg(F.abs(F.col("baseline_min") - F.col("actual_min"))).alias("base"),
    ).first()
    assert m["mae"] < 0.3 * m["base"]


def test_unseen_keys_fall_back_to_parents(spark):
    # Made-up cycles for the test: program A seen on M1 only; B never seen.
    train = spark.createDataFrame(
        [("M1", "A", "op1", 8, 2.0), ("M1", "A", "op1", 9, 2.0), ("M2", "C", "op2", 8, 6.0)],
        "machine string, g_code string, user_name string, start_hour int, duration_min double",
    ).withColumn("y", F.log1p("duration_min"))
    model = cycle_forecast.fit(train, prior=0.0)
    test = spark.createDataFrame(
        [("M2", "A", "op9", 23), ("M3", "B", None, 1)], "machine string, g_code string, user_name string, start_hour int"
    )
    got = {r["g_code"]: r["predicted_min"] for r in cycle_forecast.predict(model, test).collect()}
    assert abs(got["A"] - 2.0) < 1e-9
    assert got["B"] > 0
