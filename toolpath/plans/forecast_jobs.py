"""Forecast jobs over a plant folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toolpath.models import cycle_forecast
from toolpath.plans.motion import MotionPlan


def cycle_duration_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and actual minutes of every cycle on the held-out later days."""
    return cycle_forecast.forecast_holdout(MotionPlan.from_plant(spark, root).cycles)
