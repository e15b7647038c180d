"""From a folder of raw CSV upload files to the report tables, in one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.plans.backfill import store_report_tables
from toolpath.plans.motion import MotionPlan
from toolpath.settings import Settings
from toolpath.sources.event_lines import parse_lines, read_csv_lines

VALUES = ("event_time", "g_code", "x_pos", "y_pos", "fro", "user_name", "machine")


def report_from_files(
    spark: SparkSession, folder: str, roster: DataFrame, settings: Settings, root: str
) -> dict[str, DataFrame]:
    """Stores every report table of the files' events by date under ``root`` and returns them.

    The files are parsed once, into a folder of this run's own: valid lines become events, the
    others are returned as ``rejected_lines`` with file, line number and reason. Events of equal
    time follow file name, then line number. A line uploaded in two files is two events.
    """
    path = f"{root}/lines-{uuid.uuid4().hex[:12]}"
    parsed = parse_lines(read_csv_lines(spark, folder)).select(
        "file_name", "line_no", *VALUES, "reason",
        F.when(F.col("reason").isNotNull(), F.col("text")).alias("line"),
        F.col("reason").isNotNull().alias("rejected"),
    )
    parsed.write.partitionBy("rejected").parquet(path)
    stored = spark.read.schema(parsed.schema).parquet(path)
    events = stored.where("NOT rejected").select(F.struct("file_name", "line_no").alias("seq"), *VALUES)
    tables = store_report_tables(MotionPlan(events, roster, settings), root)
    return tables | {"rejected_lines": stored.where("rejected").select("file_name", "line_no", "reason", "line")}
