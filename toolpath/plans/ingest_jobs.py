"""Upload-file jobs over a plant folder: scan, validation and idempotent ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toolpath.session import new_store
from toolpath.sources import event_lines
from toolpath.sources.tables import Plant


def csv_event_scan(spark: SparkSession, root: str) -> DataFrame:
    return event_lines.csv_event_scan(Plant(spark, root).lines)


def event_log_validation(spark: SparkSession, root: str) -> DataFrame:
    return event_lines.event_log_validation(Plant(spark, root).lines)


def event_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Loads every upload file into a fresh event table; returns the table's content."""
    store = new_store(spark, "ingest")
    table, quarantine = f"{store}/events", f"{store}/quarantine"
    event_lines.ingest_lines(spark, Plant(spark, root).lines, table, quarantine)
    return event_lines.read_event_table(spark, table)
