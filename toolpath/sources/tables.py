"""Readers for the plant's tables.

A plant folder holds one Parquet dataset per table (``machine_events.parquet``,
``machine_roster.parquet`` and so on). Readers declare nothing beyond the path:
Parquet carries the schema, and Catalyst prunes columns and pushes filters into the
scan for whatever the job selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from toolpath.settings import Settings

EVENT_COLUMNS = ("seq", "event_time", "g_code", "x_pos", "y_pos", "fro", "user_name", "machine")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass
class Plant:
    """Lazy handles on one plant folder's tables."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def events(self) -> DataFrame:
        return self.table("machine_events")

    @property
    def roster(self) -> DataFrame:
        return self.table("machine_roster").select("machine", "roster_pos")

    @property
    def lines(self) -> DataFrame:
        return self.table("event_log_lines")

    @property
    def sync_marks(self) -> DataFrame:
        return self.table("sync_marks")

    @property
    def ledger(self) -> DataFrame:
        return self.table("report_ledger")

    def settings(self) -> Settings:
        return Settings.from_table(self.table("plant_settings"))
