"""Alerts for machines that stand still within a planned shift, raised while they still do.

The clock is the latest event of any machine, which no upload can carry from after its own day. Whenever
rows arrive, the shifts that they or the moved clock touch are judged anew from all their events: a
silence that has lasted too long by then is an alert even if nothing has ended it. A later event sets
the time of resumption, or withdraws the alert if it came soon enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from toolpath.functions.exprs import micros_between
from toolpath.functions.joins import as_dimension
from toolpath.operators.steps import scope_events
from toolpath.settings import Settings
from toolpath.sources.store import path_exists, read_store, write_by_date
from toolpath.streaming.pipelines import start_batches, store_events, stored_events

LIMIT_MIN = 30
ALERTS = (
    "shift_id bigint, machine string, silent_since timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz, shift_day date"
)


def planned_shifts(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """Shifts of listed machines that end after they start, with the day they start on."""
    planned = as_dimension(roster).join(shifts.where("shift_end > shift_start"), "machine", "left_semi", ["machine"])
    return planned.select("shift_id", "machine", "shift_start", "shift_end", F.to_date("shift_start").alias("shift_day"))


def silences(shifts: DataFrame, events: DataFrame, limit_min: int = LIMIT_MIN, clock: dt.datetime | None = None) -> DataFrame:
    """Stretches of a shift without an event, longer than ``limit_min`` minutes by ``clock`` (at the end, if none).

    ``events`` are in scope. Only the first and last event of each stretch of ``limit_min`` minutes can
    border on a silence, so no shift's events come together in one task.
    """
    days = F.explode(F.sequence(F.to_date("shift_start"), F.to_date("shift_end"))).alias("report_date")
    stretch = F.floor(micros_between("shift_start", "event_time") / (limit_min * 60e6))
    borders = (
        shifts.select("*", days)
        .join(events.select("machine", "report_date", "event_time"), ["machine", "report_date"])
        .where("event_time >= shift_start and event_time < shift_end")
        .groupBy("shift_id", stretch.alias("stretch"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    starts = shifts.select("shift_id", F.lit(-1).cast("long").alias("stretch"), F.col("shift_start").alias("first"), F.col("shift_start").alias("last"))
    following = F.lead("first").over(W.partitionBy("shift_id").orderBy("stretch"))
    open_until = F.col("shift_end") if clock is None else F.least("shift_end", F.lit(clock).cast("timestamp_ntz"))
    silent = starts.union(borders).select("shift_id", F.col("last").alias("silent_since"), following.alias("resumed_at")).join(shifts, "shift_id")
    limit = F.expr(f"INTERVAL {int(limit_min)} MINUTE")
    return silent.where(F.coalesce("resumed_at", open_until) > F.col("silent_since") + limit).select(
        "shift_id", "machine", "silent_since", (F.col("silent_since") + limit).alias("alert_at"), "resumed_at", "shift_day"
    )


def refresh_alerts(
    spark: SparkSession, store: str, days: list, shifts: DataFrame, roster: DataFrame, settings: Settings, limit_min: int,
    clock: dt.datetime | None,
) -> None:
    """Replaces the alerts of the shifts that start on ``days``."""
    planned = planned_shifts(shifts, roster).where(F.col("shift_day").isin(days))
    longest = planned.agg(F.max(F.datediff("shift_end", "shift_start"))).first()[0] or 0
    dates = sorted({day + dt.timedelta(days=i) for day in days for i in range(longest + 1)})
    events = scope_events(stored_events(spark, f"{store}/events", dates), roster, settings)
    alerts = silences(planned, events, limit_min, clock)
    write_by_date(alerts, f"{store}/alerts", days, "shift_day", ["shift_id"])


def start_silence_alerts(
    events: DataFrame, shifts: DataFrame, roster: DataFrame, settings: Settings, store: str, checkpoint: str,
    limit_min: int = LIMIT_MIN, available_now: bool = True,
) -> StreamingQuery:
    """Keeps the alerts current as uploads arrive."""

    def batch(df: DataFrame, _batch_id: int) -> None:
        spark = df.sparkSession
        touched = {r[0] for r in store_events(df, f"{store}/events").collect()}
        known = df.where("event_time < date_add(batch_date, 1)")
        known.agg(F.max("event_time").alias("clock")).write.mode("append").parquet(f"{store}/clock")
        clocks = spark.read.schema("clock timestamp_ntz").parquet(f"{store}/clock")
        clock = clocks.agg(F.max("clock")).first()[0]
        if clock is None:
            return
        # Shifts that touch these days may have started earlier; those that were open may have gone silent.
        judged = read_judged(spark, store)
        planned = planned_shifts(shifts, roster).where(F.col("shift_start") < F.lit(clock).cast("timestamp_ntz"))
        first, last = (F.to_date(c) for c in ("shift_start", "shift_end"))
        met = F.exists(F.sequence(first, last), lambda day: day.isin(list(touched)))
        still_open = F.lit(True) if judged is None else F.col("shift_end") > F.lit(judged).cast("timestamp_ntz")
        days = [r[0] for r in planned.where(met | still_open).select("shift_day").distinct().collect()]
        if days:
            refresh_alerts(spark, store, days, shifts, roster, settings, limit_min, clock)
        spark.createDataFrame([(clock,)], "clock timestamp_ntz").write.mode("append").parquet(f"{store}/judged")

    return start_batches(events, checkpoint, batch, available_now)


def read_judged(spark: SparkSession, store: str) -> dt.datetime | None:
    """The latest clock up to which all shifts have been judged."""
    path = f"{store}/judged"
    return spark.read.schema("clock timestamp_ntz").parquet(path).agg(F.max("clock")).first()[0] if path_exists(spark, path) else None


def finish_silence_alerts(
    spark: SparkSession, store: str, shifts: DataFrame, roster: DataFrame, settings: Settings, limit_min: int = LIMIT_MIN
) -> None:
    """At the end of the stream, judges the shifts that were still open or to come by their planned end."""
    judged, planned = read_judged(spark, store), planned_shifts(shifts, roster)
    if judged is not None:
        planned = planned.where(F.col("shift_end") > F.lit(judged).cast("timestamp_ntz"))
    days = [r[0] for r in planned.select("shift_day").distinct().collect()]
    if days:
        refresh_alerts(spark, store, days, shifts, roster, settings, limit_min, None)


def read_silence_alerts(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, f"{store}/alerts", spark.createDataFrame([], ALERTS).schema).drop("shift_day")
