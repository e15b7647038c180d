"""Daily report tables, their date-partitioned store, the ledger and the catch-up run.

One run covers every pending date at once: a single pass over the log restricted to
those dates, one motion plan, and one write per report table. The ledger is appended
only after every table of the run is stored, so an interrupted run leaves no date
recorded whose tables are incomplete, and a rerun replaces exactly its dates.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from toolpath.functions.exprs import KEY
from toolpath.functions.joins import Dimension
from toolpath.operators import cycles, reports, runs
from toolpath.plans import calendar
from toolpath.plans.motion import MotionPlan
from toolpath.settings import Settings
from toolpath.sources.store import only_dates, path_exists, read_store, store_by_date, write_by_date

LEDGER_SCHEMA = "report_date date, recorded_at timestamp_ntz, has_data boolean"
TOTALS_SCHEMA = (
    "report_date date, machine string, roster_pos bigint, coverage string, operation_min double, "
    "operation_hr double, motion_min double, motion_hr double, stop_min double, stop_hr double, n_cycles bigint"
)
MANIFEST_COLUMNS = ("report_date", "events", "has_data", "report_name")
# Report tables written at the same time.
WRITE_THREADS = 4


@dataclass
class ReportTables:
    """Every table of the daily report, over the same intervals."""

    rep: DataFrame
    intervals: DataFrame
    totals: DataFrame
    cycles: DataFrame
    program_summary: DataFrame
    cycle_detail: DataFrame
    position_series: DataFrame
    velocity_series: DataFrame
    turning_points: DataFrame

    def items(self):
        return {
            "intervals": (self.intervals, ["machine", "interval_id"]),
            "totals": (self.totals, ["machine"]),
            "cycles": (self.cycles, ["machine", "cycle_id"]),
            "program_summary": (self.program_summary, ["line_no"]),
            "cycle_detail": (self.cycle_detail, ["machine", "interval_id"]),
            "position_series": (self.position_series, ["machine", "step_no"]),
            "velocity_series": (self.velocity_series, ["machine", "interval_id"]),
            "turning_points": (self.turning_points, ["machine", "interval_id"]),
        }.items()


def report_tables(plan: MotionPlan, intervals: DataFrame | None = None) -> ReportTables:
    """Builds the report tables; ``intervals`` may be a stored copy of ``plan.intervals``."""
    iv = plan.intervals.select(*runs.INTERVAL_COLUMNS) if intervals is None else intervals
    rep = cycles.report_intervals(iv, plan.sequence)
    figures = cycles.day_figures(rep)
    cyc = cycles.cycle_summary(rep)
    summary = cycles.program_summary(cyc, plan.settings)
    ordered = reports.order_report(summary, plan.roster)
    return ReportTables(
        rep=rep,
        intervals=iv,
        totals=reports.machine_day_totals(plan.coverage, figures),
        cycles=cyc.select(*KEY, "cycle_id", "duration_min", "motion_min", "stop_min", "g_code"),
        program_summary=ordered.select(
            *KEY, "g_code", "program_label", "n_cycles", "avg_duration_min", "avg_motion_min", "avg_stop_min",
            "roster_pos", "line_no",
        ),
        cycle_detail=reports.cycle_detail(rep, plan.settings),
        position_series=reports.position_series(plan.ordered),
        velocity_series=reports.velocity_series(iv, plan.sequence),
        turning_points=reports.turning_points(rep),
    )


def store_intervals(plan: MotionPlan, root: str, dates: list) -> DataFrame:
    """Writes the interval table and reads it back, cutting the lineage of the motion plan."""
    iv = plan.intervals.select(*runs.INTERVAL_COLUMNS)
    return store_by_date(iv, f"{root}/intervals", dates, ["machine", "interval_id"])


def store_report_tables(plan: MotionPlan, root: str, dates: list | None = None) -> dict[str, DataFrame]:
    """Stores every report table partitioned by report_date; returns them read back.

    Intervals are written first and every other table is derived from the stored
    copy, so all tables of a date come from one consistent set of intervals. The
    report intervals (with cycle ids) feed five tables and are kept persisted while
    those are written. ``dates`` are the days the run covers, by default all that its events have;
    only their rows are returned, and those that have become empty are cleared.
    """
    spark = plan.events.sparkSession
    dates = plan.dates if dates is None else dates
    stored = store_intervals(plan, root, dates)
    tables = report_tables(plan, stored)
    rep = tables.rep.persist(StorageLevel.MEMORY_AND_DISK)
    items = [(name, df, order) for name, (df, order) in tables.items() if name != "intervals"]
    try:
        # The tables are independent once the intervals are stored: their writes run
        # as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            futures = [
                pool.submit(write_by_date, df, f"{root}/{name}", dates, sort_within=order) for name, df, order in items
            ]
            for f in futures:
                f.result()
    finally:
        rep.unpersist()
    return {
        name: only_dates(read_store(spark, f"{root}/{name}", df.schema, df.columns), dates)
        for name, (df, _order) in tables.items()
    }


# -- ledger ------------------------------------------------------------------------------


def ledger_path(root: str) -> str:
    return f"{root}/ledger"


def open_ledger(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    """The store's ledger; on first use it is seeded with ``initial`` (no has_data)."""
    path = ledger_path(root)
    if not path_exists(spark, path):
        seed = initial.select("report_date", "recorded_at", F.lit(None).cast("boolean").alias("has_data"))
        seed.write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def append_ledger(spark: SparkSession, root: str, manifest: DataFrame) -> None:
    """Records finished dates, with or without data, after their tables are stored."""
    rows = manifest.select(
        "report_date", F.localtimestamp().alias("recorded_at"), F.col("has_data").cast("boolean")
    )
    rows.write.mode("append").parquet(ledger_path(root))


def ledger_dates(ledger: DataFrame) -> DataFrame:
    """One row per distinct date of the ledger; has_data as recorded by this store's runs."""
    return ledger.groupBy("report_date").agg(F.max("has_data").alias("has_data"))


# -- the catch-up run ----------------------------------------------------------------------


@dataclass
class BackfillResult:
    manifest: DataFrame
    tables: dict[str, DataFrame]
    dates: list


def incremental_backfill(
    spark: SparkSession,
    events: DataFrame,
    roster: DataFrame,
    settings: Settings,
    initial_ledger: DataFrame,
    sync_marks: DataFrame,
    root: str,
    max_dates: int | None = None,
) -> BackfillResult:
    """Catches up every pending date in one run, stores the tables, then the ledger.

    ``max_dates`` caps how many of the earliest pending dates this run takes; the
    next run resumes from the ledger.
    """
    ledger = open_ledger(spark, root, initial_ledger)
    marks = calendar.read_marks(ledger, sync_marks)
    empty = spark.createDataFrame([], "report_date date, events bigint, has_data boolean, report_name string")
    if not marks.usable:
        return BackfillResult(empty, {}, [])
    pending = [r[0] for r in calendar.pending_dates(spark, marks, settings).orderBy("report_date").collect()]
    if max_dates is not None:
        pending = pending[:max_dates]
    if not pending:
        return BackfillResult(empty, {}, [])
    dates = spark.createDataFrame([(d,) for d in pending], "report_date date")
    day_events = calendar.restrict_to_dates(events, dates, pending[0], pending[-1]).drop("report_date")
    plan = MotionPlan(day_events, roster, settings)
    tables = store_report_tables(plan, root, pending)
    manifest = calendar.report_manifest(day_events, dates, settings)
    mpath = f"{root}/manifest"
    write_by_date(manifest, mpath, pending)
    manifest = only_dates(read_store(spark, mpath, manifest.schema, list(MANIFEST_COLUMNS)), pending)
    append_ledger(spark, root, manifest)
    return BackfillResult(manifest, tables, pending)


# -- restatement -----------------------------------------------------------------------------


def upsert_totals(existing: DataFrame, recomputed: DataFrame, dates: DataFrame) -> DataFrame:
    """Merges recomputed totals by (report_date, machine) for the recomputed dates.

    Keys of those dates are replaced or inserted, and keys of those dates that no
    longer occur are deleted; all other dates keep their rows.
    """
    d = Dimension(dates.select("report_date").distinct())
    kept = d.join(existing, "report_date", "left_anti")
    fresh = d.join(recomputed, "report_date", "left_semi")
    return kept.unionByName(fresh.select(*existing.columns))


def totals_for(plan: MotionPlan) -> DataFrame:
    return plan.totals.select(*reports.TOTAL_COLUMNS)


def upload_snapshot(events: DataFrame, as_of: dt.date) -> DataFrame:
    """The log as it stood after the upload of ``as_of``."""
    return events.filter(F.col("batch_date") <= F.lit(as_of))


def restate_late_days(events: DataFrame, roster: DataFrame, settings: Settings, ledger: DataFrame) -> DataFrame:
    """Reported machine-days whose totals changed with lines uploaded after the report.

    Each reported date has its snapshot: rows uploaded on or before the day its report
    was (last) recorded. Snapshot rows are tagged with their date, so one motion plan
    computes every snapshot at once; the key (machine, report_date) keeps the dates
    apart.
    """
    cut = ledger.groupBy("report_date").agg(F.to_date(F.max("recorded_at")).alias("_cut"))
    ev = events.withColumn("_day", F.to_date("event_time"))
    cuts = Dimension(cut.withColumnRenamed("report_date", "_day"))
    snap = cuts.join(ev, "_day", "inner").filter(F.col("batch_date") <= F.col("_cut"))
    snap = snap.drop("_day", "_cut")
    current = cuts.join(ev, "_day", "left_semi", ["_day"]).drop("_day")
    old = totals_for(MotionPlan(snap, roster, settings))
    new = totals_for(MotionPlan(current, roster, settings))
    o = old.select(
        "report_date", "machine", F.col("coverage").alias("old_coverage"),
        F.col("operation_min").alias("old_operation_min"), F.col("n_cycles").alias("old_n_cycles"),
        *[F.col(c).alias(f"_o_{c}") for c in reports.TOTAL_COLUMNS[5:]],
    )
    n = new.select(
        "report_date", "machine", F.col("coverage").alias("new_coverage"),
        F.col("operation_min").alias("new_operation_min"), F.col("n_cycles").alias("new_n_cycles"),
        *[F.col(c).alias(f"_n_{c}") for c in reports.TOTAL_COLUMNS[5:]],
    )
    j = o.join(n, ["report_date", "machine"], "full")
    same = (
        F.col("old_coverage").eqNullSafe(F.col("new_coverage"))
        & F.col("old_operation_min").eqNullSafe(F.col("new_operation_min"))
        & F.col("old_n_cycles").eqNullSafe(F.col("new_n_cycles"))
    )
    for c in reports.TOTAL_COLUMNS[5:]:
        if c != "n_cycles":
            same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    missing_side = F.col("old_coverage").isNull() | F.col("new_coverage").isNull()
    return j.filter(~same | missing_side).select(
        "report_date", "machine", "old_coverage", "new_coverage", "old_operation_min", "new_operation_min",
        "old_n_cycles", "new_n_cycles",
    )
