"""The finished daily reports as text, one file per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolpath.functions.exprs import KEY
from toolpath.plans.backfill import report_tables
from toolpath.plans.motion import MotionPlan

NO_DATA = "No se registraron movimientos en la fecha."
MACHINE_SILENT = "No se registraron movimientos en la fecha de reporte."
PROGRAMS, DETAIL = "Resumen por Código G", "Desglose de Ciclos"
DURATIONS = (("Tiempo de operación", "operation"), ("Tiempo en movimiento", "motion"), ("Tiempo en detención", "stop"))


def tabbed(*columns: str) -> Column:
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def report_lines(plan: MotionPlan, manifest: DataFrame, intervals: DataFrame | None = None) -> DataFrame:
    """Every report as numbered lines: report_date, line_no, text.

    ``plan`` holds the events of the manifest's dates; ``intervals`` may be a stored copy of its intervals. Lines are numbered within each machine and
    shifted by the lengths of those before it, so that no date is put together in one task.
    """
    tables = report_tables(plan, intervals)
    line = lambda df, position, part, place, text: df.select("report_date", position, F.lit(part).alias("part"), place.alias("place"), text.alias("text"))
    none, position = F.lit(0).cast("long"), F.col("roster_pos")
    title = F.concat(F.lit("Fecha de Informe: "), F.date_format("report_date", "dd/MM/yyyy"))
    head = line(manifest, F.lit(None).cast("long").alias("roster_pos"), 0, none, F.when(F.col("has_data"), title).otherwise(F.lit(NO_DATA)))

    totals = tables.totals
    figures = [F.concat(F.lit(f"{name}: "), f"{kind}_min", F.lit(" min. ("), f"{kind}_hr", F.lit(" hs.)")) for name, kind in DURATIONS]
    figures = [F.col("machine"), *figures, F.concat(F.lit("N° de ciclos: "), "n_cycles"), F.lit(PROGRAMS)]
    texts = F.when(F.col("coverage") == "active", F.array(*figures)).otherwise(F.array("machine", F.lit(MACHINE_SILENT)))
    body = line(totals.select("report_date", "roster_pos", F.posexplode(texts).alias("at", "line")), position, 1, F.col("at").cast("long"), F.col("line"))
    programs = line(
        tables.program_summary, position, 2, F.col("line_no").cast("long"),
        tabbed("program_label", "n_cycles", "avg_duration_min", "avg_motion_min", "avg_stop_min"),
    )
    heading = line(totals.where("coverage = 'active'"), position, 3, none, F.lit(DETAIL))
    detail = tables.cycle_detail.join(totals.select(*KEY, "roster_pos"), [*KEY])
    detail = line(
        detail, position, 4, F.col("interval_id"),
        tabbed("cycle_no", "start_hm", "end_hm", "duration_min", "state", "user_name", "program_label"),
    )
    lines = head.union(body).union(programs).union(heading).union(detail)

    # The date's own line has no position and comes first.
    lengths = lines.groupBy("report_date", "roster_pos").count()
    earlier = Window.partitionBy("report_date").orderBy(F.col("roster_pos").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.select(F.col("report_date").alias("_date"), F.col("roster_pos").alias("_at"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("report_date", "roster_pos").orderBy("part", "place"))
    numbered = lines.withColumn("_own", own).join(starts, (F.col("report_date") == F.col("_date")) & F.col("roster_pos").eqNullSafe(F.col("_at")))
    return numbered.select("report_date", (F.col("_before") + F.col("_own")).alias("line_no"), "text")


def write_documents(lines: DataFrame, path: str) -> None:
    """Writes one text file for each date, in a folder of its own."""
    ordered = lines.repartition("report_date").sortWithinPartitions("report_date", "line_no")
    ordered.select("report_date", "text").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").text(path)
