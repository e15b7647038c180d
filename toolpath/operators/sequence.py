"""Ordered operations within a machine-day: numbering, neighbours and running sums.

The motion chain needs three sequence primitives over the rows of each machine-day:
a 1-based position, the value of a neighbouring row (next, previous, two back), and
a running sum. Two strategies provide them:

``WindowSequence``
    Window functions partitioned by (machine, report_date). One exchange serves the
    whole chain, and each machine-day is processed by one task. Right when every
    machine-day is of ordinary size. Rows that already lie in order, because they were numbered
    by the same columns, are not sorted again if ``sorted_by`` names these columns.

``ChunkedSequence``
    For a machine-day too large for one task. Rows are numbered within short stretches of
    time, then chunks of equal row count serve every later step. Positions and running sums are
    computed per chunk and shifted by the totals of the earlier chunks, which come from one small
    summary row per chunk; neighbours are found within the chunk, to which the rows just
    across its edge are added. No task ever holds a whole machine-day.

``auto_sequence`` picks one from the largest machine-day's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolpath.functions.exprs import KEY, micros_between
from toolpath.session import shared_folder

# Rows of the largest machine-day above which the chunked strategy is used.
DEFAULT_HOT_KEY_ROWS = 2_000_000
# Rows that a task should sort at a time; larger logs are dealt over more tasks.
TASK_ROWS = 250_000


class WindowSequence:
    name = "window"

    def __init__(self, tasks: int | None = None):
        """``tasks``: over how many tasks to deal the machine-days, by default as many as the session shuffles to."""
        self.tasks = tasks

    def number(self, df: DataFrame, order: list[str], out: str, time_col: str) -> DataFrame:
        w = Window.partitionBy(*KEY).orderBy(*order)
        dealt = df.repartition(self.tasks, *KEY) if self.tasks else df
        return dealt.withColumn(out, F.row_number().over(w).cast("long"))

    def shift(
        self, df: DataFrame, id_col: str, cols: dict[str, str | Column], k: int, sorted_by: list[str] | None = None
    ) -> DataFrame:
        """``out`` = value of ``src`` at position id + k of the same machine-day (null past the ends)."""
        w = Window.partitionBy(*KEY).orderBy(*(sorted_by or [id_col]))
        fn = F.lead if k > 0 else F.lag
        return df.withColumns({out: fn(src, abs(k)).over(w) for out, src in cols.items()})

    def running_sum(
        self, df: DataFrame, value: str | Column, id_col: str, out: str, time_col: str, sorted_by: list[str] | None = None
    ) -> DataFrame:
        w = Window.partitionBy(*KEY).orderBy(*(sorted_by or [id_col])).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(value).over(w))


class ChunkedSequence:
    name = "chunked"

    def __init__(self, chunk_seconds: float = 60.0, chunk_rows: int = 500_000):
        self.chunk_us = int(chunk_seconds * 1e6)
        self.chunk_rows = chunk_rows

    def _add_earlier(self, df: DataFrame, amount: Column, local: str, out: str) -> DataFrame:
        """``out`` = ``local`` plus the total of ``amount`` over all earlier chunks of the machine-day.

        The rows are checkpointed, since both the totals and the result are made from them.
        """
        shared_folder(df.sparkSession)
        df = df.withColumn("_amount", amount).checkpoint()
        totals = df.groupBy(*KEY, "_chunk").agg(F.sum("_amount").alias("_total"))
        earlier = Window.partitionBy(*KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*KEY, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
        d = df.join(offsets, [*KEY, "_chunk"], "left").withColumn(out, F.col(local) + F.col("_offset"))
        return d.drop("_chunk", "_amount", "_offset", *([local] if local != out else []))

    def number(self, df: DataFrame, order: list[str], out: str, time_col: str) -> DataFrame:
        since_midnight = micros_between(F.col("report_date").cast("timestamp_ntz"), F.col(time_col))
        d = df.withColumn("_chunk", F.floor(since_midnight / F.lit(self.chunk_us)).cast("long"))
        d = d.withColumn("_local", F.row_number().over(Window.partitionBy(*KEY, "_chunk").orderBy(*order)))
        return self._add_earlier(d, F.lit(1), "_local", out).withColumn(out, F.col(out).cast("long"))

    def _row_chunk(self, id_col: str) -> Column:
        return F.floor((F.col(id_col) - 1) / F.lit(self.chunk_rows)).cast("long")

    def shift(
        self, df: DataFrame, id_col: str, cols: dict[str, str | Column], k: int, sorted_by: list[str] | None = None
    ) -> DataFrame:
        """A row near a chunk's edge is also dealt to the chunk that looks for it, and dropped afterwards."""
        own, wanted_by = self._row_chunk(id_col), F.floor((F.col(id_col) - 1 - k) / F.lit(self.chunk_rows)).cast("long")
        d = df.withColumn("_own", own).withColumn("_chunk", F.explode(F.array_distinct(F.array(own, wanted_by))))
        w = Window.partitionBy(*KEY, "_chunk").orderBy(id_col)
        fn = F.lead if k > 0 else F.lag
        d = d.withColumns({out: fn(src, abs(k)).over(w) for out, src in cols.items()})
        return d.where("_own = _chunk").drop("_own", "_chunk")

    def running_sum(
        self, df: DataFrame, value: str | Column, id_col: str, out: str, time_col: str, sorted_by: list[str] | None = None
    ) -> DataFrame:
        v = F.col(value) if isinstance(value, str) else value
        d = df.withColumn("_chunk", self._row_chunk(id_col)).withColumn("_v", v)
        local = Window.partitionBy(*KEY, "_chunk").orderBy(id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self._add_earlier(d.withColumn("_local", F.sum("_v").over(local)), F.col("_v"), "_local", out).drop("_v")


WINDOW = WindowSequence()


def auto_sequence(counts: DataFrame, hot_key_rows: int | None = None, task_rows: int = TASK_ROWS):
    """Windows unless some machine-day is too large for one task; ``counts`` has its rows as ``kept``.

    The number of tasks follows the rows, so that what one task holds does not grow with the log. It is
    fixed for any log that one task should not sort alone: Spark would merge small shuffle blocks again,
    and narrow rows shrink so much when shuffled that millions of them pass for a small block.
    """
    conf = counts.sparkSession.conf.get("spark.toolpath.hotKeyRows", None)
    limit = hot_key_rows if hot_key_rows is not None else int(conf) if conf else DEFAULT_HOT_KEY_ROWS
    largest, total = counts.agg(F.max("kept"), F.sum("kept")).first()
    if (largest or 0) > limit:
        return ChunkedSequence()
    tasks = -(-(total or 0) // task_rows)
    return WindowSequence(max(tasks, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))) if tasks > 1 else WINDOW
