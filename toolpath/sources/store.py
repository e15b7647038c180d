"""Date-partitioned Parquet store for report tables and event tables.

Writes use dynamic partition overwrite, so a rerun replaces exactly the dates it
writes and leaves every other date untouched. Dates that a run recomputes to no rows
are overwritten with an empty file set, so they do not keep stale rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, asked of the cluster's file system (no Spark job)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def stored_files(spark: SparkSession, path: str, dates: list, partition_col: str = "report_date") -> dict[object, set[str]]:
    """Names of the files that a table holds for each of ``dates`` (file listings, no Spark job)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(conf)
    if not system.exists(root):
        return {}
    folders = {f.getPath().getName(): f.getPath() for f in system.listStatus(root)}
    named = {d: folders.get(f"{partition_col}={d.isoformat()}") for d in dates}
    return {d: {f.getPath().getName() for f in system.listStatus(folder)} for d, folder in named.items() if folder}


def write_by_date(
    df: DataFrame,
    path: str,
    dates: list | None = None,
    partition_col: str = "report_date",
    sort_within: list[str] | None = None,
) -> None:
    """Replaces the given dates of a date-partitioned table with ``df``'s rows.

    ``dates`` lists every date the run covers; those without rows in ``df`` are
    emptied. Only partitions that receive rows or are listed change. A listed date that
    keeps its old files has received no rows.
    """
    spark = df.sparkSession
    before = stored_files(spark, path, sorted(set(dates or [])), partition_col)
    # Rebalance on the date: adaptive execution splits oversized partitions (a heavy
    # date is spread over several writers) and merges small ones from the measured
    # shuffle sizes, so files are of a reasonable size without a sampling pass.
    out = df.hint("rebalance", partition_col)
    if sort_within:
        out = out.sortWithinPartitions(partition_col, *sort_within)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    after = stored_files(spark, path, list(before), partition_col)
    cleared = [d for d, files in before.items() if files & after.get(d, set())]
    if cleared:
        empty = spark.createDataFrame([], StructType([f for f in df.schema.fields if f.name != partition_col]))
        for d in cleared:
            empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={d.isoformat()}")


def only_dates(df: DataFrame, dates: list) -> DataFrame:
    """Rows of the listed dates (a literal list: Parquet partition pruning applies)."""
    return df.filter(F.col("report_date").isin(list(dates)))


def store_by_date(df: DataFrame, path: str, dates: list, sort_within: list[str] | None = None) -> DataFrame:
    """Stores a run's rows and reads back the dates it covered, whatever else the table holds."""
    write_by_date(df, path, dates, sort_within=sort_within)
    return only_dates(read_store(df.sparkSession, path, df.schema, df.columns), dates)


def read_store(spark: SparkSession, path: str, schema: StructType, columns: list[str] | None = None) -> DataFrame:
    """Reads a stored table back with its declared schema; an absent table is empty."""
    if not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))
