"""Column expressions and staging shared by the training-data operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.session import shared_folder


folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder of its own for one run, in the cluster's shared storage."""
    path = f"{shared_folder(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"
    if folders.get() is not None:
        folders.get().append(path)
    return path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[list[str]]:
    """Removes the run folders made within it at its end, when their tables must no longer be needed.

    Yields the list of these folders; one taken off the list stays, one put on it goes too.
    """
    made: list[str] = []
    token = folders.set(made)
    try:
        yield made
    finally:
        folders.reset(token)
        conf, Path = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for path in map(Path, made):
            path.getFileSystem(conf).delete(path, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to shared storage and reads it back.

    Later steps then start from files that outlive any executor, and Spark plans their
    joins from the true size of the table. It stays until the ``scratch`` around it ends.
    """
    return store(df, run_folder(df.sparkSession, name))


def store(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; other scripts keep their case.

    Text of single-byte characters takes Spark's fast ``lower``, which is the same there.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def share(column: str, parts: int) -> Column:
    """A row's remainder from 0 to ``parts`` - 1, fixed by crc32 of the id written as text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> "pandas.DataFrame":
    """About ``per_label`` rows of each label (all, if there are fewer), picked by a hash of text and id.

    For fitting classifiers: the caller's columns must be of bounded size. Labels must be few.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    kept = F.lit(False)
    for value, n in counts.items():
        draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)) < per_label
        kept = kept | ((F.col(label) == F.lit(value)) & draw)
    return rows.where(kept).toPandas()


def excerpt(size: int) -> Column:
    """Up to ``size`` characters from anywhere in a text, for training samples."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - size, F.lit(0)) + 1) + 1
    return F.substring("text", start.cast("int"), F.lit(size))
