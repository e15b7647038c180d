"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text ever kept, bucketed and sorted
by the text's SHA-256. A new batch is reduced to one row per digest, joined to the index by a
sort-merge anti-join that reads the index in place (no shuffle of what is already stored),
and only unseen digests are appended.

Texts are equal when they are identical without white space (space, tab, line feed, vertical
tab, form feed, carriage return). Null text counts as empty. Of equal texts in a batch the one
with the most code points stays, then the smallest doc_id; null ids come last. A text that the
index already holds stays with its stored document. Running a batch again changes nothing.
Rows that repeat both doc_id and text are one document and share its decision. Further input
columns are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.llm.common import run_folder, stage, text_or_empty
from toolpath.sources.store import path_exists
from toolpath.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


class DigestIndex:
    """A bucketed, sorted table of digests; opening an existing path continues that index.

    The number of buckets is stored beside the files and holds for good: ``buckets`` counts only for a
    new index. The session's catalog has one entry for each open index, which ``close`` takes out.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        layout = f"{path}/_layout"  # Spark skips names with an underscore when it reads the table
        if not path_exists(spark, layout):
            if path_exists(spark, path):
                raise ValueError(f"{path} holds files but no layout of an index")
            spark.createDataFrame([(int(buckets),)], "buckets int").coalesce(1).write.parquet(layout)
        self.buckets = spark.read.schema("buckets int").parquet(layout).first()[0]
        self.table = f"text_digests_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def close(self) -> None:
        """Forgets the table, not its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> DataFrame:
        """Adds a batch and returns its decisions: doc_id, keep_id, group_size, kept, text_sha256."""
        signatures = stage(
            documents.select(
                "doc_id",
                F.unhex(F.sha2(without_white_space(text_or_empty()).cast("binary"), 256)).alias("digest"),
                F.length(text_or_empty()).alias("n_chars"),
            ),
            "text-digests",
        )
        first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id"))["doc_id"]
        # Written out, or Spark would move the anti-join below the aggregate and send every copy
        # of a frequent text to one task.
        batch = stage(
            signatures.groupBy("digest").agg(first.alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
            "batch-digests",
        )
        unseen = batch.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        unseen.repartition(self.buckets, "digest").write.insertInto(self.table)
        # Written out so that both sides of the last join are plain shuffles: Spark can then
        # split the rows of a very frequent text over several tasks.
        decided = stage(
            batch.drop("keep_id").join(self.rows().hint("merge"), "digest"), "text-decisions"
        )
        return signatures.join(decided, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Decisions for one self-contained collection, through a new index."""
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with DigestIndex(spark, run_folder(spark, "digest-index"), buckets) as index:
        return index.add(documents)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
