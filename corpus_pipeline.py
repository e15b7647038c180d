"""Cleaning and packing a corpus: each stage works on what the one before it kept.

Language identification drops documents without a recognised language, exact and near
deduplication keep one document of each group, decontamination drops documents that contain
benchmark passages, and packing lays the rest out in training sequences. Documents that share an id,
or have none, are judged each on its own; rows that repeat both id and text are one document.

    spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet>
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import run_folder, scratch, stage, store
from toolpath.llm.exact_dedup import exact_duplicates
from toolpath.llm.language import fit_language, identify_languages
from toolpath.llm.near_dedup import near_duplicates
from toolpath.llm.packing import TOKENIZER, pack_documents
from toolpath.llm.phrase_index import contaminated_documents
from toolpath.sources.tables import read_table

HASHED = 1 << 62


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Adds ``row_id``: the doc_id, or a hash of id and text where the id is missing or not unique.

    Hashes are at least ``HASHED``, so that documents with an id of their own come first. Only rows that
    repeat both id and text share a row_id.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    repeated = stage(repeated.withColumn("ambiguous", F.lit(True)), "ambiguous-ids").where("doc_id is not null")
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(HASHED - 1).bitwiseOR(F.lit(HASHED))
    own = F.col("doc_id").isNotNull() & F.col("ambiguous").isNull()
    return join_dimension(docs, repeated, "doc_id", "left").select(
        *docs.columns, F.when(own, F.col("doc_id")).otherwise(hashed).alias("row_id")
    )


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Removes the rows whose doc_id ``find`` returns, when it is given the rows with unique ids."""
    rows = with_row_ids(docs)
    dropped = find(rows.withColumn("doc_id", F.col("row_id")).drop("row_id"))
    dropped = stage(dropped.select(F.col("doc_id").alias("row_id")).distinct(), "dropped-documents")
    return join_dimension(rows, dropped, "row_id", "left_anti").select(*docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keeps one of the rows that repeat both id and text."""
    rows = with_row_ids(docs)
    hashed = rows.where(F.col("row_id") >= HASHED)
    if hashed.isEmpty():
        return docs
    return rows.where(F.col("row_id") < HASHED).union(hashed.dropDuplicates(["row_id"])).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, lambda rows: identify_languages(rows, fit_language(rows)).where("rejected"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(without_repeated_rows(docs), lambda rows: exact_duplicates(rows).where(~F.col("kept")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, lambda rows: near_duplicates(rows).where("doc_id <> component_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    benchmark = read_table(spark, sf_dir, "benchmark")
    return without(docs, lambda rows: contaminated_documents(rows, benchmark).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_copy),
    ("near deduplication", keep_one_near_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is stored before the next stage.

    In the end only the last result is left in the shared folder.
    """
    docs, before = read_table(spark, sf_dir, "documents"), []
    for name, apply in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        with scratch(spark) as made:
            docs = store(apply(spark, docs, sf_dir), path)
            made += before
        before = [path]
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("sequence_id").agg(F.sum("length")).summary().show()
