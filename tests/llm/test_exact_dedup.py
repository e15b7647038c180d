"""Exact deduplication against a brute-force grouping, and the index over several batches."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from compare import data_dir
from toolpath.llm.exact_dedup import DigestIndex, document_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, digest string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        key = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups[key].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for key, members in groups.items():
        keep = min(members)[2]
        sha = hashlib.sha256(key.encode()).hexdigest()
        out += [(m[2], keep, len(members), m[2] == keep, sha) for m in members]
    return sorted(out, key=repr)


def test_given_documents(spark):
    for scale in ("sf0.001", "odd"):
        root = data_dir(scale)
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
        assert sorted(map(tuple, document_duplicates(spark, root).collect()), key=repr) == expected(rows)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "a b", "x"), (2, "ab", "x"), (3, " a\tb\n", None), (4, None, ""), (5, "", ""), (None, "\x0b\x0c", ""),
            (6, "a b", "x"), (7, "word " * 50_000, "x"), (8, "word" * 50_000, "x")]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == expected([r[:2] for r in rows])
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_later_batches_lose_to_stored_texts(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    first = spark.createDataFrame([(5, "one", ""), (6, "two", "")], SCHEMA)
    assert all(r.kept for r in index.add(first).collect())
    assert all(r.kept for r in index.add(first).collect())  # a repeated run changes nothing
    reopened = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    second = reopened.add(spark.createDataFrame([(1, "o n e", ""), (2, "three", "")], SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in second} == {(1, 5, False), (2, 2, True)}
    assert reopened.rows().count() == 3


def test_an_index_keeps_its_buckets(spark, tmp_path):
    path, texts = str(tmp_path / "index"), spark.createDataFrame([(i, f"text {i}", "") for i in range(200)], SCHEMA)
    tables = spark.catalog.listTables
    before = len(tables())
    with DigestIndex(spark, path, buckets=4) as index:
        assert index.add(texts).where("kept").count() == 200
    for buckets in (4, 8, 3):
        with DigestIndex(spark, path, buckets) as index:
            assert index.buckets == 4
            assert index.add(texts.withColumn("doc_id", F.col("doc_id") + 1000)).where("kept").count() == 0
            assert index.rows().count() == 200
    assert len(tables()) == before


def test_stored_digests_are_not_shuffled_again(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=8)
    index.add(spark.createDataFrame([(i, str(i), "") for i in range(100)], SCHEMA))
    batch = index.rows().groupBy("digest").count()
    plan = batch.join(index.rows().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
