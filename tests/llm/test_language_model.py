"""Language-model scores against plain dictionaries of counts."""

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from compare import data_dir
from toolpath.llm import language_model
from toolpath.llm.language_model import document_likelihood, score_documents

SCHEMA = "doc_id long, text string, words string, score string"


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def check(rows, documents, learns):
    word, pair = Counter(), Counter()
    for doc_id, text in documents:
        if learns(doc_id):
            own = tokens(text)
            word.update(own)
            pair.update(zip([b"\n", *own], own))
    n, v = sum(word.values()), len(word)
    got = sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.n_tokens))
    want = sorted(documents, key=lambda d: (d[0] is None, d[0], len(tokens(d[1]))))
    assert len(got) == len(want)
    for r, (doc_id, text) in zip(got, want):
        own = tokens(text)
        base = sum(math.log10((word[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (r.doc_id, r.held_out, r.n_tokens, r.train_tokens) == (doc_id, not learns(doc_id), len(own), n)
        assert r.n_known == sum(word[t] > 0 for t in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score <= 0 and math.isfinite(r.score)
    return word, pair


def test_given_documents(spark):
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        documents = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
        rows = document_likelihood(spark, root).collect()
        check(rows, documents, lambda d: zlib.crc32(str("" if d is None else d).encode()) % 10 != 0)
        held_out = [r for r in rows if r.held_out]
        assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_weights_and_probabilities(spark, monkeypatch):
    """Word pairs that always follow each other, made up for the test, in many small packets."""
    monkeypatch.setattr(language_model, "PACKET_BYTES", 200)
    documents = [(i, " ".join(f"left{k} right{k}" for k in np.random.default_rng(i).integers(0, 20, 30))) for i in range(200)]
    table = spark.createDataFrame([(*d, "", "") for d in documents], SCHEMA)
    rows = score_documents(table, F.col("doc_id") % 5 != 0).collect()
    check(rows, documents, lambda d: d % 5 != 0)
    for r in (r for r in rows if r.held_out):
        # 30 free choices of 20 pairs; the second word of each pair is nearly certain.
        assert r.score > 1.15 * 30 * math.log10(1 / 20) - 3 > r.base_score


def test_odd_rows_and_empty_tables(spark):
    documents = [(1, None), (2, ""), (3, "a A a"), (None, "b"), (4, "word " * 100_000), (4, "x"), (5, " \n ")]
    table = spark.createDataFrame([(*d, "", "") for d in documents], SCHEMA)
    check(score_documents(table, F.lit(True)).collect(), documents, lambda d: True)
    check(score_documents(table, F.lit(False)).collect(), documents, lambda d: False)
    assert score_documents(table.limit(0), F.lit(True)).count() == 0
