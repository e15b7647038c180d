"""Groups of similar n-gram sets against all pairs compared directly; texts are made up for the test."""

import random

import numpy as np
import pytest

from compare import data_dir
from toolpath.llm import set_join
from toolpath.llm.set_join import document_similarity, similar_documents, similar_groups


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size=4, percent=85):
    sets = [shingles(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            first[find(i)] = min(doc_id, first.get(find(i), doc_id))
    return sorted(((d, len(s), first.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def edited_texts(n, seed):
    """Copies of a few texts with words changed, dropped and added, over passages that texts share."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(400)}"
    passages = [[word() for _ in range(draw.randint(5, 60))] for _ in range(8)]
    bases = [sum(draw.sample(passages, 2), []) + [word() for _ in range(draw.randint(0, 150))] for _ in range(n // 8)]
    for _ in range(n):
        words = list(draw.choice(bases))
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(words))
            words[at : at + draw.randrange(3)] = [word() for _ in range(draw.randrange(3))]
        yield " ".join(words)


def test_given_documents(spark):
    for scale in ("sf0.001", "odd"):
        root = data_dir(scale)
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
        assert sorted(map(tuple, document_similarity(spark, root).collect()), key=repr) == expected(rows)


@pytest.mark.parametrize("size, percent, block", [(4, 85, 1 << 17), (2, 60, 2000), (1, 100, 500)])
def test_edited_copies(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(set_join, "LIST_BLOCK", block // 100)
    rows = list(enumerate(edited_texts(400, percent)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, similar_documents(frame, size, percent).collect()), key=repr)
    assert got == expected(rows, size, percent)


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60)])
def test_short_texts_within_longer_ones(spark, size, percent):
    """A small set may lack nothing of a similar one that has an n-gram more."""
    rows = [(100 * i + n, " ".join(f"w{i}x{k}" for k in range(n))) for i in range(3) for n in range(1, 16)]
    got = sorted(map(tuple, similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()), key=repr)
    assert got == expected(rows, size, percent)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (None, "one two"), (None, None), (6, "a b c d"),
            (7, "É x y z"), (8, "é x y z"), (9, "long " * 200_000), (9, "long " * 200_000), (10, "long long long long")]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, n long, set_id string")
    assert sorted(map(tuple, similar_documents(frame).collect()), key=repr) == expected(rows)
    assert similar_documents(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        similar_documents(frame, percent=0)


def test_derived_overlaps_equal_direct_ones():
    draw = np.random.default_rng(4)
    for _ in range(60):
        base = draw.choice(500, 60, replace=False)
        sets = [np.unique(np.append(draw.choice(base, draw.integers(5, 60)), draw.integers(0, 500, draw.integers(0, 9)))) for _ in range(40)]
        sets = sorted((s.astype(np.uint64) for s in sets), key=len)
        for percent in (50, 70, 85):
            root = list(range(len(sets)))
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                        root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
            assert similar_groups(sets, percent).tolist() == root
