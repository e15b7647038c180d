"""Periodic runs against a search that tries every start and period; texts are made up for the test."""

import random

import numpy as np

from toolpath.llm import periodic_runs as module
from toolpath.llm.periodic_runs import find_runs, periodic_runs
from toolpath.llm.recompression import agreement, grammar


def plain_runs(words):
    """Every maximal stretch of each period, longest enough, with the smallest period that it has."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((*stretch, period) for stretch, period in found.items())


def collapsed(words, runs):
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def made_texts(n, seed):
    draw = random.Random(seed)
    for _ in range(n):
        words = [draw.choice("abc") for _ in range(draw.randrange(12))]
        for _ in range(draw.randrange(4)):
            part = [draw.choice("abcd") for _ in range(draw.randint(1, 9))]
            words += (part * 9)[: draw.randint(1, 8 * len(part))]
            words += [draw.choice("abcdefgh") for _ in range(draw.randrange(6))]
        yield words


def test_agreement_equals_word_by_word_comparison():
    for words in made_texts(200, 3):
        text = np.array([-1, *map(ord, words), -2])
        levels = grammar(text)
        pairs = [(a, b) for b in range(1, len(text) - 1) for a in range(1, b)]
        if not pairs:
            continue
        a, b = np.array(pairs).T
        for forward, sign in ((True, 1), (False, -1)):
            want = []
            for x, y in pairs:
                n = 0
                while text[x + sign * n] == text[y + sign * n]:
                    n += 1
                want.append(n)
            assert agreement(levels, a, b, forward).tolist() == want


def test_runs_equal_exhaustive_search(monkeypatch):
    texts = [*made_texts(1500, 5), ["x"] * 500, list("abcdefg") * 60]
    numbers, counts = np.array([ord(w) for t in texts for w in t]), np.array([len(t) for t in texts])
    want = [(i, *run) for i, words in enumerate(texts) for run in plain_runs(words)]
    assert [tuple(r) for r in find_runs(numbers, counts).tolist()] == want
    monkeypatch.setattr(module, "CANDIDATES", 50)
    assert [tuple(r) for r in find_runs(numbers, counts).tolist()] == want


def test_odd_rows_and_clashing_columns(spark):
    texts = [None, "", " \n", "one", "a b a b a b a b", " long" * 300_000, "É é É é É é É é É é", "a\u000bb " * 4 + "c",
             *map(" ".join, made_texts(50, 9))]
    rows = [(i % 40 or None, t, 7, "x") for i, t in enumerate(texts * 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs long, collapsed string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(frame).collect()), key=repr)
    want = []
    for doc_id, text, *_ in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\u000b", " ").split(" ") if w]
        runs = [(0, len(words), 1)] if len(words) > 100_000 else plain_runs(words)
        want.append((doc_id, runs, collapsed(words, runs)))
    assert got == sorted(want, key=repr)
    assert periodic_runs(frame.limit(0)).count() == 0


def test_ids_may_be_text(spark):
    assert periodic_runs(spark.createDataFrame([("k", "a " * 6)], "doc_id string, text string")).first().doc_id == "k"
