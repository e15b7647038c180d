"""Phrases against a plain count of every phrase; texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from compare import data_dir
from toolpath.llm import collocations as module
from toolpath.llm.collocations import collocations, document_collocations, sorted_phrases


def expected(rows, least, first):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    phrases = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    within = Counter()
    for (lang, words), a in phrases.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                within[lang, words[i : i + size]] = max(a, within[lang, words[i : i + size]])
    scored = {}
    for (lang, words), a in phrases.items():
        if within[lang, words] < a:
            cuts = ((counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in scored.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:first])
    )


def test_given_documents(spark):
    root = data_dir("sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()]
    want = expected(rows, 100, 2000)
    assert len(want) > 100
    assert sorted(map(tuple, document_collocations(spark, root).collect())) == want


@pytest.mark.parametrize("limits", [{}, {"SORTED_SUFFIXES": 40, "HELD_SUFFIXES": 10, "MAX_MARKS": 128}])
def test_short_pieces_in_several_languages(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(module, name, value)
    draw = random.Random(2)
    gap = lambda: draw.choice([" "] * 12 + ["  ", "\t", ", ", ".", " ;\n", "\u000b", "!\r"])
    text = lambda: "".join(draw.choice(["new", "York", "the", "É", "é", "of", "x"]) + gap() for _ in range(draw.randrange(80)))
    rows = [(draw.choice(["en", "de", None, "en us"]), draw.choice([text(), text(), None, "", " . "])) for _ in range(300)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count long, word string").repartition(4)
    assert sorted(map(tuple, collocations(frame, 5, 40).collect())) == expected(rows, 5, 40)


def test_empty_tables_and_very_long_texts(spark):
    frame = spark.createDataFrame([("en", "a b " * 300_000), ("en", "a b " * 300_000)], "lang string, text string")
    assert collocations(frame.limit(0)).count() == 0
    assert sorted(map(tuple, collocations(frame).collect())) == expected(frame.collect(), 100, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    frame = spark.createDataFrame([(3 * 10**15 + 1, 4 * 10**16 + 7, 3 * 10**15 + 1, 5 * 10**15)], "a long, n long, l long, r long")
    got = frame.selectExpr(module.SCORE).first()[0]
    assert got == 1000 * (3 * 10**15 + 1) * (4 * 10**16 + 7) // ((3 * 10**15 + 1) * 5 * 10**15)


def test_small_parts_are_abandoned():
    words = np.array([[1, 2, 3], [1, 2, -1], [1, 3, -1], [2, 2, 2], [2, 2, 3]])
    found = {(tuple(words[i, :n].tolist()), count) for i, n, count in sorted_phrases(words, np.array([5, 4, 1, 2, 3]), 5)}
    assert found == {((1,), 10), ((1, 2), 9), ((1, 2, 3), 5), ((2,), 5), ((2, 2), 5)}
