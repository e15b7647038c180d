"""The pipeline's stages, each against what its input calls for. Texts are made up for the test."""

import pathlib
import random
import re

import corpus_pipeline
from toolpath.session import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_decisions_take_effect(spark, tmp_path):
    draw = random.Random(2)
    words = {"en": "the house of many green windows and doors stands near this river with old trees".split(),
             "de": "das haus mit vielen grünen fenstern und türen steht nahe dem alten fluss bei bäumen".split()}
    prose = lambda lang, n=80: " ".join(draw.choice(words[lang]) + draw.choice(["", "", "s", "en"]) for _ in range(n))
    rows = [(i, prose(lang := draw.choice(["en", "de"])), lang, "s", 0) for i in range(60)]
    leak = prose("en", 15)
    long = prose("en", 900)
    rows += [(100, "12345 !!", "en", "s", 0), (101, rows[0][1] + " ", "en", "s", 0), (102, long, "en", "s", 0),
             (103, long + " extra", "en", "s", 0), (104, f"{prose('en')} {leak} {prose('en')}", "en", "s", 0), (105, None, None, None, None)]
    root = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, gone = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(apply(spark, docs, root), "test")
        assert kept.columns == docs.columns
        ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
        gone.append(ids(docs) - ids(kept))
        docs = kept
    assert gone == [{100, 105}, {0}, {103}, {104}]  # of equal texts the longest original stays
    folder = pathlib.Path(re.sub("^file:", "", shared_folder(spark))) / "llm"
    before = set(folder.iterdir())
    packs = corpus_pipeline.run(spark, root)
    assert [p.name.rpartition("-")[0] for p in set(folder.iterdir()) - before] == ["packing"]
    assert {r.doc_id for r in packs.select("doc_id").collect()} == ids(docs)


def test_rows_with_shared_or_missing_ids(spark, tmp_path):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("gar", "win", "mor", "tel", "sun") for b in ("den", "ter", "ning", "ling", "set")]
    prose = lambda n=80: " ".join(draw.choice(words) for _ in range(n))
    leak, a, b, c, d, e = prose(15), prose(), prose(), prose(), prose(), prose()
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, f"{d} {leak} {d}"), (4, d), (None, f"{e} {leak} {e}"), (None, e), (None, e), (None, a)]
    root = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, root), "test")
    kept = sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)
    assert kept == sorted([(1, a), (2, b), (3, c), (4, d), (None, e)], key=repr)


def test_corpora_without_languages_and_empty_ones(spark, tmp_path):
    """Nothing can be learnt from a raw crawl, so only texts without letters go."""
    draw = random.Random(4)
    text = lambda: " ".join("".join(draw.choices("aeimnorst", k=6)) for _ in range(60))
    rows = [(i, text(), None, None, None) for i in range(8)] + [(8, "123 !", None, None, None)]
    for name, kept in (("crawl", set(range(8))), ("empty", set())):
        root = f"{tmp_path}/{name}"
        spark.createDataFrame(rows if kept else [], SCHEMA).write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(1, text())], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        assert {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()} == kept
