"""Quality and language models: held-out accuracy on given documents, and odd rows."""

import zlib

from pyspark.sql import functions as F

from compare import data_dir
from toolpath.llm.language import document_languages, fit_language, identify_languages
from toolpath.llm.quality import document_quality, fit_quality, score_quality

SCHEMA = "doc_id long, text string, lang string, score double, quality int"
# Made up for the test: repetition and symbols against plain sentences.
GOOD = [f"The {a} walked along the {b} and spoke about {c} until evening came." for a in ("baker", "miller", "smith", "pilot") for b in ("river", "road", "shore") for c in ("bread", "tides", "iron", "winter")]
BAD = [f"{w} | {w} | {w} | $$$ ### {w} {w} {w} *** click" for w in ("buy", "win", "now", "free", "hot", "deal")] * 4


def folds(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_quality_of_held_out_documents(spark):
    root = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = document_quality(spark, root).collect()
    assert len(rows) == 10_000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (folds(r.doc_id, 5) == 0) for r in rows)
    held_out = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    right = lambda label: sum(p == y for p, y in held_out if y == label) / sum(y == label for _, y in held_out)
    assert right(1) > 0.98 and right(0) > 0.85


def test_language_of_held_out_documents(spark):
    root = data_dir("sf0.1")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, root).collect()
    assert len(rows) == 10_000 and all(r.held_out == (folds(r.doc_id, 4) == 2) for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held_out) > 0.99 * len(held_out)
    assert sum(r.rejected for r in rows) < 0.002 * len(rows)


def test_short_texts_do_not_lower_the_limit_for_long_ones(spark):
    """One-word texts of every language, made up for the test, score low without being unknown."""
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    known, held_out = documents.where("doc_id % 4 <> 2"), documents.where("doc_id % 4 = 2")
    short = [(-4 * i - j - 1, "ok", lang) for i in range(250) for j, lang in enumerate(("de", "en", "es", "fr"))]
    model = fit_language(known.union(spark.createDataFrame(short, known.schema)))
    assert model.predict("ok")[1] < 0.45 and not model.predict("ok")[2]
    assert identify_languages(held_out, model).where("rejected").count() == 0


def test_texts_in_an_unlearnt_language_are_rejected(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text", "lang")
    for lang in ("de", "es"):
        model = fit_language(documents.where(f"lang <> '{lang}' and doc_id % 4 <> 2"))
        found = identify_languages(documents.where("doc_id % 4 = 2 and length(text) > 300"), model).join(documents, "doc_id")
        counts = {r.unlearnt: (r.rejected, r.all) for r in found.groupBy((F.col("lang") == lang).alias("unlearnt")).agg(
            F.count_if("rejected").alias("rejected"), F.count(F.lit(1)).alias("all")).collect()}
        assert counts[True][0] >= 0.9 * counts[True][1] and counts[False][0] <= 0.002 * counts[False][1]
    # Texts that pass from one known language to another are no unknown ones.
    halves = [[r.text for r in documents.where(f"lang = '{lang}' and length(text) > 600 and doc_id % 4 = 2").limit(40).collect()] for lang in ("en", "fr")]
    assert not any(model.predict(a[:500] + " " + b[:500])[2] for a, b in zip(*halves))


def test_odd_tables(spark):
    for scale in ("odd", "sf0.001"):
        n = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").count()
        assert document_quality(spark, data_dir(scale)).count() == document_languages(spark, data_dir(scale)).count() == n


def test_odd_rows_and_missing_labels(spark):
    texts = [(t, "en", 1) for t in GOOD] + [(t, "xx", 0) for t in BAD]
    table = spark.createDataFrame([(i, t, lang, 0.0, q) for i, (t, lang, q) in enumerate(texts)], SCHEMA)
    asked = spark.createDataFrame([(1, None, None, 0.0, 0), (2, "", None, 0.0, 0), (3, "42 !!", None, 0.0, 0), (None, GOOD[0], None, 0.0, 0),
                                   (5, BAD[0] * 20_000, None, 0.0, 0), (5, BAD[0] * 20_000, None, 0.0, 0)], SCHEMA)
    found = identify_languages(asked, fit_language(table)).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in found if r.doc_id in (1, 2, 3)] == [("und", 0.0, True)] * 3
    assert {r.lang_pred for r in found if r.doc_id is None} == {"en"} and {r.lang_pred for r in found if r.doc_id == 5} == {"xx"}
    scores = {r.doc_id: r.score for r in score_quality(asked, fit_quality(table.drop("quality"), table)).collect()}
    assert scores[1] == scores[2] and scores[None] > 0.5 > scores[5]
    # Nothing to learn from.
    unlearnt = identify_languages(asked, fit_language(table.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in unlearnt} == {("und", 0.0)}
    assert {r.doc_id for r in unlearnt if r.rejected} == {1, 2, 3}
    assert {round(r.score) for r in score_quality(asked, fit_quality(table.limit(0), table)).collect()} == {1}
    assert {round(r.score) for r in score_quality(asked, fit_quality(table, table.where("quality = 0"))).collect()} == {0}
    assert score_quality(asked.limit(0), fit_quality(table, table)).count() == 0
