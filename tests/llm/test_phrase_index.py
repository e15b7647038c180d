"""Benchmark matches against a brute-force search of every window."""

import hashlib
import re

from compare import data_dir
from toolpath.llm.phrase_index import PhraseIndex, contaminated_documents, document_contamination

DOCS, ITEMS = "doc_id long, text string, term string, pos string", "item_id long, text string, words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def expected(documents, benchmark):
    windows = {}
    for item, text in benchmark:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in documents:
        w, hit, items = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        joined = ",".join(sorted(map(str, items - {None})))
        out.append((doc, len(w), len(hit), len(items - {None}), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def read(spark, root, table, key):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{table}.parquet").select(key, "text").collect()]


def test_given_documents(spark):
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        want = expected(read(spark, root, "documents", "doc_id"), read(spark, root, "benchmark", "item_id"))
        assert any(r[-1] for r in want)
        assert sorted(map(tuple, document_contamination(spark, root).collect()), key=repr) == want


def test_odd_rows(spark):
    ten = "one two three four five six seven eight nine ten"
    items = [(1, ten), (2, ten.upper()), (2, "go go"), (3, None), (4, "..."), (5, ten + " eleven"), (None, "lonely"),
             (10, "x " * 12), (11, "never seen in any text")]
    docs = [(1, f"Zero {ten}, eleven"), (2, "one two three four five six seven eight nine"), (3, None), (4, ""),
            (5, "go, go go!"), (5, "GO"), (None, "go go"), (6, "lonely"), (7, "x " * 40), (8, "É " + ten + " é"),
            (9, "filler " * 30_000 + ten), (9, "filler " * 30_000 + ten), (12, "three two one " + ten[4:])]
    got = contaminated_documents(
        spark.createDataFrame([(*r, "t", "p") for r in docs], DOCS),
        spark.createDataFrame([(*r, "w") for r in items], ITEMS),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items)


def test_empty_tables(spark):
    none, docs = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "a b", "", "")], DOCS)
    assert [r.n_words for r in contaminated_documents(docs, none).collect()] == [2]
    assert contaminated_documents(docs.limit(0), none).count() == 0


def test_terms_near_each_other(spark):
    docs = [(1, "alpha x x beta"), (2, "beta alpha"), (3, "alpha x x x beta"), (4, "alpha"), (5, "gamma x alpha x beta")]
    index = PhraseIndex.build(spark.createDataFrame([(*r, "", "") for r in docs], DOCS))
    asked = spark.createDataFrame([(1, ["alpha", "beta"]), (2, ["gamma", "alpha", "beta"]), (3, ["alpha", "absent"])],
                                  "query long, terms array<string>")
    assert {(r.query, r.doc_id) for r in index.near(asked, 3).collect()} == {(1, 1), (1, 2), (1, 5)}
    assert {(r.query, r.doc_id) for r in index.near(asked, 4).collect()} == {(1, 1), (1, 2), (1, 3), (1, 5), (2, 5)}
