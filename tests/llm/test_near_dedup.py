"""SimHash groups against all pairs compared directly."""

import random

import pytest
import xxhash

from compare import data_dir
from toolpath.llm import near_dedup
from toolpath.llm.near_dedup import document_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, print long, component_id long"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(prints):
    """Component of each fingerprint by comparing every pair."""
    distinct = sorted(set(prints))
    root = {p: p for p in distinct}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    return {p: find(p) for p in distinct}


def expected(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    root = groups(prints)
    first = {}
    for (doc_id, _), p in zip(rows, prints):
        if doc_id is not None:
            first[root[p]] = min(doc_id, first.get(root[p], doc_id))
    return sorted(((d, f"{p:016x}", first.get(root[p])) for (d, _), p in zip(rows, prints)), key=repr)


def test_given_documents(spark):
    for scale in ("sf0.001", "odd"):
        root = data_dir(scale)
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
        assert sorted(map(tuple, document_near_duplicates(spark, root).collect()), key=repr) == expected(rows)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "a b"), (None, "a B"), (7, "É x y z"),
            (8, "é x y z"), (9, "long " * 200_000), (9, "long " * 200_000), (10, "a b c")]
    got = near_duplicates(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_other_limits_find_all_pairs(spark):
    """Pairs of fingerprints made up for the test, whose bits differ in as many bytes as possible."""
    draw = random.Random(5)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    for bits in (0, 1, 2, 4, 5, 7):
        pairs = []
        for _ in range(100):
            a = draw.getrandbits(64)
            pairs.append((a, a ^ sum(1 << (8 * byte + draw.randrange(8)) for byte in draw.sample(range(8), bits))))
        prints = spark.createDataFrame([(signed(p),) for p in {p for pair in pairs for p in pair}], "print long")
        links = {frozenset((r.a, r.b)) for r in near_dedup.near_links(prints, bits).collect()}
        assert links == {frozenset(map(signed, pair)) for pair in pairs if bits}
    with pytest.raises(ValueError):
        near_dedup.near_links(prints, 8)


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    """Chains of fingerprints made up for the test, each three bits from the next."""
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 5)
    draw = random.Random(7)
    prints = []
    for _ in range(40):
        p = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            prints.append(p)
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                p ^= 1 << bit
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints)]
    links = near_dedup.component_roots(near_dedup.near_links(spark.createDataFrame(signed, "print long"))).collect()
    got = {r.a % (1 << 64): r.b % (1 << 64) for r in links}
    want = groups(prints)
    as_sets = lambda root: {frozenset(p for p in want if root(p) == r) for r in map(root, want)}
    assert as_sets(lambda p: got.get(p, p)) == as_sets(want.get)
