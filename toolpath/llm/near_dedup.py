"""Near-duplicate detection by SimHash with an inverted index over byte positions.

A document's 64-bit fingerprint has a bit set where over half of its shingles' XXH64 hashes have
it. Two fingerprints that differ in at most three bits share at least five of their eight bytes,
and so at least three within the first four or within the last four. The index therefore lists
fingerprints under each of these eight triples of byte positions (a list for one byte alone would
hold 1/256 of the corpus). Within a list, shared bytes are counted, pairs with fewer than five are
dropped, and the rest are verified bit by bit. For other limits than three bits, the number of bytes
that a half must share follows in the same way; from eight bits on no shared byte is certain, and the
limit is refused.

Equal fingerprints are one entry. A list longer than ``LIST_BLOCK`` is cut into blocks that are
compared pair by pair in tasks of their own. A task returns each entry's smallest relative rather
than all pairs, so that dense groups stay linear in size; components then join these links.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Fewer than three words
make one shingle; no words (or null text) give fingerprint 0, which links like any other. A
component's id is its smallest doc_id, a number, null only if it has no other. Further columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import stage
from toolpath.llm.components import component_roots
from toolpath.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
LIST_BLOCK = 2000
SHINGLE_BATCH = 1 << 16


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(size, len(words)) - 1 :].tolist()
    count = np.zeros(64, np.int64)
    for i in range(0, len(ends), SHINGLE_BATCH):
        digests = [xxhash.xxh64_digest(joined[s:e], SEED) for s, e in zip(starts[i:], ends[i : i + SHINGLE_BATCH])]
        hashed = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
        count += np.unpackbits(hashed, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(ends)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = [fingerprint(t.as_py(), size) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


def relatives(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links each fingerprint of one list to the smallest one it is connected to within the list."""
    links, rest = [], np.sort(prints)
    while len(rest) > 1:
        root, reached, rest = int(rest[0]), [rest[0]], rest[1:]
        while reached and len(rest):
            differ = rest ^ reached.pop()
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
            near = shared & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
            if near.any():
                reached.extend(rest[near])
                links += [(int(x), root) for x in rest[near]]
                rest = rest[~near]
    return links


def compare_lists(batches, max_bits: int):
    """Reads entries sorted by list; a list may continue in the next batch."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(keys, prints):
        cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        bounds = np.concatenate([[0], cuts, [len(prints)]])
        found = [p for i in np.flatnonzero(np.diff(bounds) > 1) for p in relatives(prints[bounds[i] : bounds[i + 1]], max_bits)]
        columns = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], schema=schema)

    held = np.empty((0, 5), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
        last = np.any(held[:, :4] != held[-1:, :4], axis=1)
        whole = int(last.nonzero()[0][-1]) + 1 if last.any() else 0
        if whole:
            yield links(held[:whole, :4], held[:whole, 4].copy())
            held = held[whole:]
    if len(held):
        yield links(held[:, :4], held[:, 4].copy())


def listed_bytes(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions of which any two fingerprints within ``max_bits`` share at least one whole group."""
    if not 0 <= max_bits < 8:
        raise ValueError(f"max_bits must be from 0 to 7, not {max_bits}")
    shared = (8 - max_bits + 1) // 2  # in the half that shares more
    return [*combinations(range(4), shared), *combinations(range(4, 8), shared)]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other."""
    masks = [sum(0xFF << (8 * byte) for byte in group) for group in listed_bytes(max_bits)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = prints.select(
        "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("place", "bytes")
    )
    long_lists = stage(
        entries.groupBy("place", "bytes")
        .count()
        .where(F.col("count") > LIST_BLOCK)
        .select("place", "bytes", F.ceil(F.col("count") / LIST_BLOCK).cast("int").alias("blocks")),
        "long-lists",
    )
    own, other = F.pmod(F.xxhash64("print"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        join_dimension(entries, long_lists, ["place", "bytes"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("place", "bytes", "print", own.alias("own"), other.alias("other"))
        .select(
            F.col("place").cast("long"),
            "bytes",
            F.least("own", "other").cast("long").alias("first"),
            F.greatest("own", "other").cast("long").alias("second"),
            "print",
        )
    )
    keys = ["place", "bytes", "first", "second"]
    return (
        blocks.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: compare_lists(batches, max_bits), "a long, b long")
    )


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (hexadecimal) and component_id."""
    prints = stage(fingerprints(documents, size), "fingerprints")
    distinct = stage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(near_links(distinct, max_bits))
    members = distinct.join(roots.select(F.col("a").alias("print"), F.col("b").alias("root")), "print", "left")
    members = members.withColumn("root", F.coalesce("root", "print"))
    ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written out so that Spark can split the rows of a very frequent fingerprint over several tasks.
    groups = stage(members.join(ids, "root").select("print", "component_id"), "fingerprint-groups")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
