"""Near-duplicate groups by the exact Jaccard similarity of word n-gram sets.

Documents with equal sets are one set from the start. A prefix filter then finds the sets that may be
similar at all: sets that share enough n-grams must share one among the rarest of their lowest-hashed
n-grams, so each such n-gram lists the sets that may meet there. Two sets of a list are linked if their
sizes and sketches allow them to be similar. A sketch deals the n-grams over its bits and keeps whether
each bit got an odd number, so it differs in no more bits than the sets differ in n-grams. Linked sets
form a family, and only families are read in full.

Within a family, an index lists for every n-gram the sets that hold it, in order of size. Lists are
entered where sizes become possible and left where they end (skipping by position). The overlaps of
one set with all others are derived from those of the set answered before it: only the lists of
n-grams in which the two differ are read. Families too large for one task are cut into blocks that are
compared two by two.

Words are runs of characters other than ASCII white space, A-Z lower-cased. A text of fewer words than
an n-gram is one n-gram; null and empty texts have an empty set and stand alone. Repeated rows are each
listed. A group's id is its smallest doc_id, null only if it has no other. An empty table gives no
rows. N-grams and sets are told apart by 64-bit hashes. doc_id must be a number; further columns are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import stage
from toolpath.llm.components import component_roots
from toolpath.llm.words import split_words, text_groups, word_numbers
from toolpath.sources.tables import read_table

WORDS = 4
PERCENT = 85
SPARE = 20  # a twentieth of the set is listed beyond what the similarity demands
SKETCH_BITS = 1024
LIST_BLOCK = 2000
BLOCK_SHINGLES = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """The distinct n-grams of each text as ascending hashes."""
    words, counts = split_words(pc.ascii_lower(texts))
    numbers, distinct = word_numbers(words)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))[numbers]
    found = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    ends, starts = np.cumsum(found), np.cumsum(counts) - counts
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + found, found)
    width, shingles = np.repeat(np.minimum(counts, size), found), np.zeros(len(at), np.uint64)
    for i in range(size):
        inside = slice(None) if counts.min(initial=size) >= size else width > i
        shingles[inside] = shingles[inside] * ODD + hashed[at[inside] + i]
    shingles ^= shingles >> np.uint64(32)
    shingles *= ODD
    shingles ^= shingles >> np.uint64(29)
    return [np.unique(part) for part in np.split(shingles, ends[:-1])] if len(ends) else []


def missing(n, percent: int):
    """How many n-grams a set of ``n`` may hold that a similar set lacks."""
    return n * (100 - percent) // 100


def listed(n: int, percent: int) -> int:
    """How many of the lowest hashes of a set of ``n`` are listed: none if only an equal set is similar."""
    alone = missing(n, percent) == 0 and n * 100 // percent == n
    return 0 if alone else missing(n, percent) + 1 + n // SPARE


def sketch(shingles: np.ndarray) -> bytes:
    dealt = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((dealt & 1).astype(np.uint8)).tobytes()


def document_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document the size, identity and sketch of its set, and its lowest hashes: those it may miss, and some spare."""

    def run(batches):
        for batch in batches:
            for part in text_groups(batch):
                sets = shingle_sets(part.column(1), size)
                lowest = [s[: listed(len(s), percent)] for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in lowest])])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], pa.uint64()).view(pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*lowest, ends[:0]]).astype(np.uint64).view(np.int64)),
                        pa.array([sketch(s) if len(low) else None for s, low in zip(sets, lowest)], pa.binary()),
                    ],
                    ["doc_id", "row_key", "n", "set_id", "low", "sketch"],
                )

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    return rows.mapInArrow(run, "doc_id long, row_key long, n long, set_id long, low array<long>, sketch binary")


def families(sets: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Sets that may be similar to another, with the family they belong to: (set_id, family)."""
    repeated = distinct.where("copies > 1").select("set_id", F.col("row").alias("kept_row"))
    once = join_dimension(sets.where(F.size("low") > 0), repeated, "set_id", "left").where("kept_row is null or kept_row = row")
    listed = once.select("set_id", "n", F.size("low").alias("listed"), F.explode("low").alias("shingle"))
    shared = stage(listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "shared-shingles")
    common = join_dimension(listed, shared, "shingle")

    # Similar sets have at least this many of the listed n-grams in common, so the same number less one,
    # the most frequent, may be left out of each.
    common_least = F.expr(f"1 + (n - n * {100 - percent} div 100) div {SPARE}")
    ranked = common.withColumn("shared", F.count(F.lit(1)).over(W.partitionBy("set_id"))).withColumn(
        "place", F.row_number().over(W.partitionBy("set_id").orderBy("sets", "shingle"))
    )
    lists = stage(ranked.where(F.col("place") <= F.col("shared") - common_least + 1).select("shingle", "set_id"), "shingle-lists")
    entries = lists.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    entries = stage(entries.select("shingle", F.ceil(F.col("sets") / LIST_BLOCK).alias("blocks")), "list-sizes")
    met = join_dimension(lists, entries, "shingle").join(once.select("set_id", "n", "sketch"), "set_id")
    links = in_blocks(met, "shingle").mapInArrow(lambda batches: compare_lists(batches, percent), "a long, b long")
    roots = component_roots(links)
    members = roots.select(F.col("a").alias("set_id"), F.col("b").alias("family"))
    return stage(members.union(roots.select("b", "b").distinct()), "families")


def in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Brings each group's rows together; groups of several ``blocks`` are cut, so that every two blocks meet."""
    own, other = F.pmod("set_id", "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keys = [group, "first", "second"]
    return (
        rows.select("*", own.alias("own"), other.alias("other"))
        .where("own <> other or blocks = 1")
        .select("*", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .drop("own", "other", "blocks")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )


def whole_groups(batches, group: str):
    """Reads rows sorted by group and block; yields tables of complete ones with their bounds, also across batches."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        keys = np.stack([held.column(c).to_numpy() for c in (group, "first", "second")])
        bounds = np.append(0, np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1)
        if bounds[-1]:
            yield held.slice(0, bounds[-1]), bounds
            held = held.slice(bounds[-1])
    if held is not None and held.num_rows:
        keys = np.stack([held.column(c).to_numpy() for c in (group, "first", "second")])
        yield held, np.concatenate([[0], np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1, [held.num_rows]])


def link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def compare_lists(batches, percent: int):
    """Links the sets of each list that sizes and sketches allow to be similar, directly or through others."""
    for rows, bounds in whole_groups(batches, "shingle"):
        ids, n = rows.column("set_id").to_numpy(), rows.column("n").to_numpy()
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)

        def possible(i, j):
            differ = np.bitwise_count(sketches[i] ^ sketches[j]).sum(axis=-1, dtype=np.int64)
            sized = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
            return sized & ((100 + percent) * differ <= (100 - percent) * (n[i] + n[j]))

        lengths = np.diff(bounds)
        twos = bounds[:-1][lengths == 2]
        twos = twos[possible(twos, twos + 1)]
        links = [np.stack([ids[twos], ids[twos + 1]])]
        for begin, end in zip(bounds[:-1][lengths > 2], bounds[1:][lengths > 2]):
            rest = np.arange(begin, end)
            while len(rest) > 1:
                root, queue, rest = rest[0], [rest[0]], rest[1:]
                while queue and len(rest):
                    near = possible(queue.pop(), rest)
                    if near.any():
                        queue.extend(rest[near])
                        links.append(np.stack([ids[rest[near]], np.full(near.sum(), ids[root])]))
                        rest = rest[~near]
        yield link_batch(*np.unique(np.concatenate(links, axis=1), axis=1))


class ShingleIndex:
    """Lists, for every n-gram, the sets that hold it; sets are numbered by size."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.count = len(sets)
        numbers, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)[::-1]
        self.sets = np.split(numbers, np.cumsum(self.sizes)[:-1])
        self.entries = np.sort(numbers * self.count + np.repeat(np.arange(self.count), self.sizes))

    def holders(self, shingles: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the n-grams each set from ``low`` to ``high`` holds; lists are skipped outside."""
        first = np.searchsorted(self.entries, shingles * self.count + low)
        found = np.searchsorted(self.entries, shingles * self.count + high) - first
        at = np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)
        return np.bincount(self.entries[at] % self.count - low, minlength=high - low)


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For sets in ascending order of size: the number of the first set each is connected to."""
    index = ShingleIndex(sets)
    sizes, root = index.sizes, np.full(len(sets), -1)
    last, overlaps, low, high = np.empty(0, np.int64), None, 0, 0
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start], queue = start, [start]
        while queue:
            at = queue.pop()
            own, n = index.sets[at], sizes[at]
            first = int(np.searchsorted(sizes, -(-n * percent // 100)))
            end = int(np.searchsorted(sizes, n * 100 // percent, side="right"))
            gone, new = np.setdiff1d(last, own, True), np.setdiff1d(own, last, True)
            if overlaps is not None and low <= first and end <= high and len(gone) + len(new) < n:
                overlaps = overlaps + index.holders(new, low, high) - index.holders(gone, low, high)
            else:  # wide enough for the sets similar to this one
                low = int(np.searchsorted(sizes, sizes[first] * percent // 100))
                high = int(np.searchsorted(sizes, sizes[end - 1] * 100 // percent, side="right"))
                overlaps = index.holders(own, low, high)
            last, common = own, overlaps[first - low : end - low]
            near = 100 * common >= percent * (n + sizes[first:end] - common)
            reached = first + np.flatnonzero(near & (root[first:end] < 0))
            root[reached] = start
            queue.extend(reached.tolist())
    return root


def compare_families(batches, percent: int):
    """Links each set to the first one of its family, or of two blocks of it, that it is connected to."""
    for rows, bounds in whole_groups(batches, "family"):
        for begin, end in zip(bounds[:-1], bounds[1:]):
            block = rows.slice(begin, end - begin)
            ids, sets = block.column("set_id").to_numpy(), [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
            order = np.lexsort((ids, [len(s) for s in sets]))
            root = similar_groups([sets[i] for i in order], percent)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield link_batch(ids[order][linked], ids[order][root[linked]])


def similar_sets(documents: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each family; ``members``: row_key, family, n."""
    shares = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = stage(join_dimension(members, shares, "family"), "family-members")

    def run(batches):
        for batch in batches:
            for part in text_groups(batch):
                sets = shingle_sets(part.column(1), size)
                ids = pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], pa.uint64()).view(pa.int64())
                found = [part.column(2), part.column(3), ids, pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(found, ["family", "blocks", "set_id", "shingles"])

    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    read = join_dimension(texts, members, "row_key").select("row_key", "text", "family", "blocks")
    sets = read.mapInArrow(run, "family long, blocks long, set_id long, shingles binary")
    return in_blocks(sets, "family").mapInArrow(lambda batches: compare_families(batches, percent), "a long, b long")


def similar_documents(documents: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, over all pairs of at least ``percent`` similarity."""
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sets = stage(document_sets(documents, size, percent).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    distinct = stage(
        sets.where("n > 0")
        .groupBy("set_id")
        .agg(F.min("row").alias("row"), F.min_by("row_key", "row").alias("row_key"), F.min("n").alias("n"),
             F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
        "distinct-sets",
    )
    members = join_dimension(distinct, families(sets, distinct, percent), "set_id").select("row_key", "family", "n")
    roots = component_roots(similar_sets(documents, members, size, percent))
    rooted = join_dimension(distinct, roots.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left")
    rooted = rooted.select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written out so that Spark can split the rows of a very frequent text over several tasks.
    groups = stage(rooted.join(ids, "root").select("set_id", "component_id"), "similar-groups")
    alone = sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return sets.where("n > 0").join(groups, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(alone)


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of 4-word n-grams and the group of similar documents it belongs to."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
