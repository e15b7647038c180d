"""Phrases whose words occur together far more often than apart, per language.

Counting: the words after each position of a text form a suffix, cut at the end of its piece and after
five words. Suffixes are routed by their leading words, so that all that start alike meet, and sorted by
a three-way quicksort word by word: those equal to the pivot so far are the occurrences of a phrase, and
parts with too few of them are abandoned at once. No suffix goes further than its words, and then its
pairs of words, are frequent. These are recognised by marks in a bit field of limited size, which may
let a rare one through but never holds a frequent one back. Suffixes travel in lists, one for each route
and task, and the number of routes keeps what one sort has to hold at about ``SORTED_SUFFIXES``. Those of a
pair more frequent than that are dealt over all routes, and their counts added up afterwards.

A phrase is scored by its weakest cut in two: its count times all words of the language, divided by the
counts of both parts (in thousandths, rounded down). Phrases that occur only inside one longer phrase
are dropped.

Null and empty texts have no words; a null language counts as ``und``. Repeated rows count each time.
An empty table gives no phrases. Further columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import stage
from toolpath.llm.words import split_words, text_groups, word_numbers
from toolpath.sources.tables import read_table

LONGEST = 5
LEAST = 100
PHRASES = 2000
ENDS = b".,;:!?\n\x0b\x0c\r"
PREPARED = bytes.maketrans(ENDS + bytes(range(65, 91)), b"." * len(ENDS) + bytes(range(97, 123)))
MAX_MARKS = 1 << 27
SORTED_SUFFIXES = 1 << 20
HELD_SUFFIXES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
# In decimals, since the products may pass 64 bits.
SCORE = """1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))
    div (cast(l as decimal(17, 0)) * cast(r as decimal(17, 0)))"""


@dataclass
class Words:
    """Words of several texts in order; a piece ends where ``ends`` is true."""

    numbers: np.ndarray
    distinct: pa.Array
    ends: np.ndarray
    lang: np.ndarray
    langs: pa.Array

    def hashed(self) -> np.ndarray:
        """A number for each word of a language, as ``word_hash`` gives it in Spark."""
        digest = lambda texts: np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in texts.to_pylist()), np.uint64, len(texts))
        return digest(self.distinct)[self.numbers] ^ digest(self.langs)[self.lang]


def word_hash():
    return F.xxhash64("word").bitwiseXOR(F.xxhash64("lang"))


def read_words(part: pa.RecordBatch) -> Words:
    """``part``: lang and text."""
    texts = [t.translate(PREPARED).replace(b".", b" . ") for t in pc.fill_null(part.column(1), "").cast(pa.binary()).to_pylist()]
    words, counts = split_words(pa.array(texts, pa.binary()).cast(pa.string()))
    numbers, distinct = word_numbers(words)
    langs = part.column(0).dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), counts)
    ends = numbers == pc.index(distinct, ".").as_py()
    last = np.cumsum(counts)[counts > 0] - 1
    follows = np.append(ends[1:], True)[: len(ends)]
    follows[last] = True
    kept = ~ends
    return Words(numbers[kept], distinct, follows[kept], lang[kept], langs.dictionary)


def over_texts(documents: DataFrame, find, schema: str) -> DataFrame:
    """Applies ``find`` to the words of some texts at a time."""

    def run(batches):
        for batch in batches:
            for part in text_groups(batch):
                yield pa.RecordBatch.from_arrays(find(read_words(part)), schema=layout)

    layout = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in schema.split(", ")])
    return with_language(documents).mapInArrow(run, schema)


def with_language(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def count_words(words: Words) -> list[pa.Array]:
    """Counts of each word; a null word stands for all of a language."""
    found, counts = np.unique(words.lang * len(words.distinct) + words.numbers.astype(np.int64), return_counts=True)
    total = np.bincount(words.lang, minlength=len(words.langs))
    lang, word = np.divmod(found, max(len(words.distinct), 1))
    lang = np.append(lang, np.arange(len(total)))
    named = pa.concat_arrays([words.distinct.take(pa.array(word)), pa.nulls(len(total), pa.string())])
    return [words.langs.take(pa.array(lang)), named, pa.array(np.append(counts, total))]


def marks(hashes: DataFrame) -> np.ndarray:
    """A bit field with the bits of all ``hash`` values set, of at most ``MAX_MARKS`` bits."""
    size = min(MAX_MARKS, 1 << (64 * hashes.count()).bit_length())
    bit = F.pmod("hash", F.lit(size))
    fields = hashes.select(F.floor(bit / 64).cast("int").alias("field"), (bit % 64).cast("int").alias("bit"))
    found = fields.groupBy("field").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    field = np.zeros(max(size // 64, 1), np.int64)
    field[found["field"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return field.view(np.uint64)


def marked(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(64 * len(field) - 1)
    return (field[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def pair_hashes(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word with the next one: a hash of both, and whether they are frequent and in one piece."""
    hashed = words.hashed()
    known = marked(frequent, hashed)
    return hashed[:-1] * ODD + hashed[1:], known[:-1] & known[1:] & ~words.ends[:-1]


LISTS = "route int, whole boolean, lang array<string>, suffix array<string>, count array<long>"


def suffixes(words: Words, frequent: np.ndarray, frequent_pairs: np.ndarray, large: np.ndarray, routes: int) -> pa.Table:
    """Suffixes of at least two words whose pairs are all frequent: list they go to, lang, text and count.

    Lists come in twos, for suffixes that meet all others with their leading words, and for the rest.
    """
    hashes, joined = pair_hashes(words, frequent)
    joined = np.append(joined & marked(frequent_pairs, hashes), np.zeros(LONGEST, bool))
    at = np.flatnonzero(joined)
    columns, inside = [words.numbers[at]], np.ones(len(at), bool)
    for i in range(LONGEST - 1):
        inside = inside & joined[at + i]
        columns.append(np.where(inside, words.numbers[np.minimum(at + i + 1, len(words.numbers) - 1)], -1))
    alike = words.lang[at].astype(np.int64)
    for column in columns:
        alike = pd.factorize(alike * (len(words.distinct) + 1) + column + 1)[0]
    first = np.flatnonzero(np.diff(np.maximum.accumulate(alike), prepend=-1))
    rows, lead = np.stack(columns, axis=1)[first], hashes[at[first]]
    split, there = marked(large, lead), rows >= 0
    ends = pa.array(np.concatenate([[0], np.cumsum(there.sum(axis=1))]), pa.int32())
    texts = pc.binary_join(pa.ListArray.from_arrays(ends, words.distinct.take(pa.array(rows[there]))), " ")
    deal = lead ^ (lead >> np.uint64(32)) ^ np.where(split, at[first], 0).astype(np.uint64)
    place = (deal % np.uint64(routes)).astype(np.int64) * 2 + ~split
    langs = words.langs.take(pa.array(words.lang[at][first]))
    return pa.table([pa.array(place), langs, texts, pa.array(np.bincount(alike))], ["list", "lang", "suffix", "count"])


def list_suffixes(batches, find):
    """Collects suffixes of many texts and yields their lists."""

    def lists(parts: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(parts).sort_by("list").combine_chunks()
        place = rows.column("list").to_numpy()
        first = np.flatnonzero(np.diff(place, prepend=-1))
        ends = pa.array(np.append(first, len(place)), pa.int32())
        whole = pa.array(place[first] % 2 == 1)
        joined = [pa.ListArray.from_arrays(ends, rows.column(c).combine_chunks()) for c in ("lang", "suffix", "count")]
        return pa.RecordBatch.from_arrays([pa.array(place[first] // 2, pa.int32()), whole, *joined], ["route", "whole", "lang", "suffix", "count"])

    held = []
    for batch in batches:
        for part in text_groups(batch):
            held.append(find(read_words(part)))
            if sum(t.num_rows for t in held) >= HELD_SUFFIXES:
                yield lists(held)
                held = []
    if held:
        yield lists(held)


def sorted_phrases(words: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Phrases that at least ``least`` suffixes start with: (a suffix, number of words, count).

    Rows of ``words`` are suffixes, filled up with -1. Parts that are too small are not sorted further.
    """
    found, parts = [], [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        if counts[rows].sum() < least:
            continue
        column = words[rows, depth]
        pivot = column[len(column) // 2]
        parts += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        same = rows[column == pivot]
        total = int(counts[same].sum())
        if pivot >= 0 and total >= least:
            found.append((int(same[0]), depth + 1, total))
            if depth + 1 < words.shape[1]:
                parts.append((same, depth + 1))
    return found


def sort_suffixes(batches, least: int):
    """Reads lists in order of their routes, and counts the phrases of one route after the other."""

    def phrases(lists: list[dict]) -> pa.RecordBatch:
        lang, suffix, count = (pa.concat_arrays([row[c].values for row in lists]) for c in ("lang", "suffix", "count"))
        split = pc.split_pattern(suffix, " ")
        numbers, distinct = word_numbers(split.flatten())
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        words = np.full((len(lengths), LONGEST + 1), -1, np.int32)
        words[:, 0] = word_numbers(lang)[0]
        words[:, 1:][np.arange(LONGEST) < lengths[:, None]] = numbers
        # Some suffixes of very frequent leading words can't tell alone what is rare.
        found = sorted_phrases(words, count.to_numpy(), least if lists[0]["whole"].as_py() else 1)
        found = np.array([f for f in found if f[1] > 2], np.int64).reshape(-1, 3)
        there = np.arange(1, LONGEST + 1) < found[:, 1:2]
        ends = pa.array(np.concatenate([[0], np.cumsum(there.sum(axis=1))]), pa.int32())
        named = pc.binary_join(pa.ListArray.from_arrays(ends, distinct.take(pa.array(words[found[:, 0], 1:][there]))), " ")
        return pa.RecordBatch.from_arrays([lang.take(pa.array(found[:, 0])), named, pa.array(found[:, 2])], ["lang", "phrase", "count"])

    held, at = [], None
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            key = row["route"].as_py(), row["whole"].as_py()
            if held and key != at:
                yield phrases(held)
                held = []
            held.append(row)
            at = key
    if held:
        yield phrases(held)


def frequent_phrases(documents: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, phrase, count) of phrases of one to five words, and all words by language (lang, n)."""
    counted = over_texts(documents, count_words, "lang string, word string, count long")
    counted = stage(
        counted.groupBy("lang", "word").agg(F.sum("count").alias("count")).where(f"count >= {least} or word is null"), "word-counts"
    )
    words = counted.where("word is not null")
    frequent = marks(words.select(word_hash().alias("hash")))

    def count_pairs(words: Words) -> list[pa.Array]:
        hashes, joined = pair_hashes(words, frequent)
        return [pa.array(column) for column in np.unique(hashes[joined].view(np.int64), return_counts=True)]

    pairs = over_texts(documents, count_pairs, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))
    pairs = stage(pairs.where(F.col("count") >= least), "frequent-pairs")
    frequent_pairs, large = marks(pairs), marks(pairs.where(F.col("count") > SORTED_SUFFIXES))
    total = pairs.agg(F.sum("count")).first()[0] or 0
    routes = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SORTED_SUFFIXES))

    def run(batches):
        return list_suffixes(batches, lambda words: suffixes(words, frequent, frequent_pairs, large, routes))

    phrases = (
        with_language(documents)
        .mapInArrow(run, LISTS)
        .repartition(routes, "route")
        .sortWithinPartitions("route", "whole")
        .mapInArrow(lambda batches: sort_suffixes(batches, least), "lang string, phrase string, count long")
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= least)
    )
    totals = counted.where("word is null").select("lang", F.col("count").alias("n"))
    return stage(phrases.union(words.select("lang", "word", "count")), "phrases"), totals


def collocations(documents: DataFrame, least: int = LEAST, first: int = PHRASES) -> DataFrame:
    """Per language the ``first`` phrases by score: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest cut, ``n`` all words.
    """
    counted, totals = frequent_phrases(documents, least)
    size = F.size(F.split("phrase", " "))
    phrases = counted.select("lang", "phrase", F.col("count").alias("a"), size.alias("size")).where("size > 1")
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', cut - size)")
    )
    cuts = join_dimension(join_dimension(cuts, part("left", "l"), ["lang", "left"]), part("right", "r"), ["lang", "right"])
    scored = join_dimension(cuts, totals, "lang").withColumn("score", F.expr(SCORE))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = phrases.where("size > 2").select("lang", "a", "size", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("len"))
    inner = inner.select("lang", "a", "words", "len", F.explode(F.expr("sequence(1, size - len + 1)")).alias("at"))
    inner = inner.select("lang", F.expr("array_join(slice(words, at, len), ' ')").alias("phrase"), F.col("a").alias("within"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    kept = join_dimension(weakest, inner, ["lang", "phrase"], "left").where("within is null or within < a")

    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
