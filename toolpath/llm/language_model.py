"""Scoring documents with an interpolated bigram language model of the corpus.

The probability of a token mixes its relative frequency after the previous token, its overall
relative frequency, and a uniform share. The mixture depends on how often the previous token was
seen. Its weights are learnt by expectation-maximisation on deleted counts: each training token is
predicted from the counts of all others.

Counting joins every token of the corpus to corpus-wide counts. To keep that join small, documents
travel in packets. A packet sends its distinct words and word pairs as sorted 64-bit hashes to the
tasks that count them, and gets the totals back in the same order. Frequent words are thus one
number per packet, whatever their share of the corpus.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased; every document ends with
an end token, which also stands before its first word. Null and empty texts are that token alone.
Without training documents all scores are uniform. doc_id must be a number; further columns are ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.llm.common import share, stage
from toolpath.sources.tables import read_table

PACKET_BYTES = 8 << 20
END = b"\n"  # cannot occur in a word
FOLDS = 10
ADDED = 0.1
STEPS = 4  # cells per factor of two in the summary that the weights are learnt from
BUCKETS = 40
NEVER = -1000


def shrink(numbers: np.ndarray) -> bytes:
    """Compresses non-negative integers, first bytes first."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def restore(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


def pairs(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before it."""
    current = words[tokens]
    mixed = np.roll(current, 1) * np.uint64(0x9E3779B97F4A7C15) + current
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


PACKET = "packet string, doc_ids array<long>, learns array<boolean>, lengths array<long>, words binary, tokens binary, learnt long"


def make_packets(documents: DataFrame, learns: Column) -> DataFrame:
    """Documents in groups of about ``PACKET_BYTES``, as numbered words."""

    def packet(rows):
        words, lengths = [], []
        for _, text, _ in rows:
            own = (text or b"").lower().split()
            lengths.append(len(own) + 1)
            words += own
            words.append(END)
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
        distinct, tokens = np.unique(hashes, return_inverse=True)
        learnt = sum(n for n, r in zip(lengths, rows) if r[2])
        return (uuid.uuid4().hex, [r[0] for r in rows], [r[2] for r in rows], lengths,
                shrink(np.diff(distinct, prepend=np.uint64(0))), shrink(tokens), learnt)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()).to_pylist(), batch[2].to_pylist()):
                held.append(row)
                size += len(row[1] or b"")
                if size >= PACKET_BYTES:
                    yield record([packet(held)])
                    held, size = [], 0
        if held:
            yield record([packet(held)])

    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()]
    names = ["packet", "doc_ids", "learns", "lengths", "words", "tokens", "learnt"]

    def record(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    columns = documents.select(F.col("doc_id").cast("long"), "text", learns.alias("learns"))
    return columns.mapInArrow(run, PACKET)


COUNTS = "packet string, kind int, shard int, keys binary, counts binary"


def distinct_keys(words: np.ndarray, tokens: np.ndarray):
    """For words and for pairs: sorted distinct keys, and where each token's key is."""
    yield words, tokens
    yield np.unique(pairs(words, tokens), return_inverse=True)


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Cuts sorted keys into equal ranges of the key space."""
    starts = [(i << 64) // shards for i in range(1, shards)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(starts, np.uint64)), [len(keys)]])


def packet_counts(packets: DataFrame, shards: int) -> DataFrame:
    """How often each packet's training documents hold its words and pairs, by range of keys."""

    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                words, tokens = np.cumsum(restore(row.words), dtype=np.uint64), restore(row.tokens).astype(np.int64)
                learns, rows = np.repeat(np.array(row.learns, bool), np.array(row.lengths, int)), []
                for kind, (keys, at) in enumerate(distinct_keys(words, tokens)):
                    counts = np.bincount(at[learns], minlength=len(keys))
                    cuts = shard_bounds(keys, shards)
                    for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        if b > a:
                            gaps = np.diff(keys[a:b], prepend=np.uint64(0))
                            rows.append((row.packet, kind, shard, shrink(gaps), shrink(counts[a:b])))
                yield pd.DataFrame(rows, columns=["packet", "kind", "shard", "keys", "counts"])

    return packets.select("packet", "learns", "lengths", "words", "tokens").mapInPandas(run, COUNTS)


def corpus_counts(counts: DataFrame) -> DataFrame:
    """Adds up each range of keys over all packets and answers each packet in its own order."""

    def total(group: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(restore(k), dtype=np.uint64) for k in group["keys"]]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.zeros(len(distinct), np.int64)
        np.add.at(sums, at, np.concatenate([restore(c).astype(np.int64) for c in group["counts"]]))
        answers = np.split(sums[at], np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"packet": group["packet"], "kind": group["kind"], "shard": group["shard"],
                             "totals": [shrink(a) for a in answers], "seen": int((sums > 0).sum())})

    return counts.groupBy("kind", "shard").applyInPandas(total, "packet string, kind int, shard int, totals binary, seen long")


COUNTED = "doc_ids array<long>, learns array<boolean>, lengths array<long>, words binary, pairs binary"


def count_tokens(packets: DataFrame, totals: DataFrame) -> DataFrame:
    """Per packet, each token's count in the corpus and that of its pair with the token before."""

    def run(packet: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(packet.itertuples())
        words, tokens = np.cumsum(restore(row.words), dtype=np.uint64), restore(row.tokens).astype(np.int64)
        answers, found = answers.sort_values(["kind", "shard"]), []
        for kind, (_, at) in enumerate(distinct_keys(words, tokens)):
            found.append(shrink(np.concatenate([restore(t) for t in answers["totals"][answers["kind"] == kind]])[at]))
        return pd.DataFrame({"doc_ids": [row.doc_ids], "learns": [row.learns], "lengths": [row.lengths],
                             "words": [found[0]], "pairs": [found[1]]})

    packets = packets.select("packet", "doc_ids", "learns", "lengths", "words", "tokens")
    return packets.groupBy("packet").cogroup(totals.groupBy("packet")).applyInPandas(run, COUNTED)


@dataclass
class Mixture:
    """Weights of pair, word and uniform estimates for each bucket of the previous token's count."""

    tokens: int
    distinct: int
    weights: np.ndarray

    def estimates(self, word: np.ndarray, pair: np.ndarray, deleted: int = 0):
        """Bucket and the two relative frequencies of each token, leaving out ``deleted`` occurrences."""
        before = np.maximum(np.roll(word, 1) - deleted, 0)
        after_it = np.maximum(pair - deleted, 0) / np.maximum(before, 1)
        alone = np.maximum(word - deleted, 0) / max(self.tokens - deleted, 1)
        return np.minimum(np.ceil(np.log2(before + 1)).astype(int), BUCKETS - 1), after_it, alone

    def log10(self, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        bucket, after_it, alone = self.estimates(word, pair)
        w = self.weights[bucket]
        return np.log10(w[:, 0] * after_it + w[:, 1] * alone + w[:, 2] / (self.distinct + 1))


def learn_mixture(counted: DataFrame, tokens: int, distinct: int, rounds: int = 60) -> Mixture:
    """Fits the weights to all training tokens, summarised by bucket and rounded estimates."""
    blank = Mixture(tokens, distinct, np.tile([0.0, 0.0, 1.0], (BUCKETS, 1)))

    def level(p):
        return np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300))), NEVER).astype(int)

    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                keep = np.repeat(np.array(row.learns, bool), np.array(row.lengths, int))
                found = blank.estimates(restore(row.words).astype(np.int64), restore(row.pairs).astype(np.int64), 1)
                cells = pd.DataFrame({"bucket": found[0], "pair": level(found[1]), "word": level(found[2])})[keep]
                yield cells.value_counts().rename("n").reset_index()

    cells = counted.select("learns", "lengths", "words", "pairs").mapInPandas(run, "bucket int, pair int, word int, n long")
    cells = cells.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    if cells.empty:
        return blank
    power = lambda c: np.where(cells[c] > NEVER, 2.0 ** (cells[c].clip(lower=-1000) / STEPS), 0)
    p = np.stack([power("pair"), power("word"), np.full(len(cells), 1 / (distinct + 1))], axis=1)
    bucket, n = cells["bucket"].to_numpy(), cells["n"].to_numpy()
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[bucket] * p
        part *= (n / part.sum(axis=1))[:, None]
        total = np.full((BUCKETS, 3), 1e-3)  # keeps every weight above zero
        np.add.at(total, bucket, part)
        weights = total / total.sum(axis=1, keepdims=True)
    return Mixture(tokens, distinct, weights)


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(documents: DataFrame, learns: Column) -> DataFrame:
    """Scores all documents with a model of those where ``learns`` holds."""
    packets = stage(make_packets(documents, learns), "packets")
    n_packets, tokens = packets.agg(F.count(F.lit(1)), F.coalesce(F.sum("learnt"), F.lit(0))).first()
    totals = stage(corpus_counts(packet_counts(packets, max(8, n_packets // 2))), "corpus-counts")
    by_shard = totals.where("kind = 0").groupBy("shard").agg(F.max("seen").alias("seen"))
    distinct = by_shard.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    counted = stage(count_tokens(packets, totals), "counted-tokens")
    mixture = learn_mixture(counted, tokens, distinct)

    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                word, pair = restore(row.words).astype(np.int64), restore(row.pairs).astype(np.int64)
                lengths = np.array(row.lengths, int)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((word + ADDED) / (tokens + ADDED * (distinct + 1)))
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64") if None in list(row.doc_ids) else row.doc_ids,
                    "held_out": ~np.array(row.learns, bool),
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat((word > 0).astype(int), starts),
                    "train_tokens": tokens,
                    "base_score": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(mixture.log10(word, pair), starts),
                })

    return counted.mapInPandas(run, SCORES)


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return score_documents(read_table(spark, sf_dir, "documents"), share("doc_id", FOLDS) != 0)
