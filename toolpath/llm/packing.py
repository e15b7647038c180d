"""Packing documents into fixed-length training sequences.

Documents are tokenised, ended with the end id, and cut every ``LENGTH`` ids. Only the histogram of
piece lengths, at most ``LENGTH`` numbers, is packed: lengths are placed longest first, each into the
emptiest pattern that has room, and patterns carry counts instead of documents. Pieces are then
ranked within their length, and the rank says which copy of which pattern a piece goes to.

Null and empty texts are one end id. Rows that repeat a doc_id are packed one by one, in no
particular order between them. An empty table gives no sequences. doc_id must be a number; further
columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from toolpath.llm.common import stage
from toolpath.sources.tables import read_table

LENGTH = 2048
END_ID = 1
TOKENIZER = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
LONG_BLANKS = 10_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class Encoder:
    """Token ids as little-endian 32-bit numbers.

    Reads the rank file of a byte-level vocabulary. The end-of-text string in a text gets its own id.
    Long runs of white space are encoded apart: the pattern would backtrack over them until it fails.
    """

    BLANKS = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{%d,}" % LONG_BLANKS)
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self.encoding = tiktoken.Encoding("packing", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.undivided = tiktoken.Encoding("blanks", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        parts, at = [], 0
        for run in self.BLANKS.finditer(text) if len(text) >= LONG_BLANKS else ():
            # The last blank before a word belongs to what follows.
            last = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
            end = run.end() if last else run.end() - 1
            parts += [self.ids(self.encoding, text[at : run.start()]), self.ids(self.undivided, text[run.start() : end])]
            at = end
        return b"".join([*parts, self.ids(self.encoding, text[at:])])

    @staticmethod
    def ids(encoding, text: str) -> bytes:
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def cut_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pieces of every tokenised document: where they start, their length and a checksum of their ids."""

    def run(batches):
        encoder, end = Encoder(tokenizer), struct.pack("<I", END_ID)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_histogram(counts: dict[int, int], length: int = LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths that fit into one sequence, with how often each is used."""
    by_total: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            total = min((t for t, packs in by_total.items() if packs and t + size <= length), default=0)
            if total:
                pattern, n = by_total[total].pop()
                used = min(n, left)
                if n > used:
                    by_total[total].append((pattern, n - used))
            else:  # as many new sequences as the pieces need if they only share with each other
                pattern, used = (), -(-left // (length // size))
            by_total[total + size].append(((*pattern, size), used))
            left -= used
    return [pack for packs in by_total.values() for pack in packs]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """For runs of equal pieces: length, first rank, first sequence, offset in the sequence."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for pattern, n in patterns:
        offset = 0
        for size in pattern:
            rows.append((size, ranks[size], sequence, offset))
            ranks[size] += n
            offset += size
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def ranked(pieces: DataFrame) -> DataFrame:
    """Numbers the pieces of each length from 0, counting in parts so that no length is one task's."""
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    before = F.sum("count").over(W.partitionBy("length").orderBy("part")) - F.col("count")
    offsets = dealt.groupBy("length", "part").count().select("length", "part", before.alias("before"))
    within = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "start")) - 1
    return dealt.withColumn("rank", within).join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("rank"))


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Per piece of a document: its sequence and its offset there."""
    pieces = stage(cut_documents(documents, tokenizer, length), "pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    table = slots(pack_histogram(histogram, length))

    def place(batches):
        shift = 1 << 48
        first = table[:, 0] * shift + table[:, 1]
        for batch in batches:
            size, rank = batch.column(2).to_numpy(), batch.column(5).to_numpy()
            slot = table[np.searchsorted(first, size * shift + rank, side="right") - 1] if len(size) else table[:0]
            placed = [pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *placed], [*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank"]
    return ranked(pieces).select(*columns).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def document_packs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer)
