"""Packing: an exact round trip of every document, and little padding."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from compare import data_dir
from toolpath.llm import packing
from toolpath.llm.packing import Encoder, document_packs, pack_documents, pack_histogram

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WHOLE, RANKS = Tokenizer.from_file(PATH.replace(".tiktoken", ".json")), Encoder(PATH)


def ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "a", "don't", "É", "7", "...", "<|endoftext|>", "\xa0", "\x1c", "🙂", "word"])).map("".join))
def test_rank_file_gives_the_ids_of_the_full_tokenizer(text):
    assert RANKS.encode(text) == np.array(ids(text), "<u4").tobytes()


@pytest.mark.parametrize("after", ["", "x", "\n", "\x1c", "<|endoftext|>", "7 more"])
def test_long_runs_of_white_space(after, monkeypatch):
    monkeypatch.setattr(Encoder, "BLANKS", re.compile(Encoder.BLANKS.pattern.replace(str(packing.LONG_BLANKS), "20")))
    for run in (" ", "\n", " \t", "\u3000"):
        text = "word" + run * 10_000 + after + run * 30 + after
        assert RANKS.encode(text) == np.array(ids(text), "<u4").tobytes()


def test_a_text_of_blanks_only_is_encoded_whole():
    assert RANKS.encoding.decode(np.frombuffer(RANKS.encode(" " * 2_000_000 + "x"), "<u4")) == " " * 2_000_000 + "x"


def check(rows, documents, length):
    """Every id of every document in exactly one place."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(documents) == len(pieces)
    for doc_id, text in documents:
        own, at = ids(text) + [1], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            cut = np.array(own[at : at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(own), zlib.crc32(cut))
            at += r.length
        assert at == len(own)
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length
    return sum(r.length for r in rows) / (length * len(sequences))


def test_given_documents(spark):
    root = data_dir("sf0.01")
    documents = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert check(document_packs(spark, root).collect(), documents, 2048) > 0.99


def test_odd_rows_and_clashing_columns(spark):
    documents = [(1, None), (2, ""), (3, "a"), (None, "no id"), (4, "many words " * 9000), (5, "a"), (6, "  \n ")]
    table = spark.createDataFrame([(*r, 0, 0) for r in documents], "doc_id long, text string, length long, rank long")
    check(pack_documents(table, PATH, 64).collect(), documents, 64)
    assert pack_documents(table.limit(0), PATH).count() == 0
    assert pack_documents(table.where("doc_id = 3").union(table.where("doc_id = 3")), PATH).count() == 2


@pytest.mark.parametrize("counts", [{2048: 5}, {1: 5000}, {1500: 7, 500: 9, 48: 3}, {1025: 10, 1023: 4}])
def test_patterns_hold_every_piece_once(counts):
    placed = defaultdict(int)
    for pattern, n in pack_histogram(counts):
        assert sum(pattern) <= 2048
        for size in pattern:
            placed[size] += n
    assert placed == counts
