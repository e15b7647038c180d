"""Words of many texts at once, as numbers: shared by the operators that compare word sequences.

Words are runs of characters other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return). Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 6 << 20


def text_groups(batch: pa.RecordBatch, column: int = 1, size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that the texts of a part add up to about ``size`` bytes; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(ends):
        limit = (ends[at - 1] if at else 0) + size
        end = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and the number of words of each text."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, counts = parts.flatten(), pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    text_of = np.repeat(np.arange(len(texts)), counts)
    return words.filter(pa.array(filled)), np.bincount(text_of[filled], minlength=len(texts)).astype(np.int64)


def word_numbers(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's number, and the distinct words by number."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
