"""Runs of periodically repeated words, as left by broken templates, loops and pasted lists.

A run is a longest stretch of consecutive words in which words ``period`` apart are identical, for the
smallest such period; it spans at least four periods and six words. Candidates lie on a harmonic grid:
for each period, places three periods apart, since a run must cover one of them and agree with the
word a period later. Each candidate is then extended exactly, both ways, on a run-length grammar of
the texts (``recompression``). Many texts share one grammar, kept apart by words that occur once.

Null and empty texts have no runs and collapse to empty text. Repeated rows are judged each on its
own. Further columns are ignored; doc_id may have any type.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from toolpath.llm.recompression import agreement, grammar
from toolpath.llm.words import split_words, text_groups, word_numbers

PERIODS = 4
MIN_WORDS = 6
CANDIDATES = 1 << 18
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def least_length(period: np.ndarray | int) -> np.ndarray:
    return np.maximum(MIN_WORDS, PERIODS * period)


def grid(text: np.ndarray, ends: np.ndarray, lengths: np.ndarray):
    """Places that agree with the one a period later, and so may lie in a run.

    Texts are in descending order of length, so those long enough for a period come first.
    """
    places, periods, held = [], [], 0
    for period in range(1, int(lengths.max(initial=0)) // PERIODS + 1):
        least = int(least_length(period))
        fit = int(np.searchsorted(-lengths, -least, side="right"))
        if not fit:
            break
        step = least - period
        at = np.flatnonzero(text[1 : ends[fit - 1] : step] == text[1 + period : ends[fit - 1] + period : step]) * step + 1
        beside = (text[at + 1] == text[at + 1 + period]) | (text[at - 1] == text[at - 1 + period])
        places.append(at[beside])
        periods.append(np.full(len(places[-1]), period))
        held += len(places[-1])
        if held >= CANDIDATES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) in order, for texts given by word numbers and word counts."""
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] >= MIN_WORDS]
    lengths, offsets = counts[order], np.cumsum(counts) - counts
    if not len(order):
        return np.empty((0, 4), np.int64)
    # One separator before each text and one at the end, each occurring once; then room to look ahead.
    starts = np.cumsum(lengths + 1) - lengths
    text = np.full(int(lengths.sum()) + len(lengths) + 1, -1, np.int64)
    inside = np.arange(int(lengths.sum())) + np.repeat(np.arange(1, len(order) + 1), lengths)
    text[inside] = numbers[np.arange(len(inside)) + np.repeat(offsets[order] - np.cumsum(lengths) + lengths, lengths)]
    gaps = np.append(starts - 1, len(text) - 1)
    text[gaps] = -1 - np.arange(len(gaps))
    ahead = np.concatenate([text, np.full(int(lengths[0]) + 2, -2 - len(gaps))])

    levels, found = None, np.empty((0, 3), np.int64)
    for at, period in grid(ahead, starts + lengths, lengths):
        levels = levels or grammar(text)
        after = agreement(levels, at, at + period)
        before = agreement(levels, at, at + period, forward=False) - 1
        runs = np.stack([at - before, before + after + period, period], axis=1)[before + after + period >= least_length(period)]
        found = np.concatenate([found, runs])
        found = found[np.lexsort(found.T[::-1])]  # of equal stretches the smallest period stays
        found = found[np.append(True, np.any(found[1:, :2] != found[:-1, :2], axis=1))[: len(found)]]
    owner = np.searchsorted(starts, found[:, 0], side="right") - 1
    runs = np.column_stack([order[owner], found[:, 0] - starts[owner], found[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def kept_words(counts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """False for words of a run after its first period."""
    begin = (np.cumsum(counts) - counts)[runs[:, 0]] + runs[:, 1]
    change = np.zeros(int(counts.sum()) + 1, np.int64)
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    return np.cumsum(change)[:-1] == 0


def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, counts = split_words(batch.column(1))
    runs = find_runs(word_numbers(words)[0], counts)
    kept = kept_words(counts, runs)
    left = np.bincount(np.repeat(np.arange(len(counts)), counts)[kept], minlength=len(counts))
    ends = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
    texts = pc.binary_join(pa.ListArray.from_arrays(ends(left), words.filter(pa.array(kept))), " ")
    rows = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T.copy()], ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(ends(np.bincount(runs[:, 0], minlength=len(counts))), rows)
    return pa.RecordBatch.from_arrays([batch.column(0), listed, texts], ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, its ``runs`` by start and period, and the text ``collapsed`` to one period of each run."""

    def run(batches):
        for batch in batches:
            yield from map(collapse, text_groups(batch))

    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType), *StructType.fromDDL(FOUND)])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run, and digests of all runs and of the collapsed text."""
    rank = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("sooner"), (-r["period"]).alias("finer"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (
        periodic_runs(documents)
        .withColumn("longest", F.array_max(F.transform("runs", rank)))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.sooner")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.finer")).alias("period"),
            F.expr("1000 * longest.length div -longest.finer").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
