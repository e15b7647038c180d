"""Language identification by averaged hashed subword embeddings.

Words are lower-cased, framed by blanks and cut into runs of two to four characters. Each run is
hashed to an embedding; a text is the average of its embeddings, and a linear softmax on top gives
the language. Embeddings and softmax are trained together by stochastic gradient descent.
For scoring, both are multiplied into one table of logits per hashed run.

A temperature fitted on other documents makes the scores probabilities. A text is rejected when it
has no letter, or when its runs speak too weakly for any language: each run's highest logit, on average,
stays below ``FAMILIAR`` of what is usual. Runs rarely met in training have low logits, while a text in
several known languages has high ones and stays. Few runs say little, so the limit grows with their number,
just slowly enough to keep all but ``REJECT_SHARE`` of known texts cut to every length.

Only the fit uses a sample: ``PER_LANGUAGE`` documents a language, ``EXCERPT`` characters of each.
Every text is scored whole. Null texts and texts without letters get language ``und`` and score 0;
so does everything if no language can be learnt, and then only texts without letters are rejected.
doc_id must be a number; columns other than it and text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.llm.common import bounded_sample, excerpt, share
from toolpath.sources.tables import read_table

PER_LANGUAGE = 600
EXCERPT = 1000
TABLE_BITS = 16
DIMENSIONS = 16
LENGTHS = (2, 3, 4)
EPOCHS = 5
RATE = 0.5
FAMILIAR = 0.74
REJECT_SHARE = 0.002
PIECE = 1 << 20
FOLDS = 4
UNKNOWN = "und"


@lru_cache(1)
def letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a blank."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def subwords(text: str) -> np.ndarray:
    """Hashed runs of characters; empty if the text has no letter."""
    codes = letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])].astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.int64)
    found, rolling = [], codes
    for n in range(2, LENGTHS[-1] + 1):
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in LENGTHS and len(rolling):
            inner = np.ones(len(rolling), bool)  # a run doesn't reach over a blank
            for i in range(1, n - 1):
                inner &= codes[i : i + len(rolling)] != 32
            found.append((rolling * np.uint64(0xC2B2AE3D27D4EB4F))[inner] >> np.uint64(64 - TABLE_BITS))
    return np.concatenate(found).astype(np.int64)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray
    temperature: float = 1.0
    usual: float = 0.0  # highest logit of a run, on average over known texts
    half_runs: float = 0.0  # number of runs at which the limit is half as high as for endless texts

    def __post_init__(self):
        self.table = np.column_stack([self.logits, self.logits.max(axis=1)])

    def average(self, text: str) -> tuple[np.ndarray, float, int]:
        """Mean logits of a whole text, taken piece by piece, the mean of its runs' highest, and its number of runs."""
        total, n = np.zeros(self.table.shape[1]), 0
        for i in range(0, len(text), PIECE):
            found = subwords(text[i : i + PIECE])
            total += np.bincount(found, minlength=len(self.table)) @ self.table if len(found) > 1 << 14 else self.table[found].sum(axis=0)
            n += len(found)
        *mean, highest = total / max(n, 1)
        return np.array(mean), highest, n

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability, and whether the text is rejected."""
        mean, highest, n = self.average(text or "")
        if not n or not self.languages:
            return UNKNOWN, 0.0, not n
        best, p = int(mean.argmax()), softmax(mean / self.temperature)
        return self.languages[best], float(p[best]), bool(highest < self.limit(n))

    def limit(self, runs):
        return FAMILIAR * self.usual * runs / (runs + self.half_runs)


def train_embeddings(texts: list[str], y: np.ndarray, classes: int, seed: int = 0) -> np.ndarray:
    """Logits per hashed run."""
    draw = np.random.default_rng(seed)
    table = draw.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS))
    weights = np.zeros((DIMENSIONS, classes))
    runs = [subwords(t) for t in texts]
    usable = np.array([i for i, r in enumerate(runs) if len(r)], int)
    steps, step = EPOCHS * len(usable), 0
    for _ in range(EPOCHS):
        for i in draw.permutation(usable):
            rate = RATE * (1 - step / steps)
            # Documents are cut at random, so that short texts are learnt too.
            own = runs[i][: draw.integers(1, len(runs[i]) + 1)] if step % 2 else runs[i]
            hidden = table[own].mean(axis=0)
            error = softmax(hidden @ weights)
            error[y[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            np.subtract.at(table, own, rate * back / len(own))
            step += 1
    return (table @ weights).astype(np.float32)


def fit_language(documents: DataFrame) -> LanguageModel:
    """Learns from documents with a known ``lang``."""
    rows = documents.where("text is not null and lang is not null").select(
        "doc_id", excerpt(EXCERPT).alias("text"), "lang"
    )
    sample = bounded_sample(rows, "lang", PER_LANGUAGE).sort_values(["doc_id", "text"], ignore_index=True)
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 1), np.float32))
    y = sample["lang"].map(languages.index).to_numpy()
    texts = list(sample["text"])
    fitted = np.arange(len(y)) % 5 != 0
    model = LanguageModel(languages, train_embeddings([t for t, f in zip(texts, fitted) if f], y[fitted], len(languages)))
    others = [(*m, label, t) for t, label, f in zip(texts, y, fitted) if not f and (m := model.average(t))[2]]
    if others:
        means, highest, truth = (np.array([o[i] for o in others]) for i in (0, 1, 3))
        chosen = np.arange(len(truth)), truth
        loss = lambda t: -np.log(softmax(means / t)[chosen] + 1e-9).mean()
        model.temperature = float(min(np.geomspace(0.2, 20, 60), key=loss))
        model.usual = float(np.median(highest))
        pieces = [model.average(t[: len(t) >> cut])[1:] for *_, t in others for cut in range(8)]
        found, runs = np.array([p for p in pieces if p[1]]).T
        for model.half_runs in np.geomspace(1, 1e6, 61):
            if (found < model.limit(runs)).mean() <= REJECT_SHARE:
                break
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred, score and whether the text is rejected."""

    def run(batches):
        for batch in batches:
            found = [model.predict(t) for t in batch.column(1).to_pylist()]
            names, scores = pa.array([f[0] for f in found], pa.string()), np.array([f[1] for f in found], float)
            rejected = pa.array([f[2] for f in found], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names, pa.array(scores), rejected], ["doc_id", "lang_pred", "score", "rejected"]
            )

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = share("doc_id", FOLDS) == 2
    found = identify_languages(documents, fit_language(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
