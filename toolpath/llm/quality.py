"""Text quality by compression with two dictionaries.

One Zstandard dictionary is trained on good text and one on bad. A text is compressed with both,
in small blocks so that the dictionaries matter throughout; the difference in size per byte of
text tells which side it resembles. A logistic curve fitted on other labelled documents turns
that into the probability that the text is good.

Only the fit uses a sample: ``PER_LABEL`` documents of each label, ``EXCERPT`` characters of each.
Every text is scored whole. Short texts lean towards the average good text in proportion to how
little they say, so null and empty ones get one fixed score. Without labels of both kinds
every score is the share of good labels, or 1. Documents with contradicting labels train both sides.
doc_id must be a number;
columns other than it and text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolpath.llm.common import bounded_sample, excerpt, share
from toolpath.sources.tables import read_table

PER_LABEL = 4000
EXCERPT = 2000
BLOCK = 1024
DICTIONARY_BYTES = 1 << 17
LEVEL = 3
PRIOR_BYTES = 40
FOLDS = 5
GOOD_FROM = 0.3


def blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]


def train_dictionary(texts: list[bytes]) -> bytes:
    samples = [b for t in texts for b in blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use the text itself
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    good: bytes = b""
    bad: bytes = b""
    prior: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            made.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )
        return made

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """Bytes saved by the good dictionary over the bad one, per byte of text."""
        if not self.slope and not self.good:
            return np.zeros(len(texts))
        good, bad = self.compressors()
        saved = [sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks(t)) for t in texts]
        return (np.array(saved) + self.prior * PRIOR_BYTES) / (np.array([len(t) for t in texts]) + PRIOR_BYTES)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a light penalty on the slope."""
    spread = x.std() or 1.0
    features, beta = np.stack([x / spread, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ beta))
        gradient = features.T @ (weights * (y - p)) - np.array([0.1, 0.01]) * beta
        curve = (features * (weights * p * (1 - p))[:, None]).T @ features + np.diag([0.1, 0.01])
        beta = beta + np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return beta[0] / spread, beta[1]


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from documents with a quality label of 0 or 1."""
    labelled = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    texts = documents.where("text is not null").select("doc_id", excerpt(EXCERPT).alias("text"))
    rows = texts.join(labelled, "doc_id").select("doc_id", "text", "quality")
    sample = bounded_sample(rows, "quality", PER_LABEL).sort_values(["doc_id", "text"])
    shares = rows.groupBy("quality").count().toPandas().set_index("quality")["count"]
    if len(shares) < 2:
        return QualityModel(offset=30.0 if shares.get(0, 0) == 0 else -30.0)
    texts = np.array([t.encode() for t in sample["text"]], object)
    y = sample["quality"].to_numpy()
    # Every other document trains the dictionaries, the rest fit the curve.
    first = np.zeros(len(y), bool)
    for value in (0, 1):
        first[np.flatnonzero(y == value)[::2]] = True
    model = QualityModel(*(train_dictionary(list(texts[first & (y == v)])) for v in (1, 0)))
    rest = ~first if len(set(y[~first])) == 2 else first
    good = texts[rest & (y == 1)]
    sizes = sum(map(len, good)) or 1
    model.prior = float((model.differences(list(good)) * [len(t) + PRIOR_BYTES for t in good]).sum() / sizes)
    weights = np.array([shares[v] / (y[rest] == v).sum() for v in (0, 1)])[y[rest]]
    model.slope, model.offset = fit_logistic(
        model.differences(list(texts[rest])), y[rest], weights * rest.sum() / weights.sum()
    )
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: doc_id and the probability that its text is good."""

    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(texts))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = share("doc_id", FOLDS) == 0
    model = fit_quality(documents.where(~held_out), read_table(spark, sf_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
