"""Toxicity scores by logistic regression over hashed word features.

A text's features are its words, its pairs of neighbours and its pairs with
one word skipped, each hashed to a number and counted once.  FTRL-proximal
learns the weights: every feature has its own learning rate, and the L1 term
keeps most weights at zero, so the model is small enough to broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.sampling import hash_sample, held_out
from lakegate.sources.tables import read_table

#: Labelled documents to learn from, about; all if there are fewer.
TRAINING_DOCUMENTS = 20_000
#: Feature numbers; 0 is the constant term.
FEATURES = 1 << 22
PASSES = 6
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.0
_REMEMBERED = 300_000
_PUNCTUATION = ".,;:!?\"'()[]{}*|-_"


class _WordHashes(dict):
    """Hashes of words seen so far, without case and outer punctuation."""

    def __missing__(self, token: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[token] = value = zlib.crc32(token.lower().strip(_PUNCTUATION).encode())
        return value


_hashes = _WordHashes()


def text_features(text: str) -> np.ndarray:
    """Feature numbers of a text, repeated ones included."""
    tokens = text.split()
    words = np.fromiter(map(_hashes.__getitem__, tokens), "u8", len(tokens))
    pair = lambda a, b, salt: a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(salt)
    mixed = np.concatenate([words * np.uint64(0x9E3779B97F4A7C15), pair(words[:-1], words[1:], 1), pair(words[:-2], words[2:], 2)])
    return ((mixed >> np.uint64(32)) % np.uint64(FEATURES - 1) + np.uint64(1)).astype("i4")


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit_ftrl(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight other than zero, and the weights."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == 0, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for at, label in examples:
            w = weights(at)
            slope = _sigmoid(w.sum()) - label
            step = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - step * w
            n[at] += slope * slope
    touched = np.flatnonzero(n)
    w = weights(touched)
    return touched[w != 0], w[w != 0]


def fit(labelled: DataFrame) -> dict[int, float]:
    """Weights learned from rows of ``text`` and ``label`` (0 or 1).

    The rows are a bounded sample: online learning visits them one after the
    other, in one task, in the order of a hash so that every run agrees.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        constant = np.zeros(1, "i4")
        examples = [(np.concatenate([constant, np.unique(text_features(text.as_py()))]), label.as_py())
                    for batch in batches for text, label in zip(batch["text"], batch["label"])]
        features, weights = fit_ftrl(examples)
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.int64()), pa.array(weights, pa.float64())], names=["feature", "weight"])

    rows = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label")
    return {r["feature"]: r["weight"] for r in ordered.mapInArrow(learn, "feature long, weight double").collect()}


@lru_cache(maxsize=1)
def _dense(weights) -> np.ndarray:
    dense = np.zeros(FEATURES, "f4")
    dense[list(weights.value)] = list(weights.value.values())
    return dense


def score_text(text: str, dense: np.ndarray) -> float:
    """Chance that a text is toxic."""
    features = text_features(text)
    weighted = np.unique(features[dense[features] != 0])
    return _sigmoid(float(dense[weighted].sum()) + float(dense[0]))


def score(documents: DataFrame, weights: dict[int, float], text: str = "text") -> DataFrame:
    """The documents with a column ``toxicity`` from 0 to 1, which replaces one
    of that name.  Null and empty texts get the share that the constant term
    stands for; without any weights every score is 0."""
    known = documents.sparkSession.sparkContext.broadcast(weights)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(t.as_py() or "", _dense(known)) if known.value else 0.0 for t in texts], pa.float64())

    return documents.withColumn("toxicity", F.arrow_udf(scores, "double")(F.col(text)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where("toxic is not null").where(~held_out(F.col("doc_id")))
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    sample = hash_sample(labels, "doc_id", TRAINING_DOCUMENTS, labels.count())
    weights = fit(documents.join(F.broadcast(sample), "doc_id"))  # about TRAINING_DOCUMENTS pairs of numbers
    found = score(documents, weights)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
