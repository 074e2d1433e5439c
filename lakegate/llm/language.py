"""Language identification by unigram models of word pieces.

Each language gives every piece of a fixed public vocabulary a probability.  A
word's likelihood is the sum over all ways to cut it into pieces, which the
forward algorithm computes; a text's is the product over its words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.caching import remembered
from lakegate.llm.sampling import _HASH_RANGE, held_out
from lakegate.llm.tokens import default_rank_path, load_ranks
from lakegate.sources.tables import read_table

UNKNOWN = "und"
#: Documents that each language's model is fitted on, about; all if fewer.
DOCUMENTS_PER_LANGUAGE = 1500
#: Rounds of re-estimating the piece probabilities.
ROUNDS = 2
_LONGEST_PIECE = 16
_REMEMBERED = 200_000
_ADDED = 0.1
#: Words of up to so many bytes are scored together; longer ones need rescaling.
_TOGETHER = 32
#: Texts whose new words are scored together.
_TEXTS = 128
_letters = regex.compile(r"\p{L}+").findall


class Models(NamedTuple):
    """Languages and, by piece, its probability in each of them."""

    languages: tuple[str, ...]
    pieces: dict[bytes, tuple[float, ...]]


def vocabulary_pieces(rank_path: str) -> frozenset[bytes]:
    """The pieces that can occur inside a word after a space."""
    return frozenset(p for p in load_ranks(rank_path) if len(p) == 1 or len(p) <= _LONGEST_PIECE and b" " not in p[1:])


def word_log_likelihoods(word: bytes, models: Models) -> list[float]:
    """Log of the summed probability of all segmentations, by language."""
    pieces, none = models.pieces, [0.0] * len(models.languages)
    sums, logs = [[1.0] * len(none)], none
    for end in range(1, len(word) + 1):
        total = none
        for start in range(max(0, end - _LONGEST_PIECE), end):
            chance = pieces.get(word[start:end])
            if chance is not None:
                total = [t + s * c for t, s, c in zip(total, sums[start], chance)]
        sums.append(total)
        if end % 16 == 0:  # keep long words within the range of floats
            logs = [a + math.log(t) for a, t in zip(logs, total)]
            for at in range(max(0, end - _LONGEST_PIECE), end + 1):
                sums[at] = [s / t for s, t in zip(sums[at], total)]
    return [a + math.log(t) for a, t in zip(logs, sums[-1])]


def expected_pieces(word: bytes, chance) -> Counter:
    """How often each piece is expected in a word, over all segmentations."""
    n = len(word)
    spans = [(s, e, chance(word[s:e])) for e in range(1, n + 1) for s in range(max(0, e - _LONGEST_PIECE), e)]
    spans = [span for span in spans if span[2]]
    ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    for s, e, p in spans:
        ahead[e] += ahead[s] * p
    for s, e, p in sorted(spans, reverse=True):
        behind[s] += p * behind[e]
    found: Counter = Counter()
    if ahead[n] > 0:
        for s, e, p in spans:
            found[word[s:e]] += ahead[s] * p * behind[e] / ahead[n]
    return found


def fit(documents: DataFrame, rank_path: str) -> Models:
    """Piece probabilities of every language among labelled documents.

    ``documents`` has ``doc_id``, ``text`` and ``lang``.  At most about
    ``DOCUMENTS_PER_LANGUAGE`` of each language are used, picked by a hash of
    their id.  What reaches the driver is a row per language and piece, so the
    vocabulary bounds it.
    """
    spark = documents.sparkSession
    labelled = documents.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Models((), {})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, DOCUMENTS_PER_LANGUAGE / n))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(_HASH_RANGE)) < share[F.col("lang")] * _HASH_RANGE)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{1,40}"), F.lit(0))).alias("word")
    words = sample.select("lang", word).groupBy("lang", "word").count().persist()
    pieces = spark.sparkContext.broadcast(vocabulary_pieces(rank_path))
    languages, table = tuple(sorted(sizes)), None
    for _ in range(ROUNDS):
        known = spark.sparkContext.broadcast(table)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter = Counter()
            for batch in batches:
                for lang, text, n in zip(*(column.to_pylist() for column in batch.columns)):
                    if known.value is None:
                        chance = lambda piece: 1e-4 if piece in pieces.value else 0.0
                    else:
                        at = languages.index(lang)
                        chance = lambda piece: known.value.get(piece, (0.0,) * len(languages))[at]
                    for piece, times in expected_pieces(b" " + text.encode(), chance).items():
                        found[lang, piece] += n * times
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.binary()),
                 pa.array(list(found.values()), pa.float64())], names=["lang", "piece", "n"])

        counted = words.mapInArrow(count, "lang string, piece binary, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        by_piece: dict[bytes, list[float]] = {bytes([b]): [0.0] * len(languages) for b in range(256)}
        for row in counted.where("n > 0.01").toLocalIterator():
            by_piece.setdefault(bytes(row["piece"]), [0.0] * len(languages))[languages.index(row["lang"])] = row["n"]
        totals = [sum(column) + _ADDED * len(by_piece) for column in zip(*by_piece.values())]
        table = {p: tuple((n + _ADDED) / t for n, t in zip(ns, totals)) for p, ns in by_piece.items()}
    words.unpersist()
    return Models(languages, table)


@lru_cache(maxsize=None)
def _spans(length: int) -> list[tuple[int, int]]:
    """Where pieces can lie in a word of ``length`` bytes, by their end."""
    return [(s, e) for e in range(1, length + 1) for s in range(max(0, e - _LONGEST_PIECE), e)]


class _Words(dict):
    """Rows of a table of word scores, filled as words come up."""

    def __init__(self, broadcast):
        super().__init__()
        self.models = models = broadcast.value
        self.scores = np.zeros((_REMEMBERED, len(models.languages) + 1))
        self.pieces = {piece: k for k, piece in enumerate(models.pieces)}
        self.chances = np.array([*models.pieces.values(), (0.0,) * len(models.languages)])

    def _log_likelihoods(self, words: list[bytes]) -> np.ndarray:
        """As :func:`word_log_likelihoods` for words of one length at once."""
        length, find = len(words[0]), self.pieces.get
        if length > _TOGETHER:
            return np.array([word_log_likelihoods(word, self.models) for word in words])
        spans = _spans(length)
        found = np.array([[find(word[s:e], -1) for s, e in spans] for word in words])
        sums = np.zeros((length + 1, len(words), self.chances.shape[1]))
        sums[0] = 1
        for k, (s, e) in enumerate(spans):
            sums[e] += sums[s] * self.chances[found[:, k]]
        return np.log(sums[length])

    def add(self, words: set[str]) -> None:
        """Score the lower-case words that are new."""
        if len(self) + len(words) > _REMEMBERED:
            self.clear()
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        for word in words.difference(self):
            self[word] = row = len(self)
            self.scores[row, 0] = len(word)
            data = b" " + word.encode()
            by_length.setdefault(len(data), []).append((row, data))
        if self.models.languages:
            for group in by_length.values():
                self.scores[[row for row, _ in group], 1:] = self._log_likelihoods([word for _, word in group])

    def text_scores(self, texts: list[str]) -> list[np.ndarray]:
        """Letters of each text and its log-likelihood in each language."""
        split = [_letters(text.lower()) for text in texts]
        totals = [np.zeros(self.scores.shape[1]) for _ in texts]
        if sum(map(len, split)) <= _REMEMBERED:
            parts = [[(k, words) for k, words in enumerate(split)]]
        else:
            parts = [[(k, words[i:i + _REMEMBERED])] for k, words in enumerate(split) for i in range(0, len(words), _REMEMBERED)]
        for part in parts:
            self.add(set().union(*(words for _, words in part)))
            for k, words in part:
                totals[k] += self.scores[np.fromiter(map(self.__getitem__, words), "i4", len(words))].sum(0)
        return totals


def identify(documents: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """The documents with a struct column ``language`` (lang, score), which
    replaces one of that name.

    ``score`` is the language's share of the likelihood of all languages.  A
    null text, one without a letter, and any text when no language was learned
    get ``und`` and 0.
    """
    known = documents.sparkSession.sparkContext.broadcast(models)

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        values = [text or "" for text in texts.to_pylist()]
        for letters, *logs in (row for i in range(0, len(values), _TEXTS) for row in remembered(known, _Words).text_scores(values[i:i + _TEXTS])):
            best = int(np.argmax(logs)) if letters and logs else -1
            names.append(known.value.languages[best] if best >= 0 else UNKNOWN)
            scores.append(1 / float(np.exp(np.array(logs) - logs[best]).sum()) if best >= 0 else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return documents.withColumn("language", F.arrow_udf(predict, "lang string, score double")(F.col(text)))


def document_languages(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Predicted language of every document; a fifth is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    models = fit(documents.where(~held_out(F.col("doc_id"))), rank_path or default_rank_path())
    found = identify(documents.select("doc_id", "text"), models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
