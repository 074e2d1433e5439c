"""Ranked search of a set of queries over all documents.

Every task ranks its own documents for all queries and hands over the best few
of each.  Within a task the postings are read term at a time, the rarest term
first.  A document gets an accumulator when one of its terms comes up, but only
as long as the terms still to come could lift a new one to the k-th best score
so far.  After that no accumulator is added, and those that exist are updated to
their exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.llm.storing import store
from lakegate.sources.tables import read_table

#: Terms are runs of ASCII letters, digits and characters beyond ASCII; other
#: bytes part them, and A-Z are lower-cased.
_FOLD = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Terms of queries that one pass over the documents looks for, about.
TERMS_PER_PASS = 500_000
#: Documents whose terms are held as Python objects at a time.
_SLICE = 500
_NO_ID = np.iinfo("i8").max


def _terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(set(_terms(text))) for text in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(found, pa.list_(pa.binary()))], names=["item_id", "terms"])


def _postings(vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length of every document, and which terms of the vocabulary it holds how often."""
    number_of = vocabulary.value
    width = len(number_of) + 1
    for batch in batches:
        for at in range(0, len(batch), _SLICE):
            part = batch.slice(at, _SLICE)
            texts = [_terms(text) for text in part["text"].cast(pa.binary()).to_pylist()]
            lengths = np.fromiter(map(len, texts), "i8", len(texts))
            numbers = np.concatenate([np.fromiter(map(number_of.get, terms, repeat(width - 1)), "i8", len(terms)) for terms in texts])
            keys, often = np.unique(np.repeat(np.arange(len(texts)), lengths) * width + numbers, return_counts=True)
            known = keys % width < width - 1
            keys, often = keys[known], often[known]
            cuts = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * width), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(values, pa.int32())) for values in (keys % width, often)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lengths), *lists], names=["doc_id", "n", "terms", "often"])


class Queries(NamedTuple):
    """What a task needs to rank its documents."""

    ids: list[int | None]
    terms: list[np.ndarray]  # numbers of each query's terms, rarest first
    weights: np.ndarray  # by term number
    documents: int
    length: int  # terms of all documents, with repeats


def _accumulate(terms: np.ndarray, postings: list, peaks: np.ndarray, size: int, k: int, kth: int) -> np.ndarray:
    """Scores of a batch's documents for one query; documents that cannot reach
    the score ``kth`` or the batch's own k best may stay at 0."""
    scores = np.zeros(size, "i8")
    left = np.cumsum(peaks[terms][::-1])[::-1]
    created, survivors = 0, None
    for term, reach in zip(terms, left):
        documents, gains = postings[term]
        if survivors is None and reach < kth:
            survivors = np.flatnonzero(scores)
        if survivors is None:
            scores[documents] += gains
            created += len(documents)
            if created >= k and size > k:
                kth = max(kth, int(np.partition(scores, size - k)[size - k]))
        elif len(survivors) and len(documents):
            place = np.minimum(np.searchsorted(documents, survivors), len(documents) - 1)
            held = documents[place] == survivors
            scores[survivors[held]] += gains[place[held]]
    return scores


def _best_of_task(queries, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The k best documents of a task for every query."""
    q: Queries = queries.value
    best = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(q.ids)
    for batch in batches:
        size = len(batch)
        ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
        norm = 10 + 90 * batch["n"].to_numpy() * q.documents // q.length
        documents = np.repeat(np.arange(size), batch["terms"].value_lengths().to_numpy())
        terms, often = (batch[name].flatten().to_numpy().astype("i8") for name in ("terms", "often"))
        gains = q.weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * norm[documents]))
        order = np.argsort(terms, kind="stable")
        cuts = np.searchsorted(terms[order], np.arange(1, len(q.weights)))
        postings = list(zip(np.split(documents[order], cuts), np.split(gains[order], cuts)))
        peaks = np.zeros(len(q.weights), "i8")
        np.maximum.at(peaks, terms, gains)
        for item, wanted in enumerate(q.terms):
            top_scores, top_ids = best[item]
            kth = int(top_scores[-1]) if len(top_scores) == k else 0
            scores = _accumulate(wanted, postings, peaks, size, k, kth)
            good = np.flatnonzero(scores >= max(kth, 1))
            if len(good):
                all_scores, all_ids = np.concatenate([top_scores, scores[good]]), np.concatenate([top_ids, ids[good]])
                first = np.lexsort((all_ids, -all_scores))[:k]
                best[item] = all_scores[first], all_ids[first]
    counts = [len(scores) for scores, _ in best]
    if sum(counts):
        items = pa.array(q.ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        ids = np.concatenate([ids for _, ids in best])
        yield pa.RecordBatch.from_arrays([items, pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([s for s, _ in best]))],
                                         names=["item_id", "doc_id", "score"])


def _search_pass(documents: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """Best documents of each task for the queries whose terms are ``wanted``."""
    sc = documents.sparkSession.sparkContext
    by_item: dict[int | None, list[bytes]] = {}
    for item_id, term in wanted.collect():
        by_item.setdefault(item_id, []).append(bytes(term))
    number_of = {term: i for i, term in enumerate(sorted({t for terms in by_item.values() for t in terms}))}
    postings = store(documents.mapInArrow(partial(_postings, sc.broadcast(number_of)),
                                          "doc_id long, n long, terms array<int>, often array<int>").where("n > 0"), "postings")
    total = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(number_of), "i8")
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * int(df) + 1))) for df in holding], "i8")
    rarest_first = [np.array(sorted((number_of[t] for t in terms), key=lambda n: (holding[n], n)), "i8") for terms in by_item.values()]
    queries = sc.broadcast(Queries(list(by_item), rarest_first, weights, *total))
    return postings.mapInArrow(partial(_best_of_task, queries, k), "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for the text of each item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, a BM25 in
    whole numbers that rates rare terms, repeated terms and short documents
    higher.  Equal scores rank by ascending ``doc_id``, those without one last;
    documents that share no term with an item are not listed.

    Every row of ``documents`` counts as a document, repeated ones too.  Rows
    of ``items`` that share an id, or have none, are one item with the terms of
    all.  Null and empty texts have no terms.  Other columns are ignored.  All
    documents are read once for about :data:`TERMS_PER_PASS` terms of items.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    terms = items.select(F.col("item_id").cast("long"), "text").mapInArrow(_query_terms, "item_id long, terms array<binary>")
    terms = store(terms.select("item_id", F.explode("terms").alias("term")).distinct(), "query_terms")
    passes = max(1, math.ceil(terms.count() / TERMS_PER_PASS))
    turn = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = _search_pass(documents, terms.where(turn == 0), k)
    for number in range(1, passes):
        found = found.union(_search_pass(documents, terms.where(turn == number), k))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to review what a corpus
    says about the questions that models are tested on."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
