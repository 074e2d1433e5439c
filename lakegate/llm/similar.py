"""Groups of documents whose word shingles are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact and compares few pairs:

* Texts with equal sets become one entry, so copies cost nothing further.
* Shingles are ranked from rare to frequent, by how often their rarest word
  occurs in all documents.  Of a set of n, only the rarest few can decide: two
  linked sets share one of them (the prefix filter).
* Sizes, the places of the first shared shingle, and a sketch of the whole sets
  bound what two sets can share (length, positional, suffix filter).
* Of the entries that share a shingle, each is first compared with one, that
  with the fewest rarer shingles, and so on among those that stay apart.  Only
  what no such comparison joins any more is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.caching import remembered
from lakegate.llm.components import connected_components
from lakegate.llm.storing import store, stored
from lakegate.sources.tables import read_table

#: Cells that count how often words occur; a word's hash picks its cell.
_CELLS = 1 << 18
#: 64-bit words of a set's sketch.  Each shingle flips one of the sketch's bits,
#: so two sets differ by at least as many shingles as their sketches by bits.
_SKETCH = 4
#: Ids that are broadcast to pick documents; more are joined by a shuffle.
_BROADCAST_IDS = 1_000_000
#: Rarer shingles kept beside each one, to tell whether a pair came up before.
_BEFORE = 16
#: Words whose hashes a worker remembers, and texts it holds the words of.
_REMEMBERED = 100_000
_TEXTS = 500


class _WordHashes(dict):
    """Hashes of words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _word_hashes(_) -> _WordHashes:
    return _WordHashes()


def _words(text: bytes) -> np.ndarray:
    """Hashes of a text's words, split at ASCII white space, with A-Z lower-cased."""
    tokens = text.lower().split()
    return np.fromiter(map(remembered(None, _word_hashes).__getitem__, tokens), "u8", len(tokens))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, in order.  Fewer words make
    one shingle, all of them; none make none."""
    size = min(size, len(words)) or 1
    mixed = np.full(len(words) - size + 1, size, "u8")
    for k in range(size if len(words) else 0):
        mixed = (mixed + words[k:len(mixed) + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows a few at a time, so that a worker holds the words of few texts."""
    for batch in batches:
        for start in range(0, len(batch), _TEXTS):
            yield batch.slice(start, _TEXTS)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]


def _signatures(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())


def _cells_of(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(_CELLS)).astype("i8")


def _describe(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and signature of every set; last, one row with the cells' counts."""
    counts = np.zeros(_CELLS, "i8")
    names = ["doc_id", "n", "signature", "counts"]
    for batch in _parts(batches):
        words = [_words(text) for text in _texts(batch)]
        sets = [np.unique(_shingles(w, size)) for w in words]
        if words:
            counts += np.bincount(_cells_of(np.concatenate(words)), minlength=_CELLS)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, sets), pa.int64()), _signatures(sets),
                                          pa.nulls(len(sets), pa.list_(pa.int64()))], names=names)
    yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                      pa.array([counts], pa.list_(pa.int64()))], names=names)


def prefix_length(n: int, percent: int) -> int:
    """How many of the rarest shingles of a set any linked set must share one of."""
    return n + (-percent * n) // 100 + 1


def _rare_first(size: int, percent: int, cells, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of every set, rare ones first, and its sketch."""
    for batch in _parts(batches):
        sets, prefixes, sketches = [], [], []
        for text in _texts(batch):
            words = _words(text)
            s, first = np.unique(_shingles(words, size), return_index=True)
            often = cells.value[_cells_of(words)]
            rarest = sliding_window_view(often, min(size, len(often))).min(axis=1) if len(often) else often
            order = np.lexsort((s, rarest[first]))
            sets.append(s)
            prefixes.append(s[order[:prefix_length(len(s), percent)]].view("i8") if len(s) else [])
            flips = np.bincount((s >> np.uint64(56)).astype("i8"), minlength=64 * _SKETCH) & 1
            sketches.append(np.packbits(flips.astype("u1")).view("i8"))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], _signatures(sets), pa.array(map(len, sets), pa.int32()), pa.array(prefixes, pa.list_(pa.int64())),
             pa.array(sketches, pa.list_(pa.int64()))], names=["doc_id", "signature", "n", "prefix", "sketch"])


def _full_sets(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        sets = [np.unique(_shingles(_words(text), size)).view("i8") for text in _texts(batch)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])


def _least_shared(a: Column, b: Column, percent: int) -> Column:
    """The fewest shingles that linked sets of two sizes share."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _can_share(x: str, y: str, percent: int) -> Column:
    """Length and positional filter for two entries that share a shingle."""
    nx, ny, at_x, at_y = F.col(f"{x}.n"), F.col(f"{y}.n"), F.col(f"{x}.at"), F.col(f"{y}.at")
    return (100 * F.least(nx, ny) >= percent * F.greatest(nx, ny)) & (F.least(nx - at_x, ny - at_y) >= _least_shared(nx, ny, percent))


def _can_match(x: str, y: str, percent: int) -> Column:
    """Suffix filter: whether the sketches allow two sets to share enough."""
    nx, ny = F.col(f"{x}.n"), F.col(f"{y}.n")
    differ = sum((F.bit_count(F.col(f"{x}.sketch")[k].bitwiseXOR(F.col(f"{y}.sketch")[k])) for k in range(_SKETCH)), F.lit(0))
    return differ <= nx + ny - 2 * _least_shared(nx, ny, percent)


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """The ids, to be joined with texts without shuffling those unless there are
    more ids than a worker should hold."""
    return F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids


def _verify(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) that link, each compared once."""
    nodes = broadcast_if_few(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = documents.join(nodes, "doc_id", "left_semi").mapInArrow(partial(_full_sets, size), "node long, shingles array<long>")
    with stored(sets, "sets") as sets:
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        shared = F.size(F.array_intersect("set_a", "set_b"))
        return store(both.where(shared >= _least_shared(F.size("set_a"), F.size("set_b"), percent)).select("a", "b"), "links")


def _still_apart(listed: DataFrame, groups: DataFrame, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of shingles whose entries are in several groups: those outside the
    group of the shingle's first entry, and all.  Shingles of two entries are
    left out, since their only pair has been tried.  ``before`` holds the entry's
    next rarer shingles."""
    grouped = listed.join(groups, "node", "left").select("shingle", "node", "at", F.coalesce("component", "node").alias("part"))
    several = grouped.groupBy("shingle").agg(F.count("*").alias("entries"), F.min("part").alias("low"), F.max("part").alias("high"))
    grouped = grouped.join(several.where("entries > 2 and low <> high").select("shingle"), "shingle")
    before = F.slice("prefix", F.greatest(F.col("at") - _BEFORE, F.lit(0)) + 1, F.least("at", F.lit(_BEFORE)))
    grouped = store(grouped.join(sketches, "node").withColumn("before", before).drop("prefix"), "grouped")
    lead = grouped.groupBy("shingle").agg(F.min(F.struct("at", "n", "node", "part"))["part"].alias("lead"))
    # Stored, so that what follows combines a frequent shingle's entries before it shuffles them.
    return store(grouped.join(lead, "shingle").where("part <> lead").drop("lead"), "apart"), grouped


def _untried(both: DataFrame, tried: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of entries x and y of different groups that pass the filters."""
    pairs = both.where("x.part <> y.part").where(_can_share("x", "y", percent) & _can_match("x", "y", percent))
    pairs = store(pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(), "pairs")
    return pairs.join(tried, ["a", "b"], "left_anti")


def link_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document by shingles of ``size`` words.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every row: the
    smallest ``doc_id`` that links lead to, its own included.  Sets link when
    they share at least ``percent`` percent of their union.  Null and empty
    texts link with nothing.  Rows that share a ``doc_id`` are one document; a
    row without one still gets the group of its text.
    """
    sc = documents.sparkSession.sparkContext
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = store(documents.mapInArrow(partial(_describe, size), "doc_id long, n long, signature binary, counts array<long>"), "described")
    cells = np.zeros(_CELLS, "i8")
    for row in described.where("counts is not null").select(F.posexplode("counts").alias("cell", "n")).groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[row["cell"]] = row["n"]
    described = described.where("counts is null").drop("counts")

    ranked = documents.mapInArrow(partial(_rare_first, size, percent, sc.broadcast(cells)),
                                  "doc_id long, signature binary, n int, prefix array<long>, sketch array<long>")
    entries = store(ranked.where("signature is not null and doc_id is not null").groupBy("signature").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch")), "entries")

    listed = entries.select("node", "n", F.posexplode("prefix").alias("at", "shingle"))
    repeated = listed.groupBy("shingle").count().where("count > 1").select("shingle")
    listed = store(listed.join(repeated, "shingle"), "listed")
    sketches = entries.select("node", "n", "sketch", "prefix")
    pair = (F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    first = listed.groupBy("shingle").agg(F.min(F.struct("at", "n", "node")).alias("y"))
    near = listed.alias("x").join(first, "shingle").where("x.node <> y.node").where(_can_share("x", "y", percent)).select(*pair).distinct()
    near = near.join(sketches.drop("prefix").alias("x"), F.col("a") == F.col("x.node")).join(
        sketches.drop("prefix").alias("y"), F.col("b") == F.col("y.node"))
    near = store(near.where(_can_match("x", "y", percent)).select("a", "b"), "near")
    links = _verify(near, documents, size, percent)
    groups = store(connected_components(links), "groups")

    # Entries apart from the first one's group: compare each with one of them, as
    # long as that joins groups, then with all that the filters leave.
    tried, joined = near, True
    while joined:
        apart, grouped = _still_apart(listed, groups, sketches)
        second = apart.groupBy("shingle").agg(F.min(F.struct("at", "n", "node", "part", "sketch")).alias("y"))
        some = _untried(apart.alias("x").join(second, "shingle"), tried, percent)
        more = _verify(some, documents, size, percent)
        joined, tried = not more.isEmpty(), tried.union(some)
        if joined:
            links = links.union(more)
            groups = store(connected_components(links), "groups")
    # A pair comes up at the rarest shingle it shares; where both entries have a
    # common one shortly before, it has come up there.
    every = apart.alias("x").join(grouped.alias("y"), "shingle").where(~F.arrays_overlap("x.before", "y.before"))
    rest = _untried(every, tried, percent)
    more = _verify(rest, documents, size, percent)
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    classes = entries.join(groups, "node", "left").select("signature", F.coalesce("component", "node").alias("component_id"))
    return described.join(classes, "signature", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
