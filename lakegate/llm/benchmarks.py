"""Benchmark items that leaked into documents.

Windows of about an item's size slide over every text, and each gets a 64-bit
SimHash of its words.  An index of the items' own windows finds every
fingerprint within ``RADIUS`` bits: cut into four blocks, two such fingerprints
differ by one bit at most in one block, so that block is looked up with each
of its bits flipped.  Each hit is then verified word by word.

Windows start every few words only, counted from a text's first word, and one
ends at its last.  The index therefore holds the windows of an item at all
offsets, so some window inside a copied passage always meets its exact twin, as
does one of a text that is an item short of its first or last words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.storing import store
from lakegate.sources.tables import read_table

SHINGLE = 5
LEAST_SIMILARITY = 0.8
RADIUS = 7
_BLOCKS, _BLOCK_BITS = 4, 16
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 20_000
_SLICE = 1 << 14
#: Texts whose words a worker holds at a time.
_TEXTS = 500
_REMEMBERED = 300_000
_PUNCTUATION = ".,;:!?\"'()[]{}*|-_"
LEAK_TYPE = "array<struct<item_id:bigint,similarity:double,start:bigint>>"


class _WordHashes(dict):
    """Hashes of words seen so far, without case and outer punctuation; 0 if nothing is left."""

    def __missing__(self, token: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        word = token.lower().strip(_PUNCTUATION)
        self[token] = value = xxhash.xxh64_intdigest(word) if word else 0
        return value


_hashes = _WordHashes()


def word_hashes(text: str) -> np.ndarray:
    """Hash of every word of a text, in order."""
    tokens = text.split()
    words = np.fromiter(map(_hashes.__getitem__, tokens), "u8", len(tokens))
    return words[words != 0]


def window_step(size: int) -> int:
    return max(1, size // 4)


def window_size(words: int) -> int:
    """Size of the windows for an item: the largest of a fixed ladder such that
    one of them starts and ends inside a copy of the item, wherever it begins,
    even if the copy lacks as many first or last words as a leak may.  An item of
    under five words is its own window."""
    if words < SHINGLE:
        return words
    shared = 2 * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY) * (words - SHINGLE + 1)
    words = SHINGLE - 1 + math.ceil(shared - 1e-9)
    size = best = SHINGLE
    while size + window_step(size) - 1 <= words:
        best, size = size, max(size + 1, size * 5 // 4)
    return best


def window_starts(ends: np.ndarray, size: int, step: int) -> np.ndarray:
    """First words of the windows over joined texts that end at ``ends``: every
    ``step``-th word of each text, and the last at which a window fits."""
    firsts = np.concatenate([np.zeros(1, ends.dtype), ends])[:-1]
    room = ends - firsts - size
    counts = np.where(room >= 0, -(-room // step) + 1, 0)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.minimum(np.repeat(firsts, counts) + place * step, np.repeat(ends - size, counts))


def _bit_sums(words: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(words.view("u1").reshape(-1, 8), axis=1)
    sums = np.zeros((len(words) + 1, 64), "u2")
    np.cumsum(bits, axis=0, dtype="u2", out=sums[1:])
    return sums


def _vote(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows that start at the given words."""
    counts = sums.take(starts + size, axis=0)
    counts -= sums.take(starts, axis=0)
    return np.packbits(counts > size // 2, axis=1).view("u8").ravel()


class _Index(NamedTuple):
    """Windows of one size: fingerprints, their items and offsets, and for each
    block the windows by the block's value with up to one bit flipped."""

    prints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


class Items(NamedTuple):
    ids: list[list[int]]
    words: list[np.ndarray]
    indexes: dict[int, _Index]


def _block(prints: np.ndarray, number: int) -> np.ndarray:
    return ((prints >> np.uint64(_BLOCK_BITS * number)) & np.uint64((1 << _BLOCK_BITS) - 1)).astype("i4")


def build_items(rows: list[tuple[int | None, str | None]]) -> Items:
    """Index of benchmark items.  Items of equal words are looked for once and
    found together; items without an id or without words match nothing."""
    by_words: dict[bytes, list[int]] = {}
    for item_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = word_hashes(text or "")
        if len(words):
            ids = by_words.setdefault(words.tobytes(), [])
            if item_id not in ids[-1:]:
                ids.append(item_id)
    items = [np.frombuffer(w, "u8") for w in by_words]
    by_size = defaultdict(list)
    for i, words in enumerate(items):
        by_size[window_size(len(words))].append(i)
    flips = np.array([0, *(1 << b for b in range(_BLOCK_BITS))], "i4")
    indexes = {}
    for size, members in by_size.items():
        prints = [_vote(_bit_sums(items[i]), np.arange(len(items[i]) - size + 1), size) for i in members]
        counts = [len(p) for p in prints]
        every = np.concatenate(prints)
        starts, windows = [], []
        for number in range(_BLOCKS):
            keys = (_block(every, number)[:, None] ^ flips).ravel()
            order = np.argsort(keys, kind="stable")
            starts.append(np.searchsorted(keys[order], np.arange((1 << _BLOCK_BITS) + 1)).astype("i4"))
            windows.append((order // len(flips)).astype("i4"))
        offsets = np.concatenate([np.arange(n) for n in counts])
        indexes[size] = _Index(every, np.repeat(members, counts), offsets, np.array(starts), np.array(windows))
    return Items(list(by_words.values()), items, indexes)


def near_windows(prints: np.ndarray, index: _Index) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (text window, indexed window) that differ in ``RADIUS`` bits at most."""
    left, right = [], []
    for number in range(_BLOCKS):
        keys = _block(prints, number)
        first = index.starts[number][keys]
        counts = index.starts[number][keys + 1] - first
        hit = np.flatnonzero(counts)
        counts = counts[hit]
        text = np.repeat(hit, counts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[hit], counts)
        item = index.windows[number][place]
        near = np.bitwise_count(prints[text] ^ index.prints[item]) <= RADIUS
        left.append(text[near])
        right.append(item[near])
    return np.concatenate(left), np.concatenate(right)


def shingle_weights(words: np.ndarray, size: int = SHINGLE) -> Counter:
    """Shingles of ``size`` words with the number of times they occur."""
    values = words.tolist()
    return Counter(zip(*(values[k:] for k in range(size))))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight."""
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


def find_leaks(texts: list[str | None], items: Items) -> list[list[tuple[int, float, int]]]:
    """For each text the items it holds: id, best similarity and first word."""
    parts = [word_hashes(t or "") for t in texts]
    ends = np.cumsum([len(p) for p in parts], dtype="i8")
    stream = np.concatenate([*parts, np.zeros(0, "u8")])
    longest = max(items.indexes, default=0)
    starts = {size: window_starts(ends, size, window_step(size)) for size in items.indexes}
    tried: set[tuple[int, int]] = set()
    for begin in range(0, len(stream), _SLICE):  # a slice also sees the windows that cross its end
        piece = stream[begin:begin + _SLICE + longest]
        sums = _bit_sums(piece)
        for size, index in items.indexes.items():
            here = slice(*np.searchsorted(starts[size], (begin, begin + _SLICE)))
            windows, found = near_windows(_vote(sums, starts[size][here] - begin, size), index)
            tried.update(zip((starts[size][here][windows] - index.offsets[found]).tolist(), index.items[found].tolist()))
    best: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
    shingle = lambda item: min(SHINGLE, len(items.words[item]))
    weights = lru_cache(maxsize=None)(lambda item: shingle_weights(items.words[item], shingle(item)))
    for start, item in tried:
        middle = start + len(items.words[item]) // 2
        text = int(np.searchsorted(ends, middle, "right"))
        if text == len(texts):
            continue
        first = int(ends[text]) - len(parts[text])
        window = stream[max(start, first):min(start + len(items.words[item]), int(ends[text]))]
        alike = similarity(shingle_weights(window, shingle(item)), weights(item))
        if alike >= LEAST_SIMILARITY:
            best[text][item] = max(best[text].get(item, (0.0, 0)), (alike, -(max(start, first) - first)))
    return [sorted((item_id, alike, -at) for item, (alike, at) in found.items() for item_id in items.ids[item]) for found in best]


def _leaks_of(items: DataFrame, text: Column) -> Column:
    """Leaks of one part of the benchmark in a column of texts."""
    known = items.sparkSession.sparkContext.broadcast(build_items([tuple(row) for row in items.collect()]))

    def search(texts: pa.Array) -> pa.Array:
        leaks = [row for at in range(0, len(texts), _TEXTS) for row in find_leaks(texts.slice(at, _TEXTS).to_pylist(), known.value)]
        return pa.array([[dict(zip(("item_id", "similarity", "start"), leak)) for leak in row] for row in leaks],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64())])))

    return F.arrow_udf(search, LEAK_TYPE)(text)


def mark_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents with an array column ``leaks`` (item_id, similarity, start
    word), which replaces one of that name; empty for clean, null and empty texts.

    An item counts when a window of its length shares at least
    ``LEAST_SIMILARITY`` of the weight of five-word shingles with it; an item of
    fewer words counts wherever they stand in a row.  The index of about
    ``ITEMS_PER_PASS`` items is broadcast at a time.  A larger benchmark is looked
    for in several passes, each stored before the next, so that no task holds
    more than one index.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    marked = documents
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        leaks = _leaks_of(part, F.col(text))
        if number:
            marked = store(marked, "leaks")
            leaks = F.array_sort(F.concat("leaks", leaks))
        marked = marked.withColumn("leaks", leaks)
    return marked


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, a row for each of the items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = mark_leaks(documents, read_table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))
