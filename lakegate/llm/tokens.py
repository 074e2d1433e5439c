"""Byte-level BPE: texts to token ids and back.

The merges of one piece run on a segment tree over its byte positions.  Each
leaf holds the rank of the pair that starts there, the root gives the lowest
rank and, among equals, the leftmost; a merge updates the leaves of the merged
token and its live neighbours.  A piece of n bytes thus takes O(n log n), also
when a text is one endless word.  The trees of short pieces are kept side by
side in arrays, so that one step merges a pair in each of them.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.caching import remembered
from lakegate.sources.tables import read_table

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_NONE = 1 << 62
#: Encoded pieces that a worker remembers before it starts afresh.
_REMEMBERED = 200_000
#: Pieces of up to so many bytes are merged together, so many at a time.
_SHORT = 64
_TOGETHER = 8192
#: Texts whose new pieces are encoded together.
_TEXTS = 256


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of text."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))

    def pair(start: int) -> int:
        middle = end[start]
        rank = ranks.get(piece[start:end[middle]]) if middle < n else None
        return _NONE if rank is None else rank * n + start

    tree = [_NONE] * (2 * leaves)
    tree[leaves:leaves + n] = map(pair, range(n))
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(position: int, value: int) -> None:
        node = leaves + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            least = value if value < other else other
            if tree[node] == least:
                break
            tree[node] = value = least

    while tree[1] != _NONE:
        start = tree[1] % n
        middle = end[start]
        after = end[start] = end[middle]
        if after < n:
            before[after] = start
        put(middle, _NONE)
        put(start, pair(start))
        if before[start] >= 0:
            put(before[start], pair(before[start]))

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class Merges(NamedTuple):
    """The pairs of tokens that merge, as sorted numbers, and what they give."""

    pairs: np.ndarray
    merged: np.ndarray
    width: int
    bytes_: np.ndarray  # tokens of the single bytes
    byte_pairs: np.ndarray  # ranks of two bytes, or -1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merged token, or -1."""
        wanted = left * self.width + right
        place = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs.take(place) == wanted, self.merged.take(place), -1)


def find_merges(ranks: dict[bytes, int]) -> Merges:
    """All ways to put a token together from two others."""
    width = max(ranks.values()) + 1
    found = sorted((ranks[token[:cut]] * width + ranks[token[cut:]], rank) for token, rank in ranks.items()
                   for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
    pairs = np.array([*found, (width * width, 0)], "i8")
    byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)], "i8")
    return Merges(pairs[:, 0].copy(), pairs[:, 1].copy(), width, np.array([ranks.get(bytes([b]), -1) for b in range(256)], "i8"), byte_pairs.ravel())


def encode_short_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """As :func:`encode_piece` for pieces of up to ``_SHORT`` bytes that are no
    tokens themselves; the ids of each are packed as 32-bit integers."""
    count, lengths = len(pieces), np.fromiter(map(len, pieces), "i8", len(pieces))
    leaves = 1 << int(lengths.max() - 1).bit_length()
    places = np.arange(leaves)
    data = np.frombuffer(b"".join([piece.ljust(leaves, b"\0") for piece in pieces]), "u1").reshape(count, leaves)
    # Each piece has its row in flat arrays; places after its end hold no token.
    tokens = np.full((count, leaves + 1), -1)
    tokens[:, :-1] = np.where(places < lengths[:, None], merges.bytes_[data], -1)
    tokens = tokens.ravel()
    after = np.tile(np.arange(1, leaves + 2), count)
    before = np.tile(np.arange(-1, leaves), count)

    tree = np.full((count, 2 * leaves), _NONE)
    ranks = merges.byte_pairs.take(data[:, :-1].astype("i8") * 256 + data[:, 1:])
    tree[:, leaves:-1] = np.where((ranks >= 0) & (places[1:] < lengths[:, None]), ranks * leaves + places[:-1], _NONE)
    for level in range(leaves.bit_length() - 2, -1, -1):
        below = tree[:, 2 << level:4 << level]
        tree[:, 1 << level:2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
    tree = tree.ravel()

    rows = np.flatnonzero(tree[1::2 * leaves] != _NONE)
    while len(rows):
        row, root = rows * (leaves + 1), rows * (2 * leaves)
        lowest = tree.take(root + 1)
        start, merged = lowest % leaves, lowest // leaves
        middle = after.take(row + start)
        end = after.take(row + middle)
        left = before.take(row + start)
        tokens[row + start], tokens[row + middle] = merged, -1
        after[row + start], before[row + end] = end, start
        # The merged token has new pairs with its neighbours on both sides.
        left_leaf = np.where(left < 0, middle, left)
        firsts = np.concatenate([tokens.take(row + np.maximum(left, 0)), merged])
        seconds = np.concatenate([merged, tokens.take(row + end)])
        ranks = np.where(seconds >= 0, merges.ranks(firsts, np.maximum(seconds, 0)), -1)
        at = np.concatenate([left_leaf, start])
        leaf = np.concatenate([root, root]) + leaves
        tree[leaf + at] = np.where(ranks >= 0, ranks * leaves + at, _NONE)
        tree[root + leaves + middle] = _NONE
        node, root = leaves + np.concatenate([at, middle]), np.concatenate([root, root, root])
        for _ in range(leaves.bit_length() - 1):
            node >>= 1
            pair = root + 2 * node
            tree[root + node] = np.minimum(tree.take(pair), tree.take(pair + 1))
        rows = rows[tree.take(rows * (2 * leaves) + 1) != _NONE]
    live = tokens >= 0
    packed = tokens[live].astype("<i4").tobytes()
    ends = (4 * np.cumsum(live.reshape(count, -1).sum(axis=1))).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


class _Pieces(dict):
    """Pieces seen so far with their ids packed as 32-bit integers."""

    def __init__(self, vocabulary):
        super().__init__()
        self.ranks = vocabulary.value
        self.merges = find_merges(self.ranks)

    def __missing__(self, piece: str) -> bytes:
        """Long pieces, which are not remembered."""
        return np.array(encode_piece(piece.encode(), self.ranks), "<i4").tobytes()

    def add(self, pieces: set[str]) -> None:
        """Encode the short pieces that are new."""
        if len(self) + len(pieces) > _REMEMBERED:
            self.clear()
        by_leaves: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces.difference(self):
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                self[piece] = whole.to_bytes(4, "little")
            elif len(data) <= _SHORT:
                by_leaves.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for group in by_leaves.values():
            for at in range(0, len(group), _TOGETHER):
                names, data = zip(*group[at:at + _TOGETHER])
                self.update(zip(names, encode_short_pieces(data, self.merges)))


def _token_bytes(vocabulary) -> pa.Array:
    tokens = [b""] * (max(vocabulary.value.values()) + 1)
    for token, rank in vocabulary.value.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


_split = regex.compile(SPLIT_PATTERN).findall


class Tokenizer:
    """Column functions over one vocabulary, which is broadcast once.

    The vocabulary is a file of fixed size that the driver reads; its size
    does not depend on the texts.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        self._vocabulary = spark.sparkContext.broadcast(load_ranks(rank_path))

    def encode(self, text: Column) -> Column:
        """Token ids of a text, as an array of integers; null gives an empty one."""
        vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            known, packed = remembered(vocabulary, _Pieces), []
            for at in range(0, len(texts), _TEXTS):
                split = [_split(text) for text in texts.slice(at, _TEXTS).to_pylist()]
                known.add(set().union(*split))
                packed += [b"".join(map(known.__getitem__, pieces)) for pieces in split]
            offsets = np.cumsum([0] + [len(p) // 4 for p in packed]).astype("int32")
            ids = np.frombuffer(b"".join(packed), "<i4")
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))

        return F.arrow_udf(encode, "array<int>")(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of token ids stands for; null gives none."""
        vocabulary = self._vocabulary

        def decode(rows: pa.Array) -> pa.Array:
            lengths = np.asarray(rows.value_lengths())
            found = remembered(vocabulary, _token_bytes).take(rows.flatten())
            ends = np.concatenate([[0], np.cumsum(lengths)])
            if found.offset or not len(found):
                return pa.array([b"".join(found[a:b].to_pylist()) for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            _, starts, data = found.buffers()
            cuts = np.frombuffer(starts, "<i4", len(found) + 1)[ends]
            return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(cuts.tobytes()), data])

        return F.arrow_udf(decode, "binary")(F.coalesce(ids, F.array().cast("array<int>")))


def default_rank_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The documents with their token ids in a column ``ids``, which replaces
    one of that name.  Null and empty texts have no tokens."""
    tokenizer = Tokenizer(documents.sparkSession, rank_path or default_rank_path())
    return documents.withColumn("ids", tokenizer.encode(F.col("text")))


def document_token_digests(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes
    decoded from them, to prove that encoding loses nothing."""
    tokenizer = Tokenizer(spark, rank_path or default_rank_path())
    documents = read_table(spark, tables_dir, "documents")
    encoded = documents.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
