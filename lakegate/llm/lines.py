"""Removal of lines that several documents share.

Two Bloom filters tell which lines may repeat: one holds the hashes seen once,
the other those seen again.  Each batch of documents sets bits in its own pair;
pairs merge by keeping as "seen again" also every bit that both saw once.  Only
lines that the second filter knows are listed, with a full digest, to confirm
that they repeat and to find the first document that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.storing import store
from lakegate.sources.tables import read_table

_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes that continue a UTF-8 character; without them, bytes count characters.
_CONTINUED = bytes(range(0x80, 0xC0))
#: Bits of a filter for each line of the documents, up to the most it may have.
#: Beyond that (128 MB) filters fill up: more lines are listed, none is missed.
_BITS_PER_LINE = 8
_MOST_BITS = 1 << 30
#: Filters are merged in segments of this many bits.
_SEGMENT = 1 << 20


def _keys(text: bytes | None) -> list[bytes]:
    """Each line without white space at its ends, with A-Z lower-cased."""
    return [line.strip(_SPACE).lower() for line in (text or b"").split(b"\n")]


def _digests(text: bytes | None, least: int) -> set[bytes]:
    """Digests of a text's distinct keys of at least ``least`` characters."""
    return {xxhash.xxh3_128_digest(key) for key in _keys(text) if len(key) >= least and len(key.translate(None, _CONTINUED)) >= least}


def _places(digests: list[bytes], bits: int) -> np.ndarray:
    """The two bits that stand for each digest."""
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2) & np.uint64(bits - 1)


def _set_bits(bits: int, least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits that each batch sets in its two filters, by segment."""
    for batch in batches:
        digests = [digest for text in batch["text"].cast(pa.binary()).to_pylist() for digest in _digests(text, least)]
        places, often = np.unique(_places(digests, bits), return_counts=True)
        cuts = np.searchsorted(places, np.arange(0, bits + 1, min(bits, _SEGMENT), "u8"))
        offsets = (places % np.uint64(_SEGMENT)).astype("<u4")
        parts = [(i, offsets[a:b], often[a:b] > 1) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        yield pa.RecordBatch.from_arrays([
            pa.array([i for i, _, _ in parts], pa.int32()),
            pa.array([seen.tobytes() for _, seen, _ in parts], pa.binary()),
            pa.array([seen[again].tobytes() for _, seen, again in parts], pa.binary())], names=["segment", "once", "again"])


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The "seen again" filter of each segment, from rows sorted by segment."""
    segment, once, again = None, None, None

    def merged() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())],
                                          names=["segment", "bits"])

    for batch in batches:
        for number, *parts in zip(*(column.to_pylist() for column in batch.columns)):
            if number != segment:
                if segment is not None:
                    yield merged()
                segment, once, again = number, np.zeros(_SEGMENT, bool), np.zeros(_SEGMENT, bool)
            seen, twice = (np.frombuffer(part, "<u4") for part in parts)
            again[seen] |= once[seen]
            again[twice] = True
            once[seen] = True
    if segment is not None:
        yield merged()


def _seen_again(documents: DataFrame, least: int) -> np.ndarray:
    """The filter of lines that may occur in several documents, as packed bits."""
    n_lines = documents.agg(F.sum(_line_count(F.col("text")))).first()[0] or 0
    bits = min(_MOST_BITS, max(1 << 16, 1 << (_BITS_PER_LINE * n_lines - 1).bit_length() if n_lines else 0))
    parts = documents.select("text").mapInArrow(partial(_set_bits, bits, least), "segment int, once binary, again binary")
    whole = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge_segments, "segment int, bits binary")
    packed = np.zeros(bits // 8, "u1")
    for segment, part in whole.collect():
        at = segment * (_SEGMENT // 8)
        packed[at:at + _SEGMENT // 8] = np.frombuffer(part, "u1")[:len(packed) - at]
    return packed


def _line_count(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")


def _suspects(filter_, least: int):
    """Column function: digests of the lines of a text that may repeat."""

    def suspects(texts: pa.Array) -> pa.Array:
        digests = [list(_digests(text, least)) for text in texts.cast(pa.binary()).to_pylist()]
        places = _places([digest for some in digests for digest in some], 8 * len(filter_.value)).astype("i8")
        known = ((filter_.value[places >> 3] << (places & 7).astype("u1")) & 128 > 0).all(axis=1)
        hits = iter(known.tolist())
        return pa.array([[digest for digest in some if next(hits)] for some in digests], pa.list_(pa.binary()))

    return F.arrow_udf(suspects, "array<binary>")


def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The texts without the lines whose digests are dropped."""
    kept, counts = [], []
    for text, digests in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
        lines = (text or b"").split(b"\n")
        if digests:
            digests = set(digests)
            lines = [line for line, key in zip(lines, _keys(text)) if xxhash.xxh3_128_digest(key) not in digests]
        kept.append(b"\n".join(lines))
        counts.append(len(lines) if lines else 0)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], names=["text", "n"])


def drop_shared_lines(documents: DataFrame, least: int = 10) -> DataFrame:
    """The documents with each shared line left only in the first that holds it.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z.  Those of at least ``least`` characters found in two
    documents or more go from all but the one with the smallest ``doc_id``; it
    keeps all of its own.  ``text`` becomes the lines that stay, ``n_lines`` the
    count before and ``n_dropped`` that of the dropped ones; the last two
    replace columns of those names.

    A null text counts as an empty one, which is one empty line.  Rows that
    share a ``doc_id`` are one document; so are the rows without one, which
    comes last.
    """
    others = [name for name in documents.columns if name not in ("text", "n_lines", "n_dropped")]
    filter_ = documents.sparkSession.sparkContext.broadcast(_seen_again(documents, least))
    rows = documents.select(F.struct(*others).alias("row"), "text", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id").alias("document"))
    rows = rows.withColumn("suspects", _suspects(filter_, least)(F.col("text")))

    # Rows of one document with different texts hold different lines, so a row
    # is known by its document and a digest of its text.
    version = F.md5(F.col("text").cast("binary"))
    listed = store(rows.select("document", version.alias("version"), F.explode("suspects").alias("key")), "suspects")
    shared = listed.groupBy("key").agg(F.min("document").alias("first"), F.max("document").alias("final")).where("first < final")
    shared = store(shared.select("key", "first"), "shared_lines")
    dropped = listed.join(shared, "key").where("document > first").groupBy("document", "version").agg(F.collect_set("key").alias("dropped"))

    # Texts without a suspect are done where they are; only the others are joined.
    untouched = rows.where(F.size("suspects") == 0).select(
        "row", F.coalesce("text", F.lit("")).alias("text"), _line_count(F.col("text")).alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    touched = rows.where(F.size("suspects") > 0).drop("suspects").withColumn("version", version).join(dropped, ["document", "version"], "left")
    touched = touched.withColumn("kept", F.arrow_udf(_without, "struct<text: string, n: long>")(F.col("text"), F.col("dropped")))
    touched = touched.select("row", "kept.text", _line_count(F.col("text")).alias("n_lines"), (_line_count(F.col("text")) - F.col("kept.n")).alias("n_dropped"))
    columns = [F.col(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns if name in others or name == "text"]
    return untouched.union(touched).select(*columns, "n_lines", "n_dropped")


def document_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that each document loses to earlier ones, with a digest of its rest."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
