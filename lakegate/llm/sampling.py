"""Choosing rows by a hash of their id, so that every run picks the same ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents are dealt into this many folds by the CRC-32 of their id as text.
FOLDS = 5
_HASH_RANGE = 1 << 40


def fold(doc_id: Column) -> Column:
    """Fold of a document, 0 to 4; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS


def held_out(doc_id: Column) -> Column:
    """True for the documents that no model may learn from."""
    return fold(doc_id) == 0


def hash_sample(rows: DataFrame, key: str, target: int, total: int) -> DataFrame:
    """About ``target`` of the ``total`` rows, those with the smallest key hashes.

    The cut is a threshold on the hash, so it is a plain filter and the
    sample's size varies around ``target`` by its square root.
    """
    if total <= target:
        return rows
    position = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_HASH_RANGE))
    return rows.where(position < int(_HASH_RANGE * target / total))
