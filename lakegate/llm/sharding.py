"""Reproducible shuffle of a table into shards.

Rows get gapless global numbers; a Feistel permutation over exactly those
numbers gives each row its place in the shuffle, and place p lies in shard
``p % shards`` at slot ``p // shards``.  Both directions can be computed from
the row number, the seed and the row count alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.session import materialize
from lakegate.sources.tables import read_table

ROUNDS = 6
#: Rows of one bucket are numbered together, so a bucket is one sort group.
ROWS_PER_BUCKET = 1 << 20
_LEAST_BUCKETS = 1 << 10


def _feistel(place: Column, side: int, seed: int) -> Column:
    """One pass of the permutation of ``0 .. side * side - 1``."""
    keys = F.array(*(F.lit(seed * ROUNDS + k) for k in range(ROUNDS)))
    halves = F.struct((F.floor(place / side)).cast("long").alias("a"), (place % side).cast("long").alias("b"))
    mixed = F.aggregate(keys, halves, lambda h, key: F.struct(
        h["b"].alias("a"), ((h["a"] + F.pmod(F.xxhash64(h["b"], key), F.lit(side))) % side).alias("b")))
    return F.aggregate(F.array(mixed), F.lit(0).cast("long"), lambda _, h: h["a"] * side + h["b"])


def _walk_length(spark: SparkSession, rows: int, side: int, seed: int) -> int:
    """Most passes that any place needs until it is below ``rows`` again.

    A place walks on while it lies in the gap between ``rows`` and the square
    that holds them, about two square roots of ``rows`` places.  Each pass
    takes one place off every path that leads out of the gap, so the paths are
    walked to their ends once the number left no longer falls; what is left
    then are cycles inside the gap, which no row enters.
    """
    passes, gap, left = 1, spark.range(rows, side * side), side * side - rows
    while left:
        gap = materialize(gap.select(_feistel(F.col("id"), side, seed).alias("id")).where(F.col("id") >= rows))
        before, left = left, gap.count()
        if left == before:
            break
        passes += 1
    return passes


def permute(numbered: DataFrame, number: str, rows: int, seed: int) -> DataFrame:
    """Replace the column ``number`` (0 to ``rows`` - 1) by its shuffled place."""
    if rows <= 1:
        return numbered
    side = math.isqrt(rows - 1) + 1
    for step in range(_walk_length(numbered.sparkSession, rows, side, seed)):
        place = _feistel(F.col(number), side, seed)
        numbered = numbered.withColumn(number, place if not step else F.when(F.col(number) < rows, F.col(number)).otherwise(place))
    return numbered


def number_rows(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Give the rows gapless numbers from 0 in a column ``name``; also their count.

    Equal rows are counted first and numbered as one run, so a row repeated
    without end is one row in every shuffle.  The numbers follow a hash of the
    row and then its values, whatever the partitions, so a lost executor's
    work comes back the same.  Column values must be comparable.
    """
    columns = rows.columns
    kinds = materialize(rows.groupBy(*columns).agg(F.count("*").alias("_copies")))
    total = kinds.agg(F.sum("_copies")).first()[0] or 0
    buckets = max(_LEAST_BUCKETS, total // ROWS_PER_BUCKET)
    kinds = kinds.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    ahead = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = kinds.groupBy("_bucket").agg(F.sum("_copies").alias("_n"))
    offsets = offsets.select("_bucket", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_offset") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    numbered = kinds.join(offsets, "_bucket").withColumn("_first", first)
    return numbered.select(*columns, F.explode(F.sequence("_first", F.col("_first") + F.col("_copies") - 1)).alias(name)), total


def shard_rows(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Every row with its ``shard`` and ``slot`` in a shuffle of all rows.

    Shards differ by one row at most and slots are gapless.  Null values and
    repeated rows are numbered like others; an empty table stays empty.  The two
    columns replace any of their names.
    """
    kept = [F.col(name) for name in rows.columns if name not in ("shard", "slot")]
    numbered, total = number_rows(rows.select(F.struct(*kept).alias("row")), "place")
    places = permute(numbered, "place", total, seed)
    return places.select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text.

    ``size`` is the text's UTF-8 length plus eight bytes for the id.  Shards
    hold equal numbers of rows, so ``law`` is ``rows`` and a further shard
    would deal all rows anew.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(sizes, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
