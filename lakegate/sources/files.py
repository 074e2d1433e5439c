"""Whole files as rows: one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.sources.storage import empty_files


def read_documents(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """``file``, ``n_bytes`` and ``body`` (the text as stored) of every file
    directly in ``folder``, which may be a glob pattern.

    Spark's file sources leave out files without content; a parameter document
    cut down to nothing must not go unnoticed, so these are listed and added.
    Names that start with ``_`` or ``.`` are not documents, nor are files that
    are still being copied (``name._COPYING_``).
    """
    filled = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "content")
    empty = spark.createDataFrame([(file, b"") for file in empty_files(spark, folder)], filled.schema)
    files = filled.unionByName(empty).where(~F.col("file").rlike(r"/([_.][^/]*|[^/]*\._COPYING_)\z"))
    if partitions:
        files = files.repartition(partitions)
    return files.select("file", F.octet_length("content").cast("long").alias("n_bytes"), F.col("content").cast("string").alias("body"))
