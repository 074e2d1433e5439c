"""Compaction of partitioned Parquet tables that many small loads have filled.

The rows of crowded partitions are first written, in few files, to a folder
beside the table and compared with the table's.  Only then are they written over
the old files.  A compaction that was stopped while it did so is finished from
that folder by the next one, so no row is lost or doubled.  Finish it before the
next load: it puts its partitions back as they were when it began.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.sources import storage

#: Size up to which a partition is held in one file.
FILE_BYTES = 128 << 20
_CHECKED, _DONE = "_CHECKED", "_DONE"


def partition_files(table: DataFrame, columns: list[str]) -> DataFrame:
    """Number and bytes of the data files of every partition that has rows."""
    files = table.select(*columns, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_files"), F.sum("file_size").alias("n_bytes"))


def _digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per partition the number of its rows and the sum of their hashes, which
    depends neither on order nor on files."""
    hashes = F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum(hashes).alias("digest"))


def _write_few_files(rows: DataFrame, columns: list[str], path: str) -> None:
    """Write partitions so that each value of ``_file`` fills one file at most."""
    (
        rows.repartition(*columns, "_file")
        .drop("_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def _numbered(rows: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of the partitions in ``files``, dealt to as many files as their
    bytes fill, one at least."""
    n_files = F.greatest(F.lit(1), F.floor(F.col("n_bytes") / FILE_BYTES))
    number = F.pmod(F.xxhash64(*rows.columns), n_files).alias("_file")
    return rows.join(files.select(*columns, "n_bytes"), columns).select(*rows.columns, number)


def _put_in_place(staged: DataFrame, columns: list[str], table_dir: str, staging: str) -> None:
    _write_few_files(_numbered(staged, partition_files(staged, columns), columns), columns, table_dir)
    storage.write_text(staged.sparkSession, f"{staging}/{_DONE}", "")


def finish_compaction(table: DataFrame, columns: list[str], table_dir: str) -> None:
    """Finish the compaction that was stopped while it replaced files, if any."""
    spark = table.sparkSession
    for name in storage.child_names(spark, f"{table_dir}_compaction"):
        staging = f"{table_dir}_compaction/{name}"
        if storage.exists(spark, f"{staging}/{_CHECKED}") and not storage.exists(spark, f"{staging}/{_DONE}"):
            _put_in_place(spark.read.schema(table.schema).parquet(f"{staging}/rows"), columns, table_dir, staging)


def compact_table(table: DataFrame, columns: list[str], table_dir: str) -> None:
    """Rewrite each partition that has more files than its bytes need.

    ``table`` is the table at ``table_dir`` as Spark reads it, partitioned by
    ``columns``, which must not be null.  Raises if the rewritten rows of any
    partition differ from the table's; the table then stays as it is.
    """
    spark = table.sparkSession
    finish_compaction(table, columns, table_dir)
    table = spark.read.schema(table.schema).parquet(table_dir)
    files = partition_files(table, columns)
    crowded = files.where(F.col("n_files") > F.ceil(F.col("n_bytes") / FILE_BYTES))
    if crowded.isEmpty():
        return
    staging = f"{table_dir}_compaction/{uuid.uuid4().hex[:12]}"
    _write_few_files(_numbered(table, crowded, columns), columns, f"{staging}/rows")
    staged = spark.read.schema(table.schema).parquet(f"{staging}/rows")

    before = _digests(table.join(crowded, columns, "left_semi"), columns)
    if not before.exceptAll(_digests(staged, columns)).isEmpty():
        raise RuntimeError(f"rewritten rows differ from those of {table_dir}; see {staging}")
    storage.write_text(spark, f"{staging}/{_CHECKED}", "")
    _put_in_place(staged, columns, table_dir, staging)
