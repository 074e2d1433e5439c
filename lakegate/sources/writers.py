"""Idempotent table writes, and intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakegate.session import run_dir
from lakegate.sources.storage import new_folder

#: Rows are buffered up to this size before they are written.
_ROW_GROUP_BYTES = 32 << 20


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write rows below the shared checkpoint folder and read them back.

    Later steps start from the written files, so a lost executor costs no
    recomputation of what came before, joins know the table's real size, and
    each step reads only the columns that it uses.
    """
    return _written(rows, run_dir(rows.sparkSession, name))


@contextmanager
def stored(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`store` for large rows that only one step reads: their files go when
    the ``with`` block ends, so its results must be written by then."""
    with new_folder(rows.sparkSession, run_dir(rows.sparkSession, name)) as path:
        yield _written(rows, path)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append the rows whose ``keys`` are not yet in the table at ``path``.

    Running it again with the same input adds nothing.  The anti join
    shuffles both sides on the keys; the table's file listing is taken
    before the write starts, so the new files are not read back.
    """
    existing = read_if_exists(rows.sparkSession, path)
    if existing is not None:
        rows = rows.join(existing.select(*keys), list(keys), "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
