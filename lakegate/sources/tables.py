"""The tables the jobs read, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Raw inputs of the ingestion job and their columns.
TABLE_COLUMNS = {
    "param_docs": ["doc_id", "path", "written_at", "body"],
    "run_requests": ["request_id", "run_key", "attempt", "args", "requested_at"],
    "watch_folders": ["watch_id", "folder", "feed", "due_hour", "added_at"],
    "watch_patterns": ["watch_id", "folder", "added_at"],
    "landing_entries": ["path", "size_bytes", "modified_at", "is_dir", "listed_at"],
    "landing_lines": ["file_path", "line_no", "line"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; only the columns a plan uses are scanned."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def stream_path(tables_dir: str, name: str) -> str:
    """A path pattern matching exactly one table, for a file stream source.

    A file stream reads a folder, or every file a glob pattern matches; a
    table stored as a single file is named through a one-character class on
    its last letter, which matches only itself.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over every core before CPU-heavy row work.

    A table stored in few large row groups scans as few tasks; parsing its
    rows would then run on few cores.  When the scan has fewer partitions
    than the session's parallelism, rows are dealt round-robin to that many
    partitions.  Wide inputs (the normal case at scale) are left alone.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
