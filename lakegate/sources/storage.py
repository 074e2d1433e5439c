"""Small filesystem helpers through Hadoop's FileSystem API.

They go through the JVM so that every filesystem Spark can read (HDFS,
object stores, local) works the same way, with Spark's own credentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """The path of a folder that the block writes; it is removed with its content
    when the block ends.  One that is there before is an error and stays."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    try:
        yield path
    finally:
        fs.delete(hpath, True)


def empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files without content that match a path or glob pattern or lie directly
    in a folder that does."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = []
    for match in fs.globStatus(hpath) or []:
        files = fs.listStatus(match.getPath()) if match.isDirectory() else [match]
        found += [file.getPath().toString() for file in files if file.getLen() == 0 and file.isFile()]
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
