"""Count the direct entries of folders on a real filesystem, on executors.

Folders arrive as rows of a DataFrame; each distinct folder is listed once,
by whichever executor holds it, through ``pyarrow.fs``.  Only the counts
come back to the JVM.  A missing folder and a path to a plain file count 0;
on the local filesystem checksum files ``.name.crc`` are not counted, as a
Hadoop listing hides them.

Folder strings are literal: glob characters are not expanded.  A prefix
map translates lake URIs to the filesystem that serves them (for example
an HDFS URI to a mounted or mirrored copy); folders outside it then count as
missing.  A filesystem that can't be reached fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.functions import paths as P


def _count_entries(uri: str) -> int:
    import pyarrow.fs as pafs

    scheme, _, rest = uri.partition("://")
    host, _, folder = rest.partition("/")
    # Only scheme and host are read as a URI: the folder is plain text.
    fs, root = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
    path = f"{root.rstrip('/')}/{folder}"
    info = fs.get_file_info(path)
    if info.type != pafs.FileType.Directory:
        return 0
    children = fs.get_file_info(pafs.FileSelector(path, recursive=False, allow_not_found=True))
    local = isinstance(fs, pafs.LocalFileSystem)
    count = 0
    for child in children:
        name = child.base_name
        if local and name.startswith(".") and name.endswith(".crc"):
            continue
        count += 1
    return count


def _translate(folder: str, prefix_map: Mapping[str, str]) -> str | None:
    for prefix, target in prefix_map.items():
        if folder == prefix or folder.startswith(prefix + "/"):
            return target.rstrip("/") + folder[len(prefix):]
    if not prefix_map and "://" in folder and not folder.startswith(" "):
        return folder
    return None


def _lister(prefix_map: Mapping[str, str]):
    def list_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = []
            for folder in batch["folder"]:
                uri = _translate(folder, prefix_map)
                counts.append(0 if uri is None else _count_entries(uri))
            yield pd.DataFrame({"folder": batch["folder"], "n_entries": pd.Series(counts, dtype="int64")})

    return list_batches


def folder_entry_counts(
    folders: DataFrame,
    column: str = "folder",
    prefix_map: Mapping[str, str] | None = None,
    default_fs: str = P.DEFAULT_FS,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``n_entries`` and ``is_empty`` to every row of ``folders``.

    Folders are normalized (default filesystem in front of ``/`` paths,
    repeated and trailing ``/`` removed); each distinct one is listed once
    on an executor, and the counts are joined back to every input row.  A
    null folder gives nulls; folders with no entry keep their row with 0.
    """
    prefix_map = dict(prefix_map or {})
    rows = folders.withColumn("_norm", P.normalize_folder(F.col(column), default_fs))
    distinct = rows.select(F.col("_norm").alias("folder")).where(F.col("folder").isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions)
    counted = distinct.mapInPandas(_lister(prefix_map), "folder string, n_entries long")
    joined = rows.join(counted.withColumnRenamed("folder", "_norm"), "_norm", "left")
    n = F.when(F.col("_norm").isNotNull(), F.coalesce(F.col("n_entries"), F.lit(0))).cast("long")
    return joined.withColumn("n_entries", n).withColumn("is_empty", F.col("n_entries") == 0).drop("_norm")
