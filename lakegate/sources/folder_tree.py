"""A folder tree on a real filesystem as a table.

::

    register_folder_tree(spark)
    tree = spark.read.format("folder_tree").option("path", "hdfs://nn:8020/data").load()
    tree.where("folder = 'hdfs://nn:8020/data/landing/sales'")

The table has a row for each file and folder below ``path``, at any depth:
``folder``, the full path of the folder that holds it, ``name`` and ``is_dir``.
Conditions that ``folder`` equals one or several paths reach the source, which
then lists these folders only.  Without one, executors list the branches of the
tree side by side.  Names are plain text; on a local filesystem checksum files
``.name.crc`` are left out, as Hadoop hides them.

Option ``shown_as`` gives the text that stands for ``path`` in ``folder``, for a
tree that is a copy of another filesystem's.  ``branches`` is how many branches
to look for before executors take over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

_SCHEMA = "folder string, name string, is_dir boolean"
_BRANCHES = 64
_ROWS = 10_000


@dataclass
class Branch(InputPartition):
    """A folder to list, alone or with all that lies below it."""

    folder: str
    whole: bool


class FolderTree(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> FolderTreeReader:
        path = self.options["path"]
        return FolderTreeReader(path, self.options.get("shown_as", path).rstrip("/"), int(self.options.get("branches", _BRANCHES)))


class FolderTreeReader(DataSourceReader):
    def __init__(self, path: str, shown_as: str, branches: int):
        self._path, self._shown_as, self._branches = path, shown_as, branches
        self._wanted: set[str] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute == ("folder",):
                named = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self._wanted = named if self._wanted is None else self._wanted & named
            else:
                yield condition

    def _children(self, folder: str) -> list[tuple[str, bool]]:
        """Name and kind of a folder's direct entries; none if it is missing or a file."""
        import pyarrow.fs as pafs

        scheme, _, rest = self._path.partition("://")
        host, _, root = rest.partition("/")
        # Only scheme and host are read as a URI: the folder is plain text.
        fs, top = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
        place = f"{top.rstrip('/')}/{root.rstrip('/')}{folder[len(self._shown_as):]}"
        if fs.get_file_info(place).type != pafs.FileType.Directory:
            return []
        found = [(entry.base_name, entry.type == pafs.FileType.Directory) for entry in fs.get_file_info(pafs.FileSelector(place))]
        hidden = isinstance(fs, pafs.LocalFileSystem)
        return [(name, is_dir) for name, is_dir in found if not (hidden and name.startswith(".") and name.endswith(".crc"))]

    def _is_shown(self, folder: str) -> bool:
        """Whether a path is spelled as the table spells the folders of the tree."""
        below = folder[len(self._shown_as):]
        return folder == self._shown_as or folder.startswith(self._shown_as + "/") and not {"", ".", ".."} & set(below[1:].split("/"))

    def partitions(self) -> list[Branch]:
        if self._wanted is not None:
            return [Branch(folder, False) for folder in sorted(f for f in self._wanted if f is not None and self._is_shown(f))]
        # Go down level by level until there are enough branches to share out.
        done, level = [], [self._shown_as]
        while level and len(level) < self._branches:
            done += [Branch(folder, False) for folder in level]
            level = [f"{folder}/{name}" for folder in level for name, is_dir in self._children(folder) if is_dir]
        return done + [Branch(folder, True) for folder in level]

    def read(self, partition: Branch | None) -> Iterator[pa.RecordBatch]:
        waiting = [] if partition is None else [partition.folder]
        while waiting:
            folder = waiting.pop()
            children = self._children(folder)
            if partition.whole:
                waiting += [f"{folder}/{name}" for name, is_dir in children if is_dir]
            for at in range(0, len(children), _ROWS):
                names, kinds = zip(*children[at:at + _ROWS])
                yield pa.RecordBatch.from_arrays([pa.array([folder] * len(names)), pa.array(names), pa.array(kinds)], names=["folder", "name", "is_dir"])


def register_folder_tree(spark: SparkSession) -> None:
    """Make the format ``folder_tree`` known to a session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FolderTree)
