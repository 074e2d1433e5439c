import os

import pytest

from lakegate.sources.folder_tree import FolderTreeReader, register_folder_tree

FILES = ["a.csv", "landing/x/hh=01/part-0.csv", "landing/x/hh=01/_SUCCESS", "landing/x/hh=01/.part-0.csv.crc", "landing/x/hh=02/.hidden",
         "landing/y %20*/é.csv", "landing/X/hh=01/empty"]


@pytest.fixture
def tree(spark, scratch_dir):
    for name in FILES:
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        open(f"{scratch_dir}/{name}", "w").close()
    os.makedirs(f"{scratch_dir}/landing/nothing")
    register_folder_tree(spark)
    return lambda **options: spark.read.format("folder_tree").options(path=f"file://{scratch_dir}", shown_as="lake://n:1", **options).load()


def walked(root):
    return {("lake://n:1" + folder[len(root):], name, name in folders) for folder, folders, files in os.walk(root)
            for name in [*folders, *files] if not name.endswith(".crc")}


@pytest.mark.parametrize("branches", [1, 3, 64])
def test_every_entry_is_a_row(tree, scratch_dir, branches):
    rows = [tuple(r) for r in tree(branches=branches).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == walked(scratch_dir)


@pytest.mark.parametrize("condition", [
    "folder = 'lake://n:1/landing/x/hh=01'", "folder in ('lake://n:1', 'lake://n:1/landing/y %20*', 'lake://n:1/none', 'elsewhere')",
    "folder = 'lake://n:1/landing/x/hh=01/'", "folder = 'lake://n:1/landing/x/../x'", "folder = 'lake://n:1/a.csv'", "folder = 'lake://n:1/landing' and is_dir",
    "folder in ('lake://n:1', 'lake://n:1/landing') and folder = 'lake://n:1'", "name = '_SUCCESS'", "folder like '%hh=01'", "folder is null"])
def test_conditions_give_what_filtering_the_whole_table_gives(tree, spark, condition):
    whole = spark.createDataFrame(tree().collect(), "folder string, name string, is_dir boolean")
    assert sorted(tree().where(condition).collect()) == sorted(whole.where(condition).collect())


def test_a_condition_on_the_folder_lists_only_that(scratch_dir, monkeypatch):
    from pyspark.sql.datasource import EqualTo, In

    listed = []
    monkeypatch.setattr(FolderTreeReader, "_children", lambda self, folder: listed.append(folder) or [])
    reader = FolderTreeReader(f"file://{scratch_dir}", "lake://n:1", 64)
    assert list(reader.pushFilters([In(("folder",), ("lake://n:1/b", "lake://n:1/a")), EqualTo(("name",), "x")])) == [EqualTo(("name",), "x")]
    for branch in reader.partitions():
        list(reader.read(branch))
    assert listed == ["lake://n:1/a", "lake://n:1/b"]
