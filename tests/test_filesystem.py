import os

import pytest

from lakegate.sources.filesystem import folder_entry_counts


def _tree(root):
    def touch(path, data=b"x"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)

    touch(f"{root}/plain/a.csv"); touch(f"{root}/plain/b.csv")
    os.makedirs(f"{root}/empty")
    touch(f"{root}/markers/a.csv"); touch(f"{root}/markers/_SUCCESS", b""); touch(f"{root}/markers/.hidden")
    touch(f"{root}/zero/a.csv", b"")
    touch(f"{root}/nested/a.csv"); touch(f"{root}/nested/sub/b.csv"); touch(f"{root}/nested/sub/c.csv")
    os.makedirs(f"{root}/onlydir/sub")
    touch(f"{root}/crc/a.csv"); touch(f"{root}/crc/.a.csv.crc")
    touch(f"{root}/copying/a.csv._COPYING_")
    touch(f"{root}/afile")


def test_folder_trees(spark, scratch_dir):
    _tree(scratch_dir)
    expected = {
        "plain": 2, "empty": 0, "missing": 0, "markers": 3, "zero": 1, "nested": 2,
        "onlydir": 1, "crc": 1, "copying": 1, "afile": 0, "{plain,zero}": 0,
    }
    rows = [(i, f"file://{scratch_dir}/{name}") for i, name in enumerate(expected)] + [(99, None)]
    df = spark.createDataFrame(rows, "id int, folder string")
    got = {r.id: (r.n_entries, r.is_empty) for r in folder_entry_counts(df).collect()}
    for i, (name, n) in enumerate(expected.items()):
        assert got[i] == (n, n == 0), name
    assert got[99] == (None, None)


def test_lake_prefix_is_translated(spark, scratch_dir):
    _tree(scratch_dir)
    df = spark.createDataFrame([("/plain/",), ("hdfs://lake:8020//nested",)], "folder string")
    got = {r.folder: r.n_entries for r in folder_entry_counts(
        df, prefix_map={"hdfs://lake:8020": "file://" + scratch_dir}, default_fs="hdfs://lake:8020").collect()}
    assert got == {"/plain/": 2, "hdfs://lake:8020//nested": 2}


def test_folder_names_are_plain_text(spark, scratch_dir):
    names = ["a b", "a#b", "a?b", "a%20b", "Größe", "x[1]", "{y}"]
    for name in names:
        os.makedirs(os.path.join(scratch_dir, name, "entry"))
    rows = spark.createDataFrame([(f"hdfs://lake/{name}",) for name in names], "folder string")
    got = folder_entry_counts(rows, prefix_map={"hdfs://lake": f"file://{scratch_dir}"}).collect()
    assert [r.n_entries for r in got] == [1] * len(names)


def test_unknown_filesystem_fails_instead_of_counting_nothing(spark):
    rows = spark.createDataFrame([("nosuchfs://host/folder",)], "folder string")
    with pytest.raises(Exception, match="nosuchfs"):
        folder_entry_counts(rows).collect()
