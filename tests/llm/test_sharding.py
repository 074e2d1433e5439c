import zlib
from collections import Counter

import pytest

from lakegate.llm.sharding import document_shards, permute, shard_rows


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one_and_depends_on_the_seed(spark, rows):
    orders = []
    for seed in (1, 2):
        got = permute(spark.range(rows).withColumnRenamed("id", "place"), "place", rows, seed).collect()
        assert sorted(r.place for r in got) == list(range(rows))
        orders.append([r.place for r in got])
    assert rows < 17 or orders[0] != orders[1] != sorted(orders[1])


def check_layout(rows, shards):
    slots = {k: [] for k in range(shards)}
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, None)] * 3 + [(1, "a")] * 200 + [(i, "b") for i in range(50)], "id long, n string")
    got = shard_rows(rows, 7).collect()
    check_layout(got, 7)
    assert Counter((r.id, r.n) for r in got) == Counter((r.id, r.n) for r in rows.collect())
    assert shard_rows(rows.limit(0), 7).count() == 0


def test_columns_of_clashing_names(spark):
    rows = spark.createDataFrame([(i, "old", "kept", i % 3) for i in range(20)], "slot long, shard string, _place string, place int")
    got = shard_rows(rows, 3)
    assert got.columns == ["_place", "place", "shard", "slot"]
    check_layout(got.collect(), 3)


def test_same_result_whatever_the_partitions(spark):
    rows = spark.range(500)
    assert set(shard_rows(rows.repartition(3), 5).collect()) == set(shard_rows(rows.repartition(8), 5).collect())


def test_every_document_has_a_slot(spark, data_root):
    tables = f"{data_root}/odd"
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    result = document_shards(spark, tables)
    rows = result.collect()
    check_layout(rows, 24)
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 8, zlib.crc32(t)) for k, t in texts.items()}
    assert "Python" not in result._jdf.queryExecution().toString()
