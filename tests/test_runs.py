import datetime as dt

import duckdb
from pyspark.sql import functions as F

from lakegate.operators.ordering import max_before

import brute


def test_max_before_with_hot_key(spark):
    # Made-up events for the test: one key holds most rows, spread over buckets.
    rows = [("hot", t, t // 10, t if t % 3 == 0 else None) for t in range(200)]
    rows += [("cold", t, t // 10, t if t % 7 == 0 else None) for t in range(30)]
    df = spark.createDataFrame(rows, "k string, t int, b int, v int").withColumn(
        "p", F.when(F.col("v").isNotNull(), F.struct("t", "v"))
    )
    got = {(r.k, r.t): (r.prev.v if r.prev else None) for r in max_before(df, ["k"], "b", "t", "p", "prev").collect()}
    for k, t, _, _ in rows:
        earlier = [u for kk, u, _, v in rows if kk == k and u < t and v is not None]
        assert got[(k, t)] == (max(earlier) if earlier else None)
