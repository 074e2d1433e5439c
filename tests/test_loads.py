import os
import time

from pyspark.sql import functions as F
from lakegate.operators import records as ops
from lakegate.plans import landing as plans


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _expected(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/landing_lines.parquet")
    return _rows(ops.good_rows(ops.classify(lines)))


def test_typed_load_is_partitioned_and_complete(spark, sf001, scratch_dir):
    got = plans.landing_typed_load(spark, sf001, out_dir=scratch_dir)
    assert _rows(got) == _expected(spark, sf001)
    assert any(name.startswith("dt=") for name in os.listdir(scratch_dir + "/target"))
    assert spark.read.parquet(scratch_dir + "/quarantine").count() == plans.landing_bad_lines(spark, sf001).count()


def _split_source(spark, tables_dir, folder, parts):
    lines = spark.read.parquet(f"{tables_dir}/landing_lines.parquet")
    bucket = F.abs(F.hash("file_path")) % parts
    for i in range(parts):
        lines.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part={i}")
    return lines.schema


LINE = "file_path string, line_no int, line string"


def _file(feed, hour):
    return f"hdfs://lake/data/landing/{feed}/dt=2026-03-01/hh={hour:02d}/part-0.csv"


def _record(key, time="2026-03-01T09:00:00"):
    return f"{key};st-1;1;2.5;{time}"


def test_restart_job_stops_a_load_and_completes_it(spark, sf001, scratch_dir):
    table = plans.landing_load_restart(spark, sf001, out_dir=scratch_dir)
    assert _rows(table) == _expected(spark, sf001)
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == plans.landing_bad_lines(spark, sf001).count()
