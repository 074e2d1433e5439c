"""Distinct record keys of any span of days, from one small summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.session import materialize
from lakegate.sources.writers import read_if_exists

#: Each summary has two to this power of registers: at most 16 KB, and a
#: standard error of 0.8 %.
_REGISTERS = 14


def add_to_key_sketches(typed: DataFrame, table_dir: str) -> None:
    """Add typed rows to the summaries of their days in the table at ``table_dir``.

    Only days with new rows are written again.  Rows that were added before
    change nothing.
    """
    new = typed.groupBy("dt").agg(F.hll_sketch_agg("record_key", _REGISTERS).alias("keys"))
    stored = read_if_exists(typed.sparkSession, table_dir)
    if stored is not None:
        new = new.join(stored.select("dt", F.col("keys").alias("earlier")), "dt", "left")
        new = materialize(new.select("dt", F.coalesce(F.hll_union("keys", "earlier"), "keys").alias("keys")))
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(table_dir)


def span_key_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``approx_keys`` from each ``first_day`` to each ``last_day`` of the table.

    The summaries of the days after a first day are merged one after the other.
    """
    days = spark.read.parquet(table_dir).select(F.col("dt").cast("date").alias("last_day"), "keys")
    spans = days.select(F.col("last_day").alias("first_day")).join(days, F.col("first_day") <= F.col("last_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("keys").over(so_far)
    return spans.select("first_day", "last_day", F.hll_sketch_estimate(merged).cast("double").alias("approx_keys"))
