"""Skew-safe "latest earlier row" lookups: as-of joins and lags.

Spark has no as-of join, and the obvious forms hurt at scale: a range join
emits every pair within a key, and a window partitioned by the key alone
sends a hot key (say a shared document path holding a third of all rows) to
one task.

:func:`max_before` splits every key into time buckets.  Within a bucket a
window finds the latest earlier candidate; a bucket's first rows take the
latest candidate of earlier buckets from a per-bucket summary, whose size
is bounded by the number of buckets per key, not by the rows.  No pairs are
emitted and no task holds more than one (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, seconds: int) -> Column:
    """Whole spans of ``seconds`` since the epoch, in any session time zone."""
    return F.floor(F.unix_seconds(ts) / seconds)


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: str,
    payload: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest non-null ``payload`` among rows of the same
    ``keys`` that come strictly before this row in ``order``.

    ``bucket`` must not decrease along ``order`` within a key (a truncated
    timestamp that ``order`` starts with).  ``payload`` is a struct whose
    leading fields follow ``order``, so its maximum is the latest candidate.
    Ties in ``order`` must not occur; add an id to it.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_within = rows.withColumn("_within", F.max(payload).over(within))

    summary = (
        rows.where(F.col(payload).isNotNull())
        .groupBy(*keys, bucket)
        .agg(F.max(payload).alias("_bucket_max"))
    )
    buckets = rows.select(*keys, bucket).distinct().join(summary, [*keys, bucket], "left")
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*keys, bucket, F.max("_bucket_max").over(earlier).alias("_carry"))

    return (
        with_within.join(carry, [*keys, bucket], "left")
        .withColumn(out, F.greatest("_within", "_carry"))
        .drop("_within", "_carry")
    )
