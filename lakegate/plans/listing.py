"""Jobs over the storage listing and the watch list of landing folders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.functions import paths as P
from lakegate.operators import listing as L
from lakegate.session import run_dir
from lakegate.sources.tables import read_table, stream_path
from lakegate.streaming import listing as listing_stream

#: First and last landing hour of the month the gap report covers (UTC).
GAP_FIRST_HOUR = _dt.datetime(2026, 3, 1, 0, 0)
GAP_LAST_HOUR = _dt.datetime(2026, 3, 30, 23, 0)


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_entries")


def _watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_folders")


def listing_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated storage listing reduced to the latest state of each path."""
    return L.latest_state(_entries(spark, tables_dir)).drop("ever_dir")


def folder_entry_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct entries of every hour folder split by kind."""
    kinds = L.folder_entry_kinds(_entries(spark, tables_dir))
    return kinds.select("folder", "n_entries", *[f"n_{k}" for k in ("data", "zero", "marker", "hidden", "crc", "copying", "dir")])


def folder_ready_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each hour folder is ready to load: a success marker, some
    data and no copy in progress.  An entry count alone never suffices."""
    kinds = L.folder_entry_kinds(_entries(spark, tables_dir))
    has_success = F.col("n_marker") > 0
    ready = has_success & (F.col("n_data") > 0) & (F.col("n_copying") == 0)
    return kinds.select(
        "folder",
        "feed",
        P.utc_hour(F.col("dt"), F.col("hh")).alias("folder_hour"),
        has_success.alias("has_success"),
        "n_data",
        "n_copying",
        ready.alias("ready"),
    )


def watch_due_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch rows whose due hour is over while their folder is not ready to
    load, as of the latest listing."""
    latest = _entries(spark, tables_dir).agg(F.max("listed_at")).scalar()
    flags = folder_ready_flags(spark, tables_dir).select(F.col("folder").alias("norm"), "ready")
    watch = _watch(spark, tables_dir).where(F.col("folder").isNotNull())
    watch = watch.withColumn("norm", P.normalize_folder(F.col("folder"))).withColumn("checked_at", latest)
    seconds = F.unix_seconds("checked_at") - F.unix_seconds("due_hour") - 3600
    late = watch.where(F.col("due_hour") + F.expr("INTERVAL 1 HOUR") <= F.col("checked_at")).join(flags, "norm", "left")
    return late.where(~F.coalesce("ready", F.lit(False))).select(
        "watch_id", "folder", "feed", "due_hour", F.col("ready").isNotNull().alias("in_listing"),
        F.floor(seconds / 3600).alias("hours_overdue"))


def feed_hour_gaps(
    spark: SparkSession,
    tables_dir: str,
    first_hour: _dt.datetime = GAP_FIRST_HOUR,
    last_hour: _dt.datetime = GAP_LAST_HOUR,
) -> DataFrame:
    """For every watched feed, the hours whose landing folder holds no data
    file.  Each feed row is expanded into its hours by a generator, not a
    join, and matched to the folder counts by folder path."""
    feeds = _watch(spark, tables_dir).where(F.col("feed").isNotNull()).select("feed").distinct()
    first = F.timestamp_seconds(F.lit(int(first_hour.replace(tzinfo=_dt.timezone.utc).timestamp())))
    last = F.timestamp_seconds(F.lit(int(last_hour.replace(tzinfo=_dt.timezone.utc).timestamp())))
    hours = feeds.select("feed", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    grid = hours.withColumn("folder", P.hour_folder_path(F.col("feed"), F.col("hour")))
    kinds = L.folder_entry_kinds(_entries(spark, tables_dir)).select("folder", "n_entries", "n_data")
    joined = grid.join(kinds, "folder", "left")
    return joined.where(F.coalesce(F.col("n_data"), F.lit(0)) == 0).select(
        "feed", "hour", F.coalesce(F.col("n_entries"), F.lit(0)).alias("n_entries")
    )


def late_landing_files(spark: SparkSession, tables_dir: str, max_delay_hours: int = 2) -> DataFrame:
    """Landed data files written more than ``max_delay_hours`` after the
    start of the hour their folder stands for."""
    below = L.with_hour_folder(L.latest_state(_entries(spark, tables_dir)))
    name = F.col("name")
    candidates = below.where(
        ~F.col("deeper") & name.endswith(".csv") & ~name.startswith(".") & ~F.col("is_dir")
    ).withColumn("folder_hour", P.utc_hour(F.col("dt"), F.col("hh")))
    delay_seconds = F.unix_micros("modified_at") - F.unix_micros("folder_hour")
    late = candidates.where(delay_seconds > F.lit(max_delay_hours * 3600 * 1_000_000))
    return late.select(
        "path",
        "folder_hour",
        "modified_at",
        F.floor(delay_seconds / F.lit(60_000_000)).cast("long").alias("delay_minutes"),
    )


def stale_copying_files(spark: SparkSession, tables_dir: str, max_age_hours: int = 1) -> DataFrame:
    """Copies still in progress whose last change is more than
    ``max_age_hours`` older than the listing that saw them."""
    latest = L.latest_state(_entries(spark, tables_dir))
    stale = (F.unix_micros("listed_at") - F.unix_micros("modified_at")) > F.lit(max_age_hours * 3600 * 1_000_000)
    return latest.where(P.last_segment(F.col("path")).endswith("._COPYING_") & stale).select(
        "path", "size_bytes", "modified_at", "listed_at"
    )


def folder_bytes_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes landed per feed, day and hour, with subtotals per feed
    and day, per feed, and overall (one ROLLUP aggregation)."""
    files = L.with_hour_folder(L.latest_state(_entries(spark, tables_dir))).where(~F.col("is_dir"))
    return files.rollup("feed", "dt", "hh").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def feed_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing hours whose volume is far from what the feed usually delivers
    at that hour of the day."""
    hours = folder_bytes_rollup(spark, tables_dir).where("feed is not null and dt is not null and hh is not null")
    return L.volume_anomalies(hours.select("feed", "dt", "hh", "total_bytes"))


def top_folders_by_entries(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` hour folders with the most direct entries (a top-k report;
    each partition keeps its own top rows before the final merge)."""
    kinds = L.folder_entry_kinds(_entries(spark, tables_dir)).select("folder", "n_entries")
    best = kinds.orderBy(F.col("n_entries").desc(), F.col("folder").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n_entries").desc(), F.col("folder").asc()))
    return best.select(rank.alias("rank"), "folder", "n_entries")


def folder_tree_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes below every directory of the landing tree, at every depth."""
    return L.tree_totals(_entries(spark, tables_dir)).select("dir", "depth", "n_files", "total_bytes")


def listing_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct entry count of every watched folder in the listing, counted as
    a folder listing counts: subfolders once, markers, dotfiles, zero-byte,
    checksum and in-copy files like data."""
    counted = L.watch_entry_counts(_watch(spark, tables_dir), _entries(spark, tables_dir))
    return counted.select("watch_id", "folder", "n_entries", "is_empty")


def folder_glob_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct entries of all folders that each watched pattern matches, summed;
    plain folders are patterns that match themselves."""
    patterns = read_table(spark, tables_dir, "watch_patterns").select("watch_id", "folder")
    watch = _watch(spark, tables_dir).select("watch_id", "folder").unionByName(patterns)
    counted = L.glob_entry_counts(watch, _entries(spark, tables_dir))
    return counted.select("watch_id", "folder", "n_folders", "n_entries", "is_empty")


def empty_watch_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct watched folders that hold nothing, how often they are
    watched and the earliest hour they were due."""
    watch = _watch(spark, tables_dir).where(F.col("folder").isNotNull())
    counted = L.watch_entry_counts(watch, _entries(spark, tables_dir))
    return (
        counted.where(F.col("n_entries") == 0)
        .groupBy(F.col("norm").alias("folder"))
        .agg(F.count(F.lit(1)).alias("n_watch"), F.min("due_hour").alias("first_due"))
    )


def unwatched_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour folders holding data that no watch row checks."""
    kinds = L.folder_entry_kinds(_entries(spark, tables_dir)).where(F.col("n_data") > 0)
    watched = _watch(spark, tables_dir).select(P.normalize_folder(F.col("folder")).alias("folder")).where(
        F.col("folder").isNotNull()
    )
    return kinds.join(watched, "folder", "left_anti").select("folder", "n_data")


def valid_hour_folder(folder):
    """True for a well-formed hour folder path of a lower-case feed name."""
    rx = r"^\Q" + P.DEFAULT_FS + P.LANDING_DIR + r"\E/[a-z0-9_]+/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hh=(0[0-9]|1[0-9]|2[0-3])\z"
    real_date = F.try_to_date(F.regexp_extract(folder, rx, 1), "yyyy-MM-dd").isNotNull()
    return folder.rlike(rx) & real_date


def watch_folder_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch list deduplicated by normalized folder, flagging folders
    that are not well-formed hourly landing paths."""
    watch = _watch(spark, tables_dir).where(F.col("folder").isNotNull())
    normalized = watch.select(P.normalize_folder(F.col("folder")).alias("folder"), "feed")
    per_feed = normalized.groupBy("folder", "feed").agg(F.count(F.lit(1)).alias("n"))
    return per_feed.groupBy("folder").agg(
        F.sum("n").alias("n_watch"),
        F.sort_array(F.collect_list("feed")).alias("feeds"),
    ).select("folder", valid_hour_folder(F.col("folder")).alias("valid"), "n_watch", "feeds")


def feed_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of data-file sizes per feed.

    ``percentile_approx`` keeps a bounded sketch per feed and merges sketches
    across partitions; its rank error is at most ``1/accuracy`` of the count.
    """
    names = L.hour_folder_names(_entries(spark, tables_dir))
    data = names.where((F.col("kind") == "data") & F.col("size_bytes").isNotNull())
    q = F.percentile_approx("size_bytes", [0.5, 0.95], accuracy)
    return data.groupBy("feed").agg(F.count(F.lit(1)).alias("n_files"), q.alias("q")).select(
        "feed", "n_files", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95")
    )


def approx_feed_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct data files per feed and day.  The listing is reduced to
    one row per file first, so an exact count costs less than a sketch would."""
    names = L.hour_folder_names(_entries(spark, tables_dir)).where(F.col("kind") == "data")
    return names.groupBy("feed", "dt").agg(F.count(F.lit(1)).cast("double").alias("approx_files"))


def listing_stream_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per hour folder entry counts kept current while listing rows stream
    in, repeated and out of order; resumable from its checkpoint."""
    out_dir = out_dir or run_dir(spark, "listing_stream_counts")
    schema = _entries(spark, tables_dir).schema
    listing_stream.run_listing_counts(
        spark, stream_path(tables_dir, "landing_entries"), schema, f"{out_dir}/counts", f"{out_dir}/checkpoint"
    )
    return spark.read.parquet(f"{out_dir}/counts").select("folder", "n_entries")


#: Latest state of every listed path, in DuckDB SQL over ``landing_entries``.
LATEST_STATE_SQL = r"""
SELECT path, size_bytes, modified_at, is_dir, listed_at, n_rows
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY path) AS n_rows,
           row_number() OVER (PARTITION BY path
                              ORDER BY listed_at DESC, size_bytes DESC NULLS LAST,
                                       modified_at DESC, is_dir DESC) AS rn
    FROM landing_entries
) AS ranked
WHERE rn = 1
"""

#: In-progress copies left stale, in DuckDB SQL over ``landing_entries``.
STALE_COPYING_SQL = r"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY path
                                     ORDER BY listed_at DESC, size_bytes DESC NULLS LAST,
                                              modified_at DESC, is_dir DESC) AS rn
        FROM landing_entries) AS r
    WHERE rn = 1
)
SELECT path, size_bytes, modified_at, listed_at
FROM latest
WHERE ends_with(regexp_extract(path, '[^/]*$'), '._COPYING_')
  AND listed_at - modified_at > INTERVAL 1 HOUR
"""

#: Direct entries of every hour folder by kind, in DuckDB SQL over ``landing_entries``.
FOLDER_ENTRY_KINDS_SQL = r"""
WITH ranked AS (
    SELECT path, size_bytes,
           bool_or(is_dir) OVER (PARTITION BY path) AS ever_dir,
           row_number() OVER (PARTITION BY path
                              ORDER BY listed_at DESC, size_bytes DESC NULLS LAST,
                                       modified_at DESC, is_dir DESC) AS rn
    FROM landing_entries
),
below AS (
    SELECT regexp_extract(path, '^(hdfs://nn-1\.lake\.invalid:8020/data/landing/[^/]+/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/hh=[0-9]{2})/', 1) AS folder,
           path, size_bytes, ever_dir
    FROM ranked WHERE rn = 1
),
named AS (
    SELECT folder, substr(path, length(folder) + 2) AS rest, size_bytes, ever_dir
    FROM below WHERE folder <> ''
),
names AS (
    SELECT folder, split_part(rest, '/', 1) AS name,
           bool_or(strpos(rest, '/') > 0) AS has_children,
           bool_or(strpos(rest, '/') = 0 AND ever_dir) AS listed_dir,
           bool_or(strpos(rest, '/') = 0 AND size_bytes = 0) AS zero_size
    FROM named GROUP BY 1, 2
),
kinds AS (
    SELECT folder,
           CASE WHEN has_children OR coalesce(listed_dir, false) THEN 'dir'
                WHEN name = '_SUCCESS' THEN 'marker'
                WHEN starts_with(name, '.') AND ends_with(name, '.crc') THEN 'crc'
                WHEN starts_with(name, '.') THEN 'hidden'
                WHEN ends_with(name, '._COPYING_') THEN 'copying'
                WHEN coalesce(zero_size, false) THEN 'zero'
                ELSE 'data' END AS kind
    FROM names
)
SELECT folder,
       count(*) AS n_entries,
       count(*) FILTER (WHERE kind = 'data') AS n_data,
       count(*) FILTER (WHERE kind = 'zero') AS n_zero,
       count(*) FILTER (WHERE kind = 'marker') AS n_marker,
       count(*) FILTER (WHERE kind = 'hidden') AS n_hidden,
       count(*) FILTER (WHERE kind = 'crc') AS n_crc,
       count(*) FILTER (WHERE kind = 'copying') AS n_copying,
       count(*) FILTER (WHERE kind = 'dir') AS n_dir
FROM kinds GROUP BY folder
"""
