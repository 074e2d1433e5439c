"""Operators over a storage listing table.

``landing_entries`` holds one row per time a listing saw a path: ``path``,
``size_bytes``, ``modified_at``, ``is_dir`` and ``listed_at``.  The same path
is listed many times, so most operators start from :func:`latest_state`.

All counts are aggregations with map-side combining; a folder holding a
large share of all entries is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions import paths as P
from lakegate.session import materialize

#: Kinds of the direct entries of an hour folder, in the order they are tested.
ENTRY_KINDS = ("dir", "marker", "crc", "hidden", "copying", "zero", "data")


def latest_state(entries: DataFrame) -> DataFrame:
    """One row per distinct path with its latest listed state.

    The kept row has the greatest ``listed_at``; ties go to the greatest
    ``size_bytes`` (null lowest), then the greatest ``modified_at``, then
    ``is_dir`` true.  ``n_rows`` counts every listing row of the path and
    ``ever_dir`` tells whether any of them was a directory.
    """
    order = F.struct(
        "listed_at",
        F.col("size_bytes").isNotNull().alias("has_size"),
        "size_bytes",
        "modified_at",
        "is_dir",
    )
    return (
        entries.groupBy("path")
        .agg(
            F.max(order).alias("s"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max("is_dir").alias("ever_dir"),
        )
        .select("path", "s.size_bytes", "s.modified_at", "s.is_dir", "s.listed_at", "n_rows", "ever_dir")
    )


def with_hour_folder(latest: DataFrame, default_fs: str = P.DEFAULT_FS) -> DataFrame:
    """Keep paths below an hour folder, adding folder, feed, dt, hh, the
    direct ``name`` below the folder and whether the path lies ``deeper``."""
    parts = P.hour_folder_parts(F.col("path"), default_fs)
    return (
        latest.withColumn("_hf", parts)
        .where(F.col("_hf").isNotNull())
        .select(
            "*",
            F.col("_hf.folder").alias("folder"),
            F.col("_hf.feed").alias("feed"),
            F.col("_hf.dt").alias("dt"),
            F.col("_hf.hh").alias("hh"),
            F.substring_index(F.col("_hf.rest"), "/", 1).alias("name"),
            F.col("_hf.rest").contains("/").alias("deeper"),
        )
        .drop("_hf")
    )


def hour_folder_names(entries: DataFrame, default_fs: str = P.DEFAULT_FS) -> DataFrame:
    """One row per hour folder and direct entry name, with the entry's kind and latest size.

    The kind is the first that fits: ``dir`` (something lies below it, or a
    listing row calls it a directory), ``marker`` (``_SUCCESS``), ``crc``
    (``.name.crc``), ``hidden`` (a dotfile), ``copying`` (``._COPYING_``),
    ``zero`` (latest size 0), else ``data``.
    """
    below = with_hour_folder(latest_state(entries), default_fs)
    direct = ~F.col("deeper")
    names = below.groupBy("folder", "feed", "dt", "hh", "name").agg(
        F.max("deeper").alias("has_children"),
        F.max(direct & F.col("ever_dir")).alias("listed_dir"),
        F.max(direct & (F.col("size_bytes") == 0)).alias("zero_size"),
        F.max(F.when(direct, F.col("size_bytes"))).alias("size_bytes"),
    )
    name = F.col("name")
    kind = (
        F.when(F.col("has_children") | F.coalesce(F.col("listed_dir"), F.lit(False)), F.lit("dir"))
        .when(name == "_SUCCESS", F.lit("marker"))
        .when(name.startswith(".") & name.endswith(".crc"), F.lit("crc"))
        .when(name.startswith("."), F.lit("hidden"))
        .when(name.endswith("._COPYING_"), F.lit("copying"))
        .when(F.coalesce(F.col("zero_size"), F.lit(False)), F.lit("zero"))
        .otherwise(F.lit("data"))
    )
    return names.select("folder", "feed", "dt", "hh", "name", kind.alias("kind"), "size_bytes")


def folder_entry_kinds(entries: DataFrame, default_fs: str = P.DEFAULT_FS) -> DataFrame:
    """Per hour folder: direct entry count split by kind (see
    :func:`hour_folder_names`); the ``n_`` columns sum to ``n_entries``."""
    names = hour_folder_names(entries, default_fs)
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in ENTRY_KINDS]
    return names.groupBy("folder", "feed", "dt", "hh").agg(F.count(F.lit(1)).alias("n_entries"), *counts)


def directory_entry_counts(entries: DataFrame) -> DataFrame:
    """Direct entry count of every directory in the listing that has entries.

    A name counts once whether it is a file, a folder or a prefix of deeper
    paths; repeated listing rows change nothing.

    Every path is opened into (dir, name) pairs for each of its ``/``.  Two
    aggregations with map-side combining count the distinct names, so the
    directories that all paths share never gather in one task.  Join to other
    tables only what this returns: one row per directory.
    """
    pairs = entries.select(F.explode(P.ancestors(F.col("path"))).alias("a")).select(
        F.col("a.dir").alias("folder"), F.col("a.name").alias("name")
    )
    return pairs.groupBy("folder", "name").agg(F.lit(1).alias("_one")).groupBy("folder").agg(F.count(F.lit(1)).alias("n_entries"))


def watch_entry_counts(watch: DataFrame, entries: DataFrame, default_fs: str = P.DEFAULT_FS) -> DataFrame:
    """Per watch row: the normalized folder's direct entry count in the
    listing and whether it is empty; a null folder gives nulls."""
    normalized = watch.withColumn("norm", P.normalize_folder(F.col("folder"), default_fs))
    counts = directory_entry_counts(entries)
    joined = normalized.join(counts.withColumnRenamed("folder", "norm"), "norm", "left")
    n = F.when(F.col("norm").isNotNull(), F.coalesce(F.col("n_entries"), F.lit(0)))
    return joined.withColumn("n_entries", n.cast("long")).withColumn("is_empty", F.col("n_entries") == 0)


def glob_entry_counts(watch: DataFrame, entries: DataFrame, default_fs: str = P.DEFAULT_FS) -> DataFrame:
    """Per watch row: the direct entries of all folders that its ``folder``, a
    glob pattern, matches in the listing, and how many folders these are.

    Patterns follow Hadoop's rules: ``*`` and ``?`` stay within a segment,
    ``[..]`` and ``{..}`` give choices, ``\\`` takes the next character as it is.
    A pattern that matches nothing gives 0, a null or malformed one nulls.  A
    folder counts once, also where several choices match it.

    A pattern meets only folders of its depth that agree with all its literal
    segments.  For that, each folder gets one key for every *shape* (depth and
    places of the literal segments) that patterns of its depth have.
    """
    normalized = watch.withColumn("norm", P.normalize_folder(F.col("folder"), default_fs))
    patterns = normalized.select("norm").where(F.col("norm").isNotNull()).distinct()
    segments = F.split("pattern", "/", -1)
    literal = F.filter(F.sequence(F.lit(1), F.size("segments")), lambda i: ~F.element_at("segments", i).rlike(r"[*?\[\]{}\\]"))
    key = F.transform("literal", lambda i: F.element_at("segments", i))
    patterns = materialize(
        patterns.select("norm", F.explode_outer(P.glob_alternatives(F.col("norm"))).alias("pattern"))
        .select("norm", segments.alias("segments"))
        .select("norm", "segments", F.transform("segments", P.glob_regex).alias("regexes"), F.size("segments").alias("depth"), literal.alias("literal"))
        .withColumn("key", key)
    )
    malformed = F.col("regexes").isNull() | F.exists("regexes", lambda r: r.isNull())
    valid = patterns.groupBy("norm").agg(F.max(malformed).alias("malformed")).where(~F.col("malformed")).select("norm")

    folders = directory_entry_counts(entries).withColumn("segments", F.split("folder", "/", -1)).withColumn("depth", F.size("segments"))
    keyed = folders.join(patterns.select("depth", "literal").distinct(), "depth").withColumn("key", key)
    fits = F.forall(F.arrays_zip("segments", "regexes"), lambda s: F.rlike(s["segments"], F.concat(F.lit(r"(?s)\A(?:"), s["regexes"], F.lit(r")\z"))))
    matched = keyed.join(patterns.drop("segments"), ["depth", "literal", "key"]).where(fits)
    counts = (
        matched.groupBy("norm", "folder").agg(F.first("n_entries").alias("n"))
        .groupBy("norm").agg(F.count(F.lit(1)).alias("n_folders"), F.sum("n").alias("n_entries"))
    )
    counts = valid.join(counts, "norm", "left").fillna(0, ["n_folders", "n_entries"])
    return normalized.join(counts, "norm", "left").withColumn("is_empty", F.col("n_entries") == 0)


def tree_totals(entries: DataFrame, default_fs: str = P.DEFAULT_FS) -> DataFrame:
    """Files and bytes below every directory of the tree under ``default_fs``.

    Directories are the prefixes of listed paths (below the filesystem root)
    and every path whose latest state is a directory.  ``depth`` counts the
    segments after the host.
    """
    root = default_fs.rstrip("/") + "/"
    latest = latest_state(entries).where(F.col("path").startswith(root))
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    parts = F.split(rel, "/", -1)
    prefixes = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
    is_file = ~F.col("is_dir")
    under = latest.select(
        F.explode(prefixes).alias("depth"),
        parts.alias("parts"),
        is_file.alias("is_file"),
        "size_bytes",
    ).select(
        F.concat(F.lit(root), F.array_join(F.slice("parts", 1, F.col("depth")), "/")).alias("dir"),
        "depth",
        "is_file",
        "size_bytes",
    )
    own_dirs = latest.where("is_dir").select(
        F.col("path").alias("dir"),
        F.size(parts).alias("depth"),
        F.lit(False).alias("is_file"),
        F.lit(None).cast("long").alias("size_bytes"),
    )
    return (
        under.unionByName(own_dirs)
        .groupBy("dir")
        .agg(
            F.first("depth").cast("int").alias("depth"),
            F.count(F.when(F.col("is_file"), 1)).alias("n_files"),
            F.coalesce(F.sum(F.when(F.col("is_file"), F.col("size_bytes"))), F.lit(0)).cast("long").alias("total_bytes"),
        )
    )


def _median(values: Column) -> Column:
    """Median of an array; the mean of the middle two of an even number."""
    ranked, n = F.array_sort(values), F.size(values)
    middle = lambda k: F.get(ranked, F.floor(k / 2).cast("int"))
    return (middle(n - 1) + middle(n)) / F.lit(2.0)


def volume_anomalies(hours: DataFrame, least_days: int = 3, times: int = 5) -> DataFrame:
    """Hours whose ``total_bytes`` is more than ``times`` the usual spread away from
    what the same feed delivers at that hour on its other days.

    ``hours`` has one row for each ``feed``, ``dt`` and ``hh``.  Usual is the median
    of the other days, spread the median distance from it.  The calendar bounds
    the days that are compared.
    """
    rows = hours.groupBy("feed", "hh").agg(F.collect_list(F.struct("dt", "total_bytes")).alias("days")).where(F.size("days") > least_days)
    rows = rows.select("feed", "hh", "days", F.posexplode("days").alias("at", "day"))
    others = F.concat(F.slice("days", F.lit(1), F.col("at")), F.slice("days", F.col("at") + 2, F.size("days")))
    rows = rows.select("feed", "day.dt", "hh", "day.total_bytes", F.transform(others, lambda day: day["total_bytes"]).alias("others"))
    rows = rows.withColumn("usual_bytes", _median(F.col("others")))
    rows = rows.withColumn("spread_bytes", _median(F.transform("others", lambda n: F.abs(n - F.col("usual_bytes")))))
    unusual = F.abs(F.col("total_bytes") - F.col("usual_bytes")) > times * F.col("spread_bytes")
    return rows.where(unusual).select("feed", "dt", "hh", "total_bytes", "usual_bytes", "spread_bytes", F.size("others").cast("long").alias("n_days"))
