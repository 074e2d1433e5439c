"""Column functions over storage paths and hourly landing folders.

Landing data sits in hour folders ``<fs>/data/landing/<feed>/dt=YYYY-MM-DD/hh=HH``.
Paths are plain strings: case, spaces and glob characters are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default filesystem of the lake.
DEFAULT_FS = "hdfs://nn-1.lake.invalid:8020"

#: Folder under the filesystem root that holds one folder per feed.
LANDING_DIR = "/data/landing"


def normalize_folder(folder: Column, default_fs: str = DEFAULT_FS) -> Column:
    """Normalize a folder the way a listing call resolves it.

    A folder starting with ``/`` gets the default filesystem in front; runs
    of ``/`` after the scheme's ``://`` become one; a trailing ``/`` is
    dropped.  Case, surrounding spaces and glob characters are kept.

    Written as a chain of replacements that each use the previous result
    once, so the expression stays small when the optimizer inlines it.
    """
    rooted = F.regexp_replace(folder, "^/", default_fs.replace("$", "\\$") + "/")
    marked = F.regexp_replace(rooted, "^(.*?):/{2}", "$1:" + _SCHEME_MARK)
    single = F.regexp_replace(marked, "/{2,}", "/")
    trimmed = F.regexp_replace(single, "/$", "")
    return F.regexp_replace(trimmed, _SCHEME_MARK, "//")


# Stands in for the ``//`` after a scheme while runs of ``/`` are collapsed.
_SCHEME_MARK = "\u0001\u0001"


def hour_folder_regex(default_fs: str = DEFAULT_FS) -> str:
    """Regex matching a path under an hour folder; groups: folder, feed, dt,
    hh and the rest of the path after the folder's ``/``."""
    root = r"\Q" + default_fs + LANDING_DIR + r"\E"
    return rf"^({root}/([^/]+)/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/hh=([0-9]{{2}}))/(.*)$"


def hour_folder_parts(path: Column, default_fs: str = DEFAULT_FS) -> Column:
    """Struct (folder, feed, dt, hh, rest) for a path below an hour folder,
    null for any other path.  ``dt`` is a date, ``hh`` an int; ``rest`` is
    the part after ``folder/``."""
    rx = hour_folder_regex(default_fs)

    def part(i: int) -> Column:
        return F.regexp_extract(path, rx, i)

    return F.when(
        path.rlike(rx),
        F.struct(
            part(1).alias("folder"),
            part(2).alias("feed"),
            F.try_to_date(part(3), "yyyy-MM-dd").alias("dt"),
            part(4).cast("int").alias("hh"),
            part(5).alias("rest"),
        ),
    )


def utc_hour(dt: Column, hh: Column) -> Column:
    """The UTC timestamp of a date and an hour, whatever the session time zone."""
    return F.when(hh.between(0, 23), F.timestamp_seconds(F.unix_date(dt).cast("long") * 86400 + hh * 3600))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def hour_folder_path(feed: Column, hour: Column, default_fs: str = DEFAULT_FS) -> Column:
    """The hour folder of ``feed`` for the UTC hour ``hour``."""
    return F.concat(F.lit(default_fs + LANDING_DIR + "/"), feed, hour_suffix(hour))


def hour_suffix(hour: Column) -> Column:
    """``/dt=YYYY-MM-DD/hh=HH`` of a UTC hour."""
    return F.concat(
        F.lit("/dt="),
        F.date_format(utc_date(hour), "yyyy-MM-dd"),
        F.lit("/hh="),
        F.lpad(utc_hour_of_day(hour).cast("string"), 2, "0"),
    )


def ancestors(path: Column) -> Column:
    """Array of (dir, name) for every ``/`` in ``path``: ``dir`` is the text
    before that ``/`` and ``name`` the segment right after it."""
    parts = F.split(path, "/", -1)
    positions = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        positions,
        lambda i: F.struct(
            F.array_join(F.slice(parts, 1, i), "/").alias("dir"),
            F.element_at(parts, i + 1).alias("name"),
        ),
    )


def glob_alternatives(pattern: Column) -> Column:
    """The patterns that a normalized glob pattern stands for, once braces that
    hold a ``/`` are written out; null where braces don't close.

    Every alternative starts with the scheme, which tells where the next begins
    in the text that Hadoop's expander returns.
    """
    listed = F.try_reflect(F.lit("org.apache.hadoop.fs.GlobExpander"), F.lit("expand"), pattern)
    return F.split(F.regexp_extract(listed, r"(?s)\A\[(.*)\]\z", 1), ", (?=[A-Za-z0-9]+://)", -1)


def glob_regex(segment: Column) -> Column:
    """Hadoop's regular expression for one segment of a glob pattern; null where
    the segment is malformed."""
    return F.try_reflect(F.lit("org.apache.hadoop.fs.GlobPattern"), F.lit("compile"), segment)


def parent_folder(path: Column) -> Column:
    """The text before the last ``/`` of a path; empty where it has none."""
    return F.regexp_extract(path, r"(?s)\A(.*)/[^/]*\z", 1)


def last_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/", -1), -1)
