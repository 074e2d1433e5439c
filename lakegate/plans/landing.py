"""Jobs over the landed text lines: typed loads, quarantine and audits."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import compaction
from lakegate.operators import listing as L
from lakegate.operators import loads
from lakegate.operators import records as ops
from lakegate.operators import sketches
from lakegate.session import materialize, run_dir
from lakegate.sources.tables import read_table, spread, stream_path
from lakegate.streaming import landing as landing_stream

#: Landing day whose hours the reload job replaces.
RELOAD_DAY = _dt.date(2026, 3, 14)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "landing_lines").select("file_path", "line_no", "line"))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.classify(_lines(spark, tables_dir))


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.good_rows(_classified(spark, tables_dir))


def landing_typed_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the landed lines into the typed table partitioned by landing day
    and hour, quarantining bad lines; returns the written table."""
    out_dir = out_dir or run_dir(spark, "landing_typed_load")
    loads.write_typed_load(_lines(spark, tables_dir), f"{out_dir}/target", f"{out_dir}/quarantine")
    return loads.read_typed(spark, f"{out_dir}/target")


def landing_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line that breaks the record layout, with the first rule it breaks."""
    return ops.bad_rows(_classified(spark, tables_dir))


def landing_bad_line_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines as templates of fixed and variable fields, to see which few
    faults cause most of them."""
    return ops.line_templates(landing_bad_lines(spark, tables_dir))


def landing_span_key_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct record keys of every span of landing days, from a table of daily
    summaries; with the same ``out_dir``, later lines add to their days."""
    out_dir = out_dir or run_dir(spark, "landing_key_sketches")
    sketches.add_to_key_sketches(_typed(spark, tables_dir), out_dir)
    return sketches.span_key_counts(spark, out_dir)


def landing_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines per feed, landing day and first failing rule, to follow the
    quality of deliveries over time."""
    return ops.quarantine_summary(_classified(spark, tables_dir))


def landing_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines occurring more than once, within or across files."""
    return ops.duplicate_lines(_classified(spark, tables_dir))


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines read, skipped, loaded and rejected, and the
    span of event times loaded."""
    return ops.file_audit(_classified(spark, tables_dir))


def landing_file_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose line bytes differ from the size the listing reports, or
    whose listed size is unknown."""
    line_bytes = ops.file_line_bytes(_lines(spark, tables_dir))
    latest = L.latest_state(read_table(spark, tables_dir, "landing_entries")).select(
        F.col("path").alias("file_path"), "size_bytes", F.lit(True).alias("listed")
    )
    joined = line_bytes.join(latest, "file_path", "left")
    mismatch = F.col("size_bytes").isNull() | (F.col("size_bytes") != F.col("line_bytes"))
    return joined.where(mismatch).select(
        "file_path", "line_bytes", "size_bytes", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def landing_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded records whose event time falls outside their folder's hour."""
    return ops.late_records(_typed(spark, tables_dir))


def landing_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct keys and totals per event hour of the loaded data."""
    return ops.partition_counts(_typed(spark, tables_dir))


def landing_approx_keys_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct record keys per event hour, with the exact count."""
    return ops.approx_keys_per_hour(_typed(spark, tables_dir))


def landing_upsert_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the loaded records into a target keyed by record key; the
    latest event of each key wins.

    The files of each day's first half are merged first, then all files: the
    second merge adds what is new to the existing target.  Pass the ``out_dir``
    of an earlier run to merge into its target.
    """
    out_dir = out_dir or run_dir(spark, "landing_upsert_merge")
    typed = materialize(_typed(spark, tables_dir))
    loads.merge_latest_records(typed.where("hh < 12"), out_dir)
    loads.merge_latest_records(typed, out_dir)
    return loads.read_merged(spark, out_dir)


def record_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every record key with the time it was valid, so that the
    records of any past moment can be read."""
    return ops.key_history(_typed(spark, tables_dir))


def landing_partition_reload(spark: SparkSession, tables_dir: str, day: _dt.date = RELOAD_DAY, out_dir: str | None = None) -> DataFrame:
    """Load the typed table, then reload every hour of ``day`` twice: each
    reload replaces exactly those partitions and leaves the rest."""
    out_dir = out_dir or run_dir(spark, "landing_partition_reload")
    target = f"{out_dir}/target"
    lines = _lines(spark, tables_dir)
    loads.write_typed_load(lines, target, f"{out_dir}/quarantine")
    chosen = F.col("dt") == F.lit(day)
    for _ in range(2):
        loads.reload_partitions(lines, target, chosen)
    return loads.read_typed(spark, target)


def landing_quarantine_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the typed table, then repair the quarantined lines that only use
    another number or date format: they move to the table, and the result lists
    them with the reason they were held for."""
    out_dir = out_dir or run_dir(spark, "landing_quarantine_replay")
    target, quarantine = f"{out_dir}/target", f"{out_dir}/quarantine"
    loads.write_typed_load(_lines(spark, tables_dir), target, quarantine)
    return loads.replay_quarantine(spark, target, quarantine)


#: Loads in which the compaction job builds its table.
COMPACTED_LOADS = 5


def landing_table_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the typed table in several loads, each of which leaves small files
    in every hour, then rewrite each hour into as few as it needs.

    Reports every hour's rows and total quantity as the compacted table holds
    them, and its data files before and after.
    """
    out_dir = out_dir or run_dir(spark, "landing_table_compaction")
    target, columns = f"{out_dir}/target", loads.PARTITION_COLUMNS
    lines = _lines(spark, tables_dir)
    for number in range(COMPACTED_LOADS):
        loads.append_new_files(lines.where(F.pmod(F.xxhash64("file_path"), F.lit(COMPACTED_LOADS)) == number), target)
    table = loads.read_typed(spark, target)
    before = materialize(compaction.partition_files(table, columns).select(*columns, F.col("n_files").alias("n_files_before")))
    compaction.compact_table(table, columns, target)

    table = loads.read_typed(spark, target)
    rows = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("qty").alias("total_qty"))
    after = compaction.partition_files(table, columns).select(*columns, F.col("n_files").alias("n_files_after"))
    return rows.join(before, columns).join(after, columns)


#: Input files in each micro-batch of the load that is stopped part-way.
FILES_BEFORE_STOP = 100


def _stream_load(spark: SparkSession, tables_dir: str, out_dir: str, stopped: bool = False) -> DataFrame:
    source = stream_path(tables_dir, "landing_lines")
    schema = read_table(spark, tables_dir, "landing_lines").schema
    folders = [f"{out_dir}/{name}" for name in ("target", "quarantine", "checkpoint")]
    if stopped:
        lines = landing_stream.read_lines_stream(spark, source, schema, FILES_BEFORE_STOP)
        landing_stream.stop_under_way(landing_stream.start_landing_load(lines, *folders))
    landing_stream.run_landing_load(spark, source, schema, *folders)
    return loads.read_typed(spark, folders[0])


def landing_stream_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the landed lines as a stream into the partitioned typed table
    and the quarantine.  Called again with the same ``out_dir`` after a stop,
    it resumes from the checkpoint there."""
    return _stream_load(spark, tables_dir, out_dir or run_dir(spark, "landing_stream_load"))


def landing_load_restart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The restartable load, stopped part-way and started again: the second run
    goes on after the last committed input, and files of the batch that was cut
    short never become visible.  ``out_dir`` may hold an earlier stopped load."""
    return _stream_load(spark, tables_dir, out_dir or run_dir(spark, "landing_load_restart"), stopped=True)


# Lines split into trimmed fields with their skip flag, in DuckDB SQL over
# ``landing_lines``; shared by the SQL versions of the jobs below.
_CLASSIFIED_LINES_SQL = r"""
WITH t AS (
    SELECT file_path, line_no, line, regexp_replace(line, '\r$', '') AS text FROM landing_lines
),
f AS (
    SELECT *, string_split(text, ';') AS fields FROM t
),
g AS (
    SELECT file_path, line_no, line, len(fields) AS n,
           regexp_matches(text, '^\s*$')
             OR regexp_replace(regexp_replace(fields[1], '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') = 'record_key'
             AS skipped,
           regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS k,
           regexp_replace(coalesce(fields[3], ''), '^\s+|\s+$', '', 'g') AS q,
           regexp_replace(coalesce(fields[4], ''), '^\s+|\s+$', '', 'g') AS a,
           regexp_replace(coalesce(fields[5], ''), '^\s+|\s+$', '', 'g') AS e
    FROM f
),
c AS (
    SELECT *,
           CASE WHEN n <> 5 THEN 'field_count'
                WHEN k = '' THEN 'record_key'
                WHEN NOT regexp_matches(q, '^[+-]?[0-9]+$') OR try_cast(q AS INTEGER) IS NULL THEN 'qty'
                WHEN NOT regexp_matches(a, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'amount'
                WHEN NOT regexp_matches(e, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                     OR starts_with(e, '0000')
                     OR try_strptime(e, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'event_time'
           END AS reason
    FROM g
)
"""

#: Bad lines with the first rule they break, in DuckDB SQL over ``landing_lines``.
BAD_LINES_SQL = _CLASSIFIED_LINES_SQL + r"""
SELECT file_path, line_no, reason, line FROM c WHERE NOT skipped AND reason IS NOT NULL
"""

#: Repeated record lines, in DuckDB SQL over ``landing_lines``.
DUPLICATE_LINES_SQL = _CLASSIFIED_LINES_SQL + r"""
SELECT line, count(*) AS n_copies, count(DISTINCT file_path) AS n_files
FROM c WHERE NOT skipped GROUP BY line HAVING count(*) >= 2
"""
