"""Operators over landed text lines: typing, quarantine, audits, merges.

``landing_lines`` holds one row per line of a landed file: ``file_path``,
``line_no`` and the raw ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.functions import paths as P
from lakegate.functions import records as R
from lakegate.operators.ordering import max_before, time_bucket
from lakegate.session import materialize

#: Columns of the typed landing table, partitioned by ``dt`` and ``hh``.
TYPED_COLUMNS = ["file_path", "line_no", "record_key", "site", "qty", "amount", "event_time", "dt", "hh"]

#: Columns of the quarantine of bad lines.
QUARANTINE_COLUMNS = ["file_path", "line_no", "reason", "line"]


def classify(lines: DataFrame) -> DataFrame:
    """Every line with its ``outcome``, ``reason`` and typed fields.

    The line is split once and each field trimmed once; later steps refer
    to those columns, and every expression has generated code (no lambda
    functions), so the classification runs as one compiled stage.
    """
    text = R.drop_carriage_return(F.col("line"))
    raw = lines.select(
        "file_path",
        "line_no",
        "line",
        F.split(text, ";", -1).alias("_raw"),
        (R.strip_ws(text) == "").alias("_blank"),
    )
    fields = raw.select(
        "file_path",
        "line_no",
        "line",
        F.size("_raw").alias("_n"),
        (F.col("_blank") | R.is_header(F.try_element_at("_raw", F.lit(1)))).alias("_skipped"),
        *[R.strip_ws(F.try_element_at("_raw", F.lit(i + 1))).alias(f"_f{i}") for i in range(len(R.FIELDS))],
    )

    def field(i: int):
        return F.col(f"_f{i}")

    typed = fields.select(
        "file_path",
        "line_no",
        "line",
        "_n",
        "_skipped",
        field(0).alias("record_key"),
        field(1).alias("site"),
        R.parse_qty(field(2)).alias("qty"),
        R.parse_amount(field(3)).alias("amount"),
        R.parse_event_time(field(4)).alias("event_time"),
    )
    reason = R.first_failure(F.col("_n"), F.col("record_key"), F.col("qty"), F.col("amount"), F.col("event_time"))
    outcome = (
        F.when(F.col("_skipped"), F.lit("skipped"))
        .when(reason.isNull(), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    classified = F.struct(
        F.col("file_path"),
        F.col("line_no"),
        F.col("line"),
        outcome.alias("outcome"),
        F.when(~F.col("_skipped"), reason).alias("reason"),
        F.col("record_key"),
        F.col("site"),
        F.col("qty"),
        F.col("amount"),
        F.col("event_time"),
        R.path_dt(F.col("file_path")).alias("dt"),
        R.path_hh(F.col("file_path")).alias("hh"),
    )
    # The row leaves through a one-row generator: a later filter on the
    # outcome cannot be pushed below it, so the optimizer does not copy the
    # whole classification into a scan-side predicate and run it twice.
    return typed.select(F.inline(F.array(classified)))


def good_rows(classified: DataFrame) -> DataFrame:
    """The typed table: one row per good line, repeats kept."""
    return classified.where(F.col("outcome") == "good").select(*TYPED_COLUMNS)


def bad_rows(classified: DataFrame) -> DataFrame:
    """The quarantine: one row per bad line with the first rule it breaks."""
    return classified.where(F.col("outcome") == "bad").select(*QUARANTINE_COLUMNS)


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """Bad lines per feed, landing day and reason, beside all good and bad
    lines of that feed and day.  The totals are summed over the few rows that
    the aggregation leaves for a feed and day."""
    feed = F.regexp_extract("file_path", "([^/]*)/dt=", 1)
    per_file = (
        classified.where(F.col("outcome") != "skipped")
        .groupBy(feed.alias("feed"), "dt", "reason", "file_path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_reason = per_file.groupBy("feed", "dt", "reason").agg(F.sum("n").alias("n_bad"), F.count(F.lit(1)).alias("n_files"))
    day = Window.partitionBy("feed", "dt")
    return per_reason.withColumn("n_records", F.sum("n_bad").over(day)).where(F.col("reason").isNotNull())


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: lines read, skipped, loaded and rejected, and the span of
    loaded event times (one aggregation)."""
    outcome = F.col("outcome")
    good_time = F.when(outcome == "good", F.col("event_time"))
    return classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(outcome == "skipped", 1)).alias("n_skipped"),
        F.count(F.when(outcome == "good", 1)).alias("n_good"),
        F.count(F.when(outcome == "bad", 1)).alias("n_bad"),
        F.min(good_time).alias("first_event"),
        F.max(good_time).alias("last_event"),
    )


def duplicate_lines(classified: DataFrame) -> DataFrame:
    """Raw line texts (byte for byte) occurring at least twice among lines
    that are not skipped, with copy and file counts."""
    kept = classified.where(F.col("outcome") != "skipped")
    return (
        kept.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.countDistinct("file_path").alias("n_files"))
        .where(F.col("n_copies") >= 2)
    )


def with_event_hour(typed: DataFrame) -> DataFrame:
    """Add the UTC date and hour of ``event_time``."""
    return typed.withColumn("event_date", P.utc_date(F.col("event_time"))).withColumn(
        "event_hour", P.utc_hour_of_day(F.col("event_time"))
    )


def partition_counts(typed: DataFrame) -> DataFrame:
    """Records, distinct keys and totals per UTC event hour."""
    return with_event_hour(typed).groupBy("event_date", "event_hour").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("record_key").alias("n_keys"),
        F.sum(F.col("qty").cast("long")).alias("total_qty"),
        F.sum("amount").alias("total_amount"),
    )


def approx_keys_per_hour(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact records and approximate distinct keys per UTC event hour."""
    return with_event_hour(typed).groupBy("event_date", "event_hour").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("record_key", rsd).cast("double").alias("approx_keys"),
    )


def late_records(typed: DataFrame) -> DataFrame:
    """Good records whose event time lies outside their folder's hour."""
    folder_hour = P.utc_hour(F.col("dt"), F.col("hh"))
    with_hour = typed.withColumn("folder_hour", folder_hour)
    end = F.col("folder_hour") + F.expr("INTERVAL 1 HOUR")
    late = (F.col("event_time") < F.col("folder_hour")) | (F.col("event_time") >= end)
    return with_hour.where(late).select("file_path", "line_no", "record_key", "event_time", "folder_hour")


def file_line_bytes(lines: DataFrame) -> DataFrame:
    """Per file: the UTF-8 bytes of its lines, one newline each."""
    return lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("line_bytes")
    )


def latest_per_key(typed: DataFrame) -> DataFrame:
    """One row per record key: the version with the greatest event time
    (ties: greater file path, then greater line number), and the number of
    versions.  The maximum of a struct combines map-side, so a hot key is
    never gathered into one task."""
    best = F.max(F.struct("event_time", "file_path", "line_no", "site", "qty", "amount"))
    return typed.groupBy("record_key").agg(best.alias("best"), F.count(F.lit(1)).alias("n_versions"))


def key_history(typed: DataFrame) -> DataFrame:
    """The states that every record key went through, with their validity.

    Of rows with the same key and event time, the one of the last file and line
    counts.  A row opens a state where its values differ from those of the key's
    row before.  A state is valid until the key's next one opens (null for the
    last); ``n_rows`` counts its rows.  Rows find what came before them by hour,
    so a key with very many rows stays spread over tasks.
    """
    values = F.struct("site", "qty", "amount")
    counting = (
        typed.groupBy("record_key", "event_time")
        .agg(F.max(F.struct("file_path", "line_no", values.alias("state")))["state"].alias("state"))
        .select("record_key", "event_time", "state", time_bucket(F.col("event_time"), 3600).alias("hour"))
        .withColumn("row", F.struct("event_time", "state"))
    )
    rows = max_before(materialize(counting), ["record_key"], "hour", "event_time", "row", "before")
    opens = ~F.col("before.state").eqNullSafe(F.col("state"))
    rows = materialize(rows.withColumn("opening", F.when(opens, F.struct("event_time"))).drop("row", "before"))
    rows = max_before(rows, ["record_key"], "hour", "event_time", "opening", "earlier")

    # Each row counts for its own state; one that opens a state also ends the
    # state before.
    opened = F.col("opening").isNotNull()
    own = F.struct(
        F.coalesce("opening", "earlier")["event_time"].alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.when(opened, F.col("state")).alias("state"),
        F.lit(1).alias("n"),
    )
    ended = F.struct(
        F.col("earlier.event_time").alias("valid_from"),
        F.col("event_time").alias("valid_to"),
        F.lit(None).cast(rows.schema["state"].dataType).alias("state"),
        F.lit(0).alias("n"),
    )
    parts = F.when(opened & F.col("earlier").isNotNull(), F.array(own, ended)).otherwise(F.array(own))
    return (
        rows.select("record_key", F.inline(parts))
        .groupBy("record_key", "valid_from")
        .agg(F.max("valid_to").alias("valid_to"), F.max("state").alias("state"), F.sum("n").alias("n_rows"))
        .select("record_key", "valid_from", "valid_to", "state.*", "n_rows")
    )


def flatten_latest(merged: DataFrame) -> DataFrame:
    return merged.select(
        "record_key",
        "best.site",
        "best.qty",
        "best.amount",
        "best.event_time",
        "best.file_path",
        "best.line_no",
        "n_versions",
    )


def line_templates(bad: DataFrame, least_lines: int = 10, least_percent: int = 1) -> DataFrame:
    """Quarantined lines grouped by the fields that many of them share.

    Lines with the same ``reason`` and number of fields are compared.  A field
    stays as it is if ``least_lines`` and ``least_percent`` percent of them hold
    the same text there; others become ``<*>``.  Each group therefore has at most
    100 / ``least_percent`` fixed texts for each field.
    """
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ";", -1)
    rows = materialize(bad.select("reason", "file_path", fields.alias("fields")).withColumn("n_fields", F.size("fields")))
    group = ["reason", "n_fields"]
    key = lambda at, text: F.concat_ws(";", at.cast("string"), text)
    texts = rows.select(*group, F.posexplode("fields").alias("at", "text")).groupBy(*group, "at", "text").agg(F.count(F.lit(1)).alias("n"))
    common = texts.where(F.col("n") >= least_lines).join(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("lines")), group)
    fixed = common.where(100 * F.col("n") >= least_percent * F.col("lines")).groupBy(*group).agg(F.collect_set(key(F.col("at"), F.col("text"))).alias("fixed"))
    shown = F.transform("fields", lambda text, at: F.when(F.array_contains("fixed", key(at, text)), text).otherwise("<*>"))
    files = rows.join(fixed, group, "left").groupBy("reason", F.array_join(shown, ";").alias("template"), "file_path").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy("reason", "template").agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files"))
