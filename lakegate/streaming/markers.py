"""Reactions to success markers while the landing listing streams in.

A folder is complete once a file ``_SUCCESS`` lies in it.  Two jobs follow the
stream of listing rows for these markers:

* :func:`run_waits` starts each requested run when its folder is complete, or
  gives up on it after a day.
* :func:`run_alerts` reports watched folders that are due and not complete, and
  tells when the marker comes after all.

Both keep what they know in tables with one folder for each micro-batch.  A
micro-batch that is repeated after a stop writes the same folder again, so
nothing is reported twice.  Listing rows must arrive in order of
``modified_at``, and requests in order of ``requested_at``; rows of one
micro-batch may be in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegate.functions import paths as P
from lakegate.operators import runs as R
from lakegate.session import materialize
from lakegate.sources.writers import read_if_exists

MARKER = "_SUCCESS"
#: Requests of one folder are dealt into so many parts, so that a folder that
#: many runs wait for does not gather them in one task.
_PARTS = 8
_HOURS_TO_WAIT = 24
_WAITING = "request_id long, folder string, requested_at timestamp, norm string, part int"
_MARKERS = "marked string, marker_at timestamp"


def first_markers(entries: DataFrame) -> DataFrame:
    """``marked``, each folder with a marker directly in it, and ``marker_at``,
    the earliest change that the listing saw of it."""
    found = entries.where(~F.col("is_dir") & (P.last_segment(F.col("path")) == MARKER))
    return found.groupBy(P.parent_folder(F.col("path")).alias("marked")).agg(F.min("modified_at").alias("marker_at"))


def _before(spark: SparkSession, table_dir: str, batch_id: int, schema: str) -> DataFrame:
    """What the micro-batches before this one wrote to a table."""
    rows = read_if_exists(spark, table_dir)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.where(F.col("batch") < batch_id).drop("batch")


def _put(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def _new_markers(entries: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Markers of folders that had none before; also added to the table."""
    known = _before(entries.sparkSession, table_dir, batch_id, _MARKERS)
    new = materialize(first_markers(entries).join(known, "marked", "left_anti"))
    _put(new, table_dir, batch_id)
    return new


def _follow(spark: SparkSession, source: str, schema: StructType, checkpoint_dir: str, react: Callable[[DataFrame, int], None]) -> None:
    """Hand all files that arrived since the last time to ``react``."""
    stream = spark.readStream.schema(schema).parquet(source).writeStream.foreachBatch(react)
    stream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def run_waits(
    spark: SparkSession,
    requests: tuple[str, StructType],
    entries: tuple[str, StructType],
    docs: DataFrame,
    out_dir: str,
    ended: bool = False,
) -> None:
    """Match the requests and listing rows that arrived since the last call.

    ``requests`` and ``entries`` give the folder that the files of each table
    arrive in, and its schema; ``docs`` are the parameter documents.  Every
    request whose folder can be built is reported once, when its wait ends; read
    the reports with :func:`read_waits`.  A stream-stream join holds the requests
    that wait, and forgets them once the time of both streams is a day further.
    The first marker of a folder is kept for later requests.

    ``ended`` says that no more input will come, which ends all waits.
    """
    waiting_dir, markers_dir, checkpoint_dir = (f"{out_dir}/{name}" for name in ("waiting", "markers", "checkpoints"))

    def resolve(batch: DataFrame, batch_id: int) -> None:
        hours = R.processing_hour(R.run_parameters(R.entry_check(batch, docs)))
        folders = hours.select("request_id", R.run_folder().alias("folder"), "requested_at").where(F.col("folder").isNotNull())
        part = F.pmod("request_id", F.lit(_PARTS)).cast("int")
        _put(folders.withColumn("norm", P.normalize_folder(F.col("folder"))).withColumn("part", part), waiting_dir, batch_id)

    _follow(spark, *requests, f"{checkpoint_dir}/requests", resolve)
    _follow(spark, *entries, f"{checkpoint_dir}/entries", lambda batch, batch_id: _new_markers(batch, markers_dir, batch_id) and None)
    if ended:
        # One row without a request in each stream moves its time beyond all waits.
        end = F.timestamp_seconds(F.lit(32503680000)).alias("at")
        last = spark.range(1).select(end)
        _put(last.selectExpr("cast(null as long) request_id", "'' folder", "at requested_at", "'' norm", "0 part"), waiting_dir, 1 << 30)
        _put(last.selectExpr("'' marked", "at marker_at"), markers_dir, 1 << 30)

    waiting = spark.readStream.schema(f"{_WAITING}, batch long").parquet(waiting_dir).drop("batch").withWatermark("requested_at", "1 hour")
    marked = spark.readStream.schema(f"{_MARKERS}, batch long").parquet(markers_dir).drop("batch").withWatermark("marker_at", "1 hour")
    marked = marked.withColumn("marked_part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    in_time = F.col("marker_at") <= F.col("requested_at") + F.expr(f"interval {_HOURS_TO_WAIT} hours")
    matched = waiting.join(marked, (F.col("norm") == F.col("marked")) & (F.col("part") == F.col("marked_part")) & in_time, "left_outer")
    outcome = F.when(F.col("marker_at").isNull(), "timed_out").when(F.col("marker_at") <= F.col("requested_at"), "ready").otherwise("waited")
    reports = matched.select("request_id", "folder", outcome.alias("outcome"), "marker_at").writeStream.format("parquet").outputMode("append")
    reports.option("path", f"{out_dir}/reports").option("checkpointLocation", f"{checkpoint_dir}/reports").trigger(availableNow=True).start().awaitTermination()


def read_waits(spark: SparkSession, out_dir: str) -> DataFrame:
    """``request_id``, ``folder``, ``outcome`` and ``marker_at`` of every request
    whose wait has ended: ``ready`` (the folder was complete when the run was
    requested), ``waited`` (it was within a day) or ``timed_out``."""
    return spark.read.parquet(f"{out_dir}/reports").where(F.col("request_id").isNotNull())


def run_alerts(spark: SparkSession, watch: DataFrame, entries: tuple[str, StructType], out_dir: str) -> None:
    """Follow the listing rows that arrived since the last call.

    The greatest ``modified_at`` so far is the clock.  When it passes the end of
    a watched folder's due hour and no marker came before that, an alert is
    written to ``alerts``, whichever folders the rows were about.  The first
    marker that comes later is written to ``clearings``.
    """
    folder = P.normalize_folder(F.col("folder"))
    pairs = watch.where(F.col("folder").isNotNull()).select(folder.alias("folder"), "due_hour").distinct()
    pairs = pairs.withColumn("alert_at", F.col("due_hour") + F.expr("interval 1 hour"))
    alert, markers_dir = "folder string, due_hour timestamp, alert_at timestamp", f"{out_dir}/markers"

    def react(batch: DataFrame, batch_id: int) -> None:
        before = _before(spark, f"{out_dir}/clock", batch_id, "at timestamp").agg(F.max("at")).first()[0]
        now = batch.agg(F.max("modified_at").alias("at")).withColumn("at", F.greatest("at", F.lit(before).cast("timestamp")))
        new = _new_markers(batch, markers_dir, batch_id)
        marked = _before(spark, markers_dir, batch_id + 1, _MARKERS)
        due = pairs.join(F.broadcast(now), F.col("alert_at") <= F.col("at")).drop("at")
        if before is not None:
            due = due.where(F.col("alert_at") > F.lit(before))
        in_time = (F.col("folder") == F.col("marked")) & (F.col("marker_at") < F.col("alert_at"))
        _put(due.join(marked, in_time, "left_anti"), f"{out_dir}/alerts", batch_id)
        # A marker clears earlier alerts when it comes, and new ones when they are raised.
        raised = _before(spark, f"{out_dir}/alerts", batch_id, alert).join(new, F.col("folder") == F.col("marked"))
        raised_now = spark.read.schema(alert).parquet(f"{out_dir}/alerts/batch={batch_id}").join(marked, F.col("folder") == F.col("marked"))
        _put(raised.unionByName(raised_now).select("folder", "due_hour", "marker_at"), f"{out_dir}/clearings", batch_id)
        _put(now, f"{out_dir}/clock", batch_id)

    _follow(spark, *entries, f"{out_dir}/checkpoints", react)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert with ``alert_at`` and, once its marker came, ``cleared_at``."""
    cleared = spark.read.parquet(f"{out_dir}/clearings").select("folder", "due_hour", F.col("marker_at").alias("cleared_at"))
    return spark.read.parquet(f"{out_dir}/alerts").drop("batch").join(cleared, ["folder", "due_hour"], "left")
