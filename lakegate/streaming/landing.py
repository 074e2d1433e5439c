"""Streaming and restartable loads of landed lines.

The source is a folder (or file) of Parquet rows with the landing_lines
schema; new files are picked up as they arrive.  Two queries share it:
good lines go to the typed table partitioned by ``dt`` and ``hh``, bad lines
to the quarantine.  Both use Spark's file sink, whose commit log lists only
the files of committed micro-batches, and a checkpoint that records which
input files are committed: a stopped load restarts after the last commit,
files of an interrupted batch never become visible, and every line is
loaded exactly once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakegate.operators import records as ops
from lakegate.operators.loads import PARTITION_COLUMNS


def read_lines_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_landing_load(
    lines: DataFrame,
    target_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the two sink queries over a streaming DataFrame of lines.

    With ``available_now`` the queries process what is there and stop;
    otherwise they keep running on ``processing_time`` triggers.
    """
    classified = ops.classify(lines)
    good = ops.good_rows(classified)
    bad = ops.bad_rows(classified)

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=processing_time or "10 seconds")

    q_good = trigger(
        good.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", target_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/target")
        .outputMode("append")
    ).start()
    q_bad = trigger(
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
    ).start()
    return [q_good, q_bad]


def stop_under_way(queries: list[StreamingQuery]) -> None:
    """Stop a load as soon as one of its queries has committed a micro-batch,
    wherever the other one is by then."""
    while not any(q.lastProgress or not q.isActive for q in queries):
        time.sleep(0.1)
    for q in queries:
        q.stop()


def run_landing_load(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load everything available now and wait for both queries to finish.

    Call it again with the same folders after a stop, or when new files
    have arrived: it resumes from the checkpoint.
    """
    lines = read_lines_stream(spark, source, schema, max_files_per_trigger)
    queries = start_landing_load(lines, target_dir, quarantine_dir, checkpoint_dir)
    for q in queries:
        q.awaitTermination()
