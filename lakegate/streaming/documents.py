"""The current accepted version of every document path, kept up to date
while parameter documents stream in out of order.

Each micro-batch folds new rows into a per-path state: the maximum of
(written_at, doc_id) over accepted rows and the version count.  A late row
with an older ``written_at`` can never win a maximum, so order of arrival
does not matter.  Rejected documents are also written, with their intake
status, to a quarantine through an exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegate.operators import documents as docs_ops


def latest_stream(docs: DataFrame) -> DataFrame:
    intake = docs_ops.document_intake(docs.select("doc_id", "path", "written_at", "body"))
    latest = F.max(F.when(F.col("accepted"), F.struct("written_at", "doc_id")))
    return intake.groupBy("path").agg(latest.alias("latest"), F.count(F.lit(1)).alias("n_versions"))


def run_latest_documents(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every document file available now, resuming from the checkpoint."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    docs = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)

    q_latest = (
        latest_stream(docs)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/latest")
        .trigger(availableNow=True)
        .start()
    )
    rejected = (
        docs_ops.document_intake(docs.select("doc_id", "path", "written_at", "body"))
        .where(~F.col("accepted"))
        .select("doc_id", "path", "written_at", "body", "status")
    )
    q_quarantine = (
        rejected.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    q_latest.awaitTermination()
    q_quarantine.awaitTermination()


def read_latest(spark: SparkSession, target_dir: str) -> DataFrame:
    return (
        spark.read.parquet(target_dir)
        .where(F.col("latest").isNotNull())
        .select("path", "latest.doc_id", "latest.written_at", "n_versions")
    )
