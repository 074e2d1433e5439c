"""Per-folder entry counts kept current while listing rows stream in.

Listing rows arrive repeated and out of order.  Each row is reduced to its
hour folder and direct entry name; streaming deduplication keeps every
(folder, name) once in the state store, and a streaming count per folder
follows.  The complete result (one row per hour folder) is rewritten to the
target table on every micro-batch, so replaying a batch after a restart
writes the same table.  The state holds one key per distinct entry name,
which is what an exact distinct count needs; use the RocksDB state store
provider when that exceeds executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegate.functions import paths as P


def folder_counts_stream(entries: DataFrame, default_fs: str = P.DEFAULT_FS) -> DataFrame:
    parts = P.hour_folder_parts(F.col("path"), default_fs)
    names = (
        entries.select(parts.alias("hf"))
        .where(F.col("hf").isNotNull())
        .select(F.col("hf.folder").alias("folder"), F.substring_index(F.col("hf.rest"), "/", 1).alias("name"))
    )
    return names.dropDuplicates(["folder", "name"]).groupBy("folder").agg(F.count(F.lit(1)).alias("n_entries"))


def run_listing_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every listing file available now, resuming from the checkpoint."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = folder_counts_stream(reader.parquet(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
