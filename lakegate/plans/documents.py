"""Jobs over the parameter document table.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Jobs that must leave tables behind write them under
a fresh folder of the cluster's shared folder (see :mod:`lakegate.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions import documents as D
from lakegate.operators import documents as docs_ops
from lakegate.operators.conflicts import target_conflicts
from lakegate.session import materialize, run_dir
from lakegate.sources.files import read_documents
from lakegate.sources.tables import read_table, spread, stream_path
from lakegate.streaming import documents as docs_stream
from lakegate.sources.writers import append_new_rows


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "param_docs").select("doc_id", "path", "written_at", "body"))


def _scalar_lookup(spark, tables_dir, key, section, default=D.MISS) -> DataFrame:
    parsed = docs_ops.with_document(_docs(spark, tables_dir).select("doc_id", "body"))
    doc = F.col("doc")
    return parsed.select(
        "doc_id",
        D.extract_param(doc, key, section, default).alias("value"),
        D.section_error(doc, section).alias("error"),
    )


def extract_param(spark: SparkSession, tables_dir: str, key: str = "SET_TIME_MONTH", section: str = "ingest") -> DataFrame:
    """Scalar lookup of one key in one section of every document: its text,
    ``'noFound'`` for a missing or non-scalar value, and ``error`` where the
    document or section cannot be opened."""
    return _scalar_lookup(spark, tables_dir, key, section)


def extract_param_nested(spark: SparkSession, tables_dir: str, key: str = "limits.max_files", section: str = "landing") -> DataFrame:
    """Scalar lookup whose key is a dotted path into nested objects."""
    return _scalar_lookup(spark, tables_dir, key, section)


def extract_param_root(spark: SparkSession, tables_dir: str, key: str = "ingest.SET_TIME_HOUR") -> DataFrame:
    """Scalar lookup from the document root: only unreadable documents fail."""
    return _scalar_lookup(spark, tables_dir, key, None)


def extract_param_nodefault(spark: SparkSession, tables_dir: str, key: str = "PROCESAMIENTO_MANUAL", section: str = "ingest") -> DataFrame:
    """Scalar lookup that tells a miss (null value, outcome ``'miss'``) from a
    stored ``'noFound'`` string (outcome ``'found'``)."""
    looked = _scalar_lookup(spark, tables_dir, key, section, default=None)
    outcome = (
        F.when(F.col("error"), F.lit("error"))
        .when(F.col("value").isNull(), F.lit("miss"))
        .otherwise(F.lit("found"))
    )
    return looked.select("doc_id", "value", outcome.alias("outcome"))


def extract_param_list(spark: SparkSession, tables_dir: str, key: str = "SOURCES", section: str = "ingest") -> DataFrame:
    """List lookup: the texts of a list of scalars, or ``error``."""
    parsed = docs_ops.with_document(_docs(spark, tables_dir).select("doc_id", "body"))
    items = D.extract_param_list(F.col("doc"), key, section)
    return parsed.select("doc_id", items.alias("items")).withColumn("error", F.col("items").isNull())


def param_file_lookup(spark: SparkSession, folder: str, month: str = "SET_TIME_MONTH", sources: str = "SOURCES", section: str = "ingest") -> DataFrame:
    """Scalar and list lookup in every document file of a folder: ``month`` is
    null only where the document or section can't be opened (``error``)."""
    parsed = docs_ops.with_document(read_documents(spark, folder))
    doc = F.col("doc")
    return parsed.select(
        "file",
        "n_bytes",
        D.section_error(doc, section).alias("error"),
        D.extract_param(doc, month, section).alias("month"),
        D.extract_param_list(doc, sources, section).alias("sources"),
    )


def extract_param_list_items(spark: SparkSession, tables_dir: str, key: str = "SOURCES", section: str = "ingest") -> DataFrame:
    """The list lookup flattened to one row per element and 0-based position."""
    lists = extract_param_list(spark, tables_dir, key, section).where(~F.col("error"))
    return lists.select("doc_id", F.posexplode("items").alias("pos", "item"))


def param_doc_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scan giving the six run parameters of every document's ingest
    section, all extracted in one projection."""
    parsed = docs_ops.with_document(_docs(spark, tables_dir).select("doc_id", "body"))
    doc = F.col("doc")
    values = [
        D.extract_param(doc, key, docs_ops.INGEST).alias(column)
        for column, key in docs_ops.RUN_PARAMETERS.items()
    ]
    return parsed.select("doc_id", D.section_error(doc, docs_ops.INGEST).alias("error"), *values)


def intake_documents(docs: DataFrame, accepted_dir: str, quarantine_dir: str) -> None:
    """Write accepted documents to ``accepted_dir`` and rejected ones, with
    their status, to ``quarantine_dir``.  A document already written to
    either table is not written again, so reruns add nothing."""
    intake = materialize(docs_ops.document_intake(docs).select("doc_id", "path", "written_at", "body", "status"))
    append_new_rows(intake.where(F.col("status") == "ok"), accepted_dir, ["doc_id"])
    append_new_rows(intake.where(F.col("status") != "ok"), quarantine_dir, ["doc_id"])


def param_doc_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in documents: accepted ones go to a table, the rest to a
    quarantine with the reason; the result lists every document's status."""
    out_dir = out_dir or run_dir(spark, "param_doc_intake")
    accepted_dir, quarantine_dir = f"{out_dir}/accepted", f"{out_dir}/quarantine"
    intake_documents(_docs(spark, tables_dir), accepted_dir, quarantine_dir)
    written = spark.read.parquet(accepted_dir).unionByName(spark.read.parquet(quarantine_dir))
    return written.select("doc_id", "path", "written_at", "status", (F.col("status") == "ok").alias("accepted"))


def param_doc_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current accepted version of every document path."""
    return docs_ops.latest_accepted(_docs(spark, tables_dir))


def param_key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaf key path of every accepted document and its value kind."""
    accepted = docs_ops.accepted_documents(_docs(spark, tables_dir).select("doc_id", "body"))
    return docs_ops.leaf_paths(accepted.select("doc_id", "doc"))


def _ingest_members(spark, tables_dir) -> DataFrame:
    accepted = docs_ops.accepted_documents(_docs(spark, tables_dir).select("doc_id", "body"))
    return docs_ops.section_members(accepted.select("doc_id", "doc"))


def param_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accepted documents hold each ingest key as each kind of value."""
    members = _ingest_members(spark, tables_dir)
    return members.groupBy("key_name", "kind").agg(F.countDistinct("doc_id").alias("n_docs"))


def param_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest keys spelled in more than one letter case across documents."""
    members = materialize(_ingest_members(spark, tables_dir).select("doc_id", "key_name", F.lower("key_name").alias("lower_name")))
    spellings = members.groupBy("lower_name", "key_name").agg(F.lit(1).alias("_one"))
    collide = (
        spellings.groupBy("lower_name")
        .agg(F.sort_array(F.collect_list("key_name")).alias("spellings"))
        .where(F.size("spellings") >= 2)
    )
    n_docs = (
        members.join(collide.select("lower_name"), "lower_name", "left_semi")
        .groupBy("lower_name")
        .agg(F.countDistinct("doc_id").alias("n_docs"))
    )
    return collide.join(n_docs, "lower_name").select("lower_name", "spellings", "n_docs")


def param_stored_nofound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest keys whose stored value is the miss text itself."""
    members = _ingest_members(spark, tables_dir)
    text = F.variant_get(F.col("value"), "$", "string")
    return members.where((F.col("kind") == "string") & (text == D.MISS)).select("doc_id", "key_name")


def param_value_changes(spark: SparkSession, tables_dir: str, key: str = "SET_TIME", section: str = "ingest") -> DataFrame:
    """When a parameter's value changed between consecutive accepted versions
    of each document path."""
    return docs_ops.value_changes(_docs(spark, tables_dir), key, section)


def param_docs_stream_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current accepted version of every path, kept up to date while
    documents stream in out of order; rejected documents are quarantined."""
    out_dir = out_dir or run_dir(spark, "param_docs_stream_latest")
    schema = read_table(spark, tables_dir, "param_docs").schema
    docs_stream.run_latest_documents(
        spark,
        stream_path(tables_dir, "param_docs"),
        schema,
        f"{out_dir}/latest",
        f"{out_dir}/quarantine",
        f"{out_dir}/checkpoint",
    )
    return docs_stream.read_latest(spark, f"{out_dir}/latest")


def target_table_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When documents in force at once sent a landing folder to different tables."""
    return target_conflicts(docs_ops.with_document(_docs(spark, tables_dir)))
