"""Operators over the parameter document table.

``param_docs`` holds one row per stored version of a document: ``doc_id``,
``path``, ``written_at`` and the JSON ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions import documents as D
from lakegate.functions import paths as P
from lakegate.operators.ordering import max_before, time_bucket
from lakegate.session import materialize

#: The section every ingestion document must hold.
INGEST = "ingest"

#: The six run parameters of the ingest section and the columns they fill.
RUN_PARAMETERS = {
    "set_time": "SET_TIME",
    "set_time_year": "SET_TIME_YEAR",
    "set_time_month": "SET_TIME_MONTH",
    "set_time_day": "SET_TIME_DAY",
    "set_time_hour": "SET_TIME_HOUR",
    "manual": "PROCESAMIENTO_MANUAL",
}


def with_document(docs: DataFrame, body: str = "body", out: str = "doc") -> DataFrame:
    """Add the parsed document (a VARIANT object, null when malformed)."""
    return docs.withColumn(out, D.parse_document(F.col(body)))


def intake_status(body: Column, doc: Column, section: str = INGEST) -> Column:
    """Why a document is accepted or not: ``null``, ``malformed``,
    ``no_ingest``, ``ingest_not_object`` or ``ok``."""
    kind = D.value_kind(D.member(doc, D.split_name(section)))
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(kind.isNull(), F.lit("no_ingest"))
        .when(kind != "object", F.lit("ingest_not_object"))
        .otherwise(F.lit("ok"))
    )


def document_intake(docs: DataFrame) -> DataFrame:
    """Every document with its intake ``status``, ``accepted`` flag and the
    parsed ``doc``."""
    parsed = with_document(docs)
    status = intake_status(F.col("body"), F.col("doc"))
    return parsed.withColumn("status", status).withColumn("accepted", status == "ok")


def accepted_documents(docs: DataFrame) -> DataFrame:
    return document_intake(docs).where("accepted")


def target_tables(docs: DataFrame) -> DataFrame:
    """For each landing folder that current documents name, the target table of
    the latest of them, as ``landing_folder``, ``doc_id`` and ``target_table``."""
    current = docs.join(latest_accepted(docs).select("path", "doc_id", "written_at"), ["path", "doc_id", "written_at"], "left_semi")
    doc = F.col("doc")
    named = with_document(current).select(
        "written_at",
        "doc_id",
        P.normalize_folder(D.extract_param(doc, "LANDING_FOLDER", INGEST)).alias("landing_folder"),
        D.extract_param(doc, "TARGET_TABLE", INGEST).alias("target_table"),
    )
    latest = F.max(F.struct("written_at", "doc_id", "target_table")).alias("latest")
    return (
        named.where(~F.col("target_table").isin(D.MISS, ""))
        .groupBy("landing_folder")
        .agg(latest)
        .select("landing_folder", "latest.doc_id", "latest.target_table")
    )


def latest_accepted(docs: DataFrame) -> DataFrame:
    """The current accepted version of every path and its version count.

    One aggregation keyed by path; the maximum of (written_at, doc_id) over
    accepted rows picks the version, so a hot path is combined map-side.
    """
    intake = document_intake(docs.select("doc_id", "path", "written_at", "body"))
    latest = F.max(F.when(F.col("accepted"), F.struct("written_at", "doc_id")))
    return (
        intake.groupBy("path")
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("latest").isNotNull())
        .select("path", "latest.doc_id", "latest.written_at", "n_versions")
    )


def section_members(docs: DataFrame, section: str = INGEST) -> DataFrame:
    """One row per member directly inside ``section``: ``key_name``,
    ``value`` (VARIANT) and its ``kind``."""
    members = F.try_variant_get(D.member(F.col("doc"), D.split_name(section)), "$", "map<string,variant>")
    return (
        docs.select("*", F.explode(members).alias("key_name", "value"))
        .withColumn("kind", D.value_kind(F.col("value")))
    )


def leaf_paths(docs: DataFrame) -> DataFrame:
    """Flatten documents into their leaf key paths and value kinds.

    A leaf is any value that is not a non-empty object; lists are leaves.
    Objects are opened one level per step; each level's objects still to
    open are checkpointed, so a level starts from the written rows instead
    of parsing the documents again, and the loop stops at the first level
    with no object left to open.
    """
    frontier = materialize(
        docs.select("doc_id", F.lit(None).cast("string").alias("key_path"), F.col("doc").alias("value"))
    )
    leaves = []
    while not leaves or not frontier.isEmpty():
        members = F.try_variant_get(F.col("value"), "$", "map<string,variant>")
        opened = frontier.select(
            "doc_id", "key_path", F.explode(members).alias("name", "child")
        ).select(
            "doc_id",
            F.concat_ws(".", "key_path", "name").alias("key_path"),
            F.col("child").alias("value"),
        )
        kind = D.value_kind(F.col("value"))
        is_inner = (kind == "object") & (F.schema_of_variant("value") != "OBJECT<>")
        leaves.append(opened.where(~is_inner).select("doc_id", "key_path", kind.alias("kind")))
        frontier = materialize(opened.where(is_inner))
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out


def value_at(doc: Column, key: str, section: str | None) -> Column:
    """Scalar lookup with the miss value, null on a document error."""
    return D.extract_param(doc, key, section)


def value_changes(docs: DataFrame, key: str, section: str = INGEST) -> DataFrame:
    """Accepted versions whose ``key`` value differs from the previous
    accepted version of the same path (ordered by written_at, doc_id)."""
    accepted = materialize(accepted_documents(docs.select("doc_id", "path", "written_at", "body")).select(
        "path", "doc_id", "written_at", value_at(F.col("doc"), key, section).alias("value")
    ))
    ordered = accepted.withColumn("_bucket", time_bucket(F.col("written_at"), 60)).withColumn(
        "_order", F.struct("written_at", "doc_id")
    ).withColumn("_payload", F.struct("written_at", "doc_id", "value"))
    with_prev = max_before(ordered, ["path"], "_bucket", "_order", "_payload", "_prev")
    return with_prev.where(
        F.col("_prev").isNotNull() & ~F.col("_prev.value").eqNullSafe(F.col("value"))
    ).select("path", "doc_id", "written_at", F.col("_prev.value").alias("prev_value"), "value")
