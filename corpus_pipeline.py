"""From raw documents to token ids for training a language model.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of their input; ``run`` writes every stage's result to the
shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.benchmarks import mark_leaks
from lakegate.llm.language import UNKNOWN, fit as fit_languages, identify
from lakegate.llm.secrets import BASE_KINDS, fit as fit_random_strings, redact
from lakegate.llm.similar import broadcast_if_few, link_documents
from lakegate.llm.storing import store
from lakegate.llm.tokens import default_rank_path, encode_documents
from lakegate.sources.tables import read_table


def _beside_text(docs: DataFrame) -> DataFrame:
    """The rows as their text beside one column ``row`` for all others, so that
    none of those can clash with what an operator adds."""
    return docs.select(F.struct(*(name for name in docs.columns if name != "text")).alias("row"), "text")


def _rows_like(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo :func:`_beside_text`: the columns of ``docs`` in their order."""
    return rows.select("row.*", "text").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null, empty or without a letter."""
    rank_path = default_rank_path()
    models = fit_languages(docs, rank_path)
    return _rows_like(identify(_beside_text(docs), models).where(F.col("language.lang") != UNKNOWN), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows are numbered before they are linked, so a text loaded twice under one
    id, or without an id, is a copy like any other.
    """
    rows = store(_beside_text(docs).withColumn("doc_id", F.monotonically_increasing_id()), "rows")
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("id"), "doc_id")
    groups = store(link_documents(rows).join(rows.select("doc_id", place.alias("place")), "doc_id"), "row_groups")
    first = groups.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = store(groups.join(first, "component_id").where("place <> first").select("doc_id"), "copies")
    return _rows_like(rows.join(broadcast_if_few(copies), "doc_id", "left_anti"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = mark_leaks(_beside_text(docs), read_table(spark, tables_dir, "benchmark"))
    return _rows_like(leaks.where(F.size("leaks") == 0), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, ``n_chars`` follows."""
    kinds = (*BASE_KINDS, fit_random_strings(docs))
    texts = redact(docs, kinds)
    return texts.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else texts


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs.select("doc_id", "text")).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
