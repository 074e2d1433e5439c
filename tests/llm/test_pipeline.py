import itertools
import os
import tempfile

import tiktoken

import corpus_pipeline
from lakegate.llm.tokens import SPLIT_PATTERN, default_rank_path, load_ranks

ITEM = "which of the rivers of the north reaches the sea first and why does it do so"
STORY = "the people of the valley have told the story of the river and the town for as long as anyone there can remember it at all"
# The credential below is made up for the test.
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, language string, leaks int, row string, ids string"


def row(doc_id, text):
    return (doc_id, text, "en", "made", len(text or ""), "x", 1, "y", "z")


def test_each_stage_decides_on_what_the_one_before_kept(spark, write_tables):
    rows = [row(1, STORY), row(2, STORY.upper()), row(3, None), row(4, ""), row(5, "12 345 !"), row(6, f"so {ITEM} then"),
            row(7, "log in with password=abcdef123456 please"), row(None, "a text without an id"), row(8, STORY + " today")]
    tables = write_tables(documents=(rows, DOCUMENT), benchmark=([(1, ITEM)], "item_id long, text string"))
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "tokens" or docs.columns == columns
    assert set(kept["language"]) == {1, 2, 6, 7, 8, None}
    assert set(kept["near_duplicates"]) == {1, 6, 7, None}
    assert set(kept["benchmark_leaks"]) == set(kept["secrets"]) == set(kept["tokens"]) == {1, 7, None}
    assert kept["secrets"][7].text == "log in with [SECRET] please" and kept["secrets"][7].n_chars == 27
    encoding = tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(default_rank_path()), special_tokens={})
    assert encoding.decode(kept["tokens"][1].ids) == STORY


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(4, STORY), (4, STORY), (9, STORY + " today"), (None, STORY), (None, "no id"), (None, "no id"), (5, "alone"), (5, "another text")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(4, STORY), (None, "no id"), (5, "alone"), (5, "another text")], key=str)


def test_dropping_copies_moves_no_texts_and_leaves_no_full_sets(spark, monkeypatch):
    monkeypatch.setattr("lakegate.sources.writers.run_dir", lambda _, name: f"{scratch}/{name}-{next(numbers)}")
    scratch, numbers = tempfile.mkdtemp(prefix="lakegate-test-"), itertools.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were too large to be broadcast unasked
    try:
        docs = spark.createDataFrame([(1, STORY), (2, STORY + " today"), (3, "alone")], "doc_id long, text string")
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    left = {name.split("-")[0] for name in os.listdir(scratch)}
    assert "rows" in left and "sets" not in left


def test_empty_tables(spark, write_tables):
    tables = write_tables(documents=([], DOCUMENT), benchmark=([], "item_id long, text string"))
    assert corpus_pipeline.run(spark, tables).count() == 0
