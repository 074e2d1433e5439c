import hashlib
import random
import re

from lakegate.llm.lines import document_line_digests, drop_shared_lines


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute_force(texts, least=10):
    """Lines before, lines dropped and text left of every document of a dict."""
    first, shared = {}, set()
    for doc_id in sorted(texts):
        for key in {key_of(line) for line in (texts[doc_id] or "").split("\n")}:
            if len(key) >= least:
                if key in first:
                    shared.add(key)
                first.setdefault(key, doc_id)
    result = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if key_of(line) not in shared or first[key_of(line)] == doc_id]
        result[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def test_agrees_with_comparing_all_lines(spark):
    rng = random.Random(5)
    lines = [f"a line with number {i}" for i in range(400)] + ["short", "ééééééééé", "éééééééééé", "", " ", "exactly 10"]
    lines += [" A Line With Number 7\r", "a line with number 8 ", "a line with number 9 ", "É LINE WITH NUMBER", "é line with number"]
    texts = {i: "\n".join(rng.choice(lines) if rng.random() < 0.5 else f"only here {rng.random()}" for _ in range(rng.randint(1, 9))) for i in range(600)}
    texts |= {600: None, 601: "", 602: "\n\n", 603: "twice in one text\ntwice in one text", 604: "the very common line", 605: "x" * 300_000, 606: "x" * 300_000}
    texts |= {i: f"the very common line\nsome words {i}" for i in range(700, 900)}
    rows = spark.createDataFrame([(i, t, 1, "k") for i, t in rng.sample(sorted(texts.items(), key=str), len(texts))],
                                 "doc_id long, text string, n_lines int, key string").repartition(7)
    got = drop_shared_lines(rows)
    assert got.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == brute_force(texts)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a shared line\nmine one"), (None, "a shared line\nmine two"), (5, "a shared line\nfirst text"), (5, "a shared line\nfirst text"),
            (5, "a shared line\nother text"), (9, "only without an id")] + [(None, "only without an id")]
    got = sorted(drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect(), key=str)
    assert [tuple(r) for r in got] == sorted([(None, "mine one"), (None, "mine two"), (5, "a shared line\nfirst text"), (5, "a shared line\nfirst text"),
                                              (5, "a shared line\nother text"), (9, "only without an id"), (None, "")], key=str)
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_document_has_its_digest(spark, data_root):
    tables = f"{data_root}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    expected = {i: (n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, (n, dropped, text) in brute_force(texts).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in document_line_digests(spark, tables).collect()} == expected
