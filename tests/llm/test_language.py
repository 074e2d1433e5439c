import itertools
import math
from types import SimpleNamespace

from lakegate.llm import language as L
from lakegate.llm.tokens import default_rank_path


def test_forward_sum_equals_the_sum_over_all_segmentations():
    pieces = {b"a": (0.3, 0.1), b"b": (0.2, 0.2), b"ab": (0.1, 0.05), b"ba": (0.05, 0.3), b"aba": (0.01, 0.02)}
    models, word = L.Models(("x", "y"), pieces), b"abaabab"
    sums = [0.0, 0.0]
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [word[a:b] for a, b in zip(ends, ends[1:])]
        if all(p in pieces for p in parts):
            sums = [s + math.prod(pieces[p][k] for p in parts) for k, s in enumerate(sums)]
    assert all(math.isclose(a, math.log(b)) for a, b in zip(L.word_log_likelihoods(word, models), sums))
    together = L._Words(SimpleNamespace(value=models))._log_likelihoods([word, word[::-1]])
    assert all(math.isclose(a, math.log(b)) for a, b in zip(together[0], sums))
    expected = L.expected_pieces(word, lambda p: pieces.get(p, (0,))[0])
    assert math.isclose(sum(len(p) * n for p, n in expected.items()), len(word))
    assert all(math.isfinite(x) for x in L.word_log_likelihoods(b"ab" * 5000, models))


def test_held_out_documents_are_recognised(spark, data_root):
    tables = f"{data_root}/odd"
    langs = {r.doc_id: (r.lang, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = L.document_languages(spark, tables).collect()
    assert len(rows) == len(langs)
    judged = [r for r in rows if r.held_out and all(langs[r.doc_id])]
    assert sum(r.lang_pred == langs[r.doc_id][0] for r in judged) >= 0.97 * len(judged)
    for r in rows:
        assert 0 <= r.score <= 1
        text = langs[r.doc_id][1]
        assert (r.lang_pred == L.UNKNOWN) == (text is None or not any(c.isalpha() for c in text))


def test_odd_texts_and_tables(spark, documents):
    rows = documents([None, "", "12 + 3 = 15 !", "the " * 60_000, "x" * 100_000])
    models = L.fit(documents(["the one and the other"]), default_rank_path())
    got = [tuple(r.language) for r in L.identify(rows.withColumnRenamed("lang", "language"), models).orderBy("doc_id").collect()]
    assert got == [("und", 0.0)] * 3 + [("en", 1.0)] * 2
    none = L.fit(rows.limit(0), default_rank_path())
    assert [tuple(r.language) for r in L.identify(documents(["the"]), none).collect()] == [("und", 0.0)]
