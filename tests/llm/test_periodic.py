import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakegate.llm.periodic import find_runs, longest_repetition, periodic_runs, recurring_passages, summarize_runs


def brute_force(words, least=6, times=4):
    """Every longest stretch of each period, by comparing words one period apart."""
    runs = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, times * period) and not any(s <= start and start + length <= s + n for s, n, _ in runs):
                runs[start, length, period] = None
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def invented(rng):
    """Words of few kinds with stretches that repeat 1 to 12 of them."""
    words = []
    while rng.random() < 0.85:
        part = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 12))]
        words += (part * 9)[:rng.randint(1, 8 * len(part))]
        words += [f"n{rng.randrange(9)}" for _ in range(rng.choice([0, 0, 1, 5]))]
    return words


@pytest.mark.parametrize("least, times", [(6, 4), (1, 2), (10, 3)])
def test_runs_agree_with_comparing_all_periods(least, times):
    rng = random.Random(times)
    texts = [invented(rng) for _ in range(500)] + [[rng.choice("ab") for _ in range(rng.randint(1, 40))] for _ in range(300)]
    for words in filter(None, texts):
        assert find_runs(np.array(words), least, times) == brute_force(words, least, times), words


def test_every_run_lies_in_a_recurring_passage(spark):
    rng = random.Random(3)
    texts = [" ".join(invented(rng)) for _ in range(700)]
    rows = spark.createDataFrame(enumerate(texts), "i int, text string").select("text", periodic_runs(F.col("text")).alias("found"))
    for text, (runs, collapsed) in rows.collect():
        words = text.split()
        expected = brute_force(words)
        assert [tuple(run) for run in runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_ordinary_text_has_no_passage_to_search():
    words = np.array([0, 1, 2, 3, 0, 4, 5, 1, 6, 7, 0, 8, 9, 1])
    assert recurring_passages(words, np.array([0]), 6, 4) == []


def test_odd_texts(spark):
    long = "so it goes on and " * 20_000
    rows = [(1, None, 1), (2, "", 1), (3, " \n ", 1), (4, "na na na\tna\nna na", 1), (4, "na na na\tna\nna na", 1), (None, "a a a", 1), (7, long, 1),
            (8, "x x x x x x y y y y y y", 1)]
    got = summarize_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [
        (1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None), (4, 1, 0, 6, 1, 6000), (4, 1, 0, 6, 1, 6000),
        (None, 0, None, None, None, None), (7, 1, 0, 100_000, 5, 20_000_000), (8, 2, 0, 6, 1, 6000)]
    assert summarize_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_most_periods_are_compared_exactly(spark):
    runs = "array(named_struct('start', 5L, 'length', 13L, 'period', 3L), named_struct('start', 9L, 'length', 26L, 'period', 6L), named_struct('start', 30L, 'length', 130L, 'period', 30L))"
    assert tuple(spark.range(1).select(longest_repetition(F.expr(runs)).alias("most")).first().most) == (5, 13, 3)
