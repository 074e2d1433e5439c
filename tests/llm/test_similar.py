import random
import re

import pytest

from lakegate.llm.components import connected_components
from lakegate.llm.similar import document_groups, link_documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_force(texts, size, percent):
    """Smallest reachable id of every document, by comparing all pairs."""
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    sets = {i: shingles(t, size) for i, t in texts.items()}
    ids = sorted(texts, key=lambda i: len(sets[i]))
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def invented(rng, n):
    return [rng.choice(["the", "of", "and", *(f"w{k}" for k in range(300))]) for _ in range(n)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_agree_with_comparing_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "a b c a b c", "x y z q"]
    for _ in range(12):  # families whose members drift apart word by word
        base = invented(rng, rng.choice([8, 30, 60, 200]))
        for _ in range(14):
            texts.append(" ".join(base))
            if rng.random() < 0.7:
                base = list(base)
                base[rng.choice([0, 1, -1, -2, rng.randrange(len(base))])] = f"n{rng.random()}"
    shared = invented(rng, 40)
    texts += [" ".join(shared + invented(rng, rng.choice([2, 4, 40]))) for _ in range(40)]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, signature int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(rows, size, percent).collect()}
    assert got == brute_force(texts, size, percent)


def test_every_document_has_its_group(spark, data_root):
    tables = f"{data_root}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = document_groups(spark, tables).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, 3, 90)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    text = "some words that are here twice"
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text), (None, None), (None, "alone")], "doc_id long, text string")
    got = sorted((tuple(r) for r in link_documents(rows).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (9, 2, 7), (None, 0, None), (None, 1, None)], key=str)
    assert link_documents(rows.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(3, 3), (8, 2), (2, 8)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, *range(200, 260)]}, 2: 2, 8: 2}
