import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.llm import tokens as T


@pytest.fixture(scope="module")
def ranks():
    return T.load_ranks(T.default_rank_path())


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("same", pat_str=T.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(text, ranks):
    return [i for piece in T._split(text) for i in T.encode_piece(piece.encode(), ranks)]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("abest' \n\t\u00a0é٣!", max_size=200))
def test_ids_equal_those_of_tiktoken(ranks, reference, text):
    assert encode(text, ranks) == reference.encode_ordinary(text)


def test_an_endless_word_is_merged_as_tiktoken_does(ranks, reference):
    text = "ababcab" * 4000
    assert encode(text, ranks) == reference.encode_ordinary(text)


def test_round_trip_of_odd_texts(spark, documents, reference):
    texts = ["", None, " ", "a", "Straße  \n\n 12,5 €", "👩‍👩‍👧 x\u0000y", "word " * 5000, "word " * 5000]
    rows = documents(texts).withColumnRenamed("lang", "ids")
    tokenizer = T.Tokenizer(spark, T.default_rank_path())
    encoded = T.encode_documents(rows)
    got = encoded.select("doc_id", "ids", tokenizer.decode(encoded.ids).alias("back")).orderBy("doc_id").collect()
    assert [bytes(r.back).decode() for r in got] == [t or "" for t in texts]
    assert [r.ids for r in got] == [reference.encode_ordinary(t or "") for t in texts]
    assert T.encode_documents(rows.limit(0)).count() == 0


def test_digests_of_every_document(spark, data_root, reference):
    tables = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    rows = T.document_token_digests(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids)).encode()), sha(texts[r.doc_id].encode()))


def test_pieces_merged_together_equal_those_merged_alone(ranks):
    rng = random.Random(2)
    merges = T.find_merges(ranks)
    for size in (2, 3, 8, 17, 64):
        pieces = [bytes(rng.choices(b"abenrst \xc3\xa9\xd0\xb8\x00", k=rng.randint(2, size))) for _ in range(800)]
        pieces = [piece for piece in pieces if piece not in ranks]
        assert [np.frombuffer(p, "<i4").tolist() for p in T.encode_short_pieces(pieces, merges)] == [T.encode_piece(p, ranks) for p in pieces]
