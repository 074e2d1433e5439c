"""Secrets in texts: fixed patterns, and strings that look drawn at random.

The patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Other long strings are judged by two Markov models of
neighbouring characters, one of random strings and one of ordinary words and
identifiers: a string whose mean log-likelihood ratio favours the first is a
secret.  All of it runs on Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.sampling import hash_sample
from lakegate.sources.tables import read_table

#: Documents whose words train the model of ordinary strings, about.
TRAINING_DOCUMENTS = 4_000
#: Mean log-likelihood ratio a pair of characters from which a string is random.
LEAST_RATIO = 1.0
REPLACEMENT = "[SECRET]"

_STRETCH = 20
_STRING = rf"[A-Za-z0-9+/_=-]{{{_STRETCH},}}"
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_CODES = 128
_CHUNK = 256
_NO_SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


class Kind(NamedTuple):
    """A kind of secret: its pattern, and which matches of it count."""

    name: str
    pattern: str
    counts: Callable[[Column], Column]


BASE_KINDS = (
    Kind("assign", _ASSIGN, lambda value: F.length(F.regexp_extract(value, _ASSIGN, 1)) >= 12),
    Kind("access", r"AKIA[A-Z0-9]+", lambda value: F.length(value) >= 18),
    Kind("hex", r"[0-9a-f]{16,}", lambda value: F.lit(True)),
)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _pairs(value: Column) -> Column:
    """Numbers that stand for each two neighbouring characters of a string."""
    return _bind(F.transform(_characters(value), lambda c: F.ascii(c) % _CODES), lambda codes: F.zip_with(
        F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, 2, F.greatest(F.size(codes), F.lit(1))),
        lambda a, b: a * _CODES + b))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, random to ordinary.

    ``samples`` has ``value`` (a string) and ``is_random``.  A character's
    followers share its probability; unseen pairs count a half.  What reaches
    the driver is one count for each pair and label.
    """
    pairs = samples.where("value is not null").select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {True: [0.5] * _CODES ** 2, False: [0.5] * _CODES ** 2}
    for row in pairs.groupBy("is_random", "pair").count().collect():
        counts[row["is_random"]][row["pair"]] += row["count"]

    def logs(table: list[float]) -> list[float]:
        rows = [table[a * _CODES:(a + 1) * _CODES] for a in range(_CODES)]
        return [math.log(n / sum(row)) for row in rows for n in row]

    return [random - ordinary for random, ordinary in zip(logs(counts[True]), logs(counts[False]))]


def random_strings(ratios: list[float]) -> Kind:
    """The kind of strings that the trained models take for random, as a whole or
    in any stretch of ``_STRETCH`` characters: a path or name before a secret
    does not hide it."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    ratios_of = lambda value: F.transform(_pairs(value), lambda pair: F.get(table, pair))
    is_random = lambda scores: F.aggregate(
        scores, F.lit(0.0), lambda total, score: total + score) / F.greatest(F.size(scores), F.lit(1)) >= LEAST_RATIO
    starts = lambda scores: F.sequence(F.lit(1), F.greatest(F.size(scores) - _STRETCH + 2, F.lit(1)))
    return Kind("random", _STRING, lambda value: _bind(ratios_of(value), lambda scores: is_random(scores) | F.exists(
        starts(scores), lambda start: is_random(F.slice(scores, start, F.lit(_STRETCH - 1))))))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Strings known to be random or ordinary, from rows of ``doc_id`` and ``text``.

    Digests of the ids, written in hexadecimal, base 64 and capitals with
    digits, are the random ones.  The words of the texts that no pattern of a
    secret covers are the ordinary ones.
    """
    digest = F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), F.lit("random")), 256)
    digests = F.array(digest, F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "abcdefghijklmnopqrstuvwxyz+/=", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234"),
                      F.translate(digest, "0123456789abcdef", "q7Zk2XwP9vLm4RtB"))
    random = documents.select(F.explode(digests).alias("value"), F.lit(True).alias("is_random"))
    words = F.regexp_extract_all(redact_column(F.coalesce("text", F.lit("")), BASE_KINDS), F.lit(r"[A-Za-z0-9+/_=-]{2,}"), F.lit(0))
    return random.union(documents.select(F.explode(words).alias("value"), F.lit(False).alias("is_random")))


def match_spans(text: Column, kind: Kind) -> Column:
    """Matches of a kind that count, as structs of start, end and value.

    Positions are code points from 0, the end exclusive.  They are sums over
    the lengths of the matches and of the text between them, taken in chunks
    so that many matches in one text stay cheap.
    """
    lengths = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).cast("long").alias("gap"), F.coalesce(F.length(value), F.lit(0)).cast("long").alias("size"), value.alias("value")))
    chunks = _bind(lengths, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _CHUNK).cast("int")), lambda i: F.slice(all_, i * _CHUNK + 1, F.lit(_CHUNK))))

    def place(chunk: Column, offset: Column) -> Column:
        start = F.struct(offset.alias("at"), F.array().cast(_NO_SPANS).alias("spans"))
        step = lambda done, m: F.struct(
            (done["at"] + m["gap"] + m["size"]).alias("at"),
            F.concat(done["spans"], F.array(F.struct((done["at"] + m["gap"]).alias("start"), (done["at"] + m["gap"] + m["size"]).alias("end"), m["value"].alias("value")))).alias("spans"))
        return F.aggregate(chunk, start, step, lambda done: done["spans"])

    def all_spans(chunks: Column) -> Column:
        sizes = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0).cast("long"), lambda n, m: n + m["gap"] + m["size"]))
        offsets = F.aggregate(sizes, F.array(F.lit(0).cast("long")), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        return F.flatten(F.zip_with(chunks, _bind(offsets, lambda o: F.slice(o, F.lit(1), F.size(o) - 1)), place))

    found = F.filter(_bind(chunks, all_spans), lambda m: m["value"].isNotNull() & kind.counts(m["value"]))
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast(_NO_SPANS))


def _redactor(kind: Kind) -> Callable[[Column], Column]:
    replaced = lambda gap, value: F.concat(
        gap, F.when(value.isNull(), "").when(kind.counts(value), REPLACEMENT).otherwise(value))
    parts = lambda text: F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), replaced)
    return lambda text: F.when(text.rlike(kind.pattern), F.array_join(parts(text), "")).otherwise(text)


def redact_column(text: Column, kinds: tuple[Kind, ...]) -> Column:
    """The text with every secret of the kinds replaced, one kind after the other."""
    for kind in kinds:
        text = _bind(text, _redactor(kind))
    return text


def redact(documents: DataFrame, kinds: tuple[Kind, ...], text: str = "text") -> DataFrame:
    """The documents with :func:`redact_column` applied to their text."""
    others = [name for name in documents.columns if name != text]
    # A one-row generator keeps later Python functions from being merged into the replacement.
    clean = F.inline(F.array(F.struct(redact_column(F.col(text), kinds).alias(text))))
    return documents.select(*others, clean).select(*documents.columns)


def fit(documents: DataFrame) -> Kind:
    """The kind of random strings, trained on about ``TRAINING_DOCUMENTS`` rows."""
    rows = documents.select("doc_id", "text")
    return random_strings(train(labelled_samples(hash_sample(rows, "doc_id", TRAINING_DOCUMENTS, rows.count()))))


def find_secrets(documents: DataFrame, kinds: tuple[Kind, ...], text: str = "text") -> DataFrame:
    """The documents with an array column ``secrets`` (start, kind, end, name),
    which replaces one of that name: sorted by start, then by the order of the
    kinds.  Matches of one kind don't overlap, those of two kinds may.  Null
    and empty texts have none."""
    body = F.coalesce(F.col(text), F.lit(""))

    def spans_of(order: int, kind: Kind) -> Column:
        return F.transform(match_spans(body, kind), lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("kind"), m["end"].alias("end"), F.lit(kind.name).alias("name")))

    spans = [spans_of(order, kind) for order, kind in enumerate(kinds)]
    kept = [name for name in documents.columns if name != "secrets"]
    # A one-row generator keeps filters on the spans from being copied below it.
    return documents.select(*kept, F.inline(F.array(F.struct(F.sort_array(F.concat(*spans)).alias("secrets")))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of their spans and
    all spans, those of random strings included."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, (*BASE_KINDS, fit(documents)))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{kind.name}") for k, kind in enumerate(BASE_KINDS)),
        F.sha2(write(F.filter("secrets", lambda s: s["kind"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        write(F.col("secrets")).alias("spans"))
