"""Allow and block lists for page urls, matched through a trie.

An entry names a host and the start of a path.  It fits its host and every
subdomain.  The trie is keyed by host labels from the right and then by path
segments; the deepest entry that fits decides: more host labels first, then
the longer path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


class Entry(NamedTuple):
    host: str
    path: str
    verdict: str


#: The list that the page job applies.
PAGE_ENTRIES = (
    Entry("com", "/", ALLOW),
    Entry("example.com", "/en/", BLOCK),
    Entry("www.example.com", "/en/", ALLOW),
    Entry("net", "/es/", BLOCK),
    Entry("net", "/fr/", BLOCK),
)

_SEGMENT = re.compile(r"[^/]*/|[^/]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class _Node:
    """A trie node: children by label or whole segment, path starts that end
    inside a segment, and the entry that ends here."""

    __slots__ = ("children", "paths", "starts", "entry")

    def __init__(self):
        self.children: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.starts: dict[str, Entry] = {}
        self.entry: Entry | None = None


def _stricter(old: Entry | None, new: Entry) -> Entry:
    return old if old and old.verdict == BLOCK else new


def build_trie(entries: Iterable[Entry]) -> _Node:
    """The trie of a list of entries; of two for one place, the block wins."""
    root = _Node()
    for entry in entries:
        node = root
        for label in reversed(entry.host.lower().split(".")):
            node = node.children.setdefault(label, _Node())
        if node.paths is None:
            node.paths = _Node()
        node = node.paths
        segments = _SEGMENT.findall(entry.path)
        start = segments.pop() if segments and not segments[-1].endswith("/") else None
        for segment in segments:
            node = node.children.setdefault(segment, _Node())
        if start is None:
            node.entry = _stricter(node.entry, entry)
        else:
            node.starts[start] = _stricter(node.starts.get(start), entry)
    return root


def _match_path(node: _Node, path: str) -> Entry | None:
    found = node.entry
    for segment in _SEGMENT.findall(path):
        if node.starts:
            fits = [s for s in node.starts if segment.startswith(s)]
            if fits:
                found = node.starts[max(fits, key=len)]
        node = node.children.get(segment)
        if node is None:
            break
        found = node.entry or found
    return found


def match(trie: _Node, host: str, path: str) -> Entry | None:
    """The deepest entry that fits a host and path, or None."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        if node.paths is not None:
            found = _match_path(node.paths, path) or found
    return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty as for the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, entries: Iterable[Entry], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Host, path, deciding entry and verdict of every row's url.

    Returns the columns of ``pages`` with a struct column ``url_verdict``
    (host, path, rule, verdict), which replaces one of that name.  A url that
    no entry fits, null and malformed ones included, gets a null rule and the
    ``default`` verdict.  The entries are a list in the caller's memory, so
    the broadcast trie is no larger than what the caller holds.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(entries))

    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [match(trie.value, h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays(
            [
                pa.array([e and e.host + e.path for e in found], pa.string()),
                pa.array([e.verdict if e else default for e in found], pa.string()),
            ],
            names=["rule", "verdict"],
        )

    judged = F.arrow_udf(judge, "rule string, verdict string")(url_host(F.col(url)), url_path(F.col(url)))
    verdict = F.struct(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                       judged["rule"].alias("rule"), judged["verdict"].alias("verdict"))
    return pages.withColumn("url_verdict", verdict)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page, with the entry that decided it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_ENTRIES).select("page_id", "url_verdict.*")
