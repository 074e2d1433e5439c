"""Stretches of a text that repeat the same words over and over.

A run is a longest stretch of words with a smallest period: words one period
apart are equal.  Every run holds a Lyndon word as long as its period, under the
order of words or its reverse.  Each longest Lyndon word is therefore extended to
both sides, as far as the words one period apart agree.  How far that is comes
from suffix trees of the words and of their reversal: the common prefix of two
suffixes ends at their lowest common ancestor.

Only passages whose words come back soon enough for a run are searched this way;
no run can lie outside of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents whose words are held as Python objects at a time.
_SLICE = 500

Run = tuple[int, int, int]  # first word, length, period


def _suffix_tree(text: list[int], width: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's suffix tree of numbers below ``width``, the last of them unique.

    Returns where the label of each node's edge starts and ends in the text, and
    the children: node times width plus first number leads to the child.
    """
    n = len(text)
    start, end, link, children = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, number in enumerate(text):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                size = min(end[child], i + 1) - start[child]
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                middle = start[child] + length
                if text[middle] == number:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(start)
                start += [start[child], i]
                end += [middle, n]
                link += [0, 0]
                start[child] = middle
                children[key] = split
                children[split * width + text[middle]] = child
                children[split * width + number] = split + 1
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, children


def _common_prefixes(text: list[int], width: int) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Ranks of all suffixes, and a function for common prefixes of pairs of them.

    The tour of the tree from one leaf to the next turns at their lowest common
    ancestor.  Its depth is the lowest of all turns between two leaves, and a
    table of the lowest in every 1, 2, 4, ... turns gives that at once.
    """
    start, end, children = _suffix_tree(text, width)
    keys = np.fromiter(children, "i8", len(children))
    order = np.argsort(keys)
    child = np.fromiter(children.values(), "i8", len(children))[order].tolist()
    first = np.searchsorted(keys[order], np.arange(len(start) + 1, dtype="i8") * width).tolist()
    n = len(text)
    ranks, turns = np.zeros(n, "i8"), np.zeros(n, "i4")
    leaf, turn, stack = 0, 0, [(0, 0)]
    while stack:
        node, depth = stack.pop()
        if turn is None:
            turn = depth
        depth += end[node] - start[node]
        if first[node] < first[node + 1]:
            stack.extend((below, depth) for below in reversed(child[first[node]:first[node + 1]]))
        else:
            ranks[n - depth], turns[leaf] = leaf, turn
            leaf, turn = leaf + 1, None
    table = [turns]
    while 2 << len(table) - 1 <= n:
        half = 1 << len(table) - 1
        last = table[-1]
        table.append(np.minimum(last, np.append(last[half:], last[-half:])))
    table = np.array(table)

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = ranks[a], ranks[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype("f8"))[1] - 1
        return np.minimum(table[level, low], table[level, high - (1 << level.astype("i8"))])

    return ranks, common


def _next_lower(values: list[int]) -> np.ndarray:
    """Place of the next lower value after each one, or -1."""
    found, stack = np.full(len(values), -1, "i8"), []
    for i in range(len(values) - 1, -1, -1):
        value = values[i]
        while stack and values[stack[-1]] > value:
            stack.pop()
        if stack:
            found[i] = stack[-1]
        stack.append(i)
    return found


def find_runs(words: np.ndarray, least: int, times: int) -> list[Run]:
    """Runs of at least ``least`` words and ``times`` periods, by start and period."""
    _, numbers = np.unique(words, return_inverse=True)
    numbers, n = numbers + 1, len(numbers)
    width = int(numbers.max(initial=0)) + 1
    ranks, after = _common_prefixes([*numbers.tolist(), 0], width)
    _, before = _common_prefixes([*numbers[::-1].tolist(), 0], width)
    found = set()
    for order in (ranks, -ranks):
        ends = _next_lower(order.tolist())[:n]
        roots = np.flatnonzero(ends > 0)
        ends = ends[roots]
        starts = roots - before(n - roots, n - ends)
        lengths = ends + after(roots, ends) - starts
        periods = ends - roots
        long = lengths >= np.maximum(least, times * periods)
        found.update(zip(starts[long].tolist(), lengths[long].tolist(), periods[long].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def recurring_passages(words: np.ndarray, firsts: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Passages outside of which no run lies.

    ``words`` are the numbers of the words of several texts, which begin at
    ``firsts``.  All words of a run but those of its first period were seen at
    most a period before.  So for periods up to 1, 2, 4, ... words, the
    passages are the stretches of such words that are long enough, with the
    period before them.
    """
    order = np.argsort(words, kind="stable")
    back = np.full(len(words), len(words) + 1, "i8")
    same = words[order[1:]] == words[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    origin = np.repeat(firsts, np.diff(np.append(firsts, len(words))))
    back[np.arange(len(words)) - back < origin] = len(words) + 1
    longest = int(np.diff(np.append(firsts, len(words))).max(initial=0))
    passages, most = [], 1
    while times * (most // 2 + 1) <= longest:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], back <= most, [False]]).astype("i1")))
        begin, end = edges[::2], edges[1::2]
        enough = end - begin >= max(least - most, (times - 1) * (most // 2 + 1))
        begin, end = begin[enough], end[enough]
        passages += zip(np.maximum(begin - most, origin[begin]).tolist(), end.tolist())
        most *= 2
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(passages):
        if merged and begin < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged


def _search(texts: pa.Array, least: int, times: int) -> pa.Array:
    """Runs and collapsed text of every text."""
    runs: list[list[Run]] = []
    collapsed: list[bytes] = []
    for at in range(0, len(texts), _SLICE):
        words = [(text or b"").split() for text in texts.slice(at, _SLICE).cast(pa.binary()).to_pylist()]
        number_of: dict[bytes, int] = {}
        numbers = np.array([number_of.setdefault(word, len(number_of)) for text in words for word in text], "i8")
        firsts = np.cumsum([0, *map(len, words[:-1])])
        found: list[list[Run]] = [[] for _ in words]
        for begin, end in recurring_passages(numbers, firsts, least, times):
            text = int(np.searchsorted(firsts, begin, "right")) - 1
            found[text] += [(begin - int(firsts[text]) + start, length, period)
                            for start, length, period in find_runs(numbers[begin:end], least, times)]
        for text, some in zip(words, found):
            drop = np.zeros(len(text), bool)
            for start, length, period in some:
                drop[start + period:start + length] = True
            collapsed.append(b" ".join([word for word, gone in zip(text, drop.tolist()) if not gone] if some else text))
        runs += found
    fields = [pa.array([run[k] for some in runs for run in some], pa.int64()) for k in range(3)]
    flat = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), flat)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])


def periodic_runs(text: Column, least: int = 6, times: int = 4) -> Column:
    """Runs of a text's words, and the text with each run cut to one period.

    ``runs`` lists the first word (from 0), length and smallest period of every
    run of at least ``least`` words and ``times`` periods (2 or more), by start
    and then period.  ``collapsed`` joins by one space the words that no run
    holds beyond its first period.  Words are parted by ASCII white space and
    compared as they are.  Null and empty texts have no words and no runs.
    """

    def search(texts: pa.Array) -> pa.Array:
        return _search(texts, least, times)

    return F.arrow_udf(search, "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")(text)


def longest_repetition(runs: Column) -> Column:
    """The run with most periods, compared exactly; the first of equal ones, null if none."""
    more = lambda a, b: a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"])
    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda a, b: F.when(more(a, b), b).otherwise(a))


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Runs of every document: their number, the one with most periods, and
    digests of the list of runs and of the collapsed text.

    Every row of ``documents`` gives one row, repeated ones too; columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    found = found.withColumn("most", longest_repetition(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
