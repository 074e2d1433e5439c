"""Jobs that compare many rows with each other, against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from lakegate.functions import paths as P
from lakegate.operators import conflicts, records, sketches
from lakegate.plans import documents, landing, listing

TABLES = ["sf0.01", "odd"]
START = dt.datetime(2026, 3, 1)


def naive_conflicts(versions):
    """(folder, from, to, tables) from (doc_id, path, written_at, folder, table)."""
    spans, by_path = defaultdict(list), defaultdict(list)
    for doc_id, path, at, folder, table in versions:
        by_path[path].append((at, doc_id, folder, table))
    for rows in by_path.values():
        rows.sort(key=lambda r: r[:2])
        for (at, _, folder, table), after in zip(rows, [*(r[0] for r in rows[1:]), dt.datetime.max]):
            if folder and table and at < after:
                spans[folder].append((at, after, table))
    found = []
    for folder, rows in spans.items():
        cuts, last = sorted({t for a, b, _ in rows for t in (a, b)}), None
        for a, b in zip(cuts, cuts[1:]):
            tables = sorted({t for x, y, t in rows if x <= a < y}, key=str.encode)
            if len(tables) > 1 and last and last[2] == a and last[3] == tables:
                last[2] = b
            elif len(tables) > 1:
                found.append(last := [folder, a, b, tables])
    return sorted((f, a, None if b == dt.datetime.max else b, t) for f, a, b, t in found)


@pytest.mark.parametrize("name", TABLES)
def test_target_conflicts_of_the_tables(spark, data_root, name):
    tables = f"{data_root}/{name}"
    lookup = lambda key: {r.doc_id: r.value for r in documents.extract_param(spark, tables, key).collect()}
    targets = lookup("TARGET_TABLE")
    folders = documents.extract_param(spark, tables, "LANDING_FOLDER").select("doc_id", P.normalize_folder(F.col("value")).alias("value"))
    folders = {r.doc_id: r.value for r in folders.collect()}
    real = lambda value: None if value == "noFound" else value
    versions = [(r.doc_id, r.path, r.written_at, real(folders[r.doc_id]), real(targets[r.doc_id]))
                for r in spark.read.parquet(f"{tables}/param_docs.parquet").select("doc_id", "path", "written_at").collect()]
    assert sorted(tuple(r) for r in documents.target_table_conflicts(spark, tables).collect()) == naive_conflicts(versions)


def test_target_conflicts_join_days_and_end_with_unreadable_documents(spark):
    # Made-up documents for the test: two paths, one of which turns unreadable.
    body = lambda table: f'{{"ingest": {{"TARGET_TABLE": "{table}", "LANDING_FOLDER": "/in//x/"}}}}'
    day = lambda n: START + dt.timedelta(days=n)
    rows = [(1, "a", day(0), body("t1")), (2, "b", day(2.5), body("t2")), (3, "a", day(6), body("t1")), (4, "b", day(9), "{broken"),
            (5, "c", day(12), body("T1")), (6, "c", day(12), body("t1")), (7, "d", day(20), body("t0"))]
    docs = spark.createDataFrame(rows, "doc_id long, path string, written_at timestamp, body string")
    got = conflicts.target_conflicts(documents.docs_ops.with_document(docs)).orderBy("valid_from").collect()
    assert [tuple(r) for r in got] == [(P.DEFAULT_FS + "/in/x", day(2.5), day(9), ["t1", "t2"]), (P.DEFAULT_FS + "/in/x", day(20), None, ["t0", "t1"])]


@pytest.mark.parametrize("name", TABLES)
def test_volume_anomalies(spark, data_root, name):
    tables = f"{data_root}/{name}"
    volumes = defaultdict(dict)
    for r in listing.folder_bytes_rollup(spark, tables).where("hh is not null").collect():
        volumes[r.feed, r.hh][r.dt] = r.total_bytes
    expected = {}
    for (feed, hh), days in volumes.items():
        for day, total in days.items():
            others = [n for other, n in days.items() if other != day]
            if len(others) >= 3:
                usual = median(others)
                spread = median(abs(n - usual) for n in others)
                if abs(total - usual) > 5 * spread:
                    expected[feed, day, hh] = (total, usual, spread, len(others))
    rows = listing.feed_volume_anomalies(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {(r.feed, r.dt, r.hh): tuple(r)[3:] for r in rows} == expected


def naive_bursts(rows):
    """Bursts from (path, request_id, requested_at, attempt, run_key, status)."""
    by_path, found = defaultdict(list), {}
    for row in rows:
        by_path[row[0]].append(row)
    for path, asked in by_path.items():
        asked.sort(key=lambda r: r[2])
        bursts = []
        for row in asked:
            if bursts and row[2] - bursts[-1][-1][2] < dt.timedelta(hours=1):
                bursts[-1].append(row)
            else:
                bursts.append([row])
        for b in bursts:
            retries = sum(r[3] > 1 for r in b)
            if path is not None and len(b) > 1 and retries:
                found[path, b[0][2]] = (b[-1][2], len(b), retries, len({r[4] for r in b}), sum(r[5] != "ok" for r in b))
    return found


@pytest.mark.parametrize("name", TABLES)
def test_line_templates(spark, data_root, name):
    tables = f"{data_root}/{name}"
    lines = [(r.reason, r.file_path, (r.line[:-1] if r.line.endswith("\r") else r.line).split(";")) for r in landing.landing_bad_lines(spark, tables).collect()]
    groups = Counter((reason, len(fields)) for reason, _, fields in lines)
    texts = Counter((reason, len(fields), at, text) for reason, _, fields in lines for at, text in enumerate(fields))
    counts, files = Counter(), defaultdict(set)
    for reason, path, fields in lines:
        n = len(fields)
        fixed = [text if (k := texts[reason, n, at, text]) >= 10 and 100 * k >= groups[reason, n] else "<*>" for at, text in enumerate(fields)]
        counts[reason, ";".join(fixed)] += 1
        files[reason, ";".join(fixed)].add(path)
    rows = landing.landing_bad_line_templates(spark, tables).collect()
    assert len(rows) == len(counts)
    assert {(r.reason, r.template): (r.n_lines, r.n_files) for r in rows} == {k: (n, len(files[k])) for k, n in counts.items()}


def test_span_key_counts(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    keys = defaultdict(set)
    for r in records.good_rows(records.classify(spark.read.parquet(f"{tables}/landing_lines.parquet"))).select("dt", "record_key").distinct().collect():
        keys[r.dt].add(r.record_key)
    folder = f"{scratch_dir}/keys"
    rows = landing.landing_span_key_counts(spark, tables, folder).collect()
    assert len(rows) == len(keys) * (len(keys) + 1) // 2
    for r in rows:
        exact = len(set().union(*(k for day, k in keys.items() if r.first_day <= day <= r.last_day)))
        assert math.isclose(r.approx_keys, exact, rel_tol=0.05)


def test_late_lines_change_only_the_summary_of_their_day(spark, scratch_dir):
    folder = f"{scratch_dir}/keys"
    typed = lambda *rows: spark.createDataFrame([(START.date() + dt.timedelta(days=d), f"k{k}") for d, ks in rows for k in ks], "dt date, record_key string")
    sketches.add_to_key_sketches(typed((0, range(100)), (1, range(50, 150))), folder)
    before = {r.dt: bytes(r["keys"]) for r in spark.read.parquet(folder).collect()}
    for _ in range(2):
        sketches.add_to_key_sketches(typed((1, range(140, 200))), folder)
    after = {r.dt: bytes(r["keys"]) for r in spark.read.parquet(folder).collect()}
    assert [day for day in before if before[day] != after[day]] == [START.date() + dt.timedelta(days=1)]
    assert sorted(round(r.approx_keys / 10) * 10 for r in sketches.span_key_counts(spark, folder).collect()) == [100, 150, 200]
