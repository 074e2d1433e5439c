import datetime as dt
import json
import os

import duckdb
import pytest

from lakegate.functions.paths import DEFAULT_FS
from lakegate.plans import landing

ROOT = f"{DEFAULT_FS}/data/landing"

# States of every key by windows over the key alone, over the typed ``lines``.
KEY_HISTORY_SQL = """
WITH c AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY record_key, event_time ORDER BY encode(file_path) DESC, line_no DESC) = 1
), o AS (
    SELECT *, lag(event_time) OVER w IS NULL OR (site, qty, amount) IS DISTINCT FROM
              (lag(site) OVER w, lag(qty) OVER w, lag(amount) OVER w) AS opens
    FROM c WINDOW w AS (PARTITION BY record_key ORDER BY event_time)
), s AS (
    SELECT *, sum(opens::int) OVER (PARTITION BY record_key ORDER BY event_time) AS state FROM o
), g AS (
    SELECT record_key, state, min(event_time) AS valid_from, arg_min(site, event_time) AS site,
           arg_min(qty, event_time) AS qty, arg_min(amount, event_time) AS amount, count(*) AS n_rows
    FROM s GROUP BY ALL
)
SELECT record_key, valid_from, lead(valid_from) OVER (PARTITION BY record_key ORDER BY valid_from) AS valid_to,
       site, qty, amount, n_rows
FROM g
"""


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_key_history_matches_windows_over_each_key(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    lines = landing._typed(spark, folder).toPandas()
    want = duckdb.sql(KEY_HISTORY_SQL).df()
    got = landing.record_key_history(spark, folder).toPandas()
    order = ["record_key", "valid_from"]
    want, got = (df.astype({"valid_from": "datetime64[us]", "valid_to": "datetime64[us]"}).sort_values(order, ignore_index=True)
                 for df in (want, got))
    assert len(lines) and len(got) == len(want)
    assert got.equals(want.astype(got.dtypes.to_dict()))


@pytest.fixture
def lake(spark, scratch_dir):
    """Requests, documents, listing and lines made up for the test."""
    at = dt.datetime(2026, 3, 1, 9, 30, tzinfo=dt.timezone.utc)
    docs = {
        "a": {"LANDING_FOLDER": "/data/landing//a", "TARGET_TABLE": "db.x=1"},
        "b": {"LANDING_FOLDER": f"{ROOT}/b", "TARGET_TABLE": "db.x=1"},
        "untargeted": {"LANDING_FOLDER": f"{ROOT}/b", "TARGET_TABLE": ""},
        "empty": {"LANDING_FOLDER": f"{ROOT}/nothing", "TARGET_TABLE": "t"},
        "homeless": {"TARGET_TABLE": "t"},
    }
    _write(spark, scratch_dir, "param_docs", [(i, p, at, json.dumps({"ingest": d})) for i, (p, d) in enumerate(docs.items())],
           "doc_id long, path string, written_at timestamp, body string")
    asked = ["a", "a", "b", "untargeted", "empty", "homeless", "missing"]
    _write(spark, scratch_dir, "run_requests", [(i, p, 1, [p, "ingest"], at) for i, p in enumerate(asked)] + [(7, "x", 1, None, at)],
           "request_id long, run_key string, attempt int, args array<string>, requested_at timestamp")
    hour = "dt=2026-03-01/hh=09"
    paths = [f"{ROOT}/{feed}/{hour}/{name}" for feed in "abc" for name in ("1.csv", "_SUCCESS")]
    _write(spark, scratch_dir, "landing_entries", [(p, 5, at, False, at) for p in paths],
           "path string, size_bytes long, modified_at timestamp, is_dir boolean, listed_at timestamp")
    good = "k;s;1;2.5;2026-03-01T09:00:00"
    lines = [(f"{ROOT}/{feed}/{hour}/1.csv", n, good) for feed in "abc" for n in (1, 2)]
    lines += [(f"{ROOT}/a/{hour}/1.csv", 3, "bad"), (f"{ROOT}/a/{hour}/below/1.csv", 1, good), (f"{ROOT}/c/{hour}/2.csv", 1, "bad")]
    _write(spark, scratch_dir, "landing_lines", lines, LINES)
    return scratch_dir


LINES = "file_path string, line_no int, line string"
