import duckdb
from pyspark.sql import functions as F

from lakegate.functions import documents as D
from lakegate.plans import documents as plans

import brute

# Made-up documents for the test, one per lookup rule; section "s", key "k".
CASES = [
    ('{"s":{"k":"true"}}', "true", None),
    ('{"s":{"k":true}}', "true", None),
    ('{"s":{"k":2018}}', "2018", None),
    ('{"s":{"k":"04"}}', "04", None),
    ('{"s":{"k":04}}', "ERROR", None),
    ('{"s":{"k":1.50}}', "1.5", None),
    ('{"s":{"k":10.0}}', "10", None),
    ('{"s":{"k":""}}', "", None),
    ('{"s":{"k":" true"}}', " true", None),
    ('{"s":{"k":"noFound"}}', "noFound", None),
    ('{"s":{"k":null}}', "noFound", None),
    ('{"s":{}}', "noFound", None),
    ('{"s":{"K":1}}', "noFound", None),
    ('{"s":{"k":{"a":1}}}', "noFound", None),
    ('{"s":{"k":["b","a","b"]}}', "noFound", ["b", "a", "b"]),
    ('{"s":{"k":[1,true]}}', "noFound", ["1", "true"]),
    ('{"s":{"k":[]}}', "noFound", []),
    ('{"s":{"k":["a",null]}}', "noFound", None),
    ('{"s":{"k":[{"a":1}]}}', "noFound", None),
    ('{"s":{"k":[[1]]}}', "noFound", None),
    ('{"t":{}}', "ERROR", None),
    ('{"s":1}', "ERROR", None),
    ('{"s":[]}', "ERROR", None),
    ("{bad", "ERROR", None),
    ("﻿{\"s\":{\"k\":1}}", "ERROR", None),
    ('{"s":{"k":1,}}', "ERROR", None),
    ("s { k = 1 }", "ERROR", None),
    ('{"s":{"k":1}} trailing', "ERROR", None),
    ('{"s":{"k":1}}]', "ERROR", None),
    ('{"s":{"k":1}},{"s":{"k":2}}', "ERROR", None),
    ('{"s":{"k":1,"k":2}}', "ERROR", None),
    ('  \n{"s":{"k":7}}\t\n', "7", None),
    ("[1,2]", "ERROR", None),
    ('"text"', "ERROR", None),
    ("", "ERROR", None),
    (None, "ERROR", None),
]


def test_scalar_and_list_lookup_rules(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, body string")
    doc = D.parse_document(F.col("body"))
    rows = df.select(
        "i",
        D.extract_param(doc, "k", "s").alias("value"),
        D.section_error(doc, "s").alias("error"),
        D.extract_param_list(doc, "k", "s").alias("items"),
    ).collect()
    for row in sorted(rows):
        body, value, items = CASES[row.i]
        if value == "ERROR":
            assert row.error and row.value is None, body
        else:
            assert not row.error and row.value == value, body
        assert row.items == items, body


def test_miss_value_can_be_null(spark):
    df = spark.createDataFrame([('{"s":{"k":"noFound"}}',), ('{"s":{}}',)], "body string")
    doc = D.parse_document(F.col("body"))
    got = [r[0] for r in df.select(D.extract_param(doc, "k", "s", default=None)).collect()]
    assert got == ["noFound", None]


def test_dotted_names_and_root(spark):
    # Made-up document for the test.
    body = '{"landing":{"limits":{"max_files":40,"max_mb":[1]}},"ingest":{"SET_TIME_HOUR":"09"},"x":7}'
    df = spark.createDataFrame([(body,)], "body string")
    doc = D.parse_document(F.col("body"))
    row = df.select(
        D.extract_param(doc, "limits.max_files", "landing").alias("a"),
        D.extract_param(doc, "limits.max_mb", "landing").alias("b"),
        D.extract_param(doc, "limits.max_files.deeper", "landing").alias("c"),
        D.extract_param(doc, "ingest.SET_TIME_HOUR").alias("d"),
        D.extract_param(doc, "x.y").alias("e"),
        D.section_error(doc, None).alias("f"),
    ).first()
    assert tuple(row) == ("40", "noFound", "noFound", "09", "noFound", False)


def test_sample_document_in_json_form(spark):
    body = (
        '{"job": {"SET_TIME": "true", "SET_TIME_YEAR": 2018, "SET_TIME_MONTH": "04",'
        ' "SET_TIME_DAY": 10, "SET_TIME_HOUR": 19, "PROCESAMIENTO_MANUAL": "true"}}'
    )
    df = spark.createDataFrame([(body,)], "body string")
    doc = D.parse_document(F.col("body"))
    keys = ["SET_TIME", "SET_TIME_YEAR", "SET_TIME_MONTH", "SET_TIME_DAY", "SET_TIME_HOUR", "PROCESAMIENTO_MANUAL"]
    row = df.select(*[D.extract_param(doc, k, "job") for k in keys]).first()
    assert list(row) == ["true", "2018", "04", "10", "19", "true"]


def _bodies(tables_dir):
    return duckdb.sql(f"SELECT doc_id, body FROM '{tables_dir}/param_docs.parquet'").fetchall()


def test_extract_param_matches_plain_python(spark, sf001, odd_dir):
    for tables_dir in (sf001, odd_dir):
        got = {r.doc_id: (r.value, r.error) for r in plans.extract_param(spark, tables_dir).collect()}
        want = {doc_id: brute.extract_param(body, "SET_TIME_MONTH", "ingest") for doc_id, body in _bodies(tables_dir)}
        assert got == want


def test_extract_param_list_matches_plain_python(spark, sf001, odd_dir):
    for tables_dir in (sf001, odd_dir):
        got = {r.doc_id: (r.items, r.error) for r in plans.extract_param_list(spark, tables_dir).collect()}
        want = {}
        for doc_id, body in _bodies(tables_dir):
            items = brute.extract_param_list(body, "SOURCES", "ingest")
            want[doc_id] = (items, items is None)
        assert got == want


def test_intake_status_and_rerun(spark, sf001, scratch_dir):
    first = {r.doc_id: r.status for r in plans.param_doc_intake(spark, sf001, out_dir=scratch_dir).collect()}
    again = plans.param_doc_intake(spark, sf001, out_dir=scratch_dir).collect()
    assert len(again) == len(first)
    for doc_id, body in _bodies(sf001):
        doc = brute.parse_strict(body)
        if body is None:
            expected = "null"
        elif doc is None:
            expected = "malformed"
        elif "ingest" not in doc:
            expected = "no_ingest"
        elif not isinstance(doc["ingest"], dict):
            expected = "ingest_not_object"
        else:
            expected = "ok"
        assert first[doc_id] == expected


def test_value_changes_match_plain_python(spark, sf001):
    rows = duckdb.sql(f"SELECT doc_id, path, written_at, body FROM '{sf001}/param_docs.parquet'").fetchall()
    by_path = {}
    for doc_id, path, written_at, body in rows:
        doc = brute.parse_strict(body)
        if doc is None or not isinstance(doc.get("ingest"), dict):
            continue
        value, _ = brute.extract_param(body, "SET_TIME", "ingest")
        by_path.setdefault(path, []).append((written_at, doc_id, value))
    want = set()
    for versions in by_path.values():
        versions.sort()
        for prev, cur in zip(versions, versions[1:]):
            if prev[2] != cur[2]:
                want.add((cur[1], prev[2], cur[2]))
    got = {(r.doc_id, r.prev_value, r.value) for r in plans.param_value_changes(spark, sf001).collect()}
    assert got == want


def _leaves(value, prefix, out):
    for name, child in value.items():
        path = f"{prefix}.{name}" if prefix else name
        if isinstance(child, dict) and child:
            _leaves(child, path, out)
        elif isinstance(child, dict):
            out.add((path, "object"))
        elif isinstance(child, list):
            out.add((path, "list"))
        elif isinstance(child, bool):
            out.add((path, "boolean"))
        elif isinstance(child, str):
            out.add((path, "string"))
        elif child is None:
            out.add((path, "null"))
        else:
            out.add((path, "number"))


def test_key_catalog_matches_plain_python(spark, sf001):
    want = set()
    for doc_id, body in _bodies(sf001):
        doc = brute.parse_strict(body)
        if doc is None or not isinstance(doc.get("ingest"), dict):
            continue
        leaves = set()
        _leaves(doc, "", leaves)
        want |= {(doc_id, p, k) for p, k in leaves}
    got = {tuple(r) for r in plans.param_key_catalog(spark, sf001).collect()}
    assert got == want


def _physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_stay_in_the_jvm_without_shuffle(spark, sf001):
    for df in (
        plans.extract_param(spark, sf001),
        plans.extract_param_list(spark, sf001),
        plans.param_doc_sheet(spark, sf001),
    ):
        plan = _physical_plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan


def test_case_collisions_match_plain_python(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        spellings, ids = {}, {}
        for r in spark.read.parquet(f"{folder}/param_docs.parquet").select("doc_id", "body").collect():
            section = (brute.parse_strict(r.body) or {}).get("ingest")
            for name in section if isinstance(section, dict) else ():
                spellings.setdefault(name.lower(), set()).add(name)
                ids.setdefault(name.lower(), set()).add(r.doc_id)
        want = {name: (sorted(found), len(ids[name])) for name, found in spellings.items() if len(found) > 1}
        got = {r.lower_name: (r.spellings, r.n_docs) for r in plans.param_case_collisions(spark, folder).collect()}
        assert got == want and want
