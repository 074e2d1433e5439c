import datetime as dt

from lakegate.functions import paths as P
from lakegate.streaming import markers

START = dt.datetime(2026, 3, 2)
ENTRY = "path string, size_bytes long, modified_at timestamp, is_dir boolean, listed_at timestamp"
FOLDER = P.DEFAULT_FS + "/data/landing/x/dt=2026-03-02/hh="


def at(hours):
    return START + dt.timedelta(hours=hours)


def test_alerts_are_raised_by_the_clock_and_cleared_once(spark, scratch_dir):
    # Made-up listing rows for the test, which arrive in three pieces.
    watch = spark.createDataFrame([(FOLDER + hh, at(int(hh))) for hh in ("00", "01", "02", "09")] + [(FOLDER + "01//", at(1)), (None, at(0))],
                                  "folder string, due_hour timestamp")
    source, out = f"{scratch_dir}/entries", f"{scratch_dir}/out"
    row = lambda hh, name, hours: (FOLDER + hh + "/" + name, 1, at(hours), False, at(hours))
    pieces = [[row("00", "_SUCCESS", 0.5), row("05", "a.csv", 2.5)], [row("01", "_SUCCESS", 2.6), row("01", "_SUCCESS", 2.7)], [row("05", "b.csv", 4)]]
    seen = []
    for piece in pieces:
        entries = spark.createDataFrame(piece, ENTRY)
        entries.write.mode("append").parquet(source)
        for _ in range(2):  # nothing new the second time
            markers.run_alerts(spark, watch, (source, entries.schema), out)
        seen.append(sorted((r.folder[-2:], r.alert_at, r.cleared_at) for r in markers.read_alerts(spark, out).collect()))
    assert seen == [[("01", at(2), None)], [("01", at(2), at(2.6))], [("01", at(2), at(2.6)), ("02", at(3), None)]]


def test_waits_end_when_the_folder_is_complete_or_after_a_day(spark, scratch_dir):
    # Made-up requests for the test; each run reads the folder of the hour it was requested in.
    path, body = "hdfs://conf/x.conf", '{"ingest": {"LANDING_FOLDER": "/data/landing/x"}}'
    docs = spark.createDataFrame([(1, path, at(-1), body)], "doc_id long, path string, written_at timestamp, body string")
    requests = [(k, f"r{k}", 1, [path, "ingest"], at(hours)) for k, hours in enumerate([0.5, 1.5, 2.5, 3.5])]
    requests = spark.createDataFrame([*requests, (9, "r9", 1, None, at(1))], "request_id long, run_key string, attempt int, args array<string>, requested_at timestamp")
    marks = [("00", 0.25), ("01", 20), ("01", 21), ("02", 26.6)]
    entries = spark.createDataFrame([(f"{FOLDER}{hh}/_SUCCESS", 1, at(hours), False, at(hours)) for hh, hours in marks], ENTRY)
    sources = {name: (f"{scratch_dir}/{name}", rows.schema) for name, rows in (("requests", requests), ("entries", entries))}
    for last, early in ((False, "< '2026-03-02 12:00'"), (True, ">= '2026-03-02 12:00'")):
        requests.where(f"requested_at {early}").write.mode("append").parquet(sources["requests"][0])
        entries.where(f"modified_at {early}").write.mode("append").parquet(sources["entries"][0])
        markers.run_waits(spark, sources["requests"], sources["entries"], docs, f"{scratch_dir}/out", ended=last)
    got = sorted((r.request_id, r.outcome, r.marker_at) for r in markers.read_waits(spark, f"{scratch_dir}/out").collect())
    assert got == [(0, "ready", at(0.25)), (1, "waited", at(20)), (2, "timed_out", None), (3, "timed_out", None)]
