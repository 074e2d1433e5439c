import datetime as dt

from lakegate.functions.paths import DEFAULT_FS
from lakegate.plans import landing, listing

ROOT = f"{DEFAULT_FS}/data/landing"


def test_quarantine_summary_counts_lines_and_files(spark, scratch_dir):
    # Lines made up for the test.
    day = f"{ROOT}/Feed/dt=2026-03-01"
    good = "k;s;1;2.5;2026-03-01T09:00:00"
    rows = [(f"{day}/hh=09/a", 1, good), (f"{day}/hh=09/a", 2, "x"), (f"{day}/hh=09/a", 3, "x"), (f"{day}/hh=10/b", 1, "y"),
            (f"{day}/hh=10/b", 2, ""), (f"{day}/hh=10/b", 3, good.replace(";1;", ";one;")), (f"{ROOT}/fine/dt=2026-03-01/hh=09/a", 1, good)]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(f"{scratch_dir}/landing_lines.parquet")
    got = {tuple(r) for r in landing.landing_quarantine_summary(spark, scratch_dir).collect()}
    first = dt.date(2026, 3, 1)
    assert got == {("Feed", first, "field_count", 3, 2, 5), ("Feed", first, "qty", 1, 1, 5)}


def test_overdue_watch_rows(spark, scratch_dir):
    # Folders made up for the test: hour 9 is ready, hour 10 lacks its marker.
    def hour(h, minute=0):
        return dt.datetime(2026, 3, 1, h, minute, tzinfo=dt.timezone.utc)

    folder = ROOT + "/f/dt=2026-03-01/hh={:02d}"
    paths = [folder.format(9) + "/a.csv", folder.format(9) + "/_SUCCESS", folder.format(10) + "/a.csv"]
    spark.createDataFrame([(p, 5, hour(10), False, hour(13, 30)) for p in paths],
                          "path string, size_bytes long, modified_at timestamp, is_dir boolean, listed_at timestamp"
                          ).write.parquet(f"{scratch_dir}/landing_entries.parquet")
    watch = [(1, folder.format(9), 9), (2, folder.format(10) + "/", 10), (3, folder.format(11), 11), (4, folder.format(12), 12),
             (5, folder.format(13), 13), (6, None, 9)]
    spark.createDataFrame([(i, f, None, hour(h), hour(1)) for i, f, h in watch],
                          "watch_id long, folder string, feed string, due_hour timestamp, added_at timestamp"
                          ).write.parquet(f"{scratch_dir}/watch_folders.parquet")
    got = {(r.watch_id, r.in_listing, r.hours_overdue) for r in listing.watch_due_overdue(spark, scratch_dir).collect()}
    assert got == {(2, True, 2), (3, False, 1), (4, False, 0)}
