import duckdb
from pyspark.sql import functions as F

from lakegate.functions import paths as P
from lakegate.operators import listing as L
from lakegate.plans import listing as plans

FS = P.DEFAULT_FS


def test_folder_normalization(spark):
    # Made-up folders for the test.
    cases = [
        (FS + "/data//landing/x/dt=2026-03-13/hh=05", FS + "/data/landing/x/dt=2026-03-13/hh=05"),
        ("/data/landing/a/dt=2026-03-26/hh=19", FS + "/data/landing/a/dt=2026-03-26/hh=19"),
        (FS + "/data/landing/a/hh=09/", FS + "/data/landing/a/hh=09"),
        ("  " + FS + "/data/x ", "  " + FS + "/data/x "),
        ("HDFS://NN:8020/DATA", "HDFS://NN:8020/DATA"),
        (FS + "/data/landing/a/hh=*", FS + "/data/landing/a/hh=*"),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "f string")
    got = [r[0] for r in df.select(P.normalize_folder(F.col("f"))).collect()]
    assert got == [want for _, want in cases]


def _duck(tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW landing_entries AS SELECT * FROM '{tables_dir}/landing_entries.parquet'")
    return con


def _plain(rows):
    return sorted(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None else v for v in r) for r in rows)


def test_listing_jobs_match_sql(spark, sf001, odd_dir):
    for tables_dir in (sf001, odd_dir):
        con = _duck(tables_dir)
        for job, sql in (
            (plans.listing_latest_state, plans.LATEST_STATE_SQL),
            (plans.stale_copying_files, plans.STALE_COPYING_SQL),
            (plans.folder_entry_kinds, plans.FOLDER_ENTRY_KINDS_SQL),
        ):
            assert _plain(job(spark, tables_dir).collect()) == _plain(con.sql(sql).fetchall())


def _brute_counts(paths, folder):
    if folder is None:
        return None
    prefix = folder + "/"
    names = {p[len(prefix):].split("/")[0] for p in paths if p.startswith(prefix)}
    return len(names)


def test_listing_entry_counts_match_plain_python(spark, sf001, odd_dir):
    for tables_dir in (sf001, odd_dir):
        paths = {r[0] for r in duckdb.sql(f"SELECT path FROM '{tables_dir}/landing_entries.parquet'").fetchall()}
        watch = spark.read.parquet(f"{tables_dir}/watch_folders.parquet")
        norm = {r.watch_id: r.n for r in watch.select("watch_id", P.normalize_folder(F.col("folder")).alias("n")).collect()}
        got = {r.watch_id: (r.n_entries, r.is_empty) for r in plans.listing_entry_counts(spark, tables_dir).collect()}
        for watch_id, folder in norm.items():
            n = _brute_counts(paths, folder)
            assert got[watch_id] == (n, None if n is None else n == 0)


def test_tree_totals_match_plain_python(spark, sf001):
    latest = L.latest_state(spark.read.parquet(f"{sf001}/landing_entries.parquet")).collect()
    root = FS + "/"
    totals = {}
    for r in latest:
        if not r.path.startswith(root):
            continue
        segments = r.path[len(root):].split("/")
        for i in range(1, len(segments)):
            d = root + "/".join(segments[:i])
            n, b = totals.get(d, (0, 0))
            if not r.is_dir:
                totals[d] = (n + 1, b + (r.size_bytes or 0))
            else:
                totals[d] = (n, b)
        if r.is_dir:
            totals.setdefault(r.path, (0, 0))
    got = {r.dir: (r.n_files, r.total_bytes) for r in plans.folder_tree_totals(spark, sf001).collect()}
    assert got == totals


def test_rollup_levels_add_up(spark, sf001):
    rows = plans.folder_bytes_rollup(spark, sf001).collect()
    total = [r for r in rows if r.feed is None]
    hours = [r for r in rows if r.hh is not None]
    assert len(total) == 1
    assert total[0].n_files == sum(r.n_files for r in hours)
    assert total[0].total_bytes == sum(r.total_bytes for r in hours)


def test_top_folders_are_the_largest(spark, sf001):
    kinds = sorted(((-r.n_entries, r.folder) for r in plans.folder_entry_kinds(spark, sf001).collect()))
    top = plans.top_folders_by_entries(spark, sf001).orderBy("rank").collect()
    assert [(r.rank, r.folder, r.n_entries) for r in top] == [(i + 1, f, -n) for i, (n, f) in enumerate(kinds[:20])]


def test_quantiles_and_approx_counts_within_bounds(spark, sf001):
    names = L.hour_folder_names(spark.read.parquet(f"{sf001}/landing_entries.parquet")).where("kind = 'data'")
    exact = {(r.feed, r.dt): r.n for r in names.groupBy("feed", "dt").agg(F.count("*").alias("n")).collect()}
    approx = {(r.feed, r.dt): r.approx_files for r in plans.approx_feed_file_counts(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n
    sizes = {}
    latest = {r.path: r.size_bytes for r in plans.listing_latest_state(spark, sf001).collect()}
    files = [(r.feed, latest[f"{r.folder}/{r.name}"]) for r in names.collect()]
    for feed, size in (f for f in files if f[1] is not None):
        sizes.setdefault(feed, []).append(size)
    for r in plans.feed_size_quantiles(spark, sf001).collect():
        values = sorted(sizes[r.feed])
        n = len(values)
        assert r.n_files == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            import math
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            allowed = set(values[max(0, target - 1 - slack): target + slack])
            assert got in allowed


def test_glob_counts_follow_hadoop_rules(spark):
    # A listing and patterns made up for the test.
    root = f"{P.DEFAULT_FS}/data/landing"
    files = ["a/dt=1/hh=09/x", "a/dt=1/hh=09/y", "a/dt=1/hh=10/x", "b/dt=1/hh=09/x", "b/dt=2/hh=09/deep/x", "c*/dt=1/x"]
    entries = spark.createDataFrame([(f"{root}/{f}",) for f in files + files[:1]], "path string")
    expected = {
        f"{root}/a/dt=1/hh=*": (2, 3),
        "/data//landing/*/dt=1/hh=09/": (2, 3),
        f"{root}/?/dt=[12]/hh=09": (3, 4),
        f"{root}/{{a/dt=1,b/dt=2}}/hh=09": (2, 3),
        f"{root}/{{a/dt=1,a/dt=?}}/hh=09": (1, 2),
        f"{root}/{{a,b}}/dt=1/hh=0[!1-8]": (2, 3),
        f"{root}/a": (1, 1),
        f"{root}/c\\*/*": (1, 1),
        f"{root}/*": (3, 4),
        f"{root}/a/dt=1/hh=09/*": (0, 0),
        f"{root}/A/*": (0, 0),
        "data/landing/*": (0, 0),
        f"{root}/[a": (None, None),
        f"{root}/{{a": (None, None),
        None: (None, None),
    }
    watch = spark.createDataFrame([(p,) for p in [*expected, f"{root}/a"]], "folder string")
    rows = L.glob_entry_counts(watch, entries).collect()
    assert len(rows) == len(expected) + 1
    assert {r.folder: (r.n_folders, r.n_entries) for r in rows} == expected
