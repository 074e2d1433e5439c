"""Parameter documents that disagree about where a landing folder is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.functions import documents as D
from lakegate.functions import paths as P
from lakegate.operators.ordering import max_before

_DAY = 86_400_000_000
#: Stands for the end of what is still in force, in microseconds.
_OPEN = 1 << 62


def in_force_spans(docs: DataFrame) -> DataFrame:
    """Add ``since`` and ``until``: when each version of a path was in force, in
    microseconds since the epoch; the last one has no ``until``.

    The next version is the latest earlier one when time runs backwards.
    """
    since = F.unix_micros("written_at")
    rows = docs.withColumn("since", since).withColumn("_order", F.struct((-since).alias("at"), (-F.col("doc_id")).alias("id")))
    rows = rows.withColumn("_version", F.col("_order")).withColumn("_bucket", -F.floor(since / _DAY))
    return max_before(rows, ["path"], "_bucket", "_order", "_version", "_next").withColumn("until", -F.col("_next.at")).drop("_order", "_version", "_bucket", "_next")


def target_conflicts(docs: DataFrame, section: str = "ingest") -> DataFrame:
    """Spans of time in which documents in force at once name several target
    tables for one landing folder: ``landing_folder``, ``valid_from``, ``valid_to``
    (exclusive, null if it lasts) and the sorted ``tables``.

    ``docs`` has ``doc_id``, ``path``, ``written_at`` and the parsed ``doc``.  What
    the documents name is cut into days, so each task compares the documents
    of one folder and day; spans that go on are then joined again.
    """
    table, folder = (D.extract_param(F.col("doc"), key, section) for key in ("TARGET_TABLE", "LANDING_FOLDER"))
    named = in_force_spans(docs.select("doc_id", "path", "written_at", table.alias("table"), P.normalize_folder(F.nullif(folder, F.lit(""))).alias("folder")))
    named = named.where(~F.col("table").isin(D.MISS, "") & (F.col("folder") != D.MISS)).withColumn("until", F.coalesce("until", F.lit(_OPEN)))
    named = named.where("since < until").select("folder", "table", "since", "until")

    # The last day that something begins on stands for all days after it.
    last = docs.agg(F.floor(F.max(F.unix_micros("written_at")) / _DAY)).first()[0] or 0
    days = F.sequence(F.least(F.floor(F.col("since") / _DAY), F.lit(last)), F.least(F.floor((F.col("until") - 1) / _DAY), F.lit(last)))
    pieces = named.select("folder", "table", "since", "until", F.explode(days).alias("day"))
    day_end = F.when(F.col("day") < last, (F.col("day") + 1) * _DAY).otherwise(_OPEN)
    piece = F.struct(F.greatest("since", F.col("day") * _DAY).alias("since"), F.least("until", day_end).alias("until"), "table")
    by_day = pieces.groupBy("folder", "day").agg(F.collect_set(piece).alias("pieces")).where(F.size("pieces") > 1)
    by_day = by_day.withColumn("cuts", F.array_sort(F.array_distinct(F.concat("pieces.since", "pieces.until"))))
    steps = F.arrays_zip(F.slice("cuts", F.lit(1), F.size("cuts") - 1).alias("a"), F.slice("cuts", F.lit(2), F.size("cuts") - 1).alias("b"))
    spans = by_day.select("folder", "pieces", F.explode(steps).alias("s")).select("folder", "pieces", F.col("s.a").alias("since"), F.col("s.b").alias("until"))
    valid = F.filter("pieces", lambda p: (p["since"] <= F.col("since")) & (p["until"] > F.col("since")))
    spans = spans.select("folder", "since", "until", F.array_sort(F.array_distinct(F.transform(valid, lambda p: p["table"]))).alias("tables"))
    spans = spans.where(F.size("tables") > 1)

    in_order = Window.partitionBy("folder").orderBy("since")
    goes_on = (F.lag("until").over(in_order) == F.col("since")) & (F.lag("tables").over(in_order) == F.col("tables"))
    spans = spans.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("begins").over(in_order))
    joined = spans.groupBy("folder", "span").agg(F.min("since").alias("since"), F.max("until").alias("until"), F.first("tables").alias("tables"))
    return joined.select(F.col("folder").alias("landing_folder"), F.timestamp_micros("since").alias("valid_from"),
                         F.timestamp_micros(F.when(F.col("until") < _OPEN, F.col("until"))).alias("valid_to"), "tables")
