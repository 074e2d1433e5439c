"""Quality rules: a table of thresholds compiled into one projection.

Every figure comes from Spark's own functions over the words and lines of the
whole text.  A rule bounds one figure; a document is kept when it passes all.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.sources.tables import read_table

#: White space that separates words.
_SPACES = "\t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on by be this are from or an at have not "
    "der die und das von zu den mit ist im für auf ein eine dem des nicht sich auch "
    "le la les de des et en un une du que qui dans pour par sur est pas au avec ce "
    "el los las y del se por con para su al lo como más"
).split()


class Rule(NamedTuple):
    """Bounds of one figure, both ends allowed; None leaves an end open."""

    figure: str
    least: float | None = None
    most: float | None = None


#: Too short to judge, or mostly repetition.
BASE_RULES = (
    Rule("n_words", least=10),
    Rule("repeat_word_ratio", most=0.2),
)

#: A text outside any of these bounds is dropped.
RULES = BASE_RULES + (
    Rule("mean_word_chars", least=2, most=14),
    Rule("symbol_word_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.03),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("shout_ratio", most=0.3),
)


def text_figures(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with a struct column ``figures``, which replaces one of
    that name: counts of words, symbols, repeated lines and repeated words,
    and the ratios that rules bound.  A null text counts as empty; ratios of
    a text without words are 0.  The stop-word ratio counts one more than the
    text has, so that a short text can do without; it is null for a text mostly in
    other than Latin letters, in which no stop words are listed.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    twice or more in the text.  The windows are compared by a 64-bit hash;
    sorting them with their positions finds the equal ones in one pass.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = F.translate(body, _SPACES, " " * len(_SPACES))
    words = F.array_remove(F.split(spaced, " "), "")
    rows = documents.select(F.struct("*").alias("row"), body.alias("body"), words.alias("words"))

    n_words = F.size("words")
    word_at = lambda i: F.get(F.col("words"), i)
    windows = F.transform(
        F.slice("words", 1, F.greatest(n_words - (_WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *(word_at(i + k) for k in range(1, _WINDOW))),
    )
    lines = F.filter(F.split("body", "\n"), lambda line: F.length(F.translate(line, " " + _SPACES, "")) > 0)
    rows = rows.select("row", "body", "words", windows.alias("windows"), lines.alias("lines"))

    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(repeats, placed))

    hash_at = lambda i: F.coalesce(F.get(F.col("placed"), i)["h"], F.lit(None).cast("long"))
    twice = F.filter("placed", lambda w, i: w["h"].eqNullSafe(hash_at(i - 1)) | w["h"].eqNullSafe(hash_at(i + 1)))
    rows = rows.withColumn("starts", F.sort_array(F.transform(twice, lambda w: w["i"])))

    later = F.slice("starts", 2, F.size("starts"))
    covered = F.aggregate(
        F.zip_with(later, "starts", lambda b, a: F.coalesce(F.least(b - a, F.lit(_WINDOW)), F.lit(_WINDOW))),
        F.lit(0), lambda total, step: total + step)
    symbols = F.length("body") - F.length(F.translate("body", _SYMBOLS, ""))
    stops = F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS)))
    letters = F.length(F.regexp_replace("body", r"[^\p{Lu}]+", ""))
    beyond_ascii = F.octet_length("body") - F.length("body")  # bytes: about one a letter or more in other scripts
    rows = rows.select(
        "row",
        n_words.cast("long").alias("n_words"),
        F.length(F.translate("body", " " + _SPACES, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), (stops + 1).alias("n_stop_words"), letters.alias("n_capitals"), beyond_ascii.alias("beyond_ascii"),
    )

    part = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    figures = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        part("n_repeat_words", "n_words").alias("repeat_word_ratio"),
        part("word_chars", "n_words").alias("mean_word_chars"),
        part("n_symbols", "n_words").alias("symbol_word_ratio"),
        F.when(F.col("beyond_ascii") * 2 <= F.col("word_chars"), part("n_stop_words", "n_words")).alias("stop_word_ratio"),
        part("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        part("n_capitals", "word_chars").alias("shout_ratio"),
    )
    # A one-row generator: a filter on a figure stays above it and is not
    # copied, with all of the above inlined, into the scan.
    kept = [F.col("row")[name].alias(name) for name in documents.columns if name != "figures"]
    return rows.select(*kept, F.inline(F.array(F.struct(figures.alias("figures")))))


def compile_rules(rules: tuple[Rule, ...], figures: str = "figures") -> Column:
    """One boolean column that is true when every rule holds; a figure that is
    null breaks none."""
    passed = F.lit(True)
    for rule in rules:
        value = F.col(figures)[rule.figure]
        if rule.least is not None:
            passed = passed & F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            passed = passed & F.coalesce(value <= rule.most, F.lit(True))
    return passed


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    ``base_failed`` marks texts of under ten words and those in which over a
    fifth of the words are repeated; the rest of the rules decide on others.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    f = F.col("figures")
    return text_figures(documents).select(
        "doc_id", f["n_words"].alias("n_words"), f["word_chars"].alias("word_chars"), f["n_symbols"].alias("n_symbols"),
        f["n_dup_lines"].alias("n_dup_lines"), f["n_repeat_words"].alias("n_repeat_words"),
        (~compile_rules(BASE_RULES)).alias("base_failed"), compile_rules(RULES).alias("kept"),
        *(f[name].alias(name) for name in ("mean_word_chars", "symbol_word_ratio", "stop_word_ratio", "duplicate_line_ratio", "shout_ratio")),
    )
