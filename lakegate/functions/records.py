"""Column functions for the declared layout of landed text lines.

A record line holds five ``;``-separated fields: ``record_key`` (string),
``site`` (string), ``qty`` (32-bit integer), ``amount`` (decimal number)
and ``event_time`` (``YYYY-MM-DDTHH:MM:SS``, UTC).

Per line: one trailing carriage return is dropped; blank lines and header
lines (first field ``record_key``, ignoring a byte-order mark) are skipped;
every other line is good or bad, and a bad line carries the first rule it
breaks.  All rules are built-in expressions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ("record_key", "site", "qty", "amount", "event_time")

#: Rules a record line is checked against, in order; the first that fails
#: is the quarantine reason.
RULES = ("field_count", "record_key", "qty", "amount", "event_time")

_BOM = "\ufeff"
_QTY = r"^[+-]?[0-9]+$"
_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
#: Other spellings of the two, with the parts that the declared form keeps.
_COMMA_AMOUNT = r"^([+-]?[0-9]+),([0-9]+)$"
_LOOSE_EVENT_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?Z?$"
_PATH_HOUR = r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hh=([0-9]{2})/"


#: Characters trimmed from fields: space, tab, line feed, carriage return,
#: form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(text: Column) -> Column:
    """Trim white space from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def drop_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def parse_event_time(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` read as UTC; null unless it is exactly that
    form and a real date and time."""
    ts = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(text.rlike(_EVENT_TIME) & (F.substring(text, 1, 4) != "0000"), ts)


def is_header(first_field: Column) -> Column:
    """A header line: its first field, without a leading byte-order mark and
    trimmed, is ``record_key``."""
    return strip_ws(F.regexp_replace(first_field, "^" + _BOM, "")) == "record_key"


def parse_qty(text: Column) -> Column:
    """Optional sign and digits fitting a 32-bit integer, else null."""
    return F.when(text.rlike(_QTY), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Optional sign, digits, optionally ``.`` and digits, else null."""
    return F.when(text.rlike(_AMOUNT), text.try_cast("double"))


def first_failure(n_fields: Column, record_key: Column, qty: Column, amount: Column, event_time: Column) -> Column:
    """The first rule a non-skipped line breaks, null for a good line."""
    return (
        F.when(n_fields != len(FIELDS), F.lit("field_count"))
        .when(record_key == "", F.lit("record_key"))
        .when(qty.isNull(), F.lit("qty"))
        .when(amount.isNull(), F.lit("amount"))
        .when(event_time.isNull(), F.lit("event_time"))
    )


def classify_line(line: Column) -> Column:
    """Struct with the line's ``outcome`` (``skipped``, ``good`` or ``bad``),
    the failing rule as ``reason`` and the typed fields of a good line.

    A single expression for ad-hoc use; :func:`lakegate.operators.records.classify`
    computes the same in stages so each field is split and trimmed once.
    """
    text = drop_carriage_return(line)
    fields = F.split(text, ";", -1)

    def field(i: int) -> Column:
        return strip_ws(F.try_element_at(fields, F.lit(i + 1)))

    skipped = (strip_ws(text) == "") | is_header(F.try_element_at(fields, F.lit(1)))
    key, site = field(0), field(1)
    qty, amount, event_time = parse_qty(field(2)), parse_amount(field(3)), parse_event_time(field(4))
    reason = first_failure(F.size(fields), key, qty, amount, event_time)
    outcome = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("good")).otherwise(F.lit("bad"))
    return F.struct(
        outcome.alias("outcome"),
        F.when(~skipped, reason).alias("reason"),
        key.alias("record_key"),
        site.alias("site"),
        qty.alias("qty"),
        amount.alias("amount"),
        event_time.alias("event_time"),
    )


def in_declared_formats(line: Column) -> Column:
    """The line with its amount and event time in the declared formats.

    Accepts a comma as decimal sign, and event times with a space in place of
    ``T``, a final ``Z`` or fractions of a second, which are dropped.  What is in
    none of these forms stays, as do lines of another number of fields.
    """
    fields = F.split(drop_carriage_return(line), ";", -1)
    key, site, qty, amount, event_time = (strip_ws(F.try_element_at(fields, F.lit(i + 1))) for i in range(len(FIELDS)))
    amount = F.regexp_replace(amount, _COMMA_AMOUNT, "$1.$2")
    event_time = F.regexp_replace(event_time, _LOOSE_EVENT_TIME, "$1T$2")
    return F.when(F.size(fields) == len(FIELDS), F.concat_ws(";", key, site, qty, amount, event_time)).otherwise(line)


def path_dt(path: Column) -> Column:
    """Landing day from the ``/dt=YYYY-MM-DD/hh=HH/`` part of a file path."""
    return F.try_to_date(F.regexp_extract(path, _PATH_HOUR, 1), "yyyy-MM-dd")


def path_hh(path: Column) -> Column:
    """Landing hour (0-23) from the ``/dt=YYYY-MM-DD/hh=HH/`` part of a file path."""
    text = F.regexp_extract(path, _PATH_HOUR, 2)
    return F.when(text != "", text.cast("int"))
