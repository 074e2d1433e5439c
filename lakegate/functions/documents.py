"""Column functions over parameter documents stored as JSON text.

A parameter document is one JSON object whose members are sections
(objects) holding keys.  Lookups follow the rules of a typed config
reader:

* a scalar lookup returns the text of a string, number or boolean, and a
  miss value when the key is missing, null, an object or a list;
* a list lookup returns the texts of a list of scalars and fails for
  anything else;
* a document that does not parse, or a section that is not an object, is
  an error for both.

Dots in a section or key name descend into nested objects.  Names are
case-sensitive.  Everything here is a built-in Spark expression over the
``VARIANT`` type, so it runs inside the executor JVM without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text a scalar lookup returns when the key is missing or not a scalar.
MISS = "noFound"

# A body is parsed as the first element of a two-element JSON array whose
# second element is this marker.  The parser stops after the first complete
# value, so text after the object would otherwise go unnoticed; inside the
# array it either breaks the parse or displaces the marker.
_END_MARK = "\u0000end of document\u0000"
_END_MARK_JSON = '"\\u0000end of document\\u0000"'

KINDS = ("string", "number", "boolean", "null", "list", "object")


def _quote(name: str) -> str:
    if "'" not in name:
        return f"['{name}']"
    if '"' not in name:
        return f'["{name}"]'
    raise ValueError(f"name holds both quote characters: {name!r}")


def split_name(name: str | None) -> list[str]:
    """Split a dotted section or key name into the names it descends through."""
    if name is None:
        return []
    return name.split(".")


def json_path(parts: Sequence[str]) -> str:
    """A variant path that follows object members by name, e.g. ``$['a']['b']``."""
    return "$" + "".join(_quote(p) for p in parts)


def parse_document(body: Column) -> Column:
    """Parse ``body`` into a VARIANT holding one JSON object, else null.

    White space (space, tab, line feed, carriage return) may surround the
    object.  Anything else is malformed: a byte-order mark, ``key = value``
    syntax, trailing commas, bare zero-padded numbers such as ``03``,
    duplicate member names, truncation, text after the object, or a value
    that is not an object.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("," + _END_MARK_JSON + "]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    whole = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(whole & (value_kind(first) == "object"), first)


def value_kind(value: Column) -> Column:
    """Kind of a VARIANT value: string, number, boolean, null, list or object.

    SQL NULL (nothing there) gives SQL NULL; a JSON null gives ``'null'``.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("list"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def member(doc: Column, parts: Sequence[str]) -> Column:
    """The VARIANT at ``parts`` below ``doc``; SQL NULL if a step is missing
    or reaches something that is not an object."""
    if not parts:
        return doc
    return F.try_variant_get(doc, json_path(parts), "variant")


def scalar_text(value: Column) -> Column:
    """Text of a scalar VARIANT, null for anything else.

    Strings come back unchanged, booleans as ``true``/``false``, integers as
    their digits and decimals as plain text without trailing zeros.
    """
    return F.when(
        value_kind(value).isin("string", "number", "boolean"),
        F.variant_get(value, "$", "string"),
    )


def section_error(doc: Column, section: str | None) -> Column:
    """True where a lookup in ``section`` cannot start: the document did not
    parse, or the section is missing or not an object.  ``section=None``
    reads from the document root, so only an unparsed document fails."""
    if section is None:
        return doc.isNull()
    return doc.isNull() | F.coalesce(value_kind(member(doc, split_name(section))) != "object", F.lit(True))


def lookup(doc: Column, key: str, section: str | None = None) -> Column:
    """The VARIANT stored under ``section.key``; SQL NULL when absent."""
    return member(doc, split_name(section) + split_name(key))


def extract_param(doc: Column, key: str, section: str | None = None, default: str | None = MISS) -> Column:
    """Scalar lookup of ``key`` in ``section`` of every document.

    Returns the scalar's text; ``default`` when the key is missing, null, an
    object or a list; and null where :func:`section_error` is true.  With
    ``default=None`` a miss is null, so a stored ``'noFound'`` string can be
    told apart from a missing key.
    """
    text = scalar_text(lookup(doc, key, section))
    found = text if default is None else F.coalesce(text, F.lit(default))
    return F.when(~section_error(doc, section), found)


def list_items(value: Column) -> Column:
    """Texts of a VARIANT list whose elements are all scalars, else null.

    Order and repeats are kept; an empty list gives an empty array.
    """
    elements = F.try_variant_get(value, "$", "array<variant>")
    all_scalar = F.forall(elements, lambda e: value_kind(e).isin("string", "number", "boolean"))
    texts = F.transform(elements, lambda e: F.variant_get(e, "$", "string"))
    return F.when((value_kind(value) == "list") & all_scalar, texts)


def extract_param_list(doc: Column, key: str, section: str | None = None) -> Column:
    """List lookup of ``key`` in ``section`` of every document.

    Null marks an error: the document or section fails, or the value is not
    a list of strings, numbers and booleans.  Use :func:`list_lookup_error`
    for the flag.
    """
    return F.when(~section_error(doc, section), list_items(lookup(doc, key, section)))


def list_lookup_error(doc: Column, key: str, section: str | None = None) -> Column:
    return extract_param_list(doc, key, section).isNull()


def require(value: Column, error: Column, message: str) -> Column:
    """``value``, or a query failure where ``error`` is true."""
    return F.when(error, F.raise_error(F.lit(message))).otherwise(value)


def member_by_name(doc: Column, dotted_name: Column) -> Column:
    """The VARIANT below ``doc`` at a dotted name held in a column, so each
    row can name its own section; SQL NULL if a step is missing or reaches
    something that is not an object."""
    parts = F.split(dotted_name, r"\.", -1)

    def step(acc: Column, name: Column) -> Column:
        return F.try_element_at(F.try_variant_get(acc, "$", "map<string,variant>"), name)

    return F.aggregate(parts, doc, step)


def section_error_by_name(doc: Column, section: Column) -> Column:
    """:func:`section_error` for a section name held in a column."""
    return doc.isNull() | F.coalesce(value_kind(member_by_name(doc, section)) != "object", F.lit(True))
