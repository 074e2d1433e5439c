"""Plain-Python versions of the jobs' rules, giving expected results in tests."""

from __future__ import annotations

import decimal
import json

MISS = "noFound"


class _Malformed(ValueError):
    pass


def parse_strict(body):
    """A JSON object, or None when the body is null or not exactly one object."""
    if body is None:
        return None

    def pairs(items):
        keys = [k for k, _ in items]
        if len(set(keys)) != len(keys):
            raise _Malformed("duplicate key")
        return dict(items)

    def constant(_):
        raise _Malformed("not a number")

    try:
        value = json.loads(body, object_pairs_hook=pairs, parse_constant=constant, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def descend(value, parts):
    for part in parts:
        if not isinstance(value, dict) or part not in value:
            return None, False
        value = value[part]
    return value, True


def scalar_text(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, int):
        return str(value)
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f")
    return None


def extract_param(body, key, section):
    doc = parse_strict(body)
    if doc is None:
        return None, True
    if section is not None:
        sec, found = descend(doc, section.split("."))
        if not found or not isinstance(sec, dict):
            return None, True
    else:
        sec = doc
    value, found = descend(sec, key.split("."))
    text = scalar_text(value) if found else None
    return (MISS if text is None else text), False


def extract_param_list(body, key, section):
    doc = parse_strict(body)
    if doc is None:
        return None
    sec, found = descend(doc, section.split("."))
    if not found or not isinstance(sec, dict):
        return None
    value, found = descend(sec, key.split("."))
    if not found or not isinstance(value, list):
        return None
    texts = [scalar_text(v) for v in value]
    if any(t is None for t in texts):
        return None
    return texts
