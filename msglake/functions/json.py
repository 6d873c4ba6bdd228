"""Strict JSON parsing and JSON value inspection.

``try_parse_json`` stops after the first value, so ``{"a":1} x`` parses.
Wrapping the text in an array and in an object and parsing those as well
rejects any trailing data, which makes the three together a strict parser:
one JSON value, nothing after it, no NaN, no single quotes, no trailing
commas. A repeated key keeps its last value when the session allows
duplicate keys (see ``configure_session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS_FIRST = r"^[ \t\r\n]*(.)"


def strict_json(text: Column) -> Column:
    """The variant of ``text`` if it is exactly one strict JSON value, else null."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.when((in_array == 1) & in_object.isNotNull(), F.try_parse_json(text))


def json_kind(text: Column) -> Column:
    """Kind of a text already known to be strict JSON, from its first character.

    Returns object, array, string, boolean, null or number.
    """
    first = F.regexp_extract(text, _WS_FIRST, 1)
    return (F.when(first == "{", "object")
            .when(first == "[", "array")
            .when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null")
            .otherwise("number"))


def variant_kind(v: Column) -> Column:
    """Kind of a variant value: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .otherwise("number"))


# A JSON string, or a number outside of one. Strict JSON has no bare control characters, so they can mark places.
_STRING_OR_NUMBER = r'("(?:[^"\\]|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
_NUMBER_MARK = "\ue000"


def numbers_as_text(text: Column) -> Column:
    """``text``, which is strict JSON, with every number turned into a marked string of its own characters."""
    marked = F.regexp_replace(text, F.lit(_STRING_OR_NUMBER), F.lit("$1\x01$2\x02"))
    marked = F.replace(marked, F.lit("\x01\x02"), F.lit(""))  # behind a string
    return F.replace(F.replace(marked, F.lit("\x01"), F.lit(f'"{_NUMBER_MARK}')), F.lit("\x02"), F.lit('"'))


def field_text(v: Column, name: str, source: Column, path: str = "$") -> Column:
    """A top-level field of an object variant as text; JSON text for non-text values.

    A variant keeps the value of a number but not its digits (``1.50`` becomes
    1.5, long numbers are rounded). So fractions, exponents, long integers and
    nested values are read again from ``source``, the text that the object lies
    in at ``path``, with all numbers as text. Only rows that have one pay for it.
    """
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))
    own = F.try_variant_get(F.try_parse_json(numbers_as_text(source)), f"{path}.{name}", "string")
    own = F.regexp_replace(own, f'"{_NUMBER_MARK}([^"]*)"|^{_NUMBER_MARK}', "$1")
    return (F.when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT|OBJECT|ARRAY)"), own)
            .otherwise(F.try_variant_get(v, f"$.{name}", "string")))


def is_object_text(text: Column) -> Column:
    """True when ``text`` is one strict JSON object."""
    return strict_json(text).isNotNull() & (F.regexp_extract(text, _WS_FIRST, 1) == "{")
