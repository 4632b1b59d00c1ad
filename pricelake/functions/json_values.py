"""Helpers for parsing loosely typed JSON.

Mixed-type fields are read as strings, which would make ``0`` and ``"0"`` indistinguishable, so
strings and nulls are tagged before parsing. Unlike ``VARIANT``, this accepts duplicate keys at any
depth regardless of the session configuration.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from pricelake.functions.control import let
from pricelake.functions.numbers import finite_or_null

# Turns each string "x", keys included, into "_x", and each null field into "null_".
_STRING_OR_NULL = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)|(:\s*+)(null)'
_TAG_REPLACEMENT = '$2"$3_$1"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_DECIMAL_PATTERN = (
    r"(?U)\A_?\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_BLANK_PATTERN = r"\A(?:null_|false|_|\[\s*\]|\{\s*\})\z"


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse a single JSON document, returning null if it is malformed or violates ``schema``.

    Leaf fields in ``schema`` must be ``STRING``; read them with the other functions in this module.
    For duplicate keys, the last value is used.
    """
    return parse_field(regexp_replace(text, _STRING_OR_NULL, _TAG_REPLACEMENT), schema)


def parse_field(value: Column, schema: str) -> Column:
    """Like ``parse_json_strict``, but for an array or object nested in a parsed document.

    On its own, ``from_json`` skips malformed fields, ignores trailing content and coerces an object
    to a one-element array. The text is therefore wrapped in an envelope with a corrupt-record
    column and a trailing sentinel that must be parsed. Tagged keys cannot collide with its keys.
    """
    envelope = concat(lit('{"value":'), value, lit(',"seal":true}'))
    tagged_schema = re.sub(r"(\w+):", r"_\1:", schema)
    return let(
        from_json(
            envelope,
            f"value {tagged_schema}, seal BOOLEAN, flaw STRING",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(
            parsed["flaw"].isNull() & parsed["seal"], parsed["value"].cast(schema)
        ),
    )


def is_absent(value: Column) -> Column:
    """Check whether a field is missing or JSON null."""
    return value.isNull() | (value == "null_")


def is_blank(value: Column) -> Column:
    """Check whether a field is missing, null, false, numeric zero, ``""``, ``[]`` or ``{}``."""
    return (
        value.isNull()
        | value.rlike(_BLANK_PATTERN)
        | as_plain_number(value).eqNullSafe(0)
    )


def equals_string(value: Column, text: Column) -> Column:
    """Check whether a field is a JSON string equal to ``text``."""
    return value == concat(lit("_"), text)


def as_plain_number(value: Column) -> Column:
    """Cast a JSON number to double, returning null for any other value."""
    return value.try_cast("double")


def as_number(value: Column) -> Column:
    """Cast a finite JSON number or numeric string to double, returning null for any other value."""
    return finite_or_null(regexp_extract(value, _DECIMAL_PATTERN, 1).try_cast("double"))
