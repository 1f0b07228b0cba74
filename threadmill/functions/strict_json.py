"""Strict, type-aware JSON parsing on top of ``from_json``.

Staged rows and model responses are loosely typed, and neither of Spark's parsers reads them losslessly. ``from_json``
ignores trailing text and cannot distinguish ``12`` from ``"12"``; ``parse_json`` sorts keys and rejects duplicates.

:func:`parse` therefore marks every scalar before parsing: the string ``"12"`` becomes ``"~12"`` and the number ``12``
becomes ``"12~"``. Any field can then be declared as ``string``, and its first character identifies its JSON type. The
other functions accept these *marked values*, and the accessors return null on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    transform_values,
    when,
)

from threadmill.functions.expressions import bind

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_STRING_BODY = r'(?:[^"\\]+|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Anchored to the previous match, so that string contents are never mistaken for JSON syntax.
_UP_TO_NEXT_SCALAR = rf'\G((?:[^"\d-]+|"{_STRING_BODY}"\s*+:)*+)'
_PLAIN_SCALAR = rf'{_UP_TO_NEXT_SCALAR}(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*:))'
_MARKED_SCALAR = rf'{_UP_TO_NEXT_SCALAR}(?:(")~({_STRING_BODY}")|"({_NUMBER})~")'


def parse(text: Column) -> Column:
    """Parse ``text`` into a marked value. Return null unless it contains exactly one RFC 8259 value."""
    # The unmarked sentinel 0 is the second element only if the preceding text is one complete value.
    values = from_json(
        concat(lit("["), _mark_scalars(text), lit(",0]")), "array<string>", _OPTIONS
    )
    return bind(
        values, lambda pair: when(get(pair, 1) == "0", coalesce(pair[0], lit("null")))
    )


def is_object(value: Column) -> Column:
    return value.startswith("{").eqNullSafe(True)


def is_array(value: Column) -> Column:
    return value.startswith("[").eqNullSafe(True)


def is_string(value: Column) -> Column:
    return value.startswith("~").eqNullSafe(True)


def fields(value: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Every leaf of ``schema`` must be a ``string`` and holds a marked value."""
    return when(value.startswith("{"), from_json(value, schema, _OPTIONS))


def elements(value: Column) -> Column:
    """Parse a JSON array into an array of marked values."""
    return when(value.startswith("["), from_json(value, "array<string>", _OPTIONS))


def members(value: Column) -> Column:
    """Parse a JSON object into a map of marked values, preserving key order."""
    return when(
        value.startswith("{"),
        deduplicate_map_keys(from_json(value, "map<string,string>", _OPTIONS)),
    )


def deduplicate_map_keys(parsed_map: Column) -> Column:
    """Remove the duplicate map keys that ``from_json`` retains, keeping each key's first position and last value."""

    def deduplicate(entries: Column) -> Column:
        keys = array_distinct(entries["key"])
        last_entries = transform(
            keys,
            lambda key: element_at(F.filter(entries, lambda e: e["key"] == key), -1),
        )
        return map_from_entries(
            when(array_size(keys) == array_size(entries), entries).otherwise(
                last_entries
            )
        )

    return bind(map_entries(parsed_map), deduplicate)


def as_string(value: Column) -> Column:
    return when(value.startswith("~"), substr(value, lit(2)))


def as_number(value: Column) -> Column:
    return substring_index(value, "~", 1).try_cast("double")


def numeral(value: Column) -> Column:
    """Return the original text of a JSON number, or of a string containing a plain decimal."""
    return when(
        value.rlike(rf"\A(?:{_NUMBER}~|~[+-]?\d+(?:\.\d+)?)\z"),
        replace(value, lit("~")),
    )


def as_text(value: Column) -> Column:
    """Return strings as is and other values as compact JSON, preserving key order and number formatting."""
    nested_json = when(
        is_object(value) | is_array(value),
        regexp_replace(value, _MARKED_SCALAR, "$1$2$3$4"),
    )
    return coalesce(as_string(value), nested_json, substring_index(value, "~", 1))


def as_text_map(value: Column) -> Column:
    """Parse a JSON object into a map, converting each value with :func:`as_text`."""
    return transform_values(members(value), lambda _, member: as_text(member))


def _mark_scalars(text: Column) -> Column:
    return regexp_replace(text, _PLAIN_SCALAR, '$1"$3~$2"')
