"""Strict parser for one export document. It runs inside tasks and only extracts raw fields by their JSON types.

Spark's JSON parsers are either not strict or lose key order, and working around that took several passes over the
data. Python's parser handles both in one pass, and keeps the last value of a duplicate key regardless of its type.
The fields are interpreted in :mod:`threadmill.sources.layouts`.
"""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# The declared export schema. A field of an unexpected type is treated as missing.
_COMMON_FIELDS = {
    "id": pa.string(),
    "parts": pa.list_(pa.string()),
    "time_number": pa.float64(),
    "time_text": pa.string(),
}
_NODES_TYPE = pa.list_(
    pa.struct(_COMMON_FIELDS | dict.fromkeys(["node_id", "role"], pa.string()))
)
_ENTRIES_TYPE = pa.list_(
    pa.struct(
        _COMMON_FIELDS
        | dict.fromkeys(["message_id", "role", "author", "text"], pa.string())
    )
)
RAW_CONVERSATION = pa.struct(
    {"id": pa.string(), "conversation_id": pa.string(), "mapping": _NODES_TYPE}
    | {"messages": _ENTRIES_TYPE, "conversation": _ENTRIES_TYPE}
)

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_UP_TO_CONSTANT = re.compile(r'(?:[^"NI]++|"(?:[^"\\]++|\\.)*+")*+')


class RawJson(NamedTuple):
    """JSON text preserved verbatim. All parsed numbers use this type."""

    spelling: str


def parse(text: str) -> object:
    """Parse strict JSON. Like :func:`items`, this raises ``JSONDecodeError`` with the position of any error."""
    value, end = _decode_value_at(text, 0)
    _expect_end(text, end)
    return value


def items(text: str, allow_empty: bool = True) -> Iterator[tuple[int | None, object]]:
    """Lazily parse a JSON array into ``(index, element)`` pairs. Yield ``(None, value)`` for any other value."""
    offset = _WHITESPACE.match(text).end()
    if not text.startswith("[", offset):
        yield None, parse(text)
    elif allow_empty and text.startswith(
        "]", end := _WHITESPACE.match(text, offset + 1).end()
    ):
        _expect_end(text, end + 1)
    else:
        index = 0
        while not index or text.startswith(",", offset):
            value, offset = _decode_value_at(text, offset + 1)
            yield index, value
            index += 1
        if not text.startswith("]", offset):
            raise json.JSONDecodeError("Expecting ',' or ']'", text, offset)
        _expect_end(text, offset + 1)


def extract_raw_conversation(document: dict) -> tuple:
    """Extract the ``RAW_CONVERSATION`` fields from a parsed document."""
    return (
        _encode_identifier(document.get("id")),
        _encode_identifier(document.get("conversation_id")),
        [
            _extract_node_fields(_typed_or_empty(dict, node))
            for node in _typed_or_empty(dict, document.get("mapping")).values()
        ],
        [
            _extract_entry_fields(_typed_or_empty(dict, entry))
            for entry in _typed_or_empty(list, document.get("messages"))
        ],
        [
            _extract_entry_fields(_typed_or_empty(dict, entry))
            for entry in _typed_or_empty(list, document.get("conversation"))
        ],
    )


def _extract_node_fields(node: dict) -> tuple:
    message = _typed_or_empty(dict, node.get("message"))
    return (
        *_extract_common_fields(message),
        _encode_identifier(node.get("id")),
        _encode_text(_typed_or_empty(dict, message.get("author")).get("role")),
    )


def _extract_entry_fields(entry: dict) -> tuple:
    text_fields = map(_encode_text, map(entry.get, ("role", "author", "content")))
    return (
        *_extract_common_fields(entry),
        _encode_identifier(entry.get("message_id")),
        *text_fields,
    )


def _extract_common_fields(message: dict) -> tuple:
    parts = _typed_or_empty(
        list, _typed_or_empty(dict, message.get("content")).get("parts")
    )
    create_time = message.get("create_time")
    encoded_parts = [
        _encode_text(
            part if part is None or type(part) is str else _to_compact_json(part)
        )
        for part in parts
    ]
    return (
        _encode_identifier(message.get("id")),
        encoded_parts,
        float(create_time.spelling) if type(create_time) is RawJson else None,
        _encode_text(create_time),
    )


def _typed_or_empty(expected_type: type, value: object):
    return value if type(value) is expected_type else expected_type()


def _encode_identifier(value: object) -> bytes | None:
    return _encode_text(
        value.spelling
        if type(value) is RawJson and value.spelling.lstrip("-").isdigit()
        else value
    )


def _encode_text(value: object) -> bytes | None:
    """Encode a string as UTF-8. Lone surrogates, which JSON allows but UTF-8 does not, become question marks."""
    return value.encode("utf-8", "replace") if type(value) is str else None


def _to_compact_json(value: object) -> str:
    """Serialize a value as compact JSON. Avoids recursion so it can handle any nesting depth the parser accepts."""
    output, stack = [], [value]
    while stack:
        if type(value := stack.pop()) is dict:
            parts = [
                part
                for key, member in value.items()
                for part in (RawJson(","), key, RawJson(":"), member)
            ]
            stack += reversed([RawJson("{"), *parts[1:], RawJson("}")])
        elif type(value) is list:
            parts = [part for member in value for part in (RawJson(","), member)]
            stack += reversed([RawJson("["), *parts[1:], RawJson("]")])
        else:
            output.append(
                value.spelling
                if type(value) is RawJson
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(output)


def _reject_constant(name: str) -> None:
    raise FloatingPointError(name)


def _decode_value_at(text: str, offset: int) -> tuple[object, int]:
    """Decode the next value from ``offset`` and return it with the offset after any trailing whitespace."""
    decoder = json.JSONDecoder(
        parse_float=RawJson, parse_int=RawJson, parse_constant=_reject_constant
    )
    try:
        value, end = decoder.raw_decode(text, _WHITESPACE.match(text, offset).end())
    except FloatingPointError as exc:
        error_offset = _UP_TO_CONSTANT.match(text, offset).end()
        raise json.JSONDecodeError(
            f"{exc} is not allowed", text, error_offset
        ) from None
    return value, _WHITESPACE.match(text, end).end()


def _expect_end(text: str, offset: int) -> None:
    if (end := _WHITESPACE.match(text, offset).end()) < len(text):
        raise json.JSONDecodeError("Extra data", text, end)
