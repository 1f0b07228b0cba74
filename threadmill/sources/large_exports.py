"""Parse a JSON array export of any size by splitting it into byte ranges that are processed in parallel.

A range alone does not reveal its nesting depth or whether it starts inside a string, so parsing takes two passes. The
first counts each range's quotes and its net depth change for both cases (starting inside or outside a string). Prefix
sums over these counts give the parser state at the start of each range. The second wraps the elements that follow a
range's top-level commas in an array and passes it to the parser used for small files. Memory use depends on the range
size and the largest conversation, not the file size, and the rows and errors are identical to parsing the file whole.
"""

from __future__ import annotations

import codecs
import posixpath
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.filesystem import open_in_task
from threadmill.operators.ordering import OrderedGroups
from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize
from threadmill.sources import layouts
from threadmill.sources.exports import (
    ERROR_FIELDS,
    PARSED_FIELDS,
    parse_files,
    build_parse_error,
    to_record_batches,
    parse_file,
)
from threadmill.sources.files import (
    MAX_FILE_BYTES,
    FileListing,
    read_listed_files,
    select_parser,
)

SPLIT_BYTES = 16 << 20

# One error is reported per file: the earliest occurrence of whichever type comes first in this list.
_ERROR_PRECEDENCE = ["encoding", "syntax", "unreadable", "shape"]
_LOOK_BYTES = 1 << 16
# An error within this many bytes of the end of the buffer may just be a truncated token.
_TOKEN_BYTES = 16
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_IS_STRUCTURAL = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)

_RANGE_FIELDS = {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
_COUNT_FIELDS = dict.fromkeys(
    ["quotes", "line_feeds", "opened_if_outside", "opened_if_inside"], pa.int64()
)


def parse_listed_files(
    listing: FileListing, input_format: str = "auto", split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return materialized :func:`exports.parse_files` rows for listed files, splitting exports over ``split_bytes``."""
    is_large = (col("size") > split_bytes) & (
        select_parser(col("path"), input_format) == "export"
    )
    small_files = read_listed_files(
        replace(listing, files=listing.files.where(~is_large))
    )
    parsed = materialize(parse_files(small_files, input_format))
    if listing.largest <= split_bytes:
        return parsed
    return parsed.unionByName(
        _parse_split_files(
            replace(listing, files=listing.files.where(is_large)), split_bytes
        )
    )


def _parse_split_files(listing: FileListing, split_bytes: int) -> DataFrame:
    ranges = listing.files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    ranges = ranges.select(
        "path", "start", least("size", col("start") + split_bytes).alias("end")
    )
    range_counts = materialize(
        _map_byte_ranges(listing, ranges, _count, _COUNT_FIELDS | ERROR_FIELDS)
    )

    ordered = OrderedGroups(range_counts, ["path"], ["start"])
    range_states = ordered.scan(
        sum_before={"quotes_before": col("quotes"), "lines_before": col("line_feeds")}
    )
    depth_delta = when(
        col("quotes_before") % 2 == 0, col("opened_if_outside")
    ).otherwise(col("opened_if_inside"))
    range_states = materialize(
        ordered.with_rows(materialize(range_states)).scan(
            sum_before={"depth": depth_delta}
        )
    )
    parsed = materialize(
        layouts.flatten(
            _map_byte_ranges(listing, range_states, _parse_range, PARSED_FIELDS), "path"
        )
    )

    element_counts = parsed.groupBy("path", "start").agg(count("*").alias("elements"))
    offsets = materialize(
        ordered.with_rows(materialize(element_counts)).scan(
            sum_before={"first": col("elements")}
        )
    )

    def assign_file_positions(rows: DataFrame, range_offsets: DataFrame) -> DataFrame:
        rows = rows.join(range_offsets, ["path", "start"]).withColumn(
            "position", col("position") + col("first")
        )
        return rows.select(parsed.columns).drop("start", "end")

    errors = assign_file_positions(parsed.where(col("reason").isNotNull()), offsets)
    precedence = struct(
        array_position(lit(_ERROR_PRECEDENCE), col("reason")), "byte_offset", "position"
    )
    file_errors = errors.groupBy("path").agg(
        min_by(struct(*errors.columns), precedence).alias("fault")
    )
    file_errors = materialize(file_errors.select("fault.*"))
    valid_offsets = materialize(
        salted_join(offsets, file_errors.select("path"), "path", ["start"], "left_anti")
    )
    return assign_file_positions(parsed, valid_offsets).unionByName(file_errors)


def _map_byte_ranges(
    listing: FileListing,
    ranges: DataFrame,
    func: Callable[[pa.NativeFile, dict], Iterable[dict]],
    fields: dict,
) -> DataFrame:
    root_uri = listing.root_uri
    schema = pa.schema(_RANGE_FIELDS | fields)

    def map_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, root = open_in_task(root_uri)
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            try:
                with fs.open_input_file(
                    posixpath.join(root, byte_range["path"])
                ) as file:
                    results = func(file, byte_range)
            except (FileNotFoundError, PermissionError):
                results = parse_file(None)
            yield from (
                {name: byte_range[name] for name in _RANGE_FIELDS} | row
                for row in results
            )

    partitioned = ranges.repartition(listing.tasks, "path", "start")
    return partitioned.mapInArrow(
        lambda batches: to_record_batches(map_ranges(batches), schema),
        from_arrow_schema(schema),
    )


def _count(file: pa.NativeFile, own: dict) -> list[dict]:
    """Compute the ``_COUNT_FIELDS`` of the byte range ``own`` and report its first invalid UTF-8 byte, if any."""
    start = own["start"]
    length = own["end"] - own["start"]
    raw = file.read_at(length + _TOKEN_BYTES, start)
    _, tokens, quote_parity = _find_structural_bytes(
        raw[:length], _is_escaped(file, start)
    )
    deltas = (
        int(_DEPTH_DELTAS[tokens[quote_parity == in_string]].sum())
        for in_string in (False, True)
    )
    counts = dict(
        zip(
            _COUNT_FIELDS,
            [
                np.count_nonzero(tokens == ord('"')),
                raw.count(b"\n", 0, length),
                *deltas,
            ],
        )
    )
    # A multi-byte character that spans the range boundary is validated by the previous range.
    skipped = (
        len(raw[:3]) - len(raw[:3].lstrip(_UTF8_CONTINUATION_BYTES)) if start else 0
    )
    try:
        codecs.utf_8_decode(raw[skipped:], "strict", start + len(raw) == file.size())
    except UnicodeDecodeError as error:
        counts |= build_parse_error(
            "encoding", raw[: skipped + error.start], f"Not UTF-8: {error.reason}."
        )
    return [counts]


def _parse_range(file: pa.NativeFile, own: dict) -> list[dict]:
    """Parse the elements that follow a range's top-level commas or the start of the file, numbering them from 0."""
    start = own["start"]
    end = own["end"]
    is_array = _is_json_array(file)
    prefix = b""
    rows = [{name: own[name] for name in ERROR_FIELDS}] if own["reason"] else None
    if start and not rows:
        raw = file.read_at(end - start, start) if is_array else b""
        if not len(
            commas := _find_element_separators(
                raw, own["depth"], own["quotes_before"] % 2, _is_escaped(file, start)
            )
        ):
            return []
        prefix = raw[: commas[0]]
    rows = rows or _parse_from_offset(file, start + len(prefix), end, is_array)
    if rows and rows[0].get("line_no"):
        rows[0]["byte_offset"] += start + len(prefix)
        rows[0]["line_no"] += own["lines_before"] + prefix.count(b"\n")
    return rows


def _parse_from_offset(
    file: pa.NativeFile, first: int, end: int, is_array: bool
) -> list[dict]:
    """Parse from offset ``first`` to the first top-level comma at or after ``end``, reading ahead as needed.

    ``first`` is either the offset of a top-level comma or 0 for the start of the file.
    """
    length = end - first + _LOOK_BYTES
    while True:
        raw = (
            b"[" + file.read_at(length - 1, first + 1)
            if first
            else file.read_at(length, 0)
        )
        commas = _find_element_separators(raw if is_array else b"")
        if len(commas_past_end := commas[commas >= end - first]):
            return parse_file(raw[: commas_past_end[0]] + b"]", may_be_empty=False)
        if first + length >= file.size():
            return parse_file(raw, may_be_empty=not first)
        # An unmatched quote can hide every later comma, so check the buffer for an error before reading more.
        [error] = parse_file(raw.rstrip(_UTF8_CONTINUATION_BYTES)[:-1] + b"\0")
        if error.get("byte_offset", 0) < len(raw) - _TOKEN_BYTES:
            return [error]
        if length >= MAX_FILE_BYTES:
            return parse_file(None)
        length = min(2 * length, MAX_FILE_BYTES)


def _find_structural_bytes(raw: bytes, is_escaped: bool) -> tuple[np.ndarray, ...]:
    """Return the offsets and values of unescaped quotes, brackets and commas, and the running quote parity at each."""
    masked = (
        (b"\\" * is_escaped + raw)
        .replace(b"\\\\", b"..")
        .replace(b'\\"', b"..")[is_escaped:]
    )
    offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_STRUCTURAL), np.bool_))
    tokens = np.frombuffer(masked, np.uint8)[offsets]
    return offsets, tokens, np.logical_xor.accumulate(tokens == ord('"'))


def _find_element_separators(
    raw: bytes, depth: int = 0, in_string: int = 0, is_escaped: bool = False
) -> np.ndarray:
    """Return the offsets of the top-level array's commas, given the parser state at the start of ``raw``."""
    offsets, tokens, quote_parity = _find_structural_bytes(raw, is_escaped)
    offsets = offsets[quote_parity == in_string]
    tokens = tokens[quote_parity == in_string]
    return offsets[(tokens == ord(",")) & (depth + _DEPTH_DELTAS[tokens].cumsum() == 1)]


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether ``offset`` is immediately preceded by an odd number of backslashes."""
    run_start = offset
    while run_start and (
        block := file.read_at(min(run_start, 64), max(run_start - 64, 0))
    ).endswith(b"\\"):
        run_start -= len(block) - len(block.rstrip(b"\\"))
    return (offset - run_start) % 2 == 1


def _is_json_array(file: pa.NativeFile) -> bool:
    blocks = (
        file.read_at(_LOOK_BYTES, offset).lstrip(b" \t\n\r")
        for offset in range(0, file.size(), _LOOK_BYTES)
    )
    return next(filter(None, blocks), b"").startswith(b"[")
