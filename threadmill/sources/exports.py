"""Parse chat exports and plain-text notes into conversations.

A conversation is a row of ``source_file``, ``conversation_pos``, ``conversation_id``, ``layout`` and ``messages``,
an array of raw messages in document order. Every file is parsed once, in Arrow batches and without a shuffle.
"""

import json
import logging
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.functions import text
from threadmill.sources import export_json, layouts
from threadmill.sources.files import MAX_FILE_BYTES, select_parser

logger = logging.getLogger(__name__)

DIAGNOSTIC_SCHEMA = (
    "file string, problem string, conversation_pos bigint, conversation_id string,"
    " byte_offset bigint, line_no bigint, detail string"
)
NO_MESSAGES = "no_messages"
ERROR_FIELDS = {
    "reason": pa.string(),
    "byte_offset": pa.int64(),
    "line_no": pa.int64(),
    "detail": pa.string(),
}
PARSED_FIELDS = {
    "position": pa.int64(),
    "raw": export_json.RAW_CONVERSATION,
    "note": pa.string(),
    **ERROR_FIELDS,
}

_ROWS_PER_BATCH = 256
_MAX_WARNING_EXAMPLES = 20


def parse_files(files: DataFrame, input_format: str = "auto") -> DataFrame:
    """Parse each file into a ``note`` row, one row per conversation, or an error row with its ``reason`` and location.

    Materializing the result lets multiple tasks clean a single large export in parallel.
    """
    schema = pa.schema({"path": pa.string(), **PARSED_FIELDS})

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = (file.as_py().values() for file in batch.to_struct_array())
            rows = (
                {"path": path, **row}
                for path, content, parser in files
                for row in parse_file(content, parser)
            )
            yield from to_record_batches(rows, schema)

    routed = files.select(
        "path", "content", select_parser(col("path"), input_format).alias("route")
    )
    parsed = routed.where(col("route") != "labels").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )
    return layouts.flatten(parsed, "path")


def failed_files(examined: DataFrame) -> DataFrame:
    """Return an error log row for each file that cannot be ingested, with the error location and cause."""
    location = concat(lit("Line "), "line_no", lit(", byte "), "byte_offset", lit(":"))
    element = concat(lit("Element "), "position", lit(":"))
    error = concat_ws(" ", location, element, "detail").alias("error")
    failed = examined.where(col("reason").isNotNull())
    return failed.select(
        lit("ingest").alias("stage"), col("path").alias("file"), "reason", error
    )


def diagnostics(examined: DataFrame) -> DataFrame:
    """Return a diagnostic row for each problem a user could fix: failed files and conversations without messages."""
    is_empty = array_size("messages.input_pos") == 0
    return examined.where(col("reason").isNotNull() | is_empty).select(
        col("path").alias("file"),
        coalesce("reason", lit(NO_MESSAGES)).alias("problem"),
        col("position").alias("conversation_pos"),
        when(is_empty, col("conversation_id")).alias("conversation_id"),
        "byte_offset",
        "line_no",
        coalesce("detail", lit("The conversation has no messages.")).alias("detail"),
    )


def warn_empty_conversations(diagnostics_df: DataFrame) -> None:
    """Log the number of empty conversations reported by :func:`diagnostics`, with the first few as examples."""
    empty = diagnostics_df.where(col("problem") == NO_MESSAGES)
    if examples := empty.orderBy("file", "conversation_pos").take(
        _MAX_WARNING_EXAMPLES
    ):
        count = (
            len(examples) if len(examples) < _MAX_WARNING_EXAMPLES else empty.count()
        )
        names = ", ".join(f"{row.conversation_id!r} in {row.file}" for row in examples)
        logger.warning(
            "Skipped %d conversations without messages, starting with %s.", count, names
        )


def file_conversations(examined: DataFrame) -> DataFrame:
    """Return the conversations of all valid files. A note becomes a one-message conversation named after its file."""
    return examined.where(col("reason").isNull()).select(
        col("path").alias("source_file"),
        col("position").alias("conversation_pos"),
        "conversation_id",
        coalesce("layout", lit("text")).alias("layout"),
        coalesce("messages", _note_to_messages(col("note"))).alias("messages"),
    )


def notes_to_conversations(notes: DataFrame) -> DataFrame:
    """Convert ``(source_file, note)`` rows to one-message conversations."""
    return notes.select(
        "source_file",
        lit(0).cast("bigint").alias("conversation_pos"),
        text.file_stem(col("source_file")).alias("conversation_id"),
        lit("text").alias("layout"),
        _note_to_messages(col("note")).alias("messages"),
    )


def parse_file(
    content: bytes | None, parser: str = "export", may_be_empty: bool = True
) -> list[dict]:
    """Parse one file on an executor into ``PARSED_FIELDS`` rows: its note, its conversations or a single error."""
    if content is None:
        detail = f"The file cannot be opened, or holds a note or a conversation of over {MAX_FILE_BYTES:,} bytes."
        return [{"reason": "unreadable", "detail": detail}]
    try:
        decoded = content.decode()
        if parser == "text":
            return [{"position": 0, "note": content}]
        conversations, errors = [], []
        for position, value in export_json.items(decoded, may_be_empty):
            if type(value) is dict:
                conversations.append(
                    {
                        "position": position or 0,
                        "raw": export_json.extract_raw_conversation(value),
                    }
                )
            elif not errors:
                detail = (
                    "The file holds"
                    if position is None
                    else "An element of the array is"
                )
                errors.append(
                    {
                        "reason": "shape",
                        "position": position,
                        "detail": f"{detail} no conversation object.",
                    }
                )
        return errors or conversations
    except UnicodeDecodeError as error:
        return [
            build_parse_error(
                "encoding", content[: error.start], f"Not UTF-8: {error.reason}."
            )
        ]
    except json.JSONDecodeError as error:
        return [
            build_parse_error(
                "syntax",
                decoded[: error.pos].encode(),
                f"{error.msg.removesuffix(' at')} here.",
            )
        ]
    except RecursionError:
        return [
            {
                "reason": "unreadable",
                "detail": "The values are nested more deeply than the parser can follow.",
            }
        ]


def build_parse_error(reason: str, prefix: bytes, detail: str) -> dict:
    return {
        "reason": reason,
        "byte_offset": len(prefix),
        "line_no": 1 + prefix.count(b"\n"),
        "detail": detail,
    }


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _note_to_messages(note: Column) -> Column:
    message = struct(
        lit(0),
        lit(None),
        lit("user"),
        text.normalize_line_breaks(note),
        lit(None),
        lit(None),
    )
    return array(message.cast(layouts.MESSAGE_TYPE))
