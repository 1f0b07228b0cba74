"""Flatten the two conversation export layouts: a ``mapping`` of nodes on any number of branches, or a plain list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
)

from threadmill.functions.expressions import built_once
from threadmill.functions.text import file_stem, first_non_empty, strip

MESSAGE_TYPE = "struct<input_pos bigint, message_id string, role string, content string, time_number double, time_text string>"


def flatten(parsed: DataFrame, path_col: str) -> DataFrame:
    """Replace each ``raw`` conversation with its ``conversation_id``, ``layout`` and ``messages`` in document order.

    A missing ID defaults to the stem of the file path in ``path_col``. Messages without content are dropped.
    """
    raw_id = first_non_empty(col("raw.id"), col("raw.conversation_id"))
    return parsed.withColumns(
        {
            "conversation_id": coalesce(raw_id, file_stem(col(path_col))),
            **_build_flattened_columns(),
        }
    ).drop("raw")


@built_once
def _build_flattened_columns() -> dict[str, Column]:
    has_nodes = array_size("raw.mapping") > 0
    raw_messages = col("raw.messages")
    entries = when(array_size(raw_messages) > 0, raw_messages).otherwise(
        col("raw.conversation")
    )
    messages = when(has_nodes, transform("raw.mapping", _node_to_message)).otherwise(
        transform(entries, _entry_to_message)
    )
    return {
        "layout": when(has_nodes, "mapping").when(~has_nodes, "list"),
        "messages": F.filter(messages, lambda message: message["content"] != ""),
    }


def _node_to_message(node: Column, position: Column) -> Column:
    content = strip(array_join(node["parts"], "\n"))
    return _build_message(
        node, position, [node["id"], node["node_id"]], [node["role"]], content
    )


def _entry_to_message(entry: Column, position: Column) -> Column:
    content = first_non_empty(entry["text"], array_join(entry["parts"], "\n"))
    return _build_message(
        entry,
        position,
        [entry["id"], entry["message_id"]],
        [entry["role"], entry["author"]],
        content,
    )


def _build_message(
    raw: Column,
    position: Column,
    ids: list[Column],
    roles: list[Column],
    content: Column,
) -> Column:
    role = first_non_empty(*roles, lit("user"))
    time_fields = (raw["time_number"], raw["time_text"])
    return struct(position, first_non_empty(*ids), role, content, *time_fields).cast(
        MESSAGE_TYPE
    )
