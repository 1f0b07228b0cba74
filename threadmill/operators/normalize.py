"""Normalize raw messages into the messages table: order and trim them, fix roles and ids, add hashes and sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from threadmill.functions import text
from threadmill.functions.expressions import bind, built_once
from threadmill.functions.times import parse_time
from threadmill.operators.ordering import OrderedGroups
from threadmill.schemas import MESSAGE_ORDER, ROLES

MESSAGE_COLUMNS = (
    "conversation_id",
    "message_id",
    "created_at",
    "role",
    "content",
    "content_hash",
    "tokens_est",
    *MESSAGE_ORDER,
)


def normalize_conversations(
    conversations: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode parsed conversations into normalized messages, passing through the ``keep`` columns.

    Each conversation is a single row, so its message array is sorted without a shuffle.
    """
    conversation_cols = ["conversation_id", "source_file", "conversation_pos", *keep]
    sorted_messages = posexplode(_sort_messages_by_time()).alias(
        "order_index", "message"
    )
    numbered = conversations.select(*conversation_cols, sorted_messages).select(
        *conversation_cols, "order_index", "message.*"
    )
    return _clean_messages(numbered).select(*MESSAGE_COLUMNS, *keep)


def normalize_messages(raw_messages: DataFrame) -> DataFrame:
    """Build the messages table from unordered input with one row per raw message."""
    timestamped = with_parsed_times(raw_messages.filter(col("content") != ""))
    groups = OrderedGroups(
        timestamped.withColumn("sort_time", _sort_time(col("created_at"))),
        group=("source_file", "conversation_pos"),
        order=("sort_time", "input_pos"),
    )
    return _clean_messages(groups.numbered("order_index")).select(*MESSAGE_COLUMNS)


def with_parsed_times(raw_messages: DataFrame) -> DataFrame:
    """Add ``created_at`` and a ``time_status`` of ``parsed``, ``missing`` or ``bad``."""
    time_number = col("time_number")
    time_text = col("time_text")
    status = (
        when(col("created_at").isNotNull(), "parsed")
        .when(time_number.isNull() & time_text.isNull(), "missing")
        .otherwise("bad")
    )
    return raw_messages.withColumn(
        "created_at", parse_time(time_number, time_text)
    ).withColumn("time_status", status)


def with_content_measures(messages: DataFrame) -> DataFrame:
    """Derive ``content_hash`` and ``tokens_est`` from ``content``, skipping columns that already exist."""
    derived_cols = {
        "content_hash": text.sha256(col("content")),
        "tokens_est": text.estimate_tokens(col("content")),
    }
    return messages.withColumns(
        {
            name: value
            for name, value in derived_cols.items()
            if name not in messages.columns
        }
    )


def normalization_audit(raw_messages: DataFrame) -> DataFrame:
    """Count dropped and repaired rows per source file, to help identify exporters that lose data."""
    has_content = col("kept")
    df = with_parsed_times(raw_messages).withColumn(
        "kept", text.has_text(col("content")).eqNullSafe(True)
    )
    return df.groupBy("source_file").agg(
        count("*").alias("raw_rows"),
        count_if(~has_content).alias("dropped_rows"),
        count_if(has_content).alias("kept_rows"),
        count_if(has_content & ~_has_known_role()).alias("roles_replaced"),
        count_if(has_content & text.first_non_empty(col("message_id")).isNull()).alias(
            "ids_filled"
        ),
        count_if(has_content & (col("time_status") == "missing")).alias(
            "times_missing"
        ),
        count_if(has_content & (col("time_status") == "bad")).alias("times_bad"),
    )


@built_once
def _sort_messages_by_time() -> Column:
    def to_sortable_struct(message: Column) -> Column:
        def build_struct(created_at: Column) -> Column:
            fields = (
                message[name].alias(name)
                for name in ("input_pos", "message_id", "role", "content")
            )
            return struct(
                _sort_time(created_at).alias("sort_time"),
                *fields,
                created_at.alias("created_at"),
            )

        return bind(
            parse_time(message["time_number"], message["time_text"]), build_struct
        )

    return sort_array(transform("messages", to_sortable_struct))


def _sort_time(created_at: Column) -> Column:
    """Return the sort key in epoch microseconds, treating null timestamps as the epoch."""
    return coalesce(unix_micros(created_at), lit(0))


def _has_known_role() -> Column:
    return col("role").isin(*ROLES).eqNullSafe(True)


def _clean_messages(numbered: DataFrame) -> DataFrame:
    """Drop blank messages and normalize the rest. Runs after numbering so that the filter cannot shift generated ids."""
    generated_id = concat_ws("-", "conversation_id", "order_index")
    cleaned = numbered.filter(text.has_text(col("content"))).withColumns(
        {
            "message_id": text.first_non_empty(col("message_id"), generated_id),
            "role": when(_has_known_role(), col("role")).otherwise("user"),
            "content": text.strip(col("content")),
            "order_index": col("order_index").cast("bigint"),
        }
    )
    return with_content_measures(cleaned)
