"""Incrementally update message tables from a feed of conversation snapshots, one numbered batch at a time.

Snapshots are ordered by ``exported_at`` (nulls first) and then ``line_id``, never by arrival time. The result is
therefore independent of how lines are batched, ordered or duplicated, and a late-arriving older snapshot never
overwrites newer data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from threadmill.operators.normalize import normalize_conversations
from threadmill.operators.skew import salted_join
from threadmill.schemas import MESSAGES
from threadmill.scratch import materialize, scratch_scope
from threadmill.sinks.batches import format_batch_name
from threadmill.sinks.keyed import KeyedTable
from threadmill.sinks.store import Store
from threadmill.sources import feed

SNAPSHOT_ORDER = ("exported_at", "line_id")

_SCHEMA = f"{MESSAGES.ddl}, line_id bigint, exported_at timestamp"


def ingest_lines(store: Store, batch_name: str, lines: DataFrame) -> DataFrame:
    """Deduplicate lines, quarantine new ones that are not JSON objects, and return the messages of the valid lines."""
    parsed_df = materialize(feed.parse_feed_lines(feed.deduplicate_lines(lines)))
    quarantined_df = store.rejected_lines.read().select("line_id")
    store.rejected_lines.append(
        batch_name,
        feed.rejected_lines(parsed_df).join(quarantined_df, "line_id", "left_anti"),
    )
    return normalize_conversations(
        feed.line_conversations(parsed_df), keep=SNAPSHOT_ORDER
    )


def merged_messages(store: Store) -> KeyedTable:
    """Return the table holding the latest version of every message ever ingested."""
    return store.keyed("merged_messages", _SCHEMA, "conversation_id", "message_id")


@scratch_scope()
def merge_reexports(store: Store, batch_no: int, lines: DataFrame) -> None:
    """Upsert a batch into :func:`merged_messages`, retaining messages that are missing from a newer snapshot."""
    table = merged_messages(store)
    if not table.has(batch_no):
        messages_df = ingest_lines(store, f"merge-{format_batch_name(batch_no)}", lines)
        _upsert_newer(table, batch_no, messages_df, [*SNAPSHOT_ORDER, "order_index"])


def latest_snapshots(store: Store) -> KeyedTable:
    """Return the table holding the messages of each conversation's latest snapshot."""
    return store.keyed("latest_snapshots", _SCHEMA, "conversation_id")


@scratch_scope()
def mirror_snapshots(store: Store, batch_no: int, lines: DataFrame) -> None:
    """Upsert a batch into :func:`latest_snapshots`, removing messages that are missing from a newer snapshot."""
    table = latest_snapshots(store)
    if not table.has(batch_no):
        _upsert_newer(
            table,
            batch_no,
            ingest_lines(store, f"mirror-{format_batch_name(batch_no)}", lines),
            SNAPSHOT_ORDER,
        )


def _upsert_newer(
    table: KeyedTable,
    batch_no: int,
    messages_df: DataFrame,
    version_cols: Sequence[str],
) -> None:
    """Upsert each key's latest rows by ``version_cols``, unless the table has the same or a newer version.

    Versions are compared using only the key and version columns, and only for the conversations in the batch.
    """
    incoming_df = materialize(messages_df)
    columns = [*table.key, *version_cols]
    existing_df = table.read(near=incoming_df).select(
        *columns, lit(True).alias("is_stored")
    )
    candidates_df = existing_df.union(incoming_df.select(*columns, lit(False)))
    precedence = struct(struct(*version_cols).alias("version"), "is_stored")
    latest_df = candidates_df.groupBy(*table.key).agg(F.max(precedence).alias("best"))
    newer_df = latest_df.filter(~col("best.is_stored")).select(
        struct(*table.key, "best.version").alias("offer")
    )
    keyed_df = incoming_df.withColumn(
        "offer", struct(*table.key, struct(*version_cols).alias("version"))
    )
    table.upsert(
        batch_no,
        salted_join(keyed_df, newer_df, "offer", ["order_index"], "left_semi").drop(
            "offer"
        ),
    )
