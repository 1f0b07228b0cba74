"""Structured Streaming jobs. Each takes a stream and a store, and returns the running query.

Each job checkpoints to its store, so it resumes on restart. Writes are idempotent: each is named after its micro-batch
and is skipped if it already exists, so replaying a batch after a failure does not duplicate rows.

Exports arrive months after their messages were written, so the jobs use no watermarks and never drop late data. State
therefore grows with the corpus, and holds only keys, hashes and counts, never text.

With ``interval`` (such as ``"1 minute"``) a job runs until stopped; otherwise it processes available data and exits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, size, unhex, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadmill.concurrency import background
from threadmill.functions.expressions import pushdown_barrier, row_id
from threadmill.functions.times import utc_day
from threadmill.operators import extraction, sequences
from threadmill.operators.features import FEATURE_SCHEMA, features_from_rules
from threadmill.operators.normalize import normalize_conversations
from threadmill.plans.feeds import mirror_snapshots
from threadmill.plans.run import STREAMED_SIGNALS_PREFIX
from threadmill.schemas import EVENTS, MESSAGES, SIGNAL_ORDER, VARIABLES
from threadmill.scratch import materialize, scratch_scope
from threadmill.sinks.batches import format_batch_name
from threadmill.sinks.keyed import KeyedTable
from threadmill.sinks.store import Store
from threadmill.sources import exports
from threadmill.sources.files import list_tree
from threadmill.sources.large_exports import parse_listed_files
from threadmill.sources.rules import Rule, filter_rules_by_kind

_PENDING_EVENT_SCHEMA = (
    "conversation_id string, event_type string, label string, created_at timestamp,"
    " source_file string, conversation_pos bigint, order_index bigint, rule_pos bigint, arrived_in bigint"
)


def ingest_exports(
    files: DataFrame,
    store: Store,
    input_format: str = "auto",
    interval: str | None = None,
) -> StreamingQuery:
    """Append messages from incoming export files and log failed files. Previously seen paths are skipped."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files = batch_df.dropDuplicates(["path"]).join(
            _register_new_paths(store, batch_df, batch_id), "path", "left_semi"
        )
        _ingest(
            store,
            f"ingest-{format_batch_name(batch_id)}",
            materialize(exports.parse_files(new_files, input_format)),
        )

    return _start(files, store, "ingest_exports", process_batch, interval)


def ingest_folder(
    folder: str, store: Store, input_format: str = "auto", interval: str | None = None
) -> StreamingQuery:
    """Ingest new export files from a directory tree. Use either this or :func:`ingest_exports` per store, not both.

    Spark's file source skips empty and hidden files, so every micro-batch lists the tree the same way as a batch run.
    """

    def process_batch(_: DataFrame, batch_id: int) -> None:
        listing = list_tree(store.spark, folder)
        if not (
            new_paths := _register_new_paths(store, listing.files, batch_id)
        ).isEmpty():
            listing = replace(
                listing, files=listing.files.join(new_paths, "path", "left_semi")
            )
            _ingest(
                store,
                f"ingest-{format_batch_name(batch_id)}",
                parse_listed_files(listing, input_format),
            )

    trigger_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return _start(trigger_stream, store, "ingest_exports", process_batch, interval)


def extract_signals(
    messages: DataFrame, rules: list[Rule], store: Store, interval: str | None = None
) -> StreamingQuery:
    """Extract events and variables from incoming messages and append them to the store."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = STREAMED_SIGNALS_PREFIX + format_batch_name(batch_id)
        signals = materialize(batch_df)
        with background(store.spark) as submit:
            submit(
                lambda: store.append(
                    EVENTS, batch_name, extraction.to_stored_events(signals)
                )
            )
            submit(
                lambda: store.append(
                    VARIABLES, batch_name, extraction.to_variables(signals)
                )
            )

    return _start(
        extraction.extract_rule_signals(messages, rules),
        store,
        "extract_signals",
        process_batch,
        interval,
    )


def features_table(store: Store) -> KeyedTable:
    return store.keyed("features", FEATURE_SCHEMA, "conversation_id")


def track_features(
    messages: DataFrame, rules: list[Rule], store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`features_table`. Each batch upserts only the conversations that changed."""
    features = features_from_rules(messages, rules)
    return _start_upserts(
        features, store, "track_features", features_table(store), interval
    )


def daily_counts_table(store: Store) -> KeyedTable:
    schema = "event_day date, event_type string, event_count bigint"
    return store.keyed("daily_event_counts", schema, "event_day", "event_type")


def count_daily_events(
    messages: DataFrame, rules: list[Rule], store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`daily_counts_table` by message creation date, deduplicating re-exported messages.

    Rules are matched before deduplication, so only messages with an event are shuffled and kept in state, as a hash.
    """
    message_hash = row_id(
        "conversation_id",
        "message_id",
        unix_micros("created_at").alias("created_at"),
        "content",
    )
    event_types = extraction.matching_rules(
        col("content"), filter_rules_by_kind(rules, "event")
    )["signal_name"]
    matched_messages = (
        messages.filter(col("created_at").isNotNull())
        .withColumn("event_types", pushdown_barrier(event_types))
        .filter(size("event_types") > 0)
        .select(
            unhex(message_hash).alias("identity"),
            utc_day(col("created_at")).alias("event_day"),
            "event_types",
        )
    )
    counts = (
        _deduplicate_locally(matched_messages, "identity")
        .dropDuplicates(["identity"])
        .select("event_day", explode("event_types").alias("event_type"))
        .groupBy("event_day", "event_type")
        .agg(count("*").alias("event_count"))
    )
    return _start_upserts(
        counts, store, "count_daily_events", daily_counts_table(store), interval
    )


def mirror_latest_snapshots(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``plans.feeds.latest_snapshots`` from a snapshot feed."""
    return _start(
        lines,
        store,
        "mirror_snapshots",
        lambda df, batch_id: mirror_snapshots(store, batch_id, df),
        interval,
    )


def open_blockers_table(store: Store) -> KeyedTable:
    schema = "conversation_id string, open_blockers bigint, label string, blocked_since timestamp"
    return store.keyed("open_blockers", schema, "conversation_id")


def track_open_blockers(
    messages: DataFrame, rules: list[Rule], store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`open_blockers_table`, which lists conversations with a blocker and no later success.

    Open blockers per conversation are unbounded, so they are stored as table rows rather than a single state value.
    Each batch reads the rows of the affected conversations, and writes only inserts and deletes.
    """
    pending_table = store.keyed(
        "unsettled_events",
        _PENDING_EVENT_SCHEMA,
        "conversation_id",
        *SIGNAL_ORDER,
        "arrived_in",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = batch_df.withColumn("arrived_in", lit(batch_id)).to(
            StructType.fromDDL(_PENDING_EVENT_SCHEMA)
        )
        incoming = materialize(incoming)
        current = stored = materialize(pending_table.read(near=incoming))
        if not pending_table.has(batch_id):
            current = materialize(
                sequences.get_open_blockers_and_latest_success(
                    stored.unionByName(incoming)
                )
            )
            obsolete = stored.join(current, pending_table.key, "left_anti")
            pending_table.upsert(
                batch_id, current.filter(col("arrived_in") == batch_id), clear=obsolete
            )
        affected_ids = incoming.select("conversation_id").distinct()
        open_blockers_table(store).upsert(
            batch_id, sequences.open_blockers(current), clear=affected_ids
        )

    events = extraction.extract_events(
        messages, sequences.blocker_and_outcome_rules(rules)
    )
    return _start(events, store, "track_open_blockers", process_batch, interval)


def _register_new_paths(store: Store, files: DataFrame, batch_id: int) -> DataFrame:
    """Return the paths first seen in this batch. They are recorded immediately, so a replay returns the same paths."""
    seen_table = store.keyed("seen_files", "path string, first_seen_in bigint", "path")
    paths = materialize(files.select("path").distinct())
    if seen_table.has(batch_id):
        return seen_table.read(near=paths).filter(col("first_seen_in") == batch_id)
    new_paths = materialize(
        paths.join(seen_table.read(near=paths), "path", "left_anti")
    )
    if not new_paths.isEmpty():
        seen_table.upsert(
            batch_id, new_paths.withColumn("first_seen_in", lit(batch_id))
        )
    return new_paths


def _ingest(store: Store, batch_name: str, parsed_files: DataFrame) -> None:
    with background(store.spark) as submit:
        submit(
            lambda: store.append(
                MESSAGES,
                batch_name,
                normalize_conversations(exports.file_conversations(parsed_files)),
            )
        )
        submit(
            lambda: store.errors.append(batch_name, exports.failed_files(parsed_files))
        )
        submit(
            lambda: store.diagnostics.append(
                batch_name, exports.diagnostics(parsed_files)
            )
        )


def _deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch to reduce skew: streaming ``dropDuplicates`` shuffles a key's rows to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def _start_upserts(
    changes: DataFrame,
    store: Store,
    job_name: str,
    table: KeyedTable,
    interval: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits state only when the batch is consumed, so a replayed batch must still be read.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    return _start(changes, store, job_name, upsert_batch, interval)


def _start(
    stream: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", store.folder / f"checkpoints/{job_name}"
    ).start()
