"""Ingestion queries that parse export files, feeds and notes into normalized messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, inline, size, when

from threadmill.operators import normalize
from threadmill.plans.feeds import ingest_lines
from threadmill.scratch import materialize
from threadmill.sinks.store import Store
from threadmill.sources import exports, feed
from threadmill.sources.files import select_parser
from threadmill.sources.tables import InputTables


def exported_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each JSON export conversation with its ID, layout and message count. Skip empty ones with a warning."""
    files = (
        InputTables(spark, folder)
        .read_for_parsing("export_files")
        .filter(select_parser(col("path")) == "export")
    )
    parsed = materialize(exports.parse_files(files))
    exports.warn_empty_conversations(exports.diagnostics(parsed))
    conversations = exports.file_conversations(parsed).withColumn(
        "message_count", size("messages").cast("bigint")
    )
    return conversations.filter(col("message_count") > 0).drop("messages")


def node_map_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten feed conversations in the node-map layout to one raw message per node, including all branches."""
    return _read_raw_messages(spark, folder, "mapping").withColumnRenamed(
        "input_pos", "node_pos"
    )


def listed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten feed conversations in the list layout to one raw message per entry."""
    return _read_raw_messages(spark, folder, "list")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalized messages for every snapshot in the feed. Lines that are not JSON objects are quarantined."""
    lines = InputTables(spark, folder).read("export_lines")
    return ingest_lines(Store.temporary(spark), "feed", lines).select(
        *normalize.MESSAGE_COLUMNS
    )


def note_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each plain-text document to a single-message conversation."""
    notes = (
        InputTables(spark, folder)
        .read("documents")
        .select(
            format_string("%d.txt", "doc_id").alias("source_file"),
            col("text").alias("note"),
        )
    )
    return normalize.normalize_conversations(exports.notes_to_conversations(notes))


def normalized_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Order and normalize the raw messages."""
    return normalize.normalize_messages(InputTables(spark, folder).read("raw_messages"))


def parsed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw message's timestamp and flag missing or unparseable values."""
    messages = normalize.with_parsed_times(
        InputTables(spark, folder).read("raw_messages")
    )
    return messages.select(
        "source_file", "conversation_pos", "input_pos", "created_at", "time_status"
    )


def normalization_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the records that normalization drops or repairs in each source file."""
    return normalize.normalization_audit(
        InputTables(spark, folder).read("raw_messages")
    )


def _read_raw_messages(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    lines = feed.deduplicate_lines(InputTables(spark, folder).read("export_lines"))
    conversations = feed.line_conversations(feed.parse_feed_lines(lines))
    return conversations.select(
        "line_id", inline(when(col("layout") == layout, col("messages")))
    )
