"""Queries for chunking language model input and analyzing the model call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from threadmill.operators import call_log, chunking, replies
from threadmill.operators.chunking import CHUNK_KEY
from threadmill.operators.extraction import MATCH_COLUMNS, extract_events
from threadmill.scratch import materialize
from threadmill.sinks.store import Store
from threadmill.sources.tables import InputTables

TRANSCRIPT_PAGE_CHARS = 1_000_000


def chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Split each conversation's text into chunks that fit in a prompt."""
    return chunking.chunk_conversations(
        InputTables(spark, folder).read("chat_messages")
    )


def transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's full transcript, paginated to support any length."""
    pages = chunking.chunk_conversations(
        InputTables(spark, folder).read("chat_messages"), TRANSCRIPT_PAGE_CHARS
    )
    return pages.select(
        "conversation_id",
        col("chunk_index").alias("page_index"),
        col("chunk_text").alias("text"),
    )


def call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged call's outcome (success or failure type), with item counts for valid replies."""
    counts = (
        array_size(f"{kind}s").cast("bigint").alias(f"{kind}_count")
        for kind in ("event", "variable")
    )
    return call_log.check_calls(_read_call_log(spark, folder)).select(
        "call_id", *CHUNK_KEY, "outcome", *counts
    )


def reply_items(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the events and variables from every valid reply."""
    items = replies.extract_reply_signals(
        call_log.check_calls(_read_call_log(spark, folder)), keep=["call_id"]
    )
    return items.select("call_id", "item_pos", *CHUNK_KEY, *MATCH_COLUMNS, "var_type")


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return an audit receipt for each answered chunk."""
    table = Store.temporary(spark).receipts
    table.append(
        "log",
        call_log.logged_receipts(chunks(spark, folder), _read_call_log(spark, folder)),
    )
    return table.read().drop("extraction")


def signals_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return model signals plus rule-based signals for conversations with unanswered chunks, and log those chunks."""
    tables = InputTables(spark, folder)
    answers = _load_chunk_answers(tables)
    Store.temporary(spark).errors.append("extract", replies.call_errors(answers))
    signals = replies.signals_with_fallback(answers, tables.messages, tables.rules)
    return signals.select("conversation_id", *MATCH_COLUMNS, "extractor")


def pending_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chunks to send when resuming an interrupted extraction."""
    return call_log.pending_chunks(chunks(spark, folder), _read_call_log(spark, folder))


def failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly call failure rates per model, with a breakdown by failure type."""
    return call_log.failure_rates(_read_call_log(spark, folder))


def rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the model and the rules on which conversations contain each event type."""
    tables = InputTables(spark, folder)
    return call_log.rule_agreement(
        _load_chunk_answers(tables), extract_events(tables.messages, tables.rules)
    )


def _read_call_log(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables(spark, folder).read_for_parsing("model_calls")


def _load_chunk_answers(tables: InputTables) -> DataFrame:
    keys = chunking.chunk_keys(tables.read("chat_messages"))
    return materialize(
        call_log.select_chunk_answers(
            keys, tables.read_for_parsing("model_calls")
        ).drop("response")
    )
