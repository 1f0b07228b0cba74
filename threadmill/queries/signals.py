"""Conversation-level and corpus-level analytics on extracted events and variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import extraction, sequences, signal_stats, sketches, summary
from threadmill.operators.features import features_from_rules
from threadmill.scratch import materialize
from threadmill.sinks.store import Store
from threadmill.sources.tables import InputTables


def conversation_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-conversation features: size, sentiment, counts per event type and two flags."""
    tables = InputTables(spark, folder)
    return features_from_rules(tables.messages, tables.rules)


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages, events and variables in each conversation."""
    tables = InputTables(spark, folder)
    signals = materialize(
        extraction.extract_rule_signals(tables.messages, tables.rules).select(
            "conversation_id", "kind"
        )
    )
    events, variables = (
        signals.filter(signals["kind"] == kind) for kind in ("event", "variable")
    )
    return summary.summarize_conversations(
        tables.read("chat_messages"), events, variables
    )


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by type, in order of first occurrence."""
    return signal_stats.event_type_counts(_extract_events(InputTables(spark, folder)))


def top_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequently extracted variable names."""
    return signal_stats.top_variables(_extract_variables(InputTables(spark, folder)))


def latest_variable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value of each variable per conversation."""
    return signal_stats.latest_variable_values(
        _extract_variables(InputTables(spark, folder))
    )


def signal_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly frequency of each event type."""
    tables = InputTables(spark, folder)
    return signal_stats.signal_trends(
        tables.read("chat_messages"), _extract_events(tables)
    )


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute transition frequencies between event types."""
    tables = InputTables(spark, folder)
    return sequences.event_transitions(
        extraction.message_timeline(tables.messages, tables.rules)
    )


def blocker_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often and how quickly each blocker type is followed by a success event."""
    tables = InputTables(spark, folder)
    rules = sequences.blocker_and_outcome_rules(tables.rules)
    return sequences.blocker_resolution(
        extraction.message_timeline(tables.messages, rules)
    )


def variable_completion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the completion rate of labelled conversations for each variable value."""
    tables = InputTables(spark, folder)
    return signal_stats.variable_completion_rates(
        _extract_variables(tables), tables.read("conversation_labels")
    )


def conversation_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each conversation into contiguous exploring, building and shipping phases."""
    tables = InputTables(spark, folder)
    return sequences.conversation_phases(
        extraction.message_timeline(tables.messages, tables.rules)
    )


def signal_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct conversation counts per event type, monthly and overall, from stored monthly sketches."""
    sketch_table = Store.temporary(spark).reach_summaries
    sketch_table.append(
        "corpus",
        sketches.build_monthly_reach_sketches(
            _extract_events(InputTables(spark, folder))
        ),
    )
    return sketches.estimate_signal_reach(sketch_table.read())


def token_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute token count quantiles for messages and conversations, for sizing chunks and budgeting model calls."""
    return sketches.compute_token_quantiles(
        InputTables(spark, folder).read("chat_messages")
    )


def frequent_unmatched_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent terms in user messages that match no rule, as candidates for new rules."""
    tables = InputTables(spark, folder)
    return sketches.find_frequent_terms(
        sketches.find_unmatched_user_messages(tables.messages, tables.rules),
        tables.stop_words,
    )


def _extract_events(tables: InputTables) -> DataFrame:
    return extraction.extract_events(tables.messages, tables.rules)


def _extract_variables(tables: InputTables) -> DataFrame:
    return extraction.extract_variables(tables.messages, tables.rules)
