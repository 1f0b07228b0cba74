"""Sequence analysis within conversations: event transitions, blocker resolution and phases.

The operators take a *timeline* (see ``extraction.message_timeline``), materialize the few columns they need so that
pattern matching runs only once, and scan each conversation in order with ``OrderedGroups``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from threadmill.functions.expressions import pushdown_barrier
from threadmill.operators.ordering import OrderedGroups
from threadmill.operators.skew import salted_join
from threadmill.schemas import MESSAGE_ORDER, SIGNAL_ORDER
from threadmill.scratch import materialize
from threadmill.sources.rules import Rule

# Event types that indicate the exploring and building phases. A successful outcome indicates the shipping phase.
EXPLORING_EVENTS = ("intent", "constraint")
BUILDING_EVENTS = ("decision", "action_request", "tool_use", "blocker", "outcome")


def order_by_conversation(df: DataFrame) -> OrderedGroups:
    """Materialize per-message rows and group them by conversation for ordered scans."""
    return OrderedGroups(materialize(df), ["conversation_id"], MESSAGE_ORDER)


def is_success(event_type: Column, label: Column) -> Column:
    return (event_type == "outcome") & (label == "success")


def blocker_and_outcome_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Return the blocker and outcome event rules, the only ones the blocker operators require."""
    return [
        rule
        for rule in rules
        if rule.kind == "event" and rule.event_type in ("blocker", "outcome")
    ]


def event_transitions(timeline: DataFrame) -> DataFrame:
    """Compute event type transition counts and probabilities between consecutive messages that have events."""
    event_types = pushdown_barrier(
        sort_array(array_distinct("events.event_type"))
    ).alias("types")
    messages_with_events = timeline.select(
        "conversation_id", *MESSAGE_ORDER, event_types
    ).filter(size("types") > 0)
    # Aggregate adjacent messages by their sets of event types before exploding: there are at most 2^9 distinct sets.
    adjacent_pairs = order_by_conversation(messages_with_events).scan(
        last_before={"earlier": col("types")}
    )
    counts = (
        adjacent_pairs.groupBy("earlier", "types")
        .count()
        .withColumn("from_type", explode("earlier"))
        .withColumn("to_type", explode("types"))
        .groupBy("from_type", "to_type")
        .agg(F.sum("count").alias("transition_count"))
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_type"))
    return counts.withColumn("probability", col("transition_count") / outgoing_total)


def blocker_resolution(timeline: DataFrame) -> DataFrame:
    """For each blocker label, compute how often a later message reports success and the mean distance in messages."""
    ordered_messages = order_by_conversation(
        timeline.select(
            "conversation_id",
            *MESSAGE_ORDER,
            F.filter("events", lambda event: event["event_type"] == "blocker")[
                "label"
            ].alias("blockers"),
            _reports_success().alias("succeeded"),
        )
    )
    relevant_messages = materialize(
        ordered_messages.numbered("message_no").filter(
            col("succeeded") | (size("blockers") > 0)
        )
    )
    success_no = when(col("succeeded"), col("message_no"))
    return (
        ordered_messages.with_rows(relevant_messages)
        .scan(first_after={"next_success_no": success_no})
        .select(
            explode("blockers").alias("label"),
            (col("next_success_no") - col("message_no")).alias("gap"),
        )
        .groupBy("label")
        .agg(
            count("*").alias("blocker_count"),
            count("gap").alias("resolved_count"),
            avg("gap").alias("mean_distance"),
        )
    )


def conversation_phases(timeline: DataFrame) -> DataFrame:
    """Segment each conversation into consecutive exploring, building and shipping phases.

    Each message takes the most advanced phase its events indicate, which may move the conversation back to an earlier
    phase. Messages that indicate none are forward-filled, and the initial phase defaults to exploring.
    """
    event_types = col("events.event_type")
    detected_phase = (
        when(_reports_success(), "shipping")
        .when(arrays_overlap(event_types, lit(list(BUILDING_EVENTS))), "building")
        .when(arrays_overlap(event_types, lit(list(EXPLORING_EVENTS))), "exploring")
    )
    ordered_messages = order_by_conversation(
        timeline.select(
            "conversation_id",
            *MESSAGE_ORDER,
            "created_at",
            detected_phase.alias("shown"),
        )
    )
    scanned_messages = ordered_messages.scan(
        sum_before={"message_no": lit(1)}, last_before={"before": col("shown")}
    )
    previous_phase = coalesce("before", lit("exploring"))
    phase = coalesce("shown", previous_phase)
    phase_changed = ((col("message_no") > 0) & (phase != previous_phase)).cast("int")
    message_phases = materialize(
        scanned_messages.withColumns({"phase": phase, "turns": phase_changed}).drop(
            "shown", "before"
        )
    )
    return (
        ordered_messages.with_rows(message_phases)
        .scan(sum_before={"earlier_turns": col("turns")})
        .groupBy(
            "conversation_id",
            (col("earlier_turns") + col("turns")).alias("phase_no"),
            "phase",
        )
        .agg(
            F.min("message_no").alias("first_message_no"),
            count("*").alias("message_count"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
        )
    )


def get_open_blockers_and_latest_success(events: DataFrame) -> DataFrame:
    """Return each conversation's latest success and any blockers with no success in a later message.

    No other event can affect whether a conversation is blocked, regardless of which messages arrive later.
    """
    succeeded = is_success(col("event_type"), col("label"))
    position = struct(*MESSAGE_ORDER)
    latest_successes = (
        events.filter(succeeded)
        .groupBy("conversation_id")
        .agg(F.max(position).alias("latest_success"))
    )
    relevant_events = events.filter(succeeded | (col("event_type") == "blocker"))
    return (
        salted_join(
            relevant_events, latest_successes, "conversation_id", MESSAGE_ORDER, "left"
        )
        .filter(col("latest_success").isNull() | (position >= col("latest_success")))
        .drop("latest_success")
    )


def open_blockers(events: DataFrame) -> DataFrame:
    """Return each blocked conversation with its open blocker count and earliest open blocker.

    ``events`` is the output of :func:`get_open_blockers_and_latest_success`.
    """
    blocked_conversations = (
        events.filter(col("event_type") == "blocker")
        .groupBy("conversation_id")
        .agg(
            count("*").alias("open_blockers"),
            F.min(struct(*SIGNAL_ORDER, "label", "created_at")).alias("first"),
        )
    )
    blocked_since = col("first.created_at").alias("blocked_since")
    return blocked_conversations.select(
        "conversation_id", "open_blockers", "first.label", blocked_since
    )


def _reports_success() -> Column:
    return exists(
        "events", lambda event: is_success(event["event_type"], event["label"])
    )
