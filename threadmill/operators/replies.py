"""Validate LLM replies and extract signals from the valid ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    inline,
    json_object_keys,
    lit,
    struct,
    transform,
    when,
)

from threadmill.functions import strict_json as js
from threadmill.functions.expressions import nested_literal, pushdown_barrier
from threadmill.functions.text import sha256
from threadmill.operators.chunking import CHUNK_KEY
from threadmill.operators.extraction import extract_rule_signals
from threadmill.operators.skew import salted_join
from threadmill.schemas import EVENT_TYPES, MESSAGE_ORDER, VARIABLE_TYPES
from threadmill.sources.rules import Rule

GOOD = "good"
FAILURES = {
    "unsent": "The chunk was never sent to the model.",
    "unreachable": "The model did not answer.",
    "refused": "The model refused the call.",
    "empty": "The model replied with no text.",
    "not_json": "The reply is not exactly one JSON value.",
    "invalid": "The reply is not an object of valid events and variables.",
}
RECEIPT_SCHEMA = "conversation_id string, chunk_index bigint, call_id bigint, model string, prompt_hash string, response_hash string"

_RESPONSE_SCHEMA = "events string, variables string"
_EVENT_SCHEMA = "event_type string, label string, event_text string, confidence string, entities string"
_VARIABLE_SCHEMA = "var_name string, var_type string, var_value string, var_source_text string, confidence string, rule_id string"


def check_replies(calls: DataFrame) -> DataFrame:
    """Add each call's ``outcome`` and, if it is ``good``, the ``events`` and ``variables`` parsed from ``response``.

    ``calls`` must have ``failure`` set wherever no reply was received. One invalid item invalidates the whole reply.
    """
    response = col("response")
    reply = col("reply")
    reply_fields = col("lists")

    def parse_items(key: str, schema: str) -> Column:
        return pushdown_barrier(
            transform(
                js.elements(reply_fields[key]), lambda item: js.fields(item, schema)
            )
        )

    def absent_or_valid(key: str, is_valid: Callable[[Column], Column]) -> Column:
        is_absent = reply_fields[key].isNull() & ~array_contains(
            json_object_keys(reply), key
        )
        return is_absent | forall(
            key,
            lambda item: is_valid(item) & js.numeral(item["confidence"]).isNotNull(),
        )

    is_valid = (
        js.is_object(reply)
        & absent_or_valid("events", _is_event)
        & absent_or_valid("variables", _is_variable)
    )
    outcome = (
        when(col("failure").isNotNull(), col("failure"))
        .when(response.isNull() | (response == ""), "empty")
        .when(reply.isNull(), "not_json")
        .when(is_valid, GOOD)
        .otherwise("invalid")
    )
    return (
        calls.withColumn(
            "reply", pushdown_barrier(when(col("failure").isNull(), js.parse(response)))
        )
        .withColumn("lists", js.fields(reply, _RESPONSE_SCHEMA))
        .withColumn("events", parse_items("events", _EVENT_SCHEMA))
        .withColumn("variables", parse_items("variables", _VARIABLE_SCHEMA))
        .withColumn("outcome", pushdown_barrier(outcome))
        .withColumns(
            {
                key: when(is_good(), coalesce(key, array()))
                for key in ("events", "variables")
            }
        )
        .drop("reply", "lists", "failure")
    )


def is_good() -> Column:
    return col("outcome") == GOOD


def extract_reply_signals(
    checked_calls: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one signal per item in each valid reply. Conversation and chunk keys come from the call, not the reply."""

    def build_signal(
        kind: str, position: Column, item: Column, **json_fields: Column
    ) -> Column:
        field_names = (
            "signal_name",
            "signal_value",
            "matched_text",
            "var_type",
            "rule_id",
            "entities",
        )
        null_string = lit(None).cast("string")
        return struct(
            position.cast("bigint").alias("item_pos"),
            lit(kind).alias("kind"),
            js.numeral(item["confidence"]).cast("double").alias("confidence"),
            *(
                (
                    js.as_text(json_fields[name])
                    if name in json_fields
                    else null_string
                ).alias(name)
                for name in field_names
            ),
        )

    def event_to_signal(item: Column, position: Column) -> Column:
        return build_signal(
            "event",
            position,
            item,
            signal_name=item["event_type"],
            signal_value=item["label"],
            matched_text=item["event_text"],
            entities=when(js.is_object(item["entities"]), item["entities"]),
        )

    def variable_to_signal(item: Column, position: Column) -> Column:
        return build_signal(
            "variable",
            position,
            item,
            signal_name=item["var_name"],
            signal_value=item["var_value"],
            matched_text=item["var_source_text"],
            var_type=item["var_type"],
            rule_id=item["rule_id"],
        )

    signals = concat(
        transform("events", event_to_signal), transform("variables", variable_to_signal)
    )
    return checked_calls.filter(is_good()).select(
        *keep, *CHUNK_KEY, inline(signals), lit("llm").alias("extractor")
    )


def signals_with_fallback(
    checked_calls: DataFrame, messages: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the LLM signals, plus rule-based fallback signals for each conversation with a failed chunk.

    ``checked_calls`` must have one row per chunk and is scanned twice.
    """
    fallback_signals = extract_rule_signals(
        _filter_to_failed_conversations(messages, checked_calls), rules
    )
    return fallback_signals.unionByName(
        extract_reply_signals(checked_calls), allowMissingColumns=True
    )


def drop_superseded_fallback(stored: DataFrame, checked_calls: DataFrame) -> DataFrame:
    """Drop rule-based rows from stored events or variables for conversations that no longer have failed chunks.

    ``checked_calls`` must have a new call for every chunk that previously failed.
    """
    is_llm = col("extractor") == "llm"
    return stored.filter(is_llm).unionByName(
        _filter_to_failed_conversations(stored.filter(~is_llm), checked_calls)
    )


def receipts(checked_calls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the model, prompt hash and response hash of each successful call, without duplicating the text."""
    call_id = (
        col("call_id")
        if "call_id" in checked_calls.columns
        else lit(None).cast("bigint").alias("call_id")
    )
    response_hash = sha256(col("response")).alias("response_hash")
    return checked_calls.filter(is_good()).select(
        *CHUNK_KEY, call_id, "model", "prompt_hash", response_hash, *keep
    )


def call_errors(checked_calls: DataFrame) -> DataFrame:
    """Return an error log row for each failed call."""
    explanation = nested_literal(FAILURES, "map<string,string>")[col("outcome")]
    details = [col("error")] if "error" in checked_calls.columns else []
    return checked_calls.filter(~is_good()).select(
        lit("extract").alias("stage"),
        *(
            name
            for name in ("conversation_id", "call_id")
            if name in checked_calls.columns
        ),
        col("outcome").alias("reason"),
        concat_ws(
            " ", format_string("Chunk %d:", "chunk_index"), explanation, *details
        ).alias("error"),
    )


def _filter_to_failed_conversations(
    df: DataFrame, checked_calls: DataFrame
) -> DataFrame:
    failed_ids = checked_calls.filter(~is_good()).select("conversation_id").distinct()
    return salted_join(
        df, failed_ids, "conversation_id", salt_by=MESSAGE_ORDER, how="left_semi"
    )


def _is_event(item: Column) -> Column:
    has_known_type = js.as_string(item["event_type"]).isin(*EVENT_TYPES)
    return (
        has_known_type & js.is_string(item["label"]) & js.is_string(item["event_text"])
    )


def _is_variable(item: Column) -> Column:
    has_string_fields = (
        js.is_string(item["var_name"])
        & js.is_string(item["var_source_text"])
        & js.is_string(item["rule_id"])
    )
    return js.as_string(item["var_type"]).isin(*VARIABLE_TYPES) & has_string_fields
