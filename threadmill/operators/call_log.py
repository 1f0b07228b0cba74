"""Use a model call log to resume an extraction, audit it and compare it with rule-based results.

A log has ``call_id``, ``conversation_id``, ``chunk_index``, ``model``, ``called_at``, ``http_status`` and ``response``.
It may contain retries, duplicate rows and calls that reference nonexistent chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from threadmill.functions.text import sha256
from threadmill.functions.times import utc_month
from threadmill.operators import replies
from threadmill.operators.chunking import CHUNK_KEY
from threadmill.operators.inference import build_prompt
from threadmill.schemas import EVENT_TYPES


def check_calls(call_log: DataFrame) -> DataFrame:
    """Deduplicate calls by ``call_id``, adding each call's ``outcome`` and the parsed items of valid replies."""
    return _check_logged_replies(call_log).dropDuplicates(["call_id"])


def select_chunk_answers(chunks: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return every chunk with its number of ``attempts`` and one selected call.

    Selects the latest successful call, falling back to the latest call. Chunks with no calls get outcome ``unsent``.
    """
    checked_calls = check_calls(call_log)
    call_struct = struct(
        *(name for name in checked_calls.columns if name not in CHUNK_KEY)
    )
    selected_calls = checked_calls.groupBy(*CHUNK_KEY).agg(
        count("*").alias("attempts"),
        max_by(call_struct, struct(replies.is_good(), "called_at", "call_id")).alias(
            "call"
        ),
    )
    answers = chunks.join(
        selected_calls.select(*CHUNK_KEY, "attempts", "call.*"), list(CHUNK_KEY), "left"
    )
    return answers.fillna({"attempts": 0, "outcome": "unsent"})


def logged_receipts(chunks: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return a receipt for each chunk with a successful call. Prompts are hashed first to avoid shuffling the text."""
    return replies.receipts(select_chunk_answers(_with_prompt_hashes(chunks), call_log))


def logged_replies(chunks: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return each chunk's selected call in the schema the library uses to store its own model calls."""
    failure = when(~replies.is_good(), col("outcome")).alias("failure")
    answers = select_chunk_answers(_with_prompt_hashes(chunks), call_log)
    return answers.select(
        *CHUNK_KEY, "call_id", "model", "prompt_hash", "response", failure
    )


def pending_chunks(chunks: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the chunks without a successful call, with the outcome and time of their last attempt."""
    last_outcome = when(col("attempts") > 0, col("outcome")).alias("last_outcome")
    pending = select_chunk_answers(chunks, call_log).filter(~replies.is_good())
    return pending.select(
        *CHUNK_KEY,
        "attempts",
        last_outcome,
        col("called_at").alias("last_called_at"),
        "chunk_text",
    )


def failure_rates(call_log: DataFrame) -> DataFrame:
    """Count calls by model, month and outcome, with each outcome's share of the model's monthly total."""
    counts = (
        check_calls(call_log)
        .groupBy("model", utc_month(col("called_at")).alias("month_start"), "outcome")
        .agg(count("*").alias("call_count"))
    )
    monthly_total = F.sum("call_count").over(Window.partitionBy("model", "month_start"))
    return counts.withColumn("share", col("call_count") / monthly_total)


def rule_agreement(answers: DataFrame, rule_events: DataFrame) -> DataFrame:
    """Count, per event type, the conversations where it is found by the model, the rules, both or neither.

    Only conversations with a valid reply for every chunk are counted.
    """
    model_events = replies.extract_reply_signals(answers).filter(col("kind") == "event")
    model_detections = model_events.select(
        "conversation_id", col("signal_name").alias("by_model")
    )
    rule_detections = rule_events.select(
        "conversation_id", col("event_type").alias("by_rules")
    )
    combined = (
        answers.select("conversation_id", replies.is_good().alias("answered"))
        .unionByName(model_detections, allowMissingColumns=True)
        .unionByName(rule_detections, allowMissingColumns=True)
    )
    conversations = combined.groupBy("conversation_id").agg(
        bool_and("answered").alias("answered"),
        collect_set("by_model").alias("by_model"),
        collect_set("by_rules").alias("by_rules"),
    )

    def count_agreement(event_type: str) -> Column:
        by_rules = array_contains("by_rules", event_type)
        by_model = array_contains("by_model", event_type)
        return struct(
            lit(event_type).alias("event_type"),
            count_if(by_rules & by_model).alias("found_by_both"),
            count_if(by_rules & ~by_model).alias("rules_only"),
            count_if(~by_rules & by_model).alias("model_only"),
            count_if(~by_rules & ~by_model).alias("found_by_neither"),
        )

    counts = conversations.filter("answered").agg(
        array(*map(count_agreement, EVENT_TYPES)).alias("tallies")
    )
    return counts.select(inline("tallies"))


def _with_prompt_hashes(chunks: DataFrame) -> DataFrame:
    return chunks.select(
        *CHUNK_KEY, sha256(build_prompt(col("chunk_text"))).alias("prompt_hash")
    )


def _check_logged_replies(call_log: DataFrame) -> DataFrame:
    status = col("http_status")
    failure = when(status.isNull(), "unreachable").when(status != 200, "refused")
    return replies.check_replies(call_log.withColumn("failure", failure)).drop(
        "http_status"
    )
