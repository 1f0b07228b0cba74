from collections import Counter

from tests.support.compare import assert_rows
from tests.support.expected import filter_by_kind
from tests.support.plain_ingest import sha256_hex
from threadmill.operators.inference import INSTRUCTION
from threadmill.queries import model_calls
from threadmill.schemas import EVENT_TYPES


def get_accepted_items(tables):
    return [
        chunk | item
        for chunk in tables.called_chunks
        if chunk["accepted"]
        for item in chunk["accepted"]["items"]
    ]


def get_failed_conversation_ids(tables):
    return {
        chunk["conversation_id"]
        for chunk in tables.called_chunks
        if not chunk["accepted"]
    }


def test_chunks(spark, tables):
    assert_rows(model_calls.chunks(spark, tables.folder), tables.chat.chunks())


def test_transcripts(spark, tables):
    pages = tables.chat.chunks(model_calls.TRANSCRIPT_PAGE_CHARS)
    expected = [
        page | {"page_index": page["chunk_index"], "text": page["chunk_text"]}
        for page in pages
    ]
    assert_rows(model_calls.transcripts(spark, tables.folder), expected)


def test_call_outcomes(spark, tables):
    def count_items(call, kind):
        return (
            len(filter_by_kind(call["items"], kind))
            if call["outcome"] == "good"
            else None
        )

    expected = [
        c
        | {
            "event_count": count_items(c, "event"),
            "variable_count": count_items(c, "variable"),
        }
        for c in tables.calls
    ]
    assert_rows(model_calls.call_outcomes(spark, tables.folder), expected)


def test_reply_items(spark, tables):
    expected = [call | item for call in tables.calls for item in call["items"]]
    assert_rows(model_calls.reply_items(spark, tables.folder), expected)


def test_receipts(spark, tables):
    expected = [
        call
        | {
            "prompt_hash": sha256_hex(INSTRUCTION + chunk["chunk_text"]),
            "response_hash": sha256_hex(call["response"]),
        }
        for chunk in tables.called_chunks
        if (call := chunk["accepted"])
    ]
    assert_rows(model_calls.receipts(spark, tables.folder), expected)


def test_signals_with_fallback(spark, tables):
    failed_ids = get_failed_conversation_ids(tables)
    fallback_signals = [
        signal
        for signal in tables.chat.signals
        if signal["conversation_id"] in failed_ids
    ]
    assert_rows(
        model_calls.signals_with_fallback(spark, tables.folder),
        get_accepted_items(tables) + fallback_signals,
    )


def test_pending_chunks(spark, tables):
    expected = [
        chunk
        | {
            "attempts": len(chunk["calls"]),
            "last_outcome": last_call.get("outcome"),
            "last_called_at": last_call.get("called_at"),
        }
        for chunk in tables.called_chunks
        for last_call in chunk["calls"][-1:] or [{}]
        if not chunk["accepted"]
    ]
    assert_rows(model_calls.pending_chunks(spark, tables.folder), expected)


def test_failure_rates(spark, tables):
    keys = [
        (call["model"], call["called_at"].date().replace(day=1), call["outcome"])
        for call in tables.calls
    ]
    monthly_totals = Counter(key[:2] for key in keys)
    expected = [
        {
            "model": model,
            "month_start": month,
            "outcome": outcome,
            "call_count": count,
            "share": count / monthly_totals[model, month],
        }
        for (model, month, outcome), count in Counter(keys).items()
    ]
    assert_rows(model_calls.failure_rates(spark, tables.folder), expected)


def test_rule_agreement(spark, tables):
    successful_ids = {
        chunk["conversation_id"] for chunk in tables.called_chunks
    } - get_failed_conversation_ids(tables)

    def get_ids_with_event(signals, event_type):
        return successful_ids & {
            s["conversation_id"]
            for s in filter_by_kind(signals, "event")
            if s["signal_name"] == event_type
        }

    expected = [
        {
            "event_type": event_type,
            "found_by_both": len(rule_hits & model_hits),
            "rules_only": len(rule_hits - model_hits),
        }
        | {
            "model_only": len(model_hits - rule_hits),
            "found_by_neither": len(successful_ids - rule_hits - model_hits),
        }
        for event_type in EVENT_TYPES
        for rule_hits, model_hits in [
            (
                get_ids_with_event(tables.chat.events, event_type),
                get_ids_with_event(get_accepted_items(tables), event_type),
            )
        ]
    ]
    assert_rows(model_calls.rule_agreement(spark, tables.folder), expected)
