from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise, product
from statistics import mean

import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.expected import group_rows, is_success, filter_by_kind
from threadmill.queries import signals


def event_types(found):
    return {signal["signal_name"] for signal in filter_by_kind(found, "event")}


def reach(found):
    return len({signal["conversation_id"] for signal in found})


def test_conversation_features(spark, tables):
    assert_rows(
        signals.conversation_features(spark, tables.folder), tables.chat.features
    )


def test_conversation_summary(spark, tables):
    assert_rows(signals.conversation_summary(spark, tables.folder), tables.chat.summary)


def test_event_type_counts(spark, tables):
    counts = Counter(event["event_type"] for event in tables.chat.events)
    expected = [
        {"event_type": event_type, "event_count": count, "first_seen_rank": rank}
        for rank, (event_type, count) in enumerate(counts.items(), start=1)
    ]
    assert_rows(signals.event_type_counts(spark, tables.folder), expected)


def test_top_variables(spark, tables):
    counts = Counter(variable["var_name"] for variable in tables.chat.variables)
    expected = [
        {"var_name": name, "variable_count": count, "name_rank": rank}
        for rank, (name, count) in enumerate(counts.most_common(10), start=1)
    ]
    assert_rows(signals.top_variables(spark, tables.folder), expected)


def test_latest_variable_values(spark, tables):
    expected = [
        group[-1]
        | {
            "mention_count": len(group),
            "distinct_values": len({row["var_value"] for row in group} - {None}),
        }
        for group in group_rows(
            tables.chat.variables, "conversation_id", "var_name"
        ).values()
    ]
    assert_rows(signals.latest_variable_values(spark, tables.folder), expected)


def test_signal_trends(spark, tables):
    def with_week_start(rows):
        dated_rows = [
            (row, row["created_at"].date()) for row in rows if row["created_at"]
        ]
        return [
            row | {"week_start": day - timedelta(days=day.weekday())}
            for row, day in dated_rows
        ]

    weekly_messages = group_rows(with_week_start(tables.chat.messages), "week_start")
    weekly_events = group_rows(
        with_week_start(tables.chat.events), "week_start", "event_type", "label"
    )
    expected = [
        group[0]
        | {
            "event_count": len(group),
            "conversation_count": reach(group),
            "events_per_message": len(group) / len(weekly_messages[week]),
        }
        | {
            "previous_count": len(
                weekly_events.get((week - timedelta(days=7), *signal_key), [])
            )
        }
        for (week, *signal_key), group in weekly_events.items()
    ]
    assert_rows(signals.signal_trends(spark, tables.folder), expected)


def test_event_transitions(spark, tables):
    counts = Counter(
        transition
        for timeline in tables.chat.timelines.values()
        for adjacent_types in pairwise(filter(None, map(event_types, timeline)))
        for transition in product(*adjacent_types)
    )
    source_totals = Counter(source for source, _ in counts.elements())
    expected = [
        {
            "from_type": source,
            "to_type": dest,
            "transition_count": count,
            "probability": count / source_totals[source],
        }
        for (source, dest), count in counts.items()
    ]
    assert_rows(signals.event_transitions(spark, tables.folder), expected)


def test_blocker_resolution(spark, tables):
    distances_by_label = defaultdict(list)
    for timeline in tables.chat.timelines.values():
        success_positions = [
            i
            for i, message_signals in enumerate(timeline)
            if any(map(is_success, message_signals))
        ]
        for pos, message_signals in enumerate(timeline):
            for blocker in group_rows(
                filter_by_kind(message_signals, "event"), "event_type"
            )["blocker"]:
                distances_by_label[blocker["label"]].append(
                    next((i - pos for i in success_positions if i > pos), None)
                )
    expected = [
        {
            "label": label,
            "blocker_count": len(distances),
            "resolved_count": len(resolved_distances),
        }
        | {"mean_distance": mean(resolved_distances) if resolved_distances else None}
        for label, distances in distances_by_label.items()
        for resolved_distances in [list(filter(None, distances))]
    ]
    assert_rows(signals.blocker_resolution(spark, tables.folder), expected)


def test_variable_completion_rates(spark, tables):
    labels = tables.read("conversation_labels")
    labelled_ids = {
        label["conversation_id"] for label in labels if label["completion"] is not None
    }
    completed_ids = {
        label["conversation_id"] for label in labels if label["completion"]
    }
    expected = [
        group[0]
        | {
            "conversation_count": len(ids),
            "labelled_count": len(ids & labelled_ids),
            "completed_count": len(ids & completed_ids),
        }
        | {
            "completion_rate": (
                len(ids & completed_ids) / len(ids & labelled_ids)
                if ids & labelled_ids
                else None
            )
        }
        for group in group_rows(tables.chat.variables, "var_name", "var_value").values()
        for ids in [{variable["conversation_id"] for variable in group}]
    ]
    assert_rows(signals.variable_completion_rates(spark, tables.folder), expected)


def test_conversation_phases(spark, tables):
    expected = []
    for conv_id, timeline in tables.chat.timelines.items():
        phases = ["exploring"]
        for message_signals in timeline:
            building = event_types(message_signals) & {
                "decision",
                "action_request",
                "tool_use",
                "blocker",
                "outcome",
            }
            phase_matches = {
                "shipping": any(map(is_success, message_signals)),
                "building": building,
            }
            phase_matches["exploring"] = event_types(message_signals) & {
                "intent",
                "constraint",
            }
            phases.append(next(filter(phase_matches.get, phase_matches), phases[-1]))
        for phase_no, (phase, positions) in enumerate(
            groupby(range(len(timeline)), key=lambda pos: phases[pos + 1])
        ):
            positions = list(positions)
            timestamps = list(
                filter(
                    None,
                    (
                        tables.chat.by_id[conv_id][pos]["created_at"]
                        for pos in positions
                    ),
                )
            )
            expected.append(
                {
                    "conversation_id": conv_id,
                    "phase_no": phase_no,
                    "phase": phase,
                    "first_message_no": positions[0],
                }
                | {
                    "message_count": len(positions),
                    "started_at": min(timestamps, default=None),
                    "ended_at": max(timestamps, default=None),
                }
            )
    assert_rows(signals.conversation_phases(spark, tables.folder), expected)


def test_signal_reach(spark, tables):
    events_with_period = [
        event | {"period": period}
        for event in tables.chat.events
        for period in (
            "all",
            f"{event['created_at']:%Y-%m}" if event["created_at"] else "undated",
        )
    ]
    expected = {
        key: (len(group), pytest.approx(reach(group), rel=0.05, abs=2))
        for key, group in group_rows(events_with_period, "event_type", "period").items()
    }
    rows = signals.signal_reach(spark, tables.folder).collect()
    assert len(rows) == len(expected)
    assert {(row[0], row[1]): (row[2], row[3]) for row in rows} == expected


def test_token_quantiles(spark, tables):
    token_counts = {
        "message": [message["tokens_est"] for message in tables.chat.messages],
        "conversation": [
            sum(message["tokens_est"] for message in messages)
            for messages in tables.chat.by_id.values()
        ],
    }
    rows = signals.token_quantiles(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(filter(token_counts.get, token_counts), (50, 90, 99))
    )
    for unit, percentile, unit_count, tokens in rows:
        assert unit_count == len(token_counts[unit]) and tokens in token_counts[unit]
        assert (
            100 * mean(count < tokens for count in token_counts[unit])
            <= percentile + 0.5
        )
        assert (
            100 * mean(count <= tokens for count in token_counts[unit])
            >= percentile - 0.5
        )


def test_frequent_unmatched_terms(spark, tables):
    unmatched_messages = [
        message
        for conv_id, messages in tables.chat.by_id.items()
        for message, message_signals in zip(messages, tables.chat.timelines[conv_id])
        if message["role"] == "user" and not message_signals
    ]
    counts = Counter(tables.terms(unmatched_messages))
    rows = collect_rows(signals.frequent_unmatched_terms(spark, tables.folder))
    assert {row["term"] for row in rows} >= {
        term for term, count in counts.items() if count >= 0.002 * counts.total()
    }
    for row in rows:
        assert (
            row["total_terms"] == counts.total()
            and counts[row["term"]] >= 0.001 * counts.total()
        )
        assert (
            abs(row["count_estimate"] - counts[row["term"]]) <= 0.001 * counts.total()
        )
