"""Expected job outputs, computed in memory from a folder of input tables."""

import math
import re
from collections import Counter, defaultdict
from functools import cached_property
from urllib.parse import quote_plus

import numpy as np
import pyarrow.parquet as pq

from tests.support import plain_ingest as plain
from tests.support.plain_models import Logistic
from threadmill.operators.features import FEATURES
from threadmill.schemas import EVENT_TYPES, MESSAGE_ORDER
from threadmill.sources.rules import RULE_COLUMNS, Rule


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def position(row):
    return tuple(row[name] for name in MESSAGE_ORDER)


def filter_by_kind(signals, kind):
    return [signal for signal in signals if signal["kind"] == kind]


def is_success(signal):
    return (signal["kind"], signal["signal_name"], signal["signal_value"]) == (
        "event",
        "outcome",
        "success",
    )


class Conversations:
    """Messages grouped by conversation, with the expected outputs derived from them."""

    def __init__(self, messages, tables):
        self.messages = sorted(messages, key=position)
        self.tables = tables
        self.by_id = dict(group_rows(self.messages, "conversation_id"))

    def signals_under(self, rules):
        compiled = [
            (rule, [re.compile(pattern, re.IGNORECASE) for pattern in rule.patterns])
            for rule in rules
        ]
        return [
            message | _build_signal(rule, *first_match)
            for message in self.messages
            for rule, regexes in compiled
            if (first_match := _find_first_match(regexes, message["content"]))
        ]

    @cached_property
    def signals(self):
        return self.signals_under(self.tables.rules("base"))

    @cached_property
    def events(self):
        return filter_by_kind(self.signals, "event")

    @cached_property
    def variables(self):
        return filter_by_kind(self.signals, "variable")

    @cached_property
    def timelines(self):
        """Map each conversation ID to its per-message signal lists, in message order."""
        by_message = group_rows(self.signals, *MESSAGE_ORDER)
        return {
            conv_id: [by_message[position(message)] for message in group]
            for conv_id, group in self.by_id.items()
        }

    def chunks(self, size=6000):
        texts = {
            conv_id: "\n".join(message["content"] for message in group)
            for conv_id, group in self.by_id.items()
        }
        return [
            {
                "conversation_id": conv_id,
                "chunk_index": start // size,
                "chunk_text": chunk,
                "chunk_chars": len(chunk),
            }
            for conv_id, text in texts.items()
            for start in range(0, len(text), size)
            for chunk in [text[start : start + size]]
        ]

    @cached_property
    def summary(self):
        events = group_rows(self.events, "conversation_id")
        variables = group_rows(self.variables, "conversation_id")
        return [
            {"conversation_id": conv_id, "message_count": len(messages)}
            | {
                "event_count": len(events[conv_id]),
                "variable_count": len(variables[conv_id]),
            }
            for conv_id, messages in self.by_id.items()
        ]

    @cached_property
    def features(self):
        counts = Counter(
            (signal["conversation_id"], signal["kind"], signal["signal_name"])
            for signal in self.signals
        )
        rows = []
        for conv_id, messages in self.by_id.items():
            words = Counter(
                word
                for message in messages
                for word in message["content"].lower().split()
            )
            mild_score = words["good"] + words["works"] - words["bad"] - words["issue"]
            strong_score = (
                words["great"] + words["success"] - words["error"] - words["fail"]
            )
            values = [
                len(messages),
                sum(len(message["content"]) for message in messages),
                mild_score + 2 * strong_score,
            ]
            values += [
                counts[conv_id, "event", event_type] for event_type in EVENT_TYPES
            ]
            values += [
                counts[conv_id, "event", "constraint"] > 0,
                counts[conv_id, "variable", "requested_artifact"] > 0,
            ]
            rows.append(
                {"conversation_id": conv_id, **dict(zip(FEATURES, map(float, values)))}
            )
        return rows

    @cached_property
    def training_set(self):
        labels = group_rows(self.tables.read("conversation_labels"), "conversation_id")
        defaults = {
            "next_artifact": "unknown",
            "next_blocker": "unknown",
            "completion": 0,
        }
        return [
            row
            | defaults
            | {name: value for name, value in label.items() if value is not None}
            for row in self.features
            for label in labels[row["conversation_id"]] or [{}]
        ]

    @cached_property
    def term_counts(self):
        return {
            conv_id: Counter(self.tables.terms(messages))
            for conv_id, messages in sorted(self.by_id.items())
        }

    @cached_property
    def idf(self):
        doc_freq = Counter(
            term for counts in self.term_counts.values() for term in counts
        )
        return {
            term: math.log((1 + len(self.by_id)) / (1 + count)) + 1
            for term, count in sorted(doc_freq.items())
        }

    def weights(self, idf):
        normalized = {}
        for conv_id, counts in self.term_counts.items():
            tfidf = {
                term: count * idf[term] for term, count in counts.items() if term in idf
            }
            norm = math.hypot(*tfidf.values())
            normalized[conv_id] = {term: value / norm for term, value in tfidf.items()}
        return normalized

    def vectors(self, idf=None):
        """Return a dense TF-IDF matrix with one row per conversation, ordered by ID."""
        idf = self.idf if idf is None else idf
        columns = {term: index for index, term in enumerate(idf)}
        matrix = np.zeros((len(self.by_id), len(idf)))
        for row, weights in zip(matrix, self.weights(idf).values()):
            row[[columns[term] for term in weights]] = list(weights.values())
        return matrix

    def top_terms(self, assignments):
        """Return each cluster's top five terms by mean TF-IDF weight, given a conversation-to-cluster mapping."""
        sums = defaultdict(Counter)
        sizes = Counter(assignments.values())
        for conv_id, weights in self.weights(self.idf).items():
            sums[assignments[conv_id]].update(weights)
        return [
            {
                "cluster_no": cluster,
                "term_rank": rank,
                "term": term,
                "mean_weight": sums[cluster][term] / size,
                "cluster_size": size,
            }
            for cluster, size in sizes.items()
            for rank, term in enumerate(
                sorted(
                    sums[cluster], key=lambda t: (-round(sums[cluster][t] / size, 9), t)
                )[:5],
                start=1,
            )
        ]

    @cached_property
    def daily_event_counts(self):
        groups = group_rows(
            self.events,
            "conversation_id",
            "message_id",
            "created_at",
            "content",
            "rule_pos",
        ).values()
        counts = Counter(
            (rows[0]["created_at"].date(), rows[0]["event_type"])
            for rows in groups
            if rows[0]["created_at"]
        )
        return [
            {"event_day": day, "event_type": name, "event_count": count}
            for (day, name), count in counts.items()
        ]

    @cached_property
    def open_blockers(self):
        blockers = {}
        for conv_id, timeline in self.timelines.items():
            for signals in timeline:
                unresolved = (
                    [] if any(map(is_success, signals)) else blockers.get(conv_id, [])
                )
                blockers[conv_id] = unresolved + [
                    event
                    for event in filter_by_kind(signals, "event")
                    if event["event_type"] == "blocker"
                ]
        return [
            rows[0]
            | {"open_blockers": len(rows), "blocked_since": rows[0]["created_at"]}
            for rows in blockers.values()
            if rows
        ]

    @cached_property
    def fingerprints(self):
        return [
            {"conversation_id": conv_id, "message_count": len(messages)}
            | {
                "fingerprint": plain.sha256_hex(
                    "".join(
                        plain.sha256_hex(message["content"]) for message in messages
                    )
                )
            }
            for conv_id, messages in self.by_id.items()
        ]

    @cached_property
    def reports(self):
        """Map each report path to its lines, excluding reports that depend on clustering."""
        paths = {
            conv_id: f"convos/{quote_plus(conv_id, safe='*').replace('~', '%7E')}.md"
            for conv_id in self.by_id
        }
        events = group_rows(self.events, "conversation_id")
        variables = group_rows(self.variables, "conversation_id")
        reports = {
            path: [
                *(
                    f"# Conversation {conv_id}",
                    "",
                    "## Summary",
                    "",
                    f"Messages: {len(self.by_id[conv_id])}",
                ),
                *(
                    f"Events: {len(events[conv_id])}",
                    f"Variables: {len(variables[conv_id])}",
                    "",
                    "## Signals",
                ),
                *map(
                    "- {signal_name}: {signal_value} ({matched_text})".format_map,
                    events[conv_id],
                ),
                *("", "## Variables"),
                *map(
                    "- {signal_name} = {signal_value} ({matched_text})".format_map,
                    variables[conv_id],
                ),
            ]
            for conv_id, path in paths.items()
        }
        event_counts, var_counts = (
            Counter(signal["signal_name"] for signal in signals)
            for signals in (self.events, self.variables)
        )
        reports["INDEX.md"] = [
            "# Report",
            "",
            "## Conversations",
            *(f"- [{conv_id}]({path})" for conv_id, path in paths.items()),
        ]
        reports["metrics.md"] = [
            *(
                "# Metrics",
                "",
                "## Event Types",
                *("- %s: %d" % pair for pair in event_counts.items()),
            ),
            *(
                "",
                "## Top Variables",
                *("- %s: %d" % pair for pair in var_counts.most_common(10)),
            ),
        ]
        return reports


class Tables:
    """Reads a folder of input tables and derives the expected outputs."""

    def __init__(self, folder):
        self.folder = str(folder)

    def read(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def rules(self, pack):
        rows = sorted(
            group_rows(self.read("extraction_rules"), "pack")[pack],
            key=lambda row: row["rule_pos"],
        )
        return [
            Rule.from_row({name: row[name] for name in RULE_COLUMNS})
            for row in rows
            if plain.is_usable(row)
        ]

    @cached_property
    def stop_words(self):
        return {row["word"] for row in self.read("stop_words")}

    def terms(self, messages):
        tokens = (
            term
            for message in messages
            for term in re.findall(r"\w\w+", message["content"].lower())
        )
        return [term for term in tokens if term not in self.stop_words]

    @cached_property
    def chat(self):
        return Conversations(
            [
                row | plain.build_content_fields(row["content"])
                for row in self.read("chat_messages")
            ],
            self,
        )

    @cached_property
    def parsed_files(self):
        return {
            row["path"]: plain.read_file(row["path"], row["content"])
            for row in self.read("export_files")
        }

    @cached_property
    def file_conversations(self):
        return [
            conversation
            for conversations, _ in self.parsed_files.values()
            for conversation in conversations
        ]

    @cached_property
    def failed_files(self):
        failure = {"stage": "ingest", "conversation_id": None, "call_id": None}
        return [
            failure | {"file": path, "reason": reason}
            for path, (_, reason) in self.parsed_files.items()
            if reason
        ]

    @cached_property
    def exported(self):
        return self._cleaned(self.file_conversations)

    @cached_property
    def lines(self):
        return list(
            {line["line_id"]: line for line in self.read("export_lines")}.values()
        )

    @cached_property
    def snapshots(self):
        return [
            line
            | plain.parse_conversation(document, line["source_file"], line["line_id"])
            for line in self.lines
            if isinstance(document := plain.load(line["payload"]), dict)
        ]

    @cached_property
    def feed(self):
        return self._cleaned(self.snapshots)

    @cached_property
    def rejected_lines(self):
        return [
            line
            for line in self.lines
            if not isinstance(plain.load(line["payload"]), dict)
        ]

    @cached_property
    def merged_messages(self):
        return [
            max(versions, key=_version_sort_key)
            for versions in group_rows(
                self.feed.messages, "conversation_id", "message_id"
            ).values()
        ]

    @cached_property
    def latest_snapshots(self):
        latest_line_ids = {
            max(messages, key=_version_sort_key)["line_id"]
            for messages in self.feed.by_id.values()
        }
        return [
            message
            for message in self.feed.messages
            if message["line_id"] in latest_line_ids
        ]

    @cached_property
    def calls(self):
        """Model calls deduplicated by ``call_id``, oldest first."""
        distinct = {call["call_id"]: call for call in self.read("model_calls")}.values()
        return [
            call
            | dict(
                zip(
                    ("outcome", "items"),
                    plain.validate_reply(call["http_status"], call["response"]),
                )
            )
            for call in sorted(
                distinct, key=lambda call: (call["called_at"], call["call_id"])
            )
        ]

    @cached_property
    def called_chunks(self):
        """Each chunk with its model ``calls`` and the latest successful call, if any, as ``accepted``."""
        calls_by_chunk = group_rows(self.calls, "conversation_id", "chunk_index")
        return [
            chunk
            | {
                "calls": calls,
                "accepted": next(
                    (c for c in reversed(calls) if c["outcome"] == "good"), None
                ),
            }
            for chunk in self.chat.chunks()
            for calls in [
                calls_by_chunk[chunk["conversation_id"], chunk["chunk_index"]]
            ]
        ]

    @cached_property
    def staged(self):
        return [
            row
            | {
                "bad_fields": invalid_fields,
                "is_valid": not invalid_fields,
                "values": plain.load(row["payload"]),
            }
            for row in self.read("staged_rows")
            for invalid_fields in [plain.bad_fields(row["table_name"], row["payload"])]
        ]

    @cached_property
    def staged_clusters(self):
        return [
            row["values"]
            for row in self.staged
            if row["is_valid"] and row["table_name"] == "clusters"
        ]

    def _cleaned(self, conversations):
        return Conversations(
            [
                message
                for conv in conversations
                for message in plain.normalize_messages(conv["raw"], conv)
            ],
            self,
        )


def build_feature_matrix(rows):
    return np.array([[row[name] for name in FEATURES] for row in rows]).reshape(
        -1, len(FEATURES)
    )


def get_true_class(row, label_col):
    return row[label_col] != 0 if label_col == "completion" else row[label_col]


def fit_exact_model(training_rows, label_col):
    """Fit the exact logistic regression solution for a label column, or return None with fewer than two classes."""
    classes = [get_true_class(row, label_col) for row in training_rows]
    return (
        Logistic(build_feature_matrix(training_rows), classes)
        if len(set(classes)) > 1
        else None
    )


def enumerate_report_lines(reports):
    return [
        {"path": path, "line_no": i, "line": line}
        for path, lines in reports.items()
        for i, line in enumerate(lines)
    ]


def _version_sort_key(message):
    return (
        message["exported_at"] is not None,
        message["exported_at"],
        message["line_id"],
        message["order_index"],
    )


def _find_first_match(regexes, text):
    return next(
        (
            (index, match)
            for index, regex in enumerate(regexes)
            if (match := regex.search(text))
        ),
        None,
    )


def _build_signal(rule, pattern_pos, match):
    is_event = rule.kind == "event"
    label = rule.event_type if rule.label is None else rule.label
    return vars(rule) | {
        "rule_id": "unknown" if rule.rule_id is None else rule.rule_id,
        "label": label,
        "entities": "{}" if rule.entities is None else rule.entities,
        "confidence": 0.6 if rule.confidence is None else rule.confidence,
        "signal_name": rule.event_type if is_event else rule.var_name,
        "signal_value": label if is_event else rule.var_value,
        **dict.fromkeys(("matched_text", "event_text", "var_source_text"), match[0]),
        "pattern_pos": pattern_pos,
        "span_start": match.start(),
        "span_end": match.end(),
        "extractor": "heuristic",
    }
