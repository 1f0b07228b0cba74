"""Generate small input tables of edge cases. All chats, files and replies are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 2, 23, 30, tzinfo=UTC)
TOPICS = (
    "soup basil oven simmer crème",
    "ferry hostel passport island",
    "server deploy cache router",
)
PHRASES = (
    *(
        "a crash!",
        "it is SOLVED",
        "crash but solved",
        "locked out",
        "😀😀 draft it",
        "e\u0301draft",
        "édraft",
        "𝐀draft",
    ),
    *(
        "rework, then draft",
        "my goal",
        "ſlides",
        "İTEM",
        "Привет",
        "slides in 30 words",
        "great\u3000good",
        "works.",
    ),
    *(
        "error\x1ffail",
        "wor\u212as",
        "in 5 ms",
        "one\ntwo",
        "we decided",
        "\u200bbad",
        "the attached",
        "",
        "",
        "",
        "",
    ),
)
TIMES = (
    *(
        0,
        -1.5,
        1741000000.1234565,
        1741000000123,
        253402300799,
        253402300800,
        -62135596800,
        None,
    ),
    *(
        "2025-03-01",
        "20250301",
        "20250301T101112",
        "2025-03-01 10:11Z",
        "2025-03-01T10:11:12.123456789-08:00",
    ),
    *(
        "2025-03-01T10:11:12+23:59",
        "2025-03-01T00:10-00:30",
        "1500-03-01",
        "2025-02-30",
        "2025-03-01T25:00",
        "2025",
    ),
    *(
        " 2025-03-01",
        "2025-03-01\n",
        "2025-0301",
        "1741000000",
        "0000-01-01",
        "0001-01-01T00:00+01:00",
        "",
        "٢٠٢٥٠٣٠١",
    ),
)


def make_node(parts, **message_fields):
    return {"id": "node", "message": {"content": {"parts": parts}, **message_fields}}


DOCUMENTS = [
    json.dumps(document, ensure_ascii=index % 2, indent=index % 3 or None)
    for index, document in enumerate(
        [
            {
                "id": "ties",
                "mapping": {
                    "z": make_node(["z"], create_time=5),
                    "b": make_node(["b"], create_time=5),
                    "a": make_node(["a"]),
                },
            },
            {
                "id": 12345678901234567890123,
                "mapping": {
                    "1": make_node(
                        [" a", None, 7, {"z": 1.5, "a": ["~é", None]}, True, "b\x85"]
                    )
                },
            },
            {
                "id": "",
                "conversation_id": 0,
                "mapping": {
                    "1": 4,
                    "2": None,
                    "3": [],
                    "4": {"message": "hi"},
                    "5": make_node(["ok"]),
                },
            },
            {
                "id": 1.0,
                "mapping": {
                    "1": make_node("text"),
                    "2": make_node(["x"], id=3, author="tool"),
                    "3": json.dumps(make_node(["y"])),
                },
            },
            {
                "id": True,
                "mapping": {
                    "1": make_node(["x"], id="", author={"role": 5}, create_time=[1]),
                    "2": make_node([" ", "\n"]),
                },
            },
            {
                "id": "gaps",
                "mapping": {},
                "messages": [{"content": text} for text in ("x", "", " ", "y")],
            },
            {
                "id": " padded ",
                "mapping": [1],
                "messages": [],
                "conversation": [3, None, {"content": 5}, {"content": "5"}],
            },
            {
                "id": {"a": 1},
                "messages": {"a": 1},
                "conversation": [{"content": {"parts": ["a", 0.00012]}, "id": 0}],
            },
            {
                "id": "roles",
                "messages": [
                    {"content": "r", "role": r, "author": "tool"}
                    for r in ("", "Assistant", 1, "system")
                ],
            },
            {
                "id": "times",
                "messages": [
                    {"content": "t", "message_id": "same", "create_time": time}
                    for time in TIMES
                ],
            },
            {
                "id": "../up",
                "messages": [
                    {"content": '{"parts":["a \\" crash"]}', "author": {"role": "tool"}}
                ],
            },
            {"id": "gaps", "messages": [{"content": "draft ~ the ferry: 12~"}]},
            {"id": "gaps", "messages": [{"content": " "}]},
            {"id": "nothing"},
        ]
    )
] + [
    '{"id":"a","id":"twice","mapping":{"k":{"message":{"content":{"parts":["old"]}}},'
    '"m":{"message":{"content":{"parts":["solved soup"]}}},"k":{"message":{"content":{"parts":["new"]}}}}}',
]
MALFORMED_JSON = (
    *(
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "\ufeff{}",
        "{'id':'a'}",
        '{"a":NaN}',
        '{"a":01}',
        "{1:2}",
    ),
    *(
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":tru,"b":1}',
        '{"a":-}',
        '{"a":"\\x"}',
        "null",
        "7",
        '"{}"',
        '["{}"]',
        "[{},null]",
        "[]",
    ),
)


def export_files():
    files = {
        f"u{index}/chat {index}.v2.JSON": text.encode()
        for index, text in enumerate(DOCUMENTS)
    }
    files |= {
        f"broken/{index}.json": text.encode()
        for index, text in enumerate(MALFORMED_JSON)
    }
    files |= {
        "all/conversations.json": f"[{','.join(DOCUMENTS)}]".encode(),
        "all/labels.json": b"\xff",
        "notes/idées 100%+[1].txt": "draft\r\na soup\rrecipe \u2028".encode(),
        "notes/.hidden": b"crash on the server",
        "_notes/a:b": b"slides",
        "notes/packed.gz": b"not really packed",
        "notes/empty.txt": b"",
        "notes/blank.md": b" \n",
        "notes/image.png": b"\x89PNG\xed\xa0\x80",
    }
    return [
        {"path": path, "modified_at": START, "content": content}
        for path, content in files.items()
    ]


def export_lines():
    times = (START, None, START - timedelta(days=1), START)
    lines = [
        {
            "line_id": index,
            "source_file": "feed/lines.jsonl",
            "exported_at": times[index % 4],
            "payload": payload,
        }
        for index, payload in enumerate(
            [*DOCUMENTS, *MALFORMED_JSON, *reversed(DOCUMENTS)]
        )
    ]
    return lines + lines[::5]


def raw_messages(rng):
    return [
        {
            "conversation_id": f"c{conversation_pos}",
            "message_id": rng.choice([None, "", " ", f"m{index}"]),
            "role": rng.choice([None, "", "user", "assistant", "Assistant", "tool"]),
            "content": rng.choice(
                [None, "", "\x1c\u3000", "\u200b", " hi\xa0", "😀" * 9]
            ),
            "time_number": (
                rng.choice([float("nan"), float("inf"), None])
                if time is None
                else epoch_seconds
            ),
            "time_text": time if isinstance(time, str) else None,
            "source_file": f"upload{conversation_pos % 2}.json",
            "conversation_pos": conversation_pos,
            "input_pos": index,
        }
        for index in range(400)
        for conversation_pos, time in [
            (rng.choice([0, 0, 0, 1, 2, index]), rng.choice(TIMES))
        ]
        for epoch_seconds in [None if isinstance(time, str) else time]
    ]


def chat_messages(rng):
    conv_ids = [
        "",
        "../a b/é~*",
        "😀",
        "\uffee",
        "123",
        "long" * 90,
        *(f"c{conv_index}" for conv_index in range(40)),
    ]
    rows = []
    for index in range(600):
        conv_index = rng.randrange(len(conv_ids))
        conv_id = "conversations" if index % 3 == 0 else conv_ids[conv_index]
        words = [
            *rng.sample(TOPICS[conv_index % 3].split(), 3),
            rng.choice(PHRASES),
            rng.choice(PHRASES),
        ]
        created_at = rng.choice(
            [
                None,
                datetime.fromtimestamp(-0.25, UTC),
                *[START + timedelta(hours=7 * index, microseconds=1)] * 6,
            ]
        )
        rows.append(
            (
                conv_id,
                f"m{index}",
                created_at,
                rng.choice(["user", "assistant"]),
                " ".join(words),
            )
        )
    rows += rows[:60]
    rows += [
        ("c1", "long", START, "user", "😀a" * 7000 + " solved"),
        ("c2", "empty", None, "user", ""),
    ]
    rows += [
        ("silent", "empty", None, "user", ""),
        ("only stop words", "m", START, "tool", 'the "of"\\\r\n\x00'),
    ]
    columns = ("conversation_id", "message_id", "created_at", "role", "content")
    return [
        dict(zip(columns, row))
        | {
            "source_file": rng.choice(["a.json", "😀.json", "\uffee.json"]),
            "conversation_pos": rng.randrange(12),
        }
        | {"order_index": 2 * index}
        for index, row in enumerate(rows)
    ]


def conversation_labels(rng):
    conv_ids = [
        None,
        " c1",
        "nobody",
        "gaps",
        "ties",
        "conversations",
        *(f"c{index}" for index in range(30)),
    ]
    rows = [
        {
            "conversation_id": rng.choice(conv_ids),
            "next_artifact": rng.choice([None, "code", "Code", "slides", ""]),
            "next_blocker": rng.choice([None, "crash"]),
            "completion": rng.choice([None, 0, 1, 2]),
        }
        for _ in range(70)
    ]
    return rows + rows[:9]


def model_calls(rng):
    event = {
        "event_type": "blocker",
        "label": "",
        "event_text": "a crash",
        "confidence": "0.5",
        "entities": {"k": 1},
    }
    variable = {
        "var_name": "n",
        "var_type": "json",
        "var_source_text": "s",
        "rule_id": "r",
        "confidence": 7,
    }
    values = (None, "1", 1, True, {"z": [1.25], "a": "é"})
    valid = [
        {},
        {"events": [event, event], "other": None},
        {"variables": [variable | {"var_value": v} for v in values]},
    ]
    overrides = (
        {"label": 3},
        {"event_type": "Blocker"},
        {"confidence": "1e3"},
        {"confidence": True},
        {"confidence": None},
    )
    invalid = [
        [],
        None,
        {"events": None},
        {"events": {}},
        {"events": [None]},
        {"events": "[]"},
        {"variables": [event]},
    ]
    invalid += [{"events": [event, event | override]} for override in overrides]
    responses = [(200, json.dumps(reply)) for reply in valid * 8 + invalid]
    responses += [
        (None, None),
        (500, "{}"),
        (200, None),
        (200, ""),
        (200, " "),
        (200, "```{}```"),
        (200, "{} ok"),
    ]
    rows = [
        {
            "call_id": call_id,
            "conversation_id": rng.choice(
                ["conversations", "nobody", "", *(f"c{index}" for index in range(25))]
            ),
            "chunk_index": rng.choice([0, 0, 0, 0, 1, 2, -1]),
            "model": rng.choice(["small", "Small"]),
            "called_at": START + timedelta(days=rng.choice([-2, 0, 0, 29])),
            "http_status": status,
            "response": response,
        }
        for call_id, (status, response) in enumerate(responses * 3)
    ]
    return rows + rows[::7]


def staged_rows():
    shared = {
        "conversation_id": "c",
        "confidence": 0.5,
        "extractor": "llm",
        "created_at": 1741000000.5,
        "extra": [1],
    }
    valid_rows = {
        "messages": {
            "message_id": "",
            "role": "user",
            "content": "hi\n",
            "content_hash": "h",
            "tokens_est": "12",
        }
        | {"source_file": "f", "order_index": 8.0},
        "events": {
            "event_type": "metric",
            "label": "l",
            "event_text": "t",
            "entities": {"z": 1, "a": "b"},
        }
        | {"span": {"start": "3", "end": None}},
        "variables": {
            "var_name": "n",
            "var_type": "int",
            "var_value": {"z": 1, "a": 2},
            "var_source_text": "",
            "rule_id": "r",
        },
        "clusters": {
            "cluster_id": "i",
            "cluster_label": "b",
            "cluster_summary": "two\nlines",
            "centroid_repr": "x, x,y, ",
        }
        | {"method": "tfidf_kmeans"},
        "predictions": {
            "target": "next_blocker",
            "prediction": {"likelihood": 0.0005},
            "model": "m",
            "features_used": ["a"],
        },
    }
    replacements = (
        None,
        "",
        "user ",
        "2025-03-01",
        "-0.5",
        8.5,
        True,
        [],
        [None],
        {},
        {"start": 1.5},
    )
    cases = [
        (table, json.dumps(shared | row | override))
        for table, row in valid_rows.items()
        for override in [
            {},
            *({key: value} for key in shared | row for value in replacements),
        ]
    ]
    cases += [
        ("Events", cases[0][1]),
        ("events", None),
        *(("events", text) for text in MALFORMED_JSON),
    ]
    return [
        {"row_id": index, "table_name": table, "payload": payload}
        for index, (table, payload) in enumerate(cases)
    ]


def extraction_rules():
    def event_rule(event_type, label, *patterns, **overrides):
        return {
            "kind": "event",
            "event_type": event_type,
            "label": label,
            "patterns": patterns,
            **overrides,
        }

    def variable_rule(name, value, *patterns, **overrides):
        return {
            "kind": "variable",
            "var_name": name,
            "var_type": "enum",
            "var_value": value,
            "patterns": patterns,
            **overrides,
        }

    base = [
        event_rule("outcome", "success", "solved", rule_id="same"),
        event_rule(
            "blocker",
            "crash",
            "crash",
            "crash!",
            entities='{"area": "runtime"}',
            rule_id="same",
        ),
        event_rule("blocker", "access", "locked (?:out|in)", confidence=0.0),
        event_rule("action_request", None, r"\bdraft\b", "rework"),
        event_rule("intent", "", "my goal", "привет", "never said"),
        event_rule("constraint", "time", r"\d+ ?(ms|seconds)\b"),
        event_rule("decision", "made", "we decided", "item"),
        variable_rule("requested_artifact", "slides", "slides"),
        variable_rule("requested_artifact", "essay", r"\d\d \w{5}"),
        variable_rule("constraint", None, "the attached", r"one\stwo"),
        {"kind": "note", "patterns": ["soup"]},
    ]
    revised = [
        *base[:2],
        base[7],
        base[7],
        variable_rule("constraint", None, r"one\stwo"),
        variable_rule("dish", "soup", "soup"),
    ]
    draft = [
        event_rule("intent", "opens", "^soup", confidence=1.5),
        event_rule("Blocker", "x", "crash"),
        event_rule("intent", "x", "a*"),
    ]
    draft += [
        event_rule("intent", "x", "soup", "("),
        event_rule("intent", "x", "soup", None),
        variable_rule(None, "x", "soup"),
    ]
    draft += [
        variable_rule("n", "true", "😀+"),
        variable_rule("n", "x", "soup", var_type="number"),
        {"kind": "event"},
    ]
    rule_rows = [
        {"pack": pack, **rule}
        for pack, rules in {"base": base, "revised": revised, "draft": draft}.items()
        for rule in rules
    ]
    return [{"rule_pos": index, **rule} for index, rule in enumerate(rule_rows)][::-1]


def write_tables(output_dir, schema_dir, empty=False):
    """Write the input tables as Parquet, using the schemas of the tables in ``schema_dir``.

    If ``empty`` is set, only the extraction rules and stop words are populated.
    """
    rng = random.Random(3)
    texts = (None, "", " \r\n", "a\r\nb\rc ", "same", "same")
    data_tables = {
        "export_files": export_files(),
        "export_lines": export_lines(),
        "raw_messages": raw_messages(rng),
        "chat_messages": chat_messages(rng),
        "conversation_labels": conversation_labels(rng),
        "model_calls": model_calls(rng),
        "staged_rows": staged_rows(),
        "documents": [
            {"doc_id": index - 3, "text": text} for index, text in enumerate(texts)
        ],
        "conversation_embeddings": [
            {
                "embedding_id": index,
                "conversation_id": f"c{index % 12}",
                "embedding": vector,
            }
            for index, vector in enumerate(
                [
                    [0, 1],
                    [1, 0.1],
                    [0, 0],
                    [1, None],
                    [float("nan"), 1],
                    [1],
                    None,
                    [],
                    [-1, 0],
                    *[[2, 0]] * 4,
                    None,
                ]
            )
        ],
    }
    lookup_tables = {
        "extraction_rules": extraction_rules(),
        "stop_words": [{"word": word} for word in ("the", "of", "it", "is")],
    }
    for name, rows in (
        (dict.fromkeys(data_tables, []) if empty else data_tables) | lookup_tables
    ).items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
