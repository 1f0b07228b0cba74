"""Pure-Python, row-at-a-time reference implementation of parsing, normalization and validation."""

import hashlib
import json
import re
from datetime import UTC, datetime, timedelta
from pathlib import PurePosixPath

ROLES = "user", "assistant", "system", "tool"
EVENT_TYPES = tuple(
    "intent constraint decision blocker action_request outcome next_step metric tool_use".split()
)
VARIABLE_TYPES = "string", "int", "float", "bool", "enum", "json"
# Each table's schema maps a field to its type or allowed values. A trailing "?" marks an optional field.
_COMMON_FIELDS = {
    "conversation_id": "text",
    "message_id?": "text",
    "created_at?": "time",
    "confidence": "number",
}
TABLES = {
    "messages": dict.fromkeys(
        ["conversation_id", "message_id", "content", "content_hash", "source_file"],
        "text",
    )
    | {
        "created_at?": "time",
        "role": ROLES,
        "tokens_est": "integer",
        "order_index": "integer",
    },
    "events": dict.fromkeys(["event_id?", "label", "event_text"], "text")
    | {
        **_COMMON_FIELDS,
        "event_type": EVENT_TYPES,
        "entities?": "object",
        "span?": "offsets",
    }
    | {"extractor": ("heuristic", "llm")},
    "variables": dict.fromkeys(
        ["var_id?", "var_name", "var_source_text", "rule_id"], "text"
    )
    | {
        **_COMMON_FIELDS,
        "var_type": VARIABLE_TYPES,
        "var_value?": "anything",
        "extractor": ("heuristic", "llm"),
    },
    "clusters": dict.fromkeys(
        ["cluster_id", "cluster_label", "cluster_summary", "centroid_repr"], "text"
    )
    | {
        "conversation_id": "text",
        "method": ("tfidf_kmeans", "embeddings_hdbscan"),
        "confidence": "number",
    },
    "predictions": dict.fromkeys(["prediction_id?", "conversation_id", "model"], "text")
    | {
        "target": ("next_artifact", "next_blocker", "completion_likelihood"),
        "prediction?": "anything",
    }
    | {"features_used": "texts", "confidence": "number"},
}

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOT_JSON = object()


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def load(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return NOT_JSON


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def get_at_path(value, path, *types):
    """Return the value at a dotted path if its type is one of ``types``, otherwise None."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) in types else None


def first(value, paths, *types):
    candidates = (get_at_path(value, path, *types) for path in paths.split())
    return next((str(item) for item in candidates if item not in (None, "")), None)


def parse_timestamp(epoch_seconds, text):
    iso_pattern = r"(\d{4}-\d\d-\d\d|\d{8})([T ](\d\d:\d\d|\d{6}|\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        if epoch_seconds is not None:
            return EPOCH + timedelta(seconds=epoch_seconds)
        if text is not None and re.fullmatch(iso_pattern, text, re.ASCII):
            parsed = datetime.fromisoformat(text)
            return (
                parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
            )
    except (ValueError, OverflowError):
        return None
    return None


def parse_conversation(document, source_file, conversation_pos):
    nodes = get_at_path(document, "mapping", dict)
    items = (
        nodes.values()
        if nodes
        else get_at_path(document, "messages", list)
        or get_at_path(document, "conversation", list)
        or []
    )
    prefix = "message." if nodes else ""
    id_paths, role_paths = (
        ("message.id id", "message.author.role")
        if nodes
        else ("id message_id", "role author")
    )

    def parse_message(index, item):
        joined = "\n".join(
            as_text(part)
            for part in get_at_path(item, f"{prefix}content.parts", list) or []
            if part is not None
        )
        return {
            "input_pos": index,
            "message_id": first(item, id_paths, str, int),
            "role": first(item, role_paths, str) or "user",
            "content": (
                joined.strip() if nodes else get_at_path(item, "content", str) or joined
            ),
            "time_number": get_at_path(item, f"{prefix}create_time", int, float),
            "time_text": get_at_path(item, f"{prefix}create_time", str),
        }

    return {
        "source_file": source_file,
        "conversation_pos": conversation_pos,
        "conversation_id": first(document, "id conversation_id", str, int)
        or PurePosixPath(source_file).stem,
        "layout": "mapping" if nodes else "list",
        "raw": [
            message
            for index, item in enumerate(items)
            if (message := parse_message(index, item))["content"]
        ],
    }


def normalize_messages(raw_messages, shared_fields=None):
    """Sort and normalize the messages of one conversation snapshot, dropping blank messages."""
    timestamped = [
        {
            **(shared_fields or {}),
            **raw,
            "created_at": parse_timestamp(raw["time_number"], raw["time_text"]),
        }
        for raw in raw_messages
        if raw["content"]
    ]
    timestamped.sort(key=lambda raw: (raw["created_at"] or EPOCH, raw["input_pos"]))
    return [
        {
            **raw,
            **build_content_fields(raw["content"].strip()),
            "message_id": raw["message_id"] or f"{raw['conversation_id']}-{index}",
            "role": raw["role"] if raw["role"] in ROLES else "user",
            "order_index": index,
        }
        for index, raw in enumerate(timestamped)
        if not raw["content"].isspace()
    ]


def build_content_fields(content):
    return {
        "content": content,
        "content_hash": sha256_hex(content),
        "tokens_est": len(content) // 4 or 1,
    }


def read_file(path, content):
    """Parse an export file and return its conversations and failure reason (None on success)."""
    if PurePosixPath(path).name == "labels.json":
        return [], None
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return [], "encoding"
    if not path.lower().endswith(".json"):
        text_document = {"messages": [{"content": re.sub("\r\n?", "\n", text)}]}
        return [parse_conversation(text_document, path, 0) | {"layout": "text"}], None
    if (value := load(text)) is NOT_JSON:
        return [], "syntax"
    documents = value if isinstance(value, list) else [value]
    if not all(isinstance(document, dict) for document in documents):
        return [], "shape"
    return [
        parse_conversation(document, path, index)
        for index, document in enumerate(documents)
    ], None


def parse_number(value):
    if type(value) in (int, float) or (
        isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value)
    ):
        return float(value)
    return None


def validate_reply(status, response):
    """Validate a model response and return the call's outcome and extracted items."""
    if status != 200:
        return "unreachable" if status is None else "refused", []
    if not response:
        return "empty", []
    if (reply := load(response)) is NOT_JSON:
        return "not_json", []
    item_schemas = {
        "event": (
            "event_type",
            EVENT_TYPES,
            "label event_text",
            ("event_type", "label", "event_text"),
        ),
        "variable": (
            "var_type",
            VARIABLE_TYPES,
            "var_name var_source_text rule_id",
            ("var_name", "var_value", "var_source_text"),
        ),
    }
    items = []
    for kind, (type_key, allowed_types, text_keys, output_keys) in item_schemas.items():
        raw_items = reply.get(f"{kind}s", []) if isinstance(reply, dict) else None
        if not isinstance(raw_items, list):
            return "invalid", []
        for index, item in enumerate(raw_items):
            well_formed = get_at_path(
                item, type_key, str
            ) in allowed_types and None not in [
                get_at_path(item, key, str) for key in text_keys.split()
            ]
            if not well_formed or parse_number(item.get("confidence")) is None:
                return "invalid", []
            items.append(
                dict(
                    zip(
                        ("signal_name", "signal_value", "matched_text"),
                        (as_text(item.get(key)) for key in output_keys),
                    )
                )
                | {
                    "kind": kind,
                    "item_pos": index,
                    "confidence": parse_number(item["confidence"]),
                    "extractor": "llm",
                }
                | {"var_type": item["var_type"] if kind == "variable" else None}
            )
    return "good", items


def bad_fields(table_name, payload):
    row = load(payload)
    if table_name not in TABLES or not isinstance(row, dict):
        return "*"

    def is_integer(value):
        return parse_number(value) is not None and parse_number(value).is_integer()

    validators = {
        "text": lambda value: isinstance(value, str),
        "integer": is_integer,
        "number": lambda value: parse_number(value) is not None,
        "time": lambda _: parse_timestamp(
            get_at_path(row, "created_at", int, float),
            get_at_path(row, "created_at", str),
        )
        is not None,
        "anything": lambda _: True,
        "object": lambda value: isinstance(value, dict),
        "offsets": lambda value: isinstance(value, dict)
        and all(v is None or is_integer(v) for v in value.values()),
        "texts": lambda value: isinstance(value, list)
        and all(isinstance(item, str) for item in value),
    }

    def is_invalid(name, spec):
        if (value := row.get(name.rstrip("?"))) is None:
            return not name.endswith("?")
        return not validators[spec](value) if spec in validators else value not in spec

    return ",".join(
        sorted(
            name.rstrip("?")
            for name, spec in TABLES[table_name].items()
            if is_invalid(name, spec)
        )
    )


def is_usable(rule):
    try:
        if not rule["patterns"] or any(
            re.search(pattern, "") for pattern in rule["patterns"]
        ):
            return False
    except (re.error, TypeError):
        return False
    if rule["kind"] == "variable":
        return rule["var_name"] is not None and rule["var_type"] in VARIABLE_TYPES
    return rule["kind"] == "event" and rule["event_type"] in EVENT_TYPES
