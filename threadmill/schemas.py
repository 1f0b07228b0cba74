"""Schemas of the five stored tables: fields, types and allowed values."""

from __future__ import annotations

from dataclasses import dataclass

# Allowed values for the enum fields of the data model.
ROLES = ("user", "assistant", "system", "tool")
EVENT_TYPES = (
    "intent",
    "constraint",
    "decision",
    "blocker",
    "action_request",
    "outcome",
    "next_step",
    "metric",
    "tool_use",
)
VARIABLE_TYPES = ("string", "int", "float", "bool", "enum", "json")
EXTRACTORS = ("heuristic", "llm")
CLUSTER_METHODS = ("tfidf_kmeans", "embeddings_hdbscan")
TARGETS = ("next_artifact", "next_blocker", "completion_likelihood")

# Message ids repeat when a conversation is re-exported, so these columns serve as the unique key and sort order.
MESSAGE_ORDER = ("source_file", "conversation_pos", "order_index")
SIGNAL_ORDER = (*MESSAGE_ORDER, "rule_pos")

# Spark type for each field kind. An "anything" field stores strings unchanged and other values as JSON.
SPARK_TYPES = {
    "text": "string",
    "integer": "bigint",
    "number": "double",
    "flag": "boolean",
    "time": "timestamp",
    "anything": "string",
    "object": "map<string,string>",
    "offsets": "map<string,bigint>",
    "texts": "array<string>",
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"
    required: bool = True
    allowed: tuple[str, ...] = ()

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A table definition. Every producer supplies ``fields``; ``provenance`` adds lineage for this library's rows.

    Files are sorted by ``lookup``, the columns that readers filter on.
    """

    name: str
    export_name: str
    fields: tuple[Field, ...]
    lookup: tuple[str, ...]
    provenance: tuple[Field, ...] = ()

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.provenance

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{field.name} {field.spark_type}" for field in self.stored_fields
        )


_CONVERSATION_ID = Field("conversation_id")
_CREATED_AT = Field("created_at", "time", required=False)
_CONFIDENCE = Field("confidence", "number")
_EXTRACTOR = Field("extractor", allowed=EXTRACTORS)
_SIGNAL_PROVENANCE_FIELDS = (
    Field("source_file", required=False),
    Field("conversation_pos", "integer", required=False),
    Field("order_index", "integer", required=False),
    Field("rule_pos", "integer", required=False),
    Field("chunk_index", "integer", required=False),
    Field("item_pos", "integer", required=False),
)

MESSAGES = Table(
    name="messages",
    export_name="conversations",
    fields=(
        _CONVERSATION_ID,
        Field("message_id"),
        _CREATED_AT,
        Field("role", allowed=ROLES),
        Field("content"),
        Field("content_hash"),
        Field("tokens_est", "integer"),
        Field("source_file"),
        Field("order_index", "integer"),
    ),
    provenance=(Field("conversation_pos", "integer", required=False),),
    lookup=("conversation_id", "created_at"),
)

EVENTS = Table(
    name="events",
    export_name="events",
    fields=(
        Field("event_id", required=False),
        _CONVERSATION_ID,
        Field("message_id", required=False),
        _CREATED_AT,
        Field("event_type", allowed=EVENT_TYPES),
        Field("label"),
        Field("event_text"),
        Field("entities", "object", required=False),
        _CONFIDENCE,
        _EXTRACTOR,
        Field("span", "offsets", required=False),
    ),
    provenance=_SIGNAL_PROVENANCE_FIELDS,
    lookup=("conversation_id", "event_type"),
)

VARIABLES = Table(
    name="variables",
    export_name="variables",
    fields=(
        Field("var_id", required=False),
        _CONVERSATION_ID,
        Field("message_id", required=False),
        _CREATED_AT,
        Field("var_name"),
        Field("var_type", allowed=VARIABLE_TYPES),
        Field("var_value", "anything", required=False),
        Field("var_source_text"),
        _CONFIDENCE,
        Field("rule_id"),
        _EXTRACTOR,
    ),
    provenance=(
        *_SIGNAL_PROVENANCE_FIELDS,
        Field("backfilled", "flag", required=False),
    ),
    lookup=("conversation_id", "var_name"),
)

CLUSTERS = Table(
    name="clusters",
    export_name="clusters",
    fields=(
        Field("cluster_id"),
        _CONVERSATION_ID,
        Field("cluster_label"),
        Field("cluster_summary"),
        Field("centroid_repr"),
        Field("method", allowed=CLUSTER_METHODS),
        _CONFIDENCE,
    ),
    lookup=("conversation_id",),
)

PREDICTIONS = Table(
    name="predictions",
    export_name="predictions",
    fields=(
        Field("prediction_id", required=False),
        _CONVERSATION_ID,
        Field("target", allowed=TARGETS),
        Field("prediction", "anything", required=False),
        Field("model"),
        Field("features_used", "texts"),
        _CONFIDENCE,
    ),
    lookup=("conversation_id", "target"),
)

TABLES = {
    table.name: table for table in (MESSAGES, EVENTS, VARIABLES, CLUSTERS, PREDICTIONS)
}
