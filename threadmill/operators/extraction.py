"""Rule-based extraction of events and variables from messages.

Rules and language models both produce *signals*: one row per extracted item, with a ``kind`` (event or variable), a
``signal_name`` (event type or variable name) and a ``signal_value`` (label or value). The events and variables tables
are projections of signals. None of these transformations requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from threadmill.functions import strict_json as js
from threadmill.functions.expressions import nested_literal, row_id
from threadmill.functions.patterns import find_patterns
from threadmill.schemas import MESSAGE_ORDER, SIGNAL_ORDER
from threadmill.sources.rules import (
    DEFAULT_CONFIDENCE,
    DEFAULT_RULE_ID,
    Rule,
    filter_rules_by_kind,
)

MESSAGE_IDENTITY_COLUMNS = ("conversation_id", "message_id", "created_at")
MATCH_COLUMNS = ("kind", "signal_name", "signal_value", "matched_text", "confidence")
ORIGIN_COLUMNS = (*SIGNAL_ORDER, "chunk_index", "item_pos")
SIGNAL_COLUMNS = (*MESSAGE_IDENTITY_COLUMNS, *MATCH_COLUMNS, "extractor", *SIGNAL_ORDER)

_MESSAGE_DETAILS_SCHEMA = (
    "message_id string, created_at timestamp, source_file string, conversation_pos bigint, order_index bigint,"
    " rule_pos bigint, span_start bigint, span_end bigint"
)
_RULE_DETAILS_SCHEMA = (
    "array<struct<rule_pos bigint, rule_id string, kind string, signal_name string, signal_value string,"
    " var_type string, entities string, confidence double>>"
)


def extract_rule_signals(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one signal per message and matching rule, from the leftmost match of the rule's first matching pattern."""
    matches = messages.select(
        *MESSAGE_IDENTITY_COLUMNS,
        *MESSAGE_ORDER,
        inline(_find_rule_matches(col("content"), rules)),
    )
    null_bigint = lit(None).cast("bigint")
    return (
        matches.withColumn("rule", _rule_details(rules)[col("list_no")])
        .select("*", "rule.*")
        .drop("rule", "list_no", "wins")
        .withColumns(
            {
                "extractor": lit("heuristic"),
                "chunk_index": null_bigint,
                "item_pos": null_bigint,
            }
        )
    )


def chunk_signals(items: DataFrame) -> DataFrame:
    """Conform model reply items to the signal schema, with nulls for the message- and rule-specific columns."""
    missing_fields = StructType.fromDDL(_MESSAGE_DETAILS_SCHEMA)
    return items.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def matching_rules(content: Column, rules: Sequence[Rule]) -> Column:
    """Return an array of the rules that match ``content``, for operators that keep one row per message."""
    details = _rule_details(rules)
    return transform(
        _find_rule_matches(content, rules), lambda match: details[match["list_no"]]
    )


def message_timeline(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per message, replacing its text with an ``events`` array of ``event_type, label`` structs."""
    events = transform(
        matching_rules(col("content"), filter_rules_by_kind(rules, "event")),
        lambda rule: struct(
            rule["signal_name"].alias("event_type"), rule["signal_value"].alias("label")
        ),
    )
    return messages.select(
        "conversation_id", "created_at", *MESSAGE_ORDER, events.alias("events")
    )


def extract_events(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return to_events(
        extract_rule_signals(messages, filter_rules_by_kind(rules, "event"))
    )


def extract_variables(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return to_variables(
        extract_rule_signals(messages, filter_rules_by_kind(rules, "variable"))
    )


def to_events(signals: DataFrame) -> DataFrame:
    """Project event signals to a flat schema, with ``entities`` as a JSON string and the span as two offsets."""
    return signals.filter(col("kind") == "event").select(
        _signal_id().alias("event_id"),
        *MESSAGE_IDENTITY_COLUMNS,
        col("signal_name").alias("event_type"),
        col("signal_value").alias("label"),
        col("matched_text").alias("event_text"),
        coalesce("entities", lit("{}")).alias("entities"),
        "confidence",
        "extractor",
        "span_start",
        "span_end",
        *ORIGIN_COLUMNS,
    )


def to_stored_events(signals: DataFrame) -> DataFrame:
    """Project event signals to the events table schema, with ``entities`` and ``span`` as map columns."""
    entities = col("entities")
    parsed = when(entities == "{}", nested_literal({}, "map<string,string>")).otherwise(
        js.as_text_map(js.parse(entities))
    )
    span = create_map(lit("start"), "span_start", lit("end"), "span_end")
    nested_columns = {
        "entities": parsed,
        "span": when(col("span_start").isNotNull(), span),
    }
    return to_events(signals).withColumns(nested_columns).drop("span_start", "span_end")


def to_variables(signals: DataFrame) -> DataFrame:
    return signals.filter(col("kind") == "variable").select(
        _signal_id().alias("var_id"),
        *MESSAGE_IDENTITY_COLUMNS,
        col("signal_name").alias("var_name"),
        "var_type",
        col("signal_value").alias("var_value"),
        col("matched_text").alias("var_source_text"),
        "confidence",
        "rule_id",
        "extractor",
        *ORIGIN_COLUMNS,
    )


def to_signals(events: DataFrame, variables: DataFrame) -> DataFrame:
    """Union the events and variables tables into a single signals DataFrame."""
    event_renames = {
        "event_type": "signal_name",
        "label": "signal_value",
        "event_text": "matched_text",
    }
    variable_renames = {
        "var_name": "signal_name",
        "var_value": "signal_value",
        "var_source_text": "matched_text",
    }
    events = events.withColumnsRenamed(event_renames).withColumn("kind", lit("event"))
    variables = variables.withColumnsRenamed(variable_renames).withColumn(
        "kind", lit("variable")
    )
    return events.select(*SIGNAL_COLUMNS).union(variables.select(*SIGNAL_COLUMNS))


def backfill_variables(
    existing: DataFrame,
    messages: DataFrame,
    old_rules: Sequence[Rule],
    new_rules: Sequence[Rule],
) -> DataFrame:
    """Return the variables of ``messages`` under ``new_rules``, reusing ``existing`` rows extracted with ``old_rules``.

    Rows from unchanged rules are retained with an updated ``rule_pos`` and ``var_id``. Only new and changed rules are
    evaluated, and their rows are flagged as ``backfilled``.
    """
    old_positions = {
        _variable_definition(rule): rule.rule_pos
        for rule in filter_rules_by_kind(old_rules, "variable")
    }
    position_map, changed_rules = {}, []
    for rule in filter_rules_by_kind(new_rules, "variable"):
        if (definition := _variable_definition(rule)) in old_positions:
            position_map.setdefault(old_positions[definition], []).append(rule.rule_pos)
        else:
            changed_rules.append(rule)
    new_positions = nested_literal(position_map, "map<string,array<bigint>>")[
        col("rule_pos").cast("string")
    ]
    retained = existing.withColumn("rule_pos", explode(new_positions)).withColumns(
        {"var_id": _signal_id(lit("variable").alias("kind")), "backfilled": lit(False)}
    )
    if not changed_rules:
        return retained
    return retained.unionByName(
        extract_variables(messages, changed_rules).withColumn("backfilled", lit(True))
    )


def _variable_definition(rule: Rule) -> tuple:
    return (
        rule.rule_id,
        rule.patterns,
        rule.var_name,
        rule.var_type,
        rule.var_value,
        rule.confidence,
    )


def _signal_id(kind: Column | str = "kind") -> Column:
    return row_id(kind, "conversation_id", *ORIGIN_COLUMNS)


def _find_rule_matches(content: Column, rules: Sequence[Rule]) -> Column:
    return find_patterns(content, [rule.patterns for rule in rules])


def _rule_details(rules: Sequence[Rule]) -> Column:
    details = [
        {
            "rule_pos": rule.rule_pos,
            "rule_id": DEFAULT_RULE_ID if rule.rule_id is None else rule.rule_id,
            **rule.signal,
            "var_type": rule.var_type if rule.kind == "variable" else None,
            "entities": rule.entities,
            "confidence": (
                DEFAULT_CONFIDENCE if rule.confidence is None else rule.confidence
            ),
        }
        for rule in rules
    ]
    return nested_literal(details, _RULE_DETAILS_SCHEMA)
