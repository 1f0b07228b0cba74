"""Compute the 14 numeric features of each conversation.

Each feature is a sum or a maximum of per-row values, so all of them need only one shuffle with partial aggregation and
no join. That makes them robust to skew, and usable as a streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, posexplode_outer, when

from threadmill.functions.text import sentiment_score
from threadmill.operators.extraction import matching_rules
from threadmill.schemas import EVENT_TYPES
from threadmill.sources.rules import Rule

ARTIFACT_VARIABLE = "requested_artifact"

_MEASURES = ("message_count", "char_count", "sentiment")
FEATURES = (
    *_MEASURES,
    *(f"event_{name}" for name in EVENT_TYPES),
    "has_constraints",
    "has_artifact_request",
)
FEATURE_SCHEMA = ", ".join(
    ["conversation_id string", *(f"{name} double" for name in FEATURES)]
)


def features_from_rules(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute features by applying the rules to the message text in a single pass."""
    feature_rules = [
        rule
        for rule in rules
        if rule.kind == "event" or rule.var_name == ARTIFACT_VARIABLE
    ]
    measures_df = messages.select("conversation_id", "content", *_measure_columns())
    matches = posexplode_outer(matching_rules(col("content"), feature_rules)).alias(
        "position", "rule"
    )
    # Exploding yields one row per match, so keep a message's measures on the first only to avoid double counting.
    is_first = coalesce("position", lit(0)) == 0
    exploded_df = measures_df.select("conversation_id", *_MEASURES, matches).select(
        "conversation_id",
        *(when(is_first, col(name)).alias(name) for name in _MEASURES),
        "rule.kind",
        "rule.signal_name",
    )
    return _aggregate_features(exploded_df)


def features_from_signals(messages: DataFrame, signals: DataFrame) -> DataFrame:
    """Compute features from previously extracted signals, ignoring signals whose conversation has no messages."""
    combined_df = messages.select("conversation_id", *_measure_columns()).unionByName(
        signals.select("conversation_id", "kind", "signal_name"),
        allowMissingColumns=True,
    )
    return _aggregate_features(combined_df).filter(col("message_count") > 0)


def _measure_columns() -> list[Column]:
    values = lit(1), length("content"), sentiment_score(col("content"))
    return [value.alias(name) for name, value in zip(_MEASURES, values)]


def _aggregate_features(df: DataFrame) -> DataFrame:
    def build_count_expr(kind: str, name: str) -> str:
        return f"count_if(kind = '{kind}' AND signal_name = '{name}')"

    agg_exprs = [
        *(f"sum({name})" for name in _MEASURES),
        *(build_count_expr("event", event_type) for event_type in EVENT_TYPES),
        f"{build_count_expr('event', 'constraint')} > 0",
        f"{build_count_expr('variable', ARTIFACT_VARIABLE)} > 0",
    ]
    features = (
        F.expr(f"double({expr}) AS {name}")
        for name, expr in zip(FEATURES, agg_exprs, strict=True)
    )
    return df.groupBy("conversation_id").agg(*features)
