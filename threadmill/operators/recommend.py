"""Recommend a next step for incomplete conversations, based on the steps taken in similar completed ones.

Conversations are similar when they share a *situation*: the same last requested artifact and the same type of open
blocker. Steps are aggregated per situation, which avoids pairwise comparison of conversations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from threadmill.operators.extraction import matching_rules
from threadmill.operators.features import ARTIFACT_VARIABLE
from threadmill.operators.sequences import order_by_conversation, is_success
from threadmill.operators.signal_stats import completion_by_conversation
from threadmill.schemas import MESSAGE_ORDER
from threadmill.scratch import materialize
from threadmill.sources.rules import Rule

# Actionable event types, which can be recommended as steps.
STEP_TYPES = ("intent", "decision", "action_request", "next_step", "metric", "tool_use")
# Match keys for each basis, from most to least specific. The first basis with enough support is used.
BASES = {
    "artifact_and_blocker": ("artifact", "blocker"),
    "blocker": ("blocker",),
    "any": (),
}
MAX_BROADCAST_SITUATIONS = 200_000

_RECOMMENDATION_COLUMNS = (
    "step_type",
    "step_label",
    "basis",
    "similar_count",
    "completed_count",
    "score",
)


def recommend_next_steps(
    messages: DataFrame,
    rules: Sequence[Rule],
    labels: DataFrame,
    min_completed: int = 3,
) -> DataFrame:
    """Recommend a step for each conversation that is labelled incomplete, or is unlabelled and did not end in success.

    Of the ``similar_count`` labelled conversations that took the step in that situation, ``completed_count`` were
    completed. Steps are ranked by ``score``, a lower confidence bound on that rate. The step is null without support.
    """
    changes = order_by_conversation(_situation_changes(messages, rules))
    completion = completion_by_conversation(labels)
    history = changes.scan(
        last_before={
            "earlier_artifact": col("artifact"),
            "earlier_status": col("status"),
        }
    )
    steps_taken = history.select(
        "conversation_id",
        coalesce("artifact", "earlier_artifact").alias("artifact"),
        col("earlier_status.blocker"),
        inline("steps"),
    )
    best_steps = materialize(_select_best_steps(steps_taken, completion, min_completed))
    if best_steps.count() <= MAX_BROADCAST_SITUATIONS:
        best_steps = broadcast(best_steps)

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), struct(*MESSAGE_ORDER))).alias(
            name
        )

    incomplete = (
        changes.rows.groupBy("conversation_id")
        .agg(last_non_null("artifact"), last_non_null("status"))
        .join(completion, "conversation_id", "left")
        .filter(~coalesce("completed", "status.succeeded", lit(False)))
        .select("conversation_id", "artifact", "status.blocker")
    )
    closest_match = min_by(
        struct(*_RECOMMENDATION_COLUMNS), array_position(lit(list(BASES)), col("basis"))
    )
    return (
        incomplete.withColumn("situation", explode(_situations()))
        .join(best_steps, "situation", "left")
        .groupBy(
            "conversation_id",
            col("artifact").alias(ARTIFACT_VARIABLE),
            col("blocker").alias("open_blocker"),
        )
        .agg(closest_match.alias("advice"))
        .select("conversation_id", ARTIFACT_VARIABLE, "open_blocker", "advice.*")
    )


def _situation_changes(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Extract each message's requested ``artifact``, ``status`` (if it reports a blocker or success) and ``steps``."""

    def filter_matches(kind: str, *names: str) -> Column:
        return F.filter(
            "found",
            lambda rule: (rule["kind"] == kind) & rule["signal_name"].isin(*names),
        )

    def to_step(rule: Column) -> Column:
        return struct(
            rule["signal_name"].alias("step_type"),
            rule["signal_value"].alias("step_label"),
        )

    blocker = try_element_at(filter_matches("event", "blocker"), lit(-1))[
        "signal_value"
    ]
    success = exists(
        filter_matches("event", "outcome"),
        lambda rule: is_success(rule["signal_name"], rule["signal_value"]),
    )
    status = struct(blocker.alias("blocker"), blocker.isNull().alias("succeeded"))
    return messages.withColumn("found", matching_rules(col("content"), rules)).select(
        "conversation_id",
        *MESSAGE_ORDER,
        try_element_at(filter_matches("variable", ARTIFACT_VARIABLE), lit(-1))[
            "signal_value"
        ].alias("artifact"),
        when(blocker.isNotNull() | success, status).alias("status"),
        transform(filter_matches("event", *STEP_TYPES), to_step).alias("steps"),
    )


def _situations() -> Column:
    """Return an array with one situation join key per basis. Fields that a basis does not match on are null."""

    def build_join_key(basis: str) -> Column:
        fields = (
            when(lit(name in BASES[basis]), col(name)).alias(name)
            for name in ("artifact", "blocker")
        )
        return struct(lit(basis).alias("basis"), *fields)

    return array(*map(build_join_key, BASES))


def _select_best_steps(
    steps_taken: DataFrame, completion: DataFrame, min_completed: int
) -> DataFrame:
    step_stats = (
        steps_taken.select(
            "conversation_id",
            explode(_situations()).alias("situation"),
            "step_type",
            "step_label",
        )
        .distinct()
        .join(completion, "conversation_id")
        .groupBy("situation", "step_type", "step_label")
        .agg(
            count("*").alias("similar_count"),
            count_if("completed").alias("completed_count"),
        )
        .withColumn("basis", col("situation.basis"))
        .filter(
            col("completed_count")
            >= when(col("basis") == "any", 1).otherwise(min_completed)
        )
        .withColumn(
            "score", _wilson_lower_bound(col("completed_count"), col("similar_count"))
        )
    )
    best_step = min_by(
        struct(*_RECOMMENDATION_COLUMNS),
        struct(-col("score"), "step_type", "step_label"),
    )
    return (
        step_stats.groupBy("situation")
        .agg(best_step.alias("advice"))
        .select("situation", "advice.*")
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes small samples: 40/50 ranks above 2/2."""
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
