"""Corpus-wide counts, trends and current values of events and variables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
)

from threadmill.functions.times import utc_week
from threadmill.operators.extraction import ORIGIN_COLUMNS
from threadmill.operators.ordering import top
from threadmill.schemas import EVENT_TYPES


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events by type, ranking the types by first occurrence."""
    counts = events.groupBy("event_type").agg(
        count("*").alias("event_count"), _first_seen()
    )
    return top(counts, len(EVENT_TYPES), [col("first_seen")], "first_seen_rank").drop(
        "first_seen"
    )


def top_variables(variables: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent variable names, breaking ties by first occurrence."""
    counts = variables.groupBy("var_name").agg(
        count("*").alias("variable_count"), _first_seen()
    )
    return top(
        counts, limit, [desc("variable_count"), col("first_seen")], "name_rank"
    ).drop("first_seen")


def latest_variable_values(variables: DataFrame) -> DataFrame:
    """Return the latest value, mention count and distinct value count for each conversation and variable."""
    # Pre-aggregate by value to avoid a distinct count, which would carry every column through two sorts.
    value_stats = variables.groupBy("conversation_id", "var_name", "var_value").agg(
        count("*").alias("mentions"),
        F.max(struct(*ORIGIN_COLUMNS, "var_value", "message_id", "created_at")).alias(
            "last"
        ),
    )
    variable_stats = value_stats.groupBy("conversation_id", "var_name").agg(
        F.max("last").alias("last"),
        F.sum("mentions").alias("mention_count"),
        count("var_value").alias("distinct_values"),
    )
    latest_cols = "last.var_value", "last.message_id", "last.created_at"
    return variable_stats.select(
        "conversation_id", "var_name", *latest_cols, "mention_count", "distinct_values"
    )


def signal_trends(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Compute weekly counts by event type and label, with the rate per message and the previous week's count."""

    def group_by_week(df: DataFrame, *keys: str):
        dated_df = df.filter(col("created_at").isNotNull())
        return dated_df.groupBy(utc_week(col("created_at")).alias("week_start"), *keys)

    message_counts = group_by_week(messages).agg(count("*").alias("message_count"))
    event_counts = group_by_week(events, "event_type", "label").agg(
        count("*").alias("event_count"),
        count_distinct("conversation_id").alias("conversation_count"),
    )
    previous_week_window = (
        Window.partitionBy("event_type", "label")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trend_cols = {
        "events_per_message": col("event_count") / col("message_count"),
        "previous_count": coalesce(
            F.sum("event_count").over(previous_week_window), lit(0)
        ),
    }
    return (
        event_counts.join(message_counts, "week_start")
        .withColumns(trend_cols)
        .drop("message_count")
    )


def completion_by_conversation(labels: DataFrame) -> DataFrame:
    """Return a ``completed`` flag for each conversation with a completion label, true if any label is nonzero."""
    completion_labels = labels.filter(col("completion").isNotNull())
    return completion_labels.groupBy("conversation_id").agg(
        bool_or(col("completion") != 0).alias("completed")
    )


def variable_completion_rates(variables: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the completion rate of labelled conversations for each variable value."""
    counts = (
        variables.select("conversation_id", "var_name", "var_value")
        .distinct()
        .join(completion_by_conversation(labels), "conversation_id", "left")
        .groupBy("var_name", "var_value")
        .agg(
            count("*").alias("conversation_count"),
            count("completed").alias("labelled_count"),
            count_if("completed").alias("completed_count"),
        )
    )
    return counts.withColumn(
        "completion_rate", try_divide("completed_count", "labelled_count")
    )


def cluster_signal_profile(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and the conversations containing them for each cluster and event type."""
    event_counts = events.groupBy("conversation_id").agg(
        *(count_if(col("event_type") == name).alias(name) for name in EVENT_TYPES)
    )

    def build_profile(event_type: str) -> Column:
        return struct(
            lit(event_type).alias("event_type"),
            count("*").alias("cluster_size"),
            coalesce(F.sum(event_type), lit(0)).alias("event_count"),
            count_if(col(event_type) > 0).alias("conversation_count"),
        )

    return (
        assignments.join(event_counts, "conversation_id", "left")
        .groupBy("cluster_no")
        .agg(array(*map(build_profile, EVENT_TYPES)).alias("profiles"))
        .select("cluster_no", inline("profiles"))
    )


def _first_seen() -> Column:
    return F.min(struct(*ORIGIN_COLUMNS, "conversation_id")).alias("first_seen")
