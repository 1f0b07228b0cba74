"""Per-conversation summaries and statistics from the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get_json_object,
    length,
    lit,
    when,
)

from threadmill.schemas import EVENTS, MESSAGES, VARIABLES, Table

_TEXT_COLUMNS = {
    MESSAGES: "content",
    EVENTS: "event_text",
    VARIABLES: "var_source_text",
}


def summarize_conversations(
    messages: DataFrame, events: DataFrame, variables: DataFrame
) -> DataFrame:
    """Count the messages, events and variables of each conversation that has messages.

    The tables are unioned and counted in a single shuffle with partial aggregation, avoiding a join.
    """
    tables = {
        "message_count": messages,
        "event_count": events,
        "variable_count": variables,
    }
    unioned_df = reduce(
        DataFrame.union,
        (
            df.select("conversation_id", lit(name).alias("counter"))
            for name, df in tables.items()
        ),
    )
    count_cols = (count_if(col("counter") == name).alias(name) for name in tables)
    return (
        unioned_df.groupBy("conversation_id")
        .agg(*count_cols)
        .filter(col("message_count") > 0)
    )


def build_conversation_overview(
    messages: DataFrame,
    events: DataFrame,
    variables: DataFrame,
    clusters: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Join one run's :func:`summarize_conversations` output with each conversation's cluster and three predictions."""

    def get_prediction(target: str) -> Column:
        return F.max(when(col("target") == target, col("prediction")))

    model_outputs = (
        clusters.select("conversation_id", "cluster_label")
        .unionByName(
            predictions.select("conversation_id", "target", "prediction"),
            allowMissingColumns=True,
        )
        .groupBy("conversation_id")
        .agg(
            F.max("cluster_label").alias("cluster_label"),
            get_prediction("next_artifact").alias("next_artifact"),
            get_prediction("next_blocker").alias("next_blocker"),
            get_json_object(get_prediction("completion_likelihood"), "$.likelihood")
            .cast("double")
            .alias("likelihood"),
        )
    )
    return summarize_conversations(messages, events, variables).join(
        model_outputs, "conversation_id", "left"
    )


def compute_table_stats(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute row counts per table and conversation, plus total text length and time range where available."""

    def select_stat_columns(table: Table) -> DataFrame:
        text_length = lit(None).cast("int")
        created_at = lit(None).cast("timestamp")
        if table in _TEXT_COLUMNS:
            text_length = length(_TEXT_COLUMNS[table])
            created_at = col("created_at")
        table_name = lit(table.name).alias("table_name")
        return tables[table].select(
            table_name,
            "conversation_id",
            text_length.alias("chars"),
            created_at.alias("created_at"),
        )

    return (
        reduce(DataFrame.union, map(select_stat_columns, tables))
        .groupBy("table_name", "conversation_id")
        .agg(
            count("*").alias("row_count"),
            F.sum("chars").alias("text_chars"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
