"""Aggregations using mergeable sketches and histograms to avoid shuffling every ID, size or term."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    size,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from threadmill.functions.text import terms, estimate_tokens
from threadmill.functions.times import utc_day
from threadmill.operators.extraction import matching_rules
from threadmill.operators.tfidf import remove_stop_words
from threadmill.sources.rules import Rule

REACH_SUMMARY_SCHEMA = (
    "event_type string, period string, event_count bigint, conversations binary"
)

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_LOG2_REGISTERS = 15
_SKETCH_MERGERS = 512


def build_monthly_reach_sketches(events: DataFrame) -> DataFrame:
    """Build an exact event count and a mergeable HyperLogLog sketch of conversations per event type and month."""
    month = substring_index(utc_day(col("created_at")).cast("string"), "-", 2)
    # Hash the IDs first because the sketch ignores empty strings.
    conversation_sketch = hll_sketch_agg(xxhash64("conversation_id"), _LOG2_REGISTERS)
    return (
        events.select(
            "conversation_id",
            "event_type",
            coalesce(month, lit("undated")).alias("period"),
            _sketch_merge_group(),
        )
        .groupBy("event_type", "period", "merger")
        .agg(
            count("*").alias("event_count"), conversation_sketch.alias("conversations")
        )
        .groupBy("event_type", "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_union_agg("conversations").alias("conversations"),
        )
    )


def estimate_signal_reach(summaries: DataFrame) -> DataFrame:
    """Merge summaries from any number of runs into event counts and approximate distinct conversation counts.

    Results are grouped by event type and period, with overall totals under the period ``all``.
    """
    return (
        summaries.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("event_type", "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("conversations")).alias(
                "conversation_estimate"
            ),
        )
    )


def compute_token_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute token count percentiles for messages and conversations from a histogram.

    A total of T tokens yields at most sqrt(2 T) distinct sizes, so the histogram is small. It is aggregated in
    parallel, whereas ``percentile_approx`` would send every partial summary to a single task.
    """
    message_sizes = messages.select(
        "conversation_id", estimate_tokens(col("content")).alias("tokens")
    )
    conversation_sizes = message_sizes.groupBy("conversation_id").agg(
        F.sum("tokens").alias("tokens")
    )
    sizes = message_sizes.withColumn("unit", lit("message")).union(
        conversation_sizes.withColumn("unit", lit("conversation"))
    )
    unit_window = Window.partitionBy("unit")
    totals = {
        "unit_count": F.sum("count").over(unit_window),
        "reached": F.sum("count").over(unit_window.orderBy("tokens")),
    }
    return (
        sizes.groupBy("unit", "tokens")
        .count()
        .withColumns(totals)
        .withColumn("percentile", explode(lit(list(percentiles)).cast("array<bigint>")))
        .filter(100 * col("reached") >= col("percentile") * col("unit_count"))
        .groupBy("unit", "percentile", "unit_count")
        .agg(F.min("tokens").alias("tokens"))
    )


def find_unmatched_user_messages(
    messages: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the user messages that match no rule."""
    return messages.filter(col("role") == "user").filter(
        size(matching_rules(col("content"), rules)) == 0
    )


def find_frequent_terms(
    messages: DataFrame, stop_words: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return every term with a relative frequency of at least ``min_share``, and none below half of that.

    The frequent-items sketch has an error of at most 3.5 / capacity of the total, here under a tenth of ``min_share``.
    """
    capacity = math.ceil(40 / min_share)
    num_candidates = math.ceil(2 / min_share)
    partial_sketches = (
        remove_stop_words(
            messages.select(explode(terms(col("content"))).alias("term")), stop_words
        )
        .select("term", _sketch_merge_group())
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
            count("*").alias("terms"),
        )
    )
    # Group by a constant so that empty input produces no rows: Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("terms").alias("total_terms"),
    )
    return (
        merged_sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {num_candidates})")),
            "total_terms",
        )
        .filter(col("count") >= 0.75 * min_share * col("total_terms"))
        .select(
            col("item").alias("term"),
            col("count").alias("count_estimate"),
            "total_terms",
        )
    )


def _sketch_merge_group() -> Column:
    """Return the bucket key for a two-stage sketch merge, so that no single task receives every partial sketch."""
    return (spark_partition_id() % _SKETCH_MERGERS).alias("merger")
