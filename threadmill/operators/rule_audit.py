"""Diagnostics for rule authors: rule validation, pattern coverage and rule pack diffs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    transform,
    when,
)

from threadmill.functions.expressions import nested_literal, create_literal_df
from threadmill.functions.patterns import find_patterns
from threadmill.schemas import EVENT_TYPES, VARIABLE_TYPES
from threadmill.sources.rules import DEFAULT_RULE_ID, Rule, is_searchable


def rule_statuses(rule_table: DataFrame) -> DataFrame:
    """Validate each rule and return its status: ``usable`` or the reason it cannot run."""

    def all_searchable(pattern_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                all(map(is_searchable, patterns or ()))
                for patterns in pattern_lists.to_pylist()
            ],
            pa.bool_(),
        )

    def is_one_of(col_name: str, *values: str) -> Column:
        return col(col_name).isin(*values).eqNullSafe(True)

    is_event = is_one_of("kind", "event")
    is_variable = is_one_of("kind", "variable")
    status = (
        when(
            ~(is_event | is_variable) | (coalesce(array_size("patterns"), lit(0)) == 0),
            "skipped",
        )
        .when(~arrow_udf(all_searchable, "boolean")("patterns"), "bad_pattern")
        .when(is_event & ~is_one_of("event_type", *EVENT_TYPES), "bad_event_type")
        .when(is_variable & col("var_name").isNull(), "bad_var_name")
        .when(is_variable & ~is_one_of("var_type", *VARIABLE_TYPES), "bad_var_type")
        .otherwise("usable")
    )
    rule_id = coalesce("rule_id", lit(DEFAULT_RULE_ID))
    return rule_table.select(
        "rule_pos", "pack", rule_id.alias("rule_id"), status.alias("status")
    )


def rule_coverage(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the messages and conversations each pattern matches, and how often it is its rule's first match."""
    matches = find_patterns(
        col("content"), [rule.patterns for rule in rules], losers=True
    )
    counts = (
        messages.select("conversation_id", inline(matches))
        .groupBy("list_no", "pattern_pos")
        .agg(
            count("*").alias("match_count"),
            count_distinct("conversation_id").alias("conversation_count"),
            count_if("wins").alias("win_count"),
        )
    )
    pattern_rows = [
        {
            "list_no": list_no,
            "rule_pos": rule.rule_pos,
            "pattern_pos": pattern_pos,
            "pattern": pattern,
        }
        for list_no, rule in enumerate(rules)
        for pattern_pos, pattern in enumerate(rule.patterns)
    ]
    schema = "list_no int, rule_pos bigint, pattern_pos bigint, pattern string"
    return (
        create_literal_df(messages.sparkSession, pattern_rows, schema)
        .join(counts, ["list_no", "pattern_pos"], "left")
        .select(
            "rule_pos",
            "pattern_pos",
            "pattern",
            "match_count",
            "conversation_count",
            "win_count",
        )
        .fillna(0)
    )


def rule_pack_diff(
    messages: DataFrame, current_rules: Sequence[Rule], revised_rules: Sequence[Rule]
) -> DataFrame:
    """Count the messages that keep, gain or lose each signal of either pack. Both packs are evaluated in one pass."""
    rules = [*current_rules, *revised_rules]
    signals = {tuple(rule.signal.values()): rule.signal for rule in rules}
    signal_ids = {key: signal_id for signal_id, key in enumerate(signals)}
    signal_id_by_rule = nested_literal(
        [signal_ids[tuple(rule.signal.values())] for rule in rules], "array<int>"
    )

    def get_matched_signal_ids(use_revised: bool) -> Column:
        pack_matches = F.filter(
            "matched", lambda list_no: (list_no >= len(current_rules)) == use_revised
        )
        return transform(pack_matches, lambda list_no: signal_id_by_rule[list_no])

    matched_rules = find_patterns(col("content"), [rule.patterns for rule in rules])[
        "list_no"
    ]
    in_current = array_contains("before", col("number"))
    in_revised = array_contains("after", col("number"))
    counts = (
        messages.select(matched_rules.alias("matched"))
        .select(
            get_matched_signal_ids(False).alias("before"),
            get_matched_signal_ids(True).alias("after"),
        )
        .withColumn("number", explode(array_union("before", "after")))
        .groupBy("number")
        .agg(
            count_if(in_current & in_revised).alias("kept"),
            count_if(~in_current).alias("gained"),
            count_if(~in_revised).alias("lost"),
        )
    )
    signal_rows = [
        {"number": signal_ids[key], **signal} for key, signal in signals.items()
    ]
    schema = "number int, kind string, signal_name string, signal_value string"
    return (
        create_literal_df(messages.sparkSession, signal_rows, schema)
        .join(counts, "number", "left")
        .drop("number")
        .fillna(0)
    )
