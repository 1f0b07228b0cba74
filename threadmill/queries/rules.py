"""Queries for rule-based extraction and rule auditing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.operators import extraction, rule_audit
from threadmill.plans import commands
from threadmill.plans.options import RunOptions
from threadmill.schemas import MESSAGE_ORDER, SIGNAL_ORDER, VARIABLES
from threadmill.scratch import create_scratch_folder
from threadmill.sources.rules import default_rules
from threadmill.sources.tables import ACTIVE_PACK, InputTables

NEXT_PACK = "revised"


def rule_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each rule in every pack, with the reason if it is unusable."""
    return rule_audit.rule_statuses(InputTables(spark, folder).read("extraction_rules"))


def rule_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selected pattern, matched text and span for each message and matching rule."""
    tables = InputTables(spark, folder)
    signals = extraction.extract_rule_signals(tables.messages, tables.rules)
    return signals.select(
        *SIGNAL_ORDER, "pattern_pos", "matched_text", "span_start", "span_end"
    )


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Extract events from the messages using the active rules."""
    tables = InputTables(spark, folder)
    return extraction.extract_events(tables.messages, tables.rules).drop(
        "chunk_index", "item_pos"
    )


def variables(spark: SparkSession, folder: str) -> DataFrame:
    """Extract variables from the messages using the active rules."""
    tables = InputTables(spark, folder)
    return extraction.extract_variables(tables.messages, tables.rules).drop(
        "chunk_index", "item_pos"
    )


def built_in_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Extract events and variables using the built-in rules, which apply when no rule file is provided."""
    signals = extraction.extract_rule_signals(
        InputTables(spark, folder).messages, default_rules()
    )
    rule_no = col("rule_pos").alias("rule_no")
    return signals.select(
        "conversation_id", *MESSAGE_ORDER, rule_no, "rule_id", *extraction.MATCH_COLUMNS
    )


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each pattern matches and is selected, to find unused, shadowed and overly broad patterns."""
    tables = InputTables(spark, folder)
    return rule_audit.rule_coverage(tables.messages, tables.rules)


def rule_pack_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report each signal's retained, added and removed message matches under the next rule pack."""
    tables = InputTables(spark, folder)
    return rule_audit.rule_pack_diff(
        tables.messages, tables.rules, tables.rule_pack(NEXT_PACK)
    )


def backfilled_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Extract with the active rule pack, backfill with the next pack and return the stored variables."""
    tables = InputTables(spark, folder)
    options = RunOptions(
        output=create_scratch_folder(spark, "run"),
        messages=tables.path("chat_messages"),
        rules=tables.path("extraction_rules"),
        rule_pack=ACTIVE_PACK,
        export_format="parquet",
    )
    commands.start(spark, "extract", options)
    stored_df = commands.start(
        spark, "backfill", replace(options, rule_pack=NEXT_PACK)
    ).store.read(VARIABLES)
    var_columns = (
        "var_name",
        "var_type",
        "var_value",
        "var_source_text",
        "confidence",
        "rule_id",
    )
    return stored_df.select(
        "conversation_id", *var_columns, *SIGNAL_ORDER, "backfilled"
    ).fillna({"backfilled": False})
