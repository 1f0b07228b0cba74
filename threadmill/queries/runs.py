"""End-to-end commands that build stored tables from the ``export_files`` archive or from stored messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from threadmill.operators.extraction import to_signals
from threadmill.operators.normalize import MESSAGE_COLUMNS
from threadmill.operators.reports import (
    CLUSTERS_PATH,
    conversation_path,
    parse_report_counts,
)
from threadmill.operators.summary import (
    build_conversation_overview,
    compute_table_stats,
)
from threadmill.plans import commands
from threadmill.plans.maintenance import compact_store
from threadmill.plans.options import RunOptions
from threadmill.plans.run import Run
from threadmill.schemas import (
    CLUSTERS,
    EVENTS,
    MESSAGES,
    PREDICTIONS,
    TABLES,
    VARIABLES,
)
from threadmill.scratch import materialize, create_scratch_folder
from threadmill.sinks.reports import read_markdown, report_file_path
from threadmill.sinks.store import Store
from threadmill.sources.tables import ACTIVE_PACK, InputTables


def build_run_options(spark: SparkSession, folder: str) -> RunOptions:
    """Build options that read exports, rules, labels and stop words from ``folder`` and write to an empty folder."""
    tables = InputTables(spark, folder)
    return RunOptions(
        output=create_scratch_folder(spark, "run"),
        input=tables.path("export_files"),
        input_kind="archive",
        rules=tables.path("extraction_rules"),
        rule_pack=ACTIVE_PACK,
        labels=tables.path("conversation_labels"),
        stop_words=tables.path("stop_words"),
    )


def ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the export files and return the stored messages."""
    return (
        commands.start(spark, "ingest", build_run_options(spark, folder))
        .read(MESSAGES)
        .select(*MESSAGE_COLUMNS)
    )


def quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the readable export files and return the quarantined files with their logged failure reasons."""
    run = commands.start(
        spark, "ingest", replace(build_run_options(spark, folder), export_format="none")
    )
    return run.store.errors.read().select("stage", "file", "reason", "error")


def ingest_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the export files and return diagnostics: parse error locations and empty conversations."""
    run = commands.start(
        spark, "ingest", replace(build_run_options(spark, folder), export_format="none")
    )
    return run.store.diagnostics.read()


def extract(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, apply the rules and return the stored events and variables as one DataFrame."""
    run = commands.start(spark, "extract", build_run_options(spark, folder))
    return to_signals(run.read(EVENTS), run.read(VARIABLES))


def cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, cluster the conversations by topic and return the stored cluster rows."""
    return commands.start(spark, "cluster", build_run_options(spark, folder)).read(
        CLUSTERS
    )


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, extract, train on the labels and return the stored predictions."""
    return commands.start(spark, "predict", build_run_options(spark, folder)).read(
        PREDICTIONS
    )


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, extract, cluster and write all reports. Return their Markdown, excluding the clusters report."""
    lines = read_markdown(
        spark,
        commands.start(
            spark, "report", build_run_options(spark, folder)
        ).reports_folder,
    )
    return lines.filter(lines["path"] != CLUSTERS_PATH)


def everything(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the export files and return a per-conversation overview of the five stored tables."""
    return _build_run_overview(
        commands.start(spark, "run", build_run_options(spark, folder))
    )


def everything_from_stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Run all post-ingest stages directly on ``chat_messages`` and return the same overview as :func:`everything`."""
    messages_path = InputTables(spark, folder).path("chat_messages")
    return _build_run_overview(
        commands.start(
            spark,
            "run",
            replace(
                build_run_options(spark, folder), input=None, messages=messages_path
            ),
        )
    )


def run_and_update(
    spark: SparkSession, options: RunOptions, incremental_input: str
) -> DataFrame:
    """Run the full pipeline, apply an incremental update and summarize the resulting tables and reports.

    Return one row per conversation. ``delivery`` is the load its messages came from: ``first``, ``second`` or ``both``.
    """
    initial_run = commands.start(spark, "run", options)
    update_run = commands.start(
        spark, "update", replace(options, input=incremental_input)
    )
    loads = initial_run.read(MESSAGES).select(
        "conversation_id", lit("first").alias("delivery")
    )
    loads = loads.union(
        update_run.read(MESSAGES, [update_run.run_id]).select(
            "conversation_id", lit("second")
        )
    )
    delivery = (
        when(F.min("delivery") == F.max("delivery"), F.min("delivery"))
        .otherwise("both")
        .alias("delivery")
    )
    overview_columns = ["cluster_label", "next_artifact", "next_blocker", "likelihood"]
    report_counts = parse_report_counts(
        materialize(read_markdown(spark, update_run.reports_folder))
    )
    return (
        loads.groupBy("conversation_id")
        .agg(delivery)
        .join(
            _build_run_overview(update_run).select(
                "conversation_id", *overview_columns
            ),
            "conversation_id",
        )
        .withColumn("path", report_file_path(conversation_path(col("conversation_id"))))
        .join(report_counts, "path", "left")
        .select(
            "conversation_id", "delivery", *report_counts.columns[1:], *overview_columns
        )
    )


def compacted_table_stats(spark: SparkSession, output: str) -> DataFrame:
    """Compact a store and compute per-conversation row, text and time range statistics directly from its files."""
    compact_store(spark, output)
    return compute_table_stats(
        {table: Store(spark, output).read_files(table) for table in TABLES.values()}
    )


def _build_run_overview(run: Run) -> DataFrame:
    return build_conversation_overview(
        **{name: run.read(table) for name, table in TABLES.items()}
    )
