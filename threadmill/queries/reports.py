"""Markdown report queries. Each writes to a reports folder and returns the lines read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import extraction, reports
from threadmill.operators.validation import parse_valid_staged_rows
from threadmill.schemas import CLUSTERS
from threadmill.scratch import materialize, create_scratch_folder
from threadmill.sinks.reports import read_reports, write_reports
from threadmill.sources.tables import InputTables


def conversation_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a report for each conversation, listing its counts, events and variables."""
    tables = InputTables(spark, folder)
    return _publish(
        reports.conversation_reports(
            tables.read("chat_messages"), *_extract_events_and_variables(tables)
        )
    )


def index_report(spark: SparkSession, folder: str) -> DataFrame:
    """Generate ``INDEX.md``, which links to every conversation's report."""
    return _publish(
        reports.index_report(InputTables(spark, folder).read("chat_messages"))
    ).drop("path")


def clusters_report(spark: SparkSession, folder: str) -> DataFrame:
    """Generate ``clusters.md``, which summarizes the topics in the valid cluster rows staged by other runs."""
    clusters = parse_valid_staged_rows(
        InputTables(spark, folder).read("staged_rows"), CLUSTERS
    )
    return _publish(reports.clusters_report(clusters)).drop("path")


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Generate ``metrics.md``, which lists event counts by type and the most frequent variables."""
    return _publish(
        reports.metrics_report(
            *_extract_events_and_variables(InputTables(spark, folder))
        )
    ).drop("path")


def _extract_events_and_variables(tables: InputTables) -> tuple[DataFrame, DataFrame]:
    signals = materialize(
        extraction.extract_rule_signals(tables.messages, tables.rules)
    )
    return extraction.to_events(signals), extraction.to_variables(signals)


def _publish(lines: DataFrame) -> DataFrame:
    destination = create_scratch_folder(lines.sparkSession, "reports")
    write_reports(lines, destination)
    return read_reports(lines.sparkSession, destination)
