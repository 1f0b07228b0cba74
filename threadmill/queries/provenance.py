"""Data quality and provenance queries: row validation, the error log, fingerprints and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import fingerprints
from threadmill.operators.call_log import check_calls
from threadmill.operators.normalize import with_content_measures
from threadmill.operators.replies import call_errors
from threadmill.sinks.manifest import read_manifest, write_manifest
from threadmill.sinks.store import Store
from threadmill.sources import exports
from threadmill.sources.tables import InputTables


def staged_row_validation_results(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid staged rows into their tables, quarantine invalid rows and report which fields failed validation."""
    return Store.temporary(spark).admit(
        "staged", InputTables(spark, folder).read("staged_rows")
    )


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return a combined error log of failed export files and model calls."""
    tables = InputTables(spark, folder)
    errors = Store.temporary(spark).errors
    errors.append(
        "ingest",
        exports.failed_files(
            exports.parse_files(tables.read_for_parsing("export_files"))
        ),
    )
    errors.append(
        "model", call_errors(check_calls(tables.read_for_parsing("model_calls")))
    )
    return errors.read()


def conversation_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an order-sensitive hash of each conversation's content for change detection."""
    return fingerprints.conversation_fingerprints(_read_hashed_messages(spark, folder))


def corpus_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a single hash over all conversations, used to check whether two corpora are identical."""
    return fingerprints.corpus_fingerprint(conversation_fingerprints(spark, folder))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the manifest and row schemas for the stored messages, and read the manifest back."""
    store = Store.temporary(spark)
    options = {
        "messages": InputTables(spark, folder).path("chat_messages"),
        "output": store.folder.path,
    }
    write_manifest(store, _read_hashed_messages(spark, folder), options)
    return read_manifest(store).drop("outputs")


def _read_hashed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return with_content_measures(InputTables(spark, folder).read("chat_messages"))
