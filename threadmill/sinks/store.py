"""Manage an output folder containing the five stored tables, their exports and the associated logs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from threadmill.concurrency import background, run_concurrently
from threadmill.filesystem import Folder, TemporaryFolder
from threadmill.operators import validation
from threadmill.operators.inference import REPLY_SCHEMA
from threadmill.operators.replies import RECEIPT_SCHEMA
from threadmill.operators.sketches import REACH_SUMMARY_SCHEMA
from threadmill.operators.summary import compute_table_stats
from threadmill.schemas import EVENTS, MESSAGES, TABLES, VARIABLES, Table
from threadmill.scratch import materialize, create_scratch_folder
from threadmill.sinks.batches import FILE_BYTES, JSON_OPTIONS, BatchTable
from threadmill.sinks.keyed import KeyedTable
from threadmill.sources.exports import DIAGNOSTIC_SCHEMA
from threadmill.sources.feed import REJECTED_LINE_SCHEMA

logger = logging.getLogger(__name__)

ERROR_SCHEMA = "stage string, file string, conversation_id string, call_id bigint, reason string, error string"
EXPORT_FORMATS = {
    "parquet": ("parquet",),
    "json": ("json",),
    "both": ("parquet", "json"),
    "none": (),
}

# Name prefix for the previous export while its replacement is being moved into place.
_BACKUP_PREFIX = "_last-"
# Bloom filters let a lookup skip nearly every row group that does not contain the conversation.
_LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#conversation_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(128 << 10),
}


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def table(self, table: Table) -> BatchTable:
        return BatchTable(self.spark, self.folder / f"tables/{table.name}", table.ddl)

    def keyed(self, name: str, schema: str, *key: str) -> KeyedTable:
        """Return an auxiliary table in this store that supports upserts by key."""
        return KeyedTable(self.spark, self.folder / f"tables/{name}", schema, key)

    @property
    def errors(self) -> BatchTable:
        """The JSON Lines log of failed files and failed model calls."""
        return BatchTable(self.spark, self.folder / "meta/errors", ERROR_SCHEMA, "json")

    @property
    def diagnostics(self) -> BatchTable:
        """The JSON Lines log of error locations in malformed files and of conversations with no messages."""
        return BatchTable(
            self.spark, self.folder / "meta/diagnostics", DIAGNOSTIC_SCHEMA, "json"
        )

    @property
    def replies(self) -> BatchTable:
        """The model's reply for each chunk. Here and in the receipts, ``extraction`` is the run that created the chunk."""
        schema = f"{REPLY_SCHEMA}, call_id bigint, extraction string"
        return BatchTable(self.spark, self.folder / "tables/replies", schema)

    @property
    def receipts(self) -> BatchTable:
        return BatchTable(
            self.spark,
            self.folder / "tables/receipts",
            f"{RECEIPT_SCHEMA}, extraction string",
        )

    @property
    def reach_summaries(self) -> BatchTable:
        return BatchTable(
            self.spark, self.folder / "tables/reach_summaries", REACH_SUMMARY_SCHEMA
        )

    @property
    def rejected_lines(self) -> BatchTable:
        return BatchTable(
            self.spark, self.folder / "quarantine/lines", REJECTED_LINE_SCHEMA
        )

    @property
    def rejected_rows(self) -> BatchTable:
        return BatchTable(
            self.spark, self.folder / "quarantine/rows", validation.REJECTED_ROW_SCHEMA
        )

    @property
    def wide_integers(self) -> BatchTable:
        """The exact values of ingested integers that overflow their 64-bit columns."""
        return BatchTable(
            self.spark,
            self.folder / "tables/wide_integers",
            validation.WIDE_INTEGER_SCHEMA,
        )

    @property
    def logs(self) -> list[BatchTable]:
        """All logs that batch runs and streaming jobs append to in addition to the five main tables."""
        error_logs = [
            self.errors,
            self.diagnostics,
            self.rejected_lines,
            self.rejected_rows,
        ]
        return [
            *error_logs,
            self.replies,
            self.receipts,
            self.reach_summaries,
            self.wide_integers,
        ]

    def append(
        self, table: Table, batch: str, df: DataFrame, replaces: Sequence[str] = ()
    ) -> None:
        """Validate ``df`` and append it to ``table``, sorted for :meth:`lookup`.

        Rows are sorted within partitions. Bucketing by conversation would need a shuffle and put a hot key in one bucket.
        """
        sorted_df = validation.enforce_schema(df, table).sortWithinPartitions(
            *table.lookup
        )
        self.table(table).append(batch, sorted_df, replaces, _LOOKUP_OPTIONS)

    def compact(self, table: Table, file_bytes: int = FILE_BYTES) -> None:
        """Compact a table's small files and drop replaced rows, range-partitioning the output by conversation."""
        self.table(table).compact(table.lookup, file_bytes, _LOOKUP_OPTIONS)

    def retire(self, name: str, known_as: str | None = None) -> str:
        """Archive a superseded file or folder under ``retired`` and return its new path."""
        archive_path = (
            self.folder
            / f"retired/{datetime.now(UTC):%Y-%m-%d}/{known_as or name}-{uuid.uuid4().hex[:8]}"
        )
        self.folder.move(name, archive_path)
        return archive_path

    def admit(self, batch: str, staged_df: DataFrame) -> DataFrame:
        """Store the valid rows staged by external tools, quarantine the rest and return the validation results."""
        validated_df = materialize(
            validation.validate_staged_rows(staged_df).sortWithinPartitions(
                "table_name"
            )
        )
        with background(self.spark) as submit:
            submit(
                partial(
                    self.rejected_rows.append,
                    batch,
                    validation.rejected_rows(validated_df),
                )
            )
            for table in TABLES.values():
                submit(
                    partial(
                        self.append,
                        table,
                        batch,
                        validation.select_valid_rows(validated_df, table),
                    )
                )
            self.wide_integers.append(batch, validation.wide_integers(validated_df))
        _warn_clamped_integers(
            self.wide_integers.read([batch]), self.wide_integers.folder.path
        )
        return validated_df.select("row_id", "table_name", "is_valid", "bad_fields")

    def read(self, table: Table) -> DataFrame:
        return self.table(table).read()

    def read_files(self, table: Table) -> DataFrame:
        """Read all of a table's files as an external tool would. After maintenance they contain only current rows."""
        folder = self.table(table).folder
        if not folder.exists():
            return self.read(table)
        return self.spark.read.schema(table.ddl).parquet(folder.path).drop("batch")

    def lookup(
        self,
        table: Table,
        conversation_id: str,
        since: datetime | None = None,
        before: datetime | None = None,
        **filters: str,
    ) -> DataFrame:
        """Return one conversation's rows, optionally filtered by time range, ``event_type`` or ``var_name``."""
        df = self.read(table)
        for name, value in {"conversation_id": conversation_id, **filters}.items():
            df = df.filter(col(name) == value)
        if since is not None:
            df = df.filter(col("created_at") >= since)
        return df if before is None else df.filter(col("created_at") < before)

    def row_counts(self) -> DataFrame:
        """Count the rows and distinct conversations in each of the five tables and in the error log."""
        table_dfs = {name: self.read(table) for name, table in TABLES.items()} | {
            "errors": self.errors.read()
        }
        count_exprs = count("*").alias("row_count"), count_distinct(
            "conversation_id"
        ).alias("conversation_count")
        count_dfs = (
            df.agg(lit(name).alias("table_name"), *count_exprs)
            for name, df in table_dfs.items()
        )
        return reduce(DataFrame.union, count_dfs)

    def conversation_extents(self) -> DataFrame:
        """Return the counts and time range of the stored messages, events and variables for each conversation."""
        return compute_table_stats(
            {table: self.read(table) for table in (MESSAGES, EVENTS, VARIABLES)}
        ).drop("text_chars")

    def register(self, database: str) -> None:
        """Register the five tables and their current partitions in the session catalog as ``<database>.<table>``."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{path}}",
            path=self.folder / "tables",
        )
        for table in TABLES.values():
            batch_table, name = self.table(table), f"`{database}`.{table.name}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}, batch string)"
                " USING parquet PARTITIONED BY (batch) LOCATION {path}",
                path=batch_table.folder.path,
            )
            if batch_table.stale_homes():
                self.compact(table)
            registered = {
                row[0].removeprefix("batch=")
                for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            }
            for batch in registered - (active := set(batch_table.homes().values())):
                self.spark.sql(
                    f"ALTER TABLE {name} DROP IF EXISTS PARTITION (batch = {{batch}})",
                    batch=batch,
                )
            for batch in active - registered:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (batch = {{batch}})",
                    batch=batch,
                )

    def export_path(self, table: Table, file_format: str) -> str:
        """Return the path of the latest complete export, falling back to the backup after an interrupted swap."""
        name = f"{table.export_name}.{file_format}"
        target_path = f"exports/{name}"
        backup_path = f"exports/{_BACKUP_PREFIX}{name}"
        return self.folder / (
            backup_path
            if self.folder.exists(backup_path) and not self.folder.exists(target_path)
            else target_path
        )

    def export(self, table: Table, df: DataFrame, export_format: str) -> None:
        """Replace the table's export with ``df``, as Parquet, JSON Lines or both.

        The previous export is archived only after the new one is complete, so a failure leaves it readable.
        """
        self._publish(table.export_name, df, export_format)

    def export_offered(self, validated_df: DataFrame, export_format: str) -> None:
        """Export the valid rows of a materialized ``validated_df`` with their ``row_id``, plus ``wide_integers``."""
        with background(self.spark) as submit:
            for table in TABLES.values():
                submit(
                    partial(
                        self.export,
                        table,
                        validation.select_valid_rows(validated_df, table),
                        export_format,
                    )
                )
            self._publish(
                "wide_integers",
                overflow_df := materialize(validation.wide_integers(validated_df)),
                export_format,
            )
        _warn_clamped_integers(overflow_df, self.folder / "exports/wide_integers.*")

    def read_export(self, table: Table, file_format: str) -> DataFrame:
        path = self.export_path(table, file_format)
        if file_format == "json":
            return (
                self.spark.read.schema(table.ddl)
                .options(**JSON_OPTIONS)
                .json(path, mode="FAILFAST")
            )
        return self.spark.read.parquet(path)

    def recover_exports(self) -> None:
        """Recover from interrupted exports: restore backups that have no replacement and archive the rest."""
        for name in self.folder.names("exports"):
            if name.startswith(_BACKUP_PREFIX):
                self._recover_export(name.removeprefix(_BACKUP_PREFIX))

    def _recover_export(self, name: str) -> None:
        target_path = f"exports/{name}"
        backup_path = f"exports/{_BACKUP_PREFIX}{name}"
        if not self.folder.exists(backup_path):
            return
        if self.folder.exists(target_path):
            self.retire(backup_path, known_as=target_path)
        else:
            self.folder.move(backup_path, self.folder / target_path)

    def _publish(self, name: str, df: DataFrame, export_format: str) -> None:
        def publish(file_format: str) -> None:
            self._recover_export(export_name := f"{name}.{file_format}")
            staging_folder = TemporaryFolder(self.spark, self.folder.path, "_draft")
            try:
                df.write.options(**JSON_OPTIONS).format(file_format).save(
                    staging_folder / name
                )
                if self.folder.exists(target_path := f"exports/{export_name}"):
                    self.folder.move(
                        target_path,
                        self.folder / f"exports/{_BACKUP_PREFIX}{export_name}",
                    )
                staging_folder.move(name, self.folder / target_path)
            finally:
                self._recover_export(export_name)
                staging_folder.release()

        run_concurrently(
            self.spark,
            [
                partial(publish, file_format)
                for file_format in EXPORT_FORMATS[export_format]
            ],
        )


def _warn_clamped_integers(overflow_df: DataFrame, path: str) -> None:
    row_count, example_row_id = overflow_df.agg(
        count_distinct("row_id"), F.min("row_id")
    ).first()
    if row_count:
        logger.warning(
            "Clamped integers beyond 64 bits in %d rows, such as row %d; see %s.",
            row_count,
            example_row_id,
            path,
        )
