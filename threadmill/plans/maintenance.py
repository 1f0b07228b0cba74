"""Compact a store written by many runs so that any tool can read its tables as plain Parquet folders."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import SparkSession

from threadmill.concurrency import run_concurrently
from threadmill.plans.run import MissingInputError, Run
from threadmill.schemas import MESSAGES, TABLES
from threadmill.sinks.batches import FILE_BYTES, BatchTable
from threadmill.sinks.store import Store

logger = logging.getLogger(__name__)

# Streaming jobs that never read the messages table.
_OTHER_STREAMS = {"ingest_exports", "mirror_snapshots"}


def compact_store(
    spark: SparkSession,
    output: str,
    file_bytes: int = FILE_BYTES,
    database: str | None = None,
) -> list[str]:
    """Compact each table's small files into files of about ``file_bytes`` and remove its superseded rows.

    Afterwards, for each of the five tables, the Parquet files under ``tables/<name>`` contain exactly the current
    rows. Log and quarantine tables are also compacted, each in its own format. Later runs are unaffected. The job is
    idempotent: it can be interrupted and restarted at any point, and a second run writes nothing. Nothing else should
    write to the store concurrently. The catalog ``database`` defaults to that of the latest run. Any export that a
    killed process had moved aside is restored.

    No data is deleted: unused partitions are moved under ``retired``, and their new paths are returned. The messages
    table is skipped if a streaming job may read it, because the job would treat the compacted files as new input.
    """
    store = Store(spark, output)
    if not store.folder.exists("tables"):
        raise MissingInputError(f"There are no tables in {output}.")
    store.recover_exports()
    tables = list(TABLES.values())
    if stream_readers := set(store.folder.names("checkpoints")) - _OTHER_STREAMS:
        logger.warning(
            "Left the messages as they are for the streaming jobs %s.",
            ", ".join(sorted(stream_readers)),
        )
        tables.remove(MESSAGES)
    compactions = [partial(store.compact, table, file_bytes) for table in tables]
    # Log lookups use the leading columns.
    run_concurrently(
        spark,
        compactions
        + [
            partial(log.compact, log.schema.names[:2], file_bytes) for log in store.logs
        ],
    )

    if (
        database := database
        or (latest_run := Run.load(store))
        and latest_run.options.database
    ):
        store.register(database)
    table_paths = {f"tables/{name}" for name in store.folder.names("tables")}
    table_paths |= {
        log.folder.path.removeprefix(store.folder / "") for log in store.logs
    }
    return [
        store.retire(f"{table_path}/{partition}")
        for table_path in sorted(table_paths)
        for partition in BatchTable(
            spark, store.folder / table_path, "unread string"
        ).unused_partitions()
    ]
