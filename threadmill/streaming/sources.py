"""Streaming file sources. Each reads a landing directory with an explicit schema and processes every file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from threadmill.sources.tables import INPUT_SCHEMAS


def arriving_archives(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of export files stored in Parquet as ``(path, content)`` rows."""
    return _build_stream_reader(
        spark, INPUT_SCHEMAS["export_files"], files_per_batch
    ).parquet(folder)


def arriving_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of conversation snapshots."""
    return _build_stream_reader(
        spark, INPUT_SCHEMAS["export_lines"], files_per_batch
    ).parquet(folder)


def arriving_messages(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of ingested messages. ``folder`` can be a store's own ``tables/messages``."""
    return _build_stream_reader(
        spark, INPUT_SCHEMAS["chat_messages"], files_per_batch
    ).parquet(folder)


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores a file that is over a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
