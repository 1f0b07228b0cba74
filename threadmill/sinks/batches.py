"""Tables with idempotent appends: retrying a named batch never duplicates its rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from threadmill.filesystem import Folder

# Lossless JSON: explicit nulls, and ISO 8601 timestamps in UTC with microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
FILE_BYTES = 256 << 20
# Records each row's source batch. Present in all Parquet files and all compacted files.
ORIGIN_BATCH_COLUMN = "origin_batch"

_COMPACTED_PREFIX = "merged-"

_parse_schema = cache(StructType.fromDDL)


class BatchTable:
    """A table with one ``batch=<name>`` partition per write. A batch is committed once Spark writes ``_SUCCESS``.

    A batch can replace earlier ones, which readers then skip. :meth:`compact` merges many batches into one partition,
    tracked by :meth:`homes`. Each batch can still be read, replaced or checked for existence by its original name.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.schema = _parse_schema(schema)
        self.file_format = file_format
        self.folder = Folder(spark, path)
        self._options = JSON_OPTIONS if file_format == "json" else {}
        self._stored_schema = _parse_schema(f"{schema}, {ORIGIN_BATCH_COLUMN} string")

    def path_of(self, partition: str) -> str:
        return self.folder / f"batch={partition}"

    def has(self, batch: str) -> bool:
        return self._is_written(batch) or batch in self._settled()

    def batches(self) -> list[str]:
        """Return the sorted names of the active batches."""
        return sorted(self.homes())

    def homes(self) -> dict[str, str]:
        """Map each active (committed and not replaced) batch to its partition."""
        snapshot = self._settled()
        successors = filter(
            self._is_written, set(self.folder.names("_replaces")) - set(snapshot)
        )
        replaced = {
            batch
            for name in successors
            for batch in self.folder.read_text(f"_replaces/{name}").split()
        }
        new_batches = (
            {
                name
                for name in self._partitions()
                if not name.startswith(_COMPACTED_PREFIX)
            }
            - set(snapshot)
            - replaced
        )
        partition_map = snapshot | {
            batch: batch for batch in filter(self._is_written, new_batches)
        }
        return {
            batch: partition
            for batch, partition in partition_map.items()
            if partition and batch not in replaced
        }

    def stale_homes(self) -> set[str]:
        """Return the partitions that contain both replaced and active rows."""
        partition_map = self.homes()
        return {
            partition
            for batch, partition in self._settled().items()
            if batch not in partition_map
        } & set(partition_map.values())

    def append(
        self,
        batch: str,
        df: DataFrame,
        replaces: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Append ``df`` unless the batch is already committed. Missing columns are filled with nulls."""
        if self.has(batch):
            return
        if replaces:
            self.folder.write_text(f"_replaces/{batch}", "\n".join(replaces))
        df = df.to(self.schema).withColumns(
            {ORIGIN_BATCH_COLUMN: lit(batch)} if self.file_format == "parquet" else {}
        )
        # This can only overwrite partial output from an interrupted attempt at the same batch.
        writer = df.write.mode("overwrite").options(**self._options, **(options or {}))
        writer.format(self.file_format).save(self.path_of(batch))

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given batches. A table that was never written reads as empty."""
        return self._scan(self.batches() if batches is None else batches).drop(
            ORIGIN_BATCH_COLUMN
        )

    def compact(
        self,
        sort_columns: Sequence[str],
        file_bytes: int = FILE_BYTES,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Merge partitions with small files or replaced rows into one, range-partitioning files by ``sort_columns``.

        Other partitions are left untouched, so the cost scales with the amount of changed data. The result is
        committed only after the write completes.
        """
        partition_map = self.homes()
        stale_partitions = self.stale_homes()
        stats = {
            partition: self.folder.measure(f"batch={partition}")
            for partition in set(partition_map.values())
        }
        to_compact = stale_partitions | {
            partition
            for partition, (size, num_files) in stats.items()
            if 4 * size < num_files * file_bytes
        }
        num_output_files = max(
            -(-sum(stats[partition][0] for partition in to_compact) // file_bytes), 1
        )
        if (
            not stale_partitions
            and sum(stats[partition][1] for partition in to_compact) <= num_output_files
        ):
            return
        target_partition = _COMPACTED_PREFIX + uuid.uuid4().hex
        remapped = {
            batch: target_partition
            for batch, partition in partition_map.items()
            if partition in to_compact
        }
        source_partition = regexp_extract(
            input_file_name(), r"/batch=([^/]*)/[^/]*\z", 1
        )
        df = self._scan(remapped).withColumn(
            ORIGIN_BATCH_COLUMN, coalesce(ORIGIN_BATCH_COLUMN, source_partition)
        )
        # Break ties with a row hash so that a large conversation can span any number of files.
        tie_breaker = xxhash64(
            *(name for name, dtype in df.dtypes if not dtype.startswith("map"))
        )
        sorted_df = df.repartitionByRange(
            num_output_files, *sort_columns, tie_breaker
        ).sortWithinPartitions(*sort_columns)
        sorted_df.write.options(**self._options, **(options or {})).format(
            self.file_format
        ).save(self.path_of(target_partition))
        self._settle(partition_map | remapped)

    def unused_partitions(self) -> list[str]:
        """Return the partition folders with no active rows, first recording their batches so removal is safe."""
        self._settle(partition_map := self.homes())
        return [
            f"batch={name}"
            for name in sorted(set(self._partitions()) - set(partition_map.values()))
        ]

    def _scan(self, batches: Iterable[str]) -> DataFrame:
        snapshot, batches = self._settled(), set(batches)
        partitions = {snapshot.get(batch, batch) for batch in batches}
        if None in partitions:
            raise FileNotFoundError(
                f"Some of the batches {sorted(batches)} have left {self.folder.path}."
            )
        if not partitions:
            return self.spark.range(0).select().limit(0).to(self._stored_schema)
        reader = (
            self.spark.read.schema(self._stored_schema)
            .options(**self._options)
            .format(self.file_format)
        )
        df = reader.load(sorted(map(self.path_of, partitions)))
        excluded = [
            batch
            for batch, partition in snapshot.items()
            if partition in partitions and batch not in batches
        ]
        return (
            df.filter(
                col(ORIGIN_BATCH_COLUMN).isNull()
                | ~col(ORIGIN_BATCH_COLUMN).isin(excluded)
            )
            if excluded
            else df
        )

    def _partitions(self) -> list[str]:
        return [
            name.removeprefix("batch=")
            for name in self.folder.names()
            if name.startswith("batch=")
        ]

    def _is_written(self, batch: str) -> bool:
        return self.folder.exists(f"batch={batch}/_SUCCESS")

    def _settled(self) -> dict[str, str | None]:
        """Load the latest snapshot of the batch-to-partition mapping. Batches replaced before it map to None."""
        versions = self.folder.names("_homes")
        return (
            json.loads(self.folder.read_text(f"_homes/{versions[-1]}"))
            if versions
            else {}
        )

    def _settle(self, partition_map: Mapping[str, str]) -> None:
        snapshot = self._settled()
        new_batches = {
            name
            for name in self._partitions()
            if not name.startswith(_COMPACTED_PREFIX)
        } - set(snapshot)
        if (
            new_snapshot := dict.fromkeys(
                [*snapshot, *filter(self._is_written, new_batches)]
            )
            | dict(partition_map)
        ) != snapshot:
            temp_path = f"_homes-{uuid.uuid4().hex}"
            version = len(self.folder.names("_homes"))
            self.folder.write_text(
                temp_path, json.dumps(new_snapshot, indent=0, sort_keys=True)
            )
            self.folder.move(
                temp_path, self.folder / f"_homes/{format_batch_name(version)}"
            )


def format_batch_name(batch_no: int) -> str:
    """Zero-pad the batch number so that batch names sort in numeric order."""
    return f"{batch_no:012d}"
