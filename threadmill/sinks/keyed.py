"""Upserts and deletes by key, stored as appended batches of changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize
from threadmill.sinks.batches import BatchTable, format_batch_name


class KeyedTable:
    """A merge-on-read table in which each numbered batch replaces all rows for the keys it contains.

    Writes append a batch, and reads return each key's rows from its latest batch. Every ``fold_after`` batches the
    deltas are compacted into one batch, which also includes the base once the deltas are at least as large.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_after: int = 16,
    ):
        self.key, self.fold_after = list(key), fold_after
        self.changes = BatchTable(
            spark, path, f"{schema}, batch_no bigint, is_deleted boolean"
        )
        # Salting on non-key string columns would prevent readers from pruning them.
        self._salt_by = [
            f.name
            for f in self.changes.schema
            if f.dataType.typeName() != "string" or f.name in key
        ]

    def has(self, batch_no: int) -> bool:
        return self.changes.has(format_batch_name(batch_no))

    def upsert(
        self, batch_no: int, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Insert or replace the rows for each key in ``df``, and delete keys that appear only in ``clear``.

        Batch numbers must increase. An already committed batch is skipped, so replays are idempotent.
        """
        if self.has(batch_no):
            return
        batch = format_batch_name(batch_no)
        existing_batches = self.changes.batches()
        to_compact = []
        if existing_batches and existing_batches[-1] > batch:
            raise ValueError(
                f"Batch {batch_no} comes after {int(existing_batches[-1])} in {self.changes.folder.path}."
            )
        df = df.withColumn("is_deleted", lit(False))
        if clear is not None:
            df = df.unionByName(
                clear.select(*self.key, lit(True).alias("is_deleted")),
                allowMissingColumns=True,
            )
        df = df.withColumn("batch_no", lit(batch_no)).to(self.changes.schema)
        if len(existing_batches) >= self.fold_after:
            base_size, *delta_sizes = (
                self.changes.folder.measure(f"batch={name}")[0]
                for name in existing_batches
            )
            to_compact = (
                existing_batches
                if sum(delta_sizes) >= base_size or not delta_sizes
                else existing_batches[1:]
            )
            df = self.changes.read(to_compact).unionByName(materialize(df))
            df = self._newest(df, df).filter(
                ~col("is_deleted") | lit(to_compact != existing_batches)
            )
        self.changes.append(batch, df, replaces=to_compact)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those that match ``near`` on the first key column."""
        batches = self.changes.batches()
        join_key = self.key[0]
        df = self.changes.read(batches)
        if near is not None and batches:
            df = salted_join(
                df,
                near.select(join_key).distinct(),
                join_key,
                self._salt_by,
                "left_semi",
            )
        if batches[1:]:
            df = self._newest(df, self.changes.read(batches[1:]))
        return df.filter(~col("is_deleted")).select(self.changes.schema.names[:-2])

    def _newest(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key has no later batch in ``updates_df``."""
        key = struct(*self.key).alias("whole_key")
        latest_batch_df = updates_df.groupBy(key).agg(F.max("batch_no").alias("latest"))
        joined_df = salted_join(
            df.select("*", key), latest_batch_df, "whole_key", self._salt_by, "left"
        )
        return joined_df.filter(
            col("batch_no") >= coalesce("latest", "batch_no")
        ).select(df.columns)
