"""Caching and aggregation for iterative model fitting, where each pass over a table sums a few model-sized arrays."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

Totals = list[np.ndarray]

# Arrays are flattened, concatenated and serialized as numbered rows of these columns. Row 0 also has shapes and dtypes.
_CELL_COLUMNS = [f"cell_{i}" for i in range(16)]
_TOTALS_SCHEMA = "row_no bigint, layout string, " + ", ".join(
    f"{cell} double" for cell in _CELL_COLUMNS
)


class CachedTable:
    """Context manager that caches a materialized table. Partitions lost with an executor are reread from storage."""

    def __init__(self, stored: DataFrame):
        self.rows = stored
        # Every task emits a full-sized partial sum, so a pass uses a small number of long tasks.
        self._tasks = 3 * stored.sparkSession.sparkContext.defaultParallelism

    def __enter__(self) -> Self:
        self.rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    def total(
        self,
        batch_fn: Callable[[pa.RecordBatch], Totals],
        enriched_df: DataFrame | None = None,
    ) -> Totals:
        """Sum ``batch_fn(batch)`` element-wise over the table, or over ``enriched_df`` (its rows with extra columns).

        Each task emits the non-zero rows of its partial sum, and Spark aggregates them by row number, so the driver
        receives one result regardless of the task count. Integers are exact up to 2 ** 53. The closure of ``batch_fn``
        is broadcast with it, so the caller must limit its size.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = []
            for batch_totals in map(batch_fn, filter(len, batches)):
                totals = (
                    [total + addend for total, addend in zip(totals, batch_totals)]
                    if totals
                    else batch_totals
                )
            if totals:
                yield _totals_to_batch(totals)

        partial_sums = (
            (enriched_df or self.rows)
            .coalesce(self._tasks)
            .mapInArrow(aggregate_partition, _TOTALS_SCHEMA)
        )
        sums = expr(
            f"array({', '.join(f'sum({cell})' for cell in _CELL_COLUMNS)})"
        ).alias("cells")
        return _from_rows(partial_sums.groupBy("row_no", "layout").agg(sums).toArrow())


@contextmanager
def kept_by(stored: DataFrame, key: str, partitions: int) -> Iterator[DataFrame]:
    """Cache a materialized table, hash-partitioned and sorted by ``key``, to join or group on it without a shuffle."""
    cached_df = stored.repartition(partitions, key).sortWithinPartitions(key).persist()
    try:
        # Populate the cache first: Spark uses its partitioning and ordering only once it is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _totals_to_batch(totals: Totals) -> pa.RecordBatch:
    cells = np.concatenate([*totals, np.zeros(len(_CELL_COLUMNS))], axis=None)
    rows = cells[: len(cells) - len(cells) % len(_CELL_COLUMNS)].reshape(
        -1, len(_CELL_COLUMNS)
    )
    row_indices = np.union1d(0, np.flatnonzero(rows.any(axis=1)))
    layout = json.dumps([(total.shape, total.dtype.name) for total in totals])
    layouts = pa.concat_arrays(
        [pa.array([layout]), pa.nulls(len(row_indices) - 1, pa.string())]
    )
    return pa.record_batch(
        {
            "row_no": row_indices,
            "layout": layouts,
            **dict(zip(_CELL_COLUMNS, rows[row_indices].T)),
        }
    )


def _from_rows(rows: pa.Table) -> Totals:
    if not len(rows):
        return []
    [layout] = map(json.loads, rows["layout"].drop_null().to_pylist())
    end_offsets = np.cumsum([math.prod(shape) for shape, _ in layout])
    cells = np.zeros((end_offsets[-1] // len(_CELL_COLUMNS) + 1, len(_CELL_COLUMNS)))
    cells[rows["row_no"].to_numpy()] = (
        rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return [
        flat.reshape(shape).astype(dtype)
        for flat, (shape, dtype) in zip(np.split(cells.ravel(), end_offsets), layout)
    ]
