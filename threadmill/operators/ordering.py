"""Skew-tolerant running totals and previous/next value lookups within ordered groups.

A window partitioned by conversation sends a whole conversation to one task, and one conversation id can hold a third
of all messages. Skewed groups are therefore split into consecutive *slices*. Windows run per slice, and each result is
then adjusted by a *carry*: the aggregate of the preceding (or following) slices. The carry table is small, with one
row per slice. Results are exact regardless of the split points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from threadmill.functions.expressions import nested_literal
from threadmill.operators.skew import choose_split_points

SLICE = "slice_no"


class OrderedGroups:
    """``rows`` partitioned by the ``group`` columns (empty for a global order) and sorted by the ``order`` columns.

    The order columns must be strings or integers and have no ties. ``rows`` is scanned more than once, so it should be
    a materialized table or a cheap projection of one.
    """

    def __init__(self, rows: DataFrame, group: Sequence[str], order: Sequence[str]):
        self.rows = rows
        self.group = list(group)
        self.order = list(order)
        self._group_hash = xxhash64(*(group or [lit(0)]))
        self._key = struct(self._group_hash.alias("group_hash"), *order)
        keys = rows.select(self._group_hash.alias("group_hash"), *order)
        self._cuts = choose_split_points(keys)
        self._is_heavy = self._group_hash.isin(
            sorted({split_point["group_hash"] for split_point in self._cuts})
        )
        self._cuts_type = f"array<{keys.schema.simpleString()}>"

    @property
    def has_heavy_groups(self) -> bool:
        return bool(self._cuts)

    def with_rows(self, rows: DataFrame) -> OrderedGroups:
        """Return a copy that reuses the split points for ``rows``, which should have a similar key distribution."""
        clone = copy(self)
        clone.rows = rows
        return clone

    def light_and_heavy(self) -> tuple[OrderedGroups, OrderedGroups]:
        """Return the non-skewed and skewed groups. ``scan`` leaves the former partitioned by group for later reuse."""
        non_skewed = self.with_rows(self.rows.filter(~self._is_heavy))
        non_skewed._cuts = []
        return non_skewed, self.with_rows(self.rows.filter(self._is_heavy))

    def sliced(self) -> DataFrame:
        """Add a ``slice_no`` column that is non-decreasing in each group's sort order."""
        if not self._cuts:
            return self.rows.withColumn(SLICE, lit(0))
        split_points = nested_literal(self._cuts, self._cuts_type)
        strides = lit(
            [1 << power for power in reversed(range(len(self._cuts).bit_length()))]
        )

        def bisect(index: Column, stride: Column) -> Column:
            return when(
                get(split_points, index + stride - 1) <= self._key, index + stride
            ).otherwise(index)

        return self.rows.withColumn(
            SLICE, when(self._is_heavy, aggregate(strides, lit(0), bisect)).otherwise(0)
        )

    def numbered(self, name: str) -> DataFrame:
        """Add a column ``name`` with the zero-based row number within each group."""
        return self.scan(sum_before={name: lit(1)})

    def scan(
        self,
        sum_before: Mapping[str, Column] | None = None,
        last_before: Mapping[str, Column] | None = None,
        first_after: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window aggregates over each group, excluding the current row.

        ``sum_before`` sums a value over the preceding rows. ``last_before`` and ``first_after`` take the nearest
        preceding and following non-null value, respectively.
        """
        sums = sum_before or {}
        lasts = last_before or {}
        firsts = first_after or {}
        if not self._cuts:
            return self.rows.withColumns(
                _build_window_columns(self.group, self.order, sums, lasts, firsts)
            )
        sliced_df = self.sliced()
        slice_key = [*self.group, SLICE]
        scanned = sliced_df.withColumns(
            _build_window_columns(slice_key, self.order, sums, lasts, firsts)
        )

        def sort_key_if_not_null(value: Column) -> Column:
            return when(value.isNotNull(), struct(*self.order))

        def to_column_refs(values: Mapping[str, Column]) -> dict[str, Column]:
            return {name: col(name) for name in values}

        slice_aggregates = (
            sliced_df.filter(self._is_heavy)
            .groupBy(*slice_key)
            .agg(
                *(F.sum(value).alias(name) for name, value in sums.items()),
                *(
                    max_by(value, sort_key_if_not_null(value)).alias(name)
                    for name, value in lasts.items()
                ),
                *(
                    min_by(value, sort_key_if_not_null(value)).alias(name)
                    for name, value in firsts.items()
                ),
            )
        )
        carry_cols = _build_window_columns(
            self.group,
            [SLICE],
            to_column_refs(sums),
            to_column_refs(lasts),
            to_column_refs(firsts),
        )
        carries = slice_aggregates.withColumns(carry_cols).select(
            struct("*").alias("carry")
        )
        carry = col("carry")
        # Safe to broadcast: at most two rows per split point, and MAX_SPLIT_POINTS caps the split points.
        joined = scanned.join(
            broadcast(carries),
            [col(name).eqNullSafe(carry[name]) for name in slice_key],
            "left",
        )
        adjusted_cols = {
            name: col(name) + coalesce(carry[name], lit(0)) for name in sums
        }
        adjusted_cols |= {
            name: coalesce(col(name), carry[name]) for name in (*lasts, *firsts)
        }
        return joined.withColumns(adjusted_cols).drop("carry", SLICE)


def top(
    df: DataFrame, limit: int, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, ranked from 1. The window runs only on the limited rows."""
    rank = row_number().over(
        Window.partitionBy(_single_partition_key(df.columns[0])).orderBy(*order)
    )
    return df.orderBy(*order).limit(limit).withColumn(rank_col, rank.cast("bigint"))


def _build_window_columns(
    partition_cols: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    lasts: Mapping[str, Column],
    firsts: Mapping[str, Column],
) -> dict[str, Column]:
    # Look ahead with a preceding frame in descending order, because Spark re-evaluates a shrinking frame for every row.
    frame = Window.partitionBy(
        *(partition_cols or [_single_partition_key(order[0])])
    ).rowsBetween(Window.unboundedPreceding, -1)
    preceding = frame.orderBy(*order)
    following = frame.orderBy(*map(desc, order))
    return {
        **{
            name: coalesce(F.sum(value).over(preceding), lit(0))
            for name, value in sums.items()
        },
        **{
            name: last(value, ignorenulls=True).over(preceding)
            for name, value in lasts.items()
        },
        **{
            name: last(value, ignorenulls=True).over(following)
            for name, value in firsts.items()
        },
    }


def _single_partition_key(any_column: str) -> Column:
    """Return a constant window key for small inputs. Spark would drop a literal and warn of an unpartitioned window."""
    return pmod(F.hash(any_column), lit(1))
