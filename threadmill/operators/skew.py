"""Detect skewed keys and salt joins on them so that no single task is overloaded.

Skewed keys are detected by sampling, as in Spark's range partitioning. The sample only affects load balancing: every
row is processed, and results do not depend on it. The split points are embedded in the query plan as literals, so a
retried task partitions its rows exactly as its first attempt did.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from threadmill.functions.expressions import nested_literal

MAX_SPLIT_POINTS = 32_768

_SPLITS_PER_TASK = 4
_SAMPLES_PER_SPLIT = 24


def choose_split_points(keys: DataFrame) -> list[dict]:
    """Return sorted rows of ``keys`` that split each skewed group into ranges of a fraction of one task's workload.

    The first column, ``group_hash``, identifies the group, and any other columns define the order within it. The
    number of split points is capped at roughly ``MAX_SPLIT_POINTS``, regardless of table size.
    """
    spark = keys.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 0
        ),
    )
    sample_size = (
        min(num_tasks * _SPLITS_PER_TASK, MAX_SPLIT_POINTS) * _SAMPLES_PER_SPLIT
    )
    fraction = min(1.0, sample_size / max(keys.count(), 1))
    sample = keys.sample(fraction=fraction, seed=0).toArrow().to_pylist()
    sample.sort(key=lambda key: [(value is not None, value) for value in key.values()])
    return [
        split_point
        for _, group_keys in groupby(sample, key=lambda key: key["group_hash"])
        for split_point in list(group_keys)[_SAMPLES_PER_SPLIT::_SAMPLES_PER_SPLIT]
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Sequence[str | Column],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``join_key``, salting skewed keys to spread them across tasks.

    Rows with a skewed key are salted by the hash of their ``salt_by`` columns, and the matching lookup row is
    replicated for each salt value. Pass ``like`` to detect skew from a DataFrame that is cheaper to scan than ``df``.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_hash = xxhash64(join_key)
    hashed_keys = (df if like is None else like).select(key_hash.alias("group_hash"))
    split_counts = Counter(
        split_point["group_hash"] for split_point in choose_split_points(hashed_keys)
    )
    split_count_map = map_from_arrays(
        nested_literal(list(split_counts), "array<bigint>"),
        nested_literal(list(split_counts.values()), "array<int>"),
    )
    max_salt = when(
        key_hash.isin(list(split_counts)), split_count_map[key_hash]
    ).otherwise(0)
    salted_df = df.withColumn("salt", pmod(F.hash(*salt_by), max_salt + 1))
    replicated_df = lookup_df.withColumn("salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")
