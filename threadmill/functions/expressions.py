"""Helpers for building and evaluating large column expressions efficiently."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    xxhash64,
)

Built = TypeVar("Built")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row however often it is referenced."""
    return transform(array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so that a downstream filter does not recompute it."""
    return explode(array(value))


def built_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Memoize ``build`` per SparkContext. Building a large expression can take longer than running a small batch."""
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return lambda: cached_build(SparkContext.getOrCreate())


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as one literal, which gives a smaller plan than ``array(struct(lit, ...))``."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame, such as a config table, that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def row_id(*key_cols: Column | str) -> Column:
    """Hash a row's natural key into an ID that is stable across retries and reruns."""
    return sha2(to_json(struct(*key_cols)), 256)


def hash_fraction(key: str, seed: Column | int = 0) -> Column:
    """Hash the key and seed to a pseudorandom number from 0 to 1 that is independent of partitioning."""
    return xxhash64(key, lit(seed)) / 2.0**64 + 0.5
