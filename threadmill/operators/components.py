"""Distributed connected components, computed without collecting the graph to the driver.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic in the size of the largest component. Before each
iteration, tasks contract bounded batches of edges locally, which eliminates most of the iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize

_EDGES_AT_ONCE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows for undirected ``edges``, given as two columns of the same orderable type.

    A component's ID is its smallest node, which is omitted from the output. Self-loops, duplicate edges and edges with
    a null endpoint are ignored.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = _contract_edges(oriented_edges.filter(col("high") > col("low")))
    while not _is_forest_of_stars(edges):
        edges = _contract_edges(_run_large_small_star(edges))
    return edges.toDF("node", "component")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch of edges into a star forest, preserving connectivity, and materialize the result."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= _EDGES_AT_ONCE:
                yield spanning_stars(pa.concat_batches(buffered))
                buffered = []
        if buffered:
            yield spanning_stars(pa.concat_batches(buffered))

    edges = materialize(edges)
    coalesced = edges.coalesce(math.ceil(edges.count() / _EDGES_AT_ONCE) or 1)
    return materialize(coalesced.mapInArrow(contract_partition, edges.schema))


def spanning_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return ``high, low`` edges linking each non-root node to the smallest node in its component."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    endpoints = np.array([pc.index_in(column, nodes) for column in edges.columns])
    roots = np.arange(len(nodes))
    while np.ptp(endpoints := roots[endpoints], axis=0).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots < np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).count() == 0


def _run_large_small_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours (large-star), then its smaller ones (small-star), to its minimum neighbour."""
    high = col("high")
    low = col("low")
    smallest = col("smallest")

    min_by_low = edges.groupBy("high").agg(F.min(low)).toDF("low", "smallest")
    large_star = salted_join(edges, min_by_low, "low", ["high"], "left").select(
        high, coalesce(smallest, low).alias("low")
    )

    min_by_high = large_star.groupBy("high").agg(F.min(low).alias("smallest"))
    with_min = salted_join(large_star, min_by_high, "high", ["low"], like=edges)
    return with_min.select(
        when(low == smallest, high).otherwise(low).alias("high"), smallest.alias("low")
    ).distinct()
