"""k-means on integer-quantized embeddings, so that results are identical across runs and Spark clusters.

Each vector is stored with its projection onto the leading principal axes and the norm of its *residual*. The squared
distance between two projections plus the squared difference of their residual norms is a lower bound on the true
squared distance. The exact integer distance is computed first for the centroid with the lowest bound, and then only for
centroids whose bound does not exceed that distance. The axes affect how much is pruned, never which centroid is nearest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    concat,
    exists,
    floor,
    isnull,
    lit,
    sha2,
    transform,
    try_sum,
    when,
)
from pyspark.sql.types import StructType

from threadmill.llm.text_blocks import to_list_array
from threadmill.scratch import materialize

# Maximum number of elements in the centroid and covariance matrices that tasks receive or send: 32 MB each.
MAX_MODEL_CELLS = 1 << 22
# Squared distances between vectors up to this norm, in quantization steps, always fit in 64 bits.
MAX_NORM = 1.5e9

# The rounding error in a bound is far below this fraction of the sum of the two squared norms.
_TOLERANCE = 1e-9
_MAX_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class ClusteringConfig:
    """k-means settings: ``clusters`` centroids are sampled using ``seed`` and updated for ``rounds`` iterations.

    A valid vector has ``dimensions`` finite components, each quantized to ``steps`` steps per unit by rounding down.
    ``axes`` is the number of principal axes used for the distance lower bounds.
    """

    clusters: int = 16
    rounds: int = 3
    seed: int = 1
    dimensions: int = 64
    steps: int = 64
    axes: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions, self.steps, self.axes) < 1
            or self.rounds < 0
        ):
            raise ValueError(
                "clusters, dimensions, steps and axes must be positive, and rounds not negative."
            )
        if max(self.clusters, self.dimensions) * self.dimensions > MAX_MODEL_CELLS:
            raise ValueError(
                f"The centroids and the covariance matrix may have {MAX_MODEL_CELLS:,} numbers each."
            )


@dataclass(frozen=True)
class RotatedVectors:
    """Integer ``vectors`` with their projections onto the ``leading`` principal axes and their ``residual`` norms."""

    vectors: np.ndarray
    leading: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, mean: np.ndarray, axes: np.ndarray
    ) -> RotatedVectors:
        centered = vectors - mean
        projected = centered @ axes
        return cls(
            vectors, projected, np.linalg.norm(centered - projected @ axes.T, axis=1)
        )

    @classmethod
    def stored(cls, batch: pa.RecordBatch) -> RotatedVectors:
        return cls(
            _to_matrix(batch["vector"]),
            _to_matrix(batch["leading"]),
            batch["residual"].to_numpy(),
        )

    def lower_bounds(self, centroids: RotatedVectors) -> np.ndarray:
        """Return a lower bound on the squared distance between each vector and each centroid."""
        left, right = (
            np.column_stack([side.leading, side.residual]) for side in (self, centroids)
        )
        squared_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(
            axis=1
        )
        return squared_norms * (1 - _TOLERANCE) - 2 * left @ right.T

    def nearest(
        self, centroids: RotatedVectors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid, its squared distance and the number of exact distances computed.

        Ties go to the lowest centroid index.
        """
        bounds = self.lower_bounds(centroids)
        all_rows = np.arange(len(self.vectors))
        distances = np.full(bounds.shape, np.iinfo(np.int64).max)

        def compute_distances(rows: np.ndarray, columns: np.ndarray) -> None:
            diffs = self.vectors[rows] - centroids.vectors[columns]
            distances[rows, columns] = np.einsum("ij,ij->i", diffs, diffs)

        compute_distances(all_rows, best_candidates := bounds.argmin(axis=1))
        candidate_mask = bounds <= distances[all_rows, best_candidates][:, None]
        candidate_mask[all_rows, best_candidates] = False
        compute_distances(*np.nonzero(candidate_mask))
        return (
            distances.argmin(axis=1),
            distances.min(axis=1),
            1 + candidate_mask.sum(axis=1),
        )


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and centroids from a k-means run.

    ``members`` has ``vec_id, cluster, distance, measured``, and ``centroids`` has ``cluster, centroid, size, inertia``.
    Distances are squared and in quantization steps. ``measured`` counts the centroids not pruned by the lower bounds.
    ``inertia`` is the sum of a cluster's distances, or null if the sum overflows 64 bits.
    """

    members: DataFrame
    centroids: DataFrame


def cluster_vectors(
    embeddings: DataFrame,
    config: ClusteringConfig = ClusteringConfig(),
    start: DataFrame | None = None,
) -> ClusteringResult:
    """Run k-means on the ``vec_id, embedding`` rows that have a valid vector.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Null IDs sort last, and ties
    are broken by vector components. Too few vectors give fewer centroids, and no vectors give two empty tables. A
    vector equidistant from several centroids is assigned to the first. Each centroid is updated to the floor of its
    members' mean, or left unchanged if its cluster is empty. Duplicate rows all count, and extra columns are ignored.
    A vector whose norm exceeds ``MAX_NORM`` steps could overflow 64-bit distances, and raises a ``ValueError`` that
    asks for coarser quantization.

    To warm-start, pass the ``centroids`` of a previous result with the same ``steps`` as ``start``. This skips sampling
    and preserves cluster IDs. On the same rows it resumes the previous run exactly; with zero rounds it assigns new
    rows to the existing clusters. A malformed ``start``, or one with over ``clusters`` rows, raises a ``ValueError``.
    """
    spark = embeddings.sparkSession
    dim = config.dimensions
    initial_centroids = (
        None if start is None else _load_initial_centroids(start, config)
    )
    vectors_df = quantize(embeddings, config)
    mean, axes = _compute_principal_axes(vectors_df, config)

    def rotate(batch: pa.RecordBatch) -> dict:
        rotated = RotatedVectors.of(_to_matrix(batch["vector"]), mean, axes)
        return {
            "vector": batch["vector"],
            "leading": _to_list_array(rotated.leading),
            "residual": rotated.residual,
        }

    rotated_df = materialize(
        _map_batches(
            vectors_df,
            rotate,
            "vector array<long>, leading array<double>, residual double",
            dim,
        )
    )
    centroids = (
        _sample_centroids(rotated_df, config)
        if initial_centroids is None
        else initial_centroids
    )
    for _ in range(config.rounds if len(centroids) else 0):
        prev_centroids = centroids
        centroids = _update_centroids(
            rotated_df, RotatedVectors.of(centroids, mean, axes)
        )
        # Integer arithmetic is exact, so unchanged centroids mean the algorithm has converged.
        if np.array_equal(prev_centroids, centroids):
            break
    final_centroids = RotatedVectors.of(centroids, mean, axes)

    def assign(batch: pa.RecordBatch) -> dict:
        clusters, distances, num_computed = RotatedVectors.stored(batch).nearest(
            final_centroids
        )
        return {
            "cluster": clusters.astype(np.int32),
            "distance": distances,
            "measured": num_computed,
        }

    members_df = materialize(
        _map_batches(
            rotated_df,
            assign,
            "cluster int, distance long, measured long",
            centroids.size,
        )
    )
    stats_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("size"), try_sum("distance").alias("inertia")
    )
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _to_list_array(centroids),
        }
    )
    stats_cols = {
        name: when(col("size").isNull(), 0).otherwise(col(name))
        for name in ("size", "inertia")
    }
    return ClusteringResult(
        members_df,
        spark.createDataFrame(centroid_table)
        .join(stats_df, "cluster", "left")
        .withColumns(stats_cols),
    )


def quantize(
    embeddings: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Quantize embeddings to integer steps and return ``vec_id, vector``.

    Rows with the wrong number of dimensions, or with a null or non-finite component, are dropped.
    """
    embedding = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity.
    is_finite = (array_min(embedding) > float("-inf")) & (
        array_max(embedding) < float("inf")
    )
    is_complete = (array_size(embedding) == config.dimensions) & ~exists(
        embedding, isnull
    )
    vector = transform(embedding, lambda component: floor(component * config.steps))
    return embeddings.filter(is_complete & is_finite).select(
        "vec_id", vector.alias("vector")
    )


def _sample_centroids(vectors_df: DataFrame, config: ClusteringConfig) -> np.ndarray:
    sample_key = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    rows = (
        vectors_df.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(config.clusters)
        .select("vector")
        .collect()
    )
    return np.array([row["vector"] for row in rows], np.int64).reshape(
        -1, config.dimensions
    )


def _load_initial_centroids(start: DataFrame, config: ClusteringConfig) -> np.ndarray:
    rows = start.select("cluster", "centroid").limit(config.clusters + 1).collect()
    centroids = [*map(dict(rows).get, range(len(rows)))]
    is_complete = all(
        vector and len(vector) == config.dimensions and None not in vector
        for vector in centroids
    )
    if not (0 < len(rows) <= config.clusters and is_complete):
        raise ValueError(
            f"start must have 1 to {config.clusters} centroids of {config.dimensions} numbers, counted from 0."
        )
    # Flooring a mean can increase its magnitude by up to one step per dimension.
    if (
        np.linalg.norm(np.array(centroids, np.float64), axis=1).max()
        > MAX_NORM + config.dimensions
    ):
        raise ValueError(f"start has centroids longer than {MAX_NORM:g} steps.")
    return np.array(centroids, np.int64)


def _compute_principal_axes(
    vectors_df: DataFrame, config: ClusteringConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and a matrix with the leading principal axes as orthonormal columns."""
    dim = config.dimensions

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _to_matrix(batch["vector"]).astype(np.float64)
        augmented = np.column_stack(
            [vectors, np.ones(len(vectors)), np.linalg.norm(vectors, axis=1) > MAX_NORM]
        )
        return augmented.T @ augmented

    moments = _sum_over_batches(
        vectors_df, compute_moments, (dim + 2, dim + 2), "double", dim
    ).astype(np.float64)
    if num_oversized := int(moments[-1, -1]):
        raise ValueError(
            f"{num_oversized} vectors are longer than {MAX_NORM:g} steps; use fewer steps per unit."
        )
    count = max(moments[dim, dim], 1)
    mean = moments[dim, :dim] / count
    _, eigenvectors = np.linalg.eigh(moments[:dim, :dim] / count - np.outer(mean, mean))
    return mean, np.ascontiguousarray(eigenvectors[:, ::-1][:, : config.axes])


def _update_centroids(rotated_df: DataFrame, centroids: RotatedVectors) -> np.ndarray:
    num_clusters, dim = centroids.vectors.shape

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        rotated = RotatedVectors.stored(batch)
        totals = np.zeros((num_clusters, dim + 1), np.int64)
        np.add.at(
            totals,
            rotated.nearest(centroids)[0],
            np.pad(rotated.vectors, [(0, 0), (0, 1)], constant_values=1),
        )
        return totals

    totals = _sum_over_batches(
        rotated_df,
        sum_by_cluster,
        (num_clusters, dim + 1),
        "long",
        centroids.vectors.size,
    )
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids.vectors).astype(
        np.int64
    )


def _sum_over_batches(
    df: DataFrame,
    func: Callable,
    shape: tuple[int, int],
    data_type: str,
    cells_per_row: int,
) -> np.ndarray:
    """Sum ``func(batch)`` over all batches into an array of Python numbers. Integer sums are exact beyond 64 bits."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.ravel(sum(map(func, _split_batches(batches, cells_per_row))))
        if len(indices := np.flatnonzero(values)):
            yield pa.record_batch({"cell": indices, "value": values[indices]})

    value, py_type = (
        (col("value").cast("decimal(28,0)"), int)
        if data_type == "long"
        else (col("value"), float)
    )
    partial_sums_df = df.drop("vec_id").mapInArrow(
        sum_partition, f"cell long, value {data_type}"
    )
    sums = partial_sums_df.groupBy("cell").agg(F.sum(value).alias("value")).toArrow()
    totals = np.zeros(shape, object)
    totals.flat[sums["cell"].to_numpy()] = [*map(py_type, sums["value"].to_pylist())]
    return totals


def _map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    cells_per_row: int,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return its output columns alongside ``vec_id``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, cells_per_row):
            yield pa.record_batch({"vec_id": batch["vec_id"], **func(batch)})

    return df.mapInArrow(
        map_partition, StructType([df.schema["vec_id"], *StructType.fromDDL(schema)])
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    batch_size = _MAX_CELLS_PER_BATCH // max(cells_per_row, 1)
    return (
        batch.slice(offset, batch_size)
        for batch in batches
        for offset in range(0, len(batch), batch_size)
    )


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.reshape(-1)
    )
