"""Test k-means with centroid pruning against a brute-force reference implementation."""

import hashlib
import math
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm.centroid_clustering import (
    ClusteringConfig,
    RotatedVectors,
    cluster_vectors,
)


def brute_force_kmeans(rows, config):
    def is_valid(vector):
        return len(vector or []) == config.dimensions and all(
            x is not None and math.isfinite(x) for x in vector
        )

    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    quantized = [
        (vec_id, [math.floor(config.steps * x) for x in vector])
        for vec_id, vector in rows
        if is_valid(vector)
    ]
    centroids = [
        vector for _, vector in sorted(quantized, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        assignments = [(find_nearest(vector)[1], vector) for _, vector in quantized]
        groups = [
            [vector for cluster, vector in assignments if cluster == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(axis) // len(group) for axis in zip(*group)] or old
            for group, old in zip(groups, centroids)
        ]
    return [
        dict(zip(("vec_id", "distance", "cluster"), (vec_id, *find_nearest(vector))))
        for vec_id, vector in quantized
    ], centroids


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def assert_matches_reference(spark, rows, config):
    result, (members, centroids) = cluster_vectors(
        create_embeddings_df(spark, rows), config
    ), brute_force_kmeans(rows, config)
    assert_rows(result.members, members, ignore=["measured"])
    distances = [
        [row["distance"] for row in members if row["cluster"] == i]
        for i in range(len(centroids))
    ]
    totals = [
        {"cluster": i, "size": len(dists), "inertia": sum(dists)}
        for i, dists in enumerate(distances)
    ]
    assert_rows(
        result.centroids,
        [row | {"centroid": centroid} for row, centroid in zip(totals, centroids)],
    )
    return result


def test_prunes_most_centroids_and_matches_reference(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 64))[rng.integers(12, size=500)] + rng.normal(
        scale=0.1, size=(500, 64)
    )
    result = assert_matches_reference(
        spark, list(enumerate(vectors.tolist())), ClusteringConfig()
    )
    assert np.mean([row["measured"] for row in collect_rows(result.members)]) < 3


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    grid = list(
        enumerate(
            np.random.default_rng(2)
            .integers(-1, 2, size=(120, 2))
            .astype(float)
            .tolist()
        )
    )
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *grid,
        *grid[:20],
        *enumerate(invalid, 200),
        (None, [-0.01, 0.99]),
        (None, None),
        (3, [5.0, -7.5]),
    ]
    assert_matches_reference(
        spark, rows, ClusteringConfig(clusters=7, dimensions=2, steps=1, axes=1)
    )
    # There are only ten distinct vectors, so some of the twelve clusters are empty.
    result = assert_matches_reference(
        spark, rows, ClusteringConfig(clusters=12, dimensions=2, steps=1, axes=1)
    )
    assert any(row["size"] == 0 for row in collect_rows(result.centroids))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [1.0, 1.0]), (5, [3e6, -1.0]), (5, [-1e7, 2.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, ClusteringConfig(dimensions=2, rounds=1))


@pytest.mark.parametrize("spread, offset", [(1, 0), (2, 10**8), (10**8, 0)])
def test_lower_bounds_hold_despite_rounding(spread, offset):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-spread, spread + 1, size=(600, 6)) + offset * rng.choice(
        [-1, 1], size=(600, 1)
    )
    exact = np.square(vectors[:, None] - vectors[:40]).sum(axis=2)
    for n_axes in (1, 5, 6):
        rotation = vectors.mean(axis=0), np.linalg.qr(rng.normal(size=(6, n_axes)))[0]
        points = RotatedVectors.of(vectors, *rotation)
        centroids = RotatedVectors.of(vectors[:40], *rotation)
        clusters, distances, _ = points.nearest(centroids)
        assert (points.lower_bounds(centroids) <= exact).all()
        assert (clusters == exact.argmin(axis=1)).all() and (
            distances == exact.min(axis=1)
        ).all()


def test_rejects_vectors_whose_distances_overflow_int64(spark):
    with pytest.raises(ValueError, match="1 vectors are longer"):
        cluster_vectors(
            create_embeddings_df(spark, [(1, [1e30, 0.0]), (2, [0.0, 0.0])]),
            ClusteringConfig(dimensions=2),
        )


def test_warm_start_resumes_training_and_assigns_new_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(260, 3))
    config = ClusteringConfig(5, 3, dimensions=3, axes=2)
    rows = list(enumerate(vectors[:200].tolist()))
    new_rows = [*enumerate(vectors[200:].tolist()), (None, None)]
    initial = cluster_vectors(
        create_embeddings_df(spark, rows), replace(config, rounds=1)
    )
    resumed = cluster_vectors(
        create_embeddings_df(spark, rows),
        replace(config, rounds=2),
        start=initial.centroids,
    )
    members, centroids = brute_force_kmeans(rows, config)
    assert_rows(resumed.members, members, ignore=["measured"])

    assigned = cluster_vectors(
        create_embeddings_df(spark, new_rows),
        replace(config, rounds=0),
        start=resumed.centroids,
    )
    exact = (
        np.square(np.floor(vectors[200:, None] * config.steps).astype(int) - centroids)
        .sum(axis=2)
        .tolist()
    )
    expected = [
        {"vec_id": i, "cluster": dists.index(min(dists)), "distance": min(dists)}
        for i, dists in enumerate(exact)
    ]
    assert_rows(assigned.members, expected, ignore=["measured"])


def test_stops_early_on_convergence(spark):
    rows = [(i, [i % 2 * 9.0, i / 10]) for i in range(8)]
    result = cluster_vectors(
        create_embeddings_df(spark, rows), ClusteringConfig(2, 10**6, dimensions=2)
    )
    assert_rows(
        result.members,
        brute_force_kmeans(rows, ClusteringConfig(2, 50, dimensions=2))[0],
        ignore=["measured"],
    )


@pytest.mark.parametrize(
    "centroids",
    [
        [],
        [(0, None)],
        [(0, [1])],
        [(0, [1, None])],
        [(None, [1, 1])],
        [(0, [1, 1]), (0, [1, 1])],
        [(0, [2**62, 0])],
        [(i, [i, 0]) for i in range(3)],
    ],
)
def test_rejects_invalid_initial_centroids(spark, centroids):
    centroids_df = spark.createDataFrame(centroids, "cluster int, centroid array<long>")
    with pytest.raises(ValueError, match="start"):
        cluster_vectors(
            create_embeddings_df(spark, [(1, [0.0, 0.0])]),
            ClusteringConfig(2, dimensions=2),
            centroids_df,
        )
