"""Density-based clustering (DBSCAN) of embedding vectors, with outliers labelled as noise.

Identical vectors are deduplicated into one weighted point. Neighbour search runs within the buckets of several
random-projection LSH tables, and core points are merged using connected components. The bucket count scales with the
input to keep bucket size constant, so small clusters are found at any scale. Vectors are never collected to the driver.

A large cluster causes bucket skew. Oversized buckets are first salted into shards that are searched independently,
which takes linear time and confirms most of the cluster as connected core points. Pairs within a bucket's largest such
component cannot affect the result and are skipped; all other pairs are compared in tiles of bounded size. A single pass
over each tile finds both the core points and the edges between them.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from threadmill.operators.components import connected_components, spanning_stars
from threadmill.operators.ordering import OrderedGroups
from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize

_BUCKET_POINTS = 512
_MAX_PIECE_POINTS = 2048
_MAX_BROADCAST_BUCKETS = 500_000


def density_clusters(
    embeddings: DataFrame,
    radius: float = 0.15,
    min_points: int = 4,
    recall: float = 0.95,
    seed: int = 0,
    size: int | None = None,
) -> DataFrame:
    """Cluster conversations with DBSCAN, given rows of ``embedding_id, conversation_id, embedding``.

    Returns ``conversation_id, embedding_id, cluster_no, is_core``. Each conversation is represented by its valid vector
    with the highest ``embedding_id``, and is noise if it has none. A vector is invalid if it is null, zero, non-finite
    or its dimension differs from ``size``, which defaults to the most common dimension.

    A conversation is a *core* point if at least ``min_points`` conversations, including itself, lie within cosine
    distance ``radius``. Neighbouring core points form a cluster. Any other conversation is assigned to its nearest core
    point within the radius, or is noise. Noise and single-member clusters have a null ``cluster_no``; other clusters
    are numbered from 0 in order of their smallest ``conversation_id``. Two vectors exactly ``radius`` apart share a
    bucket with probability ``recall``.
    """
    size_counts = (
        embeddings.filter(F.size("embedding") > 0)
        .groupBy(F.size("embedding").alias("size"))
        .count()
    )
    size = size or (size_counts.orderBy(desc("count"), "size").first() or [1])[0]
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = (
        (F.size("embedding") == size) & (squared_norm > 0) & (squared_norm < math.inf)
    )
    latest_valid = F.max(when(is_valid, struct("embedding_id", "embedding"))).alias(
        "newest"
    )
    conversations = (
        embeddings.groupBy("conversation_id")
        .agg(latest_valid)
        .select("conversation_id", "newest.*")
    )
    conversations = materialize(
        conversations.withColumn("point", xxhash64("embedding"))
    )
    points = materialize(
        conversations.dropna()
        .groupBy("point", "embedding")
        .agg(count("*").alias("copies"))
    )

    hashed_points = _with_core_components(
        materialize(_with_lsh_codes(points, radius, recall, seed)), radius, min_points
    )
    pairs = materialize(_find_neighbours(hashed_points, radius, min_points))
    neighbours = pairs.filter("copies > 0")
    core_edges = pairs.filter("copies = 0").select("point", "other")
    densities = neighbours.groupBy("point").agg(F.sum("copies").alias("near"))
    cores = materialize(densities.filter(col("near") >= min_points))
    core_neighbours = salted_join(
        neighbours,
        cores.select(col("point").alias("other")),
        "other",
        ["point"],
        "left_semi",
    )
    core_neighbours = materialize(
        core_neighbours.join(cores, "point", "left").withColumn(
            "is_core", col("near").isNotNull()
        )
    )
    components = connected_components(
        core_edges.union(core_neighbours.filter("is_core").select("point", "other"))
    )

    nearest_core = F.min(struct("distance", "other"))["other"].alias("node")
    assignments = (
        core_neighbours.groupBy("point", "is_core")
        .agg(nearest_core)
        .join(components, "node", "left")
    )
    assignments = assignments.select(
        "point", "is_core", coalesce("component", "node").alias("component")
    )
    labelled = materialize(
        salted_join(
            conversations.drop("embedding"),
            assignments,
            "point",
            ["conversation_id"],
            "left",
        )
    )

    clusters = (
        labelled.dropna()
        .groupBy("component")
        .agg(F.min("conversation_id").alias("first"), count("*").alias("n"))
    )
    cluster_numbers = OrderedGroups(
        materialize(clusters.filter("n > 1")), (), ["first"]
    ).numbered("cluster_no")
    result = salted_join(
        labelled, cluster_numbers, "component", ["conversation_id"], "left"
    ).fillna({"is_core": False})
    return result.select("conversation_id", "embedding_id", "cluster_no", "is_core")


def _with_lsh_codes(
    points: DataFrame, radius: float, recall: float, seed: int
) -> DataFrame:
    """Add a ``codes`` column with the point's bucket in each LSH table."""
    num_bits = math.ceil(math.log2(max(points.count() / _BUCKET_POINTS, 1)))
    collision_prob = (1 - math.acos(1 - radius) / math.pi) ** num_bits
    num_tables = (
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )

    def compute_codes(embeddings: pa.Array) -> pa.Array:
        vectors = _unit_vectors(embeddings)
        projections = np.random.default_rng(seed).normal(
            size=(num_tables, vectors.shape[1], num_bits)
        )
        return pa.array(
            np.array(
                [
                    (vectors @ planes > 0) @ (1 << np.arange(num_bits))
                    for planes in projections
                ]
            ).T.tolist()
        )

    return points.withColumn(
        "codes", arrow_udf(compute_codes, "array<bigint>")("embedding")
    )


def _with_core_components(
    hashed_points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Add a ``proven`` column to the materialized points.

    It holds the component ID of points confirmed as core within one shard of an oversized bucket, and null otherwise.
    """

    def find_core_edges(shard: pa.Table) -> pa.Table:
        vectors = _unit_vectors(shard["embedding"].combine_chunks())
        adjacency = _distances(vectors, vectors) <= radius
        is_core = adjacency @ shard["copies"].to_numpy() >= min_points
        core_ids = shard["point"].to_numpy()[is_core]
        return _build_spanning_edges(core_ids, core_ids, adjacency[is_core][:, is_core])

    bucketed = _explode_buckets(hashed_points)
    oversized_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(_pieces(count("*")).alias("pieces"))
        .filter("pieces > 1")
    )
    if oversized_buckets.isEmpty():
        return hashed_points.withColumn("proven", lit(None).cast("bigint"))
    shards = _join_buckets(bucketed, oversized_buckets, "inner").groupBy(
        "bucket", _bucket_salt(col("pieces"))
    )
    components = connected_components(
        shards.applyInArrow(find_core_edges, "high bigint, low bigint").distinct()
    )
    known_cores = components.union(
        components.select("component", "component").distinct()
    ).toDF("point", "proven")
    return materialize(hashed_points.join(known_cores, "point", "left"))


def _find_neighbours(
    hashed_points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Find each point's neighbours within ``radius``, or enough neighbour weight to confirm it as a core point.

    Returns ``point, other, copies, distance``. Rows with 0 ``copies`` are edges between core points. Together with the
    other rows, they give the same connectivity as the full set of neighbouring core pairs.
    """
    pairs = _group_into_tiles(hashed_points).applyInArrow(
        lambda tile: _find_close_pairs(tile, radius, min_points),
        "point bigint, other bigint, copies bigint, distance double",
    )
    # A known core point may never be compared with its neighbours, so add a self-pair with weight min_points.
    known_cores = hashed_points.filter(col("proven").isNotNull())
    pairs = pairs.union(known_cores.select("point", "point", lit(min_points), lit(0.0)))
    pairs = pairs.union(known_cores.select("point", "proven", lit(0), lit(0.0)))
    return pairs.groupBy("point", "other", "copies").agg(
        F.min("distance").alias("distance")
    )


def _group_into_tiles(hashed_points: DataFrame) -> GroupedData:
    """Group points into tiles of one or two shards. Only oversized buckets are split into multiple shards.

    An oversized bucket's largest known core component (``main``) gets its own shards, which are never compared with
    themselves or each other. Every other pair of points in a bucket is compared once.
    """
    bucketed = _explode_buckets(hashed_points)
    core_component = col("proven")
    outer_shards = col("outer")
    largest = F.max(when(core_component.isNotNull(), struct("count", "proven")))
    main_size = coalesce(largest["count"], lit(0))
    bucket_size = F.sum("count")
    shard_counts = (
        _pieces(bucket_size - main_size).alias("outer"),
        _pieces(main_size).alias("inner"),
        _pieces(bucket_size).alias("pieces"),
    )
    bucket_stats = (
        bucketed.groupBy("bucket", "proven")
        .count()
        .groupBy("bucket")
        .agg(largest["proven"].alias("main"), *shard_counts)
    )
    in_main = core_component == col("main")
    shard = (
        when(in_main, outer_shards + _bucket_salt(col("inner")))
        .otherwise(_bucket_salt(outer_shards))
        .alias("piece")
    )
    paired_shards = sequence(
        lit(0), when(in_main, outer_shards).otherwise(outer_shards + col("inner")) - 1
    )
    sharded = _join_buckets(
        bucketed, materialize(bucket_stats.filter("pieces > 1")), "left"
    )
    sharded = sharded.fillna({"outer": 1, "inner": 0}).filter(outer_shards > 0)
    sharded = sharded.select(
        "point",
        "embedding",
        "copies",
        "bucket",
        shard,
        explode(paired_shards).alias("partner"),
    )
    tile_key = {"low": least("piece", "partner"), "high": greatest("piece", "partner")}
    return sharded.withColumns(tile_key).drop("partner").groupBy("bucket", *tile_key)


def _join_buckets(
    bucketed: DataFrame, oversized_buckets: DataFrame, how: str
) -> DataFrame:
    """Join to the materialized ``oversized_buckets``, broadcasting them if small enough to avoid shuffling vectors."""
    if oversized_buckets.count() <= _MAX_BROADCAST_BUCKETS:
        return bucketed.join(broadcast(oversized_buckets), "bucket", how)
    return salted_join(bucketed, oversized_buckets, "bucket", ["point"], how)


def _explode_buckets(hashed_points: DataFrame) -> DataFrame:
    exploded = hashed_points.select("*", posexplode("codes"))
    return exploded.withColumn("bucket", xxhash64("pos", "col")).drop(
        "codes", "pos", "col"
    )


def _pieces(num_points: Column) -> Column:
    return ceil(num_points / _MAX_PIECE_POINTS)


def _bucket_salt(num_shards: Column) -> Column:
    return pmod(xxhash64("point", "bucket"), num_shards)


def _compared(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's two shards and their pairwise distance matrix. A single-shard tile returns its shard twice."""
    left, right = (
        tile.filter(tile["piece"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    if not len(left) or not len(right):
        return left, right, np.empty((len(left), len(right)))
    left_vectors, right_vectors = (
        _unit_vectors(shard["embedding"].combine_chunks()) for shard in (left, right)
    )
    return left, right, _distances(left_vectors, right_vectors)


def _distances(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.round(1 - ones @ others.T, 12)


def _build_spanning_edges(
    ones: np.ndarray, others: np.ndarray, adjacency: np.ndarray
) -> pa.Table:
    """Build a star forest with the same components as ``adjacency``, merging rows that share a first neighbour."""
    row_idx = np.flatnonzero(adjacency.any(axis=1))
    first_neighbours = adjacency[row_idx].argmax(axis=1) if len(row_idx) else row_idx
    hubs = np.unique(first_neighbours)
    reachable = np.reshape(
        [adjacency[row_idx[first_neighbours == hub]].any(axis=0) for hub in hubs],
        (len(hubs), len(others)),
    )
    hub_idx, target_idx = np.nonzero(reachable)
    endpoints = {
        "one": np.append(ones[row_idx], others[target_idx]),
        "other": others[np.append(first_neighbours, hubs[hub_idx])],
    }
    return pa.table(spanning_stars(pa.record_batch(endpoints)))


def _find_close_pairs(tile: pa.Table, radius: float, min_points: int) -> pa.Table:
    """Find the neighbour pairs in a tile, without enumerating those of known core points.

    A point with at least ``min_points`` neighbours in the tile is known to be core and emits one weighted self-pair.
    Every other point emits all its neighbours. Pairs of known core points are replaced by spanning star edges.
    """

    def build_pairs(
        ones: np.ndarray,
        others: np.ndarray,
        copies: np.ndarray | int,
        distances: np.ndarray | float,
    ) -> pa.Table:
        columns = (
            ones,
            others,
            np.full(len(ones), copies, np.int64),
            np.full(len(ones), distances, np.float64),
        )
        return pa.table(list(columns), ["point", "other", "copies", "distance"])

    def find_cores_and_pairs(
        points: pa.Table, candidates: pa.Table, distances: np.ndarray
    ) -> tuple[np.ndarray, list[pa.Table]]:
        adjacency = distances <= radius
        point_ids = points["point"].to_numpy()
        copies = candidates["copies"].to_numpy()
        is_known_core = adjacency.sum(axis=1) >= min_points
        rows, cols = np.nonzero(adjacency & ~is_known_core[:, None])
        neighbours = build_pairs(
            point_ids[rows],
            candidates["point"].to_numpy()[cols],
            copies[cols],
            distances[rows, cols],
        )
        return is_known_core, [
            neighbours,
            build_pairs(
                point_ids[is_known_core],
                point_ids[is_known_core],
                max(min_points, 1),
                0,
            ),
        ]

    # Sort by point hash so that a dense cluster uses the same few hubs in every LSH table.
    left, right, distances = _compared(tile.sort_by("point"))
    left_is_core, left_pairs = find_cores_and_pairs(left, right, distances)
    right_is_core, right_pairs = (
        (left_is_core, [])
        if tile["low"][0] == tile["high"][0]
        else find_cores_and_pairs(right, left, distances.T)
    )
    core_adjacency = (distances <= radius)[left_is_core][:, right_is_core]
    star_edges = _build_spanning_edges(
        left["point"].to_numpy()[left_is_core],
        right["point"].to_numpy()[right_is_core],
        core_adjacency,
    )
    return pa.concat_tables(
        [
            *left_pairs,
            *right_pairs,
            build_pairs(
                star_edges["high"].to_numpy(), star_edges["low"].to_numpy(), 0, 0
            ),
        ]
    )


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
