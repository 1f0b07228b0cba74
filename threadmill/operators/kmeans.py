"""k-means on sparse vectors, with all restarts sharing each pass over every row and every term.

MLlib fits one restart at a time, cannot warm-start from existing assignments, needs centres that fit in memory, and
initializes differently whenever the partitioning changes. Here the centres' weights for the common terms, as many as
:func:`count_broadcast_terms` allows, are broadcast with the tasks, which accumulate cluster sums with numpy.

The remaining (rare) terms are partitioned into shards called *slabs*, each holding all the weights of its terms. Given
the cluster assignments, a slab computes its part of every mean. The rare terms' contribution to a distance is bounded,
so a row requests dot products from the slabs only for centres that the common terms leave ambiguous. Rows and slabs
both keep their partitioning, and an iteration shuffles only labels to the slabs and dot products back. The choice of
common terms does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    log,
    min_by,
    sequence,
    struct,
    transform,
    xxhash64,
)

from threadmill.functions.expressions import nested_literal, hash_fraction
from threadmill.operators.bags import unpacked
from threadmill.operators.passes import CachedTable, Totals
from threadmill.scratch import materialize

MAX_ITERATIONS = 300
# Distances within this tolerance of the minimum are ties, broken by the lowest cluster index.
TIE_TOLERANCE = 1e-12
# Maximum number of values across all centres, which the driver collects on every iteration: 8 MB.
MAX_CENTRE_CELLS = 1 << 20
# A vocabulary up to _SMALL_VOCABULARY needs no slabs. In a larger one, _COMMON_TERMS terms suffice to assign most rows.
_SMALL_VOCABULARY = 1 << 15
_COMMON_TERMS = 1 << 12

# Stop waiting for a restart other than the best once its relative cost reduction per iteration falls below this.
_STALL_THRESHOLD = 1e-4
# The maximum squared distance between unit vectors.
_FARTHEST_COUNT = 4
# Safety margin well above the tie tolerance and any rounding error in a bound.
_ROUNDING_TOLERANCE = 1e-9
# A term present in more than this fraction of a batch's rows is faster to multiply as a dense column.
_DENSITY_THRESHOLD = 1 / 64
# Up to this many centres, building dense columns costs more time than it saves.
_SMALL_CENTRE_COUNT = 8
_CELLS_PER_BLOCK = 1 << 18
_MEMBERSHIP_SCHEMA = "slab int, row_nos binary, labels binary, asked binary"
_DOT_PRODUCT_SCHEMA = "row_no bigint, centre int, dots double"

# Maps a batch and its distances to the known centres to rows of new cluster labels.
LabelFunction = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def count_broadcast_terms(vocab_size: int, num_centres: int) -> int:
    """Return how many of the vocabulary's terms are broadcast with the tasks."""
    max_terms = MAX_CENTRE_CELLS // num_centres
    return (
        vocab_size
        if vocab_size <= min(max_terms, _SMALL_VOCABULARY)
        else max(min(max_terms // 2, _COMMON_TERMS), 1)
    )


@dataclass(frozen=True)
class Centres:
    """Cluster centres: ``means`` over the common terms, and ``row_no, centre, dots`` in ``rare`` for any other terms.

    A dot product is omitted if it is zero or, between iterations, if it cannot change the nearest centre in a restart.
    ``squares`` holds the squared norms over all terms, with infinity for an empty cluster.
    """

    means: np.ndarray
    squares: np.ndarray
    rare: DataFrame | None = None

    def __len__(self) -> int:
        return len(self.squares)

    def take(self, numbers: Sequence[int]) -> Centres:
        rare, numbers = self.rare, [int(number) for number in numbers]
        if rare is not None:
            index_map = [
                [new for new, old in enumerate(numbers) if old == centre]
                for centre in range(len(self))
            ]
            rare = rare.withColumn(
                "centre",
                explode(nested_literal(index_map, "array<array<int>>")[col("centre")]),
            )
        return Centres(self.means[numbers], self.squares[numbers], rare)

    def followed_by(self, other: Centres) -> Centres:
        rare = other.rare
        if self.rare is not None:
            rare = self.rare.union(rare.withColumn("centre", col("centre") + len(self)))
        return Centres(
            np.vstack([self.means, other.means]),
            np.append(self.squares, other.squares),
            rare,
        )


@dataclass(frozen=True)
class KMeansResult:
    """A clustering. Rows are assigned to the nearest centre in ``defined_by``; ``centres`` holds the cluster means."""

    defined_by: Centres
    centres: Centres
    sizes: np.ndarray
    cost: float


@dataclass(frozen=True)
class VectorSpace:
    """Materialized sparse vectors, treated as L2-normalized unless their ``length`` is 0.

    ``common`` has ``conversation_id``, ``length``, and the packed ``dims`` and ``weights`` of ``dimensions`` terms.
    If there are other terms, ``rare`` has one ``slab, row_nos, dims, weights`` row per slab, with normalized weights
    and slab-local indices. ``common`` then also has each row's ``row_no``, ``slabs`` and ``reach``, which is its dot
    product with the sum of all rows over the rare terms. The two tables are partitioned by ``row_no`` and ``slab``
    respectively, and ``partitions`` is their partition count.
    """

    common: CachedTable
    dimensions: int
    rare: DataFrame | None
    partitions: int | None = None

    def no_centres(self) -> Centres:
        return Centres(np.zeros((0, self.dimensions)), np.zeros(0))

    def map(
        self, centres: Centres, func: Callable, schema: str, **columns
    ) -> DataFrame:
        """Apply ``func(batch, distances)`` to each batch and its squared distances to ``centres``."""
        distance_fn = partial(_distances, centres.means, centres.squares)

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(func(batch, distance_fn(batch)))
                for batch in map(unpacked, batches)
            )

        return (
            self._with_rare_dots(centres)
            .withColumns(columns)
            .mapInArrow(map_batches, schema)
        )

    def regroup(
        self,
        centres: Centres,
        label: LabelFunction,
        count: int,
        report: Callable[..., Totals] = lambda *_: [],
    ) -> Totals:
        """Return the common-term means, sizes and mean ``reach`` of ``count`` new clusters, then ``report`` totals."""
        distance_fn = partial(_distances, centres.means, centres.squares)
        shape = (count, self.dimensions)

        def aggregate_batch(batch: pa.RecordBatch) -> Totals:
            batch = unpacked(batch)
            labels = label(batch, distances := distance_fn(batch))
            reach = (
                batch["reach"].to_numpy()
                if "reach" in batch.schema.names
                else np.zeros(len(batch))
            )
            bincount = partial(np.bincount, labels.ravel(), minlength=count)
            return [
                _sum_vectors_by_cluster(batch, labels, shape),
                bincount(),
                bincount(np.tile(reach, len(labels))),
                *report(batch, distances),
            ]

        sums, sizes, reaches, *report_totals = self.common.total(
            aggregate_batch, self._with_rare_dots(centres)
        )
        return [
            sums / np.maximum(sizes, 1)[:, None],
            sizes,
            reaches / np.maximum(sizes, 1),
            *report_totals,
        ]

    def centres(
        self,
        previous: Centres,
        label: LabelFunction,
        means: np.ndarray,
        sizes: np.ndarray,
        mask_fn: Callable | None = None,
    ) -> Centres:
        """Build centres from the common-term ``means``. A row labelled one past the last centre is unassigned.

        ``mask_fn`` takes a batch and its distances to ``means`` and returns a mask of the required dot products, with
        one row per centre. By default all of them are computed.
        """
        squares = np.where(sizes > 0, np.square(means).sum(axis=1), np.inf)
        offset = len(previous)
        if self.rare is None:
            return Centres(means, squares)

        def build_memberships(batch: pa.RecordBatch, distances: np.ndarray) -> dict:
            is_member = _build_membership_matrix(
                label(batch, distances[:offset]), len(sizes)
            )
            return _pack_slab_memberships(
                batch,
                is_member,
                (
                    mask_fn(batch, distances[offset:])
                    if mask_fn
                    else np.ones_like(is_member)
                ),
            )

        combined = Centres(
            np.vstack([previous.means, means]),
            np.append(previous.squares, squares),
            previous.rare,
        )
        rare, rare_squares = self._rare_part(
            self.map(
                combined if mask_fn else previous, build_memberships, _MEMBERSHIP_SCHEMA
            ),
            sizes,
        )
        return Centres(means, squares + rare_squares, rare)

    def _rare_part(
        self, memberships: DataFrame, sizes: np.ndarray
    ) -> tuple[DataFrame, np.ndarray]:
        """Return the requested dot products (materialized) and the means' squared norms, both over the rare terms."""
        partials = self.rare.groupBy("slab").cogroup(
            memberships.repartition(self.partitions, "slab").groupBy("slab")
        )
        partials = partials.applyInArrow(
            lambda slab, group: _compute_slab_dot_products(slab, group, sizes),
            _DOT_PRODUCT_SCHEMA,
        )
        dots = materialize(
            partials.repartition("row_no")
            .groupBy("row_no", "centre")
            .agg(F.sum("dots").alias("dots"))
        )
        is_data_row = col("row_no") >= 0
        return dots.filter(is_data_row), np.array(
            [row["dots"] for row in sorted(dots.filter(~is_data_row).collect())]
        )

    def _with_rare_dots(self, centres: Centres) -> DataFrame:
        if centres.rare is None:
            return self.common.rows
        dots = centres.rare.repartition(self.partitions, "row_no")
        dots = dots.groupBy("row_no").agg(
            collect_list(struct("centre", "dots")).alias("dots")
        )
        return self.common.rows.join(dots.hint("merge"), "row_no", "left")


def fit_kmeans(
    space: VectorSpace,
    k_values: Sequence[int],
    starts: int,
    seed: int,
    tolerance: float,
) -> list[KMeansResult]:
    """Return the best of ``starts`` k-means++ restarts for each k in ``k_values``, which must be ascending.

    If a result costs more than that of the previous k, it is refitted once from the previous centres plus new seeds.
    """
    seeds = _add_seeds(space, space.no_centres(), starts, max(k_values), seed)
    seed_indices = [
        step * starts + start
        for k in k_values
        for start in range(starts)
        for step in range(k)
    ]
    results = iterate(space, seeds.take(seed_indices), k_values, starts, tolerance)
    for i in range(1, len(k_values)):
        if results[i].cost > (previous := results[i - 1]).cost:
            extended = _add_seeds(
                space, _with_all_dot_products(space, previous), 1, k_values[i], seed
            )
            [results[i]] = iterate(space, extended, [k_values[i]], 1, tolerance)
    return results


def compute_centres_from_labels(space: VectorSpace, count: int) -> Centres:
    """Compute cluster centres from the vectors' zero-based ``label`` column."""

    def get_labels(batch: pa.RecordBatch, _: np.ndarray) -> np.ndarray:
        return batch["label"].to_numpy()[None]

    means, sizes, reaches = space.regroup(space.no_centres(), get_labels, count)
    mask_fn = partial(_find_ambiguous_centres, np.array([0, count]), sizes, reaches)
    return space.centres(space.no_centres(), get_labels, means, sizes, mask_fn)


def iterate(
    space: VectorSpace,
    centres: Centres,
    k_values: Sequence[int],
    starts: int,
    tolerance: float,
) -> list[KMeansResult]:
    """Run Lloyd's algorithm on ``starts`` consecutive sets of centres per k, and return the best restart for each k.

    The best restart has the lowest cost among those with the most non-empty clusters. It is iterated until the fraction
    of rows that would be reassigned is at most ``tolerance``.
    """
    bounds = np.append(0, np.repeat(k_values, starts).cumsum())
    label = partial(_assign_labels, bounds)
    previous, sizes, costs, gains, best = centres, None, np.inf, np.inf, []
    for iteration in range(MAX_ITERATIONS + 1):
        totals = space.regroup(
            previous.followed_by(centres),
            label,
            len(centres),
            partial(_count_reassignments, bounds),
        )
        means, next_sizes, reaches, reassignments, (num_rows, num_nonzero_rows) = totals
        converged = reassignments <= tolerance * num_rows
        if (
            iteration == MAX_ITERATIONS
            or iteration
            and all(converged[best])
            and all(converged | (gains < _STALL_THRESHOLD * costs))
        ):
            break
        mask_fn = partial(_find_ambiguous_centres, bounds, next_sizes, reaches)
        previous, centres, sizes = (
            centres,
            space.centres(centres, label, means, next_sizes, mask_fn),
            next_sizes,
        )
        explained = np.add.reduceat(
            sizes * np.where(sizes > 0, centres.squares, 0), bounds[:-1]
        )
        # Round so that the summation order of task results cannot break ties between restarts.
        next_costs = (
            np.round(np.maximum(num_nonzero_rows - explained, 0) / num_rows, 11)
            * num_rows
        )
        costs, gains = next_costs, costs - next_costs
        sort_keys = list(zip(-np.add.reduceat(sizes > 0, bounds[:-1]), costs))
        best = [
            min(range(i, i + starts), key=sort_keys.__getitem__)
            for i in range(0, len(sort_keys), starts)
        ]
    centre_ids = {start: range(bounds[start], bounds[start + 1]) for start in best}
    return [
        KMeansResult(previous.take(ids), centres.take(ids), sizes[ids], costs[start])
        for start, ids in centre_ids.items()
    ]


def members(space: VectorSpace, result: KMeansResult) -> DataFrame:
    """Return each row's ``cluster_no`` and its ``squared_distance`` to that cluster's mean."""

    def assign_clusters(batch: pa.RecordBatch, distances: np.ndarray) -> dict:
        assignment_distances, distances_to_means = np.split(distances, 2)
        labels = _find_nearest_centres(assignment_distances)
        squared_distance = distances_to_means[labels, np.arange(len(labels))]
        return {
            "conversation_id": batch["conversation_id"],
            "cluster_no": labels,
            "squared_distance": squared_distance,
        }

    combined = result.defined_by.followed_by(_with_all_dot_products(space, result))
    return space.map(
        combined,
        assign_clusters,
        "conversation_id string, cluster_no bigint, squared_distance double",
    )


def _with_all_dot_products(space: VectorSpace, result: KMeansResult) -> Centres:
    """Return the result's centres with no dot products pruned, as required for exact distances."""
    label = partial(_assign_labels, np.array([0, len(result.centres)]))
    return space.centres(result.defined_by, label, result.centres.means, result.sizes)


def _add_seeds(
    space: VectorSpace, seeds: Centres, starts: int, k: int, seed: int
) -> Centres:
    """Run k-means++ over all rows until each restart has ``k`` centres, ordered by step and then by restart.

    Rows are sampled in proportion to their squared distance using weighted reservoir sampling. Each row's key is an
    exponential variate, derived deterministically from its id, divided by that distance. The smallest key is selected.
    """

    def sample_candidates(batch: pa.RecordBatch, distances: np.ndarray) -> dict:
        min_dists = distances.reshape(-1, starts, len(batch)).min(
            axis=0, initial=_FARTHEST_COUNT
        )
        variates = batch["waits"].flatten().to_numpy().reshape(-1, starts).T
        keys = np.divide(
            variates,
            min_dists,
            out=np.full(min_dists.shape, np.inf),
            where=min_dists > TIE_TOLERANCE,
        )
        row = batch.select(["conversation_id", "length", "dims", "weights"]).take(
            keys.argmin(axis=1)
        )
        return {
            "centre": np.arange(starts),
            "time": keys.min(axis=1),
            "row": row.to_struct_array(),
        }

    row_type = "struct<conversation_id string, length double, dims array<int>, weights array<double>>"
    while len(seeds) < k * starts:
        draws = sequence(lit(len(seeds)), lit(len(seeds) + starts - 1))
        variates = transform(
            draws,
            lambda draw: -log(
                hash_fraction("conversation_id", xxhash64(draw, lit(seed)))
            ),
        )
        candidates = space.map(
            seeds,
            sample_candidates,
            f"centre bigint, time double, row {row_type}",
            waits=variates,
        )
        selected = candidates.groupBy("centre").agg(
            F.min("time").alias("time"), min_by("row", "time").alias("row")
        )
        [samples] = (
            selected.select("centre", "time", "row.*")
            .toArrow()
            .sort_by("centre")
            .combine_chunks()
            .to_batches()
        )
        seeds = seeds.followed_by(_samples_to_centres(space, samples))
    return seeds


def _samples_to_centres(space: VectorSpace, samples: pa.RecordBatch) -> Centres:
    """Convert sampled rows to centres. An infinite sampling key (``time``) means every row is already a centre."""
    centre_ids = samples["centre"].to_numpy()
    sample_ids = samples["conversation_id"].to_pylist()

    def label_samples(batch: pa.RecordBatch, _: np.ndarray) -> np.ndarray:
        ids = batch["conversation_id"].to_numpy(zero_copy_only=False)
        return np.array(
            [
                np.where(ids == sample_id, centre, len(sample_ids))
                for centre, sample_id in zip(centre_ids, sample_ids)
            ]
        )

    means = _sum_vectors_by_cluster(
        samples, centre_ids[None], (len(samples), space.dimensions)
    )
    rare = space.centres(
        space.no_centres(), label_samples, means, np.ones(len(samples))
    ).rare
    return Centres(
        means,
        np.where(
            np.isfinite(samples["time"]), samples["length"].to_numpy() > 0, np.inf
        ),
        rare,
    )


def _assign_labels(
    bounds: np.ndarray, _: pa.RecordBatch, distances: np.ndarray
) -> np.ndarray:
    """Assign each row to its nearest centre in every restart, using the latest set of centres."""
    latest_distances = distances[-bounds[-1] :]
    return np.array(
        [
            lo + _find_nearest_centres(latest_distances[lo:hi])
            for lo, hi in pairwise(bounds)
        ]
    )


def _count_reassignments(
    bounds: np.ndarray, batch: pa.RecordBatch, distances: np.ndarray
) -> Totals:
    """Count label changes per restart between the two halves of ``distances``, plus total and nonzero rows."""
    old_labels, new_labels = (
        _assign_labels(bounds, batch, half) for half in np.split(distances, 2)
    )
    return [
        (old_labels != new_labels).sum(axis=1),
        np.array([len(batch), np.count_nonzero(batch["length"])]),
    ]


def _find_ambiguous_centres(
    bounds: np.ndarray,
    sizes: np.ndarray,
    reaches: np.ndarray,
    batch: pa.RecordBatch,
    common: np.ndarray,
) -> np.ndarray:
    """Return a mask of the centres that rare terms could make a row's nearest, in restarts with several candidates.

    Weights are non-negative, so rare terms add at most the row's ``reach`` divided by the cluster size to its dot
    product with a mean, and at most the members' mean ``reach`` divided by that size to the mean's squared norm.
    ``common`` holds the squared distances to the means without the rare terms.
    """
    inv_sizes = 1 / np.maximum(sizes, 1)[:, None]
    is_ambiguous = np.zeros(common.shape, bool)
    for restart in starmap(slice, pairwise(bounds)):
        upper_bound = (
            common[restart] + reaches[restart, None] * inv_sizes[restart]
        ).min(axis=0) + _ROUNDING_TOLERANCE
        is_candidate = (
            common[restart] - 2 * batch["reach"].to_numpy() * inv_sizes[restart]
            <= upper_bound
        )
        is_ambiguous[restart] = is_candidate & (is_candidate.sum(axis=0) > 1)
    return is_ambiguous


def _select_dense_dimensions(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Return a mask of the dimensions that are frequent enough to store as dense columns."""
    return np.bincount(
        batch["dims"].flatten().to_numpy(), minlength=dimensions
    ) > _DENSITY_THRESHOLD * len(batch)


def _iter_vector_blocks(
    batch: pa.RecordBatch, cells_per_row: float | None = None
) -> Iterator[tuple]:
    """Yield the normalized vectors in blocks of bounded size. By default each entry counts as four cells.

    Each block is a row slice, the number of entries per row, and the dimension and weight of every entry.
    """
    counts = batch["dims"].value_lengths().to_numpy()
    norms = batch["length"].to_numpy()
    scales = np.divide(1, norms, out=np.zeros(len(batch)), where=norms > 0)
    offsets = np.append(0, counts.cumsum())
    dims = batch["dims"].flatten().to_numpy()
    weights = batch["weights"].flatten().to_numpy()
    rows_per_block = max(
        int(_CELLS_PER_BLOCK / (cells_per_row or 4 * counts.mean() + 1)), 1
    )
    for start in range(0, len(batch), rows_per_block):
        rows = slice(start, min(start + rows_per_block, len(batch)))
        entries = slice(offsets[start], offsets[rows.stop])
        yield rows, counts[rows], dims[entries].astype(np.intp), weights[
            entries
        ] * np.repeat(scales[rows], counts[rows])


def _blocks(
    batch: pa.RecordBatch, is_dense: np.ndarray, cells_per_entry: int
) -> Iterator[tuple]:
    """Yield the normalized vectors in blocks of bounded size, split into dense and sparse parts.

    Each block is a row slice, a dense matrix of the frequent terms' weights, and the block-local row, dimension and
    weight of every sparse entry. Each sparse entry counts as ``cells_per_entry`` cells.
    """
    # Sparse entries are written to an extra last column, which is discarded.
    num_dense = np.count_nonzero(is_dense)
    column_by_dim = np.where(is_dense, is_dense.cumsum() - 1, num_dense)
    sparse_per_row = np.count_nonzero(
        ~is_dense[batch["dims"].flatten().to_numpy()]
    ) / len(batch)
    for row_slice, counts, dims, weights in _iter_vector_blocks(
        batch, num_dense + 1 + sparse_per_row * cells_per_entry
    ):
        matrix = np.zeros((len(counts), num_dense + 1))
        columns = column_by_dim.take(dims)
        rows = np.repeat(np.arange(len(counts)), counts)
        np.put(matrix, rows * (num_dense + 1) + columns, weights)
        sparse_entries = np.flatnonzero(columns == num_dense)
        yield row_slice, matrix[:, :-1], rows[sparse_entries], dims[
            sparse_entries
        ], weights[sparse_entries]


def _distances(
    means: np.ndarray, squares: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Compute squared Euclidean distances, with one row per centre."""
    dots = _compute_dot_products(means, batch)
    if "dots" in batch.schema.names:
        rows = np.repeat(
            np.arange(len(batch)), batch["dots"].value_lengths().fill_null(0)
        )
        centre_ids, rare_dots = (
            column.to_numpy() for column in batch["dots"].flatten().flatten()
        )
        dots[centre_ids, rows] += rare_dots
    return np.maximum(squares[:, None] - 2 * dots + (batch["length"].to_numpy() > 0), 0)


def _compute_dot_products(means: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    if len(means) > _SMALL_CENTRE_COUNT:
        return _compute_blocked_dot_products(means, batch)
    dots = np.zeros((len(means), len(batch)))
    for row_slice, counts, dims, weights in (
        _iter_vector_blocks(batch) if len(means) else ()
    ):
        rows, offsets = (
            row_slice.start + np.flatnonzero(counts),
            (counts.cumsum() - counts)[counts > 0],
        )
        dots[:, rows] = [
            np.add.reduceat(mean.take(dims) * weights, offsets) for mean in means
        ]
    return dots


def _compute_blocked_dot_products(
    means: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    dots = np.zeros((len(means), len(batch)))
    is_dense = _select_dense_dimensions(batch, means.shape[1])
    dense_means = means[:, is_dense]
    means_by_term = np.ascontiguousarray(means.T)
    for row_slice, matrix, rows, dims, weights in _blocks(batch, is_dense, len(means)):
        block = matrix @ dense_means.T
        counts = np.bincount(rows, minlength=len(block))
        offsets = counts.cumsum() - counts
        # Rows with the same number of sparse entries share one batched matrix multiplication.
        for count in np.unique(counts[counts > 0]):
            entries = offsets[counts == count, None] + np.arange(count)
            block[counts == count] += (
                weights[entries][:, None] @ means_by_term[dims[entries]]
            )[:, 0]
        dots[:, row_slice] = block.T
    return dots


def _sum_vectors_by_cluster(
    batch: pa.RecordBatch, labels: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the vectors in each cluster. Every row of ``labels`` assigns each vector to one cluster."""
    sums = np.zeros(shape)
    if len(labels) == 1:
        for row_slice, counts, dims, weights in _iter_vector_blocks(batch):
            np.add.at(
                sums.reshape(-1),
                np.repeat(labels[0, row_slice] * shape[1], counts) + dims,
                weights,
            )
        return sums
    is_member = _build_membership_matrix(labels, shape[0])
    is_dense = _select_dense_dimensions(batch, shape[1])
    dense_sums = 0
    for row_slice, matrix, rows, dims, weights in _blocks(batch, is_dense, len(labels)):
        dense_sums += is_member[:, row_slice].astype(float) @ matrix
        flat_indices = labels[:, row_slice][:, rows] * shape[1] + dims
        np.add.at(sums.reshape(-1), flat_indices.ravel(), np.tile(weights, len(labels)))
    sums[:, is_dense] = dense_sums
    return sums


def _build_membership_matrix(labels: np.ndarray, count: int) -> np.ndarray:
    """Build a boolean cluster-by-vector membership matrix. A label equal to ``count`` means unassigned."""
    is_member = np.zeros((count + 1, labels.shape[1]), bool)
    is_member[labels, np.arange(labels.shape[1])] = True
    return is_member[:-1]


def _pack_slab_memberships(
    batch: pa.RecordBatch, is_member: np.ndarray, asked: np.ndarray
) -> dict:
    """Build one row per slab, with its vectors' row numbers and their membership and request bits for each centre."""
    slabs = batch["slabs"].flatten().to_numpy()
    rows = np.repeat(np.arange(len(batch)), batch["slabs"].value_lengths())[
        slabs.argsort(kind="stable")
    ]
    slab_ids, counts = np.unique(slabs, return_counts=True)

    def pack_by_slab(values: np.ndarray) -> pa.Array:
        return pa.array(
            [
                values[indices].tobytes()
                for indices in np.split(rows, counts.cumsum())[:-1]
            ],
            pa.binary(),
        )

    labels, asked = (
        pack_by_slab(np.packbits(np.ascontiguousarray(mask.T), axis=1))
        for mask in (is_member, asked)
    )
    return {
        "slab": slab_ids,
        "row_nos": pack_by_slab(batch["row_no"].to_numpy()),
        "labels": labels,
        "asked": asked,
    }


def _compute_slab_dot_products(
    slab: pa.Table, memberships: pa.Table, sizes: np.ndarray
) -> pa.Table:
    """Compute a slab's requested partial dot products, omitting zeros. Row -1 holds its partial squared norms."""
    row_nos, dims, weights = (
        slab[name][0].values.to_numpy() for name in ("row_nos", "dims", "weights")
    )

    def decode_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(memberships[name].to_pylist()), dtype)

    order = decode_column("row_nos", np.int64).argsort()
    dims = dims.astype(np.intp)
    row_nos, rows = np.unique(row_nos, return_inverse=True)
    labels, requests = (
        decode_column(name, np.uint8).reshape(len(order), -1)[order].T
        for name in ("labels", "asked")
    )
    tables = []
    for centre, size in enumerate(np.maximum(sizes, 1)):
        byte, bit = divmod(centre, 8)
        if not bit:
            label_bits = labels[byte][rows]
            request_bits = requests[byte][rows]
        mean = np.bincount(dims, weights * ((label_bits & (128 >> bit)) > 0)) / size
        requested_entries = np.flatnonzero((request_bits & (128 >> bit)) > 0)
        requested_rows, inverse = np.unique(
            rows[requested_entries], return_inverse=True
        )
        dots = np.bincount(
            inverse, mean[dims[requested_entries]] * weights[requested_entries]
        )
        output_row_nos = np.append(row_nos[requested_rows[dots > 0]], -1)
        dots = np.append(dots[dots > 0], mean @ mean)
        tables.append(
            pa.table(
                {
                    "row_no": output_row_nos,
                    "centre": np.full(len(dots), centre, np.int32),
                    "dots": dots,
                }
            )
        )
    return pa.concat_tables(tables).combine_chunks()


def _find_nearest_centres(distances: np.ndarray) -> np.ndarray:
    return (distances <= distances.min(axis=0) + TIE_TOLERANCE).argmax(axis=0)
