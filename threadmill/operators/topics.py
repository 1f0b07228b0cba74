"""Cluster conversations by topic using k-means on their TF-IDF vectors, with a vocabulary of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    dense_rank,
    explode,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    xxhash64,
)

from threadmill.functions.expressions import nested_literal, create_literal_df
from threadmill.operators import kmeans
from threadmill.operators.bags import PACKED_DTYPES
from threadmill.operators.passes import CachedTable, kept_by
from threadmill.operators.skew import salted_join
from threadmill.operators.tfidf import Corpus
from threadmill.operators.topic_model import TopicModel, get_cluster_sizes
from threadmill.scratch import materialize

DEFAULT_CLUSTERS = 3
DEFAULT_STARTS = 10
DEFAULT_SEED = 42
CLUSTER_CONFIDENCE = 0.5
# A k-means run has converged when at most this fraction of conversations would still change cluster.
TOLERANCE = 0.002

# Target number of weights per slab (a hash partition of rare terms). Tasks process a slab one centroid at a time.
_SLAB_CELLS = 1 << 18
_WEIGHTS_PER_TASK = 1 << 23
_ASSIGNMENT_SCHEMA = (
    "conversation_id string, cluster_no bigint, squared_distance double"
)


def cluster_conversations(
    corpus: Corpus,
    k: int = DEFAULT_CLUSTERS,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each conversation's ``cluster_no`` and ``squared_distance`` to its centroid.

    Clusters are numbered in order of their smallest conversation ID.
    """
    if not corpus.size:
        return create_literal_df(corpus.counts.sparkSession, [], _ASSIGNMENT_SCHEMA)
    k = min(k, corpus.size)
    with _build_vector_space(corpus, starts * k) as space:
        [clustering] = kmeans.fit_kmeans(space, [k], starts, seed, TOLERANCE)
        assignments = materialize(kmeans.members(space, clustering))
    min_id_rows = (
        assignments.groupBy("cluster_no")
        .agg(F.min("conversation_id").alias("first"))
        .take(k)
    )
    cluster_order = [
        row["cluster_no"] for row in sorted(min_id_rows, key=lambda row: row["first"])
    ]
    return assignments.withColumn(
        "cluster_no", array_position(lit(cluster_order), col("cluster_no")) - 1
    )


def compare_cluster_counts(
    corpus: Corpus,
    k_values: Sequence[int] = (2, 3, 5, 8),
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the cost and the smallest and largest cluster size for each k. All fits share their passes over the data."""
    k_values = sorted(k for k in set(k_values) if k <= corpus.size)
    rows = []
    if k_values:
        with _build_vector_space(corpus, starts * sum(k_values)) as space:
            for k, clustering in zip(
                k_values, kmeans.fit_kmeans(space, k_values, starts, seed, TOLERANCE)
            ):
                sizes = clustering.sizes[clustering.sizes > 0].tolist()
                metrics = {
                    "cost": clustering.cost,
                    "smallest_size": min(sizes),
                    "largest_size": max(sizes),
                }
                rows.append({"k": k, "conversation_count": corpus.size, **metrics})
    schema = "k bigint, conversation_count bigint, cost double, smallest_size bigint, largest_size bigint"
    return create_literal_df(corpus.counts.sparkSession, rows, schema)


def recluster(corpus: Corpus, assignments: DataFrame) -> DataFrame:
    """Warm-start k-means from ``assignments`` and iterate until none change. Cluster numbers are preserved."""
    old_assignments = assignments.select(
        "conversation_id", col("cluster_no").alias("previous_cluster")
    )
    cluster_nos = list(get_cluster_sizes(assignments))
    if not cluster_nos:
        return old_assignments.withColumn("cluster_no", col("previous_cluster"))
    cluster_no_array = nested_literal(cluster_nos, "array<bigint>")
    labels = assignments.select(
        "conversation_id",
        (array_position(cluster_no_array, col("cluster_no")) - 1).alias("label"),
    )
    with _build_vector_space(corpus, len(cluster_nos), labels) as space:
        [clustering] = kmeans.iterate(
            space,
            kmeans.compute_centres_from_labels(space, len(cluster_nos)),
            [len(cluster_nos)],
            1,
            tolerance=0,
        )
        new_assignments = materialize(kmeans.members(space, clustering)).withColumn(
            "cluster_no", cluster_no_array[col("cluster_no")]
        )
    return old_assignments.join(
        new_assignments.select("conversation_id", "cluster_no").hint("merge"),
        "conversation_id",
    )


def build_cluster_rows(assignments: DataFrame, model: TopicModel) -> DataFrame:
    """Build the clusters table: one row per conversation with its cluster's label and top five terms."""
    ranked_terms = sort_array(collect_list(struct("term_rank", "term")))["term"]
    cluster_terms = (
        model.top_terms()
        .groupBy("cluster_no")
        .agg(array_join(ranked_terms, ", ").alias("terms"))
    )
    label = format_string("cluster-%d", "cluster_no")
    terms = coalesce("terms", lit(""))
    # Safe to broadcast: cluster_terms has at most MAX_CLUSTERS rows.
    return assignments.join(broadcast(cluster_terms), "cluster_no", "left").select(
        concat_ws("-", label, "conversation_id").alias("cluster_id"),
        "conversation_id",
        label.alias("cluster_label"),
        concat(lit("Top terms: "), terms).alias("cluster_summary"),
        terms.alias("centroid_repr"),
        lit("tfidf_kmeans").alias("method"),
        lit(CLUSTER_CONFIDENCE).alias("confidence"),
    )


def count_cluster_terms(clusters: DataFrame) -> DataFrame:
    """Count the occurrences of each top term per cluster label in the stored clusters table."""
    terms = clusters.select(
        "cluster_label", explode(split("centroid_repr", ", ")).alias("term")
    )
    return terms.groupBy("cluster_label", "term").agg(count("*").alias("term_count"))


@contextmanager
def _build_vector_space(
    corpus: Corpus, centres: int, labels: DataFrame | None = None
) -> Iterator[kmeans.VectorSpace]:
    """Yield the conversation vectors, with as many common terms as can be broadcast for ``centres`` centroids."""
    vocab_size = max(corpus.vocabulary.count(), 1)
    dimensions = kmeans.count_broadcast_terms(vocab_size, centres)
    split_bags = materialize(corpus.split(dimensions))
    concat_cols = [
        expr(f"listagg({name}) WITHIN GROUP (ORDER BY part)") for name in PACKED_DTYPES
    ]
    common_vectors = split_bags.filter("parts = 1").select(
        "conversation_id", *PACKED_DTYPES, "squares"
    )
    common_vectors = common_vectors.union(
        split_bags.filter("parts > 1")
        .groupBy("conversation_id")
        .agg(*concat_cols, F.sum("squares"))
    )

    # Every join has a strategy hint: Spark underestimates the size of materialized tables and would broadcast them.
    def join_labels(df: DataFrame) -> DataFrame:
        return (
            df
            if labels is None
            else df.join(labels.hint("shuffle_hash"), "conversation_id")
        )

    if dimensions == vocab_size:
        with CachedTable(
            join_labels(
                common_vectors.select(
                    "conversation_id", *PACKED_DTYPES, sqrt("squares").alias("length")
                )
            )
        ) as cached_vectors:
            yield kmeans.VectorSpace(cached_vectors, dimensions, None)
        return
    rare_weights = _partition_rare_terms(corpus.rare_weights(split_bags), corpus.size)
    rare_squares = rare_weights.select(
        "conversation_id", (col("weight") ** 2).alias("squares"), "slab"
    )
    vector_stats = rare_squares.union(
        split_bags.select("conversation_id", "squares", lit(None))
    ).groupBy("conversation_id")
    vector_stats = vector_stats.agg(
        sqrt(F.sum("squares")).alias("length"), collect_set("slab").alias("slabs")
    )
    vector_stats = materialize(
        join_labels(vector_stats).withColumn("row_no", monotonically_increasing_id())
    )
    norms = vector_stats.select("conversation_id", "row_no", "length").hint(
        "shuffle_hash"
    )
    rare_weights = salted_join(rare_weights, norms, "conversation_id", ["term"])
    normalized_weight = col("weight") / col("length")
    term_window = Window.partitionBy("slab").orderBy("term")
    dot_product_bound = (
        normalized_weight
        * F.sum(normalized_weight).over(
            term_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
    ).alias("reach")
    dim = (dense_rank().over(term_window) - 1).alias("dim")
    rare_weights = materialize(
        rare_weights.select(
            "slab", "row_no", dim, normalized_weight.alias("weight"), dot_product_bound
        )
    )
    row_bounds = rare_weights.groupBy("row_no").agg(F.sum("reach").alias("reach"))
    vector_stats = vector_stats.join(row_bounds.hint("merge"), "row_no", "left").fillna(
        {"reach": 0.0}
    )
    vectors = common_vectors.join(vector_stats.hint("shuffle_hash"), "conversation_id")
    rare_blocks = rare_weights.groupBy("slab").agg(
        sort_array(collect_list(struct("row_no", "dim", "weight"))).alias("own")
    )
    rare_blocks = rare_blocks.select(
        "slab", "own.row_no", "own.dim", "own.weight"
    ).toDF("slab", "row_nos", "dims", "weights")
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * (
        corpus.bags.agg(F.sum(size("counts"))).first()[0]
        // (num_cores * _WEIGHTS_PER_TASK)
        + 1
    )
    with kept_by(vectors, "row_no", num_tasks) as vectors, kept_by(
        rare_blocks, "slab", num_tasks
    ) as rare_blocks:
        yield kmeans.VectorSpace(
            CachedTable(vectors), dimensions, rare_blocks, num_tasks
        )


def _partition_rare_terms(weights: DataFrame, num_conversations: int) -> DataFrame:
    """Hash-partition rare term weights into slabs, returning ``conversation_id, term, weight, slab``.

    No rare term is frequent enough to skew a slab. About half of a vocabulary occurs in only one conversation. Each
    conversation's singleton terms are merged into one synthetic term with the same L2 norm, which preserves distances.
    """
    is_singleton = col("idf") > math.log((1 + num_conversations) / 2.5) + 1
    synthetic_term = concat(lit(" "), "conversation_id")
    norm = sqrt(F.sum(col("weight") ** 2))
    weights = materialize(
        weights.select(
            "conversation_id", "term", "weight", is_singleton.alias("is_own")
        )
    )
    merged_singletons = (
        weights.filter("is_own").groupBy("conversation_id").agg(synthetic_term, norm)
    )
    weights = weights.filter("NOT is_own").drop("is_own").union(merged_singletons)
    num_partitions = max(
        weights.count() // _SLAB_CELLS + 1,
        weights.sparkSession.sparkContext.defaultParallelism,
    )
    return weights.withColumn(
        "slab", pmod(xxhash64("term"), lit(num_partitions)).cast("int")
    )
