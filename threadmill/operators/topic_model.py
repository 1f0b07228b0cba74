"""Cluster centroids stored as a table with one row per term, to support a vocabulary of any size."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    sqrt,
    transform,
    when,
)

from threadmill.filesystem import Folder
from threadmill.functions.expressions import nested_literal
from threadmill.operators.kmeans import TIE_TOLERANCE
from threadmill.operators.tfidf import Corpus, join_terms, term_counts
from threadmill.scratch import materialize

# Bounds the row width, since each term stores one mean weight per cluster.
MAX_CLUSTERS = 1000

_TERMS_SCHEMA = "term string, idf double, means array<double>"


@dataclass(frozen=True)
class TopicModel:
    """Materialized ``terms`` with their ``idf`` and ``means``: one mean weight per cluster, in ``numbers`` order."""

    terms: DataFrame
    numbers: list[int]
    sizes: list[int]

    @classmethod
    def of_grouping(cls, corpus: Corpus, assignments: DataFrame) -> TopicModel:
        """Build a model from the centroid of each ``cluster_no``. Terms missing from a conversation count as zero."""
        return cls.of_weights(
            corpus.summed_weights(assignments, "cluster_no"),
            get_cluster_sizes(assignments),
        )

    @classmethod
    def of_weights(cls, weights: DataFrame, sizes: dict[int, int]) -> TopicModel:
        """Build a model from TF-IDF weights that already include their conversation's ``cluster_no``."""
        means = [
            F.sum(when(col("cluster_no") == cluster_no, col("weight")).otherwise(0))
            / size
            for cluster_no, size in sizes.items()
        ]
        terms = weights.groupBy("term", "idf").agg(
            array(*means).cast("array<double>").alias("means")
        )
        return cls(materialize(terms), list(sizes), list(sizes.values()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        metadata = json.loads(Folder(spark, path).read_text("clusters.json"))
        return cls(
            spark.read.schema(_TERMS_SCHEMA).parquet(f"{path}/terms"), **metadata
        )

    def save(self, path: str) -> None:
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        metadata_json = json.dumps({"numbers": self.numbers, "sizes": self.sizes})
        Folder(self.terms.sparkSession, path).write_text("clusters.json", metadata_json)

    def top_terms(self, limit: int = 5) -> DataFrame:
        """Return each cluster's highest-weighted terms, comparing weights to nine decimals and breaking ties by term."""
        cluster_idx = col("place")
        weights = self.terms.select(
            "term", posexplode("means").alias("place", "mean_weight")
        )
        # Spark applies the rank limit before the shuffle, so the window sees `limit` rows per task and cluster.
        rank_window = Window.partitionBy(cluster_idx).orderBy(
            F.round("mean_weight", 9).desc(), "term"
        )
        ranked_terms = weights.filter(col("mean_weight") > 0).withColumn(
            "term_rank", row_number().over(rank_window)
        )
        return ranked_terms.filter(col("term_rank") <= limit).select(
            nested_literal(self.numbers, "array<bigint>")[cluster_idx].alias(
                "cluster_no"
            ),
            col("term_rank").cast("bigint"),
            "term",
            "mean_weight",
            nested_literal(self.sizes, "array<bigint>")[cluster_idx].alias(
                "cluster_size"
            ),
        )

    def assign(self, messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
        """Assign each conversation to its nearest cluster and count its known and out-of-vocabulary terms."""
        counts = term_counts(messages, stop_words)
        return self.nearest(counts).select(
            "conversation_id", "known_terms", "unknown_terms", "cluster_no"
        )

    def nearest(self, counts: DataFrame) -> DataFrame:
        """Compute the squared ``distances`` to every centroid and the nearest ``cluster_no`` from term counts.

        A row with a null term is a placeholder that keeps its conversation in the output. Out-of-vocabulary terms are
        dropped before L2 normalization.
        """
        cluster_indices = range(len(self.numbers))
        raw_weight = col("term_count") * col("idf")
        centroid_sq_norms = self.terms.agg(
            array(*(F.sum(col("means")[idx] ** 2) for idx in cluster_indices))
        ).first()[0]

        def compute_squared_distance(idx: int) -> Column:
            dot_product = F.sum(raw_weight * col("means")[idx]) / sqrt(
                F.sum(raw_weight * raw_weight)
            )
            return greatest(
                coalesce(1 - 2 * dot_product, lit(0)) + (centroid_sq_norms[idx] or 0.0),
                lit(0),
            )

        distances = (
            join_terms(counts, self.terms, values_per_term=1 + len(cluster_indices))
            .groupBy("conversation_id")
            .agg(
                count("idf").alias("known_terms"),
                (count("term") - count("idf")).alias("unknown_terms"),
                array(*map(compute_squared_distance, cluster_indices))
                .cast("array<double>")
                .alias("distances"),
            )
        )
        is_nearest = transform(
            "distances",
            lambda distance: distance <= array_min("distances") + TIE_TOLERANCE,
        )
        cluster_no = get(
            nested_literal(self.numbers, "array<bigint>"),
            array_position(is_nearest, True).cast("int") - 1,
        )
        return distances.withColumn("cluster_no", cluster_no)


def get_cluster_sizes(assignments: DataFrame) -> dict[int, int]:
    """Return the size of each cluster, keyed by ``cluster_no`` in ascending order."""
    sizes = assignments.groupBy("cluster_no").count().take(MAX_CLUSTERS + 1)
    if len(sizes) > MAX_CLUSTERS:
        raise ValueError(f"The grouping has more than {MAX_CLUSTERS} clusters.")
    return dict(sorted(sizes))
