"""Detect near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts and weight each shingle by TF-IDF over the distinct texts.
2. Keep texts whose fraction of weight shared with the rest of the corpus meets the threshold, since no others can
   match. Hash them with consistent weighted sampling into one LSH bucket per band.
3. Compare each bucket member with the bucket's most representative text (the pivot) by exact weighted Jaccard
   similarity. The connected components of the matches form classes. This resolves most buckets with one comparison
   per member.
4. Group buckets that still span multiple classes by their largest class. Compare the texts outside that class with
   every group member whose unique shingles do not rule out a match. This misses no match within a bucket and avoids
   pairwise comparisons within a large class.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.llm import text_blocks as tb
from threadmill.llm.documents import document_key, pack_rows, tie_breaker, unpack_rows
from threadmill.llm.shingles import Shingles, map_counted_shingles
from threadmill.llm.weighted_minhash import WeightedMinHash, intersection_weight
from threadmill.operators.components import connected_components
from threadmill.operators.skew import salted_join
from threadmill.scratch import discarding_shuffles, materialize, materialize_result

ColumnOrArray = Column | np.ndarray

_TEXT_ID_BYTES = 16
_TILE_SHINGLES, _TILE_TEXTS = 250_000, 128
_ROUNDING_TOLERANCE = 1e-9
_VECTORS_SCHEMA = pa.schema(
    {
        "text_id": pa.binary(),
        "weight": pa.float64(),
        "shared_share": pa.float64(),
        "size": pa.int64(),
        "buckets": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. Two texts match at a weighted Jaccard similarity of at least ``threshold``.

    A shingle's IDF (``rarity``) is ``1 + ln((1 + texts) / (1 + texts containing it))``, floored at ``rarity_floor``
    times the IDF of a unique shingle. Without the floor, similarity would drop as a text gains more near-duplicates.
    The default bands have a false negative rate of 1 in 20,000 at similarity 0.8, and practically zero at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rarity_floor: float = 0.6
    bands: int = 25
    band_size: int = 5
    seed: int = 0

    def rarity(self, text_counts: np.ndarray, texts: int) -> np.ndarray:
        unique_idf = 1 + np.log((1 + texts) / 2)
        return np.maximum(
            1 + np.log((1 + texts) / (1.0 + text_counts)),
            self.rarity_floor * unique_idf,
        )

    def reached(
        self, overlap: ColumnOrArray, weight: ColumnOrArray, other_weight: ColumnOrArray
    ) -> ColumnOrArray:
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
            weight + other_weight - overlap
        )


def find_near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for each input row of ``doc_id, text``.

    A class is a connected component of matching rows. Its ``class_id`` is its smallest ``doc_id``, or null if all its
    ids are null. Duplicate rows each count toward the class size. Words are case-insensitive runs of letters and digits
    from the full text. A text with no words matches only exact duplicates, and null text is treated as empty. Other
    columns are ignored, and empty input returns no rows.
    """
    return _assign_classes(docs, similarity).select(
        "key.doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per class from :func:`find_near_duplicate_classes`.

    The retained row's ``doc_id`` is the ``class_id``.
    """
    canonical_keys_df = (
        _assign_classes(docs, similarity)
        .where(col("key") == col("keeper"))
        .select("key")
    )
    canonical_df = pack_rows(docs, document_key()).join(
        canonical_keys_df, "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tie_breaker()))
    return unpack_rows(
        canonical_df.withColumn("repeat_no", row_number).where(col("repeat_no") == 1)
    )


def _assign_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` with the canonical key (``keeper``) and ``class_size`` of its class."""

    def build_assignments() -> DataFrame:
        text = coalesce("text", lit("")).alias("text")
        text_id = substring(unhex(sha2(text, 256)), 1, _TEXT_ID_BYTES).alias("text_id")
        keys_df = materialize(
            docs.select(document_key(), text_id, octet_length(text).alias("bytes"))
        )
        num_texts, total_bytes = (
            keys_df.select("text_id", "bytes")
            .distinct()
            .agg(count("*"), F.sum("bytes"))
            .first()
        )

        vectorize = partial(_build_vectors, similarity, num_texts)
        schema = from_arrow_schema(_VECTORS_SCHEMA)
        vectors_df = map_counted_shingles(
            docs.select(text),
            total_bytes or 0,
            similarity.shingle_words,
            vectorize,
            schema,
        )
        keys_df = materialize(
            _with_class(
                keys_df,
                _find_text_components(materialize(vectors_df), similarity),
                salt_by="key",
            )
        )

        canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
        classes_df = keys_df.groupBy("class").agg(
            canonical_key.alias("keeper"), count("*").alias("class_size")
        )
        return salted_join(keys_df, classes_df, "class", ["key"]).select(
            "key", "keeper", "class_size"
        )

    with discarding_shuffles(docs.sparkSession):
        return materialize_result(docs.sparkSession, build_assignments)


def _build_vectors(
    similarity: SimilarityConfig,
    corpus_texts: int,
    texts: pa.Array,
    shingles: Shingles,
    text_counts: np.ndarray,
) -> pa.Table:
    """Compute LSH buckets and sorted shared shingles for the texts in a block that could have a match."""
    weights = shingles.occurrences * similarity.rarity(text_counts, corpus_texts)
    is_shared = text_counts > 1
    shared_weights = np.bincount(shingles.owners, weights * is_shared, len(texts))
    unique_weights = np.bincount(shingles.owners, weights * ~is_shared, len(texts))
    is_candidate = (shared_weights > 0) & (
        shared_weights
        >= (similarity.threshold - _ROUNDING_TOLERANCE)
        * (shared_weights + unique_weights)
    )

    shingle_indices = np.flatnonzero(is_shared & is_candidate[shingles.owners])
    shingle_indices = shingle_indices[
        np.lexsort(
            [
                shingles.hashes[shingle_indices].view(np.int64),
                shingles.owners[shingle_indices],
            ]
        )
    ]
    hashes = shingles.hashes[shingle_indices]
    weights = weights[shingle_indices]
    text_indices, sizes = np.unique(
        shingles.owners[shingle_indices], return_counts=True
    )
    offsets = tb.lengths_to_offsets(sizes)
    text_ids = [
        hashlib.sha256(text.as_buffer()).digest()[:_TEXT_ID_BYTES]
        for text in texts.take(text_indices)
    ]

    minhash = WeightedMinHash(similarity.bands, similarity.band_size, similarity.seed)
    buckets = []
    for text_id, unique_weight, start, end in zip(
        text_ids, unique_weights[text_indices], offsets, offsets[1:]
    ):
        features = hashes[start:end]
        feature_weights = weights[start:end]
        if unique_weight:
            # Shingles unique to this text can never match, so collapse them into one feature with their total weight.
            features = np.append(features, np.frombuffer(text_id, "<u8", 1))
            feature_weights = np.append(feature_weights, unique_weight)
        buckets.append(minhash.band_keys(features, feature_weights).view(np.int64))

    total_weights = (shared_weights + unique_weights)[text_indices]
    vectors = [
        tb.to_list_array(offsets, hashes.view(np.int64)),
        tb.to_list_array(offsets, weights),
    ]
    return pa.table(
        [
            text_ids,
            total_weights,
            shared_weights[text_indices] / total_weights,
            sizes,
            buckets,
            *vectors,
        ],
        _VECTORS_SCHEMA,
    )


def _find_text_components(
    vectors_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components formed by matching texts within LSH buckets."""
    bucketed_df = vectors_df.select(
        explode("buckets").alias("bucket"), "text_id", "shared_share", "size"
    )
    pivot_id = F.max(struct("shared_share", "text_id"))["text_id"]
    pivots_df = (
        bucketed_df.groupBy("bucket")
        .agg(when(count("*") > 1, pivot_id).alias("pivot"))
        .dropna()
    )
    members = salted_join(bucketed_df, pivots_df, "bucket", ["text_id"]).drop(
        "shared_share"
    )
    members = materialize(members.where(col("text_id") != col("pivot")))

    classes_df = connected_components(
        _filter_similar_pairs(
            members.select("pivot", "text_id"), vectors_df, similarity
        )
    )
    unresolved_df = _find_unresolved_members(
        materialize(_with_class(members.drop("pivot"), classes_df, salt_by="bucket"))
    )
    cross_edges_df = materialize(
        _find_cross_class_edges(materialize(unresolved_df), vectors_df, similarity)
    )
    return (
        classes_df
        if cross_edges_df.isEmpty()
        else connected_components(classes_df.union(cross_edges_df))
    )


def _with_class(df: DataFrame, classes_df: DataFrame, salt_by: str) -> DataFrame:
    joined_df = salted_join(
        df, classes_df.toDF("text_id", "class"), "text_id", [salt_by], "left"
    )
    return joined_df.withColumn("class", coalesce("class", "text_id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple classes, keyed by each bucket's largest class (``main``)."""
    main_class = when(count("*") > 1, F.max(struct("count", "class"))["class"]).alias(
        "main"
    )
    mixed_buckets_df = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(main_class)
        .dropna()
    )
    return (
        salted_join(members, mixed_buckets_df, "bucket", ["text_id"])
        .select("main", "class", "text_id", "size")
        .distinct()
    )


def _find_cross_class_edges(
    candidates_df: DataFrame, vectors_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare texts outside each group's main class with all group members, using square tiles of bounded size."""
    is_outside_main = col("class") != col("main")
    candidates_df = _prune_by_upper_bound(candidates_df, vectors_df, similarity)
    effective_size = greatest(col("size"), lit(_TILE_SHINGLES // _TILE_TEXTS))
    grid_dims_df = candidates_df.groupBy("main").agg(
        ceil(F.sum(when(is_outside_main, effective_size)) / _TILE_SHINGLES).alias(
            "row"
        ),
        ceil(F.sum(effective_size) / _TILE_SHINGLES).alias("column"),
    )
    texts_df = salted_join(
        candidates_df, grid_dims_df.dropna(), "main", ["text_id"]
    ).join(vectors_df.drop("size"), "text_id")

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicated_axis: str
    ) -> GroupedData:
        hash_index = pmod(xxhash64("text_id"), col(hash_axis)).alias(hash_axis)
        replica_indices = explode(sequence(lit(0), col(replicated_axis) - 1)).alias(
            replicated_axis
        )
        tiled_df = df.select(
            "main",
            hash_index,
            replica_indices,
            "class",
            "weight",
            "shingles",
            "weights",
        )
        return tiled_df.toDF(*tiled_df.columns).groupBy("main", "row", "column")

    tiles = group_by_tile(texts_df.where(is_outside_main), "row", "column").cogroup(
        group_by_tile(texts_df, "column", "row")
    )
    return tiles.applyInArrow(
        lambda left, right: _spanning_links(left, right, similarity),
        "one binary, other binary",
    )


def _prune_by_upper_bound(
    candidates_df: DataFrame, vectors_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep candidates whose similarity upper bound meets the threshold.

    The bound assumes that all of a candidate's shared weight overlaps with the text that has the least unique weight in
    its group. This prunes, without any comparison, pages that share a template but have slightly too much unique text.
    """
    shared_weight = col("weight") * col("shared_share")
    weighted_df = materialize(
        candidates_df.join(
            vectors_df.select("text_id", "weight", "shared_share"), "text_id"
        )
    )
    min_unique_df = weighted_df.groupBy("main").agg(
        F.min(col("weight") - shared_weight).alias("least_unique")
    )
    can_match = similarity.reached(
        shared_weight, col("weight"), shared_weight + col("least_unique")
    )
    return materialize(
        salted_join(weighted_df, min_unique_df, "main", ["text_id"])
        .where(can_match)
        .select(candidates_df.columns)
    )


def _spanning_links(
    outsiders: pa.Table, members: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return the edges of a spanning forest over the classes connected by matching texts in one tile."""
    texts = pa.concat_tables([members, outsiders], promote_options="default")
    shingles = texts["shingles"].combine_chunks()
    weights = texts["weights"].combine_chunks().flatten().to_numpy()
    offsets = tb.lengths_to_offsets(shingles.value_lengths())
    shingle_ids = tb.group_by_key(shingles.flatten().to_numpy())[0]
    classes = texts["class"].combine_chunks().dictionary_encode()
    total_weights = texts["weight"].to_numpy()
    component_ids = classes.indices.to_numpy().copy()
    edges = []

    num_members = len(members)
    query_weights = np.zeros(len(shingle_ids))
    for query_idx in range(num_members, len(texts)):
        query_slice = slice(offsets[query_idx], offsets[query_idx + 1])
        query_weights[shingle_ids[query_slice]] = weights[query_slice]
        min_weights = np.minimum(
            query_weights[shingle_ids[: offsets[num_members]]],
            weights[: offsets[num_members]],
        )
        query_weights[shingle_ids[query_slice]] = 0
        is_match = similarity.reached(
            np.add.reduceat(min_weights, offsets[:num_members]),
            total_weights[query_idx],
            total_weights[:num_members],
        )
        for matched_id in np.setdiff1d(
            component_ids[:num_members][is_match], component_ids[query_idx]
        ):
            edges.append((component_ids[query_idx], matched_id))
            component_ids[component_ids == matched_id] = component_ids[query_idx]
    return pa.table(
        [
            classes.dictionary.take(endpoints)
            for endpoints in np.array(edges, int).reshape(-1, 2).T
        ],
        ["one", "other"],
    )


def _filter_similar_pairs(
    pairs_df: DataFrame, vectors_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the text id pairs that meet the similarity threshold."""
    pairs_df = materialize(pairs_df.toDF("one_id", "other_id").distinct())
    vectors_df = vectors_df.select("text_id", struct("weight", "shingles", "weights"))
    joined_df = pairs_df
    for side, other_side in ("one", "other"), ("other", "one"):
        join_key = f"{side}_id"
        joined_df = salted_join(
            joined_df,
            vectors_df.toDF(join_key, side),
            join_key,
            [f"{other_side}_id"],
            like=pairs_df,
        )
    overlap_udf = arrow_udf(_compute_weighted_overlaps, "double").asNondeterministic()
    joined_df = joined_df.withColumn(
        "overlap",
        overlap_udf("one.shingles", "one.weights", "other.shingles", "other.weights"),
    )
    is_match = similarity.reached(
        col("overlap"), col("one.weight"), col("other.weight")
    )
    return joined_df.where(is_match).select("one_id", "other_id")


def _compute_weighted_overlaps(
    shingles: pa.Array,
    weights: pa.Array,
    other_shingles: pa.Array,
    other_weights: pa.Array,
) -> pa.Array:
    pairs = zip(shingles, weights, other_shingles, other_weights)
    return pa.array(
        [
            intersection_weight(*(cell.values.to_numpy() for cell in pair))
            for pair in pairs
        ],
        pa.float64(),
    )
