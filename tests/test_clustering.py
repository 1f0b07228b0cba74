import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import format_string

from tests.support.compare import assert_rows, collect_rows, get_shuffled_columns
from tests.support.plain_models import run_lloyd
from tests.support.quality import assert_good_clusters
from threadmill.operators import density, kmeans, tfidf, topics
from threadmill.operators.components import connected_components
from threadmill.operators.passes import CachedTable
from threadmill.operators.tfidf import Corpus
from threadmill.operators.topic_model import TopicModel
from threadmill.sources.tables import InputTables


@pytest.fixture(scope="module")
def corpus(spark, awkward):
    tables = InputTables(spark, awkward.folder)
    return Corpus.of(tables.messages, tables.stop_words)


def create_corpus(spark, texts):
    return Corpus.of(
        spark.createDataFrame(texts.items(), "conversation_id string, content string"),
        ["the"],
    )


def test_clustering_is_independent_of_broadcast_limit(corpus, awkward, monkeypatch):
    expected = collect_rows(topics.cluster_conversations(corpus))
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", 30 * 6)
    monkeypatch.setattr(topics, "_SLAB_CELLS", 30 * 100)
    assert_rows(assignments := topics.cluster_conversations(corpus), expected)
    rows = sorted(assignments.collect())
    distances = assert_good_clusters(
        awkward.chat, {row.conversation_id: row.cluster_no for row in rows}
    )
    assert [row.squared_distance for row in rows] == pytest.approx(distances, abs=1e-9)


def test_rare_term_iteration_shuffles_labels_and_dot_products_but_not_vectors(
    corpus, monkeypatch
):
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", 6)
    materialized = []
    original_materialize = kmeans.materialize
    monkeypatch.setattr(
        kmeans,
        "materialize",
        lambda df: materialized.append(df) or original_materialize(df),
    )
    with topics._build_vector_space(corpus, 2) as space:
        kmeans.fit_kmeans(space, [2], starts=1, seed=0, tolerance=1)
        shuffled_columns = get_shuffled_columns(materialized[-1])
    assert {"labels", "dots"} <= shuffled_columns and not {
        "dims",
        "weights",
    } & shuffled_columns


def test_tfidf_weights_are_independent_of_broadcast_limit(corpus, monkeypatch):
    expected = collect_rows(corpus.weights())
    monkeypatch.setattr(tfidf, "MAX_BROADCAST_TERMS", 20)
    assert_rows(corpus.weights(), expected)


@pytest.mark.parametrize(
    "budget", [kmeans.MAX_CENTRE_CELLS, 3], ids=["broadcast", "join"]
)
def test_reclustering_matches_lloyd_and_preserves_cluster_numbers(
    spark, corpus, awkward, monkeypatch, budget
):
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", budget)
    conv_ids = sorted(awkward.chat.by_id)
    initial_labels = np.array([4, 9, 20])[np.arange(len(conv_ids)) // 2 % 3]
    final_labels, _ = run_lloyd(awkward.chat.vectors(), initial_labels)
    previous = spark.createDataFrame(
        zip(conv_ids, initial_labels.tolist()),
        "conversation_id string, cluster_no bigint",
    )
    assert sorted(topics.recluster(corpus, previous).collect()) == list(
        zip(conv_ids, initial_labels, final_labels)
    )


def test_clustering_is_independent_of_partitioning(spark, corpus, awkward):
    tables = InputTables(spark, awkward.folder)
    repartitioned = Corpus.of(
        tables.messages.repartition(7, "content"), tables.stop_words
    )
    assert_rows(
        topics.cluster_conversations(repartitioned, k=6),
        collect_rows(topics.cluster_conversations(corpus, k=6)),
    )


def test_cluster_count_is_capped_at_distinct_vector_count(spark):
    assignments = topics.cluster_conversations(
        create_corpus(spark, {"a": "soup", "b": "the", "c": "soup soup", "d": "!"})
    )
    assert sorted(assignments.collect()) == [
        ("a", 0, 0),
        ("b", 1, 0),
        ("c", 0, 0),
        ("d", 1, 0),
    ]


def test_stop_word_corpus_yields_one_cluster_without_terms(spark):
    stop_word_corpus = create_corpus(spark, {"a": "the", "b": "x"})
    assignments = topics.cluster_conversations(stop_word_corpus)
    rows = topics.build_cluster_rows(
        assignments, TopicModel.of_grouping(stop_word_corpus, assignments)
    ).collect()
    assert sorted((row.cluster_id, row.cluster_summary) for row in rows) == [
        ("cluster-0-a", "Top terms: "),
        ("cluster-0-b", "Top terms: "),
    ]


def test_detects_small_distinct_topic_in_large_corpus(spark):
    common_expr = "array('gamma', repeat('alpha ', 10) || 'beta', repeat('alpha ', 11) || 'beta')[id % 3]"
    messages = spark.range(90_020).selectExpr(
        "string(id) AS conversation_id", f"if(id < 20, 'delta', {common_expr}) content"
    )
    assert (
        topics.cluster_conversations(Corpus.of(messages, []))
        .groupBy()
        .sum("squared_distance")
        .first()[0]
        < 1.26
    )


def test_warm_start_fallback_from_smaller_k_reduces_cost(spark):
    texts = [
        "red",
        "red red green",
        "green",
        "blue",
        "blue green",
        "tan",
        "tan tan red",
        "blue blue tan",
        "pink",
    ]
    small_corpus = create_corpus(
        spark, {f"c{i}": text for i, text in enumerate(texts + texts[:3] * 4)}
    )
    with topics._build_vector_space(small_corpus, 10) as space:
        [fit_k3] = kmeans.fit_kmeans(space, [3], starts=3, seed=0, tolerance=0)
        [fit_k5] = kmeans.iterate(
            space,
            kmeans._add_seeds(space, fit_k3.centres, 1, 5, seed=0),
            [5],
            1,
            tolerance=0,
        )
    assert fit_k5.cost < fit_k3.cost and np.count_nonzero(fit_k5.sizes) == 5


def test_cached_table_sums_arrays_of_any_shape_and_dtype(spark):
    def compute_stats(batch):
        ids = batch["id"].to_numpy()
        sparse_sums = np.bincount(ids * 40, ids / 2, minlength=40_000).reshape(8, -1)
        return [
            np.zeros(35),
            np.array(ids.sum()),
            np.zeros((0, 3)),
            sparse_sums,
            np.array([len(ids) << 40]),
        ]

    df = spark.range(1000, numPartitions=9)
    for total, expected in zip(
        CachedTable(df).total(compute_stats), compute_stats(df.toArrow()), strict=True
    ):
        np.testing.assert_array_equal(total, expected, strict=True)
    assert CachedTable(df.filter("id < 0")).total(compute_stats) == []


def cluster_dense_groups(spark, blob_specs, outliers, **kwargs):
    rng = np.random.default_rng(5)
    blobs = [
        rng.normal(size=32) + rng.normal(scale=std, size=(size, 32))
        for size, std in blob_specs
    ]
    vectors = np.vstack([*blobs, rng.normal(size=(outliers, 32))])
    table = pa.table(
        {"embedding_id": np.arange(len(vectors)), "embedding": vectors.tolist()}
    )
    embeddings = spark.createDataFrame(table).withColumn(
        "conversation_id", format_string("%06d", "embedding_id")
    )
    return np.array(
        [
            row.cluster_no
            for row in sorted(density.density_clusters(embeddings, **kwargs).collect())
        ]
    )


def test_clusters_larger_than_bucket_are_not_split_and_outliers_are_noise(
    spark, monkeypatch
):
    monkeypatch.setattr(density, "_MAX_PIECE_POINTS", 300)
    labels = cluster_dense_groups(
        spark, [(1500, 0.2), (900, 0), (450, 0.1)], outliers=150
    )
    assert labels.tolist() == np.repeat([0, 1, 2, None], [1500, 900, 450, 150]).tolist()


def test_doubling_dense_cluster_at_most_triples_comparisons(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_distances = density._distances

    def counting_distances(left, right):
        comparisons.add(len(left) * len(right))
        return original_distances(left, right)

    monkeypatch.setattr(density, "_MAX_PIECE_POINTS", 100)
    monkeypatch.setattr(density, "_distances", counting_distances)
    comparisons_per_run = []
    for size in (3000, 6000):
        assert (
            cluster_dense_groups(spark, [(size, 0.2)], outliers=100).tolist()
            == [0] * size + [None] * 100
        )
        comparisons_per_run.append(comparisons.value - sum(comparisons_per_run))
    assert (
        comparisons_per_run[1] < 3 * comparisons_per_run[0]
        and comparisons_per_run[1] < 6000**2 / 4
    )


def collect_density_clusters(spark, vectors):
    rows = [(i, f"{i:06}", vector) for i, vector in enumerate(vectors.tolist())]
    embeddings = spark.createDataFrame(
        rows, "embedding_id long, conversation_id string, embedding array<double>"
    )
    return sorted(density.density_clusters(embeddings).collect())


def test_detects_small_clusters_in_oversized_bucket(spark, monkeypatch):
    monkeypatch.setattr(density, "_MAX_PIECE_POINTS", 10)
    vectors = np.repeat(np.eye(20), 4, axis=0) + np.random.default_rng(0).normal(
        scale=0.01, size=(80, 20)
    )
    assignments = collect_density_clusters(spark, vectors)
    assert [(row.cluster_no, row.is_core) for row in assignments] == [
        (i // 4, True) for i in range(80)
    ]


def test_single_pair_of_neighbouring_core_points_merges_clusters(spark):
    # The radius equals 0.555 radians, so only the points at 0.5 and 1.0 connect the two dense regions.
    # The last two points are not core points.
    angles = np.array(
        [*np.linspace(0, 0.1, 80), 0.5, 1.0, *np.linspace(1.4, 1.5, 80), 2.0, 2.5, 4.0]
    )
    assignments = collect_density_clusters(
        spark, np.kron(np.eye(3), np.column_stack([np.cos(angles), np.sin(angles)]))
    )
    expected = [
        row
        for plane in range(3)
        for row in [(plane, True)] * 163 + [(plane, False), (None, False)]
    ]
    assert [(row.cluster_no, row.is_core) for row in assignments] == expected


def test_detects_many_small_clusters(spark):
    labels = cluster_dense_groups(spark, [(100, 0.15)] * 400, outliers=1000)
    by_blob = labels[:40_000].reshape(400, 100)
    assert (
        (by_blob == by_blob[:, :1]).all()
        and set(by_blob[:, 0]) == set(range(400))
        and set(labels[40_000:]) == {None}
    )


@pytest.mark.parametrize("at_once", [3, 10_000])
def test_connected_components_on_large_path_and_star_graphs(
    spark, set_conf, monkeypatch, at_once
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": at_once})
    monkeypatch.setattr("threadmill.operators.components._EDGES_AT_ONCE", at_once)
    path_nodes = np.random.default_rng(1).permutation(300).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (7, 7),
        (5000, None),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert dict(components.collect()) == dict.fromkeys(
        range(1, 300), 0
    ) | dict.fromkeys(range(1001, 2000), 1000)
