"""Scalability tests for shuffles, memory use and data collected to the driver. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support.compare import (
    assert_rows,
    get_final_plan,
    collect_rows,
    get_shuffled_columns,
)
from threadmill import scratch
from threadmill.operators import density, kmeans, passes, tfidf, topics
from threadmill.operators.tfidf import Corpus
from threadmill.operators.topic_model import TopicModel
from threadmill.sinks.reports import read_markdown


def test_small_reports_are_read_into_few_partitions_without_shuffling_lines(
    spark, tmp_path
):
    texts = {f"{i}.md": f"# {i}\r\n\né" for i in range(300)} | {
        "long.md": ("x" * 999 + "\n") * 2500
    }
    for name, text in (texts | {"empty.md": "", "other.txt": "no report"}).items():
        (tmp_path / name).write_bytes(text.encode())
    lines = read_markdown(spark, str(tmp_path))
    expected = [
        (name, *line)
        for name, text in texts.items()
        for line in enumerate(text.removesuffix("\n").split("\n"))
    ]
    assert sorted(lines.collect()) == sorted(expected)
    assert get_shuffled_columns(lines) == {"path"}
    assert lines.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def corpus_with_rare_terms(spark, num_conversations, num_rare_terms):
    """Build a three-topic corpus where each conversation shares ``num_rare_terms`` rare terms with one other."""
    rare_expr = f"array_join(transform(sequence(1, {num_rare_terms}), n -> concat('w', id div 2, '_', n)), ' ')"
    content_expr = f"repeat(concat('topic', id % 3, ' '), 40 + int(id % 7)) || {rare_expr} AS content"
    return Corpus.of(
        spark.range(num_conversations).selectExpr(
            "string(id) AS conversation_id", content_expr
        ),
        [],
    )


def test_skips_rare_term_dot_products_when_common_terms_determine_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", 18)
    corpus = corpus_with_rare_terms(spark, 300, 3)
    labels = corpus.conversations.withColumn(
        "label", col("conversation_id").cast("bigint") % 3
    )
    with topics._build_vector_space(corpus, 3, labels) as space:
        assert kmeans.compute_centres_from_labels(space, 3).rare.count() == 0


def test_cluster_count_comparison_is_unchanged_when_rare_terms_are_not_broadcast(
    spark, monkeypatch
):
    documents = np.random.default_rng(0).zipf(1.3, (40, 8)) % 60
    rows = [
        (str(i), " ".join(f"w{term_id}" for term_id in term_ids))
        for i, term_ids in enumerate(documents)
    ]
    corpus = Corpus.of(
        spark.createDataFrame(rows, "conversation_id string, content string"), []
    )
    expected = collect_rows(topics.compare_cluster_counts(corpus, (2, 3), starts=3))
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", 15 * 8)
    monkeypatch.setattr(topics, "_SLAB_CELLS", 20)
    assert_rows(topics.compare_cluster_counts(corpus, (2, 3), starts=3), expected)


@pytest.fixture
def received(monkeypatch):
    """Record the number of bytes collected to the driver by each pass over the vectors."""
    sizes, original_from_rows = [], passes._from_rows
    monkeypatch.setattr(
        passes,
        "_from_rows",
        lambda rows: sizes.append(rows.nbytes) or original_from_rows(rows),
    )
    return sizes


def test_clustering_large_vocabulary_collects_about_one_megabyte_per_iteration(
    spark, received
):
    assignments = topics.cluster_conversations(
        corpus_with_rare_terms(spark, 1800, 40)
    ).collect()
    assert len(assignments) == 1800 and all(
        row.cluster_no == int(row.conversation_id) % 3 for row in assignments
    )
    assert max(received) < 1.2e6


def test_reclustering_large_vocabulary_collects_only_common_terms(spark, received):
    corpus = corpus_with_rare_terms(spark, 1800, 40)
    previous = corpus.conversations.withColumn(
        "cluster_no", col("conversation_id").cast("bigint") % 3
    )
    assert (
        topics.recluster(corpus, previous)
        .filter("cluster_no = previous_cluster")
        .count()
        == 1800
    )
    assert max(received) < 1.2e5


def test_peak_memory_for_long_vectors_stays_below_batch_size():
    num_rows, num_terms = 4000, 500
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_terms
    weights = np.random.default_rng(0).random((num_rows, num_terms))
    flat_columns = {
        "dims": np.tile(np.arange(num_terms, dtype=np.int32), num_rows),
        "weights": weights.ravel(),
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    batch = pa.record_batch({"length": np.full(num_rows, 2.0), **list_columns})
    labels = np.arange(num_rows)[None] % 2
    tracemalloc.start()
    sums = kmeans._sum_vectors_by_cluster(batch, labels, (2, num_terms))
    kmeans._distances(sums, np.ones(2), batch)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(
        sums, [weights[::2].sum(axis=0) / 2, weights[1::2].sum(axis=0) / 2]
    )
    assert peak < batch.nbytes


def test_weight_normalization_avoids_broadcast_and_sort_merge_join(spark):
    plan = get_final_plan(corpus_with_rare_terms(spark, 30, 3).weights())
    assert "BroadcastExchange" not in plan and "SortMergeJoin" not in plan


def test_density_clustering_sends_each_vector_to_its_bucket_once(spark, monkeypatch):
    vectors_sent = spark.sparkContext.accumulator(0)
    original_compared = density._compared
    monkeypatch.setattr(
        density,
        "_compared",
        lambda tile: vectors_sent.add(len(tile)) or original_compared(tile),
    )
    vectors = np.repeat(np.eye(10), 6, axis=0) + np.random.default_rng(0).normal(
        scale=0.01, size=(60, 10)
    )
    rows = [(i, f"{i:02}", vector) for i, vector in enumerate(vectors.tolist())]
    embeddings = spark.createDataFrame(
        rows, "embedding_id long, conversation_id string, embedding array<double>"
    )
    assignments = sorted(density.density_clusters(embeddings).collect())
    assert [row.cluster_no for row in assignments] == [i // 6 for i in range(60)]
    assert vectors_sent.value == 60


@pytest.fixture
def stored(monkeypatch):
    """Record every DataFrame that is materialized as an intermediate table."""
    dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df, path: dfs.append(df) or original_store(df, path)
    )
    return dfs


def count_broadcasts(dfs):
    return sum(get_final_plan(df).count("BroadcastExchange") for df in dfs)


def assign_clusters_by_topic(corpus):
    return corpus.conversations.withColumn(
        "cluster_no", col("conversation_id").cast("bigint") % 3
    )


def test_topic_model_is_built_without_broadcasting_vocabulary(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(tfidf, "_TERMS_IN_TASKS", 5, raising=False)
    corpus = corpus_with_rare_terms(spark, 30, 3)
    expected = TopicModel.of_weights(
        corpus.weights(assign_clusters_by_topic(corpus)), {0: 10, 1: 10, 2: 10}
    )
    stored.clear()
    assert_rows(
        TopicModel.of_grouping(corpus, assign_clusters_by_topic(corpus)).top_terms(99),
        collect_rows(expected.top_terms(99)),
    )
    assert count_broadcasts(stored) == 0


def test_vectors_are_built_without_broadcasting_any_table(spark, stored, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", 18)
    corpus = corpus_with_rare_terms(spark, 30, 3)
    stored.clear()
    with topics._build_vector_space(corpus, 3) as space:
        assert count_broadcasts([*stored, space.common.rows]) == 0


def test_clustering_is_independent_of_bag_size(spark, monkeypatch):
    expected = collect_rows(
        topics.cluster_conversations(corpus_with_rare_terms(spark, 30, 20), starts=2)
    )
    monkeypatch.setattr("threadmill.operators.bags._BAG_BYTES", 50)
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", 6 * 200)
    assert_rows(
        topics.cluster_conversations(corpus_with_rare_terms(spark, 30, 20), starts=2),
        expected,
    )


def test_reclustering_does_not_broadcast_old_or_new_assignments(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", 18)
    corpus = corpus_with_rare_terms(spark, 30, 3)
    stored.clear()
    assignments = topics.recluster(corpus, assign_clusters_by_topic(corpus))
    assert sorted(assignments.collect()) == sorted(
        (str(i), i % 3, i % 3) for i in range(30)
    )
    assert count_broadcasts([*stored, assignments]) == 0


def test_new_messages_are_evaluated_once_when_model_exceeds_broadcast_limit(
    spark, monkeypatch
):
    corpus = corpus_with_rare_terms(spark, 30, 3)
    rows_evaluated = spark.sparkContext.accumulator(0)
    model = TopicModel.of_grouping(corpus, assign_clusters_by_topic(corpus))
    monkeypatch.setattr(tfidf, "MAX_BROADCAST_TERMS", 20)
    texts = [("a", "topic1 w0_1 unseen"), ("a", "topic1"), ("b", "topic2"), ("c", "?")]
    messages = spark.createDataFrame(texts, "conversation_id string, content string")
    messages = messages.mapInArrow(
        lambda batches: (rows_evaluated.add(len(batch)) or batch for batch in batches),
        messages.schema,
    )
    first, second, without_terms = sorted(model.assign(messages, []).collect())
    assert [first, second, without_terms[:3]] == [
        ("a", 2, 1, 1),
        ("b", 1, 0, 2),
        ("c", 0, 0),
    ]
    assert rows_evaluated.value == len(texts)


def test_finds_ambiguous_centroids_without_recomputing_dot_products():
    batch = pa.record_batch({"reach": [0.0, 1.0, 1.0]})
    distances = np.array([[0.5, 0.5, 0.5], [0.6, 0.6, 0.8]])
    is_ambiguous = kmeans._find_ambiguous_centres(
        np.array([0, 2]), np.array([10, 10]), np.zeros(2), batch, distances
    )
    assert is_ambiguous.tolist() == [[False, True, False]] * 2


def test_clustering_does_not_materialize_a_row_per_common_term_occurrence(
    spark, stored
):
    corpus = corpus_with_rare_terms(spark, 30, 20)
    TopicModel.of_grouping(corpus, topics.cluster_conversations(corpus, starts=1))
    assert max(df.count() for df in stored) == corpus.vocabulary.count()
