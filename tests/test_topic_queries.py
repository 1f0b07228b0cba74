from collections import Counter
from itertools import compress
from statistics import mode

import numpy as np
import pytest

from tests.support import get_data_folder
from tests.support.compare import assert_rows, collect_rows
from tests.support.expected import Tables, group_rows
from tests.support.plain_models import best_cost, dbscan, group_means, squared_distances
from tests.support.quality import assert_good_cluster_rows, assert_good_clusters
from threadmill.operators.density import density_clusters
from threadmill.queries import topics
from threadmill.schemas import EVENT_TYPES
from threadmill.sources.tables import InputTables


def collect_topic_assignments(spark, tables):
    return dict(
        sorted(
            row[:2] for row in topics.topic_assignments(spark, tables.folder).collect()
        )
    )


def test_tfidf_weights(spark, tables):
    expected = [
        {
            "conversation_id": conv_id,
            "term": term,
            "term_count": tables.chat.term_counts[conv_id][term],
            "weight": w,
        }
        for conv_id, weights in tables.chat.weights(tables.chat.idf).items()
        for term, w in weights.items()
    ]
    assert_rows(topics.tfidf_weights(spark, tables.folder), expected)


def test_topic_assignments(spark, tables):
    rows = sorted(topics.topic_assignments(spark, tables.folder).collect())
    distances = assert_good_clusters(
        tables.chat, {row.conversation_id: row.cluster_no for row in rows}
    )
    assert [row.squared_distance for row in rows] == pytest.approx(distances, abs=1e-9)


def test_cluster_rows(spark, tables):
    assert_good_cluster_rows(
        tables.chat, collect_rows(topics.cluster_rows(spark, tables.folder))
    )


def test_cluster_term_counts(spark, tables):
    rows = tables.staged_clusters
    counts = Counter(
        (row["cluster_label"], term)
        for row in rows
        for term in row["centroid_repr"].split(", ")
    )
    expected = [
        {"cluster_label": label, "term": term, "term_count": count}
        for (label, term), count in counts.items()
    ]
    assert_rows(topics.cluster_term_counts(spark, tables.folder), expected)


def test_cluster_count_comparison(spark, tables):
    rows = sorted(topics.cluster_count_comparison(spark, tables.folder).collect())
    vectors = tables.chat.vectors()
    assert [row.k for row in rows] == [k for k in (2, 3, 5, 8) if k <= len(vectors)]
    assert [row.cost for row in rows] == sorted(
        (row.cost for row in rows), reverse=True
    )
    for row in rows:
        assert row.cost == pytest.approx(best_cost(vectors, row.k), rel=0.05)
        assert (
            1
            <= row.smallest_size
            <= row.largest_size
            <= row.conversation_count
            <= row.k * row.largest_size
        )
        assert row.conversation_count == len(vectors)


def test_new_conversation_topics(spark, tables):
    idf, expected = tables.chat.idf, []
    if tables.feed.messages:
        _, means = group_means(
            tables.chat.vectors(),
            np.array(list(collect_topic_assignments(spark, tables).values())),
        )
        nearest_clusters = squared_distances(tables.feed.vectors(idf), means).argmin(
            axis=1
        )
        expected = [
            {"conversation_id": conv_id, "cluster_no": cluster_no}
            | {
                "known_terms": len(terms.keys() & idf),
                "unknown_terms": len(terms.keys() - idf.keys()),
            }
            for (conv_id, terms), cluster_no in zip(
                tables.feed.term_counts.items(), nearest_clusters
            )
        ]
    assert_rows(topics.new_conversation_topics(spark, tables.folder), expected)


def test_cluster_signal_profile(spark, tables):
    assignments = collect_topic_assignments(spark, tables)
    clustered_events = [
        event | {"cluster_no": assignments[event["conversation_id"]]}
        for event in tables.chat.events
    ]
    groups = group_rows(clustered_events, "cluster_no", "event_type")
    expected = [
        {
            "cluster_no": cluster,
            "event_type": name,
            "cluster_size": size,
            "event_count": len(groups[cluster, name]),
        }
        | {
            "conversation_count": len(
                group_rows(groups[cluster, name], "conversation_id")
            )
        }
        for cluster, size in Counter(assignments.values()).items()
        for name in EVENT_TYPES
    ]
    assert_rows(topics.cluster_signal_profile(spark, tables.folder), expected)


def get_latest_embeddings(tables):
    """Return the ID and unit vector of each conversation's latest valid embedding."""
    rows = sorted(
        tables.read("conversation_embeddings"), key=lambda row: row["embedding_id"]
    )
    dim = mode([len(row["embedding"] or []) for row in rows] or [1])
    latest = {
        row["conversation_id"]: (row["embedding_id"], vector / np.linalg.norm(vector))
        for row in rows
        if len(vector := np.array(row["embedding"] or [], float)) == dim
        and 0 < np.linalg.norm(vector) < np.inf
    }
    ids = dict.fromkeys(row["conversation_id"] for row in rows) | {
        key: emb_id for key, (emb_id, _) in latest.items()
    }
    return (
        ids,
        list(latest),
        np.reshape([vector for _, vector in latest.values()], (-1, dim)),
    )


def test_density_clusters_match_brute_force_dbscan(spark, tables):
    embedding_ids, conv_ids, unit_vectors = get_latest_embeddings(tables)
    labels, is_core = dbscan(unit_vectors, radius=0.15, min_points=4)
    groups = sorted(
        sorted(compress(conv_ids, labels == label)) for label in set(labels) - {-1}
    )
    clusters = {key: i for i, group in enumerate(groups) for key in group}
    core_ids = set(compress(conv_ids, is_core))
    expected = [
        {
            "conversation_id": key,
            "embedding_id": emb_id,
            "cluster_no": clusters.get(key),
            "is_core": key in core_ids,
        }
        for key, emb_id in embedding_ids.items()
    ]
    assert_rows(
        density_clusters(
            InputTables(spark, tables.folder).read("conversation_embeddings")
        ),
        expected,
    )


def test_projected_embedding_clusters_approximate_exact_dbscan(spark):
    embedding_ids, conv_ids, unit_vectors = get_latest_embeddings(
        Tables(folder := get_data_folder("sf0.1"))
    )
    labels, _ = dbscan(unit_vectors, radius=0.15, min_points=4)
    actual = {
        row["conversation_id"]: row
        for row in collect_rows(topics.embedding_clusters(spark, folder))
    }
    assert {key: row["embedding_id"] for key, row in actual.items()} == embedding_ids
    pairs = Counter(
        (label, c)
        for key, label in zip(conv_ids, labels)
        if (c := actual[key]["cluster_no"]) is not None
    )
    assert len(pairs) == len({c for _, c in pairs}) and all(
        label != -1 for label, _ in pairs
    )
    max_overlap_by_label = {
        label: count for (label, _), count in reversed(pairs.most_common())
    }
    assert sum(max_overlap_by_label.values()) >= 0.99 * np.count_nonzero(labels != -1)
