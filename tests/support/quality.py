"""Tolerance-based assertions for fitted clusters and predictions, whose exact values are unspecified."""

import json

import numpy as np

from tests.support.expected import fit_exact_model, build_feature_matrix, group_rows
from tests.support.plain_models import best_cost, group_means, squared_distances
from threadmill.operators.features import FEATURES


def assert_good_clusters(conversations, assignments):
    """Check clustering quality and return each conversation's squared distance to its centroid, in ID order.

    ``assignments`` maps each conversation ID to its cluster number.
    """
    assert sorted(assignments) == sorted(conversations.by_id)
    if not assignments:
        return []
    vectors = conversations.vectors()
    labels = np.array([assignments[conv_id] for conv_id in sorted(assignments)])
    k = min(3, len({row.tobytes() for row in vectors.astype("float32")}))
    assert list(dict.fromkeys(labels)) == list(range(k))
    distances = squared_distances(vectors, group_means(vectors, labels)[1])
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert assigned_distances.sum() <= 1.03 * best_cost(vectors, k) + 1e-9
    return list(assigned_distances)


def assert_good_cluster_rows(conversations, rows):
    assignments = {
        row["conversation_id"]: int(row["cluster_label"].removeprefix("cluster-"))
        for row in rows
    }
    assert len(rows) == len(assignments)
    assert_good_clusters(conversations, assignments)
    top_terms = group_rows(conversations.top_terms(assignments), "cluster_no")
    for row in rows:
        terms = ", ".join(
            term_row["term"]
            for term_row in top_terms[assignments[row["conversation_id"]]]
        )
        assert (row["centroid_repr"], row["cluster_summary"]) == (
            terms,
            f"Top terms: {terms}",
        )
        assert row["cluster_id"] == "{cluster_label}-{conversation_id}".format_map(row)
        assert (row["method"], row["confidence"]) == ("tfidf_kmeans", 0.5)


def assert_good_predictions(training_rows, label, features, predictions):
    """Check predictions against the reference model and return whether the target is trainable.

    ``predictions`` maps each conversation ID to its predicted class or likelihood.
    """
    assert sorted(predictions) == sorted(row["conversation_id"] for row in features)
    values = [predictions[row["conversation_id"]] for row in features]
    if (model := fit_exact_model(training_rows, label)) is None:
        assert set(values) <= {0.5 if label == "completion" else "untrained"}
        return False
    probs = model.probabilities(build_feature_matrix(features))
    if label == "completion":
        errors = np.abs(probs[:, 1] - values)
    else:
        class_indices = [list(model.classes).index(value) for value in values]
        errors = probs.max(axis=1) - probs[np.arange(len(values)), class_indices]
    assert np.count_nonzero(errors > 0.005) <= len(values) // 200
    return True


def assert_good_scores(training_rows, features, rows):
    """Check wide-format predictions, which have one column for each of the three targets."""
    for label in ("next_artifact", "next_blocker", "completion"):
        column = "likelihood" if label == "completion" else label
        assert_good_predictions(
            training_rows,
            label,
            features,
            {row["conversation_id"]: row[column] for row in rows},
        )


def assert_good_prediction_rows(conversations, rows):
    """Check the IDs, values and provenance of rows from the predictions table."""
    assert (
        len(rows)
        == len({row["prediction_id"] for row in rows})
        == 3 * len(conversations.by_id)
    )
    for target, target_rows in group_rows(rows, "target").items():
        label = target.removesuffix("_likelihood")
        predictions = {row["conversation_id"]: row["prediction"] for row in target_rows}
        if label == "completion":
            predictions = {
                conv_id: json.loads(text)["likelihood"]
                for conv_id, text in predictions.items()
            }
        trained = assert_good_predictions(
            conversations.training_set, label, conversations.features, predictions
        )
        provenance = (
            ("logreg", 0.7 if label == "completion" else 0.6)
            if trained
            else ("rules", 0.2)
        )
        assert {
            (row["model"], row["confidence"], *row["features_used"])
            for row in target_rows
        } == {(*provenance, *FEATURES)}
