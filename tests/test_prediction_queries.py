import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from tests.support.compare import assert_rows, assert_unique_text, collect_rows
from tests.support.expected import (
    fit_exact_model,
    build_feature_matrix,
    group_rows,
    is_success,
    filter_by_kind,
    get_true_class,
)
from tests.support.plain_ingest import sha256_hex
from tests.support.quality import (
    assert_good_prediction_rows,
    assert_good_predictions,
    assert_good_scores,
)
from threadmill.operators.features import FEATURES
from threadmill.operators.recommend import STEP_TYPES
from threadmill.queries import predictions
from threadmill.sources.labels import LABEL_COLUMNS


def test_label_coverage(spark, tables):
    labels = group_rows(tables.read("conversation_labels"), "conversation_id")
    expected = []
    for conversation_id in (labels.keys() | tables.chat.by_id.keys()) - {None}:
        distinct_count = len(group_rows(labels[conversation_id], *LABEL_COLUMNS))
        status = (
            {0: "unlabelled", 1: "ok"}.get(distinct_count, "conflict")
            if conversation_id in tables.chat.by_id
            else "orphan"
        )
        expected.append(
            {
                "conversation_id": conversation_id,
                "label_rows": len(labels[conversation_id]),
                "distinct_labels": distinct_count,
                "status": status,
            }
        )
    assert_rows(predictions.label_coverage(spark, tables.folder), expected)


def test_training_set(spark, tables):
    assert_rows(
        predictions.training_set(spark, tables.folder), tables.chat.training_set
    )


@pytest.mark.parametrize(
    ("query", "label", "confidence"),
    [
        (predictions.next_artifact, "next_artifact", 0.6),
        (predictions.next_blocker, "next_blocker", 0.6),
        (predictions.completion_likelihood, "completion", 0.7),
    ],
)
def test_single_target_predictions(spark, tables, query, label, confidence):
    rows = query(spark, tables.folder).collect()
    assert len(rows) == len(tables.chat.features)
    assert_good_predictions(
        tables.chat.training_set,
        label,
        tables.chat.features,
        dict(row[:2] for row in rows),
    )
    assert {row[2:] for row in rows} <= {("logreg", confidence)}


def test_trained_predictions(spark, tables):
    assert_good_prediction_rows(
        tables.chat, collect_rows(predictions.trained_predictions(spark, tables.folder))
    )


def test_untrained_predictions(spark, tables):
    placeholders = {"next_artifact": "untrained", "next_blocker": "untrained"}
    placeholders["completion_likelihood"] = '{"likelihood":0.5,"note":"untrained"}'
    expected = [
        {"conversation_id": conversation_id, "target": target, "prediction": prediction}
        | {"model": "rules", "features_used": list(FEATURES), "confidence": 0.2}
        for conversation_id in tables.chat.by_id
        for target, prediction in placeholders.items()
    ]
    predictions_df = predictions.untrained_predictions(spark, tables.folder)
    assert_rows(predictions_df, expected, ignore=["prediction_id"])
    assert_unique_text(predictions_df, "prediction_id")


def test_completion_weights_minimize_the_objective(spark, tables):
    weights = dict(predictions.completion_weights(spark, tables.folder).collect())
    if model := fit_exact_model(tables.chat.training_set, "completion"):
        weight_matrix = np.array(
            [[0.0] * 15, [weights.pop(name) for name in (*FEATURES, "intercept")]]
        )
        assert model.objective(weight_matrix) == pytest.approx(
            model.objective(model.weights), rel=1e-6
        )
    assert not weights


def test_held_out_accuracy(spark, tables):
    splits = group_rows(
        [
            row | {"test": sha256_hex(row["conversation_id"])[0] in "012"}
            for row in tables.chat.training_set
        ],
        "test",
    )
    train = splits[False]
    test = splits[True]
    expected = []
    for target, label in zip(
        ("next_artifact", "next_blocker", "completion_likelihood"), LABEL_COLUMNS
    ):
        class_counts = Counter(get_true_class(row, label) for row in train)
        y_true = [get_true_class(row, label) for row in test]
        row = {
            "target": target,
            "train_rows": len(train),
            "test_rows": len(test),
            "baseline_accuracy": None,
            "accuracy": None,
        }
        if train and test:
            row["baseline_accuracy"] = y_true.count(
                max(sorted(class_counts), key=class_counts.get)
            ) / len(test)
            model = fit_exact_model(train, label)
            row["accuracy"] = mean(
                (
                    model.classes[
                        model.probabilities(build_feature_matrix(test)).argmax(axis=1)
                    ]
                    == y_true
                ).tolist()
            )
        expected.append(row)
    assert_rows(predictions.held_out_accuracy(spark, tables.folder), expected)


def test_new_conversation_scores(spark, tables):
    scores_df = predictions.new_conversation_scores(spark, tables.folder)
    assert_rows(
        scores_df.select("conversation_id", "message_count"), tables.feed.summary
    )
    assert_good_scores(
        tables.chat.training_set, tables.feed.features, collect_rows(scores_df)
    )


def test_next_step_recommendations(spark, tables):
    completion_labels = [
        label
        for label in tables.read("conversation_labels")
        if label["completion"] is not None
    ]
    completed = {
        conversation_id: any(row["completion"] for row in rows)
        for conversation_id, rows in group_rows(
            completion_labels, "conversation_id"
        ).items()
    }

    def get_context_keys(artifact, blocker):
        return [
            ("artifact_and_blocker", artifact, blocker),
            ("blocker", blocker),
            ("any",),
        ]

    ids_by_context_and_step = defaultdict(lambda: defaultdict(set))
    unfinished = {}
    for conversation_id, timeline in tables.chat.timelines.items():
        artifact, blocker, succeeded = None, None, False
        for signals in timeline:
            signals_by_name = group_rows(signals, "kind", "signal_name")
            for request in signals_by_name["variable", "requested_artifact"][-1:]:
                artifact = request["var_value"]
            for step in filter_by_kind(signals, "event"):
                for context in get_context_keys(artifact, blocker):
                    if (
                        step["event_type"] in STEP_TYPES
                        and conversation_id in completed
                    ):
                        ids_by_context_and_step[context][
                            step["event_type"], step["label"]
                        ].add(conversation_id)
            if signals_by_name["event", "blocker"]:
                blocker, succeeded = (
                    signals_by_name["event", "blocker"][-1]["label"],
                    False,
                )
            elif any(map(is_success, signals)):
                blocker, succeeded = None, True
        if not completed.get(conversation_id, succeeded):
            unfinished[conversation_id] = artifact, blocker

    def rank_steps(context):
        candidates = []
        for (step_type, step_label), conversation_ids in sorted(
            ids_by_context_and_step[context].items()
        ):
            trials = len(conversation_ids)
            successes = sum(map(completed.get, conversation_ids))
            z = 1.96
            margin = z * math.sqrt(
                successes * (trials - successes) / trials**3 + z**2 / (4 * trials**2)
            )
            if successes >= (1 if context == ("any",) else 3):
                candidates.append(
                    {
                        "step_type": step_type,
                        "step_label": step_label,
                        "basis": context[0],
                        "similar_count": trials,
                    }
                    | {
                        "completed_count": successes,
                        "score": ((successes + z**2 / 2) / trials - margin)
                        / (1 + z**2 / trials),
                    }
                )
        return sorted(candidates, key=lambda candidate: -candidate["score"])

    expected = [
        {
            "conversation_id": conversation_id,
            "requested_artifact": artifact,
            "open_blocker": blocker,
        }
        | next(
            candidate
            for context in get_context_keys(artifact, blocker)
            for candidate in rank_steps(context)
        )
        for conversation_id, (artifact, blocker) in unfinished.items()
    ]
    assert_rows(predictions.next_step_recommendations(spark, tables.folder), expected)
