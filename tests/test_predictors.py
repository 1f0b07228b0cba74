import numpy as np
import pyarrow as pa
import pytest

from tests.support.plain_models import Logistic
from threadmill.operators import logistic
from threadmill.operators.features import FEATURES
from threadmill.operators.predictors import (
    Predictors,
    evaluate_predictors,
    training_set,
)
from threadmill.sources.labels import LABEL_SCHEMA


def compute_optimality_gap(spark, features, labels):
    feature_cols = [f"x{i}" for i in range(features.shape[1])]
    df = spark.createDataFrame(
        pa.table({**dict(zip(feature_cols, features.T)), "y": labels})
    )
    weights = logistic.fit_logistic(df, feature_cols, {"y": labels.max() + 1})["y"]
    reference_model = Logistic(features, labels)
    return (
        reference_model.objective(weights)
        / reference_model.objective(reference_model.weights)
        - 1
    )


def make_noisy_dataset(class_count):
    rng = np.random.default_rng(class_count)
    features = rng.poisson([3, 5, 800], size=(600, 3)).astype(float)
    scores = features[:, :2] @ rng.normal(
        scale=0.3, size=(2, class_count)
    ) + rng.gumbel(size=(600, class_count))
    return features, scores.argmax(axis=1)


@pytest.mark.parametrize("class_count", [2, 4])
def test_fit_converges_with_extreme_outlier(spark, class_count):
    features, labels = make_noisy_dataset(class_count)
    features[0] *= 1e6
    assert compute_optimality_gap(spark, features, labels) < 1e-6


def test_conjugate_gradient_converges_to_same_minimum(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_COUPLED_WEIGHTS", 8)
    features, labels = make_noisy_dataset(4)
    features[0] *= 1e6
    assert compute_optimality_gap(spark, features, labels) < 1e-6


def test_probabilities_match_exact_newton_with_150_classes_and_outlier(monkeypatch):
    features, labels = make_noisy_dataset(6)
    features[0] *= 1e6
    features, labels[-144:] = np.c_[features[:, 1:], np.ones(len(features))], np.arange(
        6, 150
    )

    def fit_predict_proba(coupled_classes, max_passes):
        monkeypatch.setattr(logistic, "MAX_COUPLED_WEIGHTS", 3 * coupled_classes)
        solver = logistic._minimize(150, 3)
        pass_result = None
        try:
            for _ in range(max_passes):
                pass_result = solver.send(pass_result)(features, labels)
        except StopIteration as exc:
            return np.exp(logistic._log_softmax(features @ exc.value.T))
        pytest.fail(f"A rank of {coupled_classes} needs more than {max_passes} passes.")

    expected = pytest.approx(fit_predict_proba(150, max_passes=40), abs=0.001)
    assert (
        fit_predict_proba(136, max_passes=100) == expected
        and fit_predict_proba(20, max_passes=160) == expected
    )


@pytest.fixture
def partly_labelled(spark):
    features_df = spark.createDataFrame(
        [("a", *[9.0] * 14), ("b", *[1.0] * 14)], ["conversation_id", *FEATURES]
    )
    return features_df, training_set(
        features_df, spark.createDataFrame([("a", "code", None, 0)], LABEL_SCHEMA)
    )


def test_targets_are_trained_or_skipped_independently_and_survive_save_and_load(
    spark, partly_labelled, tmp_path
):
    features_df, training_df = partly_labelled
    Predictors.fit(training_df).save(spark, str(tmp_path))
    scores_df = Predictors.load(spark, str(tmp_path)).score(features_df).drop(*FEATURES)
    assert sorted(scores_df.collect()) == [
        ("a", "code", "untrained", 0.5),
        ("b", "unknown", "untrained", 0.5),
    ]


def test_accuracy_is_null_without_held_out_rows(partly_labelled):
    assert [row[1:] for row in evaluate_predictors(partly_labelled[1]).collect()] == [
        (2, 0, None, None)
    ] * 3


def test_duplicate_labels_for_hot_key_are_spread_across_partitions(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    features_df = spark.createDataFrame(
        [("busy", 1), ("unlabelled", 2)], "conversation_id string, message_count long"
    )
    label_exprs = [
        "'busy' conversation_id",
        "'code' next_artifact",
        "'none' next_blocker",
        "1L completion",
    ]
    training_df = training_set(
        features_df, spark.range(0, 6400, numPartitions=32).selectExpr(*label_exprs)
    )
    partition_sizes = [
        row["count"]
        for row in training_df.selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 6401 and max(partition_sizes) < 3200
