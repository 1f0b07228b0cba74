"""Baseline predictors of a conversation's next artifact, next blocker and completion."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    inline,
    lit,
    min_by,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    when,
    zip_with,
)

from threadmill.filesystem import Folder
from threadmill.functions.expressions import nested_literal, create_literal_df, row_id
from threadmill.functions.text import sha256
from threadmill.operators.features import FEATURES
from threadmill.operators.logistic import fit_logistic
from threadmill.operators.skew import salted_join
from threadmill.schemas import TARGETS
from threadmill.scratch import materialize, scratch_scope
from threadmill.sources.labels import LABEL_COLUMNS

COMPLETION = "completion_likelihood"
# Default values for missing labels.
MISSING_LABELS = {
    "next_artifact": "unknown",
    "next_blocker": "unknown",
    "completion": 0,
}
# Confidence reported for each trained target, and placeholder values for untrained targets.
TRAINED_CONFIDENCE = {"next_artifact": 0.6, "next_blocker": 0.6, COMPLETION: 0.7}
UNTRAINED = "untrained"
UNTRAINED_LIKELIHOOD = 0.5
UNTRAINED_CONFIDENCE = 0.2
# Class names are stored in the model. A higher cardinality indicates that the labels are free text.
MAX_CLASSES = 20_000

_MODEL_FILE = "predictors.json"


def label_coverage(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify each conversation id in either table as ``ok``, ``conflict``, ``unlabelled`` or ``orphan``."""
    label_counts = (
        labels.filter(col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(
            count("*").alias("label_rows"),
            count_distinct(struct(*LABEL_COLUMNS)).alias("distinct_labels"),
        )
    )
    stored_ids = messages.select(
        "conversation_id", lit(True).alias("stored")
    ).distinct()
    status = (
        when(col("stored").isNull(), "orphan")
        .when(col("label_rows") == 0, "unlabelled")
        .when(col("distinct_labels") > 1, "conflict")
        .otherwise("ok")
    )
    return (
        label_counts.join(stored_ids, "conversation_id", "full")
        .fillna(0)
        .withColumn("status", status)
        .drop("stored")
    )


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join materialized ``features`` to all their label rows, keeping unlabelled conversations with default labels."""
    # Use a salted join plus an anti join, because a left join cannot split a skewed key on its right side. One id's
    # labels may all be identical, so the salt also includes the source partition id.
    labels = labels.select("conversation_id", *LABEL_COLUMNS)
    salt_by = [*LABEL_COLUMNS, spark_partition_id()]
    labelled = salted_join(labels, features, "conversation_id", salt_by).select(
        *features.columns, *LABEL_COLUMNS
    )
    unlabelled = features.join(
        labels.select("conversation_id").distinct(), "conversation_id", "left_anti"
    )
    return labelled.unionByName(unlabelled, allowMissingColumns=True).fillna(
        MISSING_LABELS
    )


@dataclass(frozen=True)
class Predictors:
    """Trained ``models``, stored per target and class as one weight for each of ``features`` plus an intercept.

    A target without a model is untrained and predicts placeholders. Scoring uses column expressions.
    """

    models: dict[str, dict[str, list[float]]] = field(default_factory=dict)
    features: Sequence[str] = FEATURES

    @classmethod
    @scratch_scope()
    def fit(
        cls, training_df: DataFrame, targets: Sequence[str] = TARGETS
    ) -> Predictors:
        """Train each of ``targets`` that has at least two classes in a :func:`training_set`."""
        df = materialize(
            training_df.select(
                *FEATURES, *(_true_class(name).alias(name) for name in targets)
            )
        )
        classes = {
            name: labels
            for name, labels in _collect_classes(df, targets).items()
            if len(labels) > 1
        }
        if not classes:
            return cls()
        class_indices = {
            name: array_position(nested_literal(labels, "array<string>"), col(name)) - 1
            for name, labels in classes.items()
        }
        class_counts = {name: len(labels) for name, labels in classes.items()}
        fitted = fit_logistic(df.withColumns(class_indices), FEATURES, class_counts)
        return cls(
            {
                name: dict(zip(classes[name], weights.tolist()))
                for name, weights in fitted.items()
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Predictors:
        return cls(**json.loads(Folder(spark, folder).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, folder).write_text(
            _MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    def predict(self, target: str) -> Column:
        """Return the most probable class or, for the completion target, the probability of completion."""
        if target not in self.models:
            return lit(UNTRAINED_LIKELIHOOD if target == COMPLETION else UNTRAINED)
        if target == COMPLETION:
            return 1 / (1 + exp(-self._score(lit(self.models[COMPLETION]["true"]))))
        classes = [
            {"name": name, "weights": weights}
            for name, weights in self.models[target].items()
        ]
        scored = transform(
            nested_literal(
                classes, "array<struct<name string, weights array<double>>>"
            ),
            lambda candidate: struct(
                (-self._score(candidate["weights"])).alias("deficit"),
                candidate["name"].alias("name"),
            ),
        )
        return array_min(scored)["name"]

    def provenance(self, target: str) -> list[Column]:
        """Return the ``model`` and ``confidence`` columns for a target's predictions."""
        is_trained = target in self.models
        model, confidence = (
            ("logreg", TRAINED_CONFIDENCE[target])
            if is_trained
            else ("rules", UNTRAINED_CONFIDENCE)
        )
        return [lit(model).alias("model"), lit(confidence).alias("confidence")]

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``next_artifact``, ``next_blocker`` and ``likelihood``."""
        scored = features.withColumns({name: self.predict(name) for name in TARGETS})
        return scored.withColumnRenamed(COMPLETION, "likelihood")

    def prediction_rows(self, features: DataFrame) -> DataFrame:
        """Return one prediction per conversation and target. Untrained predictors need only ``conversation_id``."""

        def build_row(target: str) -> Column:
            prediction = self.predict(target)
            if target == COMPLETION:
                note = [] if target in self.models else [lit(UNTRAINED).alias("note")]
                prediction = to_json(struct(prediction.alias("likelihood"), *note))
            return struct(
                lit(target).alias("target"),
                prediction.alias("prediction"),
                *self.provenance(target),
            )

        return features.select(
            "conversation_id", inline(array(*map(build_row, TARGETS)))
        ).select(
            row_id("conversation_id", "target").alias("prediction_id"),
            "conversation_id",
            "target",
            "prediction",
            "model",
            lit(list(self.features)).alias("features_used"),
            "confidence",
        )

    def completion_weights(self, spark: SparkSession) -> DataFrame:
        """Return the completion model's log-odds coefficients, or an empty DataFrame if it is untrained."""
        weights = zip(
            [*self.features, "intercept"],
            self.models.get(COMPLETION, {}).get("true", []),
        )
        rows = [{"feature": feature, "weight": weight} for feature, weight in weights]
        return create_literal_df(spark, rows, "feature string, weight double")

    def _score(self, weights: Column) -> Column:
        products = zip_with(
            weights,
            array(*self.features, lit(1.0)),
            lambda weight, value: weight * value,
        )
        return aggregate(products, lit(0.0), lambda total, product: total + product)


def evaluate_predictors(training_df: DataFrame) -> DataFrame:
    """Compare each target's accuracy on held-out conversations with a majority-class baseline.

    The test set is 3/16 of the conversations, selected by id hash so that no conversation appears in both splits.
    """
    is_test = col("held_out")
    is_train = ~col("held_out")
    df = training_df.withColumn(
        "held_out", substring(sha256(col("conversation_id")), 1, 1) < "3"
    )
    predictors = Predictors.fit(df.filter(is_train))

    def evaluate_target(target: str) -> Column:
        true_class = _true_class(target)
        prediction = predictors.predict(target)
        predicted_class = (
            (prediction > 0.5).cast("string") if target == COMPLETION else prediction
        )
        is_correct = (
            predicted_class == true_class if target in predictors.models else lit(None)
        )
        return struct(
            lit(target).alias("target"),
            true_class.alias("truth"),
            is_correct.cast("int").alias("hit"),
        )

    class_stats = (
        df.select(is_test, inline(array(*map(evaluate_target, TARGETS))))
        .groupBy("target", "truth")
        .agg(
            count_if(is_train).alias("trained"),
            count_if(is_test).alias("tested"),
            F.sum(when(is_test, col("hit"))).alias("hits"),
        )
    )
    majority_class_hits = min_by(
        "tested", when(col("trained") > 0, struct(-col("trained"), "truth"))
    )
    scores = class_stats.groupBy("target").agg(
        F.sum("trained").alias("train_rows"),
        F.sum("tested").alias("test_rows"),
        try_divide(majority_class_hits, F.sum("tested")).alias("baseline_accuracy"),
        try_divide(F.sum("hits"), F.sum("tested")).alias("accuracy"),
    )
    targets = create_literal_df(
        df.sparkSession, [{"target": name} for name in TARGETS], "target string"
    )
    return targets.join(scores, "target", "left").fillna(0, ["train_rows", "test_rows"])


def _true_class(target: str) -> Column:
    return (
        (col("completion") != 0).cast("string") if target == COMPLETION else col(target)
    )


def _collect_classes(df: DataFrame, targets: Sequence[str]) -> dict[str, list[str]]:
    class_rows = (
        df.unpivot([], list(targets), "target", "name").distinct().take(MAX_CLASSES + 1)
    )
    if len(class_rows) > MAX_CLASSES:
        raise ValueError(f"The labels hold more than {MAX_CLASSES} different classes.")
    return {
        target: sorted(row["name"] for row in class_rows if row["target"] == target)
        for target in targets
    }
