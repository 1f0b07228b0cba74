"""Queries for labels, training data and the three baseline predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.operators import predictors
from threadmill.operators.features import features_from_rules
from threadmill.operators.predictors import COMPLETION, Predictors
from threadmill.operators.recommend import recommend_next_steps
from threadmill.queries.ingest import feed_messages
from threadmill.scratch import materialize, create_scratch_folder
from threadmill.sources.labels import read_labels
from threadmill.sources.tables import InputTables


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Identify conversations with missing or conflicting labels, and labels with no matching conversation."""
    tables = InputTables(spark, folder)
    return predictors.label_coverage(tables.read("chat_messages"), _load_labels(tables))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predictors' training set of features joined with labels."""
    return _build_features_and_training_set(InputTables(spark, folder))[1]


def next_artifact(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the next artifact requested in each conversation."""
    return _predict_target(InputTables(spark, folder), "next_artifact", "prediction")


def next_blocker(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the next blocker in each conversation."""
    return _predict_target(InputTables(spark, folder), "next_blocker", "prediction")


def completion_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each conversation's probability of completion."""
    return _predict_target(InputTables(spark, folder), COMPLETION, "likelihood")


def trained_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the predictions table for the stored messages, training all three targets in shared passes."""
    features, training_rows = _build_features_and_training_set(
        InputTables(spark, folder)
    )
    return Predictors.fit(training_rows).prediction_rows(features)


def untrained_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder predictions for every conversation, as used before any labels exist."""
    conversations = (
        InputTables(spark, folder)
        .read("chat_messages")
        .select("conversation_id")
        .distinct()
    )
    return Predictors().prediction_rows(conversations)


def completion_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model weights that show each feature's effect on the odds of completion."""
    return Predictors.fit(training_set(spark, folder), [COMPLETION]).completion_weights(
        spark
    )


def held_out_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each predictor's accuracy on held-out conversations with a constant baseline."""
    return predictors.evaluate_predictors(training_set(spark, folder))


def new_conversation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the stored messages, save and reload the predictors, then score the feed's conversations."""
    tables = InputTables(spark, folder)
    model_path = create_scratch_folder(spark, "model")
    Predictors.fit(_build_features_and_training_set(tables)[1]).save(spark, model_path)
    scored = Predictors.load(spark, model_path).score(
        features_from_rules(feed_messages(spark, folder), tables.rules)
    )
    message_count = col("message_count").cast("bigint")
    return scored.select(
        "conversation_id", message_count, "next_artifact", "next_blocker", "likelihood"
    )


def next_step_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the step most reliably associated with completion, given each unfinished conversation's state."""
    tables = InputTables(spark, folder)
    return recommend_next_steps(tables.messages, tables.rules, _load_labels(tables))


def _load_labels(tables: InputTables) -> DataFrame:
    return read_labels(tables.spark, tables.path("conversation_labels"))


def _build_features_and_training_set(
    tables: InputTables,
) -> tuple[DataFrame, DataFrame]:
    features = materialize(features_from_rules(tables.messages, tables.rules))
    return features, predictors.training_set(features, _load_labels(tables))


def _predict_target(tables: InputTables, target: str, output_col: str) -> DataFrame:
    features, training_rows = _build_features_and_training_set(tables)
    model = Predictors.fit(training_rows, [target])
    return features.select(
        "conversation_id",
        model.predict(target).alias(output_col),
        *model.provenance(target),
    )
