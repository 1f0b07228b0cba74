"""Topic queries: TF-IDF vectors, k-means clustering and density-based clustering of embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import density, signal_stats, topics
from threadmill.operators.extraction import extract_events
from threadmill.operators.tfidf import Corpus
from threadmill.operators.topic_model import TopicModel
from threadmill.operators.validation import parse_valid_staged_rows
from threadmill.queries.ingest import feed_messages
from threadmill.schemas import CLUSTERS
from threadmill.scratch import create_scratch_folder
from threadmill.sources.tables import InputTables

EMBEDDING_SIZE = 64


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and TF-IDF weight of each term per conversation."""
    return (
        _build_corpus(InputTables(spark, folder))
        .weights()
        .select("conversation_id", "term", "term_count", "weight")
    )


def topic_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each conversation to one of three topics and include its squared distance to the centroid."""
    return topics.cluster_conversations(_build_corpus(InputTables(spark, folder)))


def cluster_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clusters table from the stored messages, with each conversation's topic label and top terms."""
    corpus = _build_corpus(InputTables(spark, folder))
    assignments = topics.cluster_conversations(corpus)
    return topics.build_cluster_rows(
        assignments, TopicModel.of_grouping(corpus, assignments)
    )


def cluster_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each top term per label in the valid cluster rows staged by other runs."""
    return topics.count_cluster_terms(
        parse_valid_staged_rows(
            InputTables(spark, folder).read("staged_rows"), CLUSTERS
        )
    )


def cluster_count_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clustering cost and cluster balance for k = 2, 3, 5 and 8."""
    return topics.compare_cluster_counts(_build_corpus(InputTables(spark, folder)))


def new_conversation_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model on the stored messages, save and reload it, then assign topics to the feed's conversations."""
    tables = InputTables(spark, folder)
    corpus = _build_corpus(tables)
    model_path = create_scratch_folder(spark, "model")
    TopicModel.of_grouping(corpus, topics.cluster_conversations(corpus)).save(
        model_path
    )
    return TopicModel.load(spark, model_path).assign(
        feed_messages(spark, folder), tables.stop_words
    )


def cluster_signal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the frequency of blockers, constraints, outcomes and other events across topics."""
    tables = InputTables(spark, folder)
    assignments = topics.cluster_conversations(_build_corpus(tables))
    return signal_stats.cluster_signal_profile(
        assignments, extract_events(tables.messages, tables.rules)
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run density-based clustering on the conversation embeddings, labelling outliers as noise."""
    embeddings = InputTables(spark, folder).read("conversation_embeddings")
    return density.density_clusters(embeddings, size=EMBEDDING_SIZE).drop("is_core")


def _build_corpus(tables: InputTables) -> Corpus:
    return Corpus.of(tables.messages, tables.stop_words)
