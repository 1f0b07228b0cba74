"""Predefined queries over a folder of tables: documents, benchmark, labels, pages, conversations and embeddings."""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    try_sum,
)

from threadmill.functions.expressions import create_literal_df
from threadmill.llm.centroid_clustering import cluster_vectors
from threadmill.llm.chat_formatting import audit_formatting, format_conversations
from threadmill.llm.collocations import mine_collocations
from threadmill.llm.decontamination import compute_benchmark_overlap
from threadmill.llm.html_extraction import extract_main_text
from threadmill.llm.mixing import MixtureConfig, plan_mixture
from threadmill.llm.near_duplicates import find_near_duplicate_classes
from threadmill.llm.quality import assess_quality
from threadmill.llm.substring_dedup import find_repeated_passages
from threadmill.llm.suffix_dedup import find_repeated_bytes
from threadmill.llm.token_counts import WordPieces, count_tokens
from threadmill.llm.toxicity import fit_toxicity, score_toxicity
from threadmill.llm.url_filters import RULE_SCHEMA, classify_urls
from threadmill.llm.urls import path_of
from threadmill.sources.tables import ensure_min_partitions

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE = MixtureConfig(
    weights=lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS)))
)
URL_RULES = [
    {"host": "com", "path": "/", "verdict": "allow"},
    {"host": "example.com", "path": "/en/", "verdict": "block"},
    {"host": "www.example.com", "path": "/en/", "verdict": "allow"},
    {"host": "net", "path": "/es/", "verdict": "block"},
    {"host": "net", "path": "/fr/", "verdict": "block"},
]
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_near_duplicate_classes(_read_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(ensure_min_partitions(read_table(spark, folder, "pages")))
    return texts.withColumn("n_chars", length("text").cast("long"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matching benchmark item ids."""
    overlap = compute_benchmark_overlap(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def formatted_conversations(
    spark: SparkSession, folder: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any ``extra_turns``, with the built-in template and return audit hashes."""
    turns = read_table(spark, folder, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return audit_formatting(
        format_conversations(
            turns if extra_turns is None else turns.unionByName(extra_turns)
        )
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page URL as allowed or blocked using ``URL_RULES``, falling back to host reputation.

    Pages are joined to document labels on the id at the end of the URL path. A page counts against its host's
    reputation if the document is labelled low quality or toxic.
    """
    pages = read_table(spark, folder, "pages")
    labels = read_table(spark, folder, "labels")
    doc_id = (
        regexp_extract(path_of(col("url")), r"/(\d+)(/|\.html)?\z", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    is_bad = ((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    outcomes = pages.select("url", doc_id).join(
        labels.select("doc_id", is_bad), "doc_id"
    )
    return classify_urls(
        pages, outcomes, create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = _read_documents(spark, folder)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def token_counts(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count tokens per document using ``vocabulary_path``, which defaults to a file in ``$TOKENIZER_DIR``."""
    if vocabulary_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a vocabulary file, or set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    vocabulary = WordPieces.read(
        Path(vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    return count_tokens(_read_documents(spark, folder), vocabulary)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return find_repeated_passages(_read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the mixture samples from each document, including repeated copies."""
    plan = plan_mixture(_read_documents(spark, folder), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    return assess_quality(_read_documents(spark, folder)).drop(
        "failed_lines", "clean_text"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return find_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return top collocations per language, with count ``a``, component counts ``l``, ``r`` and word total ``n``."""
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    return mine_collocations(_read_documents(spark, folder)).withColumnsRenamed(
        column_aliases
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid embedding's cluster, along with the cluster inertia, total inertia and centroid hash."""
    clustering = cluster_vectors(
        ensure_min_partitions(read_table(spark, folder, "embeddings"))
    )
    [inertia] = clustering.members.agg(try_sum("distance")).first()
    cluster_stats = clustering.centroids.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(inertia).cast("long").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    # Safe to broadcast: there are only 16 centroids.
    members = clustering.members.join(broadcast(cluster_stats), "cluster")
    return members.select("vec_id", "cluster", "distance", *cluster_stats.columns[1:])


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, folder, "documents"))
