"""Turn a table of raw documents into a training mix.

Each stage takes the previous stage's output and returns rows with the same columns. Cheap filters run first, so that
the stages that compare documents process less text, and mixing runs last, so that its budgets count only what is left.

Every stage reads texts of any length without truncation, passes extra columns through regardless of their names, and
returns no rows for empty input. A null ``doc_id`` sorts last, and ``n_chars`` is updated whenever a text changes.
Duplicate rows are treated as separate documents until the second stage deduplicates them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.mixing import mix_sources
from threadmill.llm.near_duplicates import drop_near_duplicates
from threadmill.llm.quality import filter_quality_documents
from threadmill.llm.queries import MIXTURE, read_table
from threadmill.llm.substring_dedup import remove_repeated_passages
from threadmill.scratch import materialize_result
from threadmill.sources.tables import ensure_min_partitions


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and documents that fail the quality rules. Null and empty texts fail as too short."""
    return filter_quality_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group. Identical rows are duplicates, as are null and empty texts."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Documents that become empty are dropped; texts that were already null or empty pass through.
    """
    return remove_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``. Null and empty texts pass through."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixture. Null is its own source, and a null text counts as zero words."""
    return mix_sources(docs, MIXTURE)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
