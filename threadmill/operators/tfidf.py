"""TF-IDF vectors for conversations, computed from materialized bag-of-words counts.

There is no vocabulary limit. Long conversations span multiple bags, so they are never assembled into a single row.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    log,
    sequence,
    sqrt,
)

from threadmill.functions.expressions import create_literal_df
from threadmill.operators.bags import (
    explode_bags,
    vectorize_common_terms,
    build_term_bags,
)
from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize

MAX_BROADCAST_TERMS = 1_000_000
TERM_FREQUENCY_ORDER = ("idf", "term")

# Enough terms to cover most counts and all skewed keys, but few enough to serialize with each task.
_TERMS_IN_TASKS = 1 << 14


@dataclass(frozen=True)
class Corpus:
    """Materialized ``bags`` of term counts and their ``vocabulary``. ``size`` includes conversations with no terms."""

    conversations: DataFrame
    size: int
    bags: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of(cls, messages: DataFrame, stop_words: Sequence[str]) -> Corpus:
        bags = materialize(build_term_bags(messages, stop_words))
        conversations = bags.filter(col("part") == 0).select("conversation_id")
        size = conversations.count()
        document_terms = bags.select(explode("terms").alias("term"))
        idf = log((1 + size) / (1 + count("*"))) + 1
        return cls(
            conversations,
            size,
            bags,
            materialize(document_terms.groupBy("term").agg(idf.alias("idf"))),
        )

    @property
    def counts(self) -> DataFrame:
        """One ``conversation_id, term, term_count`` row per conversation and term."""
        return explode_bags(self.bags)

    def split(self, dimensions: int) -> DataFrame:
        """Move the ``dimensions`` most common terms from the bags into vectors; see :func:`vectorize_common_terms`."""
        return vectorize_common_terms(
            self.bags,
            self.vocabulary.orderBy(*TERM_FREQUENCY_ORDER).limit(dimensions).toArrow(),
        )

    def rare_weights(self, split_bags: DataFrame) -> DataFrame:
        """Return the term counts left by a materialized :meth:`split`, with ``idf`` and unnormalized ``weight``."""
        rare_terms = explode_bags(
            split_bags.select("conversation_id", "terms", "counts")
        ).join(self.vocabulary.hint("merge"), "term")
        return rare_terms.withColumn("weight", col("term_count") * col("idf"))

    def summed_weights(self, groups: DataFrame, key: str) -> DataFrame:
        """Return each term's ``idf`` and its L2-normalized ``weight`` summed over conversations with the same ``key``.

        Counts are normalized and aggregated first, so only the sums are joined to the vocabulary, which stays on the
        executors.
        """
        split_bags = self.split(_TERMS_IN_TASKS).select(
            "conversation_id", "parts", "squares", "terms", "counts"
        )
        split_bags = materialize(split_bags)
        squared_weight = (col("weight") ** 2).alias("squares")
        rare_squares = self.rare_weights(split_bags).select(
            "conversation_id", lit(None), squared_weight
        )
        norms = (
            split_bags.drop("terms", "counts")
            .union(rare_squares)
            .groupBy("conversation_id")
        )
        norms = norms.agg(
            F.max("parts").alias("parts"), sqrt(F.sum("squares")).alias("length")
        )
        part = explode(sequence(lit(0), col("parts") - 1)).alias("part")
        members = norms.join(
            groups.select("conversation_id", key).hint("merge"), "conversation_id"
        )
        members = members.select("conversation_id", part, key, "length").hint(
            "shuffle_hash"
        )
        counts = explode_bags(self.bags.join(members, ["conversation_id", "part"]))
        sums = counts.groupBy(key, "term").agg(
            F.sum(col("term_count") / col("length")).alias("weight")
        )
        return sums.join(self.vocabulary.hint("merge"), "term").withColumn(
            "weight", col("weight") * col("idf")
        )

    def weights(self, conversation_attrs: DataFrame | None = None) -> DataFrame:
        """Return the term counts with their ``idf`` and TF-IDF ``weight``, L2-normalized per conversation.

        The columns of ``conversation_attrs`` are added in the same join as the norms.
        """
        raw_weight = col("term_count") * col("idf")
        counts_with_idf = materialize(join_terms(self.counts, self.vocabulary))
        norms = counts_with_idf.groupBy("conversation_id").agg(
            sqrt(F.sum(raw_weight * raw_weight)).alias("length")
        )
        if conversation_attrs is not None:
            norms = norms.join(conversation_attrs, "conversation_id")
        # Without the hint, Spark would underestimate the materialized weights and broadcast them, or else sort them all.
        norms = norms.hint("shuffle_hash")
        counts_with_norms = salted_join(
            counts_with_idf,
            norms,
            "conversation_id",
            salt_by=["term"],
            like=self.counts,
        )
        return counts_with_norms.withColumn("weight", raw_weight / col("length")).drop(
            "length"
        )


def join_terms(
    counts: DataFrame, vocabulary: DataFrame, values_per_term: int = 1
) -> DataFrame:
    """Left join ``counts`` to a materialized ``vocabulary`` of any size.

    A bounded number of the most common terms is broadcast. They cover most rows and all skewed keys, so the shuffle
    for the remaining terms is small and balanced.
    """
    broadcast_limit = MAX_BROADCAST_TERMS // values_per_term
    if vocabulary.count() <= broadcast_limit:
        return counts.join(broadcast(vocabulary), "term", "left")
    idf_values, terms_per_idf = zip(
        *vocabulary.groupBy("idf").count().orderBy("idf").take(broadcast_limit + 1)
    )
    common_terms = vocabulary.filter(
        col("idf")
        < idf_values[bisect_right(list(accumulate(terms_per_idf)), broadcast_limit)]
    )
    joined_counts = counts.join(broadcast(common_terms), "term", "left")
    is_rare = col("term").isNotNull() & col("idf").isNull()
    rare_counts = (
        joined_counts.filter(is_rare)
        .select(*counts.columns)
        .join(vocabulary, "term", "left")
    )
    return joined_counts.filter(~is_rare).unionByName(rare_counts)


def remove_stop_words(df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    stop_words_df = create_literal_df(
        df.sparkSession, [{"term": word} for word in stop_words], "term string"
    )
    return df.join(broadcast(stop_words_df), "term", "left_anti")


def term_counts(messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count term occurrences per conversation. A conversation with no terms is preserved as a row with a null term.

    The counts are materialized, so ``messages`` is evaluated only once, however often they are read.
    """
    texts = materialize(messages.select("conversation_id", "content"))
    return explode_bags(
        materialize(build_term_bags(texts, stop_words)), keep_empty=True
    )
