"""Mix sources by target weight, meeting each source's token budget exactly whenever whole documents allow it.

Each source is first repeated for as many full epochs as fit in its target. The remainder is a subset-sum problem,
solved on the source's document length histogram rather than on individual documents. The solution gives the number of
documents to sample for each length, and a seeded hash determines which ones are sampled.
"""

import math
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    greatest,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from threadmill.llm import text_blocks as tb
from threadmill.llm.documents import pack_rows, tie_breaker, unpack_rows
from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Mixture weights are configuration, so the list of sources is collected to the driver.
MAX_SOURCES = 100_000

# Documents with the same source and length are ranked in up to 2 ** _SLICE_BITS hash buckets, regardless of count.
_SLICE_BITS = 12
# Tokens initially reserved for the knapsack solver, and the growth factor applied each time it misses the budget.
_FIRST_RESERVE, _RESERVE_GROWTH = 1 << 12, 4
_QUOTAS_SCHEMA = (
    "source string, size long, source_size long, target double, epochs long, extra long"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sorted sources (null last).
    ``budget`` is the total output size and defaults to the corpus size. Each document appears at most ``max_epochs``
    times, and a source's shortfall is redistributed to the others by weight. Sources without a weight are excluded.
    """

    weights: Weights
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0


def plan_mixture(
    docs: DataFrame, mixture: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each input row of ``doc_id, source``.

    ``size`` is the document length in tokens and defaults to the word count of the full ``text``. Null and negative
    sizes count as 0. For each source, the sum of ``size * copies`` is as close as possible to the rounded ``target``.
    Null is treated as a separate source. Empty documents appear once per full epoch and are never sampled for the
    remainder. Duplicate rows and null ids count as separate documents, and the result is independent of row order and
    partitioning. Other columns are ignored, and empty input returns no rows.
    """
    sizes_df = materialize(docs.select("doc_id", *_sampling_columns(mixture, size)))
    packed_df = sizes_df.select(struct("doc_id").alias("row"), "source", "size", "lot")
    plan_df = _with_copies(packed_df, sizes_df, mixture)
    return plan_df.select(
        "row.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, mixture: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return each row, with all its columns, as many times as :func:`plan_mixture` specifies.

    The plan is computed without the text and reduces to one cutoff on the sampling hash (``lot``) per source and
    length. As long as Spark can broadcast the cutoff table, only rows tied at a cutoff are shuffled.
    """
    sampling_cols = _sampling_columns(mixture, size)
    length_key = struct("source", "size").alias("length")
    sizes_df = materialize(docs.select(*sampling_cols))
    packed_df = pack_rows(docs, *sampling_cols).select("row", length_key, "lot")
    cutoffs_df = materialize(_compute_cutoffs(sizes_df, mixture))
    sample_hash = col("lot")
    cutoff_hash = col("last_lot")
    is_tied = col("drawn") < col("holders")
    is_sampled = (sample_hash < cutoff_hash) | (sample_hash == cutoff_hash) & ~is_tied
    copies = (col("epochs") + when(is_sampled, 1).otherwise(0)).cast("int")
    plan_df = salted_join(
        packed_df,
        cutoffs_df,
        "length",
        ["lot"],
        "left",
        like=sizes_df.select(length_key),
    )
    mixed_df = plan_df.select("row", explode(array_repeat(lit(0), copies)))
    if (
        tied_cutoffs_df := cutoffs_df.filter(is_tied).select(
            "length", cutoff_hash.alias("lot"), "drawn"
        )
    ).isEmpty():
        return unpack_rows(mixed_df)

    # The hash does not depend on the text, so semi-join on it first and recompute sizes only for matching rows.
    tied_rows_df = packed_df.join(
        tied_cutoffs_df.select("lot"), "lot", "left_semi"
    ).join(tied_cutoffs_df, ["length", "lot"])
    rank = row_number().over(Window.partitionBy("length", "lot").orderBy(tie_breaker()))
    return unpack_rows(mixed_df).union(
        unpack_rows(
            tied_rows_df.withColumn("rank", rank).filter(col("rank") <= col("drawn"))
        )
    )


def compute_source_targets(
    sizes: Mapping[Source, int], mixture: MixtureConfig
) -> dict[Source, Fraction]:
    """Allocate the budget by weight using exact fractions, capping each source at ``max_epochs`` times its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    raw_weights = (
        mixture.weights(sources) if callable(mixture.weights) else mixture.weights
    )
    weights = {
        source: Fraction(raw_weights[source])
        for source in sources
        if raw_weights.get(source, 0) > 0
    }
    budget = sum(sizes.values()) if mixture.budget is None else mixture.budget
    remaining_weight = sum(weights.values())
    targets = dict.fromkeys(sources, Fraction(0))
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            Fraction(mixture.max_epochs * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select, up to ``counts``, to get closest to ``budget``.

    All of the budget except a reserve is allocated proportionally, preserving the source's length distribution. The
    reserve grows until the knapsack solver finds an exact fit or receives the entire budget, so the result is optimal.
    """
    order = np.random.default_rng(seed).permutation(len(lengths))
    length_gcd = max(math.gcd(*lengths.tolist()), 1)
    lengths, counts, budget = (
        lengths[order] // length_gcd,
        counts[order],
        round(Fraction(budget, length_gcd)),
    )
    solutions, reserve = [], _FIRST_RESERVE
    while True:
        selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        solutions.append(
            selected
            + _bounded_knapsack(
                lengths, counts - selected, budget - int(lengths @ selected)
            )
        )
        if lengths @ solutions[-1] == budget or reserve >= budget:
            return min(
                solutions, key=lambda solution: abs(lengths @ solution - budget)
            )[order.argsort()]
        reserve *= _RESERVE_GROWTH


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select documents in proportion to ``counts`` within ``budget``, carrying rounding remainders forward."""
    total_tokens = int(lengths @ counts)
    cumulative_tokens = 0
    allocated_tokens = 0
    selected = []
    for length, count in zip(lengths.tolist(), counts.tolist()):
        cumulative_tokens += length * count
        selected.append(
            min(
                count,
                (budget * cumulative_tokens // total_tokens - allocated_tokens)
                // length,
            )
        )
        allocated_tokens += length * selected[-1]
    return np.array(selected, np.int64)


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Solve the bounded knapsack by dynamic programming over reachable sums, splitting counts into power-of-two groups.

    Groups are processed largest first, with sums expressed in units of the current group size. Sums that the smaller
    groups cannot bring close to the budget are pruned, so the table scales with the sum of the distinct lengths rather
    than with the budget.
    """
    max_length = int(lengths.max(initial=0))
    capacity = budget + min(budget, max_length)
    remaining_counts = np.minimum(counts, capacity // lengths)
    group_counts = []
    remaining_tokens = int(lengths @ remaining_counts)
    while remaining_counts.any():
        group_counts.append(np.minimum(2 - remaining_counts % 2, remaining_counts))
        remaining_counts = (remaining_counts - group_counts[-1]) // 2

    sums, dp_tables = np.zeros(1, np.int64), []
    for level in reversed(range(len(group_counts))):
        min_sum = 2 * int(sums[0])
        level_sum = int(lengths @ group_counts[level])
        reachable = np.zeros(
            min(2 * int(sums[-1]) + level_sum, capacity >> level) - min_sum + 1,
            np.bool_,
        )
        reachable[2 * sums - min_sum], backpointers = True, np.full(
            len(reachable), -1, np.int32
        )
        for idx in np.repeat(np.arange(len(lengths)), group_counts[level]):
            new_sums = (
                np.flatnonzero(reachable[: -lengths[idx]] > reachable[lengths[idx] :])
                + lengths[idx]
            )
            reachable[new_sums], backpointers[new_sums] = True, idx
            if (
                not level
                and reachable[budget - min_sum :][:1].any()
                and budget >= min_sum
            ):
                break
        remaining_tokens -= level_sum << level
        sums = np.flatnonzero(reachable) + min_sum
        sums = sums[sums >= (budget - max_length - remaining_tokens) >> level]
        dp_tables.append((min_sum, backpointers))

    total = int(sums[np.abs(sums - budget).argmin()])
    selected = np.zeros_like(counts)
    for level, (min_sum, backpointers) in enumerate(reversed(dp_tables)):
        while (idx := backpointers[total - min_sum]) >= 0:
            selected[idx] += 1 << level
            total -= lengths[idx]
        total //= 2
    return selected


def _sampling_columns(mixture: MixtureConfig, size: Column | None) -> list[Column]:
    size = greatest(
        (tb.word_count("text") if size is None else size).cast("long"), lit(0)
    )
    sample_hash = xxhash64("doc_id", lit(mixture.seed))
    return [
        col("source").cast("string").alias("source"),
        size.alias("size"),
        sample_hash.alias("lot"),
    ]


def _with_copies(
    packed_df: DataFrame, sizes_df: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Add the plan columns to ``packed_df``, whose ``source, size, lot`` must match the materialized ``sizes_df``."""
    length_key = struct("source", "size").alias("length")
    bucket_id = shiftright("lot", 64 - _SLICE_BITS).alias("slice_no")
    buckets_df = sizes_df.groupBy(length_key, bucket_id).count()
    quotas_df = _compute_quotas(
        materialize(sizes_df.groupBy("source", "size").count()), mixture
    )

    cumulative_window = Window.partitionBy("length").orderBy("slice_no")
    remaining_quota = col("extra") - (
        F.sum("count").over(cumulative_window) - col("count")
    )
    buckets_df = buckets_df.join(
        quotas_df.select(length_key, "source_size", "target", "epochs", "extra"),
        "length",
    )
    packed_df = packed_df.select("*", length_key, bucket_id).join(
        buckets_df.withColumn("extra", remaining_quota), ["length", "slice_no"]
    )
    rank = row_number().over(
        Window.partitionBy("length", "slice_no").orderBy("lot", tie_breaker())
    )
    return packed_df.withColumn(
        "copies", col("epochs") + (rank <= col("extra")).cast("long")
    )


def _compute_cutoffs(sizes_df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the ``epochs`` and the cutoff hash (``last_lot``), if any, for each ``length`` key.

    ``holders`` is the number of rows with the cutoff hash, and ``drawn`` is how many of them are sampled.
    """
    plan_df = _with_copies(sizes_df.withColumn("row", struct("lot")), sizes_df, mixture)
    hash_counts_df = plan_df.groupBy(
        "length", "slice_no", "epochs", col("lot").alias("last_lot")
    ).agg(
        count_if(col("copies") > col("epochs")).alias("drawn"),
        F.count("*").alias("holders"),
    )
    cutoff = F.max(when(col("drawn") > 0, struct("last_lot", "drawn", "holders")))
    return (
        hash_counts_df.groupBy("length", "epochs")
        .agg(cutoff.alias("last"))
        .select("length", "epochs", "last.*")
    )


def _compute_quotas(histogram_df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """For each source and length, compute the number of full epochs and how many documents get one extra copy."""
    totals_df = histogram_df.groupBy("source").agg(F.sum(col("size") * col("count")))
    source_sizes = dict(totals_df.limit(MAX_SOURCES + 1).collect())
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"A mixture can weigh at most {MAX_SOURCES:,} sources.")
    targets = compute_source_targets(source_sizes, mixture)

    # A source with n tokens has fewer than sqrt(2 n) distinct lengths, so its histogram fits in a single task.
    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source = histogram["source"][0].as_py()
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        epochs, remainder = divmod(round(targets[source]), source_sizes[source] or 1)
        extra = np.zeros_like(counts)
        seed = zlib.crc32(repr((mixture.seed, source)).encode())
        extra[lengths > 0] = fit_budget(
            lengths[lengths > 0], counts[lengths > 0], remainder, seed
        )
        plan = {
            "source_size": source_sizes[source],
            "target": float(targets[source]),
            "epochs": epochs,
            "extra": extra,
        }
        columns = {name: np.full(len(lengths), value) for name, value in plan.items()}
        return pa.table({"source": histogram["source"], "size": lengths, **columns})

    return histogram_df.groupBy("source").applyInArrow(
        compute_source_quotas, _QUOTAS_SCHEMA
    )
