"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, only the k-gram with the smallest hash is kept as a fingerprint. Identical windows select the
same fingerprint, so joining document and benchmark fingerprints finds every shared window. Each fingerprint stores its
surrounding words, which are used to extend a match and verify it against the actual text. Documents are scanned once
and never shuffled.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from threadmill.llm import text_blocks as tb
from threadmill.llm.documents import document_key, pack_rows, unpack_rows
from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize, materialize_result

# Caps the Bloom filter sent to tasks at 32 MB. A saturated filter only lets more fingerprints reach the join.
_MAX_SIEVE_BITS = 1 << 28
_BLOOM_BITS_PER_FINGERPRINT = 2048

_WORDS_TYPE = pa.list_(pa.binary())
_FINGERPRINT_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "window": pa.int32(),
        "at": pa.int32(),
        "gram": _WORDS_TYPE,
        "before": _WORDS_TYPE,
        "after": _WORDS_TYPE,
    }
)
_WINNOWED_TYPE = pa.struct(
    {"n_words": pa.int64(), "fingerprints": pa.list_(_FINGERPRINT_TYPE)}
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for contamination detection.

    Every shared sequence of ``window_words`` words is detected; shorter benchmark items must match in full.
    Fingerprints are hashes of ``gram_words`` words: longer n-grams cause fewer chance matches, while shorter ones yield
    fewer fingerprints. A document is contaminated if at least ``min_hit_percent`` of its words, and at least one, match.
    """

    window_words: int = 13
    gram_words: int = 8
    min_hit_percent: float = 5


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, hit_spans, contaminated`` for each row of ``doc_id, text``.

    ``benchmark`` has columns ``item_id, text``. The full text is tokenized into runs of ASCII letters, digits and
    characters from all other scripts, with only A-Z lowercased. ``hit_spans`` holds the half-open word ranges covered
    by shared windows, and ``item_ids`` the sorted, distinct IDs of the matching items. Null and empty texts have no
    words in either input. Duplicate rows and rows with null document IDs are preserved; an item with a null ID can
    match but is not listed. Other columns are ignored. Empty input returns no rows, and an empty benchmark matches
    nothing.
    """
    return (
        _compute_overlap(docs, benchmark, winnowing)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop the rows that :func:`compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    contaminated_keys = materialize_result(
        docs.sparkSession,
        lambda: _compute_overlap(docs, benchmark, winnowing)
        .filter("contaminated")
        .select("key"),
    )
    return unpack_rows(
        pack_rows(docs, document_key()).join(contaminated_keys, "key", "left_anti")
    )


def winnow(hashes: np.ndarray, text_indices: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of the minima of each sliding window of ``width`` hashes within a text, including ties."""
    num_windows = max(len(hashes) - width + 1, 0)
    shifts = [slice(offset, offset + num_windows) for offset in range(width)]
    min_hashes = reduce(np.minimum, (hashes[shift] for shift in shifts))
    in_same_text = text_indices[shifts[0]] == text_indices[shifts[-1]]
    is_selected = np.zeros(len(hashes), np.bool_)
    for shift in shifts:
        is_selected[shift] |= (hashes[shift] == min_hashes) & in_same_text
    return np.flatnonzero(is_selected)


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    def fingerprint_text(
        windows: list[int] | None = None, sieve: np.ndarray | None = None
    ) -> Column:
        return tb.block_udf(
            partial(_compute_fingerprints, winnowing, windows, sieve), _WINNOWED_TYPE
        )("text").alias("winnowed")

    item_fingerprints = benchmark.select("item_id", fingerprint_text())
    item_fingerprints = materialize(
        item_fingerprints.select("item_id", inline("winnowed.fingerprints"))
        .drop("at")
        .distinct()
    )
    counts_by_window = dict(item_fingerprints.groupBy("window").count().collect())
    fingerprinted_docs = docs.select(
        document_key(),
        fingerprint_text(
            list(counts_by_window),
            _sieve(item_fingerprints, sum(counts_by_window.values())),
        ),
    )
    fingerprinted_docs = materialize(fingerprinted_docs.select("key", "winnowed.*"))

    hits = _extend_matches(
        fingerprinted_docs.select("key", inline("fingerprints")), item_fingerprints
    )
    hits_by_doc = hits.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
    )
    hits_by_doc = hits_by_doc.withColumn(
        "words", _spans_to_positions(col("spans"))
    ).select(
        "key",
        "item_ids",
        size("words").alias("n_hit"),
        _positions_to_ranges(col("words")).alias("hit_spans"),
    )
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return fingerprinted_docs.join(hits_by_doc, "key", "left").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "hit_spans")),
        (
            (n_hit > 0) & (100 * n_hit >= winnowing.min_hit_percent * col("n_words"))
        ).alias("contaminated"),
    )


def _compute_fingerprints(
    winnowing: WinnowingConfig,
    windows: list[int] | None,
    sieve: np.ndarray | None,
    texts: pa.Array,
) -> pa.StructArray:
    """Compute the word count and fingerprints of each text.

    Documents are winnowed at every size in ``windows`` and pruned with the Bloom filter ``sieve``. Benchmark items
    (``windows=None``) are winnowed only at their own window size.
    """
    words = tb.TextBlock(pc.ascii_lower(texts)).words(tb.ALPHANUMERIC)
    word_hashes = words.hashes()
    text_indices = words.owners()
    text_windows = np.minimum(words.per_text, winnowing.window_words)

    results = [np.empty((3, 0), np.int64)]
    for window in set(text_windows.tolist()) - {0} if windows is None else windows:
        gram_size = min(window, winnowing.gram_words)
        starts, hashes = tb.hash_ngrams(word_hashes, text_indices, gram_size)
        selected = winnow(hashes, text_indices[starts], window - gram_size + 1)
        starts = starts[selected]
        hashes = tb.mix64(hashes[selected] + np.uint64(window))
        keep_mask = (
            text_windows[text_indices[starts]] == window
            if windows is None
            else _might_contain(sieve, hashes)
        )
        results.append(
            np.stack(
                np.broadcast_arrays(
                    starts[keep_mask], hashes[keep_mask].view(np.int64), window
                )
            )
        )
    results = np.concatenate(results, axis=1)
    starts, hashes, window_sizes = results[:, results[0].argsort()]

    def take_words(
        start_indices: np.ndarray, counts: np.ndarray, step: int
    ) -> pa.ListArray:
        return tb.to_list_array(
            tb.lengths_to_offsets(counts),
            words.take(
                np.repeat(start_indices, counts) + step * tb.segment_positions(counts)
            ),
        )

    gram_sizes = np.minimum(window_sizes, winnowing.gram_words)
    num_preceding = starts - words.bounds[text_indices[starts]]
    num_following = words.bounds[text_indices[starts] + 1] - starts - gram_sizes
    fingerprints = tb.to_struct_array(
        hash=hashes,
        window=window_sizes,
        at=num_preceding,
        gram=take_words(starts, gram_sizes, 1),
        before=take_words(
            starts - 1, np.minimum(window_sizes - gram_sizes, num_preceding), -1
        ),
        after=take_words(
            starts + gram_sizes, np.minimum(window_sizes - gram_sizes, num_following), 1
        ),
    )
    return tb.to_struct_array(
        n_words=words.per_text,
        fingerprints=tb.to_list_array(starts.searchsorted(words.bounds), fingerprints),
    )


def _sieve(item_fingerprints: DataFrame, fingerprints: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark fingerprints so tasks can drop nearly all non-matches early."""
    num_bits = min(
        max(1 << (fingerprints * _BLOOM_BITS_PER_FINGERPRINT).bit_length(), 64),
        _MAX_SIEVE_BITS,
    )
    cell = shiftright(col("hash").bitwiseAND(num_bits - 1), 6).alias("cell")
    cell_masks = (
        item_fingerprints.groupBy(cell)
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = sieve[(hashes >> 6) & (len(sieve) - 1)]
    return ((cells >> (hashes & 63)) & 1).astype(np.bool_)


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Return ``key, item_id, start, end`` for each fingerprint match that extends to a full window."""

    def count_matching_words(context_col: str) -> Column:
        mismatches = zip_with(
            context_col,
            f"item.{context_col}",
            lambda word, item_word: ~word.eqNullSafe(item_word),
        )
        return array_position(array_append(mismatches, True), True).cast("int") - 1

    pairs = salted_join(
        doc_fingerprints,
        item_fingerprints.select("hash", struct("*").alias("item")),
        "hash",
        ["key", "at"],
    )
    matches = pairs.filter(
        (col("gram") == col("item.gram")) & (col("window") == col("item.window"))
    )
    start = col("at") - count_matching_words("before")
    end = col("at") + size("gram") + count_matching_words("after")
    spans = matches.select(
        "key", "item.item_id", "window", start.alias("start"), end.alias("end")
    )
    return spans.filter(col("end") - col("start") >= col("window"))


def _spans_to_positions(spans: Column) -> Column:
    """Expand spans into distinct positions in ascending order. The spans must be sorted by start."""
    return array_distinct(
        flatten(transform(spans, lambda span: sequence(span.start, span.end - 1)))
    )


def _positions_to_ranges(positions: Column) -> Column:
    """Merge ascending positions into the fewest half-open ranges."""
    starts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    inclusive_ends = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
