"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends wherever the hash of the last few bytes has its top
bits clear. Cut points depend only on nearby content, so a passage is chunked the same way regardless of its position or
any earlier insertions. Chunks are counted by hash, and a passage containing a unique chunk cannot be a duplicate.

The regions between unique chunks consist of duplicate chunks, but those may come from many different texts, and
passages start and end mid-chunk. Within these regions, each *window* (a minimum-length passage) is therefore hashed
separately, and exactly the windows with an earlier occurrence are removed. Both steps join only unique or first
occurrences back to their text, which avoids joining against every occurrence of a common passage.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from threadmill.llm import text_blocks as tb
from threadmill.llm.documents import document_key, pack_rows, unpack_rows
from threadmill.scratch import discarding_shuffles, materialize, materialize_result

# Each step shifts the hash left by one bit, so a 16-bit hash depends only on the last 16 bytes.
WINDOW_BYTES = 16
GEAR_TABLE = tb.mix64(np.arange(1, 257, dtype=np.uint64) * tb.GOLDEN_RATIO_64).astype(
    np.uint16
)

_MAX_WORD_BYTES = 32
_BYTE_HASHES = tb.mix64(np.arange(257, 513, dtype=np.uint64) * tb.GOLDEN_RATIO_64)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(tb.GOLDEN_RATIO_64), -1, 1 << 64))
_BLOCK_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s*")
_CHUNKS_TYPE = pa.list_(pa.struct({"digest": pa.int64(), "number": pa.int32()}))
# A byte range is packed into an int64: start offset in the high 32 bits, end offset in the low 32 bits.
_WINDOWS_TYPE = pa.list_(pa.struct({"digest": pa.int64(), "range": pa.int64()}))
_REMOVAL_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and passage thresholds, with sizes in UTF-8 bytes. The defaults produce chunks of about 30 bytes.

    A chunk ends where the top ``mask_bits`` of the hash are clear, unless the previous such position is less than
    ``min_bytes`` away. Chunks longer than ``max_bytes``, which must be at least ``WINDOW_BYTES``, are split further.
    Short phrases recur in any prose, so a passage must reach ``min_passage_words`` or (e.g. in scripts without spaces)
    ``min_passage_bytes``. A shorter text is removed only if it is an exact duplicate of at least ``min_copy_bytes``.
    """

    mask_bits: int = 4
    min_bytes: int = 11
    max_bytes: int = 96
    min_passage_words: int = 45
    min_passage_bytes: int = 400
    min_copy_bytes: int = 64


def find_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate passages and return ``doc_id, text, removed_chars, removed_spans`` for each ``doc_id, text`` row.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last) and then by position. Different texts with the same
    id are ordered by hash, and identical rows are not deduplicated against each other. Spans are half-open code point
    ranges in the original text and do not split words. Null and empty texts are returned unchanged, and long texts are
    not truncated. Other columns are ignored, and empty input returns no rows.
    """
    spans = col("removal.spans")
    removed_chars = aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return _with_removals(docs.select("doc_id", "text"), chunking).select(
        "row.doc_id",
        "text",
        removed_chars.alias("removed_chars"),
        spans.alias("removed_spans"),
    )


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate text as in :func:`find_repeated_passages`, preserving all columns. Drop rows that become blank."""
    is_fully_removed = (size("removal.spans") > 0) & ~col("text").rlike(r"\S")
    return unpack_rows(
        _with_removals(docs, chunking).where(~is_fully_removed), col("text")
    )


def find_chunk_spans(block: tb.TextBlock, chunking: ChunkingConfig) -> tb.Spans:
    """Return the chunk spans for each text in a block."""
    return _find_chunks_and_cut_points(block, chunking)[0]


def _find_chunks_and_cut_points(
    block: tb.TextBlock, chunking: ChunkingConfig
) -> tuple[tb.Spans, np.ndarray]:
    """Return the chunk spans and the cut points selected by the hash mask, excluding fallback cut points."""
    # Vectorized ``hash = 2 * hash + GEAR_TABLE[byte]``: each iteration doubles the number of bytes summed.
    rolling_hashes = GEAR_TABLE.take(np.frombuffer(block.raw, np.uint8))
    for shift in 1, 2, 4, 8:
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    candidates = (
        np.flatnonzero(rolling_hashes < 2 ** (WINDOW_BYTES - chunking.mask_bits)) + 1
    )

    text_starts = block.bounds[:-1]
    text_ends = block.bounds[1:] - 1
    text_indices = np.repeat(
        np.arange(block.count), np.diff(candidates.searchsorted(block.bounds, "right"))
    )
    in_bounds = (
        candidates >= text_starts[text_indices] + max(WINDOW_BYTES, chunking.min_bytes)
    ) & (candidates < text_ends[text_indices])
    cut_points = candidates[in_bounds][
        np.diff(candidates[in_bounds], prepend=0) >= chunking.min_bytes
    ]

    starts, ends = np.sort(np.append(cut_points, text_starts)), np.sort(
        np.append(cut_points, text_ends)
    )
    fallback_cut_points = _find_fallback_cut_points(
        rolling_hashes, starts, ends, chunking.max_bytes
    )
    starts, ends = (
        np.sort(np.append(offsets[starts < ends], fallback_cut_points))
        for offsets in (starts, ends)
    )
    return tb.Spans(block, starts, ends), cut_points


def _find_fallback_cut_points(
    rolling_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Split oversized chunks at the minimum hash, so that even periodic text is chunked consistently."""
    sizes = np.arange(max(max_bytes // 2, WINDOW_BYTES), max_bytes + 1)
    cut_points = [starts[:0]]
    while (is_oversized := ends - starts > max_bytes).any():
        starts = starts[is_oversized]
        ends = ends[is_oversized]
        starts = (
            starts + sizes[rolling_hashes[starts[:, None] + sizes - 1].argmin(axis=1)]
        )
        cut_points.append(starts)
    return np.concatenate(cut_points)


def _with_removals(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the packed rows with a ``removal`` struct and the deduplicated ``text``."""

    def apply_removals(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removals = [{"spans": []}] * len(texts)
        for row in np.flatnonzero(ranges.is_valid()):
            removals[row] = _remove_ranges(
                texts[row].as_buffer().to_pybytes(), ranges[row].values.to_numpy()
            )
        return pa.array(removals, _REMOVAL_TYPE)

    with discarding_shuffles(docs.sparkSession):
        duplicate_ranges = materialize_result(
            docs.sparkSession, partial(_find_repeated_windows, docs, chunking)
        )
    affected_text = when(col("ranges").isNotNull(), col("row.text"))
    removal = arrow_udf(
        apply_removals, from_arrow_type(_REMOVAL_TYPE)
    ).asNondeterministic()(affected_text, "ranges")
    rows = (
        pack_rows(docs, document_key())
        .join(duplicate_ranges, "key", "left")
        .select("row", removal.alias("removal"))
    )
    return rows.withColumn("text", coalesce("removal.text", "row.text"))


def _find_repeated_windows(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return ``key, ranges`` for each affected text: the byte ranges covered by windows with an earlier occurrence."""

    def extract_candidates(texts: pa.Array, unique_chunks: pa.Array) -> pa.Array:
        blocks = tb.iter_row_blocks(
            pa.record_batch({"text": texts, "unique": unique_chunks}),
            "text",
            _BLOCK_BYTES,
        )
        return pa.concat_arrays(
            [_find_candidate_windows(chunking, *block.columns) for block in blocks]
        )

    def merge_duplicate_ranges(ranges: pa.Array, first_ranges: pa.Array) -> pa.Array:
        duplicates = (
            np.setdiff1d(row_ranges.values, row_first_ranges.values, assume_unique=True)
            for row_ranges, row_first_ranges in zip(ranges, first_ranges)
        )
        return pa.array(map(_merge_ranges, duplicates), pa.list_(pa.int64()))

    windows = (
        arrow_udf(extract_candidates, from_arrow_type(_WINDOWS_TYPE))
        .asNondeterministic()("text", "unique")
        .alias("windows")
    )
    texts = docs.select(document_key(), "text").join(
        materialize(_find_unique_chunks(docs, chunking)), "key", "left"
    )
    candidates = materialize(texts.select("key", windows).where(size("windows") > 0))

    sort_key = struct(isnull("key.doc_id"), "key", "range")
    first_occurrences = (
        candidates.select("key", inline("windows"))
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
    )
    first_occurrences = first_occurrences.groupBy("first.key").agg(
        collect_list("first.range").alias("firsts")
    )
    joined = (
        candidates.select("key", "windows.range")
        .dropDuplicates(["key"])
        .join(first_occurrences, "key", "left")
    )
    ranges = arrow_udf(merge_duplicate_ranges, "array<long>").asNondeterministic()(
        "range", coalesce("firsts", array())
    )
    return joined.select("key", ranges.alias("ranges")).where(size("ranges") > 0)


def _find_unique_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return ``key, unique``: the indices of each text's chunks whose hash occurs exactly once in the corpus."""
    chunks = docs.select(
        document_key(),
        tb.block_udf(partial(_hash_chunks, chunking), _CHUNKS_TYPE)("text").alias(
            "chunks"
        ),
    )
    location_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "number")
    )
    hash_counts = (
        chunks.select("key.*", inline("chunks"))
        .groupBy("digest")
        .agg(count("*").alias("count"), *location_aggs)
    )
    chunks_by_text = hash_counts.where("count = 1").groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    return chunks_by_text.agg(collect_list("number").alias("unique"))


def _hash_chunks(chunking: ChunkingConfig, texts: pa.Array) -> pa.ListArray:
    spans = find_chunk_spans(tb.TextBlock(texts), chunking)
    chunks = tb.to_struct_array(
        digest=spans.hashes().view(np.int64),
        number=tb.segment_positions(spans.per_text),
    )
    return tb.to_list_array(spans.bounds, chunks)


def _find_candidate_windows(
    chunking: ChunkingConfig, texts: pa.Array, unique_chunks: pa.ListArray
) -> pa.ListArray:
    """Return all windows except those containing a unique chunk and all the bytes that determine its boundaries."""
    block = tb.TextBlock(texts)
    chunks, cut_points = _find_chunks_and_cut_points(block, chunking)
    unique_chunks = (
        chunks.bounds[pc.list_parent_indices(unique_chunks).to_numpy()]
        + unique_chunks.flatten().to_numpy()
    )
    # A text's first and last chunks cannot rule out a window, because their enclosing cut points fall in other texts.
    cut_points = np.concatenate([[-1], cut_points, [len(block.raw)]])
    next_cut_indices = cut_points.searchsorted(
        chunks.starts[np.sort(unique_chunks)], "right"
    )
    context_starts = (
        cut_points[next_cut_indices - 1] - WINDOW_BYTES - chunking.min_bytes
    )
    context_ends = np.append(cut_points[next_cut_indices], cut_points[-1])

    starts, ends = _compute_window_bounds(block, chunking)
    is_candidate = ends < context_ends[context_starts.searchsorted(starts)]
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    bounds = starts.searchsorted(block.bounds)
    text_starts = np.repeat(block.bounds[:-1], np.diff(bounds))
    ranges = (starts - text_starts) << 32 | (ends - text_starts)
    return tb.to_list_array(
        bounds,
        tb.to_struct_array(
            digest=_hash_ranges(block.raw, starts, ends).view(np.int64), range=ranges
        ),
    )


def _compute_window_bounds(
    block: tb.TextBlock, chunking: ChunkingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted bounds of the shortest passage starting, and the shortest ending, at each token.

    A token is a word, or a single character of a word longer than ``_MAX_WORD_BYTES``.
    """
    words = block.words(tb.NOT_SPACE)
    min_words = chunking.min_passage_words
    starts = words.starts
    ends = words.ends
    word_indices = np.arange(len(words.starts))
    if (is_long := ends - starts > _MAX_WORD_BYTES).any():
        lengths = (ends - starts - 1)[is_long]
        split_points = np.repeat(starts[is_long] + 1, lengths) + tb.segment_positions(
            lengths
        )
        split_points = split_points[~block.mask(tb.CONTINUATION)[split_points]]
        starts = np.sort(np.append(starts, split_points))
        ends = np.sort(np.append(ends, split_points))
        word_indices = words.ends.searchsorted(ends)
    tokens = tb.Spans(block, starts, ends)
    text_indices = np.append(tokens.owners(), -1)

    last_tokens = np.minimum(
        word_indices.searchsorted(word_indices + min_words - 1),
        ends.searchsorted(starts + chunking.min_passage_bytes),
    )
    first_tokens = np.flatnonzero(text_indices[last_tokens] == text_indices[:-1])
    last_tokens = last_tokens[first_tokens]
    backward_ends = np.flatnonzero(np.bincount(last_tokens, minlength=len(ends)) == 0)
    word_limits = word_indices.searchsorted(
        word_indices[backward_ends] - min_words + 1, "right"
    )
    backward_starts = (
        np.maximum(
            word_limits,
            starts.searchsorted(
                ends[backward_ends] - chunking.min_passage_bytes, "right"
            ),
        )
        - 1
    )
    in_same_text = text_indices[backward_starts] == text_indices[backward_ends]

    is_short = np.bincount(text_indices[first_tokens], minlength=block.count) == 0
    short_texts = np.flatnonzero(
        is_short & (np.diff(block.bounds) > max(chunking.min_copy_bytes, 1))
    )
    starts = np.concatenate(
        [
            starts[first_tokens],
            starts[backward_starts[in_same_text]],
            block.bounds[short_texts],
        ]
    )
    ends = np.concatenate(
        [
            ends[last_tokens],
            ends[backward_ends[in_same_text]],
            block.bounds[short_texts + 1] - 1,
        ]
    )
    return np.divmod(np.sort(starts << 32 | ends, kind="stable"), 1 << 32)


def _hash_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes of sorted, overlapping ranges using one prefix sum over the bytes they cover."""
    merged_starts, merged_ends = np.divmod(_merge_ranges(starts << 32 | ends), 1 << 32)
    covered = np.frombuffer(
        b"".join(raw[start:end] for start, end in zip(merged_starts, merged_ends)),
        np.uint8,
    )
    shifts = (merged_starts - tb.lengths_to_offsets(merged_ends - merged_starts)[:-1])[
        merged_starts.searchsorted(starts, "right") - 1
    ]
    powers, inverses = (
        np.full(len(covered), base).cumprod()
        for base in (tb.GOLDEN_RATIO_64, _GOLDEN_RATIO_INVERSE)
    )
    prefix_sums = np.append(np.uint64(0), (_BYTE_HASHES[covered] * powers).cumsum())
    return (prefix_sums[ends - shifts] - prefix_sums[starts - shifts]) * inverses[
        starts - shifts
    ]


def _merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping ranges. The input must be sorted."""
    starts = ranges >> 32
    max_ends = np.maximum.accumulate(ranges & 0xFFFFFFFF)
    is_first = starts > np.append(-1, max_ends)[:-1]
    return starts[is_first] << 32 | max_ends[np.roll(is_first, -1)]


def _remove_ranges(text: bytes, ranges: np.ndarray) -> dict:
    """Remove the byte ranges and leftover whitespace, returning the remaining text and removed character spans."""
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in (
        divmod(packed_range, 1 << 32) for packed_range in ranges.tolist()
    ):
        start = byte_offset if text[byte_offset:start].isspace() else start
        end = _WHITESPACE_PATTERN.match(text, end).end()
        kept_parts.append(text[byte_offset:start].decode())
        span_start = char_offset + len(kept_parts[-1])
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode())
        spans.append(
            {
                "start": (
                    spans.pop()["start"] if spans and not kept_parts[-1] else span_start
                ),
                "end": char_offset,
            }
        )
    return {"text": "".join(kept_parts) + text[byte_offset:].decode(), "spans": spans}
