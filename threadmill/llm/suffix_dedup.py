"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

A suffix array of the whole corpus would not fit on one machine, so the corpus is partitioned into small blocks such
that identical *windows* (substrings of ``min_bytes`` bytes) always land in the same block:

1. A window's *anchor* is its minimizer, the smallest hash among its substrings of a shorter, fixed length. Consecutive
   windows with the same anchor form an *anchor range*, or *stretch*. Anchors are counted first, without their content.
   A range whose anchor is unique cannot contain duplicates and is filtered out.
2. Identical ranges are deduplicated, with their count kept in ``copies``. A skewed anchor that still has too many
   ranges, as at the boundary of a very common passage, is split using longer anchors, up to the full window length.
3. The ranges of a few anchors form a block. Adjacent entries in its suffix array with a common prefix of ``min_bytes``
   are the same window, which is a duplicate unless their copies sum to 1.

Hashes only determine partitioning; duplicates are confirmed by comparing bytes. Only *unique* windows are reported
back to their document, which avoids joining against every occurrence of a common passage.
"""

from __future__ import annotations

from collections.abc import Iterator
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
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from threadmill.functions.expressions import bind
from threadmill.llm import text_blocks as tb
from threadmill.llm.documents import pack_rows, unpack_rows
from threadmill.llm.suffix_array import build_lcp_array, build_suffix_array
from threadmill.operators.skew import salted_join
from threadmill.scratch import discarding_shuffles, materialize, materialize_result

# Long texts are split into overlapping segments of this many windows each.
_SEGMENT_WINDOWS = 1 << 18
_HASH_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 17
# Each hash's position is packed into its low bits, so a single minimum gives both the min and the argmin.
_POSITION_MASK = np.uint64((1 << 24) - 1)
_ANCHOR_SPLIT = 6

_DOCUMENT_KEY = ("id_hash", "text_hash")
_ANCHOR_RANGE_SCHEMA = (
    "id_hash long, text_hash long, start long, copies long, anchor long, windows long"
)
_RUN_SCHEMA = "id_hash long, text_hash long, start long, windows long"


@dataclass(frozen=True)
class DedupConfig:
    """Settings for substring deduplication.

    ``min_bytes`` is the window length. Anchors with more than ``max_group`` ranges are split, which does not affect
    the result.
    """

    min_bytes: int = 200
    max_group: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.min_bytes <= 4096 or self.max_group < 1:
            raise ValueError(
                "min_bytes must be from 1 to 4096, and max_group positive."
            )

    def anchor_lengths(self) -> list[int]:
        """Return increasing anchor lengths, from a third of a window up to a full window."""
        lengths = [-(-self.min_bytes // 3)]
        while remaining := self.min_bytes - lengths[-1]:
            lengths.append(self.min_bytes - remaining // _ANCHOR_SPLIT)
        return lengths


def find_repeated_bytes(
    docs: DataFrame, repeats: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` for each input row of ``doc_id, text``.

    ``spans`` holds the maximal half-open UTF-8 byte ranges covered by windows that also occur at another position, in
    the same document or another one. ``kept`` holds the remaining bytes. Every occurrence is marked, so no tie-breaking
    is needed, and duplicate rows count as duplicates of each other. Texts are never truncated, null text is treated as
    empty, and a text shorter than a window is kept. Null ids are treated like any other id, extra columns are ignored,
    and empty input returns no rows.
    """
    content = coalesce(col("text").cast("binary"), lit(b"")).alias("content")
    rows = _with_spans(
        docs.select("doc_id", content, *_document_key_columns()), docs, repeats
    )
    n_bytes = F.length("content").cast("long").alias("n_bytes")
    deduplicated = (
        _remove_spans(col("content"), col("spans")).cast("binary").alias("kept")
    )
    return rows.select("doc_id", n_bytes, "spans", deduplicated)


def remove_repeated_bytes(
    docs: DataFrame, repeats: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_bytes` from each text, preserving all rows and columns.

    A character partly covered by a span is removed entirely. Null text stays null, and ``n_chars`` is updated to match.
    """

    def deduplicate_text(content: Column) -> Column:
        def expand_to_char_boundaries(span: Column) -> Column:
            start = _align_to_char_boundary(content, span["start"], -1)
            end = _align_to_char_boundary(content, span["end"], 1)
            return struct(start.alias("start"), end.alias("end"))

        return _remove_spans(content, transform("spans", expand_to_char_boundaries))

    text = col("row.text")
    rows = _with_spans(pack_rows(docs, *_document_key_columns()), docs, repeats)
    return unpack_rows(
        rows,
        when(size("spans") > 0, bind(text.cast("binary"), deduplicate_text)).otherwise(
            text
        ),
    )


def _document_key_columns() -> list[Column]:
    return [
        xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _DOCUMENT_KEY)
    ]


def _with_spans(df: DataFrame, docs: DataFrame, repeats: DedupConfig) -> DataFrame:
    with discarding_shuffles(docs.sparkSession):
        spans = materialize_result(
            docs.sparkSession, partial(_find_duplicate_spans, docs, repeats)
        )
    return df.join(spans, list(_DOCUMENT_KEY), "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _find_duplicate_spans(docs: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Return the byte spans covered by non-unique candidate windows, for each document that has any."""
    candidates = materialize(_find_candidate_ranges(docs, repeats))
    unique_windows = materialize_result(
        docs.sparkSession, partial(_find_unique_windows, candidates, repeats)
    )

    def to_deltas(runs: DataFrame, sign: int) -> DataFrame:
        start = col("start")
        end = col("start") + col("windows")
        return runs.select(
            *_DOCUMENT_KEY,
            stack(lit(2), start, lit(sign), end, lit(-sign)).alias("place", "step"),
        )

    deltas = (
        to_deltas(candidates, 1)
        .union(to_deltas(unique_windows, -1))
        .groupBy(*_DOCUMENT_KEY, "place")
    )
    deltas = deltas.agg(F.sum("step").alias("step")).filter("step != 0")
    bounds_by_doc = deltas.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list("place")).alias("edges")
    )
    # Runs of duplicate windows start at even indices and end at odd ones. A run's bytes extend past the start of its
    # last window, so merge spans that touch or overlap.
    bounds = col("edges")
    tail_bytes = repeats.min_bytes - 1
    starts = F.filter(
        bounds,
        lambda pos, i: (i % 2 == 0)
        & ~(pos <= get(bounds, i - 1) + tail_bytes).eqNullSafe(True),
    )
    ends = F.filter(
        bounds,
        lambda pos, i: (i % 2 == 1)
        & ~(get(bounds, i + 1) <= pos + tail_bytes).eqNullSafe(True),
    )
    spans = zip_with(
        starts,
        ends,
        lambda start, end: struct(
            start.alias("start"), (end + tail_bytes).alias("end")
        ),
    )
    return bounds_by_doc.select(*_DOCUMENT_KEY, spans.alias("spans"))


def _find_candidate_ranges(docs: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Return the ranges whose anchor occurs more than once, including their ``content``."""
    length = repeats.min_bytes
    anchor_bytes = repeats.anchor_lengths()[0]

    def split_into_segments(content: Column) -> Column:
        def build_segment(start: Column) -> Column:
            segment_content = substring(
                content, start + 1, lit(_SEGMENT_WINDOWS + length - 1)
            )
            return struct(
                start.cast("long").alias("start"), segment_content.alias("content")
            )

        return transform(
            sequence(lit(0), F.length(content) - length, lit(_SEGMENT_WINDOWS)),
            build_segment,
        )

    segment_array = when(
        octet_length("text") >= length,
        bind(col("text").cast("binary"), split_into_segments),
    )
    keyed_docs = docs.select(
        *_document_key_columns(), lit(1).cast("long").alias("copies"), "text"
    )
    segments = keyed_docs.select(*_DOCUMENT_KEY, "copies", inline(segment_array))
    anchor_counts = _sum_copies_by_key(
        _extract_anchor_ranges(segments, length, anchor_bytes, with_content=False),
        "anchor",
    )
    unique_anchors = anchor_counts.filter("copies = 1").withColumnRenamed("start", "at")
    unique_anchors = unique_anchors.groupBy(
        *_DOCUMENT_KEY, (col("at") - col("at") % _SEGMENT_WINDOWS).alias("start")
    ).agg(
        collect_list((col("at") % _SEGMENT_WINDOWS).cast("int")).alias("skipped"),
        F.sum("windows").alias("settled"),
    )
    candidates = segments.join(unique_anchors, [*_DOCUMENT_KEY, "start"], "left")
    candidates = candidates.filter(
        ~col("settled").eqNullSafe(F.length("content") - length + 1)
    )
    return _extract_anchor_ranges(candidates, length, anchor_bytes)


def _find_unique_windows(stretches: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Return the runs (``start``, ``windows``) of windows that occur exactly once across the anchor ranges."""
    stretches = materialize(_sum_copies_by_key(stretches, "anchor", "content"))
    non_skewed_dfs = []
    for anchor_bytes in repeats.anchor_lengths()[1:]:
        skewed_anchors = materialize(
            stretches.groupBy("anchor").count().filter(col("count") > repeats.max_group)
        )
        if skewed_anchors.isEmpty():
            break
        joined = materialize(
            salted_join(
                stretches, skewed_anchors, "anchor", [*_DOCUMENT_KEY, "start"], "left"
            )
        )
        non_skewed_dfs.append(joined.filter(col("count").isNull()).drop("count"))
        split_ranges = _extract_anchor_ranges(
            joined.filter(col("count").isNotNull()), repeats.min_bytes, anchor_bytes
        )
        stretches = materialize(_sum_copies_by_key(split_ranges, "anchor", "content"))
    stretches = reduce(DataFrame.unionByName, non_skewed_dfs, stretches)
    num_blocks = 1 + stretches.count() * 2 * repeats.min_bytes // _SORT_BATCH_SIZE
    grouped = stretches.groupBy(pmod(xxhash64("anchor"), lit(num_blocks)))
    return grouped.applyInArrow(
        lambda block: _single_in_block(block, repeats.min_bytes), _RUN_SCHEMA
    )


def _sum_copies_by_key(stretches: DataFrame, *key: str) -> DataFrame:
    """Aggregate to one row per key, summing ``copies``. The location columns are only meaningful if the sum is 1."""
    location_aggs = (
        F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start", "windows")
    )
    return stretches.groupBy(*key).agg(F.sum("copies").alias("copies"), *location_aggs)


def _single_in_block(stretches: pa.Table, length: int) -> pa.Table:
    block = tb.TextBlock(stretches["content"].combine_chunks())
    windows = stretches["windows"].to_numpy()
    copies = stretches["copies"].to_numpy()
    # The trailing suffixes of a range cross into the next range. They are still sorted, but have zero weight.
    weights = np.column_stack([copies, 0 * copies]).repeat(
        np.column_stack([windows, 0 * windows + length]).ravel()
    )
    suffix_array = build_suffix_array(block.raw, length)
    is_group_start = build_lcp_array(block.raw, suffix_array, length) < length
    group_counts = np.add.reduceat(
        weights[suffix_array], np.flatnonzero(is_group_start)
    )
    is_unique = weights > 0
    is_unique[suffix_array] &= group_counts[is_group_start.cumsum() - 1] == 1
    runs = block.runs(is_unique)
    source_rows = stretches.select([*_DOCUMENT_KEY, "start"]).take(
        row_indices := runs.owners()
    )
    starts = source_rows["start"].to_numpy() + runs.starts - block.bounds[row_indices]
    return pa.table(
        {
            **{name: source_rows[name] for name in _DOCUMENT_KEY},
            "start": starts,
            "windows": runs.ends - runs.starts,
        }
    )


def _extract_anchor_ranges(
    df: DataFrame, length: int, anchor_bytes: int, with_content: bool = True
) -> DataFrame:
    """Split each row's ``content`` into anchor ranges, excluding those that start at its ``skipped`` offsets.

    When ``with_content`` is false, a range counts as two copies if its anchor repeats within it.
    """

    def process_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = tb.TextBlock(batch["content"])
        starts, ends, anchors, has_repeated_anchor = _split_at_anchors(
            block, length, anchor_bytes
        )
        if "skipped" in batch.schema.names:
            skipped_starts = (
                block.bounds[pc.list_parent_indices(batch["skipped"])]
                + batch["skipped"].flatten().to_numpy()
            )
            keep_mask = ~np.isin(starts, skipped_starts, kind="table")
            starts = starts[keep_mask]
            ends = ends[keep_mask]
            anchors = anchors[keep_mask]
        row_indices = block.bounds.searchsorted(starts, "right") - 1
        columns = {
            name: batch[name].to_numpy()[row_indices]
            for name in (*_DOCUMENT_KEY, "start", "copies")
        }
        columns |= {"anchor": anchors.view(np.int64), "windows": ends - starts}
        columns["start"] += starts - block.bounds[row_indices]
        if with_content:
            columns["content"] = tb.slice_bytes(block.raw, starts, ends + length - 1)
        else:
            columns["copies"] += has_repeated_anchor
        return pa.record_batch(columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.iter_row_blocks(batch, "content"):
                yield pa.concat_batches(
                    [
                        process_block(chunk)
                        for chunk in tb.iter_row_blocks(
                            block, "content", _HASH_BATCH_SIZE
                        )
                    ]
                )

    return df.mapInArrow(
        process_batches, _ANCHOR_RANGE_SCHEMA + ", content binary" * with_content
    )


def _split_at_anchors(
    block: tb.TextBlock, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each range's start and end window offsets, its anchor, and whether the anchor repeats within it.

    Every text must be at least one window long.
    """
    hashes = tb.mix64(block.numbers_at(slice(None), min(anchor_bytes, 8)))
    for shift in _doubling_shifts(8, anchor_bytes):
        hashes = (
            hashes[:-shift] * (tb.GOLDEN_RATIO_64 + np.uint64(2 * shift))
            + hashes[shift:]
        )
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, length - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    positions = (minimizers & _POSITION_MASK).view(np.int64)
    anchors = hashes[positions]
    text_ends = block.bounds[1:] - length

    is_boundary = np.append(True, anchors[1:] != anchors[:-1])
    is_boundary[block.bounds[:-1]] = is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary[: text_ends[-1] + 1])
    in_text = (
        boundaries[:-1]
        < text_ends[block.bounds.searchsorted(boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_text]
    ends = boundaries[1:][in_text]
    # Periodic text keeps the same anchor indefinitely. Splitting it into fixed-size chunks gives mostly equal ranges.
    chunk_counts = -((starts - ends) // length)
    has_repeated_anchor = np.repeat(
        positions[starts] != positions[ends - 1], chunk_counts
    )
    starts = np.repeat(starts, chunk_counts)
    starts += tb.segment_positions(chunk_counts) * length
    return (
        starts,
        np.minimum(starts + length, np.repeat(ends, chunk_counts)),
        anchors[starts],
        has_repeated_anchor,
    )


def _doubling_shifts(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow ranges from ``width`` to ``target`` by combining pairs, which may overlap."""
    while width < target:
        yield (shift := min(width, target - width))
        width += shift


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as a string. It is valid UTF-8 only if spans align to character boundaries."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _align_to_char_boundary(content: Column, offset: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the given direction."""

    def boundary_or_null(pos: Column) -> Column:
        return when(~substring(content, pos + 1, lit(1)).between(b"\x80", b"\xbf"), pos)

    return coalesce(
        *(boundary_or_null(offset + direction * step) for step in range(4)), offset
    )
