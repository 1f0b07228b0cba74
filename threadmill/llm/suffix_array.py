"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), for one block of bytes within a task.

Only S-type suffixes (those smaller than their successor, about half) are sorted by comparison. Each remaining L-type
suffix starts one byte before a smaller suffix, so a scan over the first-byte buckets induces its position without
comparisons.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from threadmill.llm.text_blocks import lengths_to_offsets

_BUCKETS = 256
_BATCH_ROWS = 4096


def build_suffix_array(raw: bytes, depth: int) -> np.ndarray:
    """Return all suffix offsets, sorted by each suffix's first ``depth`` bytes. The input is treated as zero-padded."""
    text = np.frombuffer(raw, np.uint8)
    order = np.empty(len(text), np.int64)
    if not raw:
        return order
    is_s_type = find_s_type_suffixes(text)
    bucket_bounds = lengths_to_offsets(np.bincount(text, minlength=_BUCKETS))

    # Within a bucket, S-type suffixes sort after all L-type suffixes.
    sorted_s_type = _sort_directly(raw, np.flatnonzero(is_s_type), depth)
    s_type_counts = np.bincount(text[sorted_s_type], minlength=_BUCKETS)
    order[_expand_ranges(bucket_bounds[1:] - s_type_counts, s_type_counts)] = (
        sorted_s_type
    )

    bucket_heads = bucket_bounds[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce(sorted_suffixes: np.ndarray) -> None:
        predecessors = sorted_suffixes[follows_l_type[sorted_suffixes]] - 1
        if len(predecessors):
            first_bytes = text[predecessors]
            counts = np.bincount(first_bytes, minlength=_BUCKETS)
            order[_expand_ranges(bucket_heads, counts)] = predecessors[
                first_bytes.argsort(kind="stable")
            ]
            bucket_heads[:] += counts

    induce(np.array([len(text)]))
    for bucket in np.flatnonzero(np.diff(bucket_bounds)):
        scan_start = bucket_bounds[bucket]
        # A run of identical bytes induces more suffixes into the bucket currently being scanned.
        while scan_start < (scan_end := bucket_heads[bucket]):
            induce(order[scan_start:scan_end])
            scan_start = scan_end
        induce(order[scan_start : bucket_bounds[bucket + 1]])
    return order


def build_lcp_array(raw: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and the previous one.

    Lengths are capped at ``depth``, and the first entry is 0.
    """
    prefixes = _prefix_view(raw, depth + 1)
    lcp = np.zeros(len(order), np.int64)
    for batch_start in range(0, len(order) - 1, _BATCH_ROWS):
        rows = prefixes[order[batch_start : batch_start + _BATCH_ROWS + 1]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[batch_start + 1 : batch_start + len(rows)] = mismatches.argmax(axis=1)
    return np.minimum(lcp, len(raw) - np.maximum(order, np.roll(order, 1)))


def find_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes smaller than their successor, as determined by the first differing byte."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sort_directly(raw: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Presort suffixes by their first eight bytes as a uint64, then merge sort, which is fast on nearly sorted data."""
    starts = starts[
        _prefix_view(raw, 8)[starts].view(">u8").ravel().astype(np.uint64).argsort()
    ]
    return starts[
        _prefix_view(raw, depth)[starts]
        .view(f"V{depth}")
        .ravel()
        .argsort(kind="stable")
    ]


def _prefix_view(raw: bytes, depth: int) -> np.ndarray:
    """Return a view with one row per suffix, containing its first ``depth`` bytes."""
    return sliding_window_view(np.frombuffer(raw + bytes(depth), np.uint8), depth)


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` for each pair in ``starts`` and ``counts``."""
    ends = counts.cumsum()
    return np.arange(ends[-1]) + (starts + counts - ends).repeat(counts)
