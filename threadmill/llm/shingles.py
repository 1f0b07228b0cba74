"""Compute the corpus-wide document frequency of each text's word shingles.

A corpus has about as many distinct shingles as words, so one row per shingle would shuffle many times the corpus size.
Instead, distinct texts are partitioned into *blocks* of bounded size, and hashes into the same number of *ranges*. Each
block pre-aggregates its shingle counts and sends one packed request row to each range. The range sums the counts and
responds to each requester (``asker``) with the totals in request order. This limits skew: even a shingle present in
every text reaches its range only once per block.

With very many ranges, packed rows would shrink to a single shingle each. To avoid this, the range id is split into a
few digits and requests are routed in one *hop* per digit. Each intermediate group aggregates its incoming requests and
forwards them as the new requester. The counts are unchanged, and no task sends or receives more than ``_MAX_WAYS``
rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from threadmill.llm import text_blocks as tb

BLOCK_BYTES = 8 << 20

_MAX_WAYS = 4096
# The high bytes of a hash determine its range, so the last hop only needs to shuffle the low bytes.
_HASH_SUFFIX_BYTES = 5
_HASH_SUFFIX_BITS = 8 * _HASH_SUFFIX_BYTES
_COUNT_DTYPE = np.dtype("<u4")
_RESPONSE_SCHEMA = "asker long, range long, counts binary"


class Shingles(NamedTuple):
    """Parallel arrays with one entry per distinct (text, shingle) pair in a block."""

    owners: np.ndarray
    hashes: np.ndarray
    occurrences: np.ndarray


class _Hop(NamedTuple):
    """A shuffle step that routes requests by their range id's base-``ways`` digit with place value ``stride``."""

    ways: int
    stride: int
    ranges: int

    @classmethod
    def first(cls, n_blocks: int) -> "_Hop":
        n_hops = 1
        while _MAX_WAYS**n_hops < n_blocks:
            n_hops += 1
        fan_out = next(
            candidate
            for candidate in range(1, _MAX_WAYS + 1)
            if candidate**n_hops >= n_blocks
        )
        return cls(fan_out, fan_out ** (n_hops - 1), fan_out**n_hops)

    @property
    def tail_bytes(self) -> int:
        return _HASH_SUFFIX_BYTES if self.stride == 1 else 8

    def stops(self, asker: int, hashes: np.ndarray) -> np.ndarray:
        range_ids = (
            (hashes >> _HASH_SUFFIX_BITS) * self.ranges >> (64 - _HASH_SUFFIX_BITS)
        ).astype(np.int64)
        if self.stride == 1:
            return range_ids
        return (
            asker
            + (range_ids // self.stride % self.ways - asker // self.stride % self.ways)
            * self.stride
        )


def map_counted_shingles(
    texts: DataFrame,
    distinct_bytes: int,
    words: int,
    func: Callable[[pa.Array, Shingles, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func(texts, shingles, text_counts)`` to each block of distinct values in the ``text`` column.

    A shingle is ``words`` consecutive lowercased words, or all words of a shorter text. For each entry in ``shingles``,
    ``text_counts`` is the number of distinct texts in the corpus that contain it. ``distinct_bytes`` is used to choose
    the number of blocks.
    """
    n_blocks = max(
        -(-distinct_bytes // BLOCK_BYTES),
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = (
        texts.mapInArrow(_deduplicate_within_batches, "text string")
        .withColumn("block", pmod(xxhash64("text"), lit(n_blocks)))
        .repartition("block")
        .distinct()
        .groupBy("block")
    )

    def count_block_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            extract_shingles(block["text"].combine_chunks(), words).hashes,
            return_counts=True,
        )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        result = func(
            *_attach_shingle_counts(block["text"].combine_chunks(), words, responses)
        )
        _release_memory()
        return result

    return blocks.cogroup(
        _lookup_corpus_counts(blocks, count_block_shingles, _Hop.first(n_blocks))
    ).applyInArrow(process_block, schema)


def extract_shingles(texts: pa.Array, words: int) -> Shingles:
    blocks = list(tb.iter_text_blocks(texts))
    offsets = tb.lengths_to_offsets([len(block) for block in blocks])
    return Shingles(
        *map(
            np.concatenate,
            zip(*map(partial(_extract_block_shingles, words), blocks, offsets)),
        )
    )


def _extract_block_shingles(size: int, texts: pa.Array, first_owner: int) -> Shingles:
    words = tb.TextBlock(pc.utf8_lower(texts)).words(tb.ALPHANUMERIC)
    # Pad short texts with zero hashes so that each produces one shingle.
    padding = np.where(words.per_text > 0, np.maximum(size - words.per_text, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    word_text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32) + first_owner, words.per_text + padding
    )
    ngram_starts, hashes = tb.hash_ngrams(word_hashes, word_text_indices, size)
    text_indices = word_text_indices[ngram_starts]
    _, first_indices, occurrences = tb.group_by_key(
        tb.combine_hashes(hashes, text_indices)
    )
    return Shingles(
        text_indices[first_indices], hashes[first_indices], occurrences.astype(np.int32)
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle to reduce skew from heavily duplicated texts."""
    for batch in batches:
        yield pa.record_batch({"text": batch["text"].unique()})


def _lookup_corpus_counts(
    requesters: GroupedData, count_hashes: Callable[[pa.Table], tuple], hop: _Hop
) -> GroupedData:
    """Return corpus-wide counts by requester. ``count_hashes`` gives a requester's sorted hashes and local counts."""

    def build_requests(key: tuple, rows: pa.Table) -> pa.Table:
        return _build_count_requests(key[0].as_py(), *count_hashes(rows), hop)

    def aggregate_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        group_ids, first_indices, _ = tb.group_by_key(
            hashes := _unpack_hash_suffixes(requests, hop)
        )
        return hashes[first_indices], _sum_request_counts(requests, group_ids)

    def build_responses(requests: pa.Table, responses: pa.Table | None) -> pa.Table:
        group_ids = tb.group_by_key(_unpack_hash_suffixes(requests, hop))[0]
        totals = (
            _sum_request_counts(requests, group_ids)
            if responses is None
            else _unpack(responses.sort_by("range")["counts"], _COUNT_DTYPE)
        )
        counts = _pack(
            totals[group_ids], pc.binary_length(requests["counts"]).to_numpy()
        )
        return requests.select(["asker", "range"]).append_column("counts", counts)

    requests_by_range = requesters.applyInArrow(
        build_requests, "asker long, range long, tails binary, counts binary"
    ).groupBy("range")
    if hop.stride == 1:
        return requests_by_range.applyInArrow(
            lambda requests: build_responses(requests, None), _RESPONSE_SCHEMA
        ).groupBy("asker")
    next_hop_responses = _lookup_corpus_counts(
        requests_by_range,
        aggregate_requests,
        hop._replace(stride=hop.stride // hop.ways),
    )
    return (
        requests_by_range.cogroup(next_hop_responses)
        .applyInArrow(build_responses, _RESPONSE_SCHEMA)
        .groupBy("asker")
    )


def _build_count_requests(
    asker: int, hashes: np.ndarray, counts: np.ndarray, hop: _Hop
) -> pa.Table:
    destinations, sizes = np.unique(hop.stops(asker, hashes), return_counts=True)
    suffixes = (
        hashes.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, : hop.tail_bytes]
    )
    return pa.table(
        {
            "asker": np.full(len(destinations), asker),
            "range": destinations,
            "tails": _pack(suffixes, sizes * hop.tail_bytes),
            "counts": _pack(counts.astype(_COUNT_DTYPE), sizes * _COUNT_DTYPE.itemsize),
        }
    )


def _unpack_hash_suffixes(requests: pa.Table, hop: _Hop) -> np.ndarray:
    suffixes = _unpack(requests["tails"], np.uint8).reshape(-1, hop.tail_bytes)
    return np.pad(suffixes, [(0, 0), (0, 8 - hop.tail_bytes)]).view("<u8").ravel()


def _sum_request_counts(requests: pa.Table, group_ids: np.ndarray) -> np.ndarray:
    return (
        np.bincount(group_ids, _unpack(requests["counts"], _COUNT_DTYPE))
        .clip(max=np.iinfo(_COUNT_DTYPE).max)
        .astype(_COUNT_DTYPE)
    )


def _attach_shingle_counts(
    texts: pa.Array, words: int, responses: pa.Table
) -> tuple[pa.Array, Shingles, np.ndarray]:
    shingles = extract_shingles(texts, words)
    totals = _unpack(responses.sort_by("range")["counts"], _COUNT_DTYPE)
    return texts, shingles, totals[tb.group_by_key(shingles.hashes)[0]]


def _release_memory() -> None:
    """Release unused Arrow memory, which would otherwise stay allocated because Spark reuses Python workers."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def _pack(values: np.ndarray, row_bytes: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(tb.lengths_to_offsets(row_bytes).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(row_bytes), buffers)


def _unpack(rows: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(tb.concat_bytes(rows.combine_chunks()), kind)
