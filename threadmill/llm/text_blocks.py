"""Vectorized tokenization and hashing of texts, using NumPy arrays over their UTF-8 bytes.

A corpus has roughly one word per six bytes, and creating an object or Spark row per word costs far more than processing
the word. Tasks therefore split their Arrow batches into blocks that fit in CPU cache and process each as one array.
"""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(predicate: Callable[[int], bool]) -> bytes:
    """Build a lookup table of the byte values matching ``predicate``, for use with :meth:`TextBlock.mask`."""
    return bytes(map(predicate, range(256)))


NOT_SPACE = byte_class(lambda byte: byte not in b" \t\n\v\f\r")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(lambda byte: byte > 0x7F or chr(byte).isalnum())
PUNCTUATION = byte_class(lambda byte: chr(byte) in string.punctuation)
CONTINUATION = byte_class(lambda byte: 0x80 <= byte < 0xC0)


class TextBlock:
    """Concatenated texts, each newline-terminated so that no word or line spans two texts. Null is treated as empty.

    Text ``i`` and its newline are ``raw[bounds[i] : bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.count = len(texts)
        self.bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.raw = concat_bytes(terminated)

    def mask(self, byte_table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(byte_table), np.bool_)

    def count_between(self, byte_table: bytes, bounds: np.ndarray) -> np.ndarray:
        """Count the bytes of the given class between each pair of consecutive bounds."""
        return np.diff(np.flatnonzero(self.mask(byte_table)).searchsorted(bounds))

    def numbers_at(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian unsigned integer."""
        uint64_view = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(7), strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[lengths]

    def words(self, byte_table: bytes) -> "Spans":
        """Return the maximal runs of bytes of the given class."""
        return self.runs(self.mask(byte_table))

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of true values in a byte mask, which must exclude the terminating newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(self, boundaries[::2].copy(), boundaries[1::2].copy())


class Spans:
    """Sorted, disjoint, non-empty byte ranges of a block. Text ``i`` contains spans ``bounds[i] : bounds[i + 1]``."""

    def __init__(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray):
        self.block = block
        self.starts = starts
        self.ends = ends
        self.bounds = starts.searchsorted(block.bounds)
        self.per_text = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return np.repeat(np.arange(self.block.count), self.per_text)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in eight-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = 8 * segment_positions(chunk_counts)
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        values = self.block.numbers_at(
            np.repeat(self.starts, chunk_counts) + chunk_offsets,
            np.minimum(remaining_bytes, 8),
        )
        return np.add.reduceat(
            mix64(combine_hashes(values, remaining_bytes)),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the spans at the given indices."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.block.raw)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.block.raw)]
        spans_and_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return spans_and_gaps.take(2 * indices)


def block_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one block of texts at a time, to bound task memory."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(block).cast(result_type)
                for block in iter_text_blocks(texts, block_bytes)
            ]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each filter on its result.
    return arrow_udf(apply_to_blocks, from_arrow_type(result_type)).asNondeterministic()


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``block_bytes`` bytes, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    split_indices = [0, *np.flatnonzero(np.diff(starts // block_bytes)) + 1, len(texts)]
    return (texts[start:end] for start, end in zip(split_indices, split_indices[1:]))


def iter_row_blocks(
    batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a slice of ``batch`` for each text block of ``column``. An empty batch yields nothing."""
    sizes = [len(block) for block in iter_text_blocks(batch[column], block_bytes)]
    return (
        batch.slice(offset, size)
        for offset, size in zip(lengths_to_offsets(sizes), sizes)
        if size
    )


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    return block_udf(
        lambda texts: pa.array(TextBlock(texts).words(NOT_SPACE).per_text), pa.int64()
    )(text)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer into a single key."""
    return hashes + values.astype(np.uint64) * GOLDEN_RATIO_64


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram that lies within a single text."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    start_indices = np.flatnonzero(
        text_indices[:count] == text_indices[n - 1 : n - 1 + count]
    )
    return start_indices, mix64(hashes[start_indices])


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's group id, assigned in key order, and each group's first index and size.

    ``np.unique`` gives the same results, but uses a stable sort that is several times slower.
    """
    order = keys.argsort()
    sorted_keys = keys[order]
    is_group_start = np.ones(len(keys), np.bool_)
    is_group_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = np.flatnonzero(is_group_start)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = is_group_start.cumsum() - 1
    return (
        group_ids,
        np.minimum.reduceat(order, starts),
        np.diff(starts, append=len(keys)),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for all lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive bounds."""
    return np.diff(lengths_to_offsets(values)[bounds])


def concat_bytes(values: pa.Array) -> bytes:
    """Concatenate the values of a binary array, which must not contain nulls."""
    return pc.binary_join(
        to_list_array(np.array([0, len(values)]), values.cast(pa.binary())), b""
    )[0].as_py()


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Extract the given byte ranges, which may overlap."""
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
