"""Term counts as bag-of-words rows: ``conversation_id, part, parts, terms, counts``, where the last two are arrays.

Spark shuffles and stores one row per bag much faster than one row per term. Most conversations fit in one bag. Long
conversations are hash-partitioned by term into ``parts`` bags, so they are never collected into a single row. Every
conversation has a ``part`` 0, and each of its terms appears in exactly one bag.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    inline_outer,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    when,
)

from threadmill.functions.text import terms

# Element types of the sparse vector columns. Each array is packed as binary so that Spark copies it in bulk.
PACKED_DTYPES = {"dims": np.dtype("<i4"), "weights": np.dtype("<f8")}

# Target bytes of input text per bag, and the amount of text a task processes at a time.
_BAG_BYTES = 4 << 20
_KEY = ["conversation_id", "part", "parts"]
_SCHEMA = "conversation_id string, part bigint, parts bigint, terms array<string>, counts array<bigint>"
# Translation table that lowercases ASCII letters and replaces ASCII term separators with spaces.
_TOKENIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "_" else 32
    for byte in range(256)
).lower()


def build_term_bags(messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count term frequencies per conversation. ``messages`` is scanned twice, so it should be materialized."""
    content = col("content")
    messages = messages.select("conversation_id", content).filter(content.isNotNull())
    extra_parts = floor(F.sum(octet_length(content)) / _BAG_BYTES).alias("more_parts")
    long_conversations = (
        messages.groupBy(col("conversation_id").alias("long_id"))
        .agg(extra_parts)
        .filter("more_parts > 0")
    )
    # Only non-ASCII text needs Unicode case and category handling, which is much slower than a byte lookup table.
    is_ascii = (octet_length(content) == length(content)) & is_valid_utf8(content)
    text = (
        when(is_ascii, content).otherwise(array_join(terms(content), " ")).alias("text")
    )
    # Small enough to broadcast: there is at most one long conversation per _BAG_BYTES of text.
    texts = messages.join(
        broadcast(long_conversations),
        col("conversation_id").eqNullSafe(col("long_id")),
        "left",
    )
    texts = texts.select(
        "conversation_id", coalesce(col("more_parts") + 1, lit(1)).alias("parts"), text
    )
    partial_bags = texts.mapInArrow(
        partial(_count, pa.array(stop_words, pa.string()), _BAG_BYTES), _SCHEMA
    )
    return (
        partial_bags.repartition(*_KEY)
        .sortWithinPartitions(*_KEY)
        .mapInArrow(_merge_adjacent_bags, _SCHEMA)
    )


def explode_bags(bags: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode bags into ``term, term_count`` rows. With ``keep_empty``, an empty bag yields a row with a null term."""
    entries = (inline_outer if keep_empty else inline)(arrays_zip("terms", "counts"))
    return bags.select(
        *bags.drop("part", "parts", "terms", "counts").columns,
        entries.alias("term", "term_count"),
    )


def vectorize_common_terms(bags: DataFrame, common_terms: pa.Table) -> DataFrame:
    """Move the terms in ``common_terms``, a table of ``term, idf``, from each bag into a sparse TF-IDF vector.

    The vector's ``PACKED_DTYPES`` columns hold the terms' positions in that table, in ascending order, and their counts
    multiplied by ``idf``. ``squares`` is its squared L2 norm.
    """
    vocab = common_terms["term"].combine_chunks()
    idf = common_terms["idf"].to_numpy()

    def vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx, words, counts = _flatten_bags(batch)
        dims = pc.index_in(words, vocab).fill_null(-1).to_numpy()
        row_bounds = np.arange(len(batch) + 1)
        common_idx = np.flatnonzero(dims >= 0)
        rare_idx = np.flatnonzero(dims < 0)
        common_idx = common_idx[
            (row_idx[common_idx] * len(vocab) + dims[common_idx]).argsort()
        ]
        vector = {
            "dims": dims[common_idx],
            "weights": counts[common_idx] * idf[dims[common_idx]],
        }
        result = _entries_to_bags(
            batch.select(_KEY),
            row_idx[rare_idx],
            words.take(rare_idx),
            counts[rare_idx],
        )
        for name, dtype in PACKED_DTYPES.items():
            offsets = (
                row_idx[common_idx].searchsorted(row_bounds) * dtype.itemsize
            ).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(vector[name].astype(dtype)),
            ]
            result = result.append_column(
                name, pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            )
        squared_norms = np.bincount(
            row_idx[common_idx], np.square(vector["weights"]), len(batch)
        )
        return result.append_column("squares", pa.array(squared_norms, pa.float64()))

    schema = f"{_SCHEMA}, dims binary, weights binary, squares double"
    return bags.mapInArrow(lambda batches: map(vectorize_batch, batches), schema)


def unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Convert the batch's ``PACKED_DTYPES`` columns from binary to list arrays without copying their values."""
    for name, dtype in PACKED_DTYPES.items():
        packed = batch[name].cast(pa.binary())
        _, offsets, data = packed.buffers()
        offsets = (
            np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
            // dtype.itemsize
        )
        list_array = pa.ListArray.from_arrays(
            offsets, np.frombuffer(data or b"", dtype, offsets[-1])
        )
        batch = batch.set_column(batch.schema.get_field_index(name), name, list_array)
    return batch


def _count(
    stop_words: pa.Array, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize messages and yield partial bags for each slice of about ``at_once`` bytes of text."""
    for batch in filter(len, batches):
        text = batch["text"]
        _, offsets, data = text.buffers()
        normalized = pa.py_buffer(bytes(data or b"").translate(_TOKENIZE_TABLE))
        text = pa.Array.from_buffers(
            text.type, len(text), [None, offsets, normalized], offset=text.offset
        )
        _, slice_starts = np.unique(
            pc.binary_length(text).to_numpy().cumsum() // at_once, return_index=True
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield _count_batch_terms(
                batch[start:end], pc.ascii_split_whitespace(text[start:end]), stop_words
            )


def _count_batch_terms(
    messages: pa.RecordBatch, words: pa.ListArray, stop_words: pa.Array
) -> pa.RecordBatch:
    ids, conversation_idx = _dictionary_encode(messages["conversation_id"])
    num_parts = np.zeros(len(ids), np.int64)
    num_parts[conversation_idx] = messages["parts"].to_numpy()
    vocab, term_idx = _dictionary_encode(words.flatten())
    is_term = (pc.binary_length(vocab).to_numpy() > 1) & ~pc.is_in(
        vocab, stop_words
    ).to_numpy(zero_copy_only=False)
    pair_keys = (
        np.repeat(conversation_idx * len(vocab), words.value_lengths()) + term_idx
    )
    pair_keys, counts = np.unique(pair_keys[is_term[term_idx]], return_counts=True)
    pair_conversation_idx, term_idx = np.divmod(pair_keys, len(vocab))

    hashes = np.fromiter(
        map(zlib.crc32, vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.int64,
    )
    bag_ids = (
        pair_conversation_idx * num_parts.max()
        + hashes[term_idx] % num_parts[pair_conversation_idx]
    )
    unique_bag_ids = np.union1d(np.arange(len(ids)) * num_parts.max(), bag_ids)
    order = bag_ids.argsort(kind="stable")
    conversation_idx, part = np.divmod(unique_bag_ids, num_parts.max())
    keys = pa.record_batch(
        [ids.take(conversation_idx), part, num_parts[conversation_idx]], _KEY
    )
    return _entries_to_bags(
        keys,
        unique_bag_ids.searchsorted(bag_ids[order]),
        vocab.take(term_idx[order]),
        counts[order],
    )


def _merge_adjacent_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the term counts of adjacent bags with the same key, carrying each batch's last bag over to the next batch."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches(
            [*(bag.cast(batch.schema) for bag in carryover), batch]
        )
        _, conversation_idx = _dictionary_encode(batch["conversation_id"])
        is_new_key = np.append(
            True,
            (np.diff(conversation_idx) != 0) | (np.diff(batch["part"].to_numpy()) != 0),
        )
        row_idx, words, counts = _flatten_bags(batch)
        vocab, term_idx = _dictionary_encode(words)
        pair_keys, pair_idx = np.unique(
            (is_new_key.cumsum() - 1)[row_idx] * len(vocab) + term_idx,
            return_inverse=True,
        )
        bag_idx, term_idx = np.divmod(pair_keys, len(vocab))
        totals = np.bincount(pair_idx, counts).astype(np.int64)
        merged = _entries_to_bags(
            batch.select(_KEY).filter(is_new_key), bag_idx, vocab.take(term_idx), totals
        )
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _flatten_bags(bags: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Flatten bags into parallel arrays of row indices, terms and counts."""
    row_idx = np.repeat(np.arange(len(bags)), bags["terms"].value_lengths())
    return row_idx, bags["terms"].flatten(), bags["counts"].flatten().to_numpy()


def _entries_to_bags(
    keys: pa.RecordBatch, row_idx: np.ndarray, words: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    """Group entries into one bag per row of ``keys``. Entries must be sorted by ascending ``row_idx``."""
    to_list_array = partial(
        pa.ListArray.from_arrays,
        row_idx.searchsorted(np.arange(len(keys) + 1)).astype(np.int32),
    )
    return keys.append_column("terms", to_list_array(words)).append_column(
        "counts", to_list_array(counts)
    )
