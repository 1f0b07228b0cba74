"""Order-sensitive conversation hashes and a corpus-level hash, for change detection between runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
)

from threadmill.functions.text import sha256
from threadmill.operators.ordering import SLICE, OrderedGroups
from threadmill.schemas import MESSAGE_ORDER

_HASHES_PER_PIECE = 512
_DIGEST_SCHEMA = pa.schema(
    [("key", pa.string()), ("hashes", pa.int64()), ("digest", pa.string())]
)


def conversation_fingerprints(messages: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each conversation's ``content_hash`` values, concatenated in message order.

    Small conversations are hashed in a single aggregation. A SHA-256 cannot be computed in parallel, but its input can:
    the slices of a skewed conversation are sorted and concatenated across many tasks, so the final task only streams
    the prebuilt pieces into the hash.
    """
    hashes = messages.select(
        col("conversation_id").alias("key"),
        *MESSAGE_ORDER,
        col("content_hash").alias("text"),
    )
    small_groups, skewed_groups = OrderedGroups(
        hashes, ["key"], MESSAGE_ORDER
    ).light_and_heavy()
    position = struct(*MESSAGE_ORDER).alias("position")
    row_no = row_number().over(Window.partitionBy("key", SLICE).orderBy(*MESSAGE_ORDER))
    pieces = (
        skewed_groups.sliced()
        .withColumn("piece_no", floor(row_no / _HASHES_PER_PIECE))
        .groupBy("key", SLICE, "piece_no")
        .agg(sort_array(collect_list(struct(position, "text"))).alias("run"))
        .select(
            "key",
            col("run")[0]["position"].alias("position"),
            array_join("run.text", "").alias("text"),
        )
    )
    ordered_hashes = sort_array(collect_list(struct(position, "text")))["text"]
    digests = small_groups.rows.groupBy("key").agg(
        count("*"), sha256(array_join(ordered_hashes, ""))
    )
    if skewed_groups.has_heavy_groups:
        digests = digests.union(
            _digest_in_order(pieces.withColumn("repeats", lit(1)), ["position"])
        )
    return digests.toDF("conversation_id", "message_count", "fingerprint")


def corpus_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Return one row with a ``messages_hash`` over all conversation fingerprints, independent of row order.

    Fingerprints are hashed per four-digit prefix first, so the final step concatenates at most 65,536 hashes.
    """
    counts = fingerprints.groupBy(col("fingerprint").alias("text")).agg(
        count("*").alias("repeats")
    )
    prefix_digests = _digest_in_order(
        counts.withColumn("key", substring("text", 1, 4)), ["text"]
    )
    ordered_digests = sort_array(collect_list(struct("key", "digest")))["digest"]
    return prefix_digests.agg(
        coalesce(F.sum("hashes"), lit(0)).alias("conversation_count"),
        sha256(array_join(ordered_digests, "")).alias("messages_hash"),
    )


def _digest_in_order(pieces: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Compute a SHA-256 per ``key`` over its ordered ``text`` values, each ``repeats`` times, in constant memory."""

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        )
        for key, group in groupby(rows, key=lambda row: row[0]):
            hasher, byte_count = hashlib.sha256(), 0
            for _, text, repeats in group:
                for _ in range(repeats):
                    hasher.update(text)
                    byte_count += len(text)
            yield {"key": key, "hashes": byte_count // 64, "digest": hasher.hexdigest()}

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_digests(batches)
        while batch := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(batch, _DIGEST_SCHEMA)

    sorted_df = pieces.repartition("key").sortWithinPartitions("key", *sort_cols)
    binary_df = sorted_df.select("key", col("text").cast("binary"), "repeats")
    return binary_df.mapInArrow(
        digest_batches, "key string, hashes bigint, digest string"
    )
