"""Split conversation text into fixed-size chunks and reassemble it, without collecting whole conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from threadmill.operators.ordering import OrderedGroups
from threadmill.schemas import MESSAGE_ORDER

DEFAULT_CHUNK_CHARS = 6000
CHUNK_KEY = ("conversation_id", "chunk_index")


def chunk_conversations(
    messages: DataFrame, chunk_chars: int = DEFAULT_CHUNK_CHARS
) -> DataFrame:
    """Split each conversation's newline-joined messages into consecutive chunks, or one if ``chunk_chars <= 0``.

    A running total gives each message its offset in the joined text. Messages are split at chunk boundaries, and
    fragments are only collected per chunk. Text is shuffled once, or twice for heavy (skewed) conversations.
    """
    contents = messages.select("conversation_id", *MESSAGE_ORDER, "content")
    light_groups, heavy_groups = OrderedGroups(
        contents, ["conversation_id"], MESSAGE_ORDER
    ).light_and_heavy()
    chunks = _chunks(light_groups, chunk_chars).union(
        _chunks(heavy_groups, chunk_chars)
    )
    return chunks.withColumn("chunk_chars", length("chunk_text").cast("bigint"))


def chunk_keys(
    messages: DataFrame, chunk_chars: int = DEFAULT_CHUNK_CHARS
) -> DataFrame:
    """Compute the keys of :func:`chunk_conversations` from message lengths, for jobs that do not need the text."""
    sizes = messages.groupBy("conversation_id").agg(
        (F.sum(length("content") + 1) - 1).alias("chars")
    )
    if chunk_chars <= 0:
        return sizes.select(
            "conversation_id", lit(0).cast("bigint").alias("chunk_index")
        )
    # Generate the indexes in blocks to keep arrays small even for very long conversations.
    block_size = 65_536
    last_index = call_function("div", col("chars") - 1, lit(chunk_chars))
    blocks = sizes.filter(col("chars") > 0).withColumn(
        "first", explode(sequence(lit(0), last_index, lit(block_size)))
    )
    indexes = sequence("first", least(col("first") + (block_size - 1), last_index))
    return blocks.select("conversation_id", explode(indexes).alias("chunk_index"))


def join_chunks(chunks: DataFrame, chunks_per_page: int) -> DataFrame:
    """Reassemble transcripts from unordered chunks, paginated to bound row size for conversations of any length."""
    page_index = call_function("div", col("chunk_index"), lit(chunks_per_page))
    return chunks.groupBy("conversation_id", page_index.alias("page_index")).agg(
        count("*").alias("chunk_count"),
        _concat_in_order("chunk_index", "chunk_text").alias("transcript"),
    )


def _chunks(conversations: OrderedGroups, chunk_chars: int) -> DataFrame:
    offset = col("offset")
    content = col("content")
    with_offsets = conversations.scan(
        sum_before={"offset": length(content) + 1}
    ).select(
        "conversation_id",
        greatest(offset - 1, lit(0)).alias("start"),
        when(offset == 0, content).otherwise(concat(lit("\n"), content)).alias("piece"),
    )
    if chunk_chars > 0:
        fragments = _split_at_chunk_ends(with_offsets, chunk_chars)
    else:
        fragments = with_offsets.withColumn("chunk_index", lit(0).cast("bigint"))
    return fragments.groupBy(*CHUNK_KEY).agg(
        _concat_in_order("start", "piece").alias("chunk_text")
    )


def _split_at_chunk_ends(with_offsets: DataFrame, chunk_chars: int) -> DataFrame:
    text, start = col("piece"), col("start")
    remaining_chars = (chunk_chars - start % chunk_chars).cast("int")
    # Split the overflow in one regex pass; a substring per chunk would rescan a long message from the start each time.
    overflow = regexp_extract_all(
        substr(text, remaining_chars + 1), lit(f"(?s).{{1,{chunk_chars}}}+"), 0
    )
    split_text = concat(array(substr(text, lit(1), remaining_chars)), overflow)
    fragments = when(octet_length(text) <= remaining_chars, array(text)).otherwise(
        split_text
    )
    return (
        with_offsets.select(
            "conversation_id", start, posexplode(fragments).alias("step", "piece")
        )
        .filter(text != "")
        .withColumn(
            "chunk_index", call_function("div", start, lit(chunk_chars)) + col("step")
        )
    )


def _concat_in_order(order_col: str, text_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )
