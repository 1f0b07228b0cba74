"""Mine collocations (words that co-occur unusually often) using prefix-free parsing (Boucher et al., 2019).

A word n-gram whose hash is divisible by ``chunk_words`` is a *trigger*, and a chunk spans from the start of one trigger
to the end of the next. Chunking is content-defined, so duplicate passages produce the same chunks regardless of their
position. The distinct chunks and their frequencies form the *dictionary*. Phrases are counted over the dictionary,
weighted by frequency, rather than over the corpus. A trigger is one word shorter than the longest phrase, so each
phrase fits entirely in the chunk where it starts; phrases that start in a closing trigger count toward the next chunk.

Phrases are counted in order of increasing length. Most occur only once and are pruned before the shuffle, because an
n-gram can be frequent only if both of its (n-1)-grams are. The rest are pre-aggregated in Arrow and packed into one row
per bucket for the shuffle. Each shuffle has a bounded fan-out, which keeps rows densely packed at any scale; a large
corpus needs two or three shuffles to reach its target bucket count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from threadmill.llm import text_blocks as tb
from threadmill.operators.skew import salted_join
from threadmill.scratch import discarding_shuffles, materialize, materialize_result

UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_IS_PHRASE_DELIMITER = tb.byte_class(lambda byte: byte in _PHRASE_DELIMITERS)
_IN_WORD = tb.byte_class(lambda byte: byte not in _PHRASE_DELIMITERS + b" \t")
_SPACE, _BREAK = b" \n"
_IN_LINE = tb.byte_class(lambda byte: byte != _BREAK)

# Caps the Bloom filter sent to tasks at 32 MB. A saturated filter only means that more phrases are counted.
_MAX_SIEVE_CELLS = 1 << 22
_PHRASES_PER_CELL = 4
# Limits on the average phrase bytes per bucket and on the bytes a task aggregates at once.
_BUCKET_BYTES, _TALLY_BYTES = 16 << 20, 4 << 20
_FAN_OUT, _RANKING_FAN_IN = 128, 32
_PARTIAL_COUNTS_SCHEMA = "bucket long, lang string, phrases binary, counts array<long>"
_PARTS_TYPE = pa.list_(pa.binary())
_BLOOM_ENTRY_TYPE = pa.struct({"cell": pa.int32(), "bits": pa.int64()})


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times; the ``top`` candidates are returned
    per language. A candidate is dropped if a longer one containing it has at least ``subsumed_percent`` of its count.
    ``chunk_words`` is the average distance between triggers and does not affect the result.
    """

    max_words: int = 4
    min_count: int = 30
    subsumed_percent: int = 80
    top: int = 2000
    chunk_words: int = 48

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.min_count, self.chunk_words) < 1:
            raise ValueError(
                "max_words must be at least 2, and min_count and chunk_words positive."
            )


def mine_collocations(
    docs: DataFrame, phrases: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations per language from rows of ``lang, text``.

    Output columns are ``lang, rank, phrase, count, left_count, right_count, total_words, score``.

    Texts are processed in full, with only A-Z lowercased. Words are delimited by spaces and tabs, and phrases by line
    breaks and ``.,;:!?``. A phrase's score is the minimum Dice coefficient over its two-way splits, in millionths,
    rounded down; ties go to the first split. Ranks start at 1 and are ordered by score, then count, then phrase bytes.
    A null language becomes ``und``, null and empty texts have no words, duplicate rows are each counted, extra columns
    are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    with discarding_shuffles(spark):
        counts = materialize_result(
            spark,
            lambda: count_phrases(
                materialize(build_chunk_dictionary(docs, phrases)), phrases
            ),
        )
    totals = counts.filter("words = 0").select(
        "lang", col("count").alias("total_words")
    )
    top_phrases = _rank_top_phrases(
        _score_candidates(counts.filter("words > 0"), phrases), phrases.top
    ).join(totals, "lang")
    return top_phrases.select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "total_words",
        "score",
    )


def build_chunk_dictionary(
    docs: DataFrame, phrases: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return ``lang, chunk, frequency`` for each distinct chunk.

    Within a chunk, each word is followed by a line feed at a phrase boundary and by a space otherwise. Only the last
    chunk of a text, which has no closing trigger, keeps its trailing separator.
    """
    chunks = explode(
        tb.block_udf(partial(_split_into_chunks, phrases), _PARTS_TYPE)("text")
    ).alias("chunk")
    chunked_docs = docs.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), chunks
    )
    return chunked_docs.groupBy("lang", "chunk").agg(count("*").alias("frequency"))


def count_phrases(
    dictionary: DataFrame, phrases: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return ``lang, words, phrase, count`` for each word and phrase that occurs at least ``min_count`` times.

    ``dictionary`` should be materialized. The row with ``words = 0`` holds the total word count for its language.
    """
    text_bytes = dictionary.agg(F.sum(F.length("chunk"))).first()[0] or 0
    counts_by_length, bloom_filter = [], None
    for num_words in range(1, phrases.max_words + 1):
        partial_counts = _aggregate_counts(
            dictionary,
            "chunk",
            partial(
                _extract_candidate_phrases,
                num_words,
                phrases.max_words - 1,
                bloom_filter,
            ),
        )
        counts = (
            _split_buckets(partial_counts, num_words * text_bytes // _BUCKET_BYTES)
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _filter_frequent_phrases(bucket, phrases.min_count),
                "lang string, phrase binary, count long",
            )
        )
        counts = materialize(
            counts.withColumns(
                {"words": lit(num_words), "phrase": col("phrase").cast("string")}
            )
        )
        if num_words == 1:
            total_cols = F.sum("count").alias("count"), lit(0).alias("words")
            counts_by_length.append(
                counts.filter("phrase = ''").groupBy("lang", "phrase").agg(*total_cols)
            )
        counts_by_length.append(frequent_phrases := counts.filter("phrase != ''"))
        if num_words == phrases.max_words or not (
            num_frequent := frequent_phrases.count()
        ):
            break
        bloom_filter = _sieve(
            frequent_phrases,
            num_words,
            min(-(-num_frequent // _PHRASES_PER_CELL), _MAX_SIEVE_CELLS),
        )
    return reduce(DataFrame.unionByName, counts_by_length).select(
        "lang", "words", "phrase", "count"
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases per language by taking the top-k of each shard and merging the lists in two stages."""
    sort_keys = (-col("score")).alias("by_score"), (-col("count")).alias("by_count")
    entry = struct(*sort_keys, "phrase", "count", "left_count", "right_count", "score")
    shard = pmod(F.hash("phrase"), lit(_RANKING_FAN_IN**2))
    entries = scored.select("lang", shard.alias("share"), entry.alias("entry"))
    ranked = entries.withColumn(
        "place", row_number().over(Window.partitionBy("lang", "share").orderBy("entry"))
    )
    merged = ranked.filter(col("place") <= top).groupBy(
        "lang", col("share") % _RANKING_FAN_IN
    )
    merged = merged.agg(
        F.slice(sort_array(collect_list("entry")), 1, top).alias("best")
    ).groupBy("lang")
    merged = merged.agg(
        F.slice(sort_array(flatten(collect_list("best"))), 1, top).alias("best")
    )
    top_phrases = merged.select("lang", posexplode("best"))
    return top_phrases.select(
        "lang", (col("pos") + 1).cast("long").alias("rank"), "col.*"
    )


def _score_candidates(counts: DataFrame, phrases: CollocationConfig) -> DataFrame:
    """Score each candidate at its lowest-scoring split, dropping those subsumed by a longer phrase.

    Every subphrase of a candidate is itself present in ``counts``.
    """
    num_words = col("words")
    words = split("phrase", " ")

    def to_decimal(col_name: str) -> Column:
        return col(col_name).cast("decimal(20,0)")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice(words, lit(start), length), " ")

    candidates = counts.filter(num_words > 1)
    splits = candidates.withColumn("cut", explode(sequence(lit(1), num_words - 1)))
    halves = array(slice_phrase(1, col("cut")), slice_phrase(col("cut") + 1, num_words))
    split_parts = splits.select(
        "*", posexplode(halves).alias("side", "half")
    ).withColumn("part", struct("lang", "half"))
    part_counts = counts.select(
        struct("lang", col("phrase").alias("half")).alias("part"),
        col("count").alias("own"),
    )
    left_count, right_count = (
        F.max(when(col("side") == side, col("own"))) for side in (0, 1)
    )
    score = call_function(
        "div",
        2 * MAX_SCORE * to_decimal("count"),
        to_decimal("left_count") + to_decimal("right_count"),
    )
    min_score_splits = (
        salted_join(split_parts, part_counts, "part", ["phrase"])
        .groupBy("lang", "phrase", "count", "cut")
        .agg(left_count.alias("left_count"), right_count.alias("right_count"))
        .groupBy("lang", "phrase")
        .agg(
            F.min(
                struct(
                    score.alias("score"), "cut", "count", "left_count", "right_count"
                )
            ).alias("weakest")
        )
        .select("lang", "phrase", "weakest.*")
    )
    superphrase_counts = (
        counts.filter(num_words > 2)
        .withColumn("length", explode(sequence(lit(2), num_words - 1)))
        .withColumn("first", explode(sequence(lit(1), num_words - col("length") + 1)))
        .groupBy("lang", slice_phrase(col("first"), col("length")).alias("phrase"))
        .agg(F.max("count").alias("longer"))
    )
    is_subsumed = 100 * to_decimal("longer") >= phrases.subsumed_percent * to_decimal(
        "count"
    )
    return (
        min_score_splits.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .drop("cut", "longer")
    )


def _split_into_chunks(phrases: CollocationConfig, texts: pa.Array) -> pa.ListArray:
    block = tb.TextBlock(pc.ascii_lower(texts))
    overlap = phrases.max_words - 1
    words = block.words(_IN_WORD)
    # Keep one separator byte after each word, encoding only whether it is a phrase boundary.
    data = np.frombuffer(block.raw, np.uint8).copy()
    keep_mask = block.mask(_IN_WORD).copy()
    data[words.ends] = np.where(
        np.logical_or.reduceat(block.mask(_IS_PHRASE_DELIMITER), words.starts),
        _BREAK,
        _SPACE,
    )
    keep_mask[words.ends] = True
    word_offsets = tb.lengths_to_offsets(words.ends - words.starts + 1)

    ngram_starts, hashes = tb.hash_ngrams(
        words.hashes(), text_indices := words.owners(), overlap
    )
    starts = np.union1d(
        ngram_starts[hashes % phrases.chunk_words == 0],
        words.bounds[:-1][words.per_text > 0],
    )
    next_starts = np.append(starts, len(text_indices))[1:]
    has_trigger = next_starts < words.bounds[text_indices[starts] + 1]
    end_offsets = word_offsets[next_starts + overlap * has_trigger] - has_trigger
    return tb.to_list_array(
        starts.searchsorted(words.bounds),
        tb.slice_bytes(data[keep_mask].tobytes(), word_offsets[starts], end_offsets),
    )


def _extract_candidate_phrases(
    length: int, overlap: int, sieve: np.ndarray | None, chunks: pa.RecordBatch
) -> pa.Table:
    """Extract the phrases of ``length`` words that start before each chunk's closing trigger.

    If the Bloom filter ``sieve`` is given, keep a phrase only if both of its (n-1)-grams pass the filter.
    """
    block = tb.TextBlock(chunks["chunk"])
    data = np.frombuffer(block.raw, np.uint8)
    words = block.words(tb.NOT_SPACE)
    start_limits = words.bounds[1:] - overlap * (data[block.bounds[1:] - 2] != _BREAK)
    word_hashes = words.hashes()
    chunk_indices = words.owners()
    segment_ids = tb.lengths_to_offsets(data[words.ends] == _BREAK)
    starts, hashes = tb.hash_ngrams(word_hashes, segment_ids, length)
    keep_mask = starts < start_limits[chunk_indices[starts]]
    if sieve is not None:
        subphrase_starts, subphrase_hashes = tb.hash_ngrams(
            word_hashes, segment_ids, length - 1
        )
        cells, bits = _compute_bloom_bits(subphrase_hashes, len(sieve))
        passes_filter = np.zeros(len(chunk_indices), np.bool_)
        passes_filter[subphrase_starts] = sieve[cells] & bits == bits
        keep_mask &= passes_filter[starts] & passes_filter[starts + 1]
    starts, chunk_metadata = starts[keep_mask], chunks.drop_columns("chunk").take(
        chunk_indices[starts[keep_mask]]
    )
    phrase_texts = pc.binary_join_element_wise(
        *(words.take(starts + offset) for offset in range(length)), b" "
    )
    columns = {
        "bucket": (hashes[keep_mask] % _FAN_OUT).view(np.int64),
        "lang": chunk_metadata["lang"],
        "phrase": phrase_texts,
    }
    return pa.table({**columns, "count": chunk_metadata["frequency"]})


def _aggregate_counts(
    df: DataFrame, text: str, extract_counts: Callable[[pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Pre-aggregate the ``bucket, lang, phrase, count`` rows that ``extract_counts`` returns for each block of input.

    Blocks are sized by the column named by ``text``. Each block yields one row per bucket and language, with
    newline-delimited ``phrases`` and their ``counts``.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in tb.iter_row_blocks(batch, text, _TALLY_BYTES)
        ):
            phrase_counts = _sum_counts_by_key(
                pa.concat_tables(map(extract_counts, tb.iter_row_blocks(block, text))),
                "bucket",
                "lang",
                "phrase",
            )
            grouped = phrase_counts.group_by(["bucket", "lang"], use_threads=False)
            grouped = grouped.aggregate([("phrase", "list"), ("count", "list")])
            packed = {
                "phrases": pc.binary_join(grouped["phrase_list"], b"\n"),
                "counts": grouped["count_list"],
            }
            yield from pa.table(
                {"bucket": grouped["bucket"], "lang": grouped["lang"], **packed}
            ).to_batches()

    return df.mapInArrow(aggregate_partition, _PARTIAL_COUNTS_SCHEMA)


def _split_buckets(partial_counts: DataFrame, min_buckets: int) -> DataFrame:
    """Redistribute the partial counts into at least ``min_buckets`` buckets."""

    def rebucket(num_buckets: int, fan_out: int, batch: pa.RecordBatch) -> pa.Table:
        unpacked = _unpack_counts(pa.table(batch))
        hashes = tb.mix64(
            tb.TextBlock(batch["phrases"]).words(_IN_LINE).hashes()
            + np.uint64(num_buckets)
        )
        return unpacked.set_column(
            0,
            "bucket",
            pa.array(
                unpacked["bucket"].to_numpy() * fan_out
                + (hashes % fan_out).view(np.int64)
            ),
        )

    num_buckets, num_partitions = _FAN_OUT, int(
        partial_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    while num_buckets < min_buckets:
        fan_out, salt = min(-(-min_buckets // num_buckets), _FAN_OUT), pmod(
            F.hash("phrases"), lit(4 * num_partitions // num_buckets + 1)
        )
        repartitioned = partial_counts.repartition("bucket", salt).sortWithinPartitions(
            "bucket", "lang"
        )
        partial_counts, num_buckets = (
            _aggregate_counts(
                repartitioned, "phrases", partial(rebucket, num_buckets, fan_out)
            ),
            num_buckets * fan_out,
        )
    return partial_counts


def _unpack_counts(partial_counts: pa.Table) -> pa.Table:
    group_keys = partial_counts.select(["bucket", "lang"]).take(
        pc.list_parent_indices(partial_counts["counts"])
    )
    phrases = pc.list_flatten(pc.split_pattern(partial_counts["phrases"], "\n"))
    return group_keys.append_column("phrase", phrases).append_column(
        "count", pc.list_flatten(partial_counts["counts"])
    )


def _filter_frequent_phrases(partial_counts: pa.Table, min_count: int) -> pa.Table:
    """Return one bucket's frequent phrases, plus its unfiltered total count per language keyed by the empty phrase."""
    phrase_counts = _sum_counts_by_key(_unpack_counts(partial_counts), "lang", "phrase")
    totals = _sum_counts_by_key(phrase_counts, "lang")
    totals = totals.add_column(
        1, "phrase", pa.array([b""] * len(totals), phrase_counts["phrase"].type)
    )
    return pa.concat_tables(
        [phrase_counts.filter(phrase_counts["count"].to_numpy() >= min_count), totals]
    )


def _sum_counts_by_key(counts: pa.Table, *key: str) -> pa.Table:
    summed = counts.group_by(list(key), use_threads=False).aggregate([("count", "sum")])
    return summed.select(key).append_column("count", summed["count_sum"])


def _sieve(frequent_phrases: DataFrame, length: int, size: int) -> np.ndarray:
    """Build a Bloom filter of ``size`` 64-bit cells from the frequent ``length``-word phrases in all languages."""

    def compute_bloom_entries(phrase_texts: pa.Array) -> pa.StructArray:
        words = tb.TextBlock(phrase_texts).words(tb.NOT_SPACE)
        cells, bits = _compute_bloom_bits(
            tb.hash_ngrams(words.hashes(), words.owners(), length)[1], size
        )
        return tb.to_struct_array(cell=cells, bits=bits)

    entries = frequent_phrases.select(
        tb.block_udf(compute_bloom_entries, _BLOOM_ENTRY_TYPE)("phrase").alias("mark")
    )
    cell_masks = (
        entries.groupBy("mark.cell").agg(bit_or("mark.bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def _compute_bloom_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index (from its high 32 bits) and three-bit mask (from its low 32 bits)."""
    bits = reduce(
        np.bitwise_or, (np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12))
    )
    return ((hashes >> 32) * size >> 32).view(np.int64), bits.view(np.int64)
