"""Tests for content-defined chunking and passage deduplication."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import by_id, create_documents_df, prose, with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm import text_blocks as tb
from threadmill.llm.substring_dedup import (
    GEAR_TABLE,
    WINDOW_BYTES,
    ChunkingConfig,
    find_chunk_spans,
    find_repeated_passages,
    remove_repeated_passages,
)


def split_into_chunks(texts, config=ChunkingConfig()):
    spans = find_chunk_spans(tb.TextBlock(pa.array(texts, pa.string())), config)
    chunks = [
        spans.block.raw[start:end] for start, end in zip(spans.starts, spans.ends)
    ]
    return [chunks[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


def reference_chunks(data, config):
    hashes = [0]
    last_candidate = 0
    boundaries = [0]
    chunks = []
    for end, byte in enumerate(data[:-1], 1):
        hashes.append((2 * hashes[-1] + int(GEAR_TABLE[byte])) % 2**16)
        if end >= WINDOW_BYTES and hashes[end] >> 16 - config.mask_bits == 0:
            boundaries += [end] * (end - last_candidate >= config.min_bytes)
            last_candidate = end
    for start, end in zip(boundaries, [*boundaries[1:], len(data)]):
        while start < end:
            allowed_ends = range(
                start + max(config.max_bytes // 2, WINDOW_BYTES),
                start + config.max_bytes + 1,
            )
            chunk_end = (
                min(allowed_ends, key=hashes.__getitem__)
                if end - start > config.max_bytes
                else end
            )
            chunks.append(data[start:chunk_end])
            start = chunk_end
    return chunks


@settings(deadline=None)
@given(st.lists(st.text(max_size=200), min_size=1, max_size=5), st.integers(1, 5))
def test_chunks_match_rolling_hash_reference(texts, mask_bits):
    config = ChunkingConfig(mask_bits=mask_bits, min_bytes=4, max_bytes=20)
    assert split_into_chunks(texts, config) == [
        reference_chunks(text.encode(), config) for text in texts
    ]


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000)
    before, after = split_into_chunks([text, f"{text[:5000]}inserted{text[5000:]}"])
    assert len(before) > 300 and len(set(before) - set(after)) <= 3


def test_periodic_text_chunking_is_shift_invariant():
    for word in prose(4, 30).split():
        periodic_text = f"{word} " * 200
        chunks_by_shift = split_into_chunks(
            [periodic_text[shift:] for shift in range(8)]
        )
        assert len({chunk for chunks in chunks_by_shift for chunk in chunks[2:-1]}) == 1


def test_removes_only_repeated_passages(spark):
    passages = [prose(seed, 51) for seed in range(60)]
    header = prose(99, 14)
    texts = [
        f"{header}\n{prose(1000 + i, 20 + i)} é {passages[i % 60]} {prose(2000 + i, 30)}"
        for i in range(120)
    ]
    results = by_id(
        find_repeated_passages(create_documents_df(spark, texts).repartition(5))
    )
    assert all(
        results[i]["text"] == texts[i] and not results[i]["removed_spans"]
        for i in range(60)
    )
    for i in range(60, 120):
        row, text = results[i], texts[i]
        [(start, end)] = [span.values() for span in row["removed_spans"]]
        assert (
            row["text"] == text[:start] + text[end:]
            and row["removed_chars"] == end - start
        )
        assert text[start:end] == f"é {passages[i % 60]} "


def words_outside_repeated_windows(texts, window_size):
    seen = set()
    for text in texts:
        words, repeated_indices = text.split(), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                repeated_indices.update(range(start, start + window_size))
            seen.add(window)
        yield [word for i, word in enumerate(words) if i not in repeated_indices]


def test_remaining_words_match_sliding_window_reference(spark):
    rng = random.Random(0)
    config = ChunkingConfig(min_passage_bytes=10_000)
    passages = [prose(seed, 30 + seed) for seed in range(40)]
    texts = [
        f"{prose(1000 + i, rng.randrange(4))} {rng.choice(passages)}\n{prose(2000 + i, 3)} "
        f"{rng.choice(passages)} {prose(3000 + i, rng.randrange(4))}".strip()
        for i in range(200)
    ]
    results = by_id(
        find_repeated_passages(create_documents_df(spark, texts).repartition(3), config)
    )
    expected = list(words_outside_repeated_windows(texts, config.min_passage_words))
    assert [results[i]["text"].split() for i in range(200)] == expected


def test_removes_entire_passage_when_boundary_chunks_first_occur_elsewhere(spark):
    passage = prose(7, 80)
    original = f"{prose(8, 20)} one {passage} two"
    duplicate = f"{prose(9, 20)} three {passage} four"
    original_chunks, duplicate_chunks = split_into_chunks([original, duplicate])
    last_shared_chunk = [
        chunk for chunk in duplicate_chunks if chunk in original_chunks
    ][-1].decode()
    end = passage.rindex(last_shared_chunk) + len(last_shared_chunk)
    partial_match = (
        f"{passage[end - len(last_shared_chunk) - 40 : end]}# {prose(10, 20)}"
    )
    assert last_shared_chunk.encode() in split_into_chunks([partial_match])[0]
    results = by_id(
        find_repeated_passages(
            create_documents_df(spark, [partial_match, original, duplicate])
        )
    )
    assert [results[i]["text"] for i in range(3)] == [
        partial_match,
        original,
        f"{prose(9, 20)} three four",
    ]


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_deduplicates_later_copies_when_first_occurrence_is_partial(
    spark, set_conf, batch_rows
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    passages = [prose(seed, 51 + 20 * (seed % 2)).split() for seed in range(24)]
    doc_words = [words[:-7] for words in passages[:12]] + [
        words[7:] for words in passages[12:]
    ]
    doc_words += [words[1:-1] for words in passages[::3]] + passages * 5
    texts = [" ".join([f"{i}a", *words, f"{i}z"]) for i, words in enumerate(doc_words)]
    config = ChunkingConfig(min_passage_bytes=10_000)
    results = by_id(
        find_repeated_passages(create_documents_df(spark, texts).repartition(3), config)
    )
    expected = list(words_outside_repeated_windows(texts, config.min_passage_words))
    assert [results[i]["text"].split() for i in range(len(texts))] == expected


def test_preserves_text_with_short_matches_across_different_documents(spark):
    words = prose(1, 120).split()
    texts = [
        *(" ".join(words[start : start + 20]) for start in range(101)),
        " ".join(words),
    ]
    results = by_id(find_repeated_passages(create_documents_df(spark, texts)))
    assert [results[i]["text"] for i in range(len(texts))] == texts


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(mask_bits=2, min_bytes=3),
        ChunkingConfig(mask_bits=8),
    ],
)
def test_deduplicates_short_words_and_periodic_text_across_chunking_configs(
    spark, chunking
):
    rng = random.Random(3)
    passages = [
        " ".join(f"{rng.randrange(16 ** (1 + i % 3)):x}" for _ in range(51))
        for i in range(200)
    ]
    passages += ["la " * 70 + "la", "tra la " * 21 + "tra"]
    texts = [
        f"{prose(i, i % 7)} {i}a {passage} {i}z"
        for i, passage in enumerate(passages * 2)
    ]
    results = by_id(find_repeated_passages(create_documents_df(spark, texts), chunking))
    assert [results[i]["text"].split() for i in range(len(texts))] == list(
        words_outside_repeated_windows(texts, 45)
    )


def test_removes_repeats_within_document_and_in_unspaced_text(spark):
    passage = prose(1, 100)
    cjk_text = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(400))
    results = by_id(
        find_repeated_passages(
            create_documents_df(
                spark, [f"{passage} and {passage}", cjk_text, f"前{cjk_text}後"]
            )
        )
    )
    assert [results[i]["text"] for i in range(3)] == [
        f"{passage} and ",
        cjk_text,
        "前後",
    ]


def test_handles_edge_case_rows(spark):
    text, long_text = prose(2, 100), prose(3, 300_000)
    rows = [
        *enumerate([None, "", long_text, long_text, "short", "short"]),
        (8, text),
        (8, text),
        (None, text),
        (None, "alone"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert_rows(
        cleaned_df,
        [row for i, row in enumerate(collect_rows(docs_df)) if i not in (3, 8)],
    )
    assert find_repeated_passages(docs_df).count() == len(rows)
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0
