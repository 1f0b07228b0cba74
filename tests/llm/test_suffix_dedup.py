"""Tests for suffix arrays and for byte-level deduplication against a brute-force sliding window count."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, prose, with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm import suffix_array, suffix_dedup
from threadmill.llm.suffix_dedup import (
    DedupConfig,
    find_repeated_bytes,
    remove_repeated_bytes,
)


def brute_force_dedup(docs, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        raw[i : i + window_size]
        for _, raw in encoded_docs
        for i in range(len(raw) - window_size + 1)
    )
    for doc_id, raw in encoded_docs:
        removal_mask = bytearray(len(raw))
        for i in range(len(raw) - window_size + 1):
            if counts[raw[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(raw),
            "spans": spans,
            "kept": kept_bytes,
        }


def assert_matches_reference(spark, texts, config=DedupConfig()):
    docs_df = create_documents_df(spark, texts)
    expected = list(
        brute_force_dedup(
            [(row["doc_id"], row["text"]) for row in collect_rows(docs_df)],
            config.min_bytes,
        )
    )
    actual = collect_rows(find_repeated_bytes(with_clashing_columns(docs_df), config))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return expected


@settings(max_examples=400, deadline=None)
@given(
    st.one_of(
        st.binary(), st.lists(st.sampled_from(b"\0ab\xff"), max_size=80).map(bytes)
    ),
    st.integers(1, 90),
)
def test_two_stage_sort_orders_all_suffixes(raw, depth):
    order = suffix_array.build_suffix_array(raw, depth)
    prefixes = [raw[i : i + depth] for i in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(order) == list(range(len(raw))) and padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert suffix_array.build_lcp_array(raw, order, depth).tolist() == expected_lcp


def test_only_s_type_suffixes_are_sorted_directly(monkeypatch):
    raw = prose(1, 2000).encode()
    compared_offsets = []
    original_sort = suffix_array._sort_directly
    monkeypatch.setattr(
        suffix_array,
        "_sort_directly",
        lambda *args: compared_offsets.extend(args[1]) or original_sort(*args),
    )
    order = suffix_array.build_suffix_array(raw, 200)
    assert compared_offsets == [i for i in range(len(raw)) if raw[i:] < raw[i + 1 :]]
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    assert suffix_array.build_lcp_array(raw, order, 200)[1:].tolist() == [
        len(commonprefix([raw[a : a + 200], raw[b : b + 200]]))
        for a, b in zip(order, order[1:])
    ]


def test_edge_case_texts_match_reference(spark):
    shared = prose(1, 100)
    repeated = prose(2, 60)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E50)))
    texts = [
        *(
            f"<{shared[:199]}>",
            f"[{shared[:199]}]",
            f"<{shared[300:500]}>",
            f"[{shared[300:500]}]",
        ),
        *(
            f"{prose(3, 30)} {repeated} {prose(4, 5)} {repeated}",
            "é" + cjk_text + "é",
            "©" + cjk_text + "è",
        ),
        *(
            "a" * 200,
            "b" * 201,
            "\n" * 3000,
            "\0" * 450,
            "abc" * 900,
            None,
            "",
            "short",
            "short",
        ),
        # The first two texts together would match the third if matches could cross document boundaries.
        *(
            prose(5, 60)[:150],
            prose(5, 60)[151:300],
            f"{prose(5, 60)[:150]}\n{prose(5, 60)[151:300]}",
        ),
        *(
            (50, prose(6, 80)),
            (50, prose(6, 80)),
            (50, prose(7, 80)),
            (None, prose(8, 80) + repeated),
            (None, None),
        ),
    ]
    expected = assert_matches_reference(spark, texts)
    assert [
        row["n_bytes"] - len(row["kept"]) for row in expected[:4] + expected[7:9]
    ] == [0, 0, 200, 200, 0, 201]


@pytest.mark.parametrize(
    "repeats",
    [DedupConfig(1), DedupConfig(7, max_group=2), DedupConfig(24, max_group=3)],
)
def test_small_alphabets_with_many_overlapping_repeats(spark, repeats):
    rng = random.Random(repeats.min_bytes)
    fragments = [
        "".join(rng.choices("abé\n", k=rng.randint(1, repeats.min_bytes)))
        for _ in range(12)
    ]
    assert_matches_reference(
        spark,
        [
            "z",
            *("".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(60)),
        ],
        repeats,
    )


def test_finds_repeats_across_segments_of_long_text(spark):
    long_text = prose(1, 100_000)
    boundary = suffix_dedup._SEGMENT_WINDOWS
    expected = assert_matches_reference(
        spark,
        [
            long_text + long_text[500:900],
            long_text[boundary - 150 : boundary + 150],
            long_text[2 * boundary :][:200],
        ],
    )
    assert len(expected[0]["spans"]) == 4


def test_splits_skewed_anchor_groups_into_small_blocks(spark, monkeypatch):
    sort_block = suffix_dedup._single_in_block

    def sort_block_with_size_check(substrings, length):
        assert np.unique_counts(substrings["anchor"].to_numpy()).counts.max() <= 20
        return sort_block(substrings, length)

    monkeypatch.setattr(suffix_dedup, "_single_in_block", sort_block_with_size_check)
    texts = [
        f"{prose(2 * i, 40)} {prose('all', 60)} {prose(2 * i + 1, 40)}"
        for i in range(300)
    ]
    assert all(
        len(row["spans"]) == 1
        for row in assert_matches_reference(
            spark, texts + [texts[0]] * 150, DedupConfig(max_group=20)
        )
    )


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E50)))
    before = ["xé" + cjk_text + "éy", "©" + cjk_text + "è", None, "", "own"]
    after = ["xy", "", None, "", "own"]
    cleaned_df = remove_repeated_bytes(
        with_clashing_columns(create_documents_df(spark, before))
    )
    assert_rows(
        cleaned_df,
        collect_rows(
            expected_df := with_clashing_columns(create_documents_df(spark, after))
        ),
    )
    assert cleaned_df.dtypes == expected_df.dtypes


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_reference(spark, []) == []
