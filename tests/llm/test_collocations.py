"""Test collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.llm.support import create_documents_df, prose, with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm import collocations
from threadmill.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    build_chunk_dictionary,
)


def brute_force_collocations(rows, config):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, config.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= config.min_count
        }
        subsumed = {
            longer[start : start + size]
            for longer in candidates
            for size in range(2, len(longer))
            for start in range(len(longer) - size + 1)
            if 100 * counts[longer]
            >= config.subsumed_percent * counts[longer[start : start + size]]
        }
        scored = []
        total = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for phrase in candidates - subsumed:
            split_counts = [
                (counts[phrase[:split]], counts[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * counts[phrase] // sum(pair)
            )
            score = 2_000_000 * counts[phrase] // (left + right)
            scored.append((-score, -counts[phrase], b" ".join(phrase), left, right))
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            metrics = {
                "count": -count,
                "left_count": left,
                "right_count": right,
                "total_words": total,
                "score": -score,
            }
            yield {"lang": lang, "rank": rank, "phrase": phrase.decode(), **metrics}


def assert_matches_reference(spark, rows, config):
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = list(brute_force_collocations(rows, config))
    assert_rows(mine_collocations(with_clashing_columns(docs), config), expected)
    return expected


def make_multilingual_rows():
    rng = random.Random(4)
    words = [
        "a",
        "B",
        "É",
        "é",
        "c\xa0d",
        "New York",
        "at the end of the day",
        "￮",
        "😀",
        "x\0",
        "\1",
        *"efghijk",
    ]
    separators = [" "] * 14 + ["  ", "\t", " . ", ",", "\r\n", "\v", "?!", ":", ";\f"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words)
            for _ in range(rng.randint(0, 150))
        )
        for _ in range(80)
    ]
    rows = [(rng.choice(["en", "en", "de", "", "und", None]), text) for text in texts]
    return [
        *rows,
        *rows[:10],
        ("fr", None),
        (None, ""),
        ("fr", " ., "),
        ("la", "la " * 400),
        ("it", "uno due"),
    ]


@pytest.mark.parametrize(
    "changes",
    [
        {"chunk_words": 1},
        {"chunk_words": 5, "top": 40},
        {"max_words": 2},
        {"max_words": 6},
    ],
)
def test_counts_each_phrase_once_regardless_of_chunk_boundaries(spark, changes):
    assert (
        len(
            assert_matches_reference(
                spark,
                make_multilingual_rows(),
                replace(CollocationConfig(min_count=3), **changes),
            )
        )
        > 100
    )


def test_saturated_prefilter_and_recursive_bucket_splits_match_reference(
    spark, monkeypatch
):
    for name, value in {
        "_MAX_SIEVE_CELLS": 1,
        "_FAN_OUT": 3,
        "_BUCKET_BYTES": 7000,
        "_TALLY_BYTES": 5000,
    }.items():
        monkeypatch.setattr(collocations, name, value)
    assert_matches_reference(
        spark, make_multilingual_rows(), CollocationConfig(min_count=5)
    )


def test_thresholds_and_ties_in_very_long_text(spark):
    phrase_counts = {
        "rare pair": 29,
        "p q": 30,
        "￮ y": 30,
        "😀 z": 30,
        "a b c": 40,
        "a b": 10,
        "b c": 11,
    }
    text = prose(1, 200_000) + "".join(
        f" {phrase}." * count for phrase, count in phrase_counts.items()
    )
    ranked_phrases = [
        row["phrase"]
        for row in assert_matches_reference(spark, [("en", text)], CollocationConfig())
    ]
    assert ranked_phrases == ["p q", "￮ y", "😀 z", "b c", "a b c"]


def test_duplicate_passages_share_chunks_at_different_offsets(spark):
    passage = prose("all", 3000)
    chunks = collect_rows(
        build_chunk_dictionary(
            create_documents_df(
                spark, [f"{prose(offset, offset)} {passage}" for offset in range(40)]
            )
        )
    )
    assert sum(len(row["chunk"]) for row in chunks) < 3 * len(passage)
    assert sum(
        len(row["chunk"]) for row in chunks if row["frequency"] == 40
    ) > 0.9 * len(passage)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left = 2**62 + 12345
    right = 2**63 - 1
    rows = [("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", phrase_count)]
    counts_df = spark.createDataFrame(
        rows, "lang string, words int, phrase string, count long"
    )
    [scored] = collect_rows(
        collocations._score_candidates(counts_df, CollocationConfig())
    )
    assert scored["score"] == 2_000_000 * phrase_count // (left + right)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert assert_matches_reference(spark, rows, CollocationConfig()) == []
