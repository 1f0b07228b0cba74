"""Tests for weighted MinHash clustering against brute-force all-pairs connected components."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    by_id,
    create_documents_df,
    replace_words,
    prose,
    with_clashing_columns,
)
from tests.support import get_data_folder
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm import near_duplicates, queries, shingles
from threadmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from threadmill.llm.weighted_minhash import WeightedMinHash


def brute_force_classes(texts, config=SimilarityConfig()):
    def count_shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    counts = {text: count_shingles(text) for text in texts.values()}
    doc_freq = Counter(
        shingle for term_freq in counts.values() for shingle in term_freq
    )
    num_texts = len(counts)
    min_idf = config.rarity_floor * (1 + math.log((1 + num_texts) / 2))
    idf = {
        shingle: max(1 + math.log((1 + num_texts) / (1 + n)), min_idf)
        for shingle, n in doc_freq.items()
    }
    weights = {
        text: sum(n * idf[shingle] for shingle, n in term_freq.items())
        for text, term_freq in counts.items()
    }
    classes = {
        text: min(doc_id for doc_id in texts if texts[doc_id] == text)
        for text in counts
    }
    for left, right in combinations(counts, 2):
        common = counts[left].keys() & counts[right].keys()
        overlap = sum(
            min(counts[left][shingle], counts[right][shingle]) * idf[shingle]
            for shingle in common
        )
        if overlap and overlap >= config.threshold * (
            weights[left] + weights[right] - overlap
        ):
            min_id, max_id = sorted([classes[left], classes[right]])
            classes = {
                text: min_id if class_id == max_id else class_id
                for text, class_id in classes.items()
            }
    return {doc_id: classes[text] for doc_id, text in texts.items()}


def collect_class_ids(df):
    return {doc_id: row["class_id"] for doc_id, row in by_id(df).items()}


@pytest.mark.parametrize("size", [3, 2500])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHash(bands=400, band_size=5, seed=1)
    elements = rng.integers(0, 1 << 64, size, np.uint64)
    weights = rng.uniform(0.1, 20, size)
    perturbed = weights * rng.uniform(0.2, 3, size)
    collision_rate = np.mean(
        sampler.samples(elements, weights)
        == sampler.samples(elements[::-1], perturbed[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights, perturbed).sum() / np.maximum(weights, perturbed).sum(),
        abs=0.035,
    )


def test_classes_match_brute_force_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 400)
    rng, texts = random.Random(5), []
    for seed in range(12):
        variants = [prose(seed, 160)]
        for step in range(rng.randint(1, 30)):
            variants.append(
                replace_words(
                    rng.choice(variants),
                    rng.sample(range(160), rng.randint(0, 5)),
                    step,
                )
            )
        texts += variants
    rng.shuffle(texts)
    expected = brute_force_classes(dict(enumerate(texts)))
    assert 20 < len(set(expected.values())) < len(texts) / 2
    assert (
        collect_class_ids(
            find_near_duplicate_classes(create_documents_df(spark, texts))
        )
        == expected
    )


def test_classes_match_brute_force_on_generated_documents(spark):
    data_dir = get_data_folder("sf0.001")
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_rows(queries.read_table(spark, data_dir, "documents"))
    }
    assert collect_class_ids(
        queries.near_duplicates(spark, data_dir)
    ) == brute_force_classes(texts)


def test_downweights_boilerplate_without_splitting_large_classes(spark):
    boilerplate = prose(1, 200)
    original = prose(2, 300)
    templated = [f"{boilerplate} {prose(100 + i, 22)}" for i in range(100)]
    duplicates = [replace_words(original, [i], i) for i in range(200)] + [
        original
    ] * 200
    classes = collect_class_ids(
        find_near_duplicate_classes(create_documents_df(spark, templated + duplicates))
    )
    assert classes == {doc_id: min(doc_id, 100) for doc_id in range(500)}


def test_skips_pairwise_comparison_just_below_threshold(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    spanning_links = near_duplicates._spanning_links

    def spanning_links_spy(non_members, members, similarity):
        comparison_count.add(len(non_members) * len(members))
        return spanning_links(non_members, members, similarity)

    monkeypatch.setattr(near_duplicates, "_spanning_links", spanning_links_spy)
    docs_df = create_documents_df(
        spark, [f"{prose(1, 200)} {prose(100 + i, 16 + i % 9)}" for i in range(1000)]
    )
    assert collect_class_ids(find_near_duplicate_classes(docs_df)) == {
        i: i for i in range(1000)
    }
    assert comparison_count.value == 0


def test_handles_edge_case_rows(spark):
    text, long_text = prose(3, 100), prose(4, 200_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                "?!",
                "...",
                "Two Words",
                "two, words!",
                long_text,
                replace_words(long_text, [5]),
            ]
        ),
        *[
            (9, text),
            (9, text),
            (None, text),
            (9, "another text under the same id"),
            (None, "no id at all"),
        ],
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    classes = [
        (0, 2),
        (0, 2),
        (2, 1),
        (3, 1),
        (4, 2),
        (4, 2),
        (6, 2),
        (6, 2),
        *[(9, 3)] * 3,
        (9, 1),
        (None, 1),
    ]
    expected = [
        dict(doc_id=row[0], class_id=class_id, class_size=size)
        for row, (class_id, size) in zip(rows, classes)
    ]
    assert_rows(find_near_duplicate_classes(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df, [collect_rows(docs_df)[i] for i in (0, 2, 3, 4, 6, 8, 11, 12)]
    )


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(create_documents_df(spark, [])).count() == 0
