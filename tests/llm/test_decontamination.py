"""Test that winnowing finds exactly the same matches as a brute-force sliding-window scan."""

import random
import re

import pytest

from tests.llm.support import by_id, create_documents_df, prose, with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm import decontamination
from threadmill.llm.decontamination import (
    WinnowingConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(doc_id, text, items, window_size=13):
    words = split_words(text)
    hits = set()
    item_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        size = min(window_size, len(item))
        windows = {item[i : i + size] for i in range(len(item) - size + 1)}
        for i in range(len(words) * bool(item)):
            if words[i : i + size] in windows:
                hits.update(range(i, i + size))
                item_ids.add(item_id)
    starts = sorted(i for i in hits if i - 1 not in hits)
    ends = sorted(i for i in hits if i + 1 not in hits)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hits),
        "item_ids": sorted(item_ids - {None}),
        "hit_spans": [
            {"start": start, "end": end + 1} for start, end in zip(starts, ends)
        ],
        "contaminated": bool(hits) and 20 * len(hits) >= len(words),
    }


def create_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "winnowing, sieve_bits", [(WinnowingConfig(), 1 << 28), (WinnowingConfig(9, 3), 64)]
)
def test_finds_every_shared_window_with_small_vocabulary(
    spark, monkeypatch, winnowing, sieve_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "É", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = list(
        enumerate(
            generate_text(n_words) for n_words in (6, 7, 8, 9, 12, 13, 14, 30, 60, 200)
        )
    )
    texts = [generate_text(rng.randint(0, 120)) for _ in range(60)] + [
        "a " * 50,
        *(item for _, item in items),
    ]
    actual = by_id(
        compute_benchmark_overlap(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            winnowing,
        )
    )
    assert actual == {
        i: brute_force_overlap(i, text, items, winnowing.window_words)
        for i, text in enumerate(texts)
    }


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_words = prose(1, 40).split()
    texts = [
        " ".join([prose(2, n_clean), *item_words[5 : 5 + n_shared]])
        for n_clean, n_shared in [(247, 13), (248, 13), (1, 12)]
    ]
    docs = create_documents_df(spark, texts)
    benchmark_df = create_benchmark_df(spark, [(1, " ".join(item_words))])
    actual = by_id(compute_benchmark_overlap(docs, benchmark_df))
    assert [(actual[i]["n_hit"], actual[i]["contaminated"]) for i in range(3)] == [
        (13, True),
        (13, False),
        (0, False),
    ]
    assert sorted(by_id(drop_contaminated(docs, benchmark_df))) == [1, 2]


def test_handles_edge_case_rows(spark):
    item = prose(1, 20)
    items = [
        (1, item),
        (1, item),
        (10, item),
        (None, "no id"),
        (3, None),
        (4, ""),
        (5, "?"),
        (6, "Single"),
    ]
    rows = [
        *enumerate([None, "", "No id here", f"{prose(2, 100_000)} {item}"]),
        (None, "single"),
        (7, item),
        (7, item),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, (7, "clean under the same id")])
    )
    expected = [
        brute_force_overlap(row["doc_id"], row["text"], items)
        for row in collect_rows(docs)
    ]
    assert_rows(
        compute_benchmark_overlap(docs, create_benchmark_df(spark, items)),
        expected,
        ignore=["hit_spans"],
    )

    clean_df = drop_contaminated(docs, create_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df,
        [
            row
            for row, overlap in zip(collect_rows(docs), expected)
            if not overlap["contaminated"]
        ],
    )


def test_handles_empty_tables(spark):
    assert (
        compute_benchmark_overlap(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "item")])
        ).count()
        == 0
    )
    overlap_df = compute_benchmark_overlap(
        create_documents_df(spark, ["two words"]), create_benchmark_df(spark, [])
    )
    assert collect_rows(overlap_df) == [brute_force_overlap(0, "two words", [])]
