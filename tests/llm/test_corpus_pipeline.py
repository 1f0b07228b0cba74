"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    replace_words,
    prose,
    with_clashing_columns,
)
from tests.support.compare import collect_rows

BENCHMARK_ITEM = prose(900, 30)


def tables(spark, path, rows):
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return docs


def test_applies_every_stage(spark, tmp_path):
    clean = [prose(seed, 200) for seed in range(10)]
    passage = prose(800, 80)
    texts = [
        *clean,
        f"{prose(10, 60)} {passage} {prose(11, 60)}",
        # 180 words remain after cleaning; mixing must select them to get closest to the source's 1,700-word target.
        f"Sign in\n{prose(12, 90)} {passage} {prose(13, 90)}",
        *[
            None,
            "",
            "too short",
            prose(14, 200).upper(),
            clean[0],
            replace_words(clean[1], [50]),
            f"{prose(15, 99)} {BENCHMARK_ITEM}",
        ],
    ]
    rows = [
        (doc_id, text, None, None if doc_id < 2 else "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs = tables(spark, tmp_path, [*rows, rows[3]])

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == docs.columns
    actual = collect_rows(mixed_df)
    doc_counts = Counter(row["doc_id"] for row in actual)
    assert (
        set(doc_counts) <= set(range(12))
        and len(doc_counts) >= 10
        and doc_counts[0] + doc_counts[1] == 3
    )
    assert all(
        (row["text"] == texts[row["doc_id"]]) != (row["doc_id"] == 11) for row in actual
    )
    assert all(
        row["n_chars"] == len(row["text"]) and "Sign in" not in row["text"]
        for row in actual
    )
    assert {row["doc_id"] for row in actual if passage in row["text"]} <= {
        10
    } and 11 in doc_counts
    assert {row["text"] for row in actual if row["doc_id"] == 11} == {
        f"{prose(12, 90)} {prose(13, 90)}"
    }


def test_null_id_and_very_long_text_pass_every_stage(spark, tmp_path):
    long_text = prose(1, 200_000)
    unique_text = prose(2, 100)
    overlapping_text = " ".join([unique_text, *long_text.split()[:100]])
    tables(
        spark,
        tmp_path,
        [(7, long_text, "en", "web", None), (None, overlapping_text, "en", "web", 0)],
    )
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    }
    assert actual == {7: long_text, None: f"{unique_text} "}


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = tables(spark, tmp_path, [])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == docs.columns and mixed_df.count() == 0
