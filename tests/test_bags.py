"""Compare bag-of-words term counts with a groupBy count. All texts, including the corrupt ones, are synthetic."""

import pytest
from pyspark.sql.functions import col, count, explode

from tests.support.compare import assert_rows, collect_rows
from threadmill.functions.text import terms
from threadmill.operators import bags

TEXTS = [
    "The a_1, A_1;dog a",
    "",
    " ",
    "ab",
    "cd",
    "É éa ΟΔΟΣ İx 漢 漢字 a\u0301bc x²\u00a0ok😀ok",
    "tab\tbed\x00ab\x7f",
]


@pytest.mark.parametrize(
    ("bag_bytes", "batch_rows"), [(bags._BAG_BYTES, 10_000), (40, 3)]
)
def test_term_bags_match_groupby_counts(
    spark, set_conf, monkeypatch, bag_bytes, batch_rows
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    monkeypatch.setattr(bags, "_BAG_BYTES", bag_bytes)
    contents = [
        *map(str.encode, TEXTS),
        bytes(range(128)),
        b"cut\x80off \xff",
        None,
    ] * 4
    rows = [(["a", "b", None][i % 3], content) for i, content in enumerate(contents)]
    rows += [("wordless", b"the x"), ("unwritten", None)]
    messages = spark.createDataFrame(rows, "conversation_id string, content binary")
    messages = messages.withColumn("content", col("content").cast("string"))
    tokens = messages.select(
        "conversation_id", explode(terms(col("content"))).alias("term")
    ).filter("term != 'the'")
    term_bags = bags.build_term_bags(messages, ["the"])
    assert_rows(
        bags.explode_bags(term_bags),
        collect_rows(
            tokens.groupBy(tokens.columns).agg(count("*").alias("term_count"))
        ),
    )
    first_parts = term_bags.filter("part = 0").select("conversation_id")
    assert_rows(
        first_parts,
        [{"conversation_id": conv_id} for conv_id in ("a", "b", None, "wordless")],
    )


def test_long_conversation_is_split_into_small_bags(spark, monkeypatch):
    monkeypatch.setattr(bags, "_BAG_BYTES", 1000)
    messages = spark.range(5000).selectExpr(
        "'long' AS conversation_id", "'same w' || id AS content"
    )
    sizes = [len(row.terms) for row in bags.build_term_bags(messages, []).collect()]
    assert sum(sizes) == 5001 and max(sizes) < 200
