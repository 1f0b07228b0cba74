"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import greatest, length, lit, spark_partition_id

from tests.support.compare import get_final_plan
from threadmill.operators.fingerprints import conversation_fingerprints
from threadmill.operators.normalize import normalize_conversations
from threadmill.operators.skew import salted_join
from threadmill.operators.tfidf import Corpus
from threadmill.operators.topic_model import TopicModel
from threadmill.queries import model_calls, rules, signals
from threadmill.sources import exports
from threadmill.sources.tables import InputTables


def count_key_shuffles(plan):
    return len(re.findall(r"- Exchange (?:hash|range|Single)", plan))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (rules.events, 0),
        (rules.variables, 0),
        (signals.conversation_features, 1),
        (signals.top_variables, 1),
    ],
)
def test_text_is_searched_once_and_never_shuffled_by_key(
    spark, generated, query, shuffles
):
    plan = get_final_plan(query(spark, generated.folder))
    assert (plan.count("search_batches("), count_key_shuffles(plan)) == (1, shuffles)
    assert "BatchEvalPython" not in plan


def test_features_scan_is_pruned_to_two_columns(spark, generated):
    plan = get_final_plan(signals.conversation_features(spark, generated.folder))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<conversation_id:string,content:string>"
    ]


def test_ingest_parses_each_file_once_without_a_shuffle(spark, generated):
    parsed_df = exports.parse_files(
        InputTables(spark, generated.folder).read("export_files")
    )
    plan = get_final_plan(
        normalize_conversations(exports.file_conversations(parsed_df))
    )
    assert (
        "Exchange" not in plan
        and "EvalPython" not in plan
        and plan.count("MapInArrow") == 1
    )


def test_only_heavy_conversations_are_hashed_in_python(spark):
    def get_fingerprint_plan(id_expr):
        columns = (
            "'f' source_file",
            "0 conversation_pos",
            "id order_index",
            "sha2(string(id), 256) content_hash",
        )
        return get_final_plan(
            conversation_fingerprints(spark.range(5000).selectExpr(id_expr, *columns))
        )

    assert "MapInArrow" not in get_fingerprint_plan(
        "string(id % 1000) AS conversation_id"
    )
    assert "MapInArrow" in get_fingerprint_plan(
        "string(least(id, 1000)) AS conversation_id"
    )


def test_replies_are_parsed_once(spark, generated):
    assert (
        get_final_plan(model_calls.reply_items(spark, generated.folder)).count(
            '$1"$3~$2"'
        )
        == 1
    )


def test_top_terms_limit_is_applied_before_shuffle(spark, generated):
    corpus = Corpus.of(InputTables(spark, generated.folder).messages, [])
    model = TopicModel.of_grouping(
        corpus, corpus.conversations.withColumn("cluster_no", length("conversation_id"))
    )
    assert re.search("WindowGroupLimit.*Partial", get_final_plan(model.top_terms()))


def test_salted_join_preserves_rows_and_spreads_hot_key(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(20_000, numPartitions=4).withColumn(
        "key", greatest("id", lit(19_000))
    )
    joined_df = salted_join(df, df.groupBy("key").count(), "key", salt_by=["id"])
    assert sorted(joined_df.collect()) == [
        (max(n, 19_000), n, 19_001 if n <= 19_000 else 1) for n in range(20_000)
    ]
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 20_000 / 3
    )
