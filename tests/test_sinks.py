import json
import re
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support.compare import assert_rows, get_final_plan, collect_rows
from tests.support.expected import enumerate_report_lines
from threadmill.operators.normalize import with_content_measures
from threadmill.operators.reports import LINK_TARGET_PATTERN
from threadmill.operators.validation import SchemaError, validate_staged_rows
from threadmill.schemas import EVENTS, MESSAGES, TABLES
from threadmill.scratch import materialize, create_scratch_folder, scratch_scope
from threadmill.sinks.keyed import KeyedTable
from threadmill.sinks.reports import (
    LINE_SCHEMA,
    read_markdown,
    report_file_path,
    write_reports,
)
from threadmill.sinks.store import Store
from threadmill.sources.tables import INPUT_SCHEMAS, InputTables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def messages(spark, awkward):
    return with_content_measures(
        InputTables(spark, awkward.folder).read("chat_messages")
    )


def test_append_accumulates_batches_and_ignores_duplicate_batch(
    store, messages, awkward
):
    assert store.read(MESSAGES).isEmpty()
    for batch in ("first", "second", "first"):
        store.append(MESSAGES, batch, messages)
    assert_rows(store.read(MESSAGES), awkward.chat.messages * 2)


def test_lookup_uses_predicate_pushdown(store, messages, awkward):
    store.append(MESSAGES, "first", messages)
    since = datetime(2025, 5, 1, tzinfo=UTC)
    result_df = store.lookup(MESSAGES, "conversations", since=since, role="user")
    dated_rows = [
        row for row in awkward.chat.by_id["conversations"] if row["created_at"]
    ]
    assert_rows(
        result_df,
        [
            row
            for row in dated_rows
            if row["created_at"] >= since and row["role"] == "user"
        ],
    )
    assert "PushedFilters: [IsNotNull(conversation_id)" in get_final_plan(result_df)


def test_registered_tables_reflect_active_batches(spark, store, messages):
    store.append(MESSAGES, "old", messages)
    store.register("chats")
    store.append(MESSAGES, "new", messages.limit(3), replaces=("old",))
    store.register("chats")
    assert [spark.table(f"chats.{name}").count() for name in TABLES] == [3, 0, 0, 0, 0]


@pytest.mark.parametrize(
    ("column", "value"), [("role", "Assistant"), ("content", None)]
)
def test_invalid_value_fails_append_without_partial_write(
    store, messages, column, value
):
    with pytest.raises(SparkRuntimeException, match=f"messages.{column} cannot be"):
        store.append(
            MESSAGES, "bad", messages.withColumn(column, lit(value).cast("string"))
        )
    assert store.read(MESSAGES).isEmpty()


def test_append_rejects_schema_mismatch(store, messages):
    with pytest.raises(SchemaError, match="role is missing.*order_index is string"):
        store.append(
            MESSAGES, "bad", messages.drop("role").withColumn("order_index", lit("1"))
        )


def test_valid_staged_rows_are_typed_and_round_trip_through_exports(
    spark, store, awkward
):
    store.admit("staged", InputTables(spark, awkward.folder).read("staged_rows"))
    assert_rows(
        store.rejected_rows.read(),
        [row for row in awkward.staged if not row["is_valid"]],
    )
    nested_fields = [(row.entities, row.span) for row in store.read(EVENTS).collect()]
    assert ({"z": "1", "a": "b"}, {"start": 3, "end": None}) in nested_fields
    for table in TABLES.values():
        stored = collect_rows(store.read(table))
        assert len(stored) == sum(
            row["is_valid"] and row["table_name"] == table.name
            for row in awkward.staged
        )
        store.export(table, store.read(table), "both")
        for file_format in ("parquet", "json"):
            assert sorted(
                map(repr, collect_rows(store.read_export(table, file_format)))
            ) == sorted(map(repr, stored))


def test_int64_overflow_is_clamped_logged_and_saved_to_side_table(spark, store, caplog):
    row = dict.fromkeys(
        [
            "conversation_id",
            "message_id",
            "content",
            "content_hash",
            "source_file",
            "role",
        ],
        "user",
    )
    staged = [
        (n, "messages", json.dumps(row | {"tokens_est": 1, "order_index": 10**n}))
        for n in (3, 30)
    ]
    store.admit(
        "staged",
        spark.createDataFrame(
            staged, "row_id bigint, table_name string, payload string"
        ),
    )
    assert {row.order_index for row in store.read(MESSAGES).collect()} == {
        1000,
        2**63 - 1,
    }
    assert "in 1 rows, such as row 30" in caplog.text
    assert store.wide_integers.read().collect() == [
        (30, "messages", "user", "order_index", str(10**30), staged[1][2])
    ]


def test_export_preserves_exact_values_on_int64_overflow(spark, store, caplog):
    row = dict.fromkeys(
        ["conversation_id", "label", "event_text", "event_type"], "metric"
    ) | {"extractor": "llm"}
    ends = [2**63 - 1, -(2**63), None, 2**63, str(-(2**63) - 1), 10**400]
    staged = [
        (i, "events", json.dumps(row | {"confidence": 1, "span": {"end": end}}))
        for i, end in enumerate(ends)
    ]
    store.export_offered(
        validate_staged_rows(
            spark.createDataFrame(staged, INPUT_SCHEMAS["staged_rows"])
        ),
        "parquet",
    )
    overflow_df = spark.read.parquet(
        store.folder / "exports/wide_integers.parquet"
    ).select("row_id", "field", "value")
    assert sorted(overflow_df.collect()) == [
        (i, "span.end", str(ends[i])) for i in (3, 4, 5)
    ]
    assert (
        store.read_export(EVENTS, "parquet").count() == 6 and "in 3 rows" in caplog.text
    )


def test_failed_export_preserves_previous_export(store, messages, awkward):
    store.export(MESSAGES, messages, "both")
    with pytest.raises(SparkRuntimeException):
        store.export(
            MESSAGES,
            messages.withColumn("content", raise_error("lost").cast("string")),
            "both",
        )
    for file_format in ("parquet", "json"):
        assert_rows(store.read_export(MESSAGES, file_format), awkward.chat.messages)
    assert store.folder.names() == ["exports"]


def test_export_overwrites_previous_and_preserves_schema_when_empty(store, messages):
    store.export(MESSAGES, messages, "both")
    part_files = Path(store.export_path(MESSAGES, "json")).glob("part-*")
    timestamps = {
        json.loads(line)["created_at"]
        for file in part_files
        for line in file.read_bytes().splitlines()
    }
    assert {None, "1969-12-31T23:59:59.750000Z"} < timestamps
    store.export(MESSAGES, messages.limit(0), "both")
    assert store.read_export(MESSAGES, "json").isEmpty()
    assert store.read_export(MESSAGES, "parquet").dtypes == messages.dtypes


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table, expected = (
        KeyedTable(
            spark, str(tmp_path), "name string, value int", ["name"], fold_after=2
        ),
        {},
    )
    batches = [
        {"a": [1, 2], "b": [3]},
        {"a": [4], "c": [5, 5]},
        {"b": [], "d": [6]},
        {"a": []},
        {"a": [7], "b": [8]},
    ]
    for batch_no, changes in enumerate(batches):
        updates_df = spark.createDataFrame(
            [(name, v) for name, values in changes.items() for v in values],
            "name string, value int",
        )
        table.upsert(
            batch_no,
            updates_df,
            clear=spark.createDataFrame([(name,) for name in changes], "name string"),
        )
        expected |= changes
        assert sorted(table.read().collect()) == sorted(
            (name, v) for name, values in expected.items() for v in values
        )
        assert len(table.changes.batches()) <= 2


def test_compaction_purges_deleted_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], fold_after=1)
    df = spark.range(50)
    table.upsert(0, df)
    table.upsert(1, df.filter("id = 3"), clear=df)
    assert table.changes.read().count() == 1 and table.read().count() == 1


def test_large_table_is_rewritten_only_when_changes_exceed_base_size(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], fold_after=4
    )
    key_df = spark.range(7, 8)
    table.upsert(0, spark.range(50_000).withColumn("value", lit(0)))
    [base_batch] = table.changes.batches()
    for batch_no in range(1, 9):
        table.upsert(batch_no, key_df.withColumn("value", lit(batch_no)))
    assert (
        base_batch in table.changes.batches() and table.changes.read().count() <= 50_003
    )
    assert (
        table.read(near=key_df).collect() == [(7, 8)] and table.read().count() == 50_000
    )
    for batch_no in range(9, 14):
        table.upsert(batch_no, spark.range(40_000).withColumn("value", lit(batch_no)))
    assert len(table.changes.batches()) == 1 and table.changes.read().count() == 50_000


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.upsert(1, spark.range(4).withColumn("value", lit(1)))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            2,
            spark.range(4).withColumn(
                "value", when(col("id") < 3, 2).otherwise(raise_error("lost"))
            ),
        )
    assert [row.value for row in table.read().collect()] == [1] * 4
    table.upsert(2, spark.range(4).withColumn("value", lit(2)))
    assert [row.value for row in table.read().collect()] == [2] * 4
    with pytest.raises(ValueError, match="Batch 0"):
        table.upsert(0, table.read())


def test_write_reports_preserves_lines_and_index_links_resolve(spark, tmp_path):
    long_path = f"convos/{'%E5%AD%97' * 40}.md"
    reports = {"convos/%2F.md": ["a\nb", "", "c\r"], long_path: ["long"]}
    reports["INDEX.md"] = [f"é{i}" for i in range(120_000)] + [
        f"- [(convos/x)]({path})" for path in reports
    ]
    rows = [
        (path, line_no, line)
        for path, lines in reports.items()
        for line_no, line in enumerate(lines)
    ]
    write_reports(spark.createDataFrame(rows[::-1], LINE_SCHEMA), str(tmp_path))

    index_lines = (tmp_path / "INDEX.md").read_text("utf-8").split("\n")
    assert index_lines[:-1] == reports["INDEX.md"][:-1]
    link_targets = [
        re.search(LINK_TARGET_PATTERN.replace(r"\z", "$"), line)[1]
        for line in index_lines[-2:]
    ]
    assert [(tmp_path / file).read_bytes() for file in link_targets] == [
        b"a\nb\n\nc\r",
        b"long",
    ]
    lines_by_path = {
        "INDEX.md": index_lines,
        link_targets[0]: ["a", "b", "", "c\r"],
        link_targets[1]: ["long"],
    }
    assert_rows(
        read_markdown(spark, str(tmp_path)), enumerate_report_lines(lines_by_path)
    )


@pytest.mark.parametrize("path", ["../x.md", "/x.md", "convos/../../x.md"])
def test_report_file_path_rejects_path_traversal(spark, path):
    with pytest.raises(SparkRuntimeException, match="leaves the reports folder"):
        spark.range(1).select(report_file_path(lit(path))).collect()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_folder = Store(spark, create_scratch_folder(spark, "inner")).folder
        assert inner_folder.exists()
    assert not inner_folder.exists() and outer_df.count() == 3
