"""Tests for compaction and batch cleanup, verified with readers that ignore batch metadata."""

import json
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.test_commands import Interrupted, snapshot_mtimes
from threadmill import cli
from threadmill.filesystem import Folder, TemporaryFolder
from threadmill.operators.normalize import with_content_measures
from threadmill.plans import commands
from threadmill.plans.maintenance import compact_store
from threadmill.plans.options import RunOptions
from threadmill.plans.run import MissingInputError
from threadmill.schemas import MESSAGES, TABLES
from threadmill.sinks.batches import ORIGIN_BATCH_COLUMN, BatchTable
from threadmill.sinks.store import Store
from threadmill.sources.tables import InputTables


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*.parquet"))


def assert_readable_as_parquet(store, rows_by_table):
    for name, rows in rows_by_table.items():
        files = list_data_files(store.folder / f"tables/{name}")
        parquet_rows = [
            row
            for file in files
            for row in pq.ParquetFile(file)
            .read()
            .drop_columns(ORIGIN_BATCH_COLUMN)
            .to_pylist()
        ]
        assert (
            len(files) == 1
            and sorted(map(repr, parquet_rows))
            == rows
            == read_current_tables(store)[name]
        )


def read_current_tables(store):
    return {
        name: sorted(map(repr, collect_rows(store.read(table))))
        for name, table in TABLES.items()
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/out")


@pytest.fixture
def messages(spark, awkward):
    return with_content_measures(
        InputTables(spark, awkward.folder).read("chat_messages")
    )


def test_compacts_200_small_batches_into_one_file_and_preserves_batch_ids(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_index in range(200):
        (folder := tmp_path / f"batch={batch_index:03d}").mkdir()
        pq.write_table(pa.table({"id": [batch_index, 7]}), folder / "part-0.parquet")
        (folder / "_SUCCESS").touch()
    rows = collect_rows(table.read())
    batch_ids = table.batches()
    table.compact(["id"])
    assert len(table.read().inputFiles()) == 1 and len(table.unused_partitions()) == 200
    assert_rows(table.read(), rows)
    assert table.batches() == batch_ids and table.read(["042"]).collect() == [
        (7,),
        (42,),
    ]


def test_compaction_targets_file_size_splits_hot_key_and_skips_compacted_files(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "key bigint, noise bigint")
    for batch in range(3):
        df = spark.range(30_000, numPartitions=8).selectExpr(
            "least(id, 50) key", f"xxhash64(id, {batch}) noise"
        )
        table.append(str(batch), df)
    table.compact(["key"], file_bytes=200_000)
    partition = table.homes()["0"]
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(table.path_of(partition))
    ]
    assert (
        3 <= len(row_counts) <= 5
        and sum(row_counts) == 90_000
        and max(row_counts) < 2 * min(row_counts)
    )
    for batch in "34":
        table.append(batch, df.limit(1))
    table.compact(["key"], file_bytes=200_000)
    assert (
        table.homes()["2"] == partition != table.homes()["3"] == table.homes()["4"]
        and table.read().count() == 90_002
    )


def test_compacted_store_is_readable_as_parquet_and_accepts_updates(
    spark, store, tmp_path
):
    def prepare_batch(name, **notes):
        (input_dir := tmp_path / name).mkdir()
        for stem, text in notes.items():
            (input_dir / f"{stem}.txt").write_text(text)
        return RunOptions(
            store.folder.path,
            input_dir,
            export_format="none",
            reports="none",
            clusters=1,
        )

    # The notes are synthetic test data.
    commands.start(
        spark, "run", prepare_batch("first", a="Write the script.", b="It failed.")
    )
    commands.start(spark, "extract", prepare_batch("second", a="Write the script."))
    before = read_current_tables(store)
    cli.main(["maintain", "--out", store.folder.path])
    assert_readable_as_parquet(store, before)

    run = commands.start(
        spark, "update", replace(prepare_batch("third", c="Email it."), database="tidy")
    )
    assert run.covers == [run.run_id]
    before = read_current_tables(store)
    assert [len(rows) for rows in before.values()] == [4, 4, 3, 3, 9]
    assert all(Path(path).is_dir() for path in compact_store(spark, store.folder.path))
    assert_readable_as_parquet(store, before)
    assert [spark.table(f"tidy.{name}").count() for name in TABLES] == [4, 4, 3, 3, 9]
    mtimes = snapshot_mtimes(store.folder.path)
    assert (
        compact_store(spark, store.folder.path) == []
        and snapshot_mtimes(store.folder.path) == mtimes
    )


def test_compaction_interrupted_at_any_move_does_not_lose_or_duplicate_rows(
    spark, store, messages, awkward, monkeypatch
):
    for batch, replaces in [("a", []), ("b", ["a"]), ("c", ["b"]), ("d", [])]:
        store.append(MESSAGES, batch, messages, replaces)
    original_move, allowed_moves = Folder.move, []

    def move_or_interrupt(*args):
        if not allowed_moves:
            raise Interrupted
        allowed_moves.pop()
        original_move(*args)

    monkeypatch.setattr(Folder, "move", move_or_interrupt)
    while len(list_data_files(store.folder / "tables")) > 1:
        with suppress(Interrupted):
            compact_store(spark, store.folder.path)
        assert_rows(store.read(MESSAGES), awkward.chat.messages * 2)
        allowed_moves.append(True)
    for replayed_batch in "ad":
        store.append(MESSAGES, replayed_batch, messages)
    assert_rows(store.read_files(MESSAGES), awkward.chat.messages * 2)


def test_compacts_json_logs_and_quarantine_tables_and_preserves_batch_ids(
    spark, store, messages
):
    store.append(MESSAGES, "a", messages)
    # The failures are synthetic test data.
    failures_df = spark.createDataFrame(
        [("ingest", 'é\n"x"'), ("ingest", None)] * 2, "stage string, file string"
    )
    rejected_df = spark.createDataFrame([(1, "{")], "line_id bigint, payload string")
    for batch in "abc":
        store.errors.append(batch, failures_df)
        store.diagnostics.append(batch, failures_df.limit(0))
        store.rejected_lines.append(batch, rejected_df)
    before = [collect_rows(log.read()) for log in store.logs]
    compact_store(spark, store.folder.path)
    store.errors.append("b", failures_df)
    for log, rows in zip(store.logs, before):
        assert_rows(log.read(), rows)
        assert len(list(Path(log.folder.path).rglob("part-*"))) <= 1

    [file] = Path(store.errors.folder.path).rglob("part-*")
    records = list(map(json.loads, file.read_text().splitlines()))
    assert sorted(record.pop(ORIGIN_BATCH_COLUMN) for record in records) == sorted(
        "abc" * 4
    )
    assert_rows(store.errors.read(), records)
    assert store.errors.read(["b"]).count() == 4
    mtimes = snapshot_mtimes(store.folder.path)
    assert (
        compact_store(spark, store.folder.path) == []
        and snapshot_mtimes(store.folder.path) == mtimes
    )


def test_failed_export_commit_restores_previous_export(store, messages, monkeypatch):
    def failing_move(*_):
        raise OSError

    store.export(MESSAGES, messages.limit(2), "parquet")
    monkeypatch.setattr(TemporaryFolder, "move", failing_move)
    with pytest.raises(OSError):
        store.export(MESSAGES, messages.limit(5), "parquet")
    assert store.read_export(MESSAGES, "parquet").count() == 2


def test_compacted_batch_can_be_replaced(spark, store, messages):
    for batch, row_count in {"a": 2, "b": 3}.items():
        store.append(MESSAGES, batch, messages.limit(row_count))
    compact_store(spark, store.folder.path)
    store.append(MESSAGES, "c", messages.limit(7), replaces=["a"])
    assert store.read(MESSAGES).count() == 10
    store.register("replaced")
    assert spark.table("replaced.messages").count() == 10
    compact_store(spark, store.folder.path)
    assert store.read_files(MESSAGES).count() == 10


def test_compaction_skips_messages_used_as_streaming_source(spark, store, messages):
    with pytest.raises(MissingInputError):
        compact_store(spark, store.folder.path)
    for batch in "ab":
        store.append(MESSAGES, batch, messages)
    store.folder.write_text("checkpoints/track_features/metadata", "")
    files = list_data_files(store.folder.path)
    assert (
        compact_store(spark, store.folder.path) == []
        and list_data_files(store.folder.path) == files
    )


@pytest.mark.parametrize("moves_before_the_kill, rows", [(0, 2), (1, 2), (2, 5)])
def test_export_killed_at_any_move_leaves_a_complete_export(
    store, messages, monkeypatch, moves_before_the_kill, rows
):
    store.append(MESSAGES, "only", messages.limit(2))
    store.export(MESSAGES, messages.limit(2), "parquet")
    original_move = Folder.move
    moves_left = iter(range(moves_before_the_kill))

    def move_until_killed(folder, name, target):
        if next(moves_left, None) is None:
            raise SystemExit
        original_move(folder, name, target)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "move", move_until_killed)
        store.export(MESSAGES, messages.limit(5), "parquet")
    assert store.read_export(MESSAGES, "parquet").count() == rows
    compact_store(store.spark, store.folder.path)
    assert store.folder.names("exports") == [f"{MESSAGES.export_name}.parquet"]
    assert store.read_export(MESSAGES, "parquet").count() == rows
