"""Test streaming jobs on randomly ordered rows in three micro-batches, with a restart that replays the second."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows, collect_rows
from threadmill.operators.extraction import to_signals
from threadmill.plans import commands, feeds
from threadmill.plans.options import RunOptions
from threadmill.schemas import CLUSTERS, EVENTS, MESSAGES, VARIABLES
from threadmill.sinks.store import Store
from threadmill.sources.tables import InputTables
from threadmill.streaming import jobs, sources


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


@pytest.fixture
def stream(spark, awkward, store, tmp_path):
    def run_stream(table_name, read_stream, start_query, duplicates=0):
        (landing_dir := tmp_path / "landing").mkdir()
        rows = awkward.read(table_name)
        schema = pq.read_schema(f"{awkward.folder}/{table_name}.parquet")
        random.Random(1).shuffle(rows)
        for batch_no in (0, 1):
            pq.write_table(
                pa.Table.from_pylist(rows[batch_no::3], schema),
                landing_dir / f"{batch_no}.parquet",
            )
        start_query(
            read_stream(spark, str(landing_dir), files_per_batch=1)
        ).awaitTermination()
        for last_commit in Path(store.folder.path).glob("checkpoints/*/commits/*1*"):
            last_commit.unlink()
        pq.write_table(
            pa.Table.from_pylist(rows[2::3] + rows[:duplicates], schema),
            landing_dir / "2.parquet",
        )
        start_query(
            read_stream(spark, str(landing_dir), files_per_batch=1)
        ).awaitTermination()

    return run_stream


@pytest.fixture
def stream_messages(stream, awkward, store):
    return lambda job: stream(
        "chat_messages",
        sources.arriving_messages,
        lambda df: job(df, awkward.rules("base"), store),
    )


def test_ingest_exports(stream, store, awkward):
    stream(
        "export_files",
        sources.arriving_archives,
        lambda df: jobs.ingest_exports(df, store),
        duplicates=20,
    )
    assert_rows(store.read(MESSAGES), awkward.exported.messages)
    assert_rows(store.errors.read(), awkward.failed_files, ignore=["error"])


def test_ingest_folder_processes_new_files_incrementally(spark, store, tmp_path):
    (inbox := tmp_path / "in box" / "deep").mkdir(parents=True)
    (inbox / "idée 1+.txt").write_text("hello")
    (inbox / "empty.json").touch()
    jobs.ingest_folder(str(inbox.parent), store).awaitTermination()
    for last_commit in Path(store.folder.path).glob("checkpoints/*/commits/*0*"):
        last_commit.unlink()
    (inbox / "_draft.txt").write_text("draft")
    (inbox / ".x").write_text("hidden")
    jobs.ingest_folder(str(inbox.parent), store).awaitTermination()

    batch_store = commands.start(
        spark,
        "ingest",
        RunOptions(tmp_path / "out", inbox.parent, export_format="none"),
    ).store
    assert store.read(MESSAGES).count() == 3 and store.errors.read().count() == 1
    assert_rows(store.read(MESSAGES), collect_rows(batch_store.read(MESSAGES)))
    assert_rows(store.errors.read(), collect_rows(batch_store.errors.read()))
    clusters_df = commands.start(
        spark, "cluster", RunOptions(store.folder.path, export_format="none")
    ).read(CLUSTERS)
    assert clusters_df.count() == 3


def test_extract_signals(stream_messages, store, awkward):
    stream_messages(jobs.extract_signals)
    assert_rows(
        to_signals(store.read(EVENTS), store.read(VARIABLES)), awkward.chat.signals
    )


def test_track_features(stream_messages, store, awkward):
    stream_messages(jobs.track_features)
    assert_rows(jobs.features_table(store).read(), awkward.chat.features)


def test_count_daily_events(stream_messages, store, awkward):
    stream_messages(jobs.count_daily_events)
    assert_rows(jobs.daily_counts_table(store).read(), awkward.chat.daily_event_counts)


def test_track_open_blockers(stream_messages, store, awkward):
    stream_messages(jobs.track_open_blockers)
    assert_rows(jobs.open_blockers_table(store).read(), awkward.chat.open_blockers)


def test_mirror_latest_snapshots(stream, store, awkward):
    stream(
        "export_lines",
        sources.arriving_lines,
        lambda df: jobs.mirror_latest_snapshots(df, store),
        duplicates=20,
    )
    assert_rows(feeds.latest_snapshots(store).read(), awkward.latest_snapshots)
    assert_rows(store.rejected_lines.read(), awkward.rejected_lines, ignore=["reason"])


def test_merged_messages_do_not_depend_on_batching(spark, store, awkward):
    lines_df = InputTables(spark, awkward.folder).read("export_lines")
    for batch_no, condition in enumerate(["line_id >= 30", "line_id < 45"]):
        feeds.merge_reexports(store, batch_no, lines_df.filter(condition))
    assert_rows(feeds.merged_messages(store).read(), awkward.merged_messages)
