import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from threadmill import cli
from threadmill.operators.validation import SchemaError
from threadmill.plans import commands
from threadmill.plans.options import RunOptions
from threadmill.plans.run import MissingInputError
from threadmill.schemas import EVENTS, MESSAGES, PREDICTIONS, VARIABLES
from threadmill.sinks.store import Store

# Synthetic test conversations.
CHATS = [
    {
        "id": "trip",
        "messages": [
            {"content": "Write a summary of the ferry plan."},
            {"content": "Done.", "role": "assistant"},
        ],
    },
    {"id": "bug/1", "messages": [{"content": "The script hit an exception."}]},
]
ROW_COUNTS = {
    "messages": 4,
    "events": 4,
    "variables": 3,
    "clusters": 3,
    "predictions": 9,
    "errors": 1,
}
UPDATED_COUNTS = {
    "messages": 6,
    "events": 5,
    "variables": 5,
    "clusters": 4,
    "predictions": 12,
    "errors": 1,
}


class Interrupted(Exception):
    pass


@pytest.fixture
def options(tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "chats.json").write_text(json.dumps(CHATS))
    (input_dir / "note.txt").write_text("Buy basil.")
    (input_dir / "cut.json").write_text('[{"id"')
    (input_dir / "labels.json").write_text(
        '[{"conversation_id": "trip", "completion": 1}]'
    )
    return RunOptions(output=tmp_path / "out", input=input_dir, export_format="none")


@pytest.fixture
def later(options, tmp_path):
    # A second input batch, also synthetic.
    (input_dir := tmp_path / "later").mkdir()
    (input_dir / "trip.txt").write_text("Email me the basil.")
    (input_dir / "zoo.txt").write_text("Unclear.")
    return replace(options, input=input_dir)


def row_counts(store):
    return dict(row[:2] for row in store.row_counts().collect())


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def snapshot_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(folder).rglob("*")
        if path.is_file()
    }


def test_cli_runs_full_pipeline(spark, options):
    cli.main(["run", "--in", options.input, "--out", options.output])
    output_dir = Path(options.output)
    assert row_counts(Store(spark, options.output)) == ROW_COUNTS
    export_names = ("conversations", "events", "variables", "clusters", "predictions")
    assert {path.name for path in (output_dir / "exports").iterdir()} == {
        f"{name}.{extension}"
        for name in export_names
        for extension in ("parquet", "json")
    }
    assert {"messages", "events", "variables"} < json.loads(
        (output_dir / "meta/schema.json").read_text()
    ).keys()
    reports_dir = to_local_path(
        json.loads((output_dir / "meta/run.json").read_text())["outputs"]["reports"]
    )
    assert (reports_dir / "INDEX.md").read_text().splitlines()[3:] == [
        "- [trip](convos/trip.md)",
        "- [bug/1](convos/bug%2F1.md)",
        "- [note](convos/note.md)",
    ]
    assert (
        "- blocker: env_error (exception)\n"
        in (reports_dir / "convos/bug%2F1.md").read_text()
    )
    assert (reports_dir / "clusters.md").read_text().count("## cluster-") == 3


def test_run_resumed_after_every_step_matches_uninterrupted_run(spark, options):
    steps = []

    def interrupt(step):
        steps.append(step)
        raise Interrupted

    with pytest.raises(Interrupted):
        commands.start(spark, "run", options, on_step=interrupt)
    while "manifest" not in steps:
        assert not Path(options.output, "meta/run.json").exists()
        with pytest.raises(Interrupted):
            commands.restart(spark, options.output, on_step=interrupt)
    final_mtimes = snapshot_mtimes(options.output)
    assert (
        row_counts(commands.restart(spark, options.output, on_step=interrupt).store)
        == ROW_COUNTS
    )
    assert (
        len(steps) == len(set(steps))
        and snapshot_mtimes(options.output) == final_mtimes
    )


def test_restart_with_missing_completion_markers_does_not_duplicate_rows(
    spark, options
):
    run = commands.start(spark, "extract", options)
    for marker in to_local_path(run.notes.path).glob("*.done"):
        marker.unlink()
    (
        to_local_path(run.store.table(VARIABLES).path_of(run.run_id)) / "_SUCCESS"
    ).unlink()
    assert row_counts(commands.restart(spark, options.output).store) == ROW_COUNTS | {
        "clusters": 0,
        "predictions": 0,
    }


def test_standalone_stages_process_all_ingested_batches(spark, options, later):
    store_options = RunOptions(
        output=options.output, export_format="none", reports="table"
    )
    commands.start(spark, "ingest", options)
    with pytest.raises(MissingInputError, match="No events"):
        commands.start(spark, "predict", store_options)
    commands.start(spark, "extract", store_options)
    commands.start(spark, "ingest", later)
    with pytest.raises(MissingInputError, match="do not cover"):
        commands.start(spark, "predict", store_options)
    for command in ("extract", "cluster", "predict", "report"):
        run = commands.start(spark, command, store_options)
    assert row_counts(run.store) == UPDATED_COUNTS
    assert run.read(PREDICTIONS).filter("model = 'logreg'").count() == 4


def test_update_extracts_incrementally_and_reports_on_all_batches(
    spark, options, later
):
    with pytest.raises(MissingInputError, match="No messages"):
        commands.start(spark, "update", later)
    initial_run = commands.start(spark, "run", options)
    update_run = commands.start(
        spark, "update", replace(later, export_format="parquet")
    )
    assert row_counts(update_run.store) == UPDATED_COUNTS
    assert update_run.store.table(EVENTS).batches() == [
        initial_run.run_id,
        update_run.run_id,
    ]
    assert update_run.store.read_export(MESSAGES, "parquet").count() == 6
    assert "Messages: 3\n" in Path(options.output, "reports/convos/trip.md").read_text()
    assert (
        len(Path(options.output, "reports/INDEX.md").read_text().splitlines()) == 3 + 4
    )


def test_missing_input_or_invalid_schema_writes_no_output(spark, tmp_path):
    spark.range(1).selectExpr("id AS conversation_id", "'hi' AS content").write.parquet(
        f"{tmp_path}/wrong"
    )
    with pytest.raises(SchemaError):
        commands.start(
            spark,
            "extract",
            RunOptions(output=tmp_path / "out", messages=tmp_path / "wrong"),
        )
    with pytest.raises(MissingInputError):
        commands.start(
            spark,
            "run",
            RunOptions(output=tmp_path / "out", input=tmp_path / "missing"),
        )
    with pytest.raises(SystemExit, match="1"):
        cli.main(["cluster", "--out", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()


def test_json_lines_are_ingested_and_bad_lines_quarantined(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_text(
        "\n".join([json.dumps(CHATS[0]), "[]", json.dumps(CHATS[1]), "{"])
    )
    options = RunOptions(
        output=tmp_path / "out",
        input=tmp_path / "feed.jsonl",
        input_kind="lines",
        export_format="none",
    )
    run = commands.start(spark, "ingest", options)
    assert sorted(
        run.read(MESSAGES).select("conversation_pos", "message_id").collect()
    ) == [(0, "trip-0"), (0, "trip-1"), (2, "bug/1-0")]
    assert sorted(run.store.rejected_lines.read().collect()) == [
        (1, "feed.jsonl", "shape", "[]"),
        (3, "feed.jsonl", "syntax", "{"),
    ]


def test_backfill_covers_all_runs_and_is_idempotent(spark, options, later, tmp_path):
    (tmp_path / "new.yaml").write_text(
        "rules: [{kind: variable, var_name: herb, var_type: bool, patterns: [basil]}]"
    )
    commands.start(spark, "extract", options)
    commands.start(spark, "extract", later)
    backfill_options = RunOptions(output=options.output, rules=tmp_path / "new.yaml")
    store = commands.start(spark, "backfill", backfill_options).store
    backfill_mtimes = snapshot_mtimes(store.folder / "tables")
    commands.start(spark, "backfill", backfill_options)
    assert snapshot_mtimes(store.folder / "tables") == backfill_mtimes
    for df in (store.read(VARIABLES), store.read_export(VARIABLES, "json")):
        actual = df.select("conversation_id", "var_name", "backfilled").collect()
        assert sorted(actual) == [("note", "herb", True), ("trip", "herb", True)]


def test_model_is_called_once_per_chunk_and_failures_fall_back_to_rules(
    spark, options, tmp_path
):
    (calls_dir := tmp_path / "calls").mkdir()

    def fake_model(model_name, prompt):
        (calls_dir / uuid.uuid4().hex).touch()
        event = {
            "event_type": "decision",
            "label": model_name,
            "event_text": "",
            "confidence": 1,
            "entities": {"n": 1},
        }
        return (
            json.dumps({"events": [event]})
            if prompt.endswith(("basil.", "Done."))
            else "Sorry!"
        )

    llm_options = RunOptions(
        output=options.output,
        input=options.input,
        model_name="tiny",
        chunk_chars=15,
        export_format="none",
    )
    run = commands.start(spark, "extract", llm_options, fake_model)
    commands.restart(spark, options.output)
    assert len(list(calls_dir.iterdir())) == 6
    assert sorted(
        run.store.receipts.read().select("conversation_id", "chunk_index").collect()
    ) == [("note", 0), ("trip", 2)]
    assert (
        run.store.errors.read()
        .filter("stage = 'extract' AND reason = 'not_json'")
        .count()
        == 4
    )
    events = run.read(EVENTS)
    assert sorted(events.groupBy("conversation_id", "extractor").count().collect()) == [
        ("bug/1", "heuristic", 1),
        ("note", "llm", 1),
        ("trip", "heuristic", 3),
        ("trip", "llm", 1),
    ]
    assert (
        events.filter("extractor = 'llm'").select("label", "entities").collect()
        == [("tiny", {"n": "1"})] * 2
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"export_format": "csv"},
        {"clusters": 0},
        {"input": "a", "messages": "b"},
        {"output": "out[1]"},
    ],
)
def test_rejects_invalid_options(wrong):
    with pytest.raises(ValueError):
        RunOptions(**{"output": "out", **wrong})
