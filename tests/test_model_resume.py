"""Tests for restarting interrupted model calls and retrying failed chunks."""

import json
import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, isnotnull

from tests.test_commands import Interrupted, snapshot_mtimes
from threadmill import cli
from threadmill.operators.extraction import to_signals
from threadmill.operators.inference import INSTRUCTION, ModelCaller
from threadmill.plans import commands
from threadmill.plans.maintenance import compact_store
from threadmill.plans.model_calls import (
    CallLimits,
    PausedError,
    send_in_waves,
    send_new_prompts,
)
from threadmill.plans.options import RunOptions
from threadmill.plans.run import MissingInputError
from threadmill.schemas import EVENTS, VARIABLES
from threadmill.sinks.store import Store


class FakeModels:
    """Factory for fake models that record each call in a separate file."""

    def __init__(self, folder):
        self.folder, self.seen = folder, set()

    def failing_on(self, *words):
        folder, instruction = self.folder, INSTRUCTION

        def model(model_name, prompt):
            (folder / uuid.uuid4().hex).write_text(
                chunk := prompt.removeprefix(instruction)
            )
            if any(word in chunk for word in words):
                raise ConnectionError
            variable = {
                "var_name": model_name,
                "var_type": "bool",
                "var_source_text": chunk,
                "rule_id": "model",
            }
            return json.dumps({"variables": [variable | {"confidence": 1}]})

        return model

    def new_calls(self):
        self.seen |= (new_files := set(self.folder.iterdir()) - self.seen)
        return sorted(path.read_text() for path in new_files)


@pytest.fixture
def models(tmp_path_factory):
    return FakeModels(tmp_path_factory.mktemp("calls"))


def stop_at(target_step):
    def on_step(step):
        if step == target_step:
            raise Interrupted

    return on_step


def prepare_run_options(tmp_path, folder, **notes):
    (input_dir := tmp_path / folder).mkdir()
    for name, text in notes.items():
        (input_dir / f"{name}.txt").write_text(text)
    return RunOptions(
        tmp_path / "out",
        input_dir,
        model_name=folder,
        chunk_chars=6,
        export_format="none",
    )


def stored(store):
    signals_df = to_signals(store.read(EVENTS), store.read(VARIABLES))
    return sorted(
        signals_df.select("conversation_id", "signal_name", "matched_text").collect()
    )


def test_stored_chunks_are_not_resent_when_wave_size_changes(spark, models, tmp_path):
    chunks_df = spark.range(25).selectExpr(
        "string(least(id, 9)) conversation_id", "id chunk_index", "hex(id) chunk_text"
    )
    replies = Store(spark, str(tmp_path)).replies
    caller = ModelCaller(models.failing_on("1"))
    with pytest.raises(Interrupted):
        send_in_waves(
            replies, "job", chunks_df, caller, wave_calls=4, on_wave=stop_at(1)
        )
    assert len(initial_calls := models.new_calls()) == replies.read().count() == 8
    replies_df = send_in_waves(replies, "job", chunks_df, caller, wave_calls=10)
    assert sorted(initial_calls + models.new_calls()) == sorted(
        f"{i:X}" for i in range(25)
    )
    failure_flags_df = replies_df.select("chunk_index", isnotnull("failure"))
    assert sorted(failure_flags_df.collect()) == [
        (i, "1" in f"{i:X}") for i in range(25)
    ]
    assert (
        send_in_waves(replies, "job", chunks_df, caller).count() == 25
        and not models.new_calls()
    )


def test_outage_pauses_run_after_one_failed_wave(spark, models, tmp_path):
    chunks_df = spark.range(14).selectExpr(
        "'a' conversation_id", "id chunk_index", "hex(id) chunk_text"
    )
    replies = Store(spark, str(tmp_path)).replies

    def send(failing):
        return send_in_waves(
            replies,
            "job",
            chunks_df,
            ModelCaller(models.failing_on(*failing)),
            4,
            limits=CallLimits(None, 0.5),
        )

    with pytest.raises(
        PausedError, match="3 of 4 calls did not reach the model. 6 chunks"
    ):
        send(failing="01567")
    assert models.new_calls() == list("01234567")
    # Pausing after the last wave would save no calls, so its failures are stored as usual.
    assert send(failing="CD").filter("failure = 'unreachable'").count() == 7
    assert models.new_calls() == list("89ABCD")


def test_call_limit_pauses_run_and_resets_on_restart(
    spark, models, tmp_path, monkeypatch, capsys
):
    # The notes are synthetic test data.
    options = prepare_run_options(
        tmp_path, "first", a="tulip roses daisy", b="poppy aster lilac peony"
    )
    monkeypatch.setattr(cli, "_model", lambda import_path: models.failing_on())
    common_args = ["--out", options.output, "--model", "made.up:model"]
    store = Store(spark, options.output)
    extract_args = [
        "extract",
        "--in",
        options.input,
        "--chunk-chars",
        "6",
        "--export",
        "none",
    ]
    for command, unsent_count in (
        [*extract_args, "--max-calls", "3", "--wave-calls", "2"],
        4,
    ), (["restart"], 1):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(command + common_args)
        assert (
            exc_info.value.code == cli.PAUSED_EXIT_CODE
            and f"{unsent_count} chunks are unsent" in capsys.readouterr().err
        )
        assert len(models.new_calls()) == 3 and stored(store) == []
    cli.main(["restart", *common_args])
    assert (
        models.new_calls() == ["peony"]
        and len(stored(store)) == store.receipts.read().count() == 7
    )


@pytest.mark.parametrize("limit", [{"max_calls": 0}, {"max_unreachable": 1.5}])
def test_rejects_invalid_call_limits(limit):
    with pytest.raises(ValueError, match=next(iter(limit))):
        RunOptions("out", **limit)


def test_interrupted_extraction_preserves_replies(spark, models, tmp_path):
    # The notes are synthetic test data.
    options = replace(
        prepare_run_options(tmp_path, "first", a="tulip roses daisy", b="urgent"),
        wave_calls=3,
    )
    with pytest.raises(Interrupted):
        commands.start(
            spark, "extract", options, models.failing_on("daisy"), stop_at("replies-0")
        )
    assert models.new_calls() == ["daisy", "roses ", "tulip "]
    with pytest.raises(MissingInputError, match="restart"):
        commands.start(spark, "resume", RunOptions(options.output), models.failing_on())
    with pytest.raises(ValueError, match="pass the model"):
        commands.restart(spark, options.output)
    store = commands.restart(spark, options.output, models.failing_on()).store
    assert models.new_calls() == ["urgent"]
    assert (store.receipts.read().count(), store.errors.read().count()) == (3, 1)


def test_resume_removes_fallback_signals_only_when_all_conversation_chunks_succeed(
    spark, models, tmp_path
):
    # Synthetic notes. Conversation a spans three input batches; the last uses only rule-based extraction.
    first_options = prepare_run_options(
        tmp_path, "first", a="tulip urgent", b="slow  failed", c="done"
    )
    commands.start(
        spark, "extract", first_options, models.failing_on("urgent", "slow", "failed")
    )
    commands.start(
        spark,
        "extract",
        prepare_run_options(tmp_path, "second", a="asap"),
        models.failing_on("asap"),
    )
    store = commands.start(
        spark, "extract", prepare_run_options(tmp_path, "third", a="roadmap")
    ).store
    retained_signals = [
        ("a", "first", "tulip "),
        ("a", "intent", "roadmap"),
        ("c", "first", "done"),
    ]
    fallback_signals = [
        ("b", "blocker", "failed"),
        ("b", "blocker", "slow"),
        ("b", "blocker_type", "slow"),
    ]
    fallback_signals.append(("b", "outcome", "failed"))
    assert stored(store) == sorted(
        [
            *retained_signals,
            *fallback_signals,
            ("a", "constraint", "asap"),
            ("a", "constraint", "urgent"),
        ]
    )
    compact_store(spark, first_options.output)
    models.new_calls()

    resume_options = RunOptions(
        first_options.output, model_name="again", export_format="parquet"
    )
    with pytest.raises(Interrupted):
        commands.start(
            spark,
            "resume",
            resume_options,
            models.failing_on("failed"),
            stop_at(EVENTS.name),
        )
    commands.restart(spark, first_options.output)
    assert models.new_calls() == ["asap", "failed", "slow  ", "urgent"]
    retained_signals += [
        ("a", "again", "asap"),
        ("a", "again", "urgent"),
        ("b", "again", "slow  "),
    ]
    assert stored(store) == sorted(retained_signals + fallback_signals)
    assert (store.receipts.read().count(), store.errors.read().count()) == (5, 5)
    mtimes = snapshot_mtimes(first_options.output)
    commands.restart(spark, first_options.output)
    assert snapshot_mtimes(first_options.output) == mtimes

    commands.start(spark, "resume", resume_options, models.failing_on("failed"))
    assert stored(store) == sorted(retained_signals + fallback_signals)
    commands.start(spark, "resume", resume_options, models.failing_on())
    assert models.new_calls() == ["failed", "failed"]
    assert stored(store) == sorted([*retained_signals, ("b", "again", "failed")])
    assert (
        store.read_export(EVENTS, "parquet").count() == 1
        and store.read_export(VARIABLES, "parquet").count() == 6
    )


def test_resume_requires_prior_model_extraction(spark, models, tmp_path):
    with pytest.raises(MissingInputError, match="no whole extraction"):
        commands.start(
            spark, "resume", RunOptions(tmp_path / "out"), models.failing_on()
        )
    assert not (tmp_path / "out").exists()


def test_deduplicates_prompts_without_changing_results(spark, models, tmp_path):
    # Most chunks have the text "5"; every other value appears twice.
    text_expr = "string(least(id div 2, 5)) chunk_text"
    chunks_df = spark.range(90).selectExpr(
        "string(id % 7) conversation_id", "id chunk_index", text_expr
    )
    replies = Store(spark, str(tmp_path)).replies
    caller = ModelCaller(models.failing_on("1"))
    with pytest.raises(PausedError, match="2 chunks are unsent"):
        send_new_prompts(
            replies, "job", chunks_df, caller, limits=CallLimits(max_calls=4)
        )
    replies_df = send_new_prompts(replies, "job", chunks_df, caller)
    assert models.new_calls() == list("012345")
    assert (
        send_new_prompts(replies, "job", chunks_df, caller).count() == 90
        and not models.new_calls()
    )
    expected_df = caller.ask(chunks_df, 90)
    assert sorted(replies_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_reuses_only_valid_replies_from_same_model(spark, models, tmp_path):
    chunks_df = spark.range(5).selectExpr(
        "'a' conversation_id", "id chunk_index", "string(id) chunk_text"
    )
    replies = Store(spark, str(tmp_path)).replies
    # Synthetic replies; only the first is valid.
    canned_replies = ["{}", "", '{"events": [', '{"events": [1]}']
    replies.append(
        "old",
        ModelCaller(lambda name, prompt: canned_replies[int(prompt[-1])]).ask(
            chunks_df, 5
        ),
    )
    replies.append(
        "foreign",
        ModelCaller(lambda name, prompt: "{}", "another model").ask(chunks_df, 5),
    )
    replies_df = send_new_prompts(
        replies, "job", chunks_df, ModelCaller(models.failing_on())
    )
    assert models.new_calls() == list("1234")
    reuse_flags_df = replies_df.select("chunk_index", col("response") == "{}")
    assert sorted(reuse_flags_df.collect()) == [(i, i == 0) for i in range(5)]
    assert send_new_prompts(
        replies, "none", chunks_df.limit(0), ModelCaller(models.failing_on())
    ).isEmpty()


def test_incremental_batch_sends_only_new_prompts(spark, models, tmp_path, monkeypatch):
    # Synthetic notes. The second input batch extends conversation a and duplicates its opening text.
    first_options = prepare_run_options(tmp_path, "first", a="tulip roses daisy")
    store = commands.start(spark, "extract", first_options, models.failing_on()).store
    models.new_calls()
    second_options = prepare_run_options(
        tmp_path, "second", a="tulip roses daisy lilac", b="tulip lilac"
    )
    monkeypatch.setattr(cli, "_model", lambda import_path: models.failing_on())
    model_args = [
        "--model",
        "made.up:model",
        "--model-name",
        "first",
        "--chunk-chars",
        "6",
        "--reuse-replies",
    ]
    cli.main(
        [
            "extract",
            "--in",
            second_options.input,
            "--out",
            second_options.output,
            "--export",
            "none",
            *model_args,
        ]
    )
    assert models.new_calls() == ["daisy ", "lilac"]
    texts = {
        "a": ["tulip ", "roses ", "daisy", "tulip ", "roses ", "daisy ", "lilac"],
        "b": ["tulip ", "lilac"],
    }
    assert stored(store) == sorted(
        (conversation_id, "first", text)
        for conversation_id in texts
        for text in texts[conversation_id]
    )
    assert store.receipts.read().count() == 9
