"""Entry points for starting a command or restarting an interrupted run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from functools import partial

from pyspark.sql import SparkSession

from threadmill.concurrency import background
from threadmill.filesystem import Folder
from threadmill.operators.inference import Model
from threadmill.plans.options import RunOptions
from threadmill.plans.run import MissingInputError, Run
from threadmill.plans.stages import STAGES
from threadmill.schemas import MESSAGES, Table
from threadmill.scratch import scratch_scope
from threadmill.sinks.store import Store

# Maps each command to (upstream stages that run first when there is an input to ingest, the command's own stages).
COMMANDS = {
    "ingest": ((), ("ingest",)),
    "extract": (("ingest",), ("extract",)),
    "cluster": (("ingest",), ("cluster",)),
    "predict": (("ingest", "extract"), ("predict",)),
    "report": (("ingest", "extract", "cluster"), ("report",)),
    "run": (("ingest",), ("extract", "cluster", "predict", "report", "manifest")),
    "update": ((), ("ingest", "extract", "cluster", "predict", "report", "manifest")),
    "backfill": ((), ("backfill",)),
    "resume": ((), ("resume",)),
}


def start(
    spark: SparkSession,
    command: str,
    options: RunOptions,
    model: Model | None = None,
    on_step: Callable[[str], None] | None = None,
) -> Run:
    """Run one of ``COMMANDS``, starting from ingestion if ``options`` has an input and from stored tables otherwise.

    Every stage covers the whole output folder. After an ingest, extraction is incremental and only processes messages
    that have not been extracted yet; otherwise it is a full refresh. Clusters, predictions, exports and reports replace
    their previous versions.

    With a ``model``, extraction calls it and falls back to the rules for failed chunks; ``resume`` retries only those
    chunks. Nothing is written unless every table the stages read either exists with the right schema or will be
    produced by an upstream stage.
    """
    if command == "resume" and model is None:
        raise MissingInputError("There is no model to send the unanswered chunks to.")
    if options.calls and model is not None:
        raise ValueError("Give either a model or a log of its calls, not both.")
    upstream_stages, command_stages = COMMANDS[command]
    run = Run.create(
        spark,
        options,
        (*upstream_stages, *command_stages) if options.input else command_stages,
        model,
    )
    if "ingest" in command_stages and not options.input:
        raise MissingInputError("There is no input to ingest.")
    if command == "update":
        run.require(MESSAGES)
    for path in filter(None, (options.input, options.rules, options.stop_words)):
        if not Folder(spark, path).exists():
            raise MissingInputError(f"{path} does not exist.")
    upstream_tables = set()
    for stage in map(STAGES.get, run.stages):
        for table in stage.reads:
            if table not in upstream_tables:
                run.require(table)
        upstream_tables.update(stage.writes)
    run.record()
    return _execute_run(run, on_step)


def restart(
    spark: SparkSession,
    output: str,
    model: Model | None = None,
    on_step: Callable[[str], None] | None = None,
) -> Run:
    """Restart the latest run with its recorded options, skipping completed steps and stored model calls."""
    run = Run.load(Store(spark, output))
    if run is None:
        raise MissingInputError(f"There is no run to restart in {output}.")
    needs_model = (
        run.uses_model
        and not run.options.calls
        and {"extract", "resume"} & set(run.stages)
    )
    if needs_model and model is None and not run.is_done("replies"):
        raise ValueError(
            "This run still has to call its language model; pass the model again."
        )
    run.model = model
    return _execute_run(run, on_step)


def _execute_run(run: Run, on_step: Callable[[str], None] | None) -> Run:
    """Run stages and exports concurrently, starting each as soon as its input tables are written."""
    run.on_step = on_step
    futures_by_table: dict[Table, Future] = {}
    futures: list[Future] = []

    def run_when_ready(action: Callable[[], None], prerequisites: list[Future]) -> None:
        for future in prerequisites:
            future.result()
        with scratch_scope():
            action()

    with background(run.spark) as submit_job:
        for stage in map(STAGES.get, run.stages):
            dependencies = (
                list(futures)
                if stage.is_last
                else [
                    futures_by_table[table]
                    for table in stage.reads
                    if table in futures_by_table
                ]
            )
            futures.append(
                stage_future := submit_job(
                    partial(run_when_ready, partial(stage.work, run), dependencies)
                )
            )
            for table in stage.writes:
                futures_by_table[table] = stage_future
                futures.append(
                    submit_job(
                        partial(
                            run_when_ready, partial(run.export, table), [stage_future]
                        )
                    )
                )
    if run.options.database:
        run.store.register(run.options.database)
    return run
