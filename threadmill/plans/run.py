"""Track a run's persisted metadata, its completed steps and the batches that make up each table."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadmill.filesystem import Folder
from threadmill.operators.inference import Model
from threadmill.operators.normalize import with_content_measures
from threadmill.operators.validation import SchemaError, require_columns
from threadmill.plans.options import PATH_OPTIONS, RunOptions
from threadmill.schemas import EVENTS, MESSAGE_ORDER, MESSAGES, TABLES, VARIABLES, Table
from threadmill.sinks.store import Store
from threadmill.sources.labels import resolve_labels_path
from threadmill.sources.rules import Rule, format_rule_file, parse_rule_file, read_rules
from threadmill.sources.tables import ensure_min_partitions

logger = logging.getLogger(__name__)

# Name prefix for the event and variable batches written by a streaming job.
STREAMED_SIGNALS_PREFIX = "extract-"

_RECORDED_FIELDS = (
    "stages",
    "earlier",
    "outside_messages",
    "labels_path",
    "uses_model",
    "covers",
    "replaces",
    "continues",
)
_RUNS_DIR = "meta/runs"
_RECORD_FILE = "record.json"
_RULES_FILE = "rules.yaml"


class MissingInputError(RuntimeError):
    """Raised when a required input is unavailable, such as a table that no upstream stage has written."""


@dataclass
class Run:
    """One execution of ``stages`` over a whole store. All rows it appends go into a batch named ``run_id``.

    ``earlier`` lists each table's pre-existing batches; the ``outside_messages`` path counts as an additional message
    batch. ``covers`` lists the message batches that this run's events and variables are derived from, and ``replaces``
    lists the batches of each table that this run's batch supersedes. ``continues`` lists the previous runs whose model
    replies it reuses. ``on_step`` is called with each step's name after that step is committed, possibly from multiple
    threads.
    """

    store: Store
    run_id: str
    options: RunOptions
    stages: Sequence[str]
    earlier: dict[str, list[str]]
    outside_messages: str | None
    labels_path: str | None
    uses_model: bool
    covers: list[str] = field(default_factory=list)
    replaces: dict[str, list[str]] = field(default_factory=dict)
    continues: list[str] = field(default_factory=list)
    model: Model | None = None
    on_step: Callable[[str], None] | None = field(default=None, repr=False)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        options: RunOptions,
        stages: Sequence[str],
        model: Model | None,
    ) -> Run:
        """Create a run, inheriting the previous run's labels and external messages unless new ones are provided."""
        paths = {
            name: Folder(spark, path).qualified()
            for name in PATH_OPTIONS
            if (path := getattr(options, name))
        }
        options = replace(options, **paths)
        store = Store(spark, options.output)
        external_path = options.messages
        labels_path = options.labels
        if (
            options.input
            and not labels_path
            and Folder(
                spark, default_labels_path := resolve_labels_path(spark, options.input)
            ).exists()
        ):
            labels_path = default_labels_path
        if previous_run := cls.load(store):
            external_path = external_path or previous_run.outside_messages
            labels_path = labels_path or previous_run.labels_path
        existing_batches = {
            name: store.table(table).batches() for name, table in TABLES.items()
        }
        existing_batches[MESSAGES.name] += [external_path] if external_path else []

        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
        uses_model = model is not None or options.calls is not None
        run = cls(
            store,
            run_id,
            options,
            list(stages),
            existing_batches,
            external_path,
            labels_path,
            uses_model,
            model=model,
        )
        if "resume" in stages:
            run._take_over_model_extractions(previous_run)
            return run
        run.covers = existing_batches[MESSAGES.name] + [run_id] * ("ingest" in stages)
        run.replaces = {
            name: list(run.producers(table))
            for name, table in TABLES.items()
            if table is not MESSAGES
        }
        # With new input, extract incrementally if it is known which message batches were already extracted.
        extracted_batches = run.covered(EVENTS)
        if (
            options.input
            and extracted_batches is not None
            and extracted_batches == run.covered(VARIABLES)
            and extracted_batches <= set(run.covers)
        ):
            run.covers = [
                batch for batch in run.covers if batch not in extracted_batches
            ]
            run.replaces |= {EVENTS.name: [], VARIABLES.name: []}
        return run

    @classmethod
    def load(cls, store: Store, run_id: str | None = None) -> Run | None:
        """Load a recorded run (the latest by default), or return None if there is none."""
        for candidate_id in (
            [run_id] if run_id else reversed(store.folder.names(_RUNS_DIR))
        ):
            if store.folder.exists(
                path := f"{_RUNS_DIR}/{candidate_id}/{_RECORD_FILE}"
            ):
                record = json.loads(store.folder.read_text(path))
                return cls(
                    store,
                    candidate_id,
                    **{**record, "options": RunOptions(**record["options"])},
                )
        return None

    def record(self) -> None:
        """Persist the restart metadata. Rules are validated and copied so that later edits cannot mix rule packs."""
        if {"extract", "backfill"} & set(self.stages):
            rules = read_rules(self.spark, self.options.rules, self.options.rule_pack)
            self.notes.write_text(_RULES_FILE, format_rule_file(rules))
        metadata = {name: getattr(self, name) for name in _RECORDED_FIELDS}
        self.notes.write_text(
            _RECORD_FILE,
            json.dumps({"options": asdict(self.options), **metadata}, indent=2),
        )

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @cached_property
    def notes(self) -> Folder:
        return Folder(self.spark, self.store.folder / f"{_RUNS_DIR}/{self.run_id}")

    @cached_property
    def rules(self) -> list[Rule]:
        return parse_rule_file(self.notes.read_text(_RULES_FILE))

    @property
    def reports_folder(self) -> str:
        return self.store.folder / "reports"

    @property
    def models_folder(self) -> str:
        return self.store.folder / f"models/{self.run_id}"

    def is_done(self, step: str) -> bool:
        return self.notes.exists(f"{step}.done")

    def step(self, name: str, action: Callable[[], None]) -> None:
        """Run ``action`` and mark the step as done, unless a previous attempt at this run completed it."""
        if self.is_done(name):
            return
        logger.info("Run %s: %s", self.run_id, name)
        action()
        self.notes.write_text(f"{name}.done", "")
        if self.on_step:
            self.on_step(name)

    def append(self, table: Table, build_df: Callable[[], DataFrame]) -> None:
        """Compute this run's rows and append them to ``table`` as a restartable step."""

        def write_batch() -> None:
            if not self.has_stored(table):
                self.store.append(
                    table, self.run_id, build_df(), self.replaces.get(table.name, ())
                )

        self.step(table.name, write_batch)

    def export(self, table: Table) -> None:
        """Export the whole table as a restartable step, if this run changed it."""
        if self.has_stored(table):
            df = self.read(table)
            self.step(
                f"{table.name}_export",
                lambda: self.store.export(table, df, self.options.export_format),
            )

    def has_stored(self, table: Table) -> bool:
        return self.store.table(table).has(self.run_id)

    def producers(self, table: Table) -> dict[str, Run | None]:
        """Map each pre-existing batch derived from the messages to its run, or to None if a streaming job wrote it."""
        runs_by_batch = {
            batch: Run.load(self.store, batch) for batch in self.earlier[table.name]
        }
        return {
            batch: run
            for batch, run in runs_by_batch.items()
            if run or batch.startswith(STREAMED_SIGNALS_PREFIX)
        }

    def covered(self, table: Table) -> set[str] | None:
        """Return the source message batches of a table's pre-existing rows, or None (unknown) if any were streamed."""
        runs = self.producers(table).values()
        if not all(runs):
            return None
        return set().union(
            *(
                run.covers if table in (EVENTS, VARIABLES) else run.batches(MESSAGES)
                for run in runs
            )
        )

    def require(self, table: Table) -> None:
        """Raise unless ``table`` exists, has the expected schema and is up to date with the messages."""
        if not self.earlier[table.name]:
            raise MissingInputError(
                f"No {table.name} are stored in {self.options.output}."
            )
        if table is MESSAGES:
            self.read(table)
        elif self.covered(table) not in (None, set(self.earlier[MESSAGES.name])):
            raise MissingInputError(
                f"The {table.name} in {self.options.output} do not cover its current messages."
            )

    def batches(self, table: Table) -> list[str]:
        """Return the batches that make up a table at this point in the run."""
        if not self.has_stored(table):
            return self.earlier[table.name]
        replaced_batches = self.replaces.get(table.name, ())
        return [
            *(
                batch
                for batch in self.earlier[table.name]
                if batch not in replaced_batches
            ),
            self.run_id,
        ]

    def read(self, table: Table, batches: Sequence[str] | None = None) -> DataFrame:
        """Read a whole table, or only the given batches."""
        batches, external_path = (
            self.batches(table) if batches is None else batches
        ), self.outside_messages
        stored_df = self.store.table(table).read(
            [batch for batch in batches if batch != external_path]
        )
        if external_path not in batches:
            return stored_df
        if not Folder(self.spark, external_path).exists():
            raise MissingInputError(f"No messages are stored in {external_path}.")
        external_df = self.spark.read.parquet(external_path)
        if missing_cols := {"content", *MESSAGE_ORDER} - set(external_df.columns):
            raise SchemaError(
                f"The messages in {external_path} lack {', '.join(sorted(missing_cols))}."
            )
        require_columns(external_df := with_content_measures(external_df), table)
        return stored_df.unionByName(external_df.select(stored_df.columns))

    def messages_for_parsing(self, batches: Sequence[str] | None = None) -> DataFrame:
        return ensure_min_partitions(self.read(MESSAGES, batches))

    def _take_over_model_extractions(self, latest_run: Run | None) -> None:
        """Supersede every run whose events and variables were extracted by a language model and are still current."""
        if (
            latest_run
            and latest_run.uses_model
            and {"extract", "resume"} & set(latest_run.stages)
        ):
            if not latest_run.is_done(VARIABLES.name):
                raise MissingInputError(
                    f"Run {latest_run.run_id} has stopped midway; restart it to keep its replies."
                )
        model_runs = {
            batch: run
            for batch, run in self.producers(EVENTS).items()
            if run and run.uses_model
        }
        if not model_runs or not set(model_runs) <= set(self.earlier[VARIABLES.name]):
            raise MissingInputError(
                f"There is no whole extraction by a language model in {self.options.output}."
            )
        self.covers = [batch for run in model_runs.values() for batch in run.covers]
        self.replaces = {table.name: list(model_runs) for table in (EVENTS, VARIABLES)}
        self.continues = [
            run_id
            for run in model_runs.values()
            for run_id in (*run.continues, run.run_id)
        ]
