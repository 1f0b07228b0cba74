"""Pipeline stages. Each stage reads the stored output of upstream stages and consists of steps that run at most once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cache, partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from threadmill.concurrency import background, run_concurrently
from threadmill.filesystem import Folder
from threadmill.operators import call_log, extraction, replies, reports, topics
from threadmill.operators.chunking import CHUNK_KEY, chunk_conversations
from threadmill.operators.features import features_from_signals
from threadmill.operators.inference import ModelCaller
from threadmill.operators.normalize import normalize_conversations
from threadmill.operators.predictors import Predictors, training_set
from threadmill.operators.tfidf import Corpus
from threadmill.operators.topic_model import TopicModel
from threadmill.plans.model_calls import (
    send_in_waves,
    send_new_prompts,
    list_job_batches,
)
from threadmill.plans.run import MissingInputError, Run
from threadmill.schemas import CLUSTERS, EVENTS, MESSAGES, PREDICTIONS, VARIABLES, Table
from threadmill.scratch import materialize
from threadmill.sinks.manifest import write_manifest
from threadmill.sinks.reports import write_reports
from threadmill.sources import exports, feed, files, large_exports
from threadmill.sources.labels import read_labels
from threadmill.sources.rules import Rule, filter_rules_by_kind
from threadmill.sources.stop_words import read_stop_words
from threadmill.sources.tables import INPUT_SCHEMAS, ensure_min_partitions

logger = logging.getLogger(__name__)


def ingest(run: Run) -> None:
    """Parse the input once, then store its messages and quarantine unparseable input."""
    options = run.options
    store = run.store
    batch_id = f"{run.run_id}-ingest"
    is_feed = options.input_kind == "lines"

    @cache
    def parse_input() -> DataFrame:
        if is_feed:
            return materialize(
                feed.parse_feed_lines(feed.read_json_lines(run.spark, options.input))
            )
        if options.input_kind == "archive":
            archive = files.read_archive(run.spark, options.input)
            return materialize(exports.parse_files(archive, options.input_format))
        listing = files.list_tree(run.spark, options.input)
        return large_exports.parse_listed_files(
            listing, options.input_format, options.split_bytes
        )

    def log_ingest_errors() -> None:
        if is_feed:
            store.rejected_lines.append(batch_id, feed.rejected_lines(parse_input()))
            return
        with background(run.spark) as submit:
            submit(
                partial(
                    store.errors.append, batch_id, exports.failed_files(parse_input())
                )
            )
            submit(
                partial(
                    store.diagnostics.append,
                    batch_id,
                    exports.diagnostics(parse_input()),
                )
            )
            exports.warn_empty_conversations(exports.diagnostics(parse_input()))

    to_conversations = (
        feed.line_conversations if is_feed else exports.file_conversations
    )
    run.append(
        MESSAGES, lambda: normalize_conversations(to_conversations(parse_input()))
    )
    run.step("ingest_errors", log_ingest_errors)


def extract(run: Run) -> None:
    """Extract events and variables with the run's model, or with rules if no model is configured."""
    if run.uses_model:
        _call_model(run, partial(_build_chunks, run))

    @cache
    def extract_signals() -> DataFrame:
        messages = run.messages_for_parsing(run.covers)
        if run.uses_model:
            return materialize(
                replies.signals_with_fallback(
                    _read_checked_replies(run), messages, run.rules
                )
            )
        return materialize(extraction.extract_rule_signals(messages, run.rules))

    run.append(EVENTS, lambda: extraction.to_stored_events(extract_signals()))
    run.append(VARIABLES, lambda: extraction.to_variables(extract_signals()))


def resume(run: Run) -> None:
    """Send unanswered chunks from previous extractions and drop the fallback signals that the replies supersede."""

    def get_pending_chunks() -> DataFrame:
        prior_runs = (Run.load(run.store, run_id) for run_id in run.continues)
        chunks = reduce(
            DataFrame.union,
            [_build_chunks(prior) for prior in prior_runs if "extract" in prior.stages],
        )
        return chunks.join(
            run.store.receipts.read(run.continues),
            [*CHUNK_KEY, "extraction"],
            "left_anti",
        )

    _call_model(run, get_pending_chunks)

    @cache
    def load_replies() -> DataFrame:
        return materialize(_read_checked_replies(run).drop("response"))

    def merge_signals(
        table: Table, to_table_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        retained_rows = replies.drop_superseded_fallback(
            run.read(table, run.replaces[table.name]), load_replies()
        )
        new_rows = to_table_rows(
            extraction.chunk_signals(replies.extract_reply_signals(load_replies()))
        )
        return retained_rows.unionByName(new_rows, allowMissingColumns=True)

    if run.store.receipts.read([run.run_id]).isEmpty():
        run.step(
            VARIABLES.name,
            lambda: logger.info(
                "No chunk was newly answered, so the tables stay as they are."
            ),
        )
        return
    run.append(EVENTS, partial(merge_signals, EVENTS, extraction.to_stored_events))
    run.append(VARIABLES, partial(merge_signals, VARIABLES, extraction.to_variables))


def backfill(run: Run) -> None:
    """Backfill variables for all messages after a rule change, running only the changed rules."""
    producers = [producer for producer in run.producers(VARIABLES).values() if producer]
    if any(producer.uses_model for producer in producers):
        raise MissingInputError(
            "Stored variables came from a language model, so there are no rules to compare."
        )
    producers = [
        producer for producer in producers if set(producer.covers) <= set(run.covers)
    ]
    new_batches = sorted(
        set(run.covers).difference(*(producer.covers for producer in producers))
    )
    new_rules = filter_rules_by_kind(run.rules, "variable")
    if not new_batches and all(
        filter_rules_by_kind(producer.rules, "variable") == new_rules
        for producer in producers
    ):
        return

    def backfill_batches(
        variable_batches: list[str], message_batches: list[str], old_rules: list[Rule]
    ) -> DataFrame:
        old_variables = run.read(VARIABLES, variable_batches)
        messages = run.messages_for_parsing(message_batches)
        return extraction.backfill_variables(
            old_variables, messages, old_rules, run.rules
        )

    groups = [
        ([producer.run_id], producer.covers, producer.rules) for producer in producers
    ] + [([], new_batches, [])]
    run.append(
        VARIABLES,
        lambda: reduce(DataFrame.unionByName, starmap(backfill_batches, groups)),
    )


def cluster(run: Run) -> None:
    """Cluster conversations by topic and save the model for assigning topics to new conversations."""

    def fit_and_assign_clusters() -> DataFrame:
        corpus = Corpus.of(
            run.messages_for_parsing(),
            read_stop_words(run.spark, run.options.stop_words),
        )
        assignments = topics.cluster_conversations(corpus, run.options.clusters)
        model = TopicModel.of_grouping(corpus, assignments)
        model.save(run.models_folder)
        return topics.build_cluster_rows(assignments, model)

    run.append(CLUSTERS, fit_and_assign_clusters)


def predict(run: Run) -> None:
    """Train on the available labels, save the predictors and score every conversation."""

    def fit_and_predict() -> DataFrame:
        signals = extraction.to_signals(run.read(EVENTS), run.read(VARIABLES))
        features = materialize(
            features_from_signals(run.messages_for_parsing(), signals)
        )
        predictors = Predictors.fit(
            training_set(features, read_labels(run.spark, run.labels_path))
        )
        predictors.save(run.spark, run.models_folder)
        return predictors.prediction_rows(features)

    run.append(PREDICTIONS, fit_and_predict)


def report(run: Run) -> None:
    """Write the per-conversation, index, cluster and metrics reports."""

    def write() -> None:
        messages = run.read(MESSAGES)
        events = run.read(EVENTS)
        variables = run.read(VARIABLES)
        report_builders = [
            partial(reports.conversation_reports, messages, events, variables),
            partial(reports.index_report, messages),
            partial(reports.clusters_report, run.read(CLUSTERS)),
            partial(reports.metrics_report, events, variables),
        ]
        lines = reduce(DataFrame.union, run_concurrently(run.spark, report_builders))
        write_reports(lines, run.reports_folder, files=run.options.reports == "files")

    if run.options.reports != "none":
        run.step("reports", write)


def manifest(run: Run) -> None:
    """Record the run's provenance. This stage runs last, so a manifest always describes a complete run."""

    def write() -> None:
        candidate_paths = {
            "receipts": run.store.receipts.path_of(run.run_id),
            "reports": run.reports_folder,
            "models": run.models_folder,
        }
        outputs = {
            name: path
            for name, path in candidate_paths.items()
            if Folder(run.spark, path).exists()
        }
        write_manifest(
            run.store,
            run.read(MESSAGES),
            {"run_id": run.run_id, **asdict(run.options)},
            outputs,
        )

    run.step("manifest", write)


def _build_chunks(run: Run) -> DataFrame:
    """Chunk the run's messages. Each input batch is chunked separately, so ``extraction`` is part of the chunk key."""
    chunks = chunk_conversations(
        run.read(MESSAGES, run.covers), run.options.chunk_chars
    )
    return chunks.withColumn("extraction", lit(run.run_id))


def _call_model(run: Run, get_chunks: Callable[[], DataFrame]) -> None:
    """Fetch replies from the model or a call log, and store them with their receipts and errors.

    Replies are persisted before they are read, so each chunk is sent only once across all outputs and restarts.
    """
    store, options = run.store, run.options

    def send_chunks() -> None:
        caller = ModelCaller(
            run.model,
            options.model_name,
            options.call_timeout,
            options.concurrent_calls,
        )
        on_wave = run.on_step and (
            lambda wave_number: run.on_step(f"replies-{wave_number}")
        )
        send = send_new_prompts if options.reuse_replies else send_in_waves
        send(
            store.replies,
            run.run_id,
            get_chunks(),
            caller,
            options.wave_calls,
            on_wave,
            options.call_limits(),
        )

    def replay_call_log() -> None:
        calls = ensure_min_partitions(
            run.spark.read.schema(INPUT_SCHEMAS["model_calls"]).parquet(options.calls)
        )
        logged_replies = call_log.logged_replies(get_chunks(), calls).withColumn(
            "extraction", lit(run.run_id)
        )
        store.replies.append(f"{run.run_id}-log", logged_replies)

    run.step("replies", replay_call_log if options.calls else send_chunks)
    replies_df = _read_checked_replies(run)
    run.step(
        "receipts",
        lambda: store.receipts.append(
            run.run_id, replies.receipts(replies_df, keep=["extraction"])
        ),
    )
    run.step(
        "model_errors",
        lambda: store.errors.append(
            f"{run.run_id}-model", replies.call_errors(replies_df)
        ),
    )


def _read_checked_replies(run: Run) -> DataFrame:
    return replies.check_replies(
        run.store.replies.read(list_job_batches(run.store.replies, run.run_id))
    )


@dataclass(frozen=True)
class Stage:
    work: Callable[[Run], None]
    reads: tuple[Table, ...] = ()
    writes: tuple[Table, ...] = ()
    is_last: bool = False


STAGES = {
    "ingest": Stage(ingest, writes=(MESSAGES,)),
    "extract": Stage(extract, reads=(MESSAGES,), writes=(EVENTS, VARIABLES)),
    "resume": Stage(resume, reads=(MESSAGES,), writes=(EVENTS, VARIABLES)),
    "backfill": Stage(backfill, reads=(MESSAGES, VARIABLES), writes=(VARIABLES,)),
    "cluster": Stage(cluster, reads=(MESSAGES,), writes=(CLUSTERS,)),
    "predict": Stage(
        predict, reads=(MESSAGES, EVENTS, VARIABLES), writes=(PREDICTIONS,)
    ),
    "report": Stage(report, reads=(MESSAGES, EVENTS, VARIABLES, CLUSTERS)),
    "manifest": Stage(manifest, reads=(MESSAGES,), is_last=True),
}
