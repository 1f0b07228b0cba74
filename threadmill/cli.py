"""Command-line interface: ``python -m threadmill <command> --in <exports> --out <folder>``."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from threadmill.operators.inference import HttpModel, Model
from threadmill.operators.validation import SchemaError
from threadmill.plans import commands
from threadmill.plans.maintenance import compact_store
from threadmill.plans.model_calls import PausedError
from threadmill.plans.options import CHOICES, RunOptions
from threadmill.plans.run import MissingInputError
from threadmill.session import build_session

# EX_TEMPFAIL, the standard exit code for a temporary failure, tells a scheduler to retry later.
PAUSED_EXIT_CODE = 75


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    command = args.pop("command")
    model = args.pop("model", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options = RunOptions(**args)
    except ValueError as error:
        parser.error(str(error))
    if model and options.calls:
        parser.error("Give either --model or --calls, not both.")
    if isinstance(model, HttpModel):
        model = HttpModel(model.url, options.call_timeout)
    try:
        if command == "maintain":
            retired_folders = compact_store(
                build_session(), options.output, database=options.database
            )
            print(
                f"The tables are tidy. {len(retired_folders)} folders were moved to {options.output}/retired."
            )
            return
        if command == "restart":
            run = commands.restart(build_session(), options.output, model)
        else:
            run = commands.start(build_session(), command, options, model)
    except (MissingInputError, SchemaError) as error:
        parser.exit(1, f"{error}\n")
    except PausedError as error:
        parser.exit(PAUSED_EXIT_CODE, f"{error} Go on with the command restart.\n")
    print(f"Run {run.run_id} is complete in {options.output}.")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadmill",
        description="Turn chat exports into tables of messages, signals, topics and predictions.",
    )
    add = parser.add_argument
    add("command", choices=[*commands.COMMANDS, "restart", "maintain"])
    add("--out", dest="output", required=True, help="output folder")
    add(
        "--in",
        dest="input",
        help="what to ingest; leave out to work from what the output folder holds",
    )
    add(
        "--in-kind",
        dest="input_kind",
        choices=CHOICES["input_kind"],
        help="files (default), Parquet or JSON Lines",
    )
    add(
        "--format",
        dest="input_format",
        choices=CHOICES["input_format"],
        help="parser for all files (default: auto)",
    )
    add(
        "--split-bytes",
        type=int,
        help="bytes of a large export file that one task reads (default: 16 MiB)",
    )
    add("--messages", help="Parquet table of ingested messages to work from")
    add(
        "--rules",
        help="YAML rule file, or Parquet rule table (default: the built-in rules)",
    )
    add("--rule-pack", help="which pack of a rule table to use")
    add(
        "--labels",
        help="JSON or Parquet labels (default: labels.json in or beside the input)",
    )
    add("--stop-words", help="words to keep out of topics, one per line")
    add(
        "--model",
        type=_model,
        help="extract with a language model: its URL, or package.module:function",
    )
    add("--model-name", help="name passed to the model")
    add(
        "--chunk-chars",
        type=int,
        help="size of the chunks sent to the model (default: 6000)",
    )
    add(
        "--concurrent-calls",
        type=int,
        help="model calls that each task has in flight (default: 1)",
    )
    add(
        "--call-timeout", type=float, help="seconds to wait for the model (default: 60)"
    )
    add(
        "--wave-calls",
        type=int,
        help="model calls after which the replies are stored (default: by cluster size)",
    )
    add(
        "--max-calls",
        type=int,
        help="pause after so many model calls; each restart allows as many again",
    )
    add(
        "--max-unreachable",
        type=float,
        help="pause once more than this share of a wave fails to reach the model",
    )
    add(
        "--reuse-replies",
        action="store_true",
        help="send no prompt twice, or again after a valid stored reply",
    )
    add(
        "--calls",
        help="Parquet log of model calls to extract from, instead of calling a model",
    )
    add("--clusters", type=int, help="number of topics (default: 3)")
    add(
        "--export",
        dest="export_format",
        choices=CHOICES["export_format"],
        help="export format (default: both)",
    )
    add(
        "--reports",
        choices=CHOICES["reports"],
        help="Markdown files (default), only a table of lines, or none",
    )
    add("--database", help="catalog database in which to register the tables")
    return parser


def _model(address: str) -> Model:
    if address.startswith(("http://", "https://")):
        return HttpModel(address)
    try:
        return pkgutil.resolve_name(address)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"{error}; with spark-submit, pass the module in --py-files"
        ) from error
