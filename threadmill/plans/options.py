"""Run options, limited to plain values so that they can be serialized and reused on restart."""

from __future__ import annotations

import os
from dataclasses import dataclass

from threadmill.operators.chunking import DEFAULT_CHUNK_CHARS
from threadmill.operators.inference import CALL_TIMEOUT_SECONDS, DEFAULT_MODEL_NAME
from threadmill.operators.topics import DEFAULT_CLUSTERS
from threadmill.plans.model_calls import CallLimits
from threadmill.sinks.store import EXPORT_FORMATS
from threadmill.sources.files import INPUT_FORMATS
from threadmill.sources.large_exports import SPLIT_BYTES

CHOICES = {
    "input_kind": ("files", "archive", "lines"),
    "input_format": INPUT_FORMATS,
    "export_format": tuple(EXPORT_FORMATS),
    "reports": ("files", "table", "none"),
}
PATH_OPTIONS = ("output", "input", "messages", "rules", "labels", "stop_words", "calls")


@dataclass(frozen=True)
class RunOptions:
    """Input, output and processing settings for a run.

    Attributes:
        output: The output folder.
        input: The path to ingest. If omitted, the run uses the data that previous runs stored in ``output``.
        input_kind: ``files`` (a folder tree or one file), ``archive`` (a Parquet table of files) or ``lines``
            (JSON Lines).
        input_format: ``auto`` selects each file's parser by extension; ``export`` and ``text`` force that parser.
        split_bytes: Larger export files are read in splits of this size, one task each. Does not affect the result.
        messages: An external Parquet table of ingested messages to read in place instead of ingesting an input.
        rules: A YAML rule file, or a Parquet rule table if ``rule_pack`` is set. Defaults to the built-in rules.
        labels: A JSON or Parquet labels file. Defaults to ``labels.json`` in or next to the input, if present.
        stop_words: A list of words to exclude from topics. Defaults to Spark's English list.
        model_name: The name passed to the language model, if one is used.
        chunk_chars: The size in characters of the chunks sent to the model; 0 sends whole conversations.
        concurrent_calls: The number of concurrent model calls per task.
        call_timeout: The timeout in seconds after which a call counts as failed.
        wave_calls: The number of calls per wave; replies are committed after each wave. Defaults to two tasks per core.
        max_calls: The call budget. The run pauses when it is exhausted, and a restart resets it.
        max_unreachable: The run also pauses if more than this fraction of a wave's calls fail to reach the model.
        reuse_replies: Whether to deduplicate identical chunks and reuse valid stored replies from ``model_name``.
        calls: A Parquet log of external model calls to extract from instead of calling a model.
        clusters: The number of topics.
        export_format: ``parquet``, ``json``, ``both`` or ``none``.
        reports: ``files`` (Markdown files and a table of their lines), ``table`` (only the table) or ``none``.
        database: A catalog database in which to register the five tables.
    """

    output: str
    input: str | None = None
    input_kind: str = "files"
    input_format: str = "auto"
    messages: str | None = None
    rules: str | None = None
    rule_pack: str | None = None
    labels: str | None = None
    stop_words: str | None = None
    model_name: str = DEFAULT_MODEL_NAME
    chunk_chars: int = DEFAULT_CHUNK_CHARS
    concurrent_calls: int = 1
    call_timeout: float = CALL_TIMEOUT_SECONDS
    wave_calls: int | None = None
    max_calls: int | None = None
    max_unreachable: float = 1.0
    reuse_replies: bool = False
    calls: str | None = None
    split_bytes: int = SPLIT_BYTES
    clusters: int = DEFAULT_CLUSTERS
    export_format: str = "both"
    reports: str = "files"
    database: str | None = None

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if isinstance(value, os.PathLike):
                object.__setattr__(self, name, os.fspath(value))
            if name in CHOICES and value not in CHOICES[name]:
                raise ValueError(
                    f"{name} must be one of {CHOICES[name]}, not {value!r}."
                )
        if set(self.output) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read the output folder {self.output!r} back as a glob pattern."
            )
        if self.input and self.messages:
            raise ValueError(
                "Give either an input to ingest or stored messages, not both."
            )
        for name in (
            "clusters",
            "concurrent_calls",
            "call_timeout",
            "wave_calls",
            "split_bytes",
        ):
            if (value := getattr(self, name)) is not None and value <= 0:
                raise ValueError(f"{name} must be positive.")
        self.call_limits()

    def call_limits(self) -> CallLimits:
        return CallLimits(self.max_calls, self.max_unreachable)
