"""Send conversation chunks to a language model from the executors."""

from __future__ import annotations

import json
import threading
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from threadmill.functions.text import sha256
from threadmill.operators.chunking import CHUNK_KEY
from threadmill.schemas import EVENT_TYPES, VARIABLE_TYPES
from threadmill.scratch import materialize

# A model is any picklable callable that takes a model name and a prompt and returns the response text.
Model = Callable[[str, str], str]

DEFAULT_MODEL_NAME = "qwen2.5:7b"
CALL_TIMEOUT_SECONDS = 60.0
# Size tasks by call count rather than bytes: a call takes seconds, and a retried task repeats all of its calls.
CALLS_PER_THREAD = 100
_MAX_TASKS = 1_000_000
_CALL_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["response", "failure", "error"], pa.string())
)
REPLY_SCHEMA = (
    "conversation_id string, chunk_index bigint, model string, prompt_hash string,"
    " response string, failure string, error string"
)
INSTRUCTION = f"""\
Read the chat transcript below and list what happens in it. Answer with one JSON object and nothing else.
"events" is an array of objects with event_type (one of {", ".join(EVENT_TYPES)}), \
label, event_text (the words that show it) and confidence (0 to 1).
"variables" is an array of objects with var_name, var_type (one of {", ".join(VARIABLE_TYPES)}), \
var_value, var_source_text (the words that show it), rule_id (always "model") and confidence (0 to 1).

Transcript:
"""


@dataclass(frozen=True)
class HttpModel:
    """Client for an Ollama-style ``/api/generate`` endpoint, which must be reachable from every executor."""

    url: str
    timeout_seconds: float = CALL_TIMEOUT_SECONDS

    def __call__(self, model_name: str, prompt: str) -> str:
        body = json.dumps(
            {"model": model_name, "prompt": prompt, "stream": False, "format": "json"}
        )
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response).get("response")


def build_prompt(chunk_text: Column) -> Column:
    return concat(lit(INSTRUCTION), chunk_text)


@dataclass(frozen=True)
class ModelCaller:
    """Calls a model on ``concurrent_calls`` threads per task. With more than one, ``model`` must be thread-safe."""

    model: Model
    model_name: str = DEFAULT_MODEL_NAME
    timeout_seconds: float = CALL_TIMEOUT_SECONDS
    concurrent_calls: int = 1

    @property
    def calls_per_task(self) -> int:
        return CALLS_PER_THREAD * self.concurrent_calls

    def ask(self, chunks: DataFrame, num_calls: int) -> DataFrame:
        """Call the model once per chunk, adding either a ``response`` or a ``failure`` and its ``error``.

        ``chunks`` should be materialized, and ``num_calls`` is its row count. Failed calls are not retried, and every
        column except ``chunk_text`` is preserved. Every action on the result calls the model again, so materialize it
        before any downstream use.
        """

        def infer_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.concurrent_calls) as pool:
                for batch in batches:
                    prompts, metadata = batch["prompt"].to_pylist(), batch.drop_columns(
                        "prompt"
                    )
                    results = pa.RecordBatch.from_pylist(
                        list(pool.map(self._answer, prompts)), _CALL_RESULT_SCHEMA
                    )
                    yield pa.record_batch(
                        metadata.columns + results.columns,
                        metadata.column_names + results.column_names,
                    )

        prompt = build_prompt(col("chunk_text"))
        parallelism = chunks.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(min(parallelism, num_calls), num_calls // self.calls_per_task, 1),
            _MAX_TASKS,
        )
        request_cols = {
            "model": lit(self.model_name),
            "prompt_hash": sha256(prompt),
            "prompt": prompt,
        }
        requests = (
            chunks.repartition(num_partitions)
            .withColumns(request_cols)
            .drop("chunk_text")
        )
        schema = StructType(
            [
                *requests.drop("prompt").schema.toNullable(),
                *from_arrow_schema(_CALL_RESULT_SCHEMA),
            ]
        )
        return requests.mapInArrow(infer_batches, schema)

    def _answer(self, prompt: str) -> dict[str, str]:
        try:
            response = _call_with_timeout(
                self.timeout_seconds, self.model, self.model_name, prompt
            )
        except Exception as error:
            return {"failure": "unreachable", "error": ascii(error)}
        if not isinstance(response, str) or not response:
            return {"failure": "empty", "error": "The model replied with no text."}
        return {"response": response.encode(errors="replace")}


def run_inference(
    chunks: DataFrame,
    model: Model,
    model_name: str = DEFAULT_MODEL_NAME,
    timeout_seconds: float = CALL_TIMEOUT_SECONDS,
    concurrent_calls: int = 1,
) -> DataFrame:
    """Run :meth:`ModelCaller.ask` on all chunks at once. For long jobs, use ``plans.model_calls.send_in_waves``."""
    chunks_df = materialize(chunks.select(*CHUNK_KEY, "chunk_text"))
    return ModelCaller(model, model_name, timeout_seconds, concurrent_calls).ask(
        chunks_df, chunks_df.count()
    )


def _call_with_timeout(timeout_seconds: float, func: Callable, *args):
    """Run ``func`` on a daemon thread that is abandoned on timeout, so a hung model call cannot block its task."""
    future = Future()

    def run() -> None:
        try:
            future.set_result(func(*args))
        except Exception as error:
            future.set_exception(error)

    thread = threading.Thread(target=run, daemon=True)
    thread.start()
    thread.join(timeout_seconds)
    if not future.done():
        raise TimeoutError(f"No reply within {timeout_seconds:g} seconds.")
    return future.result()
