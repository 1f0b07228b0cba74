"""Call the model in waves and persist each wave's replies, since calls are too slow and costly to repeat."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from threadmill.functions.text import sha256
from threadmill.operators.chunking import CHUNK_KEY
from threadmill.operators.inference import ModelCaller, build_prompt
from threadmill.operators.ordering import OrderedGroups
from threadmill.operators.replies import check_replies, is_good
from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize, create_scratch_folder, scratch_scope
from threadmill.sinks.batches import BatchTable, format_batch_name

_PROMPT_HASH_COLUMN = "prompt_hash"


class PausedError(RuntimeError):
    """Raised when a job hits one of its :class:`CallLimits` with chunks still pending. All replies so far are stored."""


@dataclass(frozen=True)
class CallLimits:
    """Thresholds at which a job pauses. The defaults never pause it.

    ``max_calls`` is the call budget per attempt. ``max_unreachable`` is the fraction of a wave's calls that may fail to
    reach the model. It acts as a circuit breaker, so an outage costs one wave instead of failing all remaining chunks.
    """

    max_calls: int | None = None
    max_unreachable: float = 1.0

    def __post_init__(self) -> None:
        if self.max_calls is not None and self.max_calls <= 0:
            raise ValueError("max_calls must be positive.")
        if not 0 <= self.max_unreachable <= 1:
            raise ValueError("max_unreachable must be from 0 to 1.")


@scratch_scope()
def send_in_waves(
    replies: BatchTable,
    job: str,
    chunks: DataFrame,
    caller: ModelCaller,
    wave_calls: int | None = None,
    on_wave: Callable[[int], None] | None = None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Send the ``chunks`` that have no stored reply or failure for ``job``, and return all of the job's replies.

    Each wave of ``wave_calls`` chunks is committed as one batch of ``replies``, so an interruption loses at most one
    wave, and calling this again resumes from there with any wave size. The default size gives each core two tasks.
    ``on_wave`` is called with the wave number after each commit. An ``extraction`` column distinguishes chunks from
    different extractions. A job that hits its ``limits`` with chunks still pending raises :class:`PausedError` rather
    than returning partial results.
    """
    spark = chunks.sparkSession
    stored_batches = list_job_batches(replies, job)
    key_cols = _get_chunk_key_columns(chunks)
    wave_calls = (
        wave_calls or 2 * spark.sparkContext.defaultParallelism * caller.calls_per_task
    )
    pending_df = materialize(
        chunks.select(*key_cols, "chunk_text").join(
            replies.read(stored_batches).select(key_cols), key_cols, "left_anti"
        )
    )
    pending_count = pending_df.count()
    queue_path = create_scratch_folder(spark, "queue")
    call_count = min(pending_count, limits.max_calls or pending_count)
    if is_partitioned := pending_count > min(call_count, wave_calls):
        # Order by chunk key so that each conversation is completed before later ones.
        numbered_df = (
            OrderedGroups(pending_df, [], key_cols)
            .numbered("call_no")
            .filter(col("call_no") < call_count)
        )
        waves_df = numbered_df.select(
            *pending_df.columns, floor(col("call_no") / wave_calls).alias("wave")
        )
        waves_df.write.mode("append").partitionBy("wave").parquet(queue_path)
    for wave_index, offset in enumerate(range(0, call_count, wave_calls)):
        wave_df = (
            spark.read.schema(pending_df.schema).parquet(
                f"{queue_path}/wave={wave_index}"
            )
            if is_partitioned
            else pending_df
        )
        batch_name = f"{job}-{format_batch_name(len(stored_batches) + wave_index)}"
        wave_size = min(wave_calls, call_count - offset)
        replies.append(batch_name, caller.ask(wave_df, wave_size))
        if on_wave:
            on_wave(len(stored_batches) + wave_index)
        if (pending_count := pending_count - wave_size) and limits.max_unreachable < 1:
            unreachable_count = (
                replies.read([batch_name])
                .filter(col("failure") == "unreachable")
                .count()
            )
            if unreachable_count / wave_size > limits.max_unreachable:
                raise PausedError(
                    f"{unreachable_count} of {wave_size} calls did not reach the model. {pending_count} chunks are unsent."
                )
    if pending_count:
        raise PausedError(
            f"The limit of {call_count} calls is reached. {pending_count} chunks are unsent."
        )
    return replies.read(list_job_batches(replies, job))


@scratch_scope()
def send_new_prompts(
    replies: BatchTable,
    job: str,
    chunks: DataFrame,
    caller: ModelCaller,
    wave_calls: int | None = None,
    on_wave: Callable[[int], None] | None = None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Run :func:`send_in_waves` with prompts deduplicated across chunks and jobs.

    Each account export repeats its older conversations, so most prompts in a later export have been seen before. If any
    job has stored a valid reply to a prompt under the same model name, that reply is reused (the lexicographically
    first if there are several). Every other prompt is sent for its first chunk only, and the reply or failure is copied
    to its other chunks. The job still stores one row per chunk, and only actual calls count towards its waves and
    ``limits``.
    """
    key_cols = _get_chunk_key_columns(chunks)
    reused_batch = f"{job}-reused"
    copied_batch = f"{job}-copied"
    if not replies.has(copied_batch):
        hashed_df = materialize(
            chunks.select(
                *key_cols,
                "chunk_text",
                sha256(build_prompt(col("chunk_text"))).alias(_PROMPT_HASH_COLUMN),
            )
        )
        deduped_df = hashed_df.groupBy(_PROMPT_HASH_COLUMN).agg(
            F.min(struct(*key_cols, "chunk_text")).alias("first")
        )
        deduped_df = materialize(deduped_df.select(_PROMPT_HASH_COLUMN, "first.*"))
        replies.append(
            reused_batch,
            deduped_df.select(*key_cols, _PROMPT_HASH_COLUMN).join(
                _read_valid_replies(replies, caller.model_name), _PROMPT_HASH_COLUMN
            ),
        )
        replies_df = send_in_waves(
            replies, job, deduped_df, caller, wave_calls, on_wave, limits
        )
        replies_df = replies_df.withColumn("first", struct(*key_cols)).drop(*key_cols)
        chunk_replies_df = salted_join(
            hashed_df.select(*key_cols, _PROMPT_HASH_COLUMN),
            replies_df,
            _PROMPT_HASH_COLUMN,
            salt_by=key_cols,
        )
        replies.append(
            copied_batch, chunk_replies_df.filter(struct(*key_cols) != col("first"))
        )
    return replies.read(list_job_batches(replies, job))


def list_job_batches(replies: BatchTable, job: str) -> list[str]:
    return [batch for batch in replies.batches() if batch.rpartition("-")[0] == job]


def _get_chunk_key_columns(chunks: DataFrame) -> list[str]:
    return [*CHUNK_KEY, *{"extraction"} & set(chunks.columns)]


def _read_valid_replies(replies: BatchTable, model_name: str) -> DataFrame:
    """Return one valid stored reply per prompt for the given model."""
    valid_df = check_replies(replies.read().filter(col("model") == model_name)).filter(
        is_good()
    )
    deduped_df = valid_df.groupBy(_PROMPT_HASH_COLUMN, "model").agg(
        F.min(struct("response", "call_id")).alias("chosen")
    )
    return deduped_df.select(_PROMPT_HASH_COLUMN, "model", "chosen.*")
