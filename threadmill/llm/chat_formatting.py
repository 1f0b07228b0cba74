"""Format conversations for training with any chat template, and locate each turn's span in the output.

The template is treated as a black box that maps a list of turns to text. It is called on successively longer prefixes
of a conversation, and the text that each output appends to the previous one is the latest turn. Rendering that turn
with two probe values then locates its content, which avoids searching user-controlled text. A template *rewrites
history* if an output does not start with the previous one, for example when it drops the reasoning of earlier responses.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import accumulate, cycle, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnull,
    left,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema

from threadmill.llm import chat_template
from threadmill.operators.ordering import OrderedGroups

Turn = Mapping[str, str]
Template = Callable[[Sequence[Turn]], str]

PART_BYTES = 4 << 20

# Fixed overhead added to the size of each turn's role and text, which caps the number of turns per part.
_TURN_BYTES = 1024
_WINDOW_TURNS = 8
_TIE_CHARS = 64
# Placeholder contents that differ in both their first and last characters.
_PROBES = "a1", "b2"
_SPAN_FIELDS = ("start", "end", "content_start", "content_end")
_TURN_TYPE = pa.struct(
    {
        "role": pa.string(),
        **dict.fromkeys(_SPAN_FIELDS, pa.int64()),
        "in_loss": pa.bool_(),
    }
)
_PARTS_TYPE = pa.list_(
    pa.struct(
        {
            "part": pa.int64(),
            "text": pa.string(),
            "turns": pa.list_(_TURN_TYPE),
            "rewrites_history": pa.bool_(),
        }
    )
)
_AUDIT_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)
_AUDITS_PER_BATCH = 10_000


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int | None = None,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows into ``conv_id, part, text, turns, rewrites_history``.

    The output ``turns`` column holds the spans from :func:`locate_turns`, and the loss mask covers the content of turns
    flagged ``in_loss``. Each conversation produces one row unless it exceeds ``PART_BYTES``, or ``max_turns`` if that
    is set instead. It is then split into parts numbered in ascending order from 0. Concatenating their texts gives the
    full rendered conversation, and spans are relative to the start of their part.

    If :func:`depends_on_history` finds that the template needs only the previous turn, parts overlap by that turn and
    are distributed across tasks. If the template still rewrites history within a part, that part is flagged and is
    self-contained, with the overlap included in its text. For any other template, a single task renders the whole
    conversation, which is not split if its history is rewritten.

    Rows are ordered by ``turn``, nulls last. Ties are broken by the first 64 characters of role and text and then by a
    hash of both, regardless of part boundaries. Duplicate rows are kept, and text is never truncated. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Extra columns are ignored, and
    empty input produces no rows.
    """
    role = coalesce("role", lit("")).alias("role")
    content = coalesce("text", lit("")).alias("content")
    sort_keys = {
        "unnumbered": isnull("turn").cast("int"),
        "turn": coalesce("turn", lit(0)),
        "role_start": left(role, lit(_TIE_CHARS)),
        "content_start": left(content, lit(_TIE_CHARS)),
        "tie": xxhash64(role, content),
    }
    keyed_df = turns.select(
        "conv_id",
        role,
        content,
        *(value.alias(name) for name, value in sort_keys.items()),
    )
    size = (
        lit(1)
        if max_turns
        else octet_length("role") + octet_length("content") + _TURN_BYTES
    )
    part, next_part = (
        floor((col("before") + offset) / (max_turns or PART_BYTES))
        for offset in (0, size)
    )
    task_keys = (
        lit([0])
        if depends_on_history(template)
        else array_distinct(array(part, next_part))
    )

    def group_turns(groups: OrderedGroups) -> DataFrame:
        turn = struct(
            part.alias("part"), *sort_keys, struct("role", "content").alias("it")
        ).alias("turn")
        assigned_df = groups.scan(sum_before={"before": size}).select(
            "conv_id", turn, task_keys.alias("tasks")
        )
        assigned_df = assigned_df.withColumn("first_part", explode("tasks"))
        return assigned_df.groupBy("conv_id", "first_part").agg(
            sort_array(collect_list("turn")).alias("turns")
        )

    def render_parts(
        turns: list[Turn], part_ids: list[int], first_part: int
    ) -> list[dict]:
        prev_turn = turns.pop(0) if first_part else None
        return (
            _split_into_parts(
                locate_turns(turns, template, loss_roles, prev_turn),
                part_ids[-len(turns) :],
            )
            if turns
            else []
        )

    def render_batch(
        conversations: pa.Array, part_ids: pa.Array, first_parts: pa.Array
    ) -> pa.Array:
        turn_lists = (turns.as_py() for turns in conversations)
        return pa.array(
            map(
                render_parts, turn_lists, part_ids.to_pylist(), first_parts.to_pylist()
            ),
            _PARTS_TYPE,
        )

    small_groups, large_groups = OrderedGroups(
        keyed_df, ["conv_id"], list(sort_keys)
    ).light_and_heavy()
    parts = arrow_udf(render_batch, from_arrow_type(_PARTS_TYPE)).asNondeterministic()(
        "turns.it", "turns.part", "first_part"
    )
    rendered_df = (
        group_turns(small_groups)
        .union(group_turns(large_groups))
        .select("conv_id", parts.alias("parts"))
    )
    return rendered_df.select("conv_id", inline("parts"))


def depends_on_history(template: Template) -> bool:
    """Return whether rendering a turn depends on more than the previous turn, using a synthetic two-part conversation.

    A template that raises on the synthetic conversation is assumed to depend on history.
    """
    midpoint = PART_BYTES // _TURN_BYTES
    roles = cycle(["user", "assistant"])
    turns = [
        {"role": next(roles), "content": str(i).ljust(_TURN_BYTES, "x")}
        for i in range(2 * midpoint)
    ]

    def render_split(split_index: int) -> str:
        context = _build_minimal_context(turns[split_index - 1])
        return template(turns[:split_index]) + template(
            context + turns[split_index:]
        ).removeprefix(template(context))

    try:
        return (
            not template(turns) == render_split(midpoint) == render_split(midpoint + 1)
        )
    except Exception:
        return True


def locate_turns(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Collection[str],
    prev_turn: Turn | None = None,
) -> dict:
    """Render a conversation, or the turns after ``prev_turn``, and return ``text``, ``turns`` and ``rewrites_history``.

    Each turn has the half-open span ``[start, end)``, in code points, of the text it appended, and a content span
    within it. If the template rewrites history, turn spans are no longer valid and are set to null, and content is
    located in the full conversation instead. A content span is null if the template omits the content or the content
    affects the surrounding text, and such a turn is not ``in_loss``.

    Prefixes are first rendered within short windows, which takes linear time. That result is used if the concatenated
    windows match the full rendering; otherwise every prefix is rendered from the first turn.
    """
    if len(turns) > _WINDOW_TURNS:
        windows = [
            _locate_turns_after(
                turns[i - 1] if i else prev_turn,
                turns[i : i + _WINDOW_TURNS],
                template,
                loss_roles,
            )
            for i in range(0, len(turns), _WINDOW_TURNS)
        ]
        text = "".join(window["text"] for window in windows)
        context = _build_minimal_context(prev_turn)
        full_text = template([*context, *turns]).removeprefix(
            template(context) if context else ""
        )
        if text == full_text and not any(
            window["rewrites_history"] for window in windows
        ):
            offsets = accumulate((len(window["text"]) for window in windows), initial=0)
            turn_spans = [
                _shift_spans(turn, offset)
                for window, offset in zip(windows, offsets)
                for turn in window["turns"]
            ]
            return {"text": text, "turns": turn_spans, "rewrites_history": False}
    return _locate_turns_after(prev_turn, turns, template, loss_roles)


def audit_formatting(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations rendered with the built-in template and compute digests to compare with the source data.

    Returns one row per ``conv_id``. ``turns_sha256`` covers each turn's role and text, both followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Digests must be computed
    sequentially, so a conversation's parts stream through a single task, one at a time. Null IDs form one conversation,
    a conversation without responses has the loss digest of the empty string, and empty input produces no rows.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        audits = []
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            audits.append({"conv_id": conv_id, **_audit_conversation(conv_parts)})
            if len(audits) == _AUDITS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(audits, schema)
                audits = []
        yield pa.RecordBatch.from_pylist(audits, schema)

    schema = pa.unify_schemas(
        [to_arrow_schema(formatted_df.select("conv_id").schema), _AUDIT_SCHEMA]
    )
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(audit_partition, from_arrow_schema(schema))


def _build_minimal_context(prev_turn: Turn | None) -> list[Turn]:
    """Return the shortest conversation ending in ``prev_turn``. Many templates require a user turn first."""
    if prev_turn is None:
        return []
    return (
        [prev_turn]
        if prev_turn["role"] == "user"
        else [{"role": "user", "content": ""}, prev_turn]
    )


def _locate_turns_after(
    prev_turn: Turn | None,
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Collection[str],
) -> dict:
    """Compute the :func:`locate_turns` result by rendering every prefix of the turns after ``prev_turn``."""
    turns = [*(context := _build_minimal_context(prev_turn)), *turns]
    text = template(context) if context else ""
    boundaries, rewritten = [len(text)], False
    for count in range(len(context) + 1, len(turns) + 1):
        prev_text, text = text, template(turns[:count])
        rewritten |= not text.startswith(prev_text)
        boundaries.append(len(text))

    turn_spans = []
    offset = 0 if rewritten else boundaries[0]
    for index, turn_span in enumerate(pairwise(boundaries), len(context)):
        start, end = (None, None) if rewritten else turn_span
        content_span = _find_content_range(
            turns if rewritten else turns[: index + 1], index, text[:end], template
        )
        role = turns[index]["role"]
        spans = dict(zip(_SPAN_FIELDS, (start, end, *(content_span or (None, None)))))
        turn_spans.append(
            _shift_spans(
                {
                    "role": role,
                    **spans,
                    "in_loss": bool(content_span) and role in loss_roles,
                },
                -offset,
            )
        )
    return {"text": text[offset:], "turns": turn_spans, "rewrites_history": rewritten}


def _shift_spans(turn: dict, offset: int) -> dict:
    return (
        turn
        | {
            field: turn[field] + offset
            for field in _SPAN_FIELDS
            if turn[field] is not None
        }
        if offset
        else turn
    )


def _split_into_parts(rendered: dict, part_ids: list[int]) -> list[dict]:
    """Split a rendered conversation into parts, given the part ID of each turn."""
    if rendered["rewrites_history"] or part_ids[0] == part_ids[-1]:
        return [{**rendered, "part": part_ids[0]}]
    parts, start = [], 0
    for part_id, group in groupby(zip(part_ids, rendered["turns"]), itemgetter(0)):
        turns = [_shift_spans(turn, -start) for _, turn in group]
        end = start + turns[-1]["end"]
        parts.append(
            {
                **rendered,
                "part": part_id,
                "text": rendered["text"][start:end],
                "turns": turns,
            }
        )
        start = end
    return parts


def _find_content_range(
    turns: Sequence[Turn], index: int, text: str, template: Template
) -> tuple[int, int] | None:
    """Find a turn's content span from the common prefix and suffix of two renderings with different probe contents."""
    first, second = (
        template(
            [*turns[:index], {**turns[index], "content": probe}, *turns[index + 1 :]]
        )
        for probe in _PROBES
    )
    if first == second:
        return None
    prefix_len = _longest_match_length(
        len(first), lambda n: second.startswith(first[:n])
    )
    suffix_len = _longest_match_length(
        len(first) - prefix_len, lambda n: second.endswith(first[len(first) - n :])
    )
    is_match = text.startswith(first[:prefix_len]) and text.endswith(
        first[len(first) - suffix_len :], prefix_len
    )
    return (prefix_len, len(text) - suffix_len) if is_match else None


def _longest_match_length(max_length: int, predicate: Callable[[int], bool]) -> int:
    return bisect_left(range(1, max_length + 1), True, key=lambda n: not predicate(n))


def _audit_conversation(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        text, turns = part["text"], chat_template.parse(part["text"])
        loss_segments = (
            text[turn["content_start"] : turn["content_end"]]
            for turn in part["turns"]
            if turn["in_loss"]
        )
        loss_text = "".join(map(chat_template.unescape, loss_segments))
        turns_hash.update(
            "".join(f"{turn['role']}\n{turn['content']}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(text)
        totals["rewrites_history"] |= part["rewrites_history"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
