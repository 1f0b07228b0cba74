"""Test turn spans with black-box templates and round-tripping with the built-in template. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm import chat_template
from threadmill.llm.chat_formatting import (
    audit_formatting,
    format_conversations,
    locate_turns,
    depends_on_history,
)

ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from(
        [*chat_template.CONTROL_STRINGS, "<", "[", "\\", "s>", "INST]", "a1", "😀"]
    )
)
TURNS = st.lists(
    st.fixed_dictionaries(
        {
            "role": st.sampled_from(["user", "assistant"])
            | ADVERSARIAL_FRAGMENTS.map("".join),
            "content": ADVERSARIAL_FRAGMENTS.map("".join),
        }
    ),
    min_size=1,
    max_size=5,
)


def make_alternating_turns(*contents):
    return [
        {"role": ["user", "assistant"][i % 2], "content": text}
        for i, text in enumerate(contents)
    ]


def get_loss_texts(formatted):
    return [
        formatted["text"][t["content_start"] : t["content_end"]]
        for t in formatted["turns"]
        if t["in_loss"]
    ]


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def build_expected_audit(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return {
        "conv_id": conv_id,
        "n_turns": len(turns),
        "turns_sha256": sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": sha256(loss_text.encode()).hexdigest(),
        "formatted_chars": len(
            chat_template.render(
                [{"role": role, "content": text} for role, text in turns]
            )
        ),
        "rewrites_history": False,
    }


@given(TURNS)
def test_adversarial_turns_round_trip(turns):
    formatted = locate_turns(turns, chat_template.render, ["assistant"])
    assert (
        chat_template.parse(formatted["text"]) == turns
        and not formatted["rewrites_history"]
    )
    answers = [turn["content"] for turn in turns if turn["role"] == "assistant"]
    assert list(map(chat_template.unescape, get_loss_texts(formatted))) == answers
    assert (
        "".join(
            formatted["text"][turn["start"] : turn["end"]]
            for turn in formatted["turns"]
        )
        == formatted["text"]
    )
    assert not any(
        control in content
        for control in chat_template.CONTROL_STRINGS
        for content in get_loss_texts(formatted)
    )


def test_locates_content_that_is_trimmed_or_matches_role_header():
    def template(turns):
        return "".join(f"{turn['role']}: {turn['content'].strip()}\n" for turn in turns)

    formatted = locate_turns(
        make_alternating_turns("assistant", "  assistant ", "", ""),
        template,
        ["assistant"],
    )
    assert get_loss_texts(formatted) == ["assistant", ""]
    assert formatted["turns"][1]["content_start"] == len("user: assistant\nassistant: ")


def test_detects_template_that_drops_earlier_reasoning():
    def template(turns):
        history = (turn["content"].rpartition("</think>")[2] for turn in turns[:-1])
        return "|".join([*history, turns[-1]["content"]])

    turns = make_alternating_turns(
        "one?", "<think>hm</think>first", "two?", "<think>so</think>second"
    )
    formatted = locate_turns(turns, template, ["assistant"])
    assert formatted["rewrites_history"] and get_loss_texts(formatted) == [
        "first",
        "<think>so</think>second",
    ]
    assert not locate_turns(turns[:2], template, ["assistant"])["rewrites_history"]


def test_turns_dropped_by_template_are_excluded_from_loss():
    def template(turns):
        return "|".join(turn["content"] for turn in turns[-2:])

    formatted = locate_turns(
        make_alternating_turns("a", "b", "c", "d"), template, ["assistant"]
    )
    assert formatted["rewrites_history"] and get_loss_texts(formatted) == ["d"]


def test_splits_long_conversation_without_data_loss(spark):
    turns = [(["user", "assistant"][i % 2], f"turn {i}") for i in range(3000)]
    rows = [(1, 5 * i, *turn) for i, turn in enumerate(turns)]
    formatted_df = format_conversations(
        table(spark, [*reversed(rows), (2, 0, "user", "hi")]), max_turns=16
    )
    assert (
        sorted(len(row["turns"]) for row in collect_rows(formatted_df))
        == [1, 8] + [16] * 187
    )
    expected = [
        build_expected_audit(1, turns),
        build_expected_audit(2, [("user", "hi")]),
    ]
    assert_rows(audit_formatting(formatted_df), expected)


def collect_formatted_parts(spark, turns, template, **options):
    rows = [(1, i, turn["role"], turn["content"]) for i, turn in enumerate(turns)]
    return collect_rows(
        format_conversations(table(spark, rows), template, **options).orderBy("part")
    )


def numbering(turns):
    return "Chat\n" + "".join(
        f"{i}. {turn['content']}\n" for i, turn in enumerate(turns)
    )


@pytest.mark.parametrize("template", [chat_template.render, numbering])
def test_splitting_does_not_change_rendered_text(spark, template):
    turns = [
        {"role": "system", "content": "Be brief."},
        *make_alternating_turns(*(f"é {i}" for i in range(300))),
    ]
    unsplit = locate_turns(turns, template, ["assistant"])
    assert collect_formatted_parts(spark, turns, template) == [
        {"conv_id": 1, "part": 0, **unsplit}
    ]
    parts = collect_formatted_parts(spark, turns, template, max_turns=16)
    assert len(parts) == 19 and "".join(part["text"] for part in parts) == template(
        turns
    )
    assert [
        answer for part in parts for answer in get_loss_texts(part)
    ] == get_loss_texts(unsplit)


def test_splitting_by_size_does_not_change_rendered_text(spark):
    turns = make_alternating_turns(*(str(i) * 2**20 for i in range(6)))
    parts = collect_formatted_parts(spark, turns, chat_template.render)
    assert len(parts) == 2 and "".join(
        part["text"] for part in parts
    ) == chat_template.render(turns)


def test_tied_turn_order_is_independent_of_part_boundaries(spark):
    texts = [*"fbdcea", *("g" * 100 + suffix for suffix in "xyz"), "a"]
    turns_df = table(spark, [(1, 7, "assistant", text) for text in texts])
    [unsplit] = collect_rows(format_conversations(turns_df))
    assert get_loss_texts(unsplit)[:7] == list("aabcdef")
    for max_turns in (1, 4):
        parts = collect_rows(
            format_conversations(turns_df, max_turns=max_turns).orderBy("part")
        )
        assert "".join(part["text"] for part in parts) == unsplit["text"]


def strict(turns):
    assert [turn["role"] for turn in turns] == [
        turn["role"] for turn in make_alternating_turns(*turns)
    ]
    return "Chat: " + "\n".join(turn["content"] for turn in turns)


@pytest.mark.parametrize("template", [chat_template.render, strict])
def test_history_independent_template_is_split_and_runs_in_linear_time(spark, template):
    turns_per_call = []
    turns = make_alternating_turns(*map(str, range(20_000)))

    def template_spy(turns):
        turns_per_call.append(len(turns))
        return template(turns)

    formatted = locate_turns(turns, template_spy, ["assistant"])
    assert formatted["text"] == template(turns) and get_loss_texts(formatted) == list(
        map(str, range(1, 20_000, 2))
    )
    assert (
        sum(turns_per_call) < 25 * len(turns)
        and not depends_on_history(template_spy)
        and depends_on_history(numbering)
    )
    parts = collect_formatted_parts(spark, turns[:100], template, max_turns=11)
    assert "".join(part["text"] for part in parts) == template(turns[:100])
    assert [
        answer for part in parts for answer in get_loss_texts(part)
    ] == get_loss_texts(formatted)[:50]


def test_detects_history_rewrite_late_in_conversation(spark):
    def template(turns):
        return "|".join(turn["content"] for turn in turns[-150:])

    turns = make_alternating_turns(*map(str, range(200)))
    for options in {}, {"max_turns": 16}:
        [unsplit] = collect_formatted_parts(spark, turns, template, **options)
        assert unsplit["rewrites_history"] and get_loss_texts(unsplit) == list(
            map(str, range(51, 200, 2))
        )


def test_handles_edge_case_rows(spark):
    long_text = "long </s> " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", long_text),
        (1, 1, "user", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (None, 0, "assistant", "twice"),
        (None, 0, "assistant", "twice"),
    ]
    ordered_turns = [
        ("", ""),
        ("assistant", long_text),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    expected = [
        build_expected_audit(1, ordered_turns),
        build_expected_audit(None, [("assistant", "twice")] * 2),
    ]
    assert_rows(audit_formatting(format_conversations(table(spark, rows))), expected)
    assert audit_formatting(format_conversations(table(spark, []))).count() == 0
