import re
import sys
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from threadmill.functions.patterns import (
    find_patterns,
    fold_case,
    get_literal_prefix,
    build_matcher,
)

LETTERS = "abisSİıſßéσςΣ 1😀\n"
ATOMS = st.sampled_from(
    [
        *LETTERS,
        r"\d",
        r"\w",
        ".",
        "[ab]",
        "[^a]",
        "[a-s]",
        r"(?:\b)",
        "(?:^)",
        "(?!a)",
        "(?<=b)",
    ]
)


def combined(parts):
    subpatterns = st.lists(parts, min_size=1, max_size=4)
    quantifiers = st.sampled_from(["", "?", "??", "{2}", "{1,2}", "{0,2}", "{1,3}?"])
    return subpatterns.map("".join) | st.builds(
        lambda alternatives, quantifier: f"({'|'.join(alternatives)}){quantifier}",
        subpatterns,
        quantifiers,
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.recursive(ATOMS, combined, max_leaves=6), max_size=4),
    st.text(LETTERS, max_size=30),
)
def test_prefix_matcher_agrees_with_re_search(patterns, text):
    matches = [
        (index, match)
        for index, pattern in enumerate(patterns)
        if (match := re.search(pattern, text, re.IGNORECASE))
    ]
    assert build_matcher(patterns)(text) == [
        (index, match[0], *match.span()) for index, match in matches
    ]


def test_case_folding_agrees_with_ignorecase_across_unicode():
    cased_letters = "".join(
        letter
        for letter in map(chr, range(sys.maxunicode))
        if letter.lower() != letter.upper()
    )
    for letter in cased_letters:
        assert {
            fold_case(variant)
            for variant in re.findall(letter, cased_letters, re.IGNORECASE)
        } == {fold_case(letter)}


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (r"\bTo-?do\b", "to"),
        (r"exit code [1-9]\d*", "exit code "),
        ("Straße+", "strasse"),
        ("ab|c", ""),
        ("ab(?#note)?", ""),
        (r"\d\d", ""),
    ],
)
def test_get_literal_prefix(pattern, expected):
    assert get_literal_prefix(pattern) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("sketch it, then Draft it", [(0, 0, True, "Draft", 16, 21)]),
        ("😀😀 sketch", [(0, 1, True, "sketch", 3, 9)]),
        ("édraft", []),
    ],
)
def test_first_pattern_takes_priority_and_spans_use_code_points(spark, text, expected):
    assert (
        spark.range(1)
        .select(find_patterns(lit(text), [[r"\bdraft\b", r"\bsketch\b"]]))
        .first()[0]
        == expected
    )


def test_lower_priority_matches_follow_top_match_in_each_list(spark):
    matches_col = find_patterns(
        lit("A Plan"), [["absent", "[p]lan", "a"], [], ["n"]], losers=True
    )
    expected = [
        (0, 1, True, "Plan", 2, 6),
        (0, 2, False, "A", 0, 1),
        (2, 0, True, "n", 5, 6),
    ]
    assert spark.range(1).select(matches_col).first()[0] == expected


def test_patterns_with_known_prefix_avoid_full_regex_scan(monkeypatch):
    patterns = [r"by (?:mon|fri)day", r"\b\d+ ?(ms|seconds)\b", r"\bto-?do\b"]
    with monkeypatch.context() as patch:
        compiled = {
            pattern: SimpleNamespace(match=re.compile(pattern, re.IGNORECASE).match)
            for pattern in patterns
        }
        patch.setattr(re, "compile", lambda pattern, _: compiled[pattern])
        search = build_matcher(patterns)
    assert search("by then, to a1ms or ٣٠ ms BY Friday") == [
        (0, "BY Friday", 26, 35),
        (1, "٣٠ ms", 20, 25),
    ]


@pytest.mark.parametrize(
    "pattern",
    [r"a(b|c)|d", r"\d|d", r"\d?d", r"\d*d", r"\d{0}d", r"a\(b|d\)", r"a[(]b|d[)]"],
)
def test_matches_patterns_without_required_prefix(pattern):
    assert build_matcher([pattern])("x d)") == [
        (0, (match := re.search(pattern, "x d)"))[0], *match.span())
    ]
