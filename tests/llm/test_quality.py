"""Tests for line-level quality rules, document filtering and the underlying metrics."""

import random
import re
import string
from collections import Counter

from tests.llm.support import by_id, create_documents_df, prose, with_clashing_columns
from tests.support import get_data_folder
from tests.support.compare import assert_rows, get_final_plan, collect_rows
from threadmill.llm import queries
from threadmill.llm.quality import (
    QualityRules,
    assess_quality,
    filter_quality_documents,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
BAD_LINES = {
    "unpunctuated": "cheap flights hotels cars deals",
    "overpunctuated": "buy### this$$$ now***. really&&&",
    "shouting": "THIS OFFER ENDS TONIGHT.",
    "navigation": "News | Sport | Weather | More.",
    "boilerplate": "This site uses Cookies to work.",
}


def reference_counts(doc_id, text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    text = text or ""
    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )
    return dict(zip(COUNT_COLUMNS, (doc_id, *counts)))


def test_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé字😀#|  \n\n\t\r\xa0", k=rng.randint(0, 400)))
        for _ in range(200)
    ]
    rows = [
        *enumerate([None, "", "\n", prose(0, 300_000), *texts]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    report_df = assess_quality(with_clashing_columns(create_documents_df(spark, rows)))
    assert_rows(
        report_df.select(COUNT_COLUMNS), [reference_counts(*row) for row in rows]
    )


def is_prose(line, rules=QualityRules()):
    words, chars = line.split(), "".join(line.split())
    n_punctuation = sum(char in string.punctuation for char in chars)
    menu_items = re.split(r"\s[|>»›•·]\s", line)
    return not (
        not any(
            word.rstrip("\"'”’»)]").endswith(tuple(".!?:…")) or "。" in word
            for word in words
        )
        or n_punctuation > 1.5 * len(words)
        and n_punctuation > 0.2 * len(chars)
        or len(words) >= 4
        and 2 * sum(char in string.ascii_uppercase for char in chars) > len(chars)
        or len(menu_items) >= 3
        and len(" ".join(menu_items).split()) <= 4 * len(menu_items)
        or line.strip(string.punctuation + " ").lower() in rules.navigation_phrases
        or len(words) <= 30
        and any(phrase in line.lower() for phrase in rules.boilerplate_phrases)
    )


def test_cleaning_and_filtering_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        *BAD_LINES.values(),
        "Home.",
        "|",
        "end.)",
        "字。",
        "A.",
        "Terms of Use",
        "",
        "é",
    ]

    def generate_line(size):
        return " ".join(
            rng.choices(
                fragments + [prose(rng.randrange(300), rng.randint(1, 40))] * 8, k=size
            )
        )

    texts, expected = [], []
    for size in rng.choices([1, 2, 4], k=300):
        lines = [generate_line(size) for _ in range(rng.randint(1, 12))]
        clean_lines = [
            line
            for i, line in enumerate(lines)
            if not line.strip() or is_prose(line) and line not in lines[:i]
        ]
        counts = reference_counts(len(texts), "\n".join(lines))
        lost_chars = counts["word_chars"] - len("".join("".join(clean_lines).split()))
        is_kept = not counts["base_failed"] and 2 * lost_chars <= counts["word_chars"]
        texts.append("\n".join(lines))
        expected.append(
            counts
            | {
                "kept": is_kept,
                "lost_chars": lost_chars,
                "clean_text": "\n".join(clean_lines),
            }
        )
    assert len({(row["base_failed"], row["kept"]) for row in expected}) == 3
    assert_rows(
        assess_quality(create_documents_df(spark, texts)),
        expected,
        ignore=["failed_lines"],
    )


def test_each_rule_removes_only_the_matching_line(spark):
    first_line, last_line = prose(1, 20), prose(2, 80)
    lines_by_rule = {**BAD_LINES, "duplicate": first_line}
    texts = [f"{first_line}\n{line}\n\n{last_line}" for line in lines_by_rule.values()]
    report = by_id(assess_quality(create_documents_df(spark, texts)))
    for doc_id, rule in enumerate(lines_by_rule):
        assert [
            name for name, count in report[doc_id]["failed_lines"].items() if count
        ] == [rule]
        assert (
            report[doc_id]["clean_text"] == f"{first_line}\n\n{last_line}"
            and report[doc_id]["kept"]
        )


def test_rejects_document_exceeding_max_lost_share(spark):
    menus = "\n".join(" | ".join(prose(seed, 12).split()) for seed in range(10))
    docs_df = create_documents_df(spark, [f"{prose(99, 60)}\n{menus}"])
    [strict], [lenient] = collect_rows(assess_quality(docs_df)), collect_rows(
        assess_quality(docs_df, QualityRules(max_lost_share=0.9))
    )
    assert (strict["base_failed"], strict["kept"], lenient["kept"]) == (
        False,
        False,
        True,
    )


def test_filter_preserves_input_columns(spark):
    text = prose(3, 80)
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [None, "", f"Home\n{text}", (None, text), (5, text), (5, text)]
        )
    )
    filtered_df = filter_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df,
        [
            row | {"text": text, "n_chars": len(text)}
            for row in collect_rows(docs_df)
            if row["text"]
        ],
    )
    assert "Exchange" not in get_final_plan(filtered_df)
    assert filter_quality_documents(docs_df.limit(0)).count() == 0


def test_null_and_empty_texts_are_unchanged(spark):
    report = by_id(
        assess_quality(
            create_documents_df(spark, [None, ""]),
            QualityRules(min_words=0, boilerplate_phrases=()),
        )
    )
    assert [(row["clean_text"], row["kept"]) for row in report.values()] == [
        (None, True),
        ("", True),
    ]


def test_filter_decisions_match_labels(spark):
    data_dir = get_data_folder("sf0.01")
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    eligible_rows = collect_rows(labelled_df.filter("n_words >= 50"))
    assert (
        sum(row["kept"] == row["quality"] for row in eligible_rows)
        >= 0.99 * len(eligible_rows)
        > 0
    )
