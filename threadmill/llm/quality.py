"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Each rule is evaluated per document, so the operator runs in a single pass with no shuffle.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from threadmill.llm import text_blocks as tb
from threadmill.llm.documents import pack_rows, unpack_rows

# Link labels that appear as standalone lines in site menus.
NAVIGATION_PHRASES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "main menu",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal notices and site-wide banners.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
LINE_RULES = (
    "unpunctuated",
    "overpunctuated",
    "shouting",
    "navigation",
    "boilerplate",
    "duplicate",
)

_REPEAT_WINDOW = 3
_SENTENCE_END = r"""[.!?:…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
_MENU_SEPARATOR = r"\s[|>»›•·]\s"
_LINE_FEED = tb.byte_class(lambda byte: byte == ord("\n"))
_SYMBOLS = tb.byte_class(lambda byte: byte in b"#*$%&|<>")
_UPPERCASE = tb.byte_class(lambda byte: chr(byte) in string.ascii_uppercase)
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPORT_TYPE = pa.struct(
    {
        **dict.fromkeys(_COUNT_FIELDS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "lost_chars": pa.int64(),
        "failed_lines": pa.struct(dict.fromkeys(LINE_RULES, pa.int64())),
        "clean_text": pa.string(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Words are split on ASCII whitespace, and character ratios use word characters only.

    A non-blank line is removed if it fails any of these rules:

    - *unpunctuated*: it has no sentence-ending punctuation;
    - *overpunctuated*: its ASCII punctuation exceeds both ``max_marks_per_word`` and ``max_mark_share``;
    - *shouting*: it has at least ``min_shouted_words`` words and its uppercase ratio exceeds ``max_capital_share``;
    - *navigation*: it is one of ``navigation_phrases``, or a menu averaging at most ``max_menu_entry_words`` per entry;
    - *boilerplate*: it has at most ``max_notice_words`` words and contains one of ``boilerplate_phrases``;
    - *duplicate*: it repeats an earlier line of the same document.

    A document is rejected if line removal drops more than ``max_lost_share`` of its word characters. It is also
    rejected if, before cleaning, it has fewer than ``min_words`` words or more than ``max_repeat_share`` of its words
    are in repeated trigrams.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.5
    max_marks_per_word: float = 1.5
    max_mark_share: float = 0.2
    min_shouted_words: int = 4
    max_capital_share: float = 0.5
    max_menu_entry_words: float = 4
    max_notice_words: int = 30
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics for each ``doc_id, text`` row, including duplicate rows and null ids.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text.
    ``base_failed`` flags text that is too short or too repetitive, and ``kept`` marks documents that pass the filter.
    ``failed_lines`` counts failing lines per rule, ``lost_chars`` counts their word characters, and ``clean_text`` is
    the remaining text. Null and empty texts have no words and are returned unchanged. Long texts are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _quality_report_column(rules)).select(
        "doc_id", "report.*"
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with failing lines removed and all columns preserved."""
    return unpack_rows(
        pack_rows(docs, _quality_report_column(rules)).filter("report.kept"),
        col("report.clean_text"),
    )


def _quality_report_column(rules: QualityRules) -> Column:
    return tb.block_udf(partial(_assess_block, rules), _REPORT_TYPE)("text").alias(
        "report"
    )


class _Lines:
    """A block of texts split into lines. Text ``i`` spans lines ``per_text[i] : per_text[i + 1]``."""

    def __init__(self, texts: pa.Array, words: tb.Spans):
        self.block = words.block
        self.bounds = np.append(0, np.flatnonzero(self.block.mask(_LINE_FEED)) + 1)
        self.per_text = self.bounds.searchsorted(self.block.bounds)
        self.texts = pc.split_pattern(
            texts.cast(pa.string()).fill_null(""), "\n"
        ).flatten()
        word_bounds = words.starts.searchsorted(self.bounds)
        self.words = np.diff(word_bounds)
        self.word_chars = tb.segment_sums(
            words.ends - words.starts, word_bounds
        ) - self.count(tb.CONTINUATION)

    def count(self, byte_class: bytes) -> np.ndarray:
        return self.block.count_between(byte_class, self.bounds)

    def match(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.texts, pattern).to_numpy(
            zero_copy_only=False
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return tb.segment_sums(values, self.per_text)

    def duplicates(self) -> np.ndarray:
        text_indices = np.repeat(np.arange(self.block.count), np.diff(self.per_text))
        group_ids, first_indices, _ = tb.group_by_key(
            text_indices << 32 | self.texts.dictionary_encode().indices.to_numpy()
        )
        return first_indices[group_ids] < np.arange(len(group_ids))


def _assess_block(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    words = tb.TextBlock(texts).words(tb.NOT_SPACE)
    lines = _Lines(texts, words)
    failures = {
        rule: failed & (lines.words > 0)
        for rule, failed in _find_line_failures(lines, rules).items()
    }
    is_removed = np.logical_or.reduce(list(failures.values()))
    clean_lines = tb.to_list_array(
        tb.lengths_to_offsets(lines.total(~is_removed)), lines.texts.filter(~is_removed)
    )

    repeated_word_counts = _count_repeated_words(words)
    word_chars = lines.total(lines.word_chars)
    removed_chars = lines.total(lines.word_chars * is_removed)
    base_failed = (words.per_text < rules.min_words) | (
        repeated_word_counts > rules.max_repeat_share * words.per_text
    )
    return tb.to_struct_array(
        n_words=words.per_text,
        word_chars=word_chars,
        n_symbols=lines.total(lines.count(_SYMBOLS)),
        n_dup_lines=lines.total(failures["duplicate"]),
        n_repeat_words=repeated_word_counts,
        base_failed=base_failed,
        kept=~base_failed & (removed_chars <= rules.max_lost_share * word_chars),
        lost_chars=removed_chars,
        failed_lines=tb.to_struct_array(
            **{rule: lines.total(failures[rule]) for rule in LINE_RULES}
        ),
        clean_text=pc.if_else(
            texts.is_valid(), pc.binary_join(clean_lines, "\n"), None
        ),
    )


def _find_line_failures(lines: _Lines, rules: QualityRules) -> dict[str, np.ndarray]:
    n_words, n_chars = lines.words, lines.word_chars
    n_punct = lines.count(tb.PUNCTUATION)
    n_upper = lines.count(_UPPERCASE)
    n_separators = pc.count_substring_regex(lines.texts, _MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_menu_entry_words * (n_separators + 1)
    )
    return {
        "unpunctuated": ~lines.match(_SENTENCE_END),
        "overpunctuated": (n_punct > rules.max_marks_per_word * n_words)
        & (n_punct > rules.max_mark_share * n_chars),
        "shouting": (n_words >= rules.min_shouted_words)
        & (n_upper > rules.max_capital_share * n_chars),
        "navigation": is_menu
        | lines.match(
            rf"^[\s[:punct:]]*{_build_phrase_regex(rules.navigation_phrases)}[\s[:punct:]]*$"
        ),
        "boilerplate": (n_words <= rules.max_notice_words)
        & lines.match(_build_phrase_regex(rules.boilerplate_phrases)),
        "duplicate": lines.duplicates(),
    }


def _build_phrase_regex(phrases: tuple[str, ...]) -> str:
    # Lines never contain a line feed, so the fallback pattern for an empty phrase list matches nothing.
    return "(?i:{})".format("|".join(rf"\Q{phrase}\E" for phrase in phrases) or r"\n")


def _count_repeated_words(words: tb.Spans) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    text_indices = words.owners()
    ngram_starts, hashes = tb.hash_ngrams(words.hashes(), text_indices, _REPEAT_WINDOW)
    group_ids, _, group_sizes = tb.group_by_key(
        tb.combine_hashes(hashes, text_indices[ngram_starts])
    )
    is_repeated = np.zeros(len(text_indices), np.bool_)
    is_repeated[
        ngram_starts[group_sizes[group_ids] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return tb.segment_sums(is_repeated, words.bounds)
