"""Text expressions. Lengths are in code points, and whitespace includes all Unicode whitespace characters."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    floor,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

from threadmill.functions.expressions import bind, nested_literal

# Spark's trim only removes ASCII spaces. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
CHARS_PER_TOKEN = 4

# Sentiment lexicon that maps each word to its score.
SENTIMENT_SCORES = {
    "great": 2,
    "success": 2,
    "good": 1,
    "works": 1,
    "bad": -1,
    "issue": -1,
    "error": -2,
    "fail": -2,
}


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def first_non_empty(*texts: Column) -> Column:
    """Return the first string that is neither null nor empty, or null if there is none."""
    return coalesce(*(when(text != "", text) for text in texts))


def normalize_line_breaks(text: Column) -> Column:
    return regexp_replace(text, r"\r\n?", "\n")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count without a tokenizer: one token per four characters, with a minimum of one."""
    return greatest(floor(length(text) / CHARS_PER_TOKEN), lit(1))


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name without its last extension. A leading dot does not start an extension."""
    return regexp_replace(file_name(path), r"(?!\A)\.[^.]+\z", "")


def terms(text: Column) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def sentiment_score(text: Column) -> Column:
    """Sum the scores of whitespace-delimited words. Punctuation is not stripped, so ``works.`` scores zero."""
    whitespace = r"\s\x1c-\x1f"
    word_pattern = (
        rf"(?U)[{whitespace}]({'|'.join(SENTIMENT_SCORES)})(?![^{whitespace}])"
    )
    words = regexp_extract_all(
        concat(lit(" "), bind(lower(text), _prefilter_sentiment_text)),
        lit(word_pattern),
        1,
    )
    scores = nested_literal(SENTIMENT_SCORES, "map<string,bigint>")
    return aggregate(words, lit(0).cast("bigint"), lambda acc, word: acc + scores[word])


def _prefilter_sentiment_text(lowered: Column) -> Column:
    """Return the text, or "" if it contains no lexicon word. A substring check is much faster than the regex."""
    return when(~reduce(or_, map(lowered.contains, SENTIMENT_SCORES)), "").otherwise(
        lowered
    )
