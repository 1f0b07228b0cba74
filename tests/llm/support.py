"""Synthetic text and edge-case data helpers shared by the operator tests."""

import random

from tests.support.compare import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their own intermediate and output columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "report",
    "class",
    "removal",
    "repeats",
    "lot",
    "length",
    "host",
    "path",
    "score",
    "target",
    "copies",
    "hash",
    "position",
    "part",
    "turns",
    "rules",
    "toxic",
    "n_words",
    "spans",
    "content",
    "start",
    "text_hash",
    "chunk",
    "phrase",
    "vector",
    "cluster",
)


def prose(seed, n_words):
    """Generate sentences of synthetic words. Different seeds almost never share a word sequence."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (pos % 9 == 0 or pos == n_words)
        for pos, word in enumerate(words, 1)
    )


def replace_words(text, positions, seed=0):
    words = text.split()
    for pos in positions:
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts (assigned ids from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS if name not in df.columns),
    )


def by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in collect_rows(df)}
