"""Load the stop words that are excluded from topic terms."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

# The stop word list is broadcast, so lists over this limit are rejected.
MAX_STOP_WORDS = 100_000


def read_stop_words(spark: SparkSession, path: str | None = None) -> list[str]:
    """Read stop words from the ``word`` column of a ``.parquet`` table, or one per line from any other file.

    Defaults to Spark's English stop words when ``path`` is None.
    """
    if path is None:
        return StopWordsRemover.loadDefaultStopWords("english")
    words = spark.read.load(
        path, "parquet" if path.endswith(".parquet") else "text", "word string"
    )
    rows = words.dropna().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{path} holds more than {MAX_STOP_WORDS} stop words.")
    return [row[0] for row in rows]
