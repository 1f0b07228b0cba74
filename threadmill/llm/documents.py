"""Helpers for joining operator results to ``doc_id, text`` rows while preserving all other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64


def document_key() -> Column:
    """Return a non-null join key that distinguishes texts with the same ``doc_id``. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def pack_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack each row into a single ``row`` struct so that intermediate columns cannot collide with the caller's."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(packed_docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the original columns, optionally replacing ``text`` and updating ``n_chars`` where the text changed."""
    row = col("row")
    if text is not None:
        updated_row = row.withField("text", text)
        if "n_chars" in (row_schema := packed_docs.schema["row"].dataType).names:
            length = F.length(text).cast(row_schema["n_chars"].dataType)
            updated_row = updated_row.withField(
                "n_chars", when(text != row.text, length).otherwise(row.n_chars)
            )
        packed_docs = packed_docs.select(updated_row.alias("row"))
    return packed_docs.select("row.*")


def tie_breaker() -> Column:
    """Return a deterministic sort key for packed rows that are equal in every column an operator uses."""
    return xxhash64(col("row").cast("string"))
