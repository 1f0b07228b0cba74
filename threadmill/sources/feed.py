"""JSON Lines feeds: one conversation snapshot per line.

A feed is a DataFrame of ``line_id``, ``source_file``, ``exported_at`` and ``payload``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, ltrim, rtrim, when
from pyspark.sql.pandas.types import from_arrow_type

from threadmill.functions.expressions import pushdown_barrier
from threadmill.sources import export_json, layouts
from threadmill.sources.files import list_tree
from threadmill.sources.lines import read_lines

REJECTED_LINE_SCHEMA = (
    "line_id bigint, source_file string, reason string, payload string"
)

_PARSED_LINE_TYPE = pa.struct(
    {"raw": export_json.RAW_CONVERSATION, "reason": pa.string()}
)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file of any size, or a folder of them, as a feed. Lines are numbered by file and position.

    Leading byte order marks and trailing carriage returns are stripped from each payload.
    """
    return read_lines(list_tree(spark, path)).select(
        col("line_no").alias("line_id"),
        col("path").alias("source_file"),
        col("modified_at").alias("exported_at"),
        rtrim(ltrim("line", lit("\ufeff")), lit("\r")).alias("payload"),
    )


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines by ``line_id``."""
    return feed.dropDuplicates(["line_id"])


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Parse each ``payload`` into a ``raw`` conversation or an error ``reason``. Valid payloads are set to null."""
    parsed = pushdown_barrier(
        arrow_udf(_parse_payloads, from_arrow_type(_PARSED_LINE_TYPE))(
            col("payload").cast("binary")
        )
    )
    parsed_lines = feed.withColumn("parsed", parsed).select(*feed.columns, "parsed.*")
    return parsed_lines.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def line_conversations(examined: DataFrame) -> DataFrame:
    """Return a conversation for each line that is a JSON object, using ``line_id`` as its position."""
    valid_lines = examined.where(col("reason").isNull()).drop("payload", "reason")
    return layouts.flatten(valid_lines, "source_file").withColumn(
        "conversation_pos", col("line_id")
    )


def rejected_lines(examined: DataFrame) -> DataFrame:
    """Return the lines that are not JSON objects, with their full payloads so they can be fixed and replayed."""
    return examined.where(col("reason").isNotNull()).select(
        "line_id", "source_file", "reason", "payload"
    )


def _parse_payloads(payloads: pa.Array) -> pa.Array:
    def parse_payload(payload: bytes | None) -> dict:
        try:
            value = export_json.parse((payload or b"").decode())
            return (
                {"raw": export_json.extract_raw_conversation(value)}
                if type(value) is dict
                else {"reason": "shape"}
            )
        except ValueError:
            return {"reason": "syntax"}
        except RecursionError:
            return {"reason": "unreadable"}

    return pa.array(
        (parse_payload(payload.as_py()) for payload in payloads), _PARSED_LINE_TYPE
    )
