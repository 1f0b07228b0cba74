"""Schemas and readers for the Parquet input tables used by the built-in queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadmill.sources.labels import LABEL_SCHEMA
from threadmill.sources.rules import RULE_TABLE_SCHEMA, Rule, read_rules
from threadmill.sources.stop_words import read_stop_words

ACTIVE_PACK = "base"
INPUT_SCHEMAS = {
    "export_files": "path string, content binary",
    "export_lines": "line_id bigint, source_file string, exported_at timestamp, payload string",
    "documents": "doc_id bigint, text string",
    "raw_messages": (
        "conversation_id string, message_id string, role string, content string, time_number double,"
        " time_text string, source_file string, conversation_pos bigint, input_pos bigint"
    ),
    "chat_messages": (
        "conversation_id string, message_id string, created_at timestamp, role string, content string,"
        " source_file string, conversation_pos bigint, order_index bigint"
    ),
    "conversation_labels": LABEL_SCHEMA,
    "model_calls": (
        "call_id bigint, conversation_id string, chunk_index bigint, model string, called_at timestamp,"
        " http_status int, response string"
    ),
    "staged_rows": "row_id bigint, table_name string, payload string",
    "extraction_rules": RULE_TABLE_SCHEMA,
    "conversation_embeddings": "embedding_id bigint, conversation_id string, embedding array<float>",
}


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has at most half that many partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


class InputTables:
    """Reader for a folder that stores each input table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a table and repartition if needed, since parsing or searching its text costs far more than the scan."""
        return ensure_min_partitions(self.read(name))

    @cached_property
    def messages(self) -> DataFrame:
        return self.read_for_parsing("chat_messages")

    @cached_property
    def rules(self) -> list[Rule]:
        """The valid rules in the active pack."""
        return self.rule_pack(ACTIVE_PACK)

    def rule_pack(self, pack: str) -> list[Rule]:
        return read_rules(self.spark, self.path("extraction_rules"), pack)

    @cached_property
    def stop_words(self) -> list[str]:
        return read_stop_words(self.spark, self.path("stop_words"))
