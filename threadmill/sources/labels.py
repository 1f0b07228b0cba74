"""Read manually annotated training labels."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from threadmill.filesystem import Folder
from threadmill.functions.expressions import create_literal_df

logger = logging.getLogger(__name__)

LABELS_FILE = "labels.json"
LABEL_COLUMNS = ("next_artifact", "next_blocker", "completion")
LABEL_SCHEMA = "conversation_id string, next_artifact string, next_blocker string, completion bigint"
# Annotators write completion as 1, 1.0 or true, so the JSON value is read as a string and cast afterwards.
_JSON_SCHEMA = "conversation_id string, next_artifact string, next_blocker string, completion string"


def read_labels(spark: SparkSession, path: str | None) -> DataFrame:
    """Read labels from a ``.parquet`` table or a JSON array of records. A missing file yields an empty DataFrame."""
    if path is None or not Folder(spark, path).exists():
        return create_literal_df(spark, [], LABEL_SCHEMA)
    if path.endswith(".parquet"):
        return spark.read.schema(LABEL_SCHEMA).parquet(path)
    records = spark.read.schema(_JSON_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    raw = col("completion")
    completion = coalesce(
        raw.try_cast("double"), raw.try_cast("boolean").cast("double")
    )
    completion = when(completion.isin(0, 1), completion.cast("bigint"))
    count, example = (
        records.filter(raw.isNotNull() & completion.isNull())
        .agg(F.count("*"), F.min(raw))
        .first()
    )
    if count:
        logger.warning(
            "Ignored %d completion labels in %s that are neither 0 nor 1, such as %r.",
            count,
            path,
            example,
        )
    return records.withColumn("completion", completion)


def resolve_labels_path(spark: SparkSession, input_path: str) -> str:
    """Return the path of the labels file: inside an input folder, or next to an input file."""
    folder = (
        posixpath.dirname(input_path)
        if Folder(spark, input_path).is_file()
        else input_path
    )
    return posixpath.join(folder, LABELS_FILE)
