"""Read and write the run manifest: version, timestamp, options and a fingerprint of the input messages."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from threadmill import __version__
from threadmill.operators.fingerprints import (
    conversation_fingerprints,
    corpus_fingerprint,
)
from threadmill.schemas import TABLES
from threadmill.sinks.store import Store

MANIFEST_FILE = "meta/run.json"
SCHEMA_FILE = "meta/schema.json"
MANIFEST_SCHEMA = (
    "version string, run_at timestamp, run_options variant, message_count bigint, conversation_count bigint,"
    " messages_hash string, outputs map<string,string>"
)


def write_manifest(
    store: Store,
    messages_df: DataFrame,
    run_options: Mapping[str, object],
    outputs: Mapping[str, str] | None = None,
) -> None:
    """Write the table schemas, then the manifest. ``outputs`` holds the paths of receipts, reports and models."""
    schemas = {
        name: [
            {**asdict(field), "spark_type": field.spark_type}
            for field in table.stored_fields
        ]
        for name, table in TABLES.items()
    }
    manifest = {
        "version": __version__,
        "run_at": datetime.now(UTC).isoformat(),
        "run_options": run_options,
        "message_count": messages_df.count(),
        **corpus_fingerprint(conversation_fingerprints(messages_df)).first().asDict(),
        "outputs": outputs or {},
    }
    store.folder.write_text(SCHEMA_FILE, json.dumps(schemas, indent=2))
    store.folder.write_text(MANIFEST_FILE, json.dumps(manifest, indent=2, default=str))


def read_manifest(store: Store) -> DataFrame:
    """Read the manifest as a single row, with ``run_options`` as a JSON string."""
    reader = store.spark.read.schema(MANIFEST_SCHEMA).options(
        multiLine=True, mode="FAILFAST"
    )
    return reader.json(store.folder / MANIFEST_FILE).withColumn(
        "run_options", to_json("run_options")
    )
