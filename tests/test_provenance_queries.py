import json
from datetime import UTC, datetime
from itertools import groupby

from tests.support.compare import assert_rows, collect_rows
from tests.support.plain_ingest import sha256_hex
from threadmill.queries import provenance


def corpus_fingerprint(tables):
    fingerprints = sorted(row["fingerprint"] for row in tables.chat.fingerprints)
    bucket_hashes = [
        sha256_hex("".join(bucket))
        for _, bucket in groupby(fingerprints, key=lambda digest: digest[:4])
    ]
    return {
        "conversation_count": len(fingerprints),
        "messages_hash": sha256_hex("".join(bucket_hashes)),
    }


def test_staged_row_validation_results(spark, tables):
    assert_rows(
        provenance.staged_row_validation_results(spark, tables.folder), tables.staged
    )


def test_error_log(spark, tables):
    failed_calls = [call for call in tables.calls if call["outcome"] != "good"]
    expected = tables.failed_files + [
        call | {"stage": "extract", "file": None, "reason": call["outcome"]}
        for call in failed_calls
    ]
    errors_df = provenance.error_log(spark, tables.folder)
    assert_rows(errors_df, expected, ignore=["error"])
    assert all(row["error"] for row in collect_rows(errors_df))


def test_conversation_fingerprints(spark, tables):
    assert_rows(
        provenance.conversation_fingerprints(spark, tables.folder),
        tables.chat.fingerprints,
    )


def test_corpus_fingerprint(spark, tables):
    assert_rows(
        provenance.corpus_fingerprint(spark, tables.folder),
        [corpus_fingerprint(tables)],
    )


def test_manifest(spark, tables):
    start_time = datetime.now(UTC)
    [manifest] = collect_rows(provenance.manifest(spark, tables.folder))
    assert start_time <= manifest.pop("run_at") <= datetime.now(UTC) and manifest.pop(
        "version"
    )
    assert json.loads(manifest.pop("run_options"))["messages"].startswith(tables.folder)
    assert manifest == corpus_fingerprint(tables) | {
        "message_count": len(tables.chat.messages)
    }
