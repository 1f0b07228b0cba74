import pytest

from tests.support import quality
from tests.support.compare import assert_rows, collect_rows
from tests.support.expected import enumerate_report_lines
from threadmill.queries import runs


def test_ingest(spark, tables):
    assert_rows(runs.ingest(spark, tables.folder), tables.exported.messages)


def test_quarantined_files(spark, tables):
    quarantined_df = runs.quarantined_files(spark, tables.folder)
    assert_rows(quarantined_df, tables.failed_files, ignore=["error"])
    assert all(row["error"] for row in collect_rows(quarantined_df))


def test_ingest_diagnostics(spark, tables):
    rows = collect_rows(runs.ingest_diagnostics(spark, tables.folder))
    export_files = tables.read("export_files")
    errors_by_file = {
        row["file"]: row for row in rows if row["problem"] != "no_messages"
    }
    expected_reasons = {row["file"]: row["reason"] for row in tables.failed_files}
    assert {
        path: row["problem"] for path, row in errors_by_file.items()
    } == expected_reasons
    assert all(
        row["detail"]
        and (row["conversation_id"] is None) == (row["file"] in errors_by_file)
        for row in rows
    )
    for file in (file for file in export_files if file["path"] in errors_by_file):
        if (
            offset := (error := errors_by_file[file["path"]])["byte_offset"]
        ) is not None:
            assert error["line_no"] == len(
                file["content"][:offset].decode().split("\n")
            )
        assert (offset is None) == (error["problem"] == "shape")


def test_extract(spark, tables):
    assert_rows(runs.extract(spark, tables.folder), tables.exported.signals)


def test_cluster(spark, generated):
    quality.assert_good_cluster_rows(
        generated.exported, collect_rows(runs.cluster(spark, generated.folder))
    )


def test_predict(spark, generated):
    quality.assert_good_prediction_rows(
        generated.exported, collect_rows(runs.predict(spark, generated.folder))
    )


def test_report(spark, generated):
    lines_by_path = {
        path: "\n".join(lines).split("\n")
        for path, lines in generated.exported.reports.items()
    }
    assert_rows(
        runs.report(spark, generated.folder), enumerate_report_lines(lines_by_path)
    )


@pytest.mark.parametrize(
    ("query", "source"),
    [(runs.everything, "exported"), (runs.everything_from_stored_messages, "chat")],
)
def test_full_pipeline(spark, tables, query, source):
    conversations = getattr(tables, source)
    overview_df = query(spark, tables.folder)
    assert_rows(
        overview_df.select(
            "conversation_id", "message_count", "event_count", "variable_count"
        ),
        conversations.summary,
    )
    rows = collect_rows(overview_df)
    clusters = {
        row["conversation_id"]: int(row["cluster_label"].removeprefix("cluster-"))
        for row in rows
    }
    quality.assert_good_clusters(conversations, clusters)
    quality.assert_good_scores(conversations.training_set, conversations.features, rows)
