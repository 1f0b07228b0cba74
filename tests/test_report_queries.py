from tests.support.compare import assert_rows
from tests.support.expected import enumerate_report_lines
from threadmill.queries import reports


def get_report_lines_by_prefix(tables, prefix):
    return enumerate_report_lines(
        {
            path: lines
            for path, lines in tables.chat.reports.items()
            if path.startswith(prefix)
        }
    )


def test_conversation_reports(spark, tables):
    assert_rows(
        reports.conversation_reports(spark, tables.folder),
        get_report_lines_by_prefix(tables, "convos/"),
    )


def test_index_report(spark, tables):
    assert_rows(
        reports.index_report(spark, tables.folder),
        get_report_lines_by_prefix(tables, "INDEX.md"),
    )


def test_metrics_report(spark, tables):
    assert_rows(
        reports.metrics_report(spark, tables.folder),
        get_report_lines_by_prefix(tables, "metrics.md"),
    )


def test_clusters_report(spark, tables):
    themes = sorted(
        {
            (row["cluster_label"], row["cluster_summary"])
            for row in tables.staged_clusters
        }
    )
    lines = [
        "# Cluster Themes",
        "",
        *(line for label, summary in themes for line in (f"## {label}", summary, "")),
    ]
    assert_rows(
        reports.clusters_report(spark, tables.folder),
        enumerate_report_lines({"clusters.md": lines}),
    )
