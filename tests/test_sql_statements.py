"""Check that each Spark query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from tests.support import get_data_folder
from tests.support.compare import assert_rows
from threadmill.queries import (
    ingest,
    model_calls,
    predictions,
    provenance,
    rules,
    signals,
    topics,
)
from threadmill.queries.statements import build_statement

QUERIES_WITH_SQL = [
    ingest.feed_messages,
    ingest.note_messages,
    model_calls.call_outcomes,
    model_calls.chunks,
    model_calls.pending_chunks,
    model_calls.signals_with_fallback,
    predictions.label_coverage,
    predictions.training_set,
    provenance.conversation_fingerprints,
    provenance.corpus_fingerprint,
    rules.rule_coverage,
    rules.rule_matches,
    rules.rule_statuses,
    signals.blocker_resolution,
    signals.conversation_features,
    signals.conversation_summary,
    signals.event_transitions,
    signals.event_type_counts,
    signals.latest_variable_values,
    signals.signal_trends,
    signals.top_variables,
    signals.variable_completion_rates,
    topics.tfidf_weights,
]


def run_duckdb_query(folder, sql):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return [
            {
                column: (
                    value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
                )
                for column, value in zip(result.columns, row)
            }
            for row in result.fetchall()
        ]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_duckdb_result(spark, query):
    folder = get_data_folder("sf0.001")
    result_df = query(spark, folder)
    expected = run_duckdb_query(folder, build_statement(query.__name__))
    assert list(expected[0]) == result_df.columns
    assert_rows(result_df, expected)
