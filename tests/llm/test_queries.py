"""Tests for the built-in LLM queries on the generated tables."""

import re
from html import unescape
from itertools import cycle

import pytest

from tests.llm.support import by_id
from tests.support import get_data_folder
from tests.support.compare import assert_rows, collect_rows
from tests.test_sql_statements import run_duckdb_query
from threadmill.llm import queries
from threadmill.queries.statements import build_statement

QUERIES_WITH_SQL = {
    "contamination": queries.contamination,
    "quality_counts": queries.quality_verdicts,
    "repeated_bytes": queries.repeated_bytes,
    "collocations": queries.collocations,
    "vector_clusters": queries.vector_clusters,
}


@pytest.mark.parametrize("name, query", QUERIES_WITH_SQL.items())
def test_query_matches_reference_sql(spark, query, name):
    expected = run_duckdb_query(
        get_data_folder("sf0.01"), build_statement(name, queries.__package__)
    )
    assert_rows(query(spark, get_data_folder("sf0.01")).select(*expected[0]), expected)


def test_page_texts_extracts_article_blocks(spark):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        return page | {"text": text, "n_chars": len(text)}

    pages = collect_rows(queries.read_table(spark, get_data_folder("sf0.01"), "pages"))
    assert_rows(
        queries.page_texts(spark, get_data_folder("sf0.01")),
        map(build_expected_row, pages),
    )


def test_url_verdicts_use_longest_matching_rule(spark):
    rows = collect_rows(queries.url_verdicts(spark, get_data_folder("sf0.01")))
    assert (
        len(rows)
        == queries.read_table(spark, get_data_folder("sf0.01"), "pages").count()
    )
    for row in rows:
        matching_rules = {
            rule["host"] + rule["path"]: rule["verdict"]
            for rule in queries.URL_RULES
            if f".{row['host']}".endswith(f".{rule['host']}")
            and row["path"].startswith(rule["path"])
        }
        assert row["rule"] == max(matching_rules, key=len, default=None)
        assert row["verdict"] == matching_rules.get(
            row["rule"], "block" if row["bad_rate_low"] > 0.5 else "allow"
        )


def test_source_mix_respects_weights(spark):
    rows = collect_rows(queries.source_mix(spark, get_data_folder("sf0.01")))
    sources = {
        row["source"]: row for row in sorted(rows, key=lambda row: row["source"])
    }
    assert sum(row["target"] for row in sources.values()) == pytest.approx(
        sum(row["size"] for row in rows)
    )
    weighted_sources = list(zip(sources.values(), cycle([5, 2, 1])))
    target_per_weight = max(row["target"] / weight for row, weight in weighted_sources)
    for source, weight in weighted_sources:
        assert source["target"] == pytest.approx(
            min(target_per_weight * weight, 3 * source["source_size"])
        )
        sampled_size = sum(
            row["taken"] for row in rows if row["source"] == source["source"]
        )
        assert sampled_size == pytest.approx(source["target"], rel=0.002)


def test_repeated_passages_empties_later_duplicates(spark):
    results = by_id(queries.repeated_passages(spark, get_data_folder("sf0.01")))
    seen = set()
    for doc_id, row in sorted(
        by_id(queries.read_table(spark, get_data_folder("sf0.01"), "documents")).items()
    ):
        assert len(results[doc_id]["text"]) + results[doc_id]["removed_chars"] == len(
            row["text"]
        )
        assert not (
            row["text"] in seen and len(row["text"]) >= 128 and results[doc_id]["text"]
        )
        seen.add(row["text"])
