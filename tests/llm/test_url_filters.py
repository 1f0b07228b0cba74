"""Tests for URL rules, host reputation and the beta quantile. All sites are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import by_id, with_clashing_columns
from tests.support.compare import assert_rows
from tests.support.expected import group_rows
from threadmill.llm.url_filters import RULE_SCHEMA, beta_quantile, classify_urls
from threadmill.llm.urls import extract_registered_domain, extract_public_suffix


def run_url_filter(spark, pages, outcomes=(), rules=()):
    tables = [
        (pages, "page_id long, url string"),
        (outcomes, "url string, bad boolean"),
        (rules, RULE_SCHEMA),
    ]
    return classify_urls(
        *(
            with_clashing_columns(spark.createDataFrame(list(rows), schema))
            for rows, schema in tables
        )
    )


@pytest.mark.parametrize(
    "alpha, beta", [(1, 1), (0.3, 0.7), (0.5, 40), (30, 0.4), (12, 30), (3e9, 7e9)]
)
def test_beta_quantile_matches_simulation(alpha, beta):
    samples = np.random.default_rng(0).beta(alpha, beta, 400_000)
    [quantile] = beta_quantile(np.array([alpha], float), np.array([beta], float), 0.05)
    assert np.mean(samples < quantile) == pytest.approx(0.05, abs=0.002)


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "me@www.shop.co.uk.:8080": ("shop.co.uk", "co.uk"),
        "10.0.0.1:80": ("10.0.0.1", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    hosts_df = spark.createDataFrame([[name] for name in expected], "host string")
    host_col = col("host")
    actual = hosts_df.select(
        host_col, extract_registered_domain(host_col), extract_public_suffix(host_col)
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def run_url_filter_on_hosts(spark, hosts, extra_counts, rules=()):
    counts = {
        f"{subdomain}.site{index}.test": (20, index % 3)
        for index in range(12)
        for subdomain in "ab"
    }
    counts |= {
        f"{subdomain}.spam.test": (20, 19) for subdomain in "abcdefgh"
    } | extra_counts
    outcomes = [
        (f"http://{host}/", page < bad)
        for host, (pages, bad) in counts.items()
        for page in range(pages)
    ]
    return by_id(
        run_url_filter(
            spark, enumerate(f"https://{host}/x" for host in hosts), outcomes, rules
        ),
        "host",
    )


def test_evidence_is_pooled_by_domain_and_weighted_by_sample_size(spark):
    verdicts = {
        "a.spam.test": "block",
        "unseen.spam.test": "block",
        "huge.giant.test": "block",
        "a.site2.test": "allow",
        "unlucky.site1.test": "allow",
        "unseen.test": "allow",
        "unseen.invalid": "allow",
        "b.spam.test": "allow",
    }
    counts = {"huge.giant.test": (5000, 5000), "unlucky.site1.test": (1, 1)}
    actual = run_url_filter_on_hosts(
        spark, verdicts, counts, [("b.spam.test", "/", "allow")]
    )
    assert {host: row["verdict"] for host, row in actual.items()} == verdicts
    assert (
        actual["unlucky.site1.test"]["bad_rate"] < 0.3
        and actual["unseen.test"]["bad_rate"] < 0.3
    )
    assert all(0 <= row["bad_rate_low"] < row["bad_rate"] for row in actual.values())


def test_pooling_weakens_when_host_rates_differ_within_a_domain(spark):
    verdicts = {
        "rogue.site2.test": "block",
        "a.site2.test": "allow",
        "a.spam.test": "block",
        "new.spam.test": "allow",
    }
    actual = run_url_filter_on_hosts(spark, verdicts, {"rogue.site2.test": (200, 190)})
    assert {host: row["verdict"] for host, row in actual.items()} == verdicts
    assert actual["new.spam.test"]["bad_rate"] > 0.8


def reference_correlation(sibling_groups):
    """Estimate the intraclass correlation from the variance of sibling rates, using the method of moments."""
    excess = scale = 0
    for counts in filter(
        None, ([count for count in group if count[0]] for group in sibling_groups)
    ):
        pages, bad = np.array(counts, float).T
        weights = pages / (1 + 0.1 * (pages - 1))
        mean = np.average(bad / pages, weights=weights)
        leverage = mean * (1 - mean) * weights * (1 - weights / weights.sum())
        excess += weights @ (bad / pages - mean) ** 2 - leverage @ (1 / pages)
        scale += leverage @ (1 - 1 / pages)
    return np.clip((excess + 0.1) / (scale + 1), 1e-4, 0.5)


def reference_posteriors(counts):
    """Compute each site's beta posterior parameters from its total and bad page counts.

    Sites are keyed by their domain labels, starting with the public suffix.
    """
    if () in counts:
        return {(): (1 + counts[()][1], 1 + counts[()][0] - counts[()][1])}
    groups = group_rows(
        [{"parent": site[:-1], "site": site} for site in counts], "parent"
    )
    correlation = reference_correlation(
        [[counts[row["site"]] for row in rows] for rows in groups.values()]
    )
    evidence = {
        site: np.array(count) / (1 + correlation * (count[0] - 1))
        for site, count in counts.items()
    }
    parents = reference_posteriors(
        {
            key: sum(evidence[row["site"]] for row in rows)
            for key, rows in groups.items()
        }
    )
    posteriors = {}
    for site, (pages, bad) in counts.items():
        alpha = parents[site[:-1]][0] - evidence[site][1]
        total = sum(parents[site[:-1]]) - evidence[site][0]
        mean = alpha / total
        parent_variance = mean * (1 - mean) / (total + 1)
        variance = parent_variance + correlation * (mean * (1 - mean) - parent_variance)
        concentration = mean * (1 - mean) / variance - 1
        posteriors[site] = (
            concentration * mean + bad,
            concentration * (1 - mean) + pages - bad,
        )
    return posteriors


def test_three_level_hierarchy_matches_reference(spark):
    rng, counts = np.random.default_rng(1), {}
    for suffix, base_rate in {"test": 0.1, "example": 0.3, "invalid": 0.8}.items():
        for domain, rate in enumerate(rng.beta(4 * base_rate, 4 * (1 - base_rate), 6)):
            for host, pages in enumerate(
                rng.choice([0, 1, 5, 60], rng.integers(1, 5)).tolist()
            ):
                counts[suffix, f"site{domain}", f"host{host}"] = pages, int(
                    rng.binomial(pages, rate)
                )
    hosts = {site: ".".join(reversed(site)) for site in counts}
    outcomes = [
        (f"http://{hosts[site]}/", page < bad)
        for site, (size, bad) in counts.items()
        for page in range(size)
    ]
    actual = by_id(
        run_url_filter(
            spark, enumerate(f"http://{host}/" for host in hosts.values()), outcomes
        ),
        "host",
    )
    for site, (alpha, beta) in reference_posteriors(counts).items():
        row, samples = actual[hosts[site]], rng.beta(alpha, beta, 100_000)
        assert row["bad_rate"] == pytest.approx(alpha / (alpha + beta))
        assert row["bad_rate_low"] == pytest.approx(
            np.quantile(samples, 0.05), abs=0.005
        )
        assert row["verdict"] == ("block" if row["bad_rate_low"] > 0.5 else "allow")
    assert {row["verdict"] for row in actual.values()} == {"allow", "block"}


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rules = [
        ("com", "/", "allow"),
        ("example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
    ]
    rules += [
        ("tie.org", "", "allow"),
        ("tie.org", "", "block"),
        ("com", "/", "allow"),
        ("org", None, "block"),
    ]
    cases = [
        (
            1,
            "http://M.Example.COM/en/a?x=/de/",
            "m.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            2,
            "http://www.example.com/en/#top",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            5,
            "http://É.example.com?to=http://tie.org/",
            "É.example.com",
            "",
            None,
            "allow",
        ),
        (6, "example.com/en/", "", "", None, "allow"),
        (
            7,
            f"http://{'a.' * 100_000}com/",
            f"{'a.' * 100_000}com",
            "/",
            "com/",
            "allow",
        ),
        (None, None, "", "", None, "allow"),
        *[(9, "ftp://tie.org", "tie.org", "", "tie.org", "block")] * 2,
    ]
    columns = ["page_id", "url", "host", "path", "rule", "verdict"]
    result_df = run_url_filter(
        spark,
        [case[:2] for case in cases],
        [(None, True), ("http://tie.org/", None)],
        rules,
    )
    assert_rows(
        result_df,
        [dict(zip(columns, case)) for case in cases],
        ignore=["bad_rate", "bad_rate_low"],
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, []).count() == 0
    [row] = run_url_filter(spark, [(1, "http://a.example/")]).collect()
    assert (row.verdict, row.bad_rate) == ("allow", 0.5)
