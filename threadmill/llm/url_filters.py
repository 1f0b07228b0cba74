"""Allow or block URLs using explicit rules and empirical Bayes host reputations.

The model is hierarchical: a host's bad-page rate is drawn from a beta distribution centred on its registered domain's
rate, the domain's on its public suffix's rate, and the suffix's on the global rate. A bottom-up pass estimates the
dispersion at each level from the labels and uses it to discount each site's contribution to its parent, so one very
large host cannot get its siblings blocked. A top-down pass derives each child's prior from its parent's posterior,
excluding that child's own data. A host is blocked when the lower bound of its posterior rate exceeds the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from threadmill.llm.urls import (
    extract_host,
    path_of,
    extract_registered_domain,
    extract_public_suffix,
)
from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize, materialize_result

RULE_SCHEMA = "host string, path string, verdict string"

_LEVELS = ("host", "domain", "suffix", "everything")
# Intraclass correlation between a site's pages: its bounds, and the default when no parent has two labelled children.
_MIN_CORRELATION = 1e-4
_MAX_CORRELATION = 0.5
_ASSUMED_CORRELATION = 0.1
_LOG_ODDS_GRID = np.linspace(-12, 12, 769)
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ReputationConfig:
    """A host is blocked if its bad-page rate exceeds ``max_bad_rate`` with probability ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: DataFrame,
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, bad_rate, bad_rate_low`` for each input row of ``page_id, url``.

    ``rules`` has columns ``host, path, verdict``. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest match takes precedence, with ties resolved in favour of ``block``. Rules that
    contain a null are ignored. If no rule matches, the verdict is based on :func:`compute_host_reputations`.

    A null URL, or one without ``://``, gets an empty host and path. URLs are never truncated. Duplicate rows and null
    ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    url = col("url")
    urls = materialize(
        pages.select(
            "page_id", extract_host(url).alias("host"), path_of(url).alias("path")
        )
    )
    hosts = materialize_result(
        urls.sparkSession,
        lambda: compute_host_reputations(urls, labels, config.confidence),
    )
    hosts = hosts.join(_rules_by_host(hosts, rules), "host", "left")

    best_match = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule.path))
    )
    reputation_verdict = when(
        col("bad_rate_low") > config.max_bad_rate, "block"
    ).otherwise("allow")
    return (
        salted_join(urls, hosts, "host", ["page_id", "path"])
        .withColumn("fitting", best_match)
        .withColumn("rule", concat("fitting.host", "fitting.path"))
        .withColumn("verdict", coalesce("fitting.verdict", reputation_verdict))
        .select(
            "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
        )
    )


def compute_host_reputations(
    hosts: DataFrame, labels: DataFrame, confidence: float = ReputationConfig.confidence
) -> DataFrame:
    """Return ``host, labelled, bad, bad_rate, bad_rate_low`` for every host in ``hosts`` or ``labels``.

    ``hosts`` has a ``host`` column. ``labels`` has ``url`` and the boolean ``bad``; every row with a non-null ``bad``
    is counted. ``bad_rate`` is the posterior mean and ``bad_rate_low`` is the lower credible bound, which the rate
    exceeds with probability ``confidence``. An unlabelled host inherits its reputation from its domain and suffix.
    With no labels at all, every rate is 0.5.
    """
    host_labels = labels.select(extract_host(col("url")).alias("host"), "bad")
    host = col("host")
    sites = (
        host_labels.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(count("bad").alias("labelled"), count_if("bad").alias("bad"))
        .withColumns(
            {
                "domain": extract_registered_domain(host),
                "suffix": extract_public_suffix(host),
                "everything": lit(""),
            }
        )
    )

    def compute_lower_bounds(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        shape_params = np.column_stack([alpha, beta])
        batches = np.split(
            shape_params, range(_BATCH_ROWS, len(shape_params), _BATCH_ROWS)
        )
        return pa.array(
            np.concatenate(
                [beta_quantile(*batch.T, 1 - confidence) for batch in batches]
            )
        )

    return _with_posteriors(sites, _LEVELS).select(
        "host",
        "labelled",
        "bad",
        (col("alpha") / (col("alpha") + col("beta"))).alias("bad_rate"),
        arrow_udf(compute_lower_bounds, "double")("alpha", "beta").alias(
            "bad_rate_low"
        ),
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles by numerical integration in log-odds space, where the density is always bell-shaped."""
    alpha, beta = alpha[:, None], beta[:, None]
    mode = np.log(alpha / beta)
    scale = np.sqrt(1 / alpha + 1 / beta + alpha**-2 + beta**-2)
    log_odds = mode + scale * _LOG_ODDS_GRID
    log_density = -alpha * np.logaddexp(0, -log_odds) - beta * np.logaddexp(0, log_odds)
    mass = (
        np.exp(log_density - log_density.max(axis=1, keepdims=True))
        + np.finfo(float).eps
    )
    remaining_mass = probability * mass.sum(axis=1, keepdims=True) - (
        mass.cumsum(axis=1) - mass
    )
    cells_below = np.clip(remaining_mass / mass, 0, 1).sum(axis=1, keepdims=True)
    quantile = mode + scale * (
        _LOG_ODDS_GRID[0]
        + (cells_below - 0.5) * (_LOG_ODDS_GRID[1] - _LOG_ODDS_GRID[0])
    )
    return np.exp(-np.logaddexp(0, -quantile)).ravel()


def _with_posteriors(sites: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Add posterior parameters ``alpha`` and ``beta`` to the sites at ``levels[0]``, given ``labelled, bad`` counts."""
    bad = col("bad")
    good = col("labelled") - col("bad")
    if len(levels) == 1:
        return sites.withColumns({"alpha": 1 + bad, "beta": 1 + good})

    level, parent_level = levels[:2]
    sites = materialize(sites)
    correlation = _estimate_intraclass_correlation(sites, parent_level)
    weight = _effective_sample_weight(correlation)
    weighted_counts = (
        F.sum(weight * col(name)).alias(name) for name in ("labelled", "bad")
    )
    parents = _with_posteriors(
        sites.groupBy(*levels[1:]).agg(*weighted_counts), levels[1:]
    ).select(parent_level, "alpha", "beta")

    # The prior uses the parent's leave-one-out (LOO) mean, excluding this site, and both levels' combined variance.
    loo_alpha = col("alpha") - weight * bad
    loo_beta = col("beta") - weight * good
    loo_total = loo_alpha + loo_beta
    concentration = 1 / (correlation + (1 - correlation) / (loo_total + 1)) - 1
    posterior = {
        "alpha": concentration * loo_alpha / loo_total + bad,
        "beta": concentration * loo_beta / loo_total + good,
    }
    return salted_join(sites, parents, parent_level, [level]).withColumns(posterior)


def _effective_sample_weight(correlation: float) -> Column:
    """Return the inverse design effect: a page's weight in the parent's estimate, relative to an independent page."""
    return 1 / (1 + (col("labelled") - 1) * correlation)


def _estimate_intraclass_correlation(sites: DataFrame, parent_level: str) -> float:
    """Estimate overdispersion among sibling sites relative to a binomial model, using Kleinman's method of moments."""
    page_count = col("labelled")
    site_rate = col("bad") / col("labelled")
    weight = page_count * _effective_sample_weight(_ASSUMED_CORRELATION)
    pooled_rate = F.sum(weight * site_rate) / F.sum(weight)

    def expected_sum_of_squares(variance_fraction: Column) -> Column:
        weighted = weight * variance_fraction
        return (
            pooled_rate
            * (1 - pooled_rate)
            * (F.sum(weighted) - F.sum(weight * weighted) / F.sum(weight))
        )

    excess = (
        F.sum(weight * site_rate**2)
        - F.sum(weight) * pooled_rate**2
        - expected_sum_of_squares(1 / page_count)
    )
    scale = expected_sum_of_squares(1 - 1 / page_count)
    parent_stats = (
        sites.filter(page_count > 0)
        .groupBy(parent_level)
        .agg(excess.alias("excess"), scale.alias("scale"))
    )
    total_excess, total_scale = (
        total or 0
        for total in parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    )
    # The assumed correlation acts as a prior with unit weight, so it only matters when there is very little data.
    return min(
        max(
            (total_excess + _ASSUMED_CORRELATION) / (total_scale + 1), _MIN_CORRELATION
        ),
        _MAX_CORRELATION,
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, as structs that sort by precedence."""
    rules = rules.select("host", "path", "verdict").dropna()
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    host_suffixes = array_distinct(
        array(*(substring_index("host", ".", -1 - depth) for depth in range(max_depth)))
    )
    rule = struct(length(concat("host", "path")), "verdict", "host", "path")
    return (
        hosts.select("host", explode(host_suffixes).alias("ending"))
        .join(rules.select(col("host").alias("ending"), rule.alias("rule")), "ending")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
