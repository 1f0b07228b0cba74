"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation fails when its article is short and the surrounding boilerplate is long. Pages on the same
host share a few layouts, so each page votes for the generalised DOM path of its best container. Spark aggregates the
votes per host, and every page is then re-extracted using the consensus paths.
"""

from collections import Counter
from dataclasses import dataclass
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from threadmill.llm.html_outline import Outline
from threadmill.llm.text_blocks import block_udf
from threadmill.llm.urls import extract_host
from threadmill.operators.skew import salted_join
from threadmill.scratch import materialize

# A path ending in one of these generic tags is a weak signal, so it overrides a page's own choice only if its container
# reaches this fraction of the best score.
_BARE_STEPS = ("center", "div", "section", "td")
_MIN_BARE_SHARE = 0.1
_PATH_VOTES_TYPE = pa.list_(
    pa.struct(
        {
            "path_key": pa.int64(),
            "has_prose": pa.bool_(),
            "vote": pa.string(),
            "alone": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class ConsensusConfig:
    """Thresholds for selecting consensus paths.

    A path needs at least ``min_votes`` votes and support above ``min_support``. Support is the fraction of the host's
    pages with prose at that path that voted for it.
    """

    min_votes: int = 2
    min_support: float = 0.5


def extract_main_text(
    pages: DataFrame, consensus: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``page_id, url, html``.

    Text comes from the selected container, excluding menus, headers, footers, sidebars, notices, ads, forms, scripts
    and user comments. Whitespace within blocks is collapsed, and blocks are joined by blank lines. Null or empty HTML,
    or a page without an article, yields an empty string. Pages are processed in full. A page without a host falls back
    to its own scores. Consensus paths are prioritized by support, then votes, then path checksum, all descending.
    Duplicate rows and rows with null IDs each vote and are preserved in the output. Other columns are ignored, and
    empty input returns no rows.
    """
    paths = materialize(_explode_page_paths(pages))
    join_key = struct("host", "path_key").alias("place")
    consensus_paths = materialize(
        _select_consensus_paths(paths, consensus).select(join_key, "support", "votes")
    )
    matched_paths = salted_join(
        paths.withColumn("place", join_key), consensus_paths, "place", ["page"]
    )
    is_page_default = (col("vote").isNotNull() & col("alone")).alias("own_choice")
    paths_by_support = sort_array(
        collect_set(struct("support", "votes", "path_key", is_page_default)), asc=False
    )
    ranked_paths = matched_paths.groupBy("page").agg(paths_by_support.alias("won"))
    # Most pages already agree with the consensus. Excluding them often makes the overrides small enough to broadcast.
    overrides = ranked_paths.filter(~col("won")[0]["own_choice"]).select(
        "page", col("won.path_key").alias("path_keys")
    )
    pages = pages.select("page_id", "url", "html", _page_key())

    def extract_texts(htmls: pa.Array, path_keys: pa.Array) -> pa.Array:
        texts = (
            _select_main_text(Outline(html.as_py() or ""), keys.as_py() or [])
            for html, keys in zip(htmls, path_keys)
        )
        return pa.array(texts, pa.string())

    pages_with_overrides = salted_join(
        pages, materialize(overrides), "page", ["page_id", "url"], "left"
    )
    return pages_with_overrides.select(
        "page_id",
        "url",
        arrow_udf(extract_texts, "string")("html", "path_keys").alias("text"),
    )


def find_consensus_paths(
    pages: DataFrame, consensus: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return each host's article paths as ``host, path_key, path, votes, support``, given rows of ``url, html``."""
    return _select_consensus_paths(_explode_page_paths(pages), consensus)


def _page_key() -> Column:
    """Return a join key shared by pages with the same host and HTML, and therefore the same extracted text."""
    return struct(
        extract_host(col("url")).alias("host"), xxhash64("html").alias("html_hash")
    ).alias("page")


def _explode_page_paths(pages: DataFrame) -> DataFrame:
    """Return one row per page and candidate path, with ``page, host`` and the path's vote fields."""
    pages_with_host = pages.select(_page_key(), "html").filter(col("page.host") != "")
    page_votes = pages_with_host.select(
        "page", block_udf(_compute_path_votes, _PATH_VOTES_TYPE)("html").alias("ballot")
    )
    return page_votes.select("page", "page.host", inline("ballot"))


def _select_consensus_paths(paths: DataFrame, consensus: ConsensusConfig) -> DataFrame:
    votes = F.count("vote")
    return (
        paths.filter("has_prose")
        .groupBy("host", "path_key")
        .agg(
            F.min("vote").alias("path"),
            votes.alias("votes"),
            (votes / F.count("*")).alias("support"),
        )
        .filter(
            (col("votes") >= consensus.min_votes)
            & (col("support") > consensus.min_support)
        )
    )


def _compute_path_votes(htmls: pa.Array) -> pa.Array:
    """Return the candidate paths of each page.

    ``vote`` holds the path string for the best path and is null otherwise. ``alone`` marks paths with one container.
    """
    page_votes = []
    for html in htmls.to_pylist():
        outline = Outline(html or "")
        container_counts = Counter(
            container.path_key for container in outline.candidates
        )
        keys_with_prose = {
            container.path_key for container in outline.candidates if container.prose
        }
        votes = {best.path_key: best.path} if (best := outline.best()) else {}
        page_votes.append(
            [
                (key, key in keys_with_prose, votes.get(key), count == 1)
                for key, count in container_counts.items()
            ]
        )
    return pa.array(page_votes, _PATH_VOTES_TYPE)


def _select_main_text(outline: Outline, path_keys: list[int]) -> str:
    """Return the text of the first non-empty consensus path, falling back to the page's best container."""
    best, article_is_empty = outline.best(), False
    for path_key in path_keys if best else ():
        matches = [
            container
            for container in outline.candidates
            if container.path_key == path_key
        ]
        if matches and matches[0].step in _BARE_STEPS:
            # Containers with the same class belong to one article, but generic tags on the same path may be unrelated.
            matches = [max(matches, key=attrgetter("score"))]
            if matches[0].score < _MIN_BARE_SHARE * best.score:
                continue
        if text := outline.text_of(matches):
            return text
        article_is_empty |= bool(matches)
    return (
        outline.text_of([best])
        if best and (best.is_article or not article_is_empty)
        else ""
    )
