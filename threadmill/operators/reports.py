"""Build Markdown reports as ``(path, line_no, line)`` rows, so that no report has to fit in a single row or task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)

from threadmill.operators.extraction import ORIGIN_COLUMNS
from threadmill.operators.ordering import OrderedGroups
from threadmill.operators.signal_stats import event_type_counts, top_variables
from threadmill.operators.summary import summarize_conversations
from threadmill.schemas import MESSAGE_ORDER
from threadmill.scratch import materialize

INDEX_PATH = "INDEX.md"
CLUSTERS_PATH = "clusters.md"
METRICS_PATH = "metrics.md"
# Captures the link target at the end of an index line.
LINK_TARGET_PATTERN = r"\((convos/[^()]*)\)\z"


def conversation_path(conversation_id: Column) -> Column:
    """Return the relative path of a conversation's report. The id is URL-encoded to prevent path traversal."""
    return format_string("convos/%s.md", url_encode(conversation_id))


def conversation_reports(
    messages: DataFrame, events: DataFrame, variables: DataFrame
) -> DataFrame:
    """Build one report per conversation, with summary counts followed by a bullet for each event and variable."""
    event_line = format_string("- %s: %s (%s)", "event_type", "label", "event_text")
    value = coalesce("var_value", lit("None"))
    variable_line = format_string(
        "- %s = %s (%s)", "var_name", value, "var_source_text"
    )
    bullets = materialize(
        events.select(
            "conversation_id",
            lit(0).alias("section"),
            *ORIGIN_COLUMNS,
            event_line.alias("line"),
        ).union(
            variables.select("conversation_id", lit(1), *ORIGIN_COLUMNS, variable_line)
        )
    )
    section = col("section")
    counts = summarize_conversations(
        messages, bullets.filter(section == 0), bullets.filter(section == 1)
    )
    header = [
        format_string("# Conversation %s", "conversation_id"),
        "",
        "## Summary",
        "",
        format_string("Messages: %d", "message_count"),
        format_string("Events: %d", "event_count"),
        format_string("Variables: %d", "variable_count"),
        "",
        "## Signals",
    ]
    divider = ["", "## Variables"]
    path = conversation_path(col("conversation_id")).alias("path")
    template_lines = concat(
        _number_lines(lit(0), header),
        _number_lines(len(header) + col("event_count"), divider),
    )
    # Events sort before variables, so a bullet's line number can be derived from its position without joining counts.
    numbered_bullets = OrderedGroups(
        bullets, ["conversation_id"], ["section", *ORIGIN_COLUMNS]
    ).numbered("position")
    line_no = len(header) + col("position") + section * len(divider)
    return counts.select(path, inline(template_lines)).union(
        numbered_bullets.select(path, line_no, "line")
    )


def index_report(messages: DataFrame) -> DataFrame:
    """Build an index that links to every conversation's report, in order of first appearance."""
    first_seen = messages.groupBy("conversation_id").agg(
        F.min(struct(*MESSAGE_ORDER)).alias("first")
    )
    ordered = OrderedGroups(
        materialize(first_seen.select("conversation_id", "first.*")), (), MESSAGE_ORDER
    )
    link = format_string(
        "- [%s](%s)", "conversation_id", conversation_path(col("conversation_id"))
    )
    return _build_list_report(
        INDEX_PATH, ["# Report", "", "## Conversations"], ordered, [link]
    )


def clusters_report(clusters: DataFrame) -> DataFrame:
    """Build a report with a section for each distinct cluster label and summary."""
    theme_cols = ("cluster_label", "cluster_summary")
    ordered = OrderedGroups(
        materialize(clusters.select(*theme_cols).distinct()), (), theme_cols
    )
    section = [format_string("## %s", "cluster_label"), col("cluster_summary"), ""]
    return _build_list_report(CLUSTERS_PATH, ["# Cluster Themes", ""], ordered, section)


def metrics_report(events: DataFrame, variables: DataFrame) -> DataFrame:
    """Build a report of event counts by type and the ten most frequent variables (at most 24 lines)."""
    event_counts = event_type_counts(events).select(
        lit(0), "first_seen_rank", "event_type", "event_count"
    )
    variable_counts = top_variables(variables).select(
        lit(1), "name_rank", "var_name", "variable_count"
    )

    def collect_bullets(section: int) -> Column:
        bullet = struct(
            "rank", format_string("- %s: %d", "name", "count").alias("line")
        )
        return sort_array(collect_list(when(col("section") == section, bullet)))["line"]

    lines = concat(
        lit(["# Metrics", "", "## Event Types"]),
        collect_bullets(0),
        lit(["", "## Top Variables"]),
        collect_bullets(1),
    )
    report = (
        event_counts.union(variable_counts)
        .toDF("section", "rank", "name", "count")
        .agg(lines.alias("lines"))
    )
    numbered = report.select(posexplode("lines").alias("line_no", "line"))
    return numbered.select(
        lit(METRICS_PATH).alias("path"), col("line_no").cast("bigint"), "line"
    )


def parse_report_counts(lines: DataFrame) -> DataFrame:
    """Parse report ``lines`` into message, event and variable counts and an ``index_pos`` per conversation ``path``."""
    line = col("line")

    def extract_count(name: str) -> Column:
        pattern = rf"\A{name.title()}s: (\d+)\z"
        # Cast only the matching lines, because every failed cast incurs the cost of an exception.
        count = when(
            line.rlike(pattern), regexp_extract(line, pattern, 1).try_cast("bigint")
        )
        return min_by(count, when(count.isNotNull(), col("line_no"))).alias(
            f"{name}_count"
        )

    counts = lines.groupBy("path").agg(
        *map(extract_count, ("message", "event", "variable"))
    )
    links = lines.filter((col("path") == INDEX_PATH) & line.rlike(LINK_TARGET_PATTERN))
    links = links.select(
        regexp_extract(line, LINK_TARGET_PATTERN, 1).alias("path"), "line_no"
    )
    return counts.join(
        OrderedGroups(links, (), ["line_no"]).numbered("index_pos").drop("line_no"),
        "path",
    )


def _build_list_report(
    path: str, header: list[str], entries: OrderedGroups, template: list[Column | str]
) -> DataFrame:
    """Build a report from ``header`` followed by the ``template`` lines rendered for each row of ``entries``."""
    header_df = entries.rows.sparkSession.range(1, numPartitions=1).select(
        inline(_number_lines(lit(0), header))
    )
    first_line_no = len(header) + col("position") * len(template)
    body_df = entries.numbered("position").select(
        inline(_number_lines(first_line_no, template))
    )
    return header_df.union(body_df).select(lit(path).alias("path"), "line_no", "line")


def _number_lines(first_line_no: Column, lines: list[Column | str]) -> Column:
    def with_line_no(line: Column, offset: Column) -> Column:
        return struct(
            (first_line_no + offset).cast("bigint").alias("line_no"), line.alias("line")
        )

    return transform(array(*map(lit, lines)), with_line_no)
