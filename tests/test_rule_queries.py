import re

from tests.support.compare import assert_rows, assert_unique_text, collect_rows
from tests.support.expected import group_rows, filter_by_kind, position
from threadmill.queries import rules
from threadmill.sources.rules import default_rules


def test_rule_statuses(spark, awkward):
    rows = sorted(
        collect_rows(rules.rule_statuses(spark, awkward.folder)),
        key=lambda row: row["rule_pos"],
    )
    statuses_by_pack = {
        pack: [row["status"] for row in group]
        for pack, group in group_rows(rows, "pack").items()
    }
    assert statuses_by_pack["base"] == ["usable"] * 10 + ["skipped"]
    assert statuses_by_pack["draft"] == [
        *("usable", "bad_event_type", "bad_pattern", "bad_pattern", "bad_pattern"),
        *("bad_var_name", "usable", "bad_var_type", "skipped"),
    ]
    assert [row["rule_id"] for row in rows[:3]] == ["same", "same", "unknown"]


def test_rule_matches(spark, tables):
    assert_rows(rules.rule_matches(spark, tables.folder), tables.chat.signals)


def test_events(spark, tables):
    events_df = rules.events(spark, tables.folder)
    assert_rows(events_df, tables.chat.events, ignore=["event_id"])
    assert_unique_text(events_df, "event_id")


def test_variables(spark, tables):
    variables_df = rules.variables(spark, tables.folder)
    assert_rows(variables_df, tables.chat.variables, ignore=["var_id"])
    assert_unique_text(variables_df, "var_id")


def test_event_ids_are_deterministic(spark, awkward):
    assert_rows(
        rules.events(spark, awkward.folder),
        collect_rows(rules.events(spark, awkward.folder)),
    )


def test_built_in_signals(spark, tables):
    expected = [
        signal | {"rule_no": signal["rule_pos"]}
        for signal in tables.chat.signals_under(default_rules())
    ]
    assert_rows(rules.built_in_signals(spark, tables.folder), expected)


def test_rule_coverage(spark, tables):
    wins = group_rows(tables.chat.signals, "rule_pos", "pattern_pos")
    expected = [
        {
            "rule_pos": rule.rule_pos,
            "pattern_pos": pattern_pos,
            "pattern": pattern,
            "match_count": len(matches),
        }
        | {
            "conversation_count": len(set(matches)),
            "win_count": len(wins[rule.rule_pos, pattern_pos]),
        }
        for rule in tables.rules("base")
        for pattern_pos, pattern in enumerate(rule.patterns)
        for matches in [
            [
                m["conversation_id"]
                for m in tables.chat.messages
                if re.search(pattern, m["content"], re.I)
            ]
        ]
    ]
    assert_rows(rules.rule_coverage(spark, tables.folder), expected)


def test_rule_pack_diff(spark, tables):
    key_columns = ("kind", "signal_name", "signal_value")
    before = group_rows(tables.chat.signals, *key_columns)
    after = group_rows(tables.chat.signals_under(tables.rules("revised")), *key_columns)
    expected = [
        dict(zip(key_columns, key))
        | {"kept": len(old & new), "gained": len(new - old), "lost": len(old - new)}
        for key in {
            tuple(rule.signal.values())
            for rule in tables.rules("base") + tables.rules("revised")
        }
        for old, new in [
            (set(map(position, before[key])), set(map(position, after[key])))
        ]
    ]
    assert_rows(rules.rule_pack_diff(spark, tables.folder), expected)


def test_backfilled_variables_match_full_extraction(spark, tables):
    def get_definition(rule):
        return (
            rule.kind,
            rule.rule_id,
            rule.patterns,
            rule.var_name,
            rule.var_type,
            rule.var_value,
            rule.confidence,
        )

    base_definitions = set(map(get_definition, tables.rules("base")))
    revised_rules = tables.rules("revised")
    changed_positions = {
        rule.rule_pos
        for rule in revised_rules
        if get_definition(rule) not in base_definitions
    }
    variables = filter_by_kind(tables.chat.signals_under(revised_rules), "variable")
    expected = [
        variable | {"backfilled": variable["rule_pos"] in changed_positions}
        for variable in variables
    ]
    assert_rows(rules.backfilled_variables(spark, tables.folder), expected)
