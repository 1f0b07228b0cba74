import pytest

from threadmill.sources import rules
from threadmill.sources.rules import (
    Rule,
    default_rules,
    format_rule_file,
    filter_rules_by_kind,
    parse_rule_file,
    read_rules,
)

RULE_FILE = """
rules:
  - {id: limit, kind: variable, var_name: limit, var_type: json, var_value: {words: 200}, patterns: [404, short]}
  - {kind: event, event_type: blocker, entities: {area: net}, confidence: 0, patterns: offline}
  - {id: typo, kind: event, event_type: bloker, patterns: [stuck]}
"""


def test_default_rules_are_all_usable():
    defaults = default_rules()
    assert [(rule.rule_pos, rule.status) for rule in defaults] == [
        (pos, "usable") for pos in range(1, 41)
    ]
    assert len(filter_rules_by_kind(defaults, "event")) == 19
    patterns = [pattern for rule in defaults for pattern in rule.patterns]
    assert (len(patterns), len(set(patterns))) == (110, 88)
    assert {rule.rule_pos: rule.confidence for rule in defaults if rule.confidence} == {
        1: 0.7,
        20: 0.65,
    }


def test_read_rules_skips_invalid_rules(spark, tmp_path, caplog):
    (tmp_path / "rules.yaml").write_text(RULE_FILE)
    assert read_rules(spark, f"{tmp_path}/rules.yaml") == [
        Rule(
            1,
            "limit",
            "variable",
            ("404", "short"),
            var_name="limit",
            var_type="json",
            var_value='{"words":200}',
        ),
        Rule(
            2,
            None,
            "event",
            ("offline",),
            event_type="blocker",
            entities='{"area":"net"}',
            confidence=0.0,
        ),
    ]
    assert "(typo) is set aside: bad_event_type" in caplog.text


@pytest.mark.parametrize("text", ["", "rules:", "rules: []"])
def test_empty_rule_file_has_no_rules(text):
    assert parse_rule_file(text) == []


@pytest.mark.parametrize(
    "text", ["- a", "rules: [a]", "rules: {a: 1}", "rules: [{position: 2}, {}]"]
)
def test_malformed_rule_file_is_rejected(text):
    with pytest.raises(ValueError):
        parse_rule_file(text)


def test_rules_round_trip_through_yaml(spark, generated):
    rules_df = spark.read.parquet(f"{generated.folder}/extraction_rules.parquet")
    for pack in ("base", "draft"):
        assert (
            parse_rule_file(
                format_rule_file(pack_rules := rules.get_pack_rules(rules_df, pack))
            )
            == pack_rules
        )


def test_oversized_pack_is_rejected_instead_of_truncated(spark, generated, monkeypatch):
    monkeypatch.setattr(rules, "MAX_RULES", 5)
    with pytest.raises(ValueError, match="more than 5 rules"):
        read_rules(spark, f"{generated.folder}/extraction_rules.parquet", "base")
