"""Define and validate extraction rules, and read and write rule files."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass, fields
from importlib import resources

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.filesystem import Folder
from threadmill.schemas import EVENT_TYPES, VARIABLE_TYPES

logger = logging.getLogger(__name__)

DEFAULT_CONFIDENCE = 0.6
DEFAULT_RULE_ID = "unknown"
# Rules are configuration that is serialized with every task, so rule files over this limit are rejected.
MAX_RULES = 100_000
RULE_TABLE_SCHEMA = (
    "rule_pos bigint, pack string, rule_id string, kind string, patterns array<string>, event_type string,"
    " label string, entities string, var_name string, var_type string, var_value string, confidence double"
)


@dataclass(frozen=True)
class Rule:
    """An unvalidated extraction rule. ``patterns`` are in priority order and ``entities`` is a JSON string."""

    rule_pos: int
    rule_id: str | None = None
    kind: str | None = None
    patterns: tuple[str | None, ...] = ()
    event_type: str | None = None
    label: str | None = None
    entities: str | None = None
    var_name: str | None = None
    var_type: str | None = None
    var_value: str | None = None
    confidence: float | None = None

    @classmethod
    def from_row(cls, row: dict) -> Rule:
        return cls(**{**row, "patterns": tuple(row["patterns"] or ())})

    @property
    def status(self) -> str:
        """The validation status: ``usable``, or the name of the first failed check."""
        checks = {
            "skipped": self.kind not in ("event", "variable") or not self.patterns,
            "bad_pattern": not all(map(is_searchable, self.patterns)),
            "bad_event_type": self.kind == "event"
            and self.event_type not in EVENT_TYPES,
            "bad_var_name": self.kind == "variable" and self.var_name is None,
            "bad_var_type": self.kind == "variable"
            and self.var_type not in VARIABLE_TYPES,
        }
        return next((reason for reason, failed in checks.items() if failed), "usable")

    @property
    def signal(self) -> dict[str, str | None]:
        """The signal emitted on a match: an event's type and label, or a variable's name and value."""
        if self.kind == "event":
            name = self.event_type
            value = self.event_type if self.label is None else self.label
        else:
            name, value = self.var_name, self.var_value
        return {"kind": self.kind, "signal_name": name, "signal_value": value}


RULE_COLUMNS = tuple(field.name for field in fields(Rule))


def usable(rules: Iterable[Rule]) -> list[Rule]:
    """Return the valid rules and log the rest, so rule authors see problems before any messages are read."""
    valid_rules = []
    for rule in rules:
        if (status := rule.status) == "usable":
            valid_rules.append(rule)
        else:
            level = logging.INFO if status == "skipped" else logging.WARNING
            logger.log(
                level,
                "Rule %s (%s) is set aside: %s",
                rule.rule_pos,
                rule.rule_id,
                status,
            )
    return valid_rules


def filter_rules_by_kind(rules: Iterable[Rule], kind: str) -> list[Rule]:
    return [rule for rule in rules if rule.kind == kind]


def default_rules() -> list[Rule]:
    """Load the 40 built-in rules."""
    return parse_rule_file(
        resources.files(__package__)
        .joinpath("default_rules.yaml")
        .read_text(encoding="utf-8")
    )


def read_rules(
    spark: SparkSession, path: str | None = None, pack: str | None = None
) -> list[Rule]:
    """Read the valid rules from a YAML file or one ``pack`` of a Parquet table, defaulting to the built-in rules."""
    if path is None:
        return default_rules()
    if pack is None:
        return usable(parse_rule_file(Folder(spark, path).read_text()))
    return usable(
        get_pack_rules(spark.read.schema(RULE_TABLE_SCHEMA).parquet(path), pack)
    )


def get_pack_rules(rule_table: DataFrame, pack: str) -> list[Rule]:
    """Collect all rules in ``pack`` from a rule table, sorted by position."""
    rows = (
        rule_table.filter(col("pack") == pack).select(*RULE_COLUMNS).take(MAX_RULES + 1)
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"Pack {pack!r} has more than {MAX_RULES} rules.")
    return sorted(
        (Rule.from_row(row.asDict()) for row in rows), key=lambda rule: rule.rule_pos
    )


def parse_rule_file(text: str) -> list[Rule]:
    """Parse all rules from a possibly empty YAML document, numbering them from 1 unless they set a ``position``."""
    document = yaml.safe_load(text) or {}
    entries = (document.get("rules") or []) if isinstance(document, dict) else None
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ValueError("A rule file holds a list of mappings under the key 'rules'.")
    if len(entries) > MAX_RULES:
        raise ValueError(f"The rule file has more than {MAX_RULES} rules.")
    rules = [
        _rule_from_entry(entry, number) for number, entry in enumerate(entries, start=1)
    ]
    if len({rule.rule_pos for rule in rules}) < len(rules):
        raise ValueError("Two rules have the same position.")
    return sorted(rules, key=lambda rule: rule.rule_pos)


def format_rule_file(rules: Iterable[Rule]) -> str:
    """Serialize ``rules`` to a YAML document that round-trips through :func:`parse_rule_file`."""
    yaml_keys = {"rule_pos": "position", "rule_id": "id"}
    entries = [
        {
            yaml_keys.get(name, name): value
            for name, value in vars(rule).items()
            if value is not None
        }
        for rule in rules
    ]
    return yaml.safe_dump({"rules": entries}, sort_keys=False)


def _rule_from_entry(entry: dict, number: int) -> Rule:
    patterns = entry.get("patterns") or []
    confidence = entry.get("confidence")
    string_fields = (
        "kind",
        "event_type",
        "label",
        "entities",
        "var_name",
        "var_type",
        "var_value",
    )
    return Rule(
        rule_pos=int(entry.get("position", number)),
        rule_id=_as_text(entry.get("id")),
        patterns=tuple(
            map(_as_text, patterns if isinstance(patterns, list) else [patterns])
        ),
        confidence=None if confidence is None else float(confidence),
        **{name: _as_text(entry.get(name)) for name in string_fields},
    )


def _as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=str)


def is_searchable(pattern: str | None) -> bool:
    """Return whether ``pattern`` is a valid regex that does not match the empty string.

    A pattern that matches the empty string would fire on every message.
    """
    try:
        return pattern is not None and re.search(pattern, "", re.IGNORECASE) is None
    except (re.error, OverflowError):
        return False
