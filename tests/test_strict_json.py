import json
import random

import pytest
from pyspark.sql.functions import col, concat, explode, length, lit, map_entries, repeat

from tests.support.awkward import MALFORMED_JSON
from tests.support.plain_ingest import NOT_JSON, load
from threadmill.functions import strict_json as js
from threadmill.sources import export_json

SCALARS = [
    None,
    True,
    0,
    -12,
    1.5,
    2e-7,
    10**30,
    "",
    "~",
    "12~",
    'a":',
    "\\",
    "{é}",
    "[1]",
]


def random_value(rng, depth=0):
    if depth > 2 or rng.random() < 0.35:
        return rng.choice(SCALARS)
    items = [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return items if rng.random() < 0.5 else dict(zip(["z", "1~", '~"'], items))


def random_texts(count):
    """Yield ``count`` valid JSON documents, each followed by a copy with a random edit that may corrupt it."""
    rng = random.Random(11)
    for _ in range(count):
        text = json.dumps(random_value(rng), indent=rng.choice([None, 1]))
        offset = rng.randrange(len(text) + 1)
        yield text
        yield text[:offset] + rng.choice(["", *'[]{}",:0-.e\\ x\x0b']) + text[
            offset + rng.randrange(2) :
        ]


def test_parse_matches_strict_reference_parser(spark):
    df = spark.createDataFrame(
        [(text,) for text in [*MALFORMED_JSON, *random_texts(3000)]], "text string"
    )
    parsed = js.parse(col("text"))
    for text, is_string, actual in df.select(
        "text", js.is_string(parsed), js.as_text(parsed)
    ).collect():
        if (expected := load(text)) is NOT_JSON:
            assert actual is None, text
        else:
            assert json.dumps(
                actual if is_string else json.loads(actual)
            ) == json.dumps(expected), text


def test_incremental_array_parsing_matches_strict_reference_parser():
    for text in [*MALFORMED_JSON, *random_texts(3000)]:
        if (expected := load(text)) is NOT_JSON:
            with pytest.raises(json.JSONDecodeError):
                list(export_json.items(text))
        else:
            assert len(list(export_json.items(text))) == (
                len(expected) if isinstance(expected, list) else 1
            ), text


def test_accessors_distinguish_json_types(spark):
    array = js.parse(lit('[12, "12", 1.50, "", true, {"b": 1e2, "a": "x"}]'))
    elements_df = spark.range(1).select(explode(js.elements(array)))
    accessors = (js.as_string, js.as_number, js.numeral, js.as_text)
    assert elements_df.select(
        *(accessor(col("col")) for accessor in accessors)
    ).collect() == [
        (None, 12.0, "12", "12"),
        ("12", None, "12", "12"),
        (None, 1.5, "1.50", "1.50"),
        ("", None, None, ""),
        (None, None, None, "true"),
        (None, None, None, '{"b":1e2,"a":"x"}'),
    ]


def test_duplicate_key_keeps_first_position_and_last_value(spark):
    entries = map_entries(js.as_text_map(js.parse(lit('{"b": 1, "a": 2, "b": 3}'))))
    assert spark.range(1).select(entries).first()[0] == [("b", "3"), ("a", "2")]


def test_very_long_string_is_not_truncated(spark):
    text = concat(
        lit('"'),
        repeat(lit("abcdef\\n"), (col("id") + 3_000_000).cast("int")),
        lit('"'),
    )
    assert (
        spark.range(1).select(length(js.parse(text))).first()[0]
        == len("~") + 21_000_000
    )
