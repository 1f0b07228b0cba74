"""Check that reading exports in byte ranges yields the same rows and errors as reading whole files."""

import json
import random

import pyarrow as pa
import pytest

from tests.support.awkward import export_files
from tests.support.compare import collect_rows
from threadmill.plans import commands
from threadmill.plans.options import RunOptions
from threadmill.schemas import MESSAGES
from threadmill.sources import exports, files, large_exports


def make_adversarial_export(rng, num_conversations):
    """Build a synthetic export whose message texts contain JSON delimiters and escape characters."""
    fragments = ['"', "\\", "\\\\", "},{", "],[", ",", "é", "😀", "\n", "a", '\\"']
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9)))
        for _ in range(num_conversations)
    ]
    records = [
        {"id": i, "x": [[1, 2], {"y": "]"}], "messages": [{"content": text}]}
        for i, text in enumerate(texts)
    ]
    return json.dumps(
        records, ensure_ascii=rng.random() < 0.3, indent=rng.choice([None, 1])
    ).encode()


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    rng = random.Random(0)
    root = tmp_path_factory.mktemp("exports")
    contents = [row["content"] for row in export_files() if len(row["content"]) < 5000]
    # Most of these files are intentionally malformed.
    templates = (
        '[_] _[{}]_ [_,{}] [{},_] [{},_,{}] [{}]_[{},_{}] {"id":_1,_"a":2} [{},_3,_4] _'
    )
    contents += [
        template.replace("_", " \n" * 40).encode() for template in templates.split()
    ]
    contents.append(
        json.dumps([{"messages": [{"content": "\\" * 150 + '",'}]}, {}]).encode()
    )
    for _ in range(40):
        valid = make_adversarial_export(rng, 5)
        pos = rng.randrange(len(valid))
        extra_byte = bytes([rng.choice(b'"\\,[]{}\xff\x80')])
        contents += [
            valid,
            valid[:pos],
            valid[:pos] + valid[pos + 1 :],
            valid[:pos] + extra_byte + valid[pos:],
        ]
    for i, content in enumerate(contents):
        (root / f"{i}.json").write_bytes(content)
    (root / "note.txt").write_text("A note, [which] is never split. " * 9)
    return files.list_tree(spark, str(root))


@pytest.mark.parametrize("split_bytes, look_bytes", [(3, 1 << 16), (61, 5)])
def test_range_reads_match_whole_file_reads(
    listing, monkeypatch, split_bytes, look_bytes
):
    monkeypatch.setattr(large_exports, "_LOOK_BYTES", look_bytes)
    expected = collect_rows(exports.parse_files(files.read_listed_files(listing)))
    assert {row["reason"] for row in expected} == {None, "encoding", "syntax", "shape"}
    actual = collect_rows(
        large_exports.parse_listed_files(listing, split_bytes=split_bytes)
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_file_missing_last_byte_yields_no_rows_and_one_error(spark, tmp_path):
    valid_json = json.dumps(
        [{"messages": [{"content": f"made-up message {i}"}]} for i in range(3000)],
        indent=0,
    )
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "sound.json").write_text(valid_json)
    (input_dir / "cut.json").write_text(valid_json[:-1])
    run = commands.start(
        spark,
        "ingest",
        RunOptions(tmp_path / "out", input_dir, split_bytes=5000, export_format="none"),
    )
    messages = (
        run.read(MESSAGES)
        .select("conversation_pos", "conversation_id", "content")
        .collect()
    )
    assert sorted(messages) == [
        (i, "sound", f"made-up message {i}") for i in range(3000)
    ]
    assert run.store.errors.read().select("file", "reason").collect() == [
        ("cut.json", "syntax")
    ]
    error_locations = (
        run.store.diagnostics.read().select("byte_offset", "line_no").collect()
    )
    assert error_locations == [(len(valid_json) - 1, valid_json.count("\n") + 1)]


@pytest.mark.parametrize("stray", [b"", b'"'])
def test_read_past_range_end_is_bounded_even_with_unbalanced_quote(stray):
    class TrackingReader(pa.BufferReader):
        reach = 0

        def read_at(self, length, offset):
            self.reach = max(self.reach, offset + length)
            return super().read_at(length, offset)

    reader = TrackingReader(b"[" + stray + b'{"id": "a"},' * 500_000 + b"{}]")
    rows = large_exports._parse_range(
        reader, {"start": 0, "end": 1200, "reason": None, "lines_before": 0}
    )
    assert len(rows) == (1 if stray else 100) and reader.reach < 100_000
