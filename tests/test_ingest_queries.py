from tests.support import plain_ingest as plain
from tests.support.compare import assert_rows
from tests.support.expected import group_rows
from threadmill.queries import ingest
from threadmill.schemas import ROLES


def time_status(message):
    if plain.parse_timestamp(message["time_number"], message["time_text"]):
        return "parsed"
    return (
        "missing"
        if message["time_number"] is None and message["time_text"] is None
        else "bad"
    )


def raw_messages(tables, layout):
    snapshots = group_rows(tables.snapshots, "layout")[layout]
    return [
        row | {"line_id": snapshot["line_id"], "node_pos": row["input_pos"]}
        for snapshot in snapshots
        for row in snapshot["raw"]
    ]


def test_exported_conversations(spark, tables):
    conversations = [
        conv
        for conv in tables.file_conversations
        if conv["raw"] and conv["layout"] != "text"
    ]
    expected = [conv | {"message_count": len(conv["raw"])} for conv in conversations]
    assert_rows(ingest.exported_conversations(spark, tables.folder), expected)


def test_node_map_messages(spark, tables):
    assert_rows(
        ingest.node_map_messages(spark, tables.folder), raw_messages(tables, "mapping")
    )


def test_listed_messages(spark, tables):
    assert_rows(
        ingest.listed_messages(spark, tables.folder), raw_messages(tables, "list")
    )


def test_feed_messages(spark, tables):
    assert_rows(ingest.feed_messages(spark, tables.folder), tables.feed.messages)


def test_note_messages(spark, tables):
    notes = [
        plain.read_file(f"{doc['doc_id']}.txt", (doc["text"] or "").encode())
        for doc in tables.read("documents")
    ]
    expected = [
        message
        for [note], _ in notes
        for message in plain.normalize_messages(note["raw"], note)
    ]
    assert_rows(ingest.note_messages(spark, tables.folder), expected)


def test_normalized_messages(spark, tables):
    groups = group_rows(
        tables.read("raw_messages"), "source_file", "conversation_pos"
    ).values()
    assert_rows(
        ingest.normalized_messages(spark, tables.folder),
        [row for group in groups for row in plain.normalize_messages(group)],
    )


def test_parsed_times(spark, tables):
    expected = [
        row
        | {
            "created_at": plain.parse_timestamp(row["time_number"], row["time_text"]),
            "time_status": time_status(row),
        }
        for row in tables.read("raw_messages")
    ]
    assert_rows(ingest.parsed_times(spark, tables.folder), expected)


def test_normalization_audit(spark, tables):
    expected = [
        {
            "source_file": source_file,
            "raw_rows": len(raw_rows),
            "dropped_rows": len(raw_rows) - len(valid_rows),
            "kept_rows": len(valid_rows),
            "roles_replaced": sum(row["role"] not in ROLES for row in valid_rows),
            "ids_filled": sum(not row["message_id"] for row in valid_rows),
            "times_missing": sum(time_status(row) == "missing" for row in valid_rows),
            "times_bad": sum(time_status(row) == "bad" for row in valid_rows),
        }
        for source_file, raw_rows in group_rows(
            tables.read("raw_messages"), "source_file"
        ).items()
        for valid_rows in [[row for row in raw_rows if (row["content"] or "").strip()]]
    ]
    assert_rows(ingest.normalization_audit(spark, tables.folder), expected)
