import io
import json
import time

import pytest
from pyspark.sql.functions import xxhash64

from tests.support.compare import assert_rows
from threadmill.operators import chunking
from threadmill.operators.inference import INSTRUCTION, HttpModel, run_inference
from threadmill.sources.tables import InputTables


@pytest.fixture
def messages(spark, awkward):
    return InputTables(spark, awkward.folder).read("chat_messages")


@pytest.mark.parametrize("size", [1, 37])
def test_chunks_match_reference(messages, awkward, size):
    assert_rows(chunking.chunk_conversations(messages, size), awkward.chat.chunks(size))
    assert_rows(chunking.chunk_keys(messages, size), awkward.chat.chunks(size))


def test_size_zero_yields_one_chunk_per_conversation(messages, awkward):
    empty_chunk = {
        "conversation_id": "silent",
        "chunk_index": 0,
        "chunk_text": "",
        "chunk_chars": 0,
    }
    expected = [*awkward.chat.chunks(10**9), empty_chunk]
    assert_rows(chunking.chunk_conversations(messages, 0), expected)
    assert_rows(chunking.chunk_keys(messages, 0), expected)


def test_unordered_chunks_are_reassembled_into_pages(messages, awkward):
    chunks = chunking.chunk_conversations(messages, 50).orderBy(xxhash64("chunk_text"))
    expected = [
        page
        | {
            "page_index": page["chunk_index"],
            "chunk_count": -(-page["chunk_chars"] // 50),
            "transcript": page["chunk_text"],
        }
        for page in awkward.chat.chunks(50 * 7)
    ]
    assert_rows(chunking.join_chunks(chunks, chunks_per_page=7), expected)


def test_inference_failures_are_isolated_per_chunk(spark):
    def flaky_model(model_name, prompt):
        behaviours = {
            "raise": lambda: 1 / 0,
            "hang": lambda: time.sleep(30),
            "mute": str,
            "echo": lambda: model_name,
        }
        return behaviours[prompt.removeprefix(INSTRUCTION)]()

    texts = ["echo", "raise", "hang", "mute", "echo"]
    chunks = spark.createDataFrame(
        [("c", *pair) for pair in enumerate(texts)], [*chunking.CHUNK_KEY, "chunk_text"]
    )
    rows = sorted(
        run_inference(
            chunks, flaky_model, "tiny", timeout_seconds=1, concurrent_calls=2
        ).collect()
    )
    assert [row.response for row in rows] == ["tiny", None, None, None, "tiny"]
    assert [row.failure for row in rows] == [
        None,
        "unreachable",
        "unreachable",
        "empty",
        None,
    ]
    assert "ZeroDivisionError" in rows[1].error and "TimeoutError" in rows[2].error


def test_http_model_requests_non_streaming_json(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, json.loads(request.data), timeout))
        return io.BytesIO(b'{"response": "{}"}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert HttpModel("http://models.invalid/api/generate")("tiny", "hello") == "{}"
    body = {"model": "tiny", "prompt": "hello", "stream": False, "format": "json"}
    assert requests == [("http://models.invalid/api/generate", body, 60)]
