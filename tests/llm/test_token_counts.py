"""Tests for the WordPiece automaton against greedy longest-match-first and an independent tokenizer."""

import base64
import os
import re
import string
from pathlib import Path

import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import create_documents_df, with_clashing_columns
from tests.support import get_data_folder
from tests.support.compare import assert_rows, get_final_plan, collect_rows
from threadmill.llm import queries
from threadmill.llm.token_counts import WordPieces, count_tokens

VOCABULARIES = st.sets(st.text("abc", min_size=1, max_size=5).map(str.encode))


def count_tokens_greedily(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        pieces = continuation_pieces if count else initial_pieces
        length = next(
            (length for length in range(len(word), 0, -1) if word[:length] in pieces), 0
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@given(
    VOCABULARIES, VOCABULARIES, st.lists(st.text("abc", max_size=12).map(str.encode))
)
def test_counts_match_greedy_reference(initial_pieces, continuation_pieces, words):
    for extra_pieces in set(), {b"a", b"b", b"c"}:
        vocabulary = initial_pieces | extra_pieces, continuation_pieces | extra_pieces
        automaton = WordPieces(*vocabulary)
        assert list(map(automaton.count, words)) == [
            count_tokens_greedily(word, *vocabulary) for word in words
        ]


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    model = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    pieces = [
        piece
        for piece in map(model.id_to_piece, range(259, 32_000))
        if piece.isprintable() and "ß" not in piece
    ]
    vocabulary = [
        "[UNK]",
        *(
            piece[1:] if piece[0] == "▁" else f"##{piece}"
            for piece in pieces
            if "##" not in piece
        ),
    ]
    (path := tmp_path / "vocab.txt").write_text("\n".join(vocabulary), encoding="utf-8")
    tokenizer = Tokenizer(
        models.WordPiece.from_file(
            str(path), unk_token="[UNK]", max_input_chars_per_word=10_000
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def build_expected_row(row):
        encoded = tokenizer.encode(row["text"])
        counts = len(set(encoded.word_ids)), len(encoded), encoded.tokens.count("[UNK]")
        return row | dict(zip(["n_words", "n_tokens", "n_unknown"], counts))

    docs_df = queries.read_table(spark, get_data_folder("sf0.001"), "documents")
    expected = list(map(build_expected_row, collect_rows(docs_df)))
    assert any(row["n_unknown"] for row in expected)
    assert_rows(count_tokens(docs_df, WordPieces.read(path)), expected)


def test_default_vocabulary_produces_no_unknown_tokens(spark):
    vocab_fields = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE).read_bytes().split()
    )
    tokens = set(map(base64.b64decode, vocab_fields[::2]))
    initial_pieces = {token[1:] for token in tokens if token[:1] == b" "} | {
        bytes([byte]) for byte in range(256)
    }
    word_pattern = re.compile(rf"[^\s{re.escape(string.punctuation)}]+|\S".encode())

    def build_expected_row(row):
        counts = [
            count_tokens_greedily(word, initial_pieces, tokens)
            for word in word_pattern.findall(row["text"].encode())
        ]
        return row | {"n_words": len(counts), "n_tokens": sum(counts), "n_unknown": 0}

    docs = collect_rows(
        queries.read_table(spark, get_data_folder("sf0.001"), "documents")
    )
    assert_rows(
        queries.token_counts(spark, get_data_folder("sf0.001")),
        map(build_expected_row, docs),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "a" * 1_000_001),
        (None, "ab, b!"),
        (4, "aa a"),
        (4, "aa a"),
    ]
    expected_counts = [
        (0, 0, 0),
        (0, 0, 0),
        (1, 500_001, 0),
        (4, 5, 2),
        (2, 3, 0),
        (2, 3, 0),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    pieces = WordPieces([b"a", b","], [b"a", b"aa", b"b"])
    counts_df = count_tokens(docs_df, pieces)
    assert_rows(
        counts_df,
        [
            dict(zip(counts_df.columns, (doc_id, *counts)))
            for (doc_id, _), counts in zip(rows, expected_counts)
        ],
    )
    assert "Exchange" not in get_final_plan(counts_df)
    assert count_tokens(docs_df.limit(0), pieces).count() == 0
