"""Count greedy WordPiece tokens in linear time, without materializing them (Song et al., "Fast WordPiece", 2021).

The vocabulary is stored as a trie. When a node has no edge for the next byte of a word, its failure link gives the node
at which matching resumes after popping the longest matching pieces, and its pop count gives the number of pieces
popped. Matching never backtracks.
"""

import base64
from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from threadmill.llm import text_blocks as tb

# Capped because the automaton is serialized to every task. Published vocabularies are at most a quarter of this size.
MAX_PIECES = 1_000_000

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
# Each distinct word in a block is matched only once, so larger blocks save work.
_BLOCK_BYTES = 8 << 20
_WORD_BYTES = tb.byte_class(
    lambda byte: tb.NOT_SPACE[byte] and not tb.PUNCTUATION[byte]
)
_COUNTS_TYPE = pa.struct(
    dict.fromkeys(("n_words", "n_tokens", "n_unknown"), pa.int64())
)


class WordPieces:
    """WordPiece matching automaton, built from UTF-8 encoded word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        pieces_by_root = {
            _WORD_START: set(initial_pieces) - {b""},
            _WORD_REST: set(continuation_pieces) - {b""},
        }
        if sum(map(len, pieces_by_root.values())) > MAX_PIECES:
            raise ValueError(f"A vocabulary can have at most {MAX_PIECES:,} pieces.")
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(root, piece)
            for root, pieces in pieces_by_root.items()
            for piece in sorted(pieces)
        }
        self._failures, self._pops = [_NOWHERE] * len(self._edges), [0] * len(
            self._edges
        )

        queue = deque(pieces_by_root)
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failures[node], self._pops[node] = _WORD_REST, 1
                else:
                    self._failures[node], pop_count = self._advance(
                        self._failures[parent], [byte]
                    )
                    self._pops[node] = self._pops[parent] + pop_count

    @classmethod
    def read(cls, path: str | Path) -> "WordPieces":
        """Load a vocabulary with one piece per line, where a ``##`` prefix marks continuation pieces.

        Byte-level ``.tiktoken`` rank files are also supported. Tokens with a leading space are word-initial and the
        rest are continuations. Single bytes serve as both, so no word is out of vocabulary.
        """
        lines = Path(path).read_bytes().splitlines()
        if Path(path).suffix != ".tiktoken":
            return cls(lines, (line[2:] for line in lines if line.startswith(b"##")))
        tokens = [base64.b64decode(line.partition(b" ")[0]) for line in lines]
        initial_pieces = (
            token.removeprefix(b" ")
            for token in tokens
            if token.startswith(b" ") or len(token) == 1
        )
        return cls(
            initial_pieces, (token for token in tokens if not token.startswith(b" "))
        )

    def count(self, word: bytes) -> int:
        """Count the pieces in a word using longest-match-first. Return 0 if the word cannot be tokenized."""
        node, piece_count = self._advance(_WORD_START, word)
        while node > _WORD_REST:
            node, piece_count = self._failures[node], piece_count + self._pops[node]
        return piece_count if node != _NOWHERE else 0

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _advance(self, node: int, text: Iterable[int]) -> tuple[int, int]:
        """Consume ``text`` from ``node`` and return the resulting node and the number of completed pieces."""
        edges, pop_count = self._edges, 0
        for byte in text:
            while node != _NOWHERE and byte not in edges[node]:
                node, pop_count = self._failures[node], pop_count + self._pops[node]
            if node == _NOWHERE:
                break
            node = edges[node][byte]
        return node, pop_count


def count_tokens(docs: DataFrame, pieces: WordPieces) -> DataFrame:
    """Return ``doc_id, n_words, n_tokens, n_unknown`` for each input row of ``doc_id, text``.

    Words are delimited by ASCII whitespace, and each ASCII punctuation mark is a separate word. Matching is
    case-sensitive. A word that cannot be tokenized counts as one unknown token. Null and empty texts have counts of 0,
    and there is no limit on text or word length. Duplicate rows and null ids are preserved, extra columns are ignored,
    and empty input returns no rows.
    """
    return docs.select("doc_id", token_counts("text", pieces).alias("counts")).select(
        "doc_id", "counts.*"
    )


def token_counts(text: Column | str, pieces: WordPieces) -> Column:
    """Return the :func:`count_tokens` counts as a struct. ``n_tokens`` can be used as the size when mixing sources."""
    return tb.block_udf(partial(_count_block, pieces), _COUNTS_TYPE, _BLOCK_BYTES)(text)


def _count_block(pieces: WordPieces, texts: pa.Array) -> pa.StructArray:
    block = tb.TextBlock(texts)
    words = block.words(_WORD_BYTES)
    encoded = words.take(np.arange(len(words.starts))).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    piece_counts = np.fromiter(
        map(pieces.count, distinct_words), np.int64, len(distinct_words)
    )[encoded.indices.to_numpy()]

    unknown_punctuation = tb.byte_class(
        lambda byte: tb.PUNCTUATION[byte] and not pieces.count(bytes([byte]))
    )
    punctuation_counts = block.count_between(tb.PUNCTUATION, block.bounds)
    return tb.to_struct_array(
        n_words=words.per_text + punctuation_counts,
        n_tokens=tb.segment_sums(np.maximum(piece_counts, 1), words.bounds)
        + punctuation_counts,
        n_unknown=tb.segment_sums(piece_counts == 0, words.bounds)
        + block.count_between(unknown_punctuation, block.bounds),
    )
