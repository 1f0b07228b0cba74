"""Property-based tests comparing the vectorized text helpers with plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from threadmill.llm import text_blocks as tb

TEXTS = st.lists(
    st.none() | st.text("ab é\n\t\0字", max_size=30), min_size=1, max_size=8
)


@given(TEXTS)
def test_word_splitting_and_hashing(texts):
    words = tb.TextBlock(pa.array(["skipped", *texts], pa.string())[1:]).words(
        tb.NOT_SPACE
    )
    expected = [re.findall(r"[^ \n\t]+", text or "") for text in texts]
    all_words = sum(expected, [])
    assert words.per_text.tolist() == list(map(len, expected))
    assert (
        words.take(np.arange(len(all_words))).cast(pa.string()).to_pylist() == all_words
    )
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


@given(TEXTS, st.integers(1, 40))
def test_blocks_contain_each_text_exactly_once(texts, block_size):
    assert [
        text
        for block in tb.iter_text_blocks(pa.array(texts, pa.string()), block_size)
        for text in block.to_pylist()
    ] == texts


@given(st.lists(st.integers(0, 5)))
def test_group_by_key_matches_numpy_unique(keys):
    _, first_indices, group_ids, sizes = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    actual = tb.group_by_key(np.array(keys, np.int64))
    assert [array.tolist() for array in actual] == [
        group_ids.tolist(),
        first_indices.tolist(),
        sizes.tolist(),
    ]
