"""Tests for corpus-wide shingle counts with single- and multi-stage shuffles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from tests.llm.support import replace_words, prose
from threadmill.llm import shingles


@pytest.mark.parametrize("ways", [4096, 7, 3])
def test_document_frequencies_match_reference(spark, monkeypatch, ways):
    monkeypatch.setattr(shingles, "_MAX_WAYS", ways)
    texts = ["", "?!"] + [
        f"{replace_words(prose(n % 9, 40), [n % 40], n)} {prose(99, 12)}"
        for n in range(60)
    ] * 2
    hashes_by_text = {
        text: set(
            shingles.extract_shingles(pa.array([text]), 5)
            .hashes.view(np.int64)
            .tolist()
        )
        for text in texts
    }
    doc_freq = Counter(
        shingle for hashes in hashes_by_text.values() for shingle in hashes
    )

    def build_counts_table(block, block_shingles, counts):
        return pa.table(
            [
                block.take(block_shingles.owners),
                block_shingles.hashes.view(np.int64),
                counts.astype(int),
            ],
            schema.names,
        )

    texts_df = spark.createDataFrame(pa.table({"text": texts}))
    schema = StructType.fromDDL("t string, hash long, n long")
    counts_df = shingles.map_counted_shingles(
        texts_df, 25 * shingles.BLOCK_BYTES, 5, build_counts_table, schema
    )
    assert sorted(counts_df.collect()) == sorted(
        (text, shingle, doc_freq[shingle])
        for text in hashes_by_text
        for shingle in hashes_by_text[text]
    )


def test_shuffle_fan_out_per_block_is_bounded_for_100_tb_corpus():
    first_hop = shingles._Hop.first(num_blocks := 10**14 // shingles.BLOCK_BYTES)
    hashes = np.sort(np.random.default_rng(0).integers(0, 1 << 64, 1 << 20, np.uint64))
    destinations = first_hop.stops(num_blocks - 1, hashes)
    assert first_hop.ranges == first_hop.ways**2 >= num_blocks
    assert (
        np.all(np.diff(destinations) >= 0)
        and len(np.unique(destinations)) == first_hop.ways <= 4096
    )
