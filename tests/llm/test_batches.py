from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm import batches
from tests.llm.corpus import lower_ascii, split_words


@given(st.lists(st.none() | st.text("aaaaaAb\x00é😀 \n", max_size=60), min_size=1))
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = batches.split_words(pa.array(["skipped", *texts])[1:])
    expected = [split_words(lower_ascii(text)) for text in texts]
    assert np.diff(words.first).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_factorize_hashes_returns_sorted_uniques_and_inverse_indices(values):
    unique_hashes, inverse_indices = batches.factorize_hashes(
        np.array(values, np.int64)
    )
    assert unique_hashes.tolist() == sorted(set(values))
    assert unique_hashes[inverse_indices].tolist() == values


def test_block_slices_cover_batch_without_splitting_texts():
    texts = ["x" * 50, None, "", "abcd", "efgh", "y" * 30, "z"]
    blocks = [
        texts[block_slice] for block_slice in batches.block_slices(pa.array(texts), 10)
    ]
    assert sum(blocks, []) == texts and all(blocks) and len(blocks) > 2
