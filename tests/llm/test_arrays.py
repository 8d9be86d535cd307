"""Test the executor-side helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playrank.llm import arrays, vocabulary
from playrank.llm.words import Words
from tests.llm import brute_force

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text("ab\x00é日 \n\x1f", max_size=40), min_size=1, max_size=8
)


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_word_splitting_matches_brute_force_without_hash_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [brute_force.words(text) for text in texts]
    flattened = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flattened
    assert (
        len(set(zip(flattened, words.hashes())))
        == len(set(flattened))
        == len(set(words.hashes()))
    )


@HYPOTHESIS_SETTINGS
@given(batches=st.lists(TEXTS, max_size=4), size=st.integers(1, 600))
def test_blocks_preserve_rows_and_exceed_size_by_at_most_one_row(batches, size):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    blocks = [
        block["text"].to_pylist() for block in arrays.iter_blocks(record_batches, size)
    ]
    assert sum(blocks, []) == sum(batches, [])
    assert all(
        sum(len((text or "").encode()) + arrays.ROW_BYTES for text in block[:-1]) < size
        for block in blocks
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_term_index_handles_hash_collisions(monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(
            vocabulary, "span_hashes", lambda data, starts, ends: starts - ends
        )
    index = vocabulary.TermIndex.of(pa.array(map(str, range(0, 300, 3))))
    assert index.find(pa.array(map(str, range(300)))).tolist() == [
        -1 if n % 3 else n // 3 for n in range(300)
    ]


def test_segments_round_trip_through_sliced_binary_column():
    packed = arrays.to_binary(np.arange(6, dtype=np.uint16), np.array([0, 1, 3, 3, 6]))
    values, offsets = arrays.from_binary(packed[1:], np.uint16)
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4, 5], [0, 2, 2, 5])
    assert arrays.segment_sums(values, offsets).tolist() == [3, 0, 12]
