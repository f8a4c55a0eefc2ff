"""Property-based tests comparing the array helpers with plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import Ragged, rebatch_by_key
from forecourt.llm.line_dedup import character_resemblance
from forecourt.llm.minhash import intersection_sizes
from forecourt.llm.near_dedup import word_resemblance
from forecourt.llm.texts import text_blocks, word_hashes
from tests.llm.corpora import lower, shingles, words

TEXTS = st.lists(
    st.none() | st.text("aAb \n\x0b\x1c\0é水", max_size=40), min_size=1, max_size=8
)
hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def to_ragged_bytes(texts: list) -> Ragged:
    return Ragged.from_binary(pa.array(["sliced off", *texts])[1:])


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_map_one_to_one_to_words(texts):
    hashes = word_hashes(to_ragged_bytes(texts))
    expected = list(map(words, texts))
    assert hashes.counts.tolist() == list(map(len, expected))
    pairs = set(zip(hashes.values.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({hashed for hashed, _ in pairs})
        == len({word for _, word in pairs})
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_shingle_intersection_sizes_match_python_sets(texts, width):
    for resemblance, tokenize in (
        (word_resemblance, words),
        (character_resemblance, lower),
    ):
        sets = [shingles(tokenize(text), width) for text in texts]
        sizes = intersection_sizes(
            resemblance(width).sets(to_ragged_bytes(texts)), cells_at_once=16
        )
        assert sizes.tolist() == [[len(a & b) for b in sets] for a in sets]


@hypothesis_settings
@given(TEXTS, st.integers(1, 300))
def test_text_blocks_never_split_a_text(texts, block_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    blocks = [
        block.to_binary().to_pylist() for _, block in text_blocks([batch], block_size)
    ]
    assert sum(blocks, []) == [(text or "").encode() for text in texts]


@hypothesis_settings
@given(st.lists(st.integers(0, 9), min_size=1), st.integers(1, 6), st.integers(1, 6))
def test_rebatch_by_key_never_splits_a_group(keys, input_size, target_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(input_size)
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_size)
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert all(len(batch) - batch.count(batch[-1]) < target_size for batch in rebatched)


def test_empty_rows_reduce_to_zero():
    rows = Ragged.from_counts(np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0]))
    assert rows.reduce().tolist() == [0, 3, 0, 3, 0]
