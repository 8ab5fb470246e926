import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lakeseal.llm.arrays import bounded_slices
from lakeseal.llm.calibration import binomial_lower_bound
from lakeseal.llm.words import Words, window_hashes, window_starts
from tests.llm.support import tokenize

texts = st.lists(st.none() | st.text("ab\x00é \n\x0b\x1c ", max_size=40), min_size=1)


@given(texts)
def test_splits_words_on_ascii_whitespace_only(rows):
    words = Words.of(pa.array(rows, pa.string()))
    assert words.strings().to_pylist() == [
        word.encode() for row in rows for word in tokenize(row)
    ]
    assert words.counts.tolist() == [len(tokenize(row)) for row in rows]


@given(texts)
def test_word_and_window_hashes_match_iff_values_match(rows):
    words = Words.of(pa.array(rows, pa.string()))
    tokens, (starts, _) = words.strings().to_pylist(), window_starts(words.offsets, 2)
    bigrams = [tuple(tokens[start : start + 2]) for start in starts]
    cases = (tokens, words.hashes()), (
        bigrams,
        window_hashes(words.hashes(), starts, 2),
    )
    for values, hashes in cases:
        assert (
            len(set(values))
            == len(set(hashes))
            == len(set(zip(values, hashes, strict=True)))
        )


def test_long_word_hash_depends_on_chunk_order():
    a, b = "a" * 8, "b" * 8
    assert (
        len(set(Words.of(pa.array([f"{a}{b}{a} {a}{a}{b} {b}{a}{a}"])).hashes())) == 3
    )


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_with_bounded_weight(weights):
    batches = [
        weights[row_slice]
        for row_slice in bounded_slices(np.array(weights, np.int64), 10)
    ]
    assert sum(batches, []) == weights
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


def test_binomial_lower_bound_respects_tail_probability():
    samples = np.random.default_rng(0).binomial(64, 0.8, 200_000)
    bound = binomial_lower_bound(64, 0.8, 0.01)
    assert (samples < bound).mean() <= 0.01 < (samples <= bound).mean()
    assert binomial_lower_bound(64, 1.0, 0.01) == 64
