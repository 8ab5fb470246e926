from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeseal.llm.packing import (
    DEFAULT_COSTS,
    best_fit,
    pack_documents,
    pack_tokens,
    packed_sequences,
    sequence_usage,
    transformer_costs,
    word_count,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    tokenize,
)
from tests.support.rows import assert_same_rows, tuples


def assert_valid_packing(packed, doc_lengths, allowed_lengths):
    """Assert that each token is packed once, chunks do not overlap, and lengths are minimal."""
    max_length = max(allowed_lengths)
    sequences = defaultdict(list)
    expected_chunks = [
        (id, start // max_length, start, min(max_length, length - start))
        for id, length in doc_lengths
        for start in range(0, max(length, 1), max_length)
    ]
    assert_same_rows([row[:4] for row in packed], expected_chunks)
    for *_, size, sequence_id, length, offset in packed:
        assert (sequence_id is None) == (size == 0)
        sequences[sequence_id].append((offset, size, length))
    sequences.pop(None, None)
    for chunks in sequences.values():
        load = 0
        for offset, size, _ in sorted(chunks):
            assert offset == load
            load += size
        assert {length for *_, length in chunks} == {
            min(n for n in allowed_lengths if n >= load)
        }


def test_packs_entire_corpus_with_under_one_percent_padding(spark, corpus):
    docs = tuples(
        pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
    )
    packed_df = packed_sequences(spark, corpus)
    assert_valid_packing(
        tuples(packed_df),
        [(id, len(tokenize(text))) for id, text in docs],
        DEFAULT_COSTS,
    )
    lengths, _, tokens, padding = zip(*tuples(sequence_usage(packed_df)), strict=True)
    assert set(lengths) == set(DEFAULT_COSTS) and sum(padding) < 0.01 * sum(tokens)


def test_edge_case_packing_is_independent_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "w " * 64, "w " * 5001]),
        (None, "a b"),
        *[(9, "a b c")] * 300,
    ]
    costs = transformer_costs([8, 16, 32])
    docs_df = documents(spark, rows)
    packed = tuples(pack_documents(docs_df, word_count(), costs, shard_chunks=50))
    assert_valid_packing(
        packed, [(id, len(tokenize(text))) for id, text in rows], costs
    )
    assert_same_rows(
        tuples(pack_documents(docs_df.repartition(7), word_count(), costs, 50)), packed
    )


def test_packed_sequences_preserve_all_tokens(spark):
    rows = [
        (id, list(range(1000 * id, 1000 * id + id * 7 % 45))) for id in range(1, 120)
    ]
    rows += [
        (200, list(range(5000))),
        (201, None),
        (202, []),
        (203, [5, None]),
        (None, [1, 2]),
    ]
    rows += [rows[0]] * 40 + [(1, [9] * 7)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    packed = pack_tokens(
        docs_df, "ids", -1, {8: 8, 16: 17, 32: 36}, shard_chunks=64
    ).collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    actual = []
    for _, token_ids, chunks in packed:
        end = 0
        for id, _, first_token, n_tokens, offset in chunks:
            assert offset == end
            end += n_tokens
            actual.append((id, first_token, token_ids[offset:end]))
        assert len(token_ids) == min(length for length in (8, 16, 32) if length >= end)
        assert set(token_ids[end:]) <= {-1}
    expected = [
        (
            id,
            start,
            [-1 if token is None else token for token in ids[start : start + 32]],
        )
        for id, ids in rows
        for start in range(0, len(ids or []), 32)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert pack_tokens(docs_df.limit(0), "ids", -1).collect() == []


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([7, 4, 4, 2], {10: 10})[0] == [0, 1, 1, 1]


def test_new_bin_uses_length_with_lowest_cost_per_token():
    assert best_fit([6, 6], {8: 8, 12: 12})[2] == [12]
    assert best_fit([6, 6], {8: 8, 12: 20})[2] == [8, 8]
    assert best_fit([6, 2], {8: 8, 12: 12})[2] == [8]


@given(
    st.lists(st.integers(1, 20)), st.lists(st.integers(1, 40), min_size=3, max_size=3)
)
def test_final_bin_length_is_cheapest_that_fits(sizes, cost_values):
    sizes = sorted(sizes, reverse=True)
    costs = dict(zip((7, 12, 20), cost_values, strict=True))
    bin_ids, _, lengths = best_fit(sizes, costs)
    loads = Counter()
    for bin_id, size in zip(bin_ids, sizes, strict=True):
        loads[bin_id] += size
    for bin_id, length in enumerate(lengths):
        assert 0 < loads[bin_id] <= length
        assert costs[length] == min(
            cost for n, cost in costs.items() if n >= loads[bin_id]
        )


def test_empty_input_returns_no_rows_and_empty_costs_raise(spark):
    assert pack_documents(documents(spark, []), word_count()).collect() == []
    with pytest.raises(ValueError, match="permitted"):
        pack_documents(documents(spark, []), word_count(), {})
