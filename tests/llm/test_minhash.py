import random
from itertools import combinations

import pytest

from lakeseal.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_words,
    expected_components,
    tokenize,
)
from tests.support.rows import assert_same_rows, tuples


def shingles(text):
    words = [word.encode().lower() for word in tokenize(text)]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force(rows, threshold_percent):
    shingle_sets = {id: shingles(text) for id, text in rows if id is not None}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    components = expected_components(shingle_sets, edges) | {None: None}
    return [
        (id, len(shingles(text)), components[id], components[id] == id)
        for id, text in rows
    ]


def generate_edge_case_texts():
    rng = random.Random(0)
    base = generate_words("base", 150)
    passage = generate_words("passage", 70)
    # Variants near the threshold, a transitive chain with disjoint endpoints, and a shared passage.
    for variant in range(120):
        edit_indices = rng.sample(range(0, 150, 12), rng.randint(1, 4))
        yield [
            f"x{variant % 2}" if i in edit_indices else word
            for i, word in enumerate(base)
        ]
    yield from (
        generate_words("chain", 400)[start : start + 100] for start in range(0, 200, 6)
    )
    yield from (passage + generate_words(seed, seed % 25) for seed in range(60))
    # Jaccard similarity is exactly 85% for 17 of 20 shingles, and just below that for 16 of 19.
    yield from (
        generate_words("at", 24),
        generate_words("at", 21),
        generate_words("below", 23),
        generate_words("below", 20),
    )
    yield from (
        generate_words("long", 60_000),
        generate_words("long", 55_000),
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    )
    yield from [generate_words("copies", 30)] * 100


def test_corpus_components_match_reference_sql(spark, corpus):
    assert_matches_sql(spark, near_duplicate_documents, corpus)


def test_splitting_groups_into_blocks_preserves_components(spark):
    texts = [
        *map(" ".join, generate_edge_case_texts()),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(1).shuffle(texts)
    rows = [*enumerate(texts, -5), (None, "a b"), (-5, texts[0])]
    result_df = near_duplicate_components(
        documents(spark, rows), MinHashConfig(85, block_documents=16)
    )
    assert_same_rows(tuples(result_df), brute_force(rows, 85))


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    texts = [
        " ".join(generate_words(0, 50)),
        " ".join(generate_words(0, 48)),
        None,
        None,
        "other",
    ]
    docs_df = documents(spark, enumerate(texts))
    assert_same_rows(
        tuples(drop_near_duplicates(docs_df)), tuples(docs_df.where("doc_id != 1"))
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="cannot find links"):
        MinHashConfig(percent=20, sketch_size=8)
