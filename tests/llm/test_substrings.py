import random
from itertools import chain, product

import pytest
from pyspark.sql.functions import array, lit

from lakeseal.llm.substrings import (
    DIFFERENCE_COVERS,
    deduplicate_substrings,
    repeated_passages,
    drop_duplicate_substrings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    get_executed_plan,
    generate_words,
    tokenize,
)
from tests.support.rows import assert_same_rows, tuples


def brute_force(rows, width):
    def iter_ngrams(words):
        return enumerate(
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    min_doc_ids = {}
    for id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= {ngram: id for _, ngram in iter_ngrams(tokenize(text))}
    for id, text in rows:
        words = tokenize(text)
        starts = [
            i
            for i, ngram in iter_ngrams(words)
            if id is not None and min_doc_ids[ngram] < id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield id, remaining_words, len(words), len(removed_indices), frozenset(
            removed_indices
        )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_every_position_pair_has_common_shift_into_difference_cover(period):
    cover = set(DIFFERENCE_COVERS[period])
    for a, b in product(range(period), repeat=2):
        assert any(
            {(a + shift) % period, (b + shift) % period} <= cover
            for shift in range(period)
        )


def test_corpus_deduplication_matches_reference_sql(spark, corpus):
    assert_matches_sql(spark, repeated_passages, corpus)


@pytest.mark.parametrize("width", [1, 6, 13, 50])
def test_finds_duplicates_at_any_alignment_unless_shorter_than_width(spark, width):
    rng, word_lists = random.Random(width), []
    for case, (offset_a, offset_b, length) in enumerate(
        product(range(8), range(8), (width - 1, width))
    ):
        passage = generate_words(case, length)
        word_lists += [
            generate_words(f"a{case}", offset_a) + passage,
            generate_words(f"b{case}", offset_b) + passage + ["z"],
        ]
    word_lists += [rng.choices("ab", k=rng.randrange(80)) for _ in range(150)]
    word_lists += [
        generate_words("long", 100_000),
        generate_words("long", 100_000)[99_000:],
        ["a"] * 5000,
    ]
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    repeated = " ".join(generate_words("twice", 60) * 2)
    rows = [*enumerate(texts, -3), (None, repeated), (9000, repeated), (9000, repeated)]

    deduplicated = tuples(
        deduplicate_substrings(documents(spark, rows), width).drop("rest")
    )
    actual = [
        (
            id,
            tuple(tokenize(text)),
            *counts,
            frozenset(chain(*(range(*s.values()) for s in spans))),
        )
        for id, text, *counts, spans in deduplicated
    ]
    assert_same_rows(actual, brute_force(rows, width))


def test_preserves_whitespace_and_columns_and_drops_fully_duplicated_rows(spark):
    passage = " ".join(generate_words(0, 13))
    texts = [
        passage,
        f" First\n\n{passage}  last\tline\n",
        passage,
        None,
        "",
        f"Start {passage}",
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn("odd.`name", array(lit(1)))
    result_df = drop_duplicate_substrings(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = {0: passage, 1: " First\n\nlast\tline\n", 3: None, 4: "", 5: "Start "}
    assert dict(tuples(result_df.select("doc_id", "text"))) == expected


def test_texts_are_shuffled_only_once(spark, corpus, setting):
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "ReusedExchange" in get_executed_plan(repeated_passages(spark, corpus))


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
