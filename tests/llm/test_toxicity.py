import os
import zlib

import pytest

from lakeseal.llm.tables import read_table
from lakeseal.llm.toxicity import drop_toxic, toxicity_scores, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, tuples

# Synthetic placeholder for abusive language.
TOXIC_PHRASE = "you gazzig bixhead"


def text(seed, is_toxic, length=40):
    return " ".join(
        generate_words(seed, length) + [TOXIC_PHRASE] * (is_toxic * (1 + length // 200))
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(id, int(id % 5 == 0)) for id in range(400)]
    rows = [(id, text(id, is_toxic)) for id, is_toxic in labels]
    rows += [*enumerate(EDGE_CASE_TEXTS, 400), (None, "")]
    edge_case_labels = [(400, 0), (401, 0), (402, None), (None, 1), (999, 1), labels[0]]
    return train_toxicity(
        documents(spark, rows + rows[:3]),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_holdout_precision_and_recall_exceed_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(
        tuples(read_table(spark, data_dir, "labels").select("doc_id", "toxic"))
    )
    rows = tuples(toxicity_scores(spark, data_dir))
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    for id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    holdout = [
        (labels.get(id), predicted) for id, held_out, _, predicted in rows if held_out
    ]
    tp, fn, fp = map(holdout.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.85 and tp / (tp + fp) > 0.95


def test_classifies_unseen_texts_regardless_of_length_and_case(spark, model):
    clean = [*EDGE_CASE_TEXTS, text("a", 0), text("a", 0), text("b", 0, 50_000)]
    toxic = [text("c", 1), text("d", 1).upper(), text("e", 1, 50_000)]
    docs_df = documents(
        spark, [*enumerate(clean), (None, "one"), *enumerate(toxic, 100)]
    )
    expected_df = docs_df.where("doc_id < 100 OR doc_id IS NULL")
    assert_same_rows(tuples(drop_toxic(docs_df, model)), tuples(expected_df))


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    long_text = text("long", 0, 50_000)
    texts = [
        None,
        "",
        "zig bixhead",
        "you gaz",
        "zig bixhead",
        long_text,
        f"{long_text} {TOXIC_PHRASE}",
    ]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    scores = [
        score for _, score in sorted(tuples(docs_df.select("doc_id", model.score())))
    ]
    assert scores[0] == scores[1] and scores[2] == scores[4] and scores[5] < scores[6]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [(id, TOXIC_PHRASE) for id, _ in labels])
    model = train_toxicity(docs_df, make_labels_df(spark, labels))
    assert drop_toxic(docs_df, model).count() == len(labels)
    assert drop_toxic(documents(spark, [(7, TOXIC_PHRASE)]), model).count() == 1
