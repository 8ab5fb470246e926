import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, tokenize
from tests.support.rows import assert_same_rows, tuples

# A fake toxic phrase and a fake credential, used only for testing.
TOXIC_PHRASE = "you gazzig bixhead"
CREDENTIAL = "token=0f1e2d3c4b5a69788796"


def words(seed, length=60):
    return " ".join(generate_words(seed, length))


LABELLED_DOCS = {
    id: words(id) + f" {TOXIC_PHRASE}" * (id % 4 == 0) for id in range(300)
}
INJECTED_DOCS = {
    1000: f"{words('toxic')} {TOXIC_PHRASE}",
    1001: words(1),
    1002: f"{words(2)} more",
    1003: f"{words('own')}\n{words(3, 55)}",
    1004: f"{words('leak')} {CREDENTIAL}",
    # Its only earlier near-duplicate is toxic and is filtered out before deduplication.
    1005: words(4),
    1006: None,
    1007: "",
}
EXPECTED_CLEAN_DOCS = {id: text for id, text in LABELLED_DOCS.items() if id % 4} | {
    1003: f"{words('own')}\n",
    1004: f"{words('leak')} token=[SECRET]",
    **{id: INJECTED_DOCS[id] for id in (1005, 1006, 1007)},
}


def write_corpus(spark, folder, texts):
    docs = documents(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.withColumn("lang", lit(None).cast("string")).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [
        (id, int(TOXIC_PHRASE in text))
        for id, text in texts.items()
        if id in LABELLED_DOCS
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")


def test_chained_stages_produce_clean_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, LABELLED_DOCS | INJECTED_DOCS)
    docs = raw = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == raw.dtypes
    assert dict(tuples(docs.select("doc_id", "text"))) == EXPECTED_CLEAN_DOCS
    assert docs.where("n_chars IS DISTINCT FROM length(text)").isEmpty()


@pytest.mark.parametrize(
    ("texts", "cleaned"),
    [(LABELLED_DOCS | INJECTED_DOCS, EXPECTED_CLEAN_DOCS), ({}, {})],
)
def test_packed_token_counts_match_cleaned_docs(spark, tmp_path, texts, cleaned):
    write_corpus(spark, tmp_path, texts)
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens")
    assert dict(tuples(packed)) == {
        id: len(tokenize(text)) for id, text in cleaned.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_preserves_clean_edge_case_rows(spark, tmp_path, name):
    write_corpus(spark, tmp_path, {})
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, words("long", 50_000)]),
        (None, words(0)),
        *[(9, words(0))] * 2,
    ]
    docs = documents(spark, rows).withColumn("source", lit(None).cast("string"))
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, str(tmp_path))
    if stage is corpus_pipeline.pack_sequences:
        total_tokens = sum(
            n_tokens for (n_tokens,) in tuples(result.select("n_tokens"))
        )
        assert total_tokens == sum(len(tokenize(text)) for _, text in rows)
    else:
        assert_same_rows(tuples(result), tuples(docs))
