"""Turns raw documents into a packing plan for training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the corpus tables. All but the last preserve the input columns and recompute ``n_chars`` when the
text changes. Null and empty texts pass through unless the classifier rejects them, and use no
space in a sequence. Duplicate rows are treated identically, and empty input yields an empty plan.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lakeseal.execution import materialize, working_tables
from lakeseal.llm.minhash import drop_near_duplicates
from lakeseal.llm.packing import pack_documents, word_count
from lakeseal.llm.secret_scan import mask_secrets
from lakeseal.llm.substrings import drop_duplicate_substrings
from lakeseal.llm.tables import read_table
from lakeseal.llm.toxicity import drop_toxic, is_held_out, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus labels and drop the documents it classifies as toxic."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return drop_toxic(docs, train_toxicity(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the first per group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and drop documents left with no words."""
    return _recompute_n_chars(drop_duplicate_substrings(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the document text."""
    return _recompute_n_chars(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 words."""
    return pack_documents(docs, word_count())


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as a Parquet table."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables(spark, "corpus") as materialize_stage:
        for _, stage in cleaning_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with the tables documents and labels"
    )
    parser.add_argument("plan", help="a new folder for the packing plan")
    paths = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), paths.corpus).write.parquet(paths.plan)
