"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Follows Wang and Manning, "Baselines and Bigrams". Each feature is scaled by its log-count ratio
between toxic and clean texts, so n-grams that are discriminative on their own are regularized
less strongly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, expr, log, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakeseal.execution import Materializer, working_tables
from lakeseal.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_parent_indices,
    run_start_mask,
    split_batches,
    text_slices,
)
from lakeseal.llm.tables import select_id_and_text, read_table, sanitize_text
from lakeseal.llm.words import code_points

NGRAM_LENGTHS = range(3, 7)
HASH_BITS = 20
_BUCKETS = 1 << HASH_BITS
_SLICE_BYTES = 256 * 1024


@dataclass(frozen=True)
class Features:
    """The hash ``buckets`` of a model's selected n-grams and their log-count ``ratios``."""

    buckets: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in sorted COO format: rows, columns and values.

        Each value is the n-gram's ratio, scaled sublinearly by its count and normalized for text
        length so that spurious matches do not accumulate in long texts.
        """
        bucket_to_column = np.full(_BUCKETS, -1, np.int32)
        bucket_to_column[self.buckets] = np.arange(len(self.buckets))
        codepoints, offsets = _normalized_code_points(texts)
        rows, columns, counts = _count_ngrams(codepoints, offsets, bucket_to_column)
        length_norm = (1 + np.diff(offsets) / 500) ** -0.25
        return rows, columns, self.ratios[columns] * np.sqrt(counts) * length_norm[rows]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose size is bounded by its number of features."""

    features: Features
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability of the full text. Nulls are scored as empty strings."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), self.intercept)
            for batch_slice in text_slices(texts, _SLICE_BYTES):
                rows, columns, values = self.features.of(texts[batch_slice])
                np.add.at(margins[batch_slice], rows, values * self.weights[columns])
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return toxicity(sanitize_text(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 2048,
    penalty: float = 0.2,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``toxic`` value in ``labels`` is 1 or 0.

    Samples at most ``max_examples`` labels by a hash of ``doc_id`` and selects the ``max_features``
    n-grams with the most significant ratios. ``penalty`` is the L2 weight relative to the summed
    loss. Rows with a null ID or label are ignored, and examples are deduplicated by text and label.
    If either class is missing, all texts get the same score: the smoothed fraction of toxic
    examples, which is below 0.5 for an empty training set.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(toxic) AS label"
    ).where("doc_id IS NOT NULL AND label IN (0, 1)")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with working_tables(docs.sparkSession, "toxicity") as materializer:
        sampled_labels = materializer(
            matched_labels.orderBy(xxhash64("doc_id"), "label").limit(max_examples)
        )
        labelled_docs = select_id_and_text(docs).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = materializer(labelled_docs.select("label", "text").distinct())
        n_toxic, n_clean = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        features = _select_features(
            examples, max_features if n_toxic and n_clean else 0, materializer
        )
        if not len(features.buckets):
            return ToxicityModel(
                features, np.zeros(0), math.log((n_toxic + 0.5) / (n_clean + 1))
            )
        schema = StructType().add("label", "double").add("features", VectorUDT())
        vectors = materializer(
            examples.mapInArrow(partial(_vectorize, features), schema)
        )
        lr_model = LogisticRegression(
            regParam=penalty / (n_toxic + n_clean),
            standardization=False,
            maxIter=40,
            tol=1e-4,
        ).fit(vectors)
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row independently and keep those below ``threshold``, preserving all columns."""
    return docs.where(model.score() < threshold)


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _select_features(
    examples: DataFrame, max_features: int, materializer: Materializer
) -> Features:
    counts = materializer(
        examples.mapInArrow(
            _document_frequencies, "bucket long, clean long, toxic long"
        )
        .groupBy("bucket")
        .agg((F.sum("clean") + 1).alias("clean"), (F.sum("toxic") + 1).alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    log_ratio = log(
        (col("toxic") / (total_toxic or 1)) / (col("clean") / (total_clean or 1))
    )
    z_score = F.abs(log_ratio) / expr("sqrt(1 / toxic + 1 / clean)")
    top_features = (
        counts.orderBy(z_score.desc(), "bucket")
        .limit(max_features)
        .select("bucket", log_ratio)
        .toArrow()
    )
    return Features(*(column.to_numpy() for column in top_features.columns))


def _normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points of lowercased, space-padded texts, mapping control characters to spaces."""
    codepoints, offsets = code_points(
        [f" {text.lower()} " for text in texts.to_pylist()]
    )
    return np.maximum(codepoints, ord(" ")), offsets


def _hashed_ngrams(codepoints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    state = np.ones(len(codepoints) + 1, np.uint32)
    for length in range(1, NGRAM_LENGTHS.stop):
        state = (
            state[:-1] ^ (state[:-1] >> 15) ^ codepoints[length - 1 :]
        ) * 0x9E3779B1
        if length in NGRAM_LENGTHS:
            yield length, state >> (32 - HASH_BITS)


def _count_ngrams(
    codepoints: np.ndarray, offsets: np.ndarray, bucket_to_column: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted rows, columns and counts for n-grams whose bucket maps to a feature column."""
    parent_indices = lengths_to_parent_indices(np.diff(offsets))
    key_chunks = []
    for length, buckets in _hashed_ngrams(codepoints):
        columns = bucket_to_column.take(buckets)
        positions = np.flatnonzero(columns >= 0)
        rows = parent_indices[positions]
        key_chunks.append(
            (rows << HASH_BITS | columns[positions])[
                rows == parent_indices[length - 1 :][positions]
            ]
        )
    cell_keys = np.sort(np.concatenate(key_chunks))
    run_starts = np.flatnonzero(run_start_mask(cell_keys))
    counts = np.diff(run_starts, append=len(cell_keys))
    return (
        cell_keys[run_starts] >> HASH_BITS,
        cell_keys[run_starts] & (_BUCKETS - 1),
        counts,
    )


def _document_frequencies(batches: Batches) -> Batches:
    """Count the clean and toxic texts that contain each hash bucket within a partition."""
    counts = np.zeros(2 * _BUCKETS, np.int64)
    all_buckets = np.arange(_BUCKETS, dtype=np.int32)
    for batch in split_batches(batches, _SLICE_BYTES):
        rows, buckets, _ = _count_ngrams(
            *_normalized_code_points(batch["text"]), all_buckets
        )
        np.add.at(
            counts,
            batch["label"].to_numpy().astype(np.int64)[rows] * _BUCKETS + buckets,
            1,
        )
    clean_counts, toxic_counts = counts.reshape(2, -1)
    seen_buckets = np.flatnonzero(clean_counts + toxic_counts)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": clean_counts[seen_buckets],
            "toxic": toxic_counts[seen_buckets],
        }
    )


def _vectorize(features: Features, batches: Batches) -> Batches:
    """Yield labels and features in Spark's sparse vector layout: type 0, size, indices, values."""
    vector_type = to_arrow_type(VectorUDT.sqlType())
    for batch in split_batches(batches, _SLICE_BYTES):
        rows, columns, values = features.of(batch["text"])
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        field_arrays = [
            pa.array(np.zeros(len(batch), np.int8)),
            pa.array(np.full(len(batch), len(features.buckets))),
            to_list_array(offsets, columns),
            to_list_array(offsets, values),
        ]
        typed_arrays = [
            array.cast(field.type)
            for array, field in zip(field_arrays, vector_type, strict=True)
        ]
        vectors = pa.StructArray.from_arrays(typed_arrays, fields=list(vector_type))
        yield pa.record_batch({"label": batch["label"], "features": vectors})


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model without the holdout labels and use it to score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))
