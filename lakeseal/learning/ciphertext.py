"""Classify content as ciphertext or plaintext to find objects whose metadata disagrees.

The model is a logistic regression on three byte statistics and whether the content starts with a
learned file signature. The signature identifies compressed files: they look as random as
ciphertext, but start with a fixed header, whereas ciphertext starts with a random IV.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    exp,
    greatest,
    lit,
    octet_length,
    substring,
)

from lakeseal.execution import Lookup, materialize
from lakeseal.filesystem import create_scratch_folder
from lakeseal.learning.byte_statistics import STATISTICS, byte_statistics
from lakeseal.learning.split import is_held_out
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURES = (*STATISTICS, "has_signature")
MIN_CONTENT_BYTES = 64
SIGNATURE_BYTES = 3
# Minimum fraction of plaintext training objects per signature. Allows at most 1,000 signatures.
MIN_SIGNATURE_SHARE = 0.001
FEATURE_STEPS = 32
REGULARIZATION = 1e-4


def detect_ciphertext(objects: DataFrame, output: str) -> Run:
    """Write each object's score to ``scores`` and the held-out error rate per label to ``errors``.

    The score is the predicted probability that the content is ciphertext. An object is ``suspect``
    if the prediction contradicts its ``sealed`` label.
    """
    examples = materialize(_build_examples(objects), "byte-statistics")
    signatures = Lookup.pinned(_find_file_signatures(examples.where("NOT held_out")))
    examples = examples.join(signatures.join_side, "head", "left").fillna(
        0.0, "has_signature"
    )
    scores = examples.select(
        *OBJECT_ID_COLUMNS,
        "sealed",
        "held_out",
        _fit(examples.where("NOT held_out")).alias("score"),
    ).withColumn("suspect", F.expr("sealed != (score >= 0.5)"))

    with new_run(objects.sparkSession, output) as run:
        errors = (
            run.write("scores", scores)
            .where("held_out")
            .groupBy("sealed")
            .agg(
                count("*").alias("held_out"), F.expr("avg(int(suspect))").alias("error")
            )
        )
        log.info("Ciphertext detector: %s", run.write("errors", errors).take(2))
    return run


def _build_examples(objects: DataFrame) -> DataFrame:
    stats_udf = arrow_udf(
        byte_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )
    quantized = [
        f"rint(statistics.{name} * {FEATURE_STEPS}) / {FEATURE_STEPS}"
        for name in STATISTICS
    ]
    return (
        objects.where(octet_length("content") >= MIN_CONTENT_BYTES)
        .withColumn("statistics", stats_udf("content"))
        .select(
            *OBJECT_ID_COLUMNS,
            col("wrapped_key").isNotNull().alias("sealed"),
            is_held_out().alias("held_out"),
            F.hex(substring("content", 1, SIGNATURE_BYTES)).alias("head"),
            *(
                F.expr(expr).alias(name)
                for expr, name in zip(quantized, STATISTICS, strict=True)
            ),
        )
    )


def _find_file_signatures(training: DataFrame) -> DataFrame:
    """Return the byte prefixes that occur frequently among plaintext objects."""
    plaintext = training.where("NOT sealed")
    min_count = plaintext.agg(
        greatest(count("*") * MIN_SIGNATURE_SHARE, lit(2))
    ).scalar()
    frequent = plaintext.groupBy("head").count().where(col("count") >= min_count)
    return frequent.select("head", lit(1.0).alias("has_signature"))


def _fit(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression over the features.

    The features are quantized, so the training set reduces to a bounded grid of weighted bins and
    the cost per iteration is independent of the store's size. Sorting the bins in one partition
    makes the fit bit-for-bit reproducible. Both classes get equal weight, however imbalanced.
    """
    bins = training.groupBy("sealed", *FEATURES).count()
    weight = col("count") / F.sum("count").over(Window.partitionBy("sealed"))
    bins = Lookup.pinned(bins.withColumn("weight", weight)).table
    labels = bins.agg(collect_set("sealed")).first()[0]
    if len(labels) < 2:
        return lit(float(labels[0]) if labels else 0.5)

    sorted_bins = bins.coalesce(1).sortWithinPartitions("sealed", *FEATURES)
    model = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, tol=1e-4
    ).fit(
        sorted_bins.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("sealed").cast("double").alias("label"),
            "weight",
        )
    )
    terms = zip(model.coefficients.toArray().tolist(), FEATURES, strict=True)
    margin = sum((coef * col(name) for coef, name in terms), lit(model.intercept))
    return 1 / (1 + exp(-margin))


def learn_ciphertext_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plaintext that is marked as encrypted, and ciphertext with missing metadata."""
    objects = Tables(spark, data_dir).objects
    return detect_ciphertext(
        objects, create_scratch_folder(spark, "ciphertext-detector")
    ).read("scores")
