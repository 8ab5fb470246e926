"""Predict the key family of objects with a missing descriptor from their names.

The model is a decision list over name features: the bucket, the key's second path segment (often
a dataset name), and each folder. Training finds the most common family for each feature within
each bucket. An object gets the family of its second segment, falling back to that of its bucket,
unless one of its folders is significantly more reliable. That exception handles datasets nested
under a staging prefix. The model is purely count-based, so it is deterministic.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, sqrt, when

from lakeseal.execution import Lookup, materialize
from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.descriptors import family
from lakeseal.learning.split import is_held_out
from lakeseal.operators.keys import with_descriptor
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables

log = logging.getLogger(__name__)

# Number of standard deviations by which a folder's accuracy is discounted. There are so many
# folders that some look reliable by chance.
WILSON_Z_SCORE = 2.0
_FEATURE_KEY = ["bucket", "kind", "clue"]


def train(examples: DataFrame) -> DataFrame:
    """Learn a family and its reliability per feature from objects with an ``actual_family``."""
    family_counts = (
        _with_features(examples).groupBy(*_FEATURE_KEY, "actual_family").count()
    )
    feature_stats = family_counts.groupBy(_FEATURE_KEY).agg(
        _most_common_family().alias("family"),
        F.max("count").alias("hits"),
        F.sum("count").alias("seen"),
    )
    successes, trials = col("hits"), col("seen")
    reliability = when(col("kind") == "folder", _wilson_lower_bound(successes, trials))
    return feature_stats.withColumn(
        "reliability", reliability.otherwise(successes / trials)
    )


def predict(objects: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_family``. Unseen buckets fall back to the family with the most support."""
    bucket_rules = model.where("kind = 'bucket'").groupBy(
        col("family").alias("actual_family")
    )
    fallback = bucket_rules.agg(F.sum("hits").alias("count")).agg(_most_common_family())

    def best_candidate(kind: str) -> Column:
        candidate = "struct(reliability, family)"
        return expr(
            f"max(if(kind = '{kind}' AND family IS NOT NULL, {candidate}, NULL))"
        )

    prediction = greatest(
        coalesce(best_candidate("segment"), best_candidate("bucket")),
        best_candidate("folder"),
    )
    return (
        _with_features(objects)
        .join(Lookup.measured(model).join_side, _FEATURE_KEY, "left")
        .groupBy(objects.columns)
        .agg(prediction.family.alias("predicted_family"))
        .withColumn("predicted_family", coalesce("predicted_family", fallback.scalar()))
    )


def suggest_families(objects: DataFrame, output: str) -> Run:
    """Write the ``model``, its ``predictions``, and its ``accuracy`` on the held-out objects.

    Predictions cover the held-out objects and all objects without a descriptor.
    """
    labelled = with_descriptor(objects).select(
        *OBJECT_ID_COLUMNS,
        family("kek_label").alias("actual_family"),
        (col("kek_label").isNotNull() & ~is_held_out()).alias("trains"),
    )
    labelled = materialize(labelled, "families")
    with new_run(objects.sparkSession, output) as run:
        model = run.write("model", train(labelled.where("trains")))
        to_predict = labelled.where("NOT trains").drop("trains")
        predictions = run.write("predictions", predict(to_predict, model))
        accuracy = predictions.selectExpr(
            "count(actual_family) AS held_out",
            "avg(int(predicted_family = actual_family)) AS accuracy",
        )
        log.info("Key families: %s", run.write("accuracy", accuracy).first().asDict())
    return run


def _with_features(objects: DataFrame) -> DataFrame:
    segments = "split(object_key, '/')"
    folders = f"array_distinct(slice({segments}, 1, size({segments}) - 1))"
    map_entries = (
        f"'bucket', array(''), 'segment', slice({segments}, 2, 1), 'folder', {folders}"
    )
    exploded = objects.selectExpr("*", f"explode(map({map_entries})) AS (kind, clue)")
    return exploded.withColumn("clue", explode("clue"))


def _most_common_family() -> Column:
    return expr("min_by(actual_family, struct(-count, actual_family))")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes small samples."""
    margin = WILSON_Z_SCORE * sqrt(
        successes * ((trials - successes) / trials) + WILSON_Z_SCORE**2 / 4
    )
    return (successes + WILSON_Z_SCORE**2 / 2 - margin) / (trials + WILSON_Z_SCORE**2)


def learn_key_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn key families from object names, and predict those that are held out or missing."""
    objects = Tables(spark, data_dir).objects
    return suggest_families(objects, create_scratch_folder(spark, "key-families")).read(
        "predictions"
    )
