"""Job sizing: key ranges for batched rotation or parallel listing, and object size quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from lakeseal.execution import Lookup
from lakeseal.functions.common import total
from lakeseal.operators.ordering import with_exclusive_running_total
from lakeseal.operators.selection import filter_selected_objects
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables

# By the Dvoretzky-Kiefer-Wolfowitz inequality, at this sample size the probability that any
# quantile has a rank error above 0.02 is below 1e-10.
SAMPLE_PER_BUCKET = 30_000
_HASH_RANGE = 2**52


def split_into_batches(
    objects: DataFrame, manifest: Manifest, batch_bytes: int
) -> DataFrame:
    """Split each bucket's selected objects into consecutive key ranges of about ``batch_bytes``.

    Objects are never split, so batch numbers can have gaps after a large object.
    """
    selected_df = filter_selected_objects(objects, manifest).select(
        *OBJECT_ID_COLUMNS, "size"
    )
    return (
        with_exclusive_running_total(
            selected_df, "bucket", "object_key", "size", "bytes_before"
        )
        .groupBy("bucket", expr(f"bytes_before div {batch_bytes:d}").alias("batch_no"))
        .agg(
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
            count("*").alias("objects"),
            total("size").alias("bytes"),
        )
    )


def estimate_split_keys(
    objects: DataFrame, ranges: int, sample_size: int = SAMPLE_PER_BUCKET
) -> DataFrame:
    """Estimate the ``ranges - 1`` keys that split each bucket into ranges of similar object count.

    The keys are quantiles of a deterministic sample of about ``sample_size`` keys per bucket, so
    the only sort stays small regardless of bucket size. They are exact for smaller buckets.
    """
    bucket_counts = Lookup.pinned(
        objects.groupBy("bucket").agg(count("*").alias("objects"))
    )
    hash_fraction = pmod(xxhash64(*OBJECT_ID_COLUMNS), lit(_HASH_RANGE)) / _HASH_RANGE
    candidates_df = objects.select(OBJECT_ID_COLUMNS).join(
        bucket_counts.join_side, "bucket"
    )
    bucket_window = Window.partitionBy("bucket")
    # Each range ends at the first key to reach its quantile, so one key can end several ranges.
    first_split = f"((position - 1L) * {ranges:d}) div sampled + 1"
    last_split = f"least((bigint(position) * {ranges:d}) div sampled, {ranges - 1:d})"
    return (
        candidates_df.where(hash_fraction * col("objects") < sample_size)
        .withColumn("position", row_number().over(bucket_window.orderBy("object_key")))
        .withColumn("sampled", count("*").over(bucket_window))
        .where(f"{first_split} <= {last_split}")
        .selectExpr(
            "bucket",
            f"explode(sequence(int({first_split}), int({last_split}))) AS split_no",
            "object_key AS split_key",
            "objects",
        )
    )


def estimate_size_quantiles(objects: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 object size per bucket, with a rank error of 1 / ``accuracy``."""
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        objects.groupBy("bucket")
        .agg(
            count("*").alias("objects"),
            quantiles.alias("q"),
            F.max("size").alias("largest"),
        )
        .selectExpr(
            "bucket", "objects", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99", "largest"
        )
    )


def rotation_batches(
    spark: SparkSession, data_dir: str, *, batch_bytes: int = 16_384
) -> DataFrame:
    """Split a rotation into key ranges of similar byte size, so it can be throttled and resumed."""
    tables = Tables(spark, data_dir)
    return split_into_batches(tables.objects, tables.rotation_manifest, batch_bytes)


def approx_listing_ranges(
    spark: SparkSession, data_dir: str, *, ranges: int = 8
) -> DataFrame:
    """Split each bucket into ranges of similar object count for parallel listing."""
    return estimate_split_keys(Tables(spark, data_dir).objects, ranges)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bucket's size quantiles, to size a job that holds whole objects in memory."""
    return estimate_size_quantiles(Tables(spark, data_dir).objects)
