"""Approximate statistics over the whole version feed, computed with bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    to_json,
    xxhash64,
)

from lakeseal.functions.names import folder
from lakeseal.operators.keys import with_descriptor
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.tables import Tables

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_PRECISION = 14

HOT_SHARE = 0.0015
# This many counters bound the estimation error to 0.05% of the total row count.
TRACKED_FOLDERS = 6_000
_MERGE_GROUPS = 256


def estimate_objects_per_key(versions: DataFrame) -> DataFrame:
    """Estimate the distinct objects written with each key, per UTC month and overall (``all``).

    The monthly sketches are merged into the overall one, so the feed is read once.
    """
    time_aggs = [
        F.min("first_write").alias("first_write"),
        F.max("last_write").alias("last_write"),
    ]
    monthly_sketches = (
        versions.where("NOT is_delete_marker AND key_descriptor IS NOT NULL")
        .groupBy(
            "key_descriptor", expr("trunc(date(last_modified), 'month')").alias("month")
        )
        .agg(
            hll_sketch_agg(xxhash64(*OBJECT_ID_COLUMNS), HLL_PRECISION).alias("sketch"),
            F.min("last_modified").alias("first_write"),
            F.max("last_modified").alias("last_write"),
        )
    )
    return (
        with_descriptor(monthly_sketches)
        .where("kek_label IS NOT NULL")
        .withColumn("period", expr("explode(array(left(string(month), 7), 'all'))"))
        .groupBy(*KEY_ID_COLUMNS, "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_objects"),
            *time_aggs,
        )
    )


def estimate_hot_folders(versions: DataFrame) -> DataFrame:
    """Estimate which two-level folders have the most rows in the feed.

    The result includes every folder with at least 0.2% of the rows and none with less than 0.1%.
    Each task emits one frequent-items sketch, regardless of folder cardinality. The sketches are
    merged in two stages, so no single task has to merge all of them.
    """
    folder_id = to_json(array("bucket", folder("object_key", 2)))
    sketches = (
        versions.select(
            folder_id.alias("item"),
            (spark_partition_id() % _MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(item, {TRACKED_FOLDERS})").alias("sketch"),
            count("*").alias("total_rows"),
        )
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {TRACKED_FOLDERS})"
    return (
        # Group by a constant: unlike a global aggregate, it is not evaluated on empty input.
        sketches.groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {TRACKED_FOLDERS})"
            ).alias("top"),
            F.sum("total_rows").alias("total_rows"),
        )
        .selectExpr("inline(top)", "total_rows")
        .where(col("count") >= HOT_SHARE * col("total_rows"))
        .withColumn("item", from_json("item", "array<string>"))
        .selectExpr(
            "item[0] AS bucket",
            "item[1] AS prefix",
            "count AS approx_rows",
            "total_rows",
        )
    )


def approx_objects_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many objects were ever written with each key, to assess the impact of a leak."""
    return estimate_objects_per_key(Tables(spark, data_dir).versions)


def approx_hot_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot folders, where a rotation contends with writers and quickly becomes stale."""
    return estimate_hot_folders(Tables(spark, data_dir).versions)
