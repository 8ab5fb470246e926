"""Object inventory and encryption coverage reports, computed from metadata alone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lakeseal.functions.common import total
from lakeseal.functions.descriptors import descriptor_text, family
from lakeseal.functions.names import folder
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.folders import with_enclosing_folders
from lakeseal.operators.keys import (
    with_descriptor,
    with_effective_key,
    with_effective_key_name,
)
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.tables import Tables


def extract_key_references(objects: DataFrame) -> DataFrame:
    """Return each object's key reference, with its format or failure reason in ``form``."""
    parsed = with_descriptor(
        objects.select("*", descriptor_text()), spelling="spelling"
    )
    form = first_matching_status(
        UPPER="kek_label IS NOT NULL AND spelling = 'UPPER'",
        LOWER="kek_label IS NOT NULL",
        LOADER="is_loader_object",
        NO_ENTRY="key_descriptor IS NULL",
        otherwise="BROKEN",
    )
    return with_effective_key_name(parsed).select(
        *OBJECT_ID_COLUMNS,
        form.alias("form"),
        col("own_label").alias("kek_label"),
        col("own_version").alias("kek_version"),
        family("own_label").alias("family"),
    )


def summarize_encryption_by_bucket(objects: DataFrame, keyring: Keyring) -> DataFrame:
    """Aggregate objects by bucket, client-side key type and server-side encryption status."""
    client_side = first_matching_status(
        PLAIN="wrapped_key IS NULL",
        DERIVABLE_KEY="is_loader_object",
        RING_KEY="own_secret IS NOT NULL",
        MISSING_KEY="kek_label IS NOT NULL",
        otherwise="UNKNOWN_KEY",
    )
    server_side = expr("coalesce(sse_kms_key_id, '') != ''")
    bucket_total = F.sum("objects").over(Window.partitionBy("bucket"))
    return (
        with_effective_key(objects, keyring)
        .groupBy(
            "bucket", client_side.alias("client_side"), server_side.alias("server_side")
        )
        .agg(count("*").alias("objects"), total("size").alias("bytes"))
        .withColumn("object_share", col("objects") / bucket_total)
    )


def folder_totals(objects: DataFrame) -> DataFrame:
    """Roll up object and byte totals by folder, exploding folder aggregates rather than objects."""
    direct_totals = objects.groupBy("bucket", folder("object_key").alias("folder")).agg(
        count("*").alias("objects"),
        count("wrapped_key").alias("sealed_objects"),
        total("size").alias("bytes"),
        F.max("size").alias("largest"),
    )
    sum_aggs = [
        total(name).alias(name) for name in ("objects", "sealed_objects", "bytes")
    ]
    return (
        with_enclosing_folders(direct_totals)
        .groupBy("bucket", "prefix", "depth")
        .agg(*sum_aggs, F.max("largest").alias("largest"))
    )


def extract_key_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the key that protects each object."""
    return extract_key_references(Tables(spark, data_dir).objects)


def encryption_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client-side and server-side encryption coverage by bucket and key type."""
    tables = Tables(spark, data_dir)
    return summarize_encryption_by_bucket(tables.objects, tables.ring)


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recursive object and byte totals per folder, to help choose manifest prefixes."""
    return folder_totals(Tables(spark, data_dir).objects)
