"""Build a store's current object listing from its version feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, substring, url_encode

from lakeseal.filesystem import create_scratch_folder
from lakeseal.operators.selection import filter_prefix
from lakeseal.operators.versions import deduplicate_versions, latest
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables

_MAX_FOLDER_CHARACTERS = 63


def write_listing(
    versions: DataFrame, output_dir: str, bucket: str | None = None, prefix: str = ""
) -> Run:
    """Write each live object's latest version and version count, partitioned by bucket."""
    filtered_versions = filter_prefix(versions, bucket, prefix)
    listing = (
        deduplicate_versions(
            filtered_versions, "last_modified", "is_delete_marker", "size"
        )
        .groupBy(OBJECT_ID_COLUMNS)
        .agg(
            latest("is_delete_marker", "size").alias("latest"),
            count("*").alias("versions"),
        )
        .select("*", "latest.*")
        .where("NOT is_delete_marker")
        .select(*OBJECT_ID_COLUMNS, "version_id", "last_modified", "size", "versions")
        .withColumn("bucket_folder", _bucket_partition_value(col("bucket")))
    )
    with new_run(versions.sparkSession, output_dir) as run:
        run.write(
            "listing", listing.hint("rebalance", "bucket_folder"), "bucket_folder"
        )
    return run


def read_listing(run: Run, bucket: str | None = None) -> DataFrame:
    """Read a run's listing, using partition pruning when ``bucket`` is given."""
    listing = run.read("listing")
    if bucket is not None:
        listing = listing.where(
            col("bucket_folder") == _bucket_partition_value(lit(bucket))
        )
    return filter_prefix(listing, bucket).drop("bucket_folder")


def _bucket_partition_value(bucket: Column) -> Column:
    """Encode a bucket name as a non-empty, non-numeric ASCII partition value of bounded length."""
    return concat(lit("b-"), substring(url_encode(bucket), 1, _MAX_FOLDER_CHARACTERS))


def list_latest_objects(
    spark: SparkSession, data_dir: str, *, bucket: str | None = None, prefix: str = ""
) -> DataFrame:
    """List the latest version of every object that is not deleted."""
    versions = Tables(spark, data_dir).versions
    return read_listing(
        write_listing(versions, create_scratch_folder(spark, "listing"), bucket, prefix)
    )
