"""Version feed audits. Each aggregates or deduplicates object versions for its comparison."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lead,
    lit,
    octet_length,
    session_window,
    substring,
    timestamp_seconds,
    unhex,
    unix_date,
)

from lakeseal.execution import Lookup, materialize
from lakeseal.functions.common import count_where, digest, total
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.keys import with_descriptor, with_key_usable
from lakeseal.operators.versions import deduplicate_versions, latest, latest_versions
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring, get_published_keys, with_next_revision
from lakeseal.sources.tables import Tables


def find_listing_mismatches(objects: DataFrame, versions: DataFrame) -> DataFrame:
    """Return mismatches between the object store and the latest versions in the feed."""
    stored = objects.selectExpr(
        *OBJECT_ID_COLUMNS, "version_id AS stored_version_id", "size AS stored_size"
    )
    listed = latest_versions(versions, "size").withColumnsRenamed(
        {"version_id": "listed_version_id", "size": "listed_size"}
    )
    finding = first_matching_status(
        NOT_LISTED="listed_version_id IS NULL",
        LISTED_DELETED="is_delete_marker AND stored_version_id IS NOT NULL",
        NOT_STORED="NOT is_delete_marker AND stored_version_id IS NULL",
        OTHER_VERSION="stored_version_id != listed_version_id",
        OTHER_SIZE="NOT is_delete_marker AND stored_size IS DISTINCT FROM listed_size",
    )
    comparison_columns = [
        "stored_version_id",
        "stored_size",
        "listed_version_id",
        "listed_size",
    ]
    return (
        stored.join(listed, OBJECT_ID_COLUMNS, "full")
        .select(*OBJECT_ID_COLUMNS, finding.alias("finding"), *comparison_columns)
        .where("finding IS NOT NULL")
    )


def summarize_noncurrent_versions(versions: DataFrame, keyring: Keyring) -> DataFrame:
    """Aggregate noncurrent versions, excluding delete markers, by bucket and encryption key.

    The anti-join that removes the latest versions uses the version ID as its join key. Joining on
    the object would send all versions of a hot object to one task before aggregation.
    """
    current = materialize(latest_versions(versions), "latest-versions")
    puts = versions.where("NOT is_delete_marker AND key_descriptor IS NOT NULL")
    noncurrent = puts.join(current, "version_id", "left_anti")
    deleted = current.where("is_delete_marker")
    per_object = (
        with_descriptor(
            deduplicate_versions(noncurrent, "last_modified", "size", "key_descriptor")
        )
        .where("kek_label IS NOT NULL")
        .groupBy(*OBJECT_ID_COLUMNS, *KEY_ID_COLUMNS)
        .agg(
            count("*").alias("versions"),
            total("size").alias("bytes"),
            F.max("last_modified").alias("newest_write"),
        )
    )
    per_key = (
        per_object.join(deleted, OBJECT_ID_COLUMNS, "left")
        .groupBy("bucket", *KEY_ID_COLUMNS)
        .agg(
            total("versions").alias("versions"),
            count("*").alias("objects"),
            total("bytes").alias("bytes"),
            count_where("is_delete_marker").alias("deleted_objects"),
            F.max("newest_write").alias("newest_write"),
        )
    )
    return with_key_usable(per_key, keyring).select(*per_key.columns, "key_usable")


def daily_key_usage(versions: DataFrame) -> DataFrame:
    """Return end-of-day live object and byte totals per key, for days on which they changed.

    An object's last version of a day adds a positive delta to its key on that day, and a negative
    delta on the next day the object has a version. A running sum of these deltas avoids generating
    a row for every object and day.
    """
    deltas = (
        _get_end_of_day_versions(versions)
        .where("NOT is_delete_marker")
        .selectExpr(
            "key_descriptor",
            "stack(2, day, 1, size, next_day, -1, -size) AS (day, objects, bytes)",
        )
        .where("day IS NOT NULL")
    )
    delta_aggs = [total("objects").alias("objects"), total("bytes").alias("bytes")]
    cumulative_window = Window.partitionBy(KEY_ID_COLUMNS).orderBy("day")
    return (
        with_descriptor(deltas.groupBy("key_descriptor", "day").agg(*delta_aggs))
        .where("kek_label IS NOT NULL")
        .groupBy(*KEY_ID_COLUMNS, "day")
        .agg(*delta_aggs)
        .where("objects != 0 OR bytes != 0")
        .select(
            *KEY_ID_COLUMNS,
            "day",
            F.sum("objects").over(cumulative_window).alias("live_objects"),
            F.sum("bytes").over(cumulative_window).alias("live_bytes"),
            col("objects").alias("object_change"),
        )
    )


def _get_end_of_day_versions(versions: DataFrame) -> DataFrame:
    """Return each object's last version per ``day``, with the ``next_day`` it has a version.

    Days are grouped as session windows. Spark partially aggregates these like any other group, so
    a hot object shuffles only one row per day and task. It also partitions them by object alone
    and leaves them sorted, so finding the next day needs no additional shuffle or sort.
    """
    day = col("last_modified").cast("date")
    # Map each day to one second so that different days never merge. Null timestamps sort first.
    day_as_second = timestamp_seconds(coalesce(unix_date(day), lit(-(2**31))))
    object_window = Window.partitionBy("object_id").orderBy("session_window")
    return (
        versions.withColumn("object_id", _object_id())
        .groupBy("object_id", session_window(day_as_second, "1 millisecond"))
        .agg(latest("is_delete_marker", "key_descriptor", "size").alias("closing"))
        .select("object_id", "session_window", "closing.*")
        .withColumn("day", day)
        .withColumn("next_day", lead("day").over(object_window))
    )


def _object_id() -> Column:
    """Return the SHA-256 of an object's name, truncated to 128 bits, to reduce sort memory.

    The probability of any collision among a trillion objects is below one in 10^14.
    """
    bucket_length = coalesce(octet_length("bucket"), lit(-1))
    return substring(
        unhex(digest(concat_ws("/", bucket_length, *OBJECT_ID_COLUMNS))), 1, 16
    )


def find_stale_key_writes(versions: DataFrame, secrets: DataFrame) -> DataFrame:
    """Summarize puts whose key was ``UNPUBLISHED`` or ``SUPERSEDED`` at write time."""
    puts = with_descriptor(versions.where("NOT is_delete_marker")).where(
        "kek_label IS NOT NULL"
    )
    join_cond = expr(
        "kek_label = term_label AND kek_version = term_version"
        " AND last_modified >= term_start AND (last_modified < term_end) IS NOT FALSE"
    )
    finding = first_matching_status(
        UNPUBLISHED="superseded IS NULL", SUPERSEDED="superseded"
    )
    stale_writes = (
        puts.join(
            Lookup.pinned(_get_key_validity_intervals(secrets)).join_side,
            join_cond,
            "left",
        )
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
    )
    return (
        deduplicate_versions(stale_writes, *KEY_ID_COLUMNS, "finding", "last_modified")
        .groupBy("bucket", *KEY_ID_COLUMNS, "finding")
        .agg(
            count("*").alias("writes"),
            count_distinct("object_key").alias("objects"),
            F.min("last_modified").alias("first_write"),
            F.max("last_modified").alias("last_write"),
        )
    )


def _get_key_validity_intervals(secrets: DataFrame) -> DataFrame:
    """Return the usable keys of each secrets revision, with that revision's validity interval.

    The intervals do not overlap, so a put matches at most one row for its key.
    """
    first_revision = F.min("revision").over(Window.partitionBy(KEY_ID_COLUMNS))
    max_first_revision = F.max("born").over(Window.partitionBy("kek_label", "revision"))
    return (
        get_published_keys(with_next_revision(secrets))
        .withColumn("born", first_revision)
        .withColumn("superseded", col("born") < max_first_revision)
        .selectExpr(
            "kek_label AS term_label",
            "kek_version AS term_version",
            "published_at AS term_start",
            "replaced_at AS term_end",
            "superseded",
        )
    )


def reconcile_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that a job relying on the feed's listing would miss or fail on."""
    tables = Tables(spark, data_dir)
    return find_listing_mismatches(tables.objects, tables.versions)


def noncurrent_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys noncurrent versions still need, as rotation only covers latest versions."""
    tables = Tables(spark, data_dir)
    return summarize_noncurrent_versions(tables.versions, tables.ring)


def key_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily live object counts per key, to track rotations."""
    return daily_key_usage(Tables(spark, data_dir).versions)


def writes_under_stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes that used a key that was not yet published or already superseded."""
    tables = Tables(spark, data_dir)
    return find_stale_key_writes(tables.versions, tables.secrets)
