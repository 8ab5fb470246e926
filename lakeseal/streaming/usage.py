"""Running counts of live objects per encryption key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.common import total
from lakeseal.functions.names import folder
from lakeseal.operators.keys import with_descriptor
from lakeseal.operators.versions import latest
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.tables import Tables
from lakeseal.streaming.feeds import StreamJob, replay_versions
from lakeseal.streaming.upserts import UpsertTable

_GROUP_COLUMNS = ["bucket", *KEY_ID_COLUMNS]


def track_key_usage(versions: DataFrame, output: str) -> StreamJob:
    """Incrementally maintain live object and byte counts per bucket and encryption key.

    An overwrite moves an object between groups, which needs a retraction that streaming
    aggregations do not support. Instead, a table stores each object's current and previous
    version, and each batch applies the delta between the two to the counts.
    """
    spark = versions.sparkSession
    folder_hash = xxhash64("bucket", folder("object_key"))
    objects = UpsertTable(
        spark, f"{output}/objects", OBJECT_ID_COLUMNS, zone=folder_hash
    )
    counts = UpsertTable(spark, f"{output}/counts", _GROUP_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        existing = (
            objects.read_after(batch_id - 1, batch.select(OBJECT_ID_COLUMNS))
            if batch_id
            else None
        )
        deltas = _compute_count_deltas(
            objects.upsert(_get_version_transitions(batch, existing), batch_id)
        )
        if batch_id:
            deltas = deltas.unionByName(counts.read_after(batch_id - 1))
        counts.upsert(_sum_counts(deltas, *_GROUP_COLUMNS), batch_id)

    writer = versions.writeStream.foreachBatch(write_batch)
    return StreamJob(
        spark, writer, output, lambda: counts.read().where("live_objects > 0")
    )


def _get_version_transitions(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the ``previous`` and ``current`` version of each object the batch adds or updates."""
    incoming = batch.groupBy(OBJECT_ID_COLUMNS).agg(
        latest("is_delete_marker", "key_descriptor", "size").alias("current")
    )
    if existing is None:
        return incoming.selectExpr("*", "if(false, current, NULL) AS previous")
    previous = existing.selectExpr(*OBJECT_ID_COLUMNS, "current AS previous")
    return incoming.join(previous, OBJECT_ID_COLUMNS, "left").where(
        "(current > previous) IS NOT FALSE"
    )


def _compute_count_deltas(transitions: DataFrame) -> DataFrame:
    signed_counts = (
        transitions.selectExpr(
            "bucket", "stack(2, 1, current, -1, previous) AS (sign, version)"
        )
        .where("NOT version.is_delete_marker")
        .selectExpr(
            "*",
            "version.key_descriptor",
            "sign AS live_objects",
            "sign * version.size live_bytes",
        )
    )
    deltas = with_descriptor(_sum_counts(signed_counts, "bucket", "key_descriptor"))
    return deltas.where("kek_label IS NOT NULL").drop("key_descriptor")


def _sum_counts(counts: DataFrame, *group_columns: str) -> DataFrame:
    sums = [total(name).alias(name) for name in ("live_objects", "live_bytes")]
    return counts.groupBy(*group_columns).agg(*sums)


def stream_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the version feed and count live objects per encryption key."""
    versions = replay_versions(Tables(spark, data_dir))
    return track_key_usage(
        versions, create_scratch_folder(spark, "key-usage")
    ).catch_up()
