"""Encryption lag: the time between a plaintext put and the write of its encrypted copy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, desc, expr, unix_date

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.names import LOADED_PREFIX, is_under, source_key
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.selection import filter_exclude, filter_selected_objects
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables
from lakeseal.streaming.feeds import StreamJob, replay_versions
from lakeseal.streaming.upserts import UpsertTable

DEADLINE = "INTERVAL 24 HOURS"
_OBJECT_DAY_COLUMNS = [*OBJECT_ID_COLUMNS, "day"]
_CHANGED = "is_new OR (NOT is_copy AND next_copy IS DISTINCT FROM matched)"


def track_encryption_lag(
    versions: DataFrame, manifest: Manifest, output: str
) -> StreamJob:
    """Match each plaintext put selected by a load rule to its first copy within 24 hours.

    The two can arrive out of order and arbitrarily late, so both are stored in the ``writes``
    table, grouped by (object, day). Each batch recomputes matches only for the groups it touches.
    Unmatched puts are marked ``OVERDUE`` or ``PENDING`` on read, using the feed's max event time.
    """
    spark = versions.sparkSession
    writes = UpsertTable(
        spark,
        f"{output}/writes",
        [*_OBJECT_DAY_COLUMNS, "version_id"],
        zone=unix_date("day"),
    )
    feed_times = UpsertTable(spark, f"{output}/clock", ["bucket"], ["feed_time"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = _select_source_and_copy_puts(batch, manifest)
        existing = (
            writes.read_after(batch_id - 1, incoming.select(_OBJECT_DAY_COLUMNS))
            if batch_id
            else None
        )
        merged = _merge_writes(incoming, existing).persist()
        try:
            changed = _with_next_copy(merged).where(_CHANGED)
            writes.upsert(changed.select(*incoming.columns, "next_copy"), batch_id)
        finally:
            merged.unpersist()
        max_event_times = batch.groupBy("bucket").agg(
            F.max("last_modified").alias("feed_time")
        )
        feed_times.upsert(max_event_times, batch_id)

    writer = versions.writeStream.foreachBatch(write_batch)
    return StreamJob(
        spark, writer, output, lambda: _compute_lags(writes.read(), feed_times.read())
    )


def _select_source_and_copy_puts(versions: DataFrame, manifest: Manifest) -> DataFrame:
    """Select plaintext puts and the puts of their copies, both keyed by the source object.

    A copy can match a put from the same or the previous day, so it is emitted for both days.
    """
    puts = versions.where("NOT is_delete_marker").withColumns(
        {"is_copy": is_under(LOADED_PREFIX), "object_key": source_key(LOADED_PREFIX)}
    )
    puts = filter_exclude(
        puts.where("is_copy OR key_descriptor IS NULL"), LOADED_PREFIX
    )
    day = "date(last_modified)"
    return filter_selected_objects(puts, manifest).selectExpr(
        "version_id",
        *OBJECT_ID_COLUMNS,
        "last_modified",
        "is_copy",
        f"explode(if(is_copy, array({day}, {day} - 1), array({day}))) AS day",
    )


def _merge_writes(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Union and deduplicate writes, adding ``is_new`` and the previously ``matched`` copy."""
    columns = incoming.columns
    writes = incoming.selectExpr("*", "true AS is_new", "NULL AS matched")
    if existing is not None:
        writes = writes.union(existing.selectExpr(*columns, "false", "next_copy"))
    return writes.groupBy(columns).agg(
        bool_or("is_new").alias("is_new"), F.max("matched").alias("matched")
    )


def _with_next_copy(writes: DataFrame) -> DataFrame:
    """Add the earliest copy at or after each write, using a running minimum to avoid a range join.

    To handle skew, the minimum is computed within each minute and then across per-minute
    aggregates, so even a hot (object, day) key is spread over many tasks.
    """
    minute_key = [*_OBJECT_DAY_COLUMNS, "minute"]
    minute = expr("(last_modified - cast(day AS timestamp_ntz)) div INTERVAL 1 MINUTE")
    writes = writes.withColumn("minute", minute)
    first_copy = expr("min(if(is_copy, struct(last_modified, version_id), NULL))")
    rest_of_minute = Window.partitionBy(minute_key).orderBy(desc("last_modified"))
    later_minutes = Window.partitionBy(_OBJECT_DAY_COLUMNS).orderBy(desc("minute"))
    later_minutes = later_minutes.rowsBetween(Window.unboundedPreceding, -1)
    first_copy_after_minute = (
        writes.groupBy(minute_key)
        .agg(first_copy.alias("first_copy"))
        .select(
            *minute_key, F.min("first_copy").over(later_minutes).alias("after_minute")
        )
    )
    return (
        writes.withColumn("in_minute", first_copy.over(rest_of_minute))
        .join(first_copy_after_minute, minute_key)
        .withColumn("next_copy", coalesce("in_minute", "after_minute"))
    )


def _compute_lags(writes: DataFrame, feed_times: DataFrame) -> DataFrame:
    state = first_matching_status(
        ENCRYPTED=f"lag <= {DEADLINE}",
        OVERDUE=f"feed_time - last_modified > {DEADLINE}",
        otherwise="PENDING",
    )
    return (
        writes.where("NOT is_copy")
        .withColumn("feed_time", feed_times.agg(F.max("feed_time")).scalar())
        .withColumn("lag", expr("next_copy.last_modified - last_modified"))
        .withColumn("state", state)
        .selectExpr(
            "version_id",
            *OBJECT_ID_COLUMNS,
            "last_modified",
            "if(state = 'ENCRYPTED', next_copy.version_id, NULL) AS copy_version_id",
            "if(state = 'ENCRYPTED', lag div INTERVAL 1 SECOND, NULL) AS lag_seconds",
            "state",
        )
    )


def stream_encrypt_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the version feed and flag plaintext writes that were not encrypted within 24 hours."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "encryption-lag")
    return track_encryption_lag(
        replay_versions(tables), tables.load_manifest, output
    ).catch_up()
