"""Write activity metrics from the version feed: daily write rates and rotation runs.

Versions can be duplicated or arrive arbitrarily late and must be counted exactly once, so these
streams deduplicate without a watermark and keep every counted version id in RocksDB state.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.common import count_where, total
from lakeseal.functions.names import LOADED_PREFIX, ROTATED_PREFIX, is_under
from lakeseal.operators.keys import with_descriptor
from lakeseal.schemas import KEY_ID_COLUMNS
from lakeseal.sources.tables import Tables
from lakeseal.streaming.feeds import StreamJob, replay_versions
from lakeseal.streaming.upserts import UpsertTable


def track_write_rates(versions: DataFrame, output: str) -> StreamJob:
    """Aggregate versions by bucket and UTC day, upserting the rows each micro-batch updates."""
    is_put = ~col("is_delete_marker")
    events = versions.select(
        "version_id",
        "bucket",
        col("last_modified").cast("date").alias("day"),
        is_put.alias("is_put"),
        when(is_put, col("size")).alias("put_bytes"),
        (is_put & is_under(ROTATED_PREFIX)).alias("by_rotation"),
        (is_put & is_under(LOADED_PREFIX)).alias("by_load"),
        expr("published_at - last_modified > INTERVAL 1 HOUR").alias("is_late"),
    )
    daily_stats = (
        events.dropDuplicates(["version_id"])
        .groupBy("bucket", "day")
        .agg(
            count_where("is_put").alias("puts"),
            count_where("NOT is_put").alias("deletes"),
            total("put_bytes").alias("put_bytes"),
            count_where("by_rotation").alias("rotation_puts"),
            count_where("by_load").alias("load_puts"),
            count_where("is_late").alias("late_versions"),
        )
    )
    table = UpsertTable(versions.sparkSession, f"{output}/days", ["bucket", "day"])
    writer = daily_stats.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(table.spark, writer, output, table.read)


def track_rotation_runs(
    versions: DataFrame, output: str, gap_minutes: int = 30
) -> StreamJob:
    """Sessionize each bucket's rotated-copy puts into runs, split on gaps over ``gap_minutes``.

    The stream aggregates into tumbling time slots the length of the gap, so all puts in a slot
    belong to one run and a hot bucket is spread across slots. Each batch writes only the slots it
    updates. Slots are merged into runs at read time, which lets a late put bridge two runs.
    """
    gap = f"INTERVAL {gap_minutes:d} MINUTES"
    slot = expr(f"(last_modified - timestamp_ntz '0001-01-01 00:00:00') div {gap}")
    slots = (
        with_descriptor(
            versions.where(is_under(ROTATED_PREFIX) & ~col("is_delete_marker"))
        )
        .select("version_id", "bucket", "last_modified", "size", *KEY_ID_COLUMNS)
        .dropDuplicates(["version_id"])
        .groupBy("bucket", slot.alias("slot"), *KEY_ID_COLUMNS)
        .agg(
            F.min("last_modified").alias("first_put"),
            F.max("last_modified").alias("last_put"),
            count("*").alias("copies"),
            total("size").alias("bytes"),
        )
    )
    table = UpsertTable(
        versions.sparkSession, f"{output}/slots", ["bucket", "slot", *KEY_ID_COLUMNS]
    )
    writer = slots.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(
        table.spark,
        writer,
        output,
        lambda: _merge_slots_into_sessions(table.read(), gap),
    )


def _merge_slots_into_sessions(slots: DataFrame, gap: str) -> DataFrame:
    bucket_window = Window.partitionBy("bucket").orderBy("first_put")
    previous_put = F.max("last_put").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("after_pause", col("first_put") - previous_put > expr(gap))
        .withColumn("run_no", count_if("after_pause").over(bucket_window))
        .groupBy("bucket", "run_no")
        .agg(
            F.min("first_put").alias("run_start"),
            F.max("last_put").alias("run_end"),
            total("copies").alias("copies"),
            total("bytes").alias("bytes"),
            count_distinct(*KEY_ID_COLUMNS).alias("target_keys"),
        )
        .drop("run_no")
    )


def stream_write_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the version feed into daily write stats per bucket, with rotation and load counts."""
    versions = replay_versions(Tables(spark, data_dir))
    return track_write_rates(
        versions, create_scratch_folder(spark, "write-rates")
    ).catch_up()


def stream_rotation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the version feed and detect rotation runs by sessionizing rotated-copy puts."""
    versions = replay_versions(Tables(spark, data_dir))
    return track_rotation_runs(
        versions, create_scratch_folder(spark, "rotation-runs")
    ).catch_up()
