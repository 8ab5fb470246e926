"""Alerts for incoming objects that cannot be decrypted or are plaintext with no load rule."""

from pyspark.sql import DataFrame, SparkSession

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.envelope import open_objects
from lakeseal.operators.selection import with_winning_rule
from lakeseal.plans.load import needs_load
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables
from lakeseal.streaming.feeds import StreamJob, replay_changes


def find_bad_writes(changes: DataFrame, manifest: Manifest, ring: Keyring) -> DataFrame:
    """Return the puts that trigger an alert, without payloads. Each is evaluated independently."""
    puts = with_winning_rule(
        changes.where("NOT is_delete_marker"), manifest, keep_unselected=True
    )
    unhandled_puts = puts.where(puts.rule_id.isNull() | ~needs_load())
    alert = first_matching_status(
        UNCOVERED_PLAINTEXT="wrapped_key IS NULL",
        NO_DESCRIPTOR="own_label IS NULL",
        MISSING_KEY="own_secret IS NULL",
        READ_FAILED="content IS NULL",
        otherwise="DECRYPT_FAILED",
    )
    return (
        open_objects(unhandled_puts, ring)
        .where("plaintext IS NULL")
        .select(
            "version_id",
            *OBJECT_ID_COLUMNS,
            "last_modified",
            alert.alias("alert"),
            *KEY_ID_COLUMNS,
        )
    )


def alert_on_bad_writes(
    changes: DataFrame, manifest: Manifest, ring: Keyring, output: str
) -> StreamJob:
    """Append alerts to ``<output>/alerts``, deduplicated by version id.

    State holds one version id per alert. There is no watermark, as duplicates can arrive any time.
    """
    alerts = find_bad_writes(changes, manifest, ring).dropDuplicates(["version_id"])
    path = f"{output}/alerts"
    writer = alerts.writeStream.format("parquet").option("path", path)
    reader = changes.sparkSession.read.schema(alerts.schema)
    return StreamJob(changes.sparkSession, writer, output, lambda: reader.parquet(path))


def stream_bad_write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and flag puts that are unreadable or left unencrypted."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "alert-stream")
    job = alert_on_bad_writes(
        replay_changes(tables), tables.load_manifest, tables.ring, output
    )
    return job.catch_up()
