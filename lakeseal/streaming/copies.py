"""Streaming jobs that keep encrypted copies in sync with the object store.

Changes are encrypted on arrival with no shuffle or streaming state, so neither plaintext nor keys
reach the checkpoint. The output holds the outcome of each object's latest version: a delete or a
failed put supersedes an earlier copy, and a late-arriving older version is ignored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.names import LOADED_PREFIX
from lakeseal.operators.copies import load_outcomes, rotation_outcomes, to_status_rows
from lakeseal.operators.selection import filter_exclude
from lakeseal.plans.load import plan_encryption
from lakeseal.plans.rotation import plan_rotation
from lakeseal.schemas import OBJECT_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables
from lakeseal.streaming.feeds import StreamJob, replay_changes
from lakeseal.streaming.upserts import PayloadTable


def rotate_changes(
    changes: DataFrame, manifest: Manifest, ring: Keyring, output: str
) -> StreamJob:
    """Re-encrypt incoming objects. The result has one outcome per selected, live object."""
    plan = _mark_tombstones(plan_rotation(changes, manifest, ring), "is_delete_marker")
    return _build_copy_sync_job(plan, rotation_outcomes, output)


def encrypt_changes(
    changes: DataFrame, manifest: Manifest, ring: Keyring, output: str
) -> StreamJob:
    """Encrypt incoming plaintext objects. The result has one outcome per loadable, live object."""
    plan = plan_encryption(filter_exclude(changes, LOADED_PREFIX), manifest, ring)
    plan = _mark_tombstones(plan, "is_delete_marker OR wrapped_key IS NOT NULL")
    return _build_copy_sync_job(plan, load_outcomes, output)


def get_current_copies(outcomes: DataFrame) -> DataFrame:
    """Return the successful copies in a job's result as an object table."""
    return outcomes.where("status = 'OK'").select(OBJECT_COLUMNS)


def get_failed_puts(outcomes: DataFrame) -> DataFrame:
    """Return the status of each object whose latest put produced no copy."""
    return to_status_rows(outcomes).where("status != 'OK'")


def _mark_tombstones(plan: DataFrame, condition: str) -> DataFrame:
    """Mark changes matching ``condition`` as tombstones, which remove the object's copy."""
    marked = plan.withColumn("status", expr(f"if({condition}, 'WITHDRAWN', status)"))
    return marked.drop("is_delete_marker", "published_at")


def _build_copy_sync_job(
    plan: DataFrame, execute_plan: Callable[[DataFrame], DataFrame], output: str
) -> StreamJob:
    order_columns = ["source_modified", "source_version_id"]
    table = PayloadTable(
        plan.sparkSession, f"{output}/copies", OBJECT_ID_COLUMNS, order_columns
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(execute_plan(batch), batch_id)

    def read_outcomes() -> DataFrame:
        return table.read().where("status != 'WITHDRAWN'")

    return StreamJob(
        table.spark, plan.writeStream.foreachBatch(write_batch), output, read_outcomes
    )


def _build_report(outcomes: DataFrame, *key_exprs: str) -> DataFrame:
    source_exprs = [
        "bucket",
        "source_key AS object_key",
        "source_version_id AS version_id",
    ]
    return outcomes.selectExpr(
        *source_exprs, "rule_id", *key_exprs, "status", "plain_sha256"
    )


def stream_rotate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rotation manifest to the change stream and report each object's latest status."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "rotation-stream")
    job = rotate_changes(
        replay_changes(tables), tables.rotation_manifest, tables.ring, output
    )
    return _build_report(
        job.catch_up(), "new_label", "nvl2(new_label, new_version, NULL) AS new_version"
    )


def stream_encrypt_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the load manifest to the change stream and report each object's latest status."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "load-stream")
    job = encrypt_changes(
        replay_changes(tables), tables.load_manifest, tables.ring, output
    )
    return _build_report(
        job.catch_up(), "new_label AS kek_label", "new_version AS kek_version"
    )
