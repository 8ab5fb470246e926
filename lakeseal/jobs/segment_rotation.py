"""Key rotation for segmented objects. Either all of an object's segments are rotated, or none."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeseal.execution import Lookup, materialize
from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions import crypto
from lakeseal.functions.common import byte_count, digest, utc_now
from lakeseal.functions.descriptors import canonical_descriptor
from lakeseal.functions.names import ROTATED_PREFIX, destination_key
from lakeseal.functions.status import if_ready, finalize_status
from lakeseal.jobs.results import rule_reports
from lakeseal.operators.envelope import generate_data_key
from lakeseal.operators.keys import key_columns, drop_secrets
from lakeseal.operators.segments import (
    SEGMENT_ID_COLUMNS,
    SegmentedStore,
    check_segments,
    unwrap_with_keyring,
    open_segments,
    encrypt_segment,
    join_segments_in_parts,
    unlocks,
)
from lakeseal.plans.rotation import KEY_CHANGE, plan_rotation
from lakeseal.schemas import OBJECT_ID_COLUMNS, SEGMENTED_OBJECT_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def rotate_segments(
    store: SegmentedStore, manifest: Manifest, ring: Keyring, output: str
) -> Run:
    """Write re-encrypted copies as a segmented store, along with ``status`` and the rule reports.

    Each copy keeps its source's ``version_id`` and gets one new data key. Segments are scanned
    twice in their source partitions: once to find the intact objects, then to re-encrypt them.
    """
    plan = materialize(
        _plan_segment_rotation(store.objects, manifest, ring), "segmented"
    )
    checked = materialize(check_segments(plan, store.segments, ring), "segmented")
    copies = checked.where("status = 'READY'").withColumns(
        {
            "object_key": destination_key(ROTATED_PREFIX),
            "last_modified": utc_now(),
            "key_descriptor": canonical_descriptor("new_label", "new_version"),
            "wrapped_key": col("new_wrapped_key"),
        }
    )
    status = checked.select(
        "version_id",
        *OBJECT_ID_COLUMNS,
        "rule_id",
        *KEY_CHANGE,
        if_ready(col("content_length")).alias("size"),
        finalize_status(OK="true").alias("status"),
    )
    new_key_columns = ["new_wrapped_key", "new_label", "new_version"]
    data_key = unwrap_with_keyring(ring, "new_wrapped_key", "new")
    with new_run(plan.sparkSession, output) as run:
        for part in join_segments_in_parts(checked, store.segments, *new_key_columns):
            segments = open_segments(part, ring).select(
                *SEGMENT_ID_COLUMNS,
                encrypt_segment("plaintext", data_key).alias("content"),
                byte_count("plaintext").alias("plain_bytes"),
                digest("plaintext").alias("plain_sha256"),
            )
            run.write("object_segments", segments)
        objects = copies.select(SEGMENTED_OBJECT_COLUMNS)
        run.write_all(
            segmented_objects=objects, status=status, **rule_reports(status, manifest)
        )
    return run


def _plan_segment_rotation(
    objects: DataFrame, manifest: Manifest, ring: Keyring
) -> DataFrame:
    """Build the rotation plan with one wrapped key per copy, shared by all its segment tasks."""
    new_wrapped_key = crypto.wrap(
        generate_data_key(objects.sparkSession), *key_columns("new")
    )
    plan = plan_rotation(objects, manifest, ring).withColumn(
        "unlocks", if_ready(unlocks("old"))
    )
    final_plan = plan.withColumns(
        {
            "status": finalize_status(READY="unlocks", LOCKED="true"),
            "kek_label": col("old_label"),
            "kek_version": col("old_version"),
            "new_wrapped_key": if_ready(new_wrapped_key),
        }
    )
    return drop_secrets(final_plan)


def rotate_segmented_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the intact segmented objects that the manifest selects, and return their segments."""
    tables = Tables(spark, data_dir)
    store = SegmentedStore(tables.segmented_objects, tables.segments)
    output = create_scratch_folder(spark, "segment-rotation")
    run = rotate_segments(store, tables.rotation_manifest, tables.ring, output)
    copies = run.read("segmented_objects").selectExpr(
        "version_id",
        "bucket",
        "object_key AS dest_key",
        "key_descriptor",
        "wrapped_key",
    )
    segments = run.read("object_segments").join(
        Lookup.measured(copies).join_side, "version_id"
    )
    payload_columns = ["plain_bytes", "plain_sha256", "content", "wrapped_key"]
    return segments.select(
        *SEGMENT_ID_COLUMNS, "bucket", "dest_key", "key_descriptor", *payload_columns
    )
