"""Key rotation: re-encrypt the selected objects and write them below ``re-encrypted/``.

The sources stay as they are and still need their old keys, until the copies are promoted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions import crypto
from lakeseal.functions.common import digest, total
from lakeseal.functions.descriptors import descriptor_text
from lakeseal.jobs.results import publish_outcomes
from lakeseal.operators.copies import rotation_outcomes
from lakeseal.operators.envelope import unwrap_data_key
from lakeseal.operators.keys import with_secret
from lakeseal.plans.rotation import KEY_CHANGE, plan_rotation
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest, single_rotation_rule
from lakeseal.sources.runs import Run
from lakeseal.sources.tables import Tables


def rotate(
    objects: DataFrame, manifest: Manifest, keyring: Keyring, output_dir: str
) -> Run:
    """Apply all rotation rules in one scan, recording failed objects without aborting the job."""
    outcomes = rotation_outcomes(plan_rotation(objects, manifest, keyring))
    return publish_outcomes(outcomes, manifest, output_dir)


def summarize_by_key(rotation_run: Run, keyring: Keyring) -> DataFrame:
    """Aggregate a completed rotation by old key, new key and status, and verify the written copies.

    ``verified`` counts the copies that decrypt to their source's plaintext with the new key.
    ``old_key_opens`` counts those that the old secret can still decrypt, and should be 0.
    """
    outcomes = rotation_run.read("copies", "failures").where("old_label IS NOT NULL")
    new_key_plaintext = crypto.decrypt("content", unwrap_data_key("new"))
    old_key_plaintext = crypto.decrypt(
        "content",
        crypto.unwrap("wrapped_key", "new_label", "new_version", "old_secret"),
    )
    return (
        with_secret(with_secret(outcomes, keyring, "old"), keyring, "new")
        .groupBy(*KEY_CHANGE, "status")
        .agg(
            count("*").alias("objects"),
            total("source_size").alias("bytes"),
            count_if(digest(new_key_plaintext) == col("plain_sha256")).alias(
                "verified"
            ),
            count(old_key_plaintext).alias("old_key_opens"),
        )
    )


def _rotate_by_manifest(tables: Tables) -> Run:
    output_dir = create_scratch_folder(tables.spark, "rotation")
    return rotate(tables.objects, tables.rotation_manifest, tables.ring, output_dir)


def rotate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt all objects selected by the rotation manifest and return per-object status."""
    status_df = _rotate_by_manifest(Tables(spark, data_dir)).read("status")
    return status_df.select(
        *OBJECT_ID_COLUMNS,
        "rule_id",
        "dest_key",
        *KEY_CHANGE,
        "status",
        "content_length",
        "plain_sha256",
    )


def rotation_summary_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rotation and return object and verification counts by old key, new key and status."""
    tables = Tables(spark, data_dir)
    return summarize_by_key(_rotate_by_manifest(tables), tables.ring)


def rotate_prefix(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = "quorva-lake",
    prefix: str = "data",
    exclude: str | None = "data/skip/",
    label: str = "next",
    version: str = "v3",
) -> DataFrame:
    """Rotate one bucket and prefix to a new key label and version, and return the copies."""
    tables = Tables(spark, data_dir)
    manifest = single_rotation_rule(spark, bucket, prefix, label, version, exclude)
    run = rotate(
        tables.objects, manifest, tables.ring, create_scratch_folder(spark, "rotation")
    )
    return run.read("copies").select(
        "bucket",
        col("object_key").alias("dest_key"),
        descriptor_text(),
        "size",
        "content_length",
        "content_type",
        "content_md5",
        "sse_kms_key_id",
        "plain_sha256",
        "content",
        "wrapped_key",
    )
