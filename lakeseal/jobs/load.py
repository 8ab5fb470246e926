"""Initial encryption of plaintext objects, with copies written under ``encrypted/``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.descriptors import descriptor_text
from lakeseal.functions.status import if_ok
from lakeseal.jobs.results import publish_outcomes
from lakeseal.operators.copies import load_outcomes
from lakeseal.plans.load import plan_load, plan_load_with_arn_keys
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run
from lakeseal.sources.tables import Tables


def load(
    objects: DataFrame, manifest: Manifest, keyring: Keyring, output_dir: str
) -> Run:
    """Encrypt the selected plaintext objects with keyring keys, in a rotatable format."""
    return publish_outcomes(
        load_outcomes(plan_load(objects, manifest, keyring)), manifest, output_dir
    )


def load_with_arn_keys(objects: DataFrame, manifest: Manifest, output_dir: str) -> Run:
    """Encrypt all selected objects with keys derived from the rules' ARNs.

    These keys are not secret, since each copy stores its ARN. This mode exists for compatibility
    with readers that expect loader objects. Already encrypted objects are encrypted a second time.
    """
    plan = plan_load_with_arn_keys(objects, manifest)
    return publish_outcomes(load_outcomes(plan, rotatable=False), manifest, output_dir)


def bulk_encrypt_ring_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt the load manifest's objects with keyring keys and return the copies and failures."""
    tables = Tables(spark, data_dir)
    run = load(
        tables.objects,
        tables.load_manifest,
        tables.ring,
        create_scratch_folder(spark, "load"),
    )
    return run.read("copies", "failures").select(
        "bucket",
        col("source_key").alias("object_key"),
        "rule_id",
        col("object_key").alias("dest_key"),
        "status",
        if_ok(descriptor_text()).alias("key_descriptor"),
        if_ok("sse_kms_key_id"),
        "content_length",
        "plain_sha256",
        "content",
        "wrapped_key",
    )


def bulk_encrypt_arn_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt the load manifest's objects with ARN-derived keys and return per-object status."""
    tables = Tables(spark, data_dir)
    run = load_with_arn_keys(
        tables.objects, tables.load_manifest, create_scratch_folder(spark, "load")
    )
    return run.read("status").select(
        *OBJECT_ID_COLUMNS,
        "rule_id",
        "dest_key",
        col("new_label").alias("kek_label"),
        col("new_version").alias("kek_version"),
        "status",
        if_ok("sse_kms_key_id"),
        "content_length",
        "plain_sha256",
    )
