"""Plan a key rotation: select objects, resolve their old and new keys, and report blockers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakeseal.functions.descriptors import target_label
from lakeseal.functions.names import ROTATED_PREFIX, destination_key
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.copies import copies_by_source
from lakeseal.operators.keys import with_descriptor, with_secret
from lakeseal.operators.selection import with_winning_rule
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables

KEY_CHANGE = ["old_label", "old_version", "new_label", "new_version"]


def with_rotation_keys(selected_df: DataFrame) -> DataFrame:
    """Add the ``old`` and ``new`` key IDs to objects that have their winning rule attached.

    The new label keeps the old label's family, so one rule can rotate objects to multiple keys.
    """
    return (
        with_descriptor(selected_df, "old")
        .withColumn("new_label", target_label("rule_label", "old_label"))
        .withColumnRenamed("rule_version", "new_version")
        .drop("rule_label")
    )


def plan_rotation(
    objects: DataFrame, manifest: Manifest, ring: Keyring, keep_unselected: bool = False
) -> DataFrame:
    """Return selected objects with their rule, both keys, and a ``READY`` or blocking status."""
    rotation_df = with_rotation_keys(
        with_winning_rule(objects, manifest, keep_unselected)
    )
    status = first_matching_status(
        UNSELECTED="rule_id IS NULL",
        NO_DESCRIPTOR="old_label IS NULL",
        MISSING_OLD_KEY="old_secret IS NULL",
        MISSING_NEW_KEY="new_secret IS NULL",
        otherwise="READY",
    )
    keyed_df = with_secret(with_secret(rotation_df, ring, "old"), ring, "new")
    return keyed_df.withColumn("status", status)


def preview_rotation(
    objects: DataFrame, manifest: Manifest, ring: Keyring
) -> DataFrame:
    """Return the rotation plan without key material, with two warning flags per object.

    ``overwrites`` means a rotated copy already exists. ``same_secret`` means the old and new keys
    have identical key material, so rotating has no benefit.
    """
    copies_df = copies_by_source(objects, ROTATED_PREFIX).selectExpr(
        *OBJECT_ID_COLUMNS, "true AS has_copy"
    )
    return (
        plan_rotation(objects, manifest, ring)
        .withColumn("dest_key", destination_key(ROTATED_PREFIX))
        .withColumn("same_secret", expr("(old_secret = new_secret) IS TRUE"))
        .join(copies_df, OBJECT_ID_COLUMNS, "left")
        .selectExpr(
            *OBJECT_ID_COLUMNS,
            "rule_id",
            "size",
            "dest_key",
            *KEY_CHANGE,
            "status",
            "has_copy IS TRUE AS overwrites",
            "same_secret",
        )
    )


def rotation_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what a rotation would do to each object and what would block it."""
    tables = Tables(spark, data_dir)
    return preview_rotation(tables.objects, tables.rotation_manifest, tables.ring)
