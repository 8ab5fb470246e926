"""Plan a load: select objects for initial encryption and assign their keys."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakeseal.functions.common import count_where, total
from lakeseal.functions.key_material import derive_arn_key
from lakeseal.functions.names import LOADED_PREFIX, is_under
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.copies import copies_by_source
from lakeseal.operators.counts import totals_by_rule
from lakeseal.operators.keys import with_key_usable, with_secret
from lakeseal.operators.selection import with_winning_rule
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables


class DerivableKeyWarning(UserWarning):
    """Keys are being derived from ARNs, which are visible to anyone who can see the objects."""


def warn_of_derivable_keys() -> None:
    message = (
        "Keys derived from ARNs are not secret. Move their objects under ring keys."
    )
    warnings.warn(message, DerivableKeyWarning, stacklevel=3)


def needs_load() -> Column:
    """Check whether an object is unencrypted and outside the load output prefix."""
    return col("wrapped_key").isNull() & ~is_under(LOADED_PREFIX)


def with_load_key(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Return selected objects, using the rule's unmodified label and version as the ``new`` key."""
    selected_df = with_winning_rule(objects, manifest)
    return selected_df.withColumnsRenamed(
        {"rule_label": "new_label", "rule_version": "new_version"}
    )


def plan_encryption(objects: DataFrame, manifest: Manifest, ring: Keyring) -> DataFrame:
    """Return selected objects, including encrypted ones, with their keyring key and status."""
    keyed_df = with_secret(with_load_key(objects, manifest), ring, "new")
    status = first_matching_status(
        MISSING_NEW_KEY="new_secret IS NULL", otherwise="READY"
    )
    return keyed_df.withColumn("status", status)


def plan_load(objects: DataFrame, manifest: Manifest, ring: Keyring) -> DataFrame:
    """Plan a load with keyring keys, skipping objects that are already encrypted."""
    return plan_encryption(objects.where(needs_load()), manifest, ring)


def plan_load_with_arn_keys(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Plan a load of all selected objects, including encrypted ones, with ARN-derived keys."""
    warn_of_derivable_keys()
    keyed_df = with_load_key(objects, manifest).withColumn(
        "new_secret", derive_arn_key("key_arn")
    )
    status = first_matching_status(BAD_ARN="new_secret IS NULL", otherwise="READY")
    return keyed_df.withColumn("status", status)


def preview_load(objects: DataFrame, manifest: Manifest, ring: Keyring) -> DataFrame:
    """Report what each rule would encrypt, overwrite or double-encrypt, and its key's usability."""
    copies_df = copies_by_source(objects, LOADED_PREFIX).selectExpr(
        *OBJECT_ID_COLUMNS, "true AS has_copy"
    )
    listing_df = objects.select(
        *OBJECT_ID_COLUMNS,
        "size",
        is_under(LOADED_PREFIX).alias("is_output"),
        needs_load().alias("is_plain"),
    )
    metrics = {
        "own_outputs": count_where("wins AND is_output"),
        "already_sealed": count_where("wins AND NOT is_output AND NOT is_plain"),
        "loadable": count_where("wins AND is_plain"),
        "loadable_bytes": total(expr("if(wins AND is_plain, size, 0)")),
        "overwrites": count_where("wins AND is_plain AND has_copy"),
    }
    totals_df = totals_by_rule(
        with_winning_rule(listing_df, manifest).join(
            copies_df, OBJECT_ID_COLUMNS, "left"
        ),
        manifest,
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return with_key_usable(totals_df, ring).select(
        "rule_id",
        "matched",
        "selected",
        *metrics,
        col("key_usable").alias("ring_key_usable"),
        derive_arn_key("key_arn").isNotNull().alias("arn_key_usable"),
    )


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how much each load rule would encrypt, overwrite or double-encrypt."""
    tables = Tables(spark, data_dir)
    return preview_load(tables.objects, tables.load_manifest, tables.ring)
