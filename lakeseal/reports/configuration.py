"""Validate the job configuration files: both manifests and the secrets document."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, when

from lakeseal.functions.common import digest
from lakeseal.functions.key_material import derive_arn_key
from lakeseal.functions.status import first_matching_status, if_ok
from lakeseal.plans.load import warn_of_derivable_keys
from lakeseal.schemas import KEY_ID_COLUMNS
from lakeseal.sources.keyrings import get_current_keys
from lakeseal.sources.manifests import LOAD_MEMBERS, ROTATION_MEMBERS, validate_lines
from lakeseal.sources.tables import Tables


def describe_keys(keys: DataFrame) -> DataFrame:
    """Report each key's status, length and fingerprint, and whether its key material is shared."""
    is_shared = if_ok(count("*").over(Window.partitionBy("key_sha256")) > 1)
    return _with_fingerprint(keys).withColumn("shared", is_shared)


def derive_arn_keys(load_rules: DataFrame) -> DataFrame:
    """Derive keyring rows from the load rules' ARNs, one per label and version.

    A key is ``BAD_ARN`` if any of its rules yields no key, or ``CONFLICT`` if their keys differ.
    """
    warn_of_derivable_keys()
    status = first_matching_status(
        BAD_ARN="count(derived) < count(*)",
        CONFLICT="min(derived) != max(derived)",
        otherwise="OK",
    )
    return (
        load_rules.withColumn("derived", derive_arn_key("key_arn"))
        .groupBy(KEY_ID_COLUMNS)
        .agg(
            count("*").alias("rule_count"),
            status.alias("status"),
            when(status == "OK", F.min("derived")).alias("kek_secret"),
        )
    )


def _with_fingerprint(keys: DataFrame) -> DataFrame:
    fingerprint_cols = {
        "key_length": octet_length("kek_secret"),
        "key_sha256": digest("kek_secret"),
    }
    return keys.withColumns(fingerprint_cols).drop("kek_secret")


def read_rotation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rotation manifest and return a status for each line."""
    return validate_lines(Tables(spark, data_dir).rotation_lines, ROTATION_MEMBERS)


def read_load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the load manifest and return a status for each line."""
    return validate_lines(Tables(spark, data_dir).load_lines, LOAD_MEMBERS)


def read_keyring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every key in the current secrets document without exposing secrets."""
    return describe_keys(get_current_keys(Tables(spark, data_dir).secrets))


def keyring_from_arns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load manifest's ARN-derived keys, flagging unusable or conflicting ones."""
    return _with_fingerprint(
        derive_arn_keys(read_load_rules(spark, data_dir).where("status = 'OK'"))
    )
