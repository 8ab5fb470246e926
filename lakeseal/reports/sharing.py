"""Audits for secrets shared across buckets, reused data keys and unencrypted duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    octet_length,
    struct,
    substring,
    unhex,
)

from lakeseal.execution import Lookup, materialize, with_column_once
from lakeseal.functions.common import digest, total
from lakeseal.functions.crypto import IV_BYTES
from lakeseal.functions.descriptors import descriptor_text
from lakeseal.operators.components import connected_components
from lakeseal.operators.envelope import open_objects, unwrap_data_key
from lakeseal.operators.keys import with_descriptor, with_effective_key, with_secret
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.tables import Tables


def group_buckets_by_shared_secrets(objects: DataFrame, keyring: Keyring) -> DataFrame:
    """Group buckets into connected components, where buckets that share a secret are connected.

    Each bucket gets an edge only to the first bucket (by name) that uses each of its secrets. This
    yields the same components as an edge for every pair.
    """
    by_descriptor = objects.groupBy("bucket", descriptor_text()).agg(
        count("*").alias("objects")
    )
    resolved_keys = with_secret(with_descriptor(by_descriptor), keyring)
    secret_usage = resolved_keys.groupBy(
        "bucket", digest("kek_secret").alias("fingerprint")
    ).agg(total("objects").alias("objects"))
    secret_usage = materialize(secret_usage, "secret-uses")
    first_buckets = secret_usage.groupBy("fingerprint").agg(
        F.min("bucket").alias("first_bucket")
    )
    joined = secret_usage.join(first_buckets, "fingerprint", "left")
    edges = joined.selectExpr("bucket AS a", "coalesce(first_bucket, bucket) AS b")
    buckets = (
        joined.groupBy("bucket")
        .agg(
            count("fingerprint").alias("secrets"),
            expr("count_if(bucket = first_bucket)").alias("first_uses"),
            total("objects").alias("objects"),
        )
        .join(connected_components(edges).toDF("bucket", "group_id"), "bucket")
    )
    groups = buckets.groupBy("group_id").agg(
        count("*").alias("group_buckets"),
        total("first_uses").alias("group_secrets"),
        total("objects").alias("group_objects"),
    )
    return buckets.join(groups, "group_id").select("bucket", "secrets", *groups.columns)


def find_reused_data_keys(objects: DataFrame, keyring: Keyring) -> DataFrame:
    """Return objects whose data key also encrypts different content, and flag IV reuse.

    Keys and contents are compared by hash. A faulty writer may have used one key for much of the
    store, so groups are aggregated in stages from the finest grain up and never collected.
    """
    readable = objects.where("content IS NOT NULL AND wrapped_key IS NOT NULL")
    unwrapped = with_column_once(
        with_effective_key(readable, keyring), "data_key", unwrap_data_key("own")
    )
    fingerprints = unwrapped.where("data_key IS NOT NULL").select(
        *OBJECT_ID_COLUMNS,
        "version_id",
        unhex(digest("data_key")).alias("key_print"),
        unhex(digest("content")).alias("content_print"),
        # Content shorter than an IV is used whole, so it cannot match the IV of different content.
        substring("content", 1, IV_BYTES).alias("iv"),
    )
    fingerprints = materialize(fingerprints, "data-key-prints")

    by_content = fingerprints.groupBy("key_print", "iv", "content_print").agg(
        F.min("version_id").alias("group_id"), count("*").alias("group_objects")
    )
    reused_keys = (
        by_content.groupBy("key_print")
        .agg(
            F.min("group_id").alias("group_id"),
            total("group_objects").alias("group_objects"),
            count("*").alias("ciphertexts"),
        )
        .where("ciphertexts > 1")
    )
    affected = fingerprints.join(
        Lookup.computed(reused_keys, "reused-keys").join_side, "key_print"
    )
    reused_ivs = (
        affected.groupBy("key_print", "iv")
        .agg(expr("min(content_print) != max(content_print)").alias("iv_reused"))
        .where("iv_reused")
    )
    reused_ivs = Lookup.computed(reused_ivs, "reused-ivs")
    return affected.join(reused_ivs.join_side, ["key_print", "iv"], "left").selectExpr(
        *OBJECT_ID_COLUMNS,
        "group_id",
        "group_objects",
        "ciphertexts",
        "iv_reused IS TRUE AS iv_reused",
    )


def find_plaintext_duplicates(objects: DataFrame, keyring: Keyring) -> DataFrame:
    """Return encrypted objects whose non-empty plaintext matches an unencrypted object's content.

    Each row includes the number of unencrypted duplicates (``twins``) and the first one by name.
    Duplicates are aggregated to one row per hash first, so common content causes no join fan-out.
    """
    plaintext = expr("nvl2(wrapped_key, plaintext, content)")
    fingerprints = (
        open_objects(objects, keyring)
        .where(octet_length(plaintext) > 0)
        .select(
            *OBJECT_ID_COLUMNS,
            col("wrapped_key").isNotNull().alias("sealed"),
            unhex(digest(plaintext)).alias("content_print"),
        )
    )
    fingerprints = materialize(fingerprints, "content-prints")
    unencrypted = (
        fingerprints.where("NOT sealed")
        .groupBy("content_print")
        .agg(count("*").alias("twins"), F.min(struct(OBJECT_ID_COLUMNS)).alias("twin"))
        .selectExpr(
            "content_print",
            "twins",
            "twin.bucket twin_bucket",
            "twin.object_key twin_key",
        )
    )
    matched = fingerprints.join(
        Lookup.computed(unencrypted, "twins").join_side, "content_print"
    )
    return matched.where("sealed").select(
        *OBJECT_ID_COLUMNS, "twins", "twin_bucket", "twin_key"
    )


def key_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buckets connected by shared secrets. Each group can be rotated independently."""
    tables = Tables(spark, data_dir)
    return group_buckets_by_shared_secrets(tables.objects, tables.ring)


def data_key_reuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ciphertexts that share a data key, and those that share an IV too, which breaks GCM."""
    tables = Tables(spark, data_dir)
    return find_reused_data_keys(tables.objects, tables.ring)


def plaintext_twin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encrypted objects that have an unencrypted duplicate under any name in any bucket."""
    tables = Tables(spark, data_dir)
    return find_plaintext_duplicates(tables.objects, tables.ring)
