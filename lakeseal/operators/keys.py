"""Resolve the encryption keys for each object.

A row can reference several keys, each with a *role* such as ``old``, ``new`` or ``own``. Each key
uses three columns: ``<role>_label``, ``<role>_version`` and, after lookup, ``<role>_secret``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, when

from lakeseal.execution import with_column_once
from lakeseal.functions.common import parse_json_map
from lakeseal.functions.descriptors import (
    LOWER_LABEL,
    LOWER_VERSION,
    UPPER_LABEL,
    UPPER_VERSION,
    descriptor_text,
    metadata_entry,
)
from lakeseal.functions.key_material import derive_arn_key
from lakeseal.sources.keyrings import Keyring, build_secret_map


def key_columns(role: str) -> tuple[str, str, str]:
    """Return the label, version and secret column names for a role."""
    return f"{role}_label", f"{role}_version", f"{role}_secret"


def with_descriptor(
    df: DataFrame, role: str = "kek", spelling: str | None = None
) -> DataFrame:
    """Parse each row's descriptor into a label and a version, both null if either is missing.

    Reads ``key_descriptor`` if that column exists, otherwise the metadata. Descriptors have low
    cardinality, so aggregations should group by the raw text and parse afterwards.
    The upper-case field names are used whenever their label field is present; the two variants are
    never mixed. ``spelling`` optionally names a column recording the variant: ``UPPER``/``LOWER``.
    """
    descriptor = (
        "key_descriptor" if "key_descriptor" in df.columns else descriptor_text()
    )
    is_upper = f"map_contains_key(members, '{UPPER_LABEL}')"
    label = f"members[if({is_upper}, '{UPPER_LABEL}', '{LOWER_LABEL}')]"
    version = f"members[if({is_upper}, '{UPPER_VERSION}', '{LOWER_VERSION}')]"
    columns = {
        f"{role}_label": expr(f"nvl2({version}, {label}, NULL)"),
        f"{role}_version": expr(f"nvl2({label}, {version}, NULL)"),
    }
    if spelling:
        columns[spelling] = expr(f"if({is_upper}, 'UPPER', 'LOWER')")
    parsed_df = with_column_once(df, "members", parse_json_map(descriptor))
    return parsed_df.withColumns(columns).drop("members")


def with_secret(df: DataFrame, ring: Keyring, role: str = "kek") -> DataFrame:
    """Left join the keyring to add the secret, which is null if the key is missing or unusable."""
    label_col, version_col, secret_col = key_columns(role)
    keys_df = ring.join_side.select(*key_columns("kek")).toDF(
        label_col, version_col, secret_col
    )
    return df.join(keys_df, [label_col, version_col], "left")


def lookup_secret(ring: Keyring, role: str) -> Column:
    """Look up a key's secret in a map, avoiding a join that could shuffle or reorder rows."""
    label_col, version_col, _ = key_columns(role)
    return build_secret_map(ring)[array(label_col, version_col)]


def with_key_usable(df: DataFrame, ring: Keyring) -> DataFrame:
    """Add ``key_usable``: whether the keyring has a usable ``kek`` key, null if none is named."""
    is_usable = expr("nvl2(kek_label, kek_secret IS NOT NULL, NULL)")
    return with_secret(df, ring).withColumn("key_usable", is_usable).drop("kek_secret")


def with_effective_key_name(parsed_df: DataFrame) -> DataFrame:
    """Add ``is_loader_object`` and the ``own`` label and version after descriptor parsing.

    A loader object is encrypted, has no descriptor, and identifies its key in two metadata entries.
    """
    label = metadata_entry(LOWER_LABEL)
    version = metadata_entry(LOWER_VERSION)
    missing_descriptor = expr("wrapped_key IS NOT NULL AND kek_label IS NULL")
    is_loader = missing_descriptor & label.isNotNull() & version.isNotNull()
    return parsed_df.withColumns(
        {
            "is_loader_object": is_loader,
            "own_label": coalesce("kek_label", when(is_loader, label)),
            "own_version": coalesce("kek_version", when(is_loader, version)),
        }
    )


def with_effective_key(objects: DataFrame, ring: Keyring) -> DataFrame:
    """Add the parsed descriptor as ``kek`` and each object's effective decryption key as ``own``.

    The effective key is the keyring entry named by the descriptor or, for a loader object, the key
    derived from its SSE-KMS key ARN. ``own_secret`` is null if there is no such key.
    """
    keyed_df = with_effective_key_name(with_secret(with_descriptor(objects), ring))
    derived_key = when(col("is_loader_object"), derive_arn_key("sse_kms_key_id"))
    return keyed_df.withColumn("own_secret", coalesce("kek_secret", derived_key)).drop(
        "kek_secret"
    )


def drop_secrets(df: DataFrame) -> DataFrame:
    """Drop the secret columns for all roles."""
    return df.drop(*(name for name in df.columns if name.endswith("_secret")))
