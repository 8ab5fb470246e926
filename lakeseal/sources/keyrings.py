"""Load keyrings from secrets documents of the form ``{label: {version: base64 secret}}``.

A keyring has one row per listed key: ``kek_label``, ``kek_version``, ``status`` and ``kek_secret``,
the AES key, which is null unless the status is ``OK``. Keys are always passed as rows, never as
literals, because literals would be exposed in query plans and event logs.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    unbase64,
)

from lakeseal.execution import Lookup
from lakeseal.functions.common import parse_json_map
from lakeseal.functions.key_material import normalize_secret, secret_status
from lakeseal.functions.status import if_ok
from lakeseal.schemas import SECRETS_SCHEMA
from lakeseal.sources.text_files import is_table, read_one_file
from lakeseal.sources.validation import warn_if_any_rows

log = logging.getLogger(__name__)

Keyring = Lookup


def read_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Read secrets revisions from a ``.parquet`` table, or a single JSON file as revision 0."""
    if is_table(path):
        return spark.read.schema(SECRETS_SCHEMA).parquet(path)
    return read_one_file(spark, path).selectExpr(
        "0L AS revision",
        "timestamp_ntz '1970-01-01 00:00:00' AS published_at",
        "value AS body",
    )


def get_current_keys(secrets: DataFrame) -> DataFrame:
    """Return the keys listed in the latest revision."""
    return parse_listed_keys(secrets.orderBy(desc("revision")).limit(1).select("body"))


def get_current_keyring(secrets: DataFrame) -> Keyring:
    """Return a keyring of the current keys, validated and pinned for the duration of a job."""
    keyring = Lookup.pinned(get_current_keys(secrets))
    key_metadata = keyring.table.drop("kek_secret")
    if not key_metadata.take(1):
        log.warning("The secrets document lists no keys. Is it a JSON object?")
    warn_if_any_rows(
        key_metadata.where("status != 'OK'"), "These keys are not usable: %s"
    )
    return keyring


def read_single_key(
    spark: SparkSession, path: str, label: str, version: str
) -> Keyring:
    """Read a single-key keyring from a file that contains only the base64 secret."""
    key_df = read_one_file(spark, path).select(
        lit(label).alias("kek_label"),
        lit(version).alias("kek_version"),
        col("value").alias("secret"),
    )
    return Lookup.pinned(decode_keys(key_df))


def get_secret(keyring: Keyring, label: str, version: str) -> Column:
    """Return a key's bytes as a scalar subquery, which is null if the key is not usable."""
    matches_key = (col("kek_label") == label) & (col("kek_version") == version)
    secret_df = (
        keyring.table.where(matches_key).where("status = 'OK'").select("kek_secret")
    )
    if secret_df.isEmpty():
        log.warning(
            "Key %r version %r is not usable, so no object is under it.", label, version
        )
    return secret_df.scalar()


def build_secret_map(keyring: Keyring) -> Column:
    """Build a map from ``array(label, version)`` to key bytes, for lookups that cannot use a join.

    A keyring comes from a single document, so it is small enough to fit in one scalar value.
    """
    entries_sql = "collect_list(struct(array(kek_label, kek_version), kek_secret))"
    return keyring.table.selectExpr(f"map_from_entries({entries_sql})").scalar()


def parse_listed_keys(secrets: DataFrame) -> DataFrame:
    """Parse each document into one row per listed key, including unusable keys."""
    labels = _explode_members(secrets, "body", "kek_label", "versions")
    return decode_keys(_explode_members(labels, "versions", "kek_version", "secret"))


def decode_keys(keys: DataFrame) -> DataFrame:
    """Decode the base64 ``secret`` column, replacing it with ``status`` and ``kek_secret``.

    Invalid secrets are never decoded, because the decoder's error message would leak them.
    """
    return (
        keys.withColumn("secret", normalize_secret("secret"))
        .withColumn("status", secret_status("secret"))
        .withColumn("kek_secret", if_ok(unbase64("secret")))
        .drop("secret")
    )


def get_published_keys(secrets: DataFrame) -> DataFrame:
    """Return one row per usable key in each document."""
    return parse_listed_keys(secrets).where("status = 'OK'").drop("status")


def with_next_revision(secrets: DataFrame) -> DataFrame:
    """Add ``next_revision`` and ``replaced_at``, the earliest publish time of any later revision.

    Both are null for the latest revision. They are computed from a single sorted array of
    revision numbers and timestamps.
    """
    history = sort_array(collect_list(struct("revision", "published_at")))
    later_timestamps_sql = "slice(history.published_at, position + 2, size(history))"
    next_revisions = (
        secrets.agg(history.alias("history"))
        .selectExpr("history", "posexplode(history.revision) AS (position, revision)")
        .selectExpr(
            "revision",
            "get(history.revision, position + 1) AS next_revision",
            f"array_min({later_timestamps_sql}) AS replaced_at",
        )
    )
    return secrets.join(Lookup.pinned(next_revisions).join_side, "revision")


def _explode_members(df: DataFrame, json_col: str, name: str, value: str) -> DataFrame:
    # Deduplicate JSON member names, keeping the first occurrence. Two rows for the same key
    # would duplicate its objects in downstream joins.
    return (
        df.withColumn(json_col, parse_json_map(json_col))
        .selectExpr("*", f"posexplode({json_col}) AS (position, {name}, {value})")
        .where(f"position + 1 = array_position(map_keys({json_col}), {name})")
        .drop(json_col, "position")
    )
