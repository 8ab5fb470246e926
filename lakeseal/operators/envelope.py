"""Envelope encryption of whole objects.

``content`` is the plaintext encrypted with a per-object data key, and ``wrapped_key`` is that data
key wrapped with a labelled key encryption key (KEK). Everything runs in the JVM within a single
stage, so plaintext and data keys never leave the task that uses them.

The operators work on *plans*: DataFrames of objects whose ``status`` is ``READY`` or a blocking
reason. They process the ready rows, set their final status, and pass the other rows through.
"""

import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from lakeseal.execution import with_column_once
from lakeseal.functions import crypto
from lakeseal.functions.common import byte_count, digest
from lakeseal.functions.descriptors import canonical_descriptor
from lakeseal.functions.names import object_path
from lakeseal.functions.status import if_ok, if_ready, finalize_status
from lakeseal.operators.keys import key_columns, with_effective_key, drop_secrets
from lakeseal.sources.keyrings import Keyring

SEED_BYTES = 32


def unwrap_data_key(role: str) -> Column:
    """Unwrap an object's data key with the key for ``role``, returning null on failure."""
    return crypto.unwrap("wrapped_key", *key_columns(role))


def envelope_id() -> Column:
    """Return a hash that changes whenever an object is re-encrypted or its key is rewrapped."""
    return xxhash64("wrapped_key").alias("envelope_id")


def with_read_errors(plan: DataFrame) -> DataFrame:
    """Override ``status`` with any ``read_error``, as nothing else is known about those objects."""
    return plan.withColumn("status", coalesce("read_error", "status")).drop(
        "read_error"
    )


def generate_data_key(spark: SparkSession) -> Column:
    """Generate an unpredictable 32-byte data key, unique per object and per call.

    Spark's random functions are seeded and not cryptographically secure. Instead, each call gets a
    one-time seed from the operating system, and each key is the truncated SHA-512 of that seed, a
    row ID and the object path. The path keeps keys unique even if a retried task sees its rows in a
    different order. The seed is sent to tasks as a row, not a literal, and is never persisted.
    """
    seed_df = spark.createDataFrame(
        pa.table({"seed": [secrets.token_bytes(SEED_BYTES)]})
    )
    row_context = concat_ws(":", monotonically_increasing_id(), object_path())
    key_material = unhex(
        sha2(concat(seed_df.scalar(), row_context.cast("binary")), 512)
    )
    return substring(key_material, 1, crypto.DATA_KEY_BYTES)


def with_wrapped_data_key(plan: DataFrame) -> DataFrame:
    """Generate a ``data_key`` per object, wrap it with the ``new`` key, and add the descriptor."""
    keyed_df = plan.withColumn("data_key", generate_data_key(plan.sparkSession))
    wrapped_df = with_column_once(
        keyed_df, "wrapped_key", crypto.wrap("data_key", *key_columns("new"))
    )
    return wrapped_df.withColumn(
        "key_descriptor", canonical_descriptor("new_label", "new_version")
    )


def open_objects(objects: DataFrame, ring: Keyring) -> DataFrame:
    """Add each object's effective key and ``plaintext``, which is null if decryption fails."""
    plaintext = crypto.decrypt("content", unwrap_data_key("own"))
    return with_column_once(with_effective_key(objects, ring), "plaintext", plaintext)


def decrypt_payloads(plan: DataFrame, role: str) -> DataFrame:
    """Add ``plaintext`` for payloads that authenticate with the key for ``role``."""
    return decrypt_with(plan, unwrap_data_key(role))


def decrypt_with(plan: DataFrame, data_key: Column) -> DataFrame:
    """Add ``plaintext`` for payloads that authenticate with ``data_key``."""
    plaintext = if_ready(crypto.decrypt("content", data_key))
    status = finalize_status(
        READ_FAILED="content IS NULL", DECRYPT_FAILED="plaintext IS NULL"
    )
    return with_column_once(plan, "plaintext", plaintext).withColumn("status", status)


def with_content_as_plaintext(plan: DataFrame) -> DataFrame:
    """Use each object's content as its ``plaintext``, even if it is already encrypted."""
    plaintext_df = plan.withColumn("plaintext", if_ready(col("content")))
    return plaintext_df.withColumn(
        "status", finalize_status(READ_FAILED="content IS NULL")
    )


def encrypt_payloads(plan: DataFrame) -> DataFrame:
    """Encrypt each object's content under the ``new`` key."""
    return seal_plaintext(with_content_as_plaintext(plan))


def reencrypt_payloads(plan: DataFrame) -> DataFrame:
    """Decrypt each full payload with the ``old`` key and re-encrypt it under the ``new`` key."""
    return seal_plaintext(decrypt_payloads(plan, "old"))


def seal_plaintext(df: DataFrame) -> DataFrame:
    """Encrypt ``plaintext`` under the ``new`` key. Null plaintext yields null payload columns."""
    encrypted_df = df.withColumn(
        "data_key", if_ok(generate_data_key(df.sparkSession))
    ).withColumns(
        {
            "content": crypto.encrypt("plaintext", "data_key"),
            "wrapped_key": crypto.wrap("data_key", *key_columns("new")),
            "cipher": if_ok(lit(crypto.CIPHER_NAME)),
            "content_length": byte_count("plaintext"),
            "size": byte_count("plaintext") + crypto.OVERHEAD_BYTES,
            "plain_sha256": digest("plaintext"),
        }
    )
    return drop_secrets(encrypted_df.drop("plaintext", "data_key"))
