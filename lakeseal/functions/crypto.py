"""AES-GCM using Spark's built-in functions. Message layout: 12-byte IV, ciphertext, 16-byte tag."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    concat,
    lit,
    lpad,
    try_aes_decrypt,
    unhex,
    when,
)

from lakeseal.functions.common import ColumnOrName
from lakeseal.functions.descriptors import canonical_descriptor

CIPHER_NAME = "AES-GCM"
IV_BYTES = 12
TAG_BYTES = 16
OVERHEAD_BYTES = IV_BYTES + TAG_BYTES
DATA_KEY_BYTES = 32


def encrypt(
    plaintext: ColumnOrName, key: ColumnOrName, aad: Column | None = None
) -> Column:
    """Encrypt with a fresh random IV. ``aad`` is authenticated but not stored."""
    return aes_encrypt(plaintext, key, lit("GCM"), aad=aad)


def decrypt(
    message: ColumnOrName, key: ColumnOrName, aad: Column | None = None
) -> Column:
    """Decrypt a message, returning null if it fails authentication with ``key`` and ``aad``."""
    return try_aes_decrypt(message, key, lit("GCM"), aad=aad)


def segment_aad(segment_number: ColumnOrName, is_last: Column) -> Column:
    """Build a segment's AAD: its 8-byte big-endian number, then a flag byte (1 if last, else 0)."""
    last_flag = when(is_last, "01").otherwise("00")
    return unhex(concat(lpad(F.hex(segment_number), 16, "0"), last_flag))


def wrap(
    data_key: ColumnOrName,
    label: ColumnOrName,
    version: ColumnOrName,
    secret: ColumnOrName,
) -> Column:
    """Wrap a data key with a key encryption key, using that key's label and version as AAD."""
    return encrypt(data_key, secret, canonical_descriptor(label, version))


def unwrap(
    wrapped_key: ColumnOrName,
    label: ColumnOrName,
    version: ColumnOrName,
    secret: ColumnOrName,
) -> Column:
    """Unwrap a data key, returning null unless the label, version and secret all match."""
    return decrypt(wrapped_key, secret, canonical_descriptor(label, version))
