"""Column expressions for converting secrets and ARNs to AES keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)

from lakeseal.functions.common import ColumnOrName
from lakeseal.functions.descriptors import last_token
from lakeseal.functions.status import first_matching_status

# Valid AES key sizes, in bytes and in unpadded base64 characters.
AES_KEY_BYTES = (16, 24, 32)
AES_KEY_BASE64_CHARACTERS = (22, 32, 43)


def normalize_secret(secret: ColumnOrName) -> Column:
    """Normalize standard or URL-safe base64 to standard base64 without whitespace or padding."""
    return regexp_replace(translate(secret, "-_ \t\r\n", "+/"), r"=+\z", "")


def secret_status(bare: str) -> Column:
    """Return ``OK`` if column ``bare`` holds a normalized base64 AES key, else an error status."""
    return first_matching_status(
        NO_SECRET=f"{bare} IS NULL",
        BAD_BASE64=f"{bare} RLIKE '[^A-Za-z0-9+/]'",
        BAD_LENGTH=f"length({bare}) NOT IN {AES_KEY_BASE64_CHARACTERS}",
        otherwise="OK",
    )


def derive_arn_key(arn: ColumnOrName) -> Column:
    """Derive a non-secret key from an ARN: the UTF-8 bytes of its last segment without hyphens.

    Returns null if the result is not a valid AES key length.
    """
    key = replace(last_token(arn, "/"), lit("-")).cast("binary")
    return when(octet_length(key).isin(*AES_KEY_BYTES), key)
