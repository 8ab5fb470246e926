"""Staging prefix, folder and path helpers that treat object keys as case-sensitive literals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    decode,
    least,
    lit,
    octet_length,
    replace,
    substr,
    when,
)

from lakeseal.functions.common import ColumnOrName

# Staging prefixes where rotation and load jobs write their copies.
ROTATED_PREFIX = "re-encrypted/"
LOADED_PREFIX = "encrypted/"

MAX_KEY_BYTES = 1024
MAX_FILE_NAME_BYTES = 255


def is_under(prefix: str) -> Column:
    """Return whether ``object_key`` starts with ``prefix``."""
    return col("object_key").startswith(prefix)


def destination_key(prefix: str) -> Column:
    """Build the key of an object's copy by prepending a staging prefix to ``object_key``."""
    return concat(lit(prefix), "object_key")


def source_key(prefix: str) -> Column:
    """Strip one leading ``prefix`` from ``object_key``, if present."""
    stripped = substr("object_key", lit(len(prefix) + 1))
    return when(is_under(prefix), stripped).otherwise(col("object_key"))


def object_path(key: ColumnOrName = "object_key") -> Column:
    """Return ``bucket/key``, the object's path relative to the root of a file tree."""
    return concat("bucket", lit("/"), key)


def depth(key: ColumnOrName) -> Column:
    """Count the slashes in a key."""
    return octet_length(key) - octet_length(replace(key, lit("/")))


def folder(key: ColumnOrName, max_depth: Column | int | None = None) -> Column:
    """Return a key's folder prefix with its trailing slash, limited to ``max_depth`` levels."""
    levels = depth(key) if max_depth is None else least(depth(key), lit(max_depth))
    prefix = call_function("substring_index", key, lit("/"), levels)
    return when(levels > 0, concat(prefix, lit("/"))).otherwise("")


def is_valid_path() -> Column:
    """Return whether ``bucket/object_key`` is a valid relative file path with no path traversal."""
    # Latin-1 has one character per byte, which lets the pattern count UTF-8 bytes.
    path_bytes = decode(object_path().cast("binary"), "ISO-8859-1")
    empty_or_dots = r"\.{0,2}(/|\z)"
    too_long = rf"[^/]{{{MAX_FILE_NAME_BYTES + 1}}}"
    return (
        (octet_length("object_key") <= MAX_KEY_BYTES)
        & ~col("bucket").contains("/")
        & ~path_bytes.rlike(rf"[\x00-\x1f]|(^|/)({empty_or_dots}|{too_long})")
    )
