"""Deterministic split of objects into training and held-out sets."""

from pyspark.sql import Column
from pyspark.sql.functions import substring

from lakeseal.functions.common import digest


def is_held_out() -> Column:
    """Return true for a fixed 25% of object keys, regardless of bucket, row order or run."""
    return substring(digest("object_key"), 1, 1).isin("0", "1", "2", "3")
