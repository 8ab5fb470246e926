"""Derive object state from a version feed that may contain duplicate and out-of-order rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from lakeseal.schemas import OBJECT_ID_COLUMNS

# Sort key for an object's versions, from oldest to latest.
VERSION_ORDER = ("last_modified", "version_id")


def latest(*columns: str, among: Column | None = None) -> Column:
    """Aggregate a group to its latest version: a struct of the sort columns and ``columns``.

    Partial aggregation means each object contributes at most one row per task to the shuffle,
    regardless of how many versions it has.
    """
    version = struct(*VERSION_ORDER, *columns)
    return F.max(version if among is None else when(among, version))


def latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each object's latest put or delete, with ``is_delete_marker`` and ``columns``."""
    latest_version = latest("is_delete_marker", *columns).alias("latest")
    return (
        versions.groupBy(*OBJECT_ID_COLUMNS)
        .agg(latest_version)
        .select(*OBJECT_ID_COLUMNS, "latest.*")
    )


def deduplicate_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct versions with their object ID and ``columns``.

    The version ID is part of the shuffle key, which avoids skew from objects with many versions.
    """
    return versions.select("version_id", *OBJECT_ID_COLUMNS, *columns).distinct()
