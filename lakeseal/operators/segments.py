"""Independently authenticated segments, for range reads and objects too large for memory.

A segmented store has two tables. ``objects`` holds each object's name, wrapped data key,
``content_length`` and ``segment_bytes``, which together determine its expected segments.
``segments`` holds their content, keyed by ``version_id`` and ``segment_no``. Each segment's
additional authenticated data (AAD) includes its number and whether it is the last, so reordering
segments, substituting one from another object or truncating the object fails authentication.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
    when,
)

from lakeseal.execution import Lookup, with_column_once
from lakeseal.functions import crypto
from lakeseal.functions.common import bind_once
from lakeseal.functions.status import finalize_status
from lakeseal.operators.envelope import unwrap_data_key
from lakeseal.operators.keys import (
    key_columns,
    lookup_secret,
    with_descriptor,
    with_secret,
)
from lakeseal.operators.marks import union_parts, broadcast_join_in_parts, with_row_id
from lakeseal.schemas import KEY_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring

SEGMENT_ID_COLUMNS = ["version_id", "segment_no"]
# Object columns needed, along with the keyring, to decrypt a segment.
ENVELOPE_COLUMNS = [*KEY_ID_COLUMNS, "wrapped_key", "content_length", "segment_bytes"]


class SegmentedStore(NamedTuple):
    """The two tables of a segmented store."""

    objects: DataFrame
    segments: DataFrame


def last_segment(size_expr: str = "content_length") -> Column:
    """Return the last segment number for a SQL byte count. Empty content still has one segment."""
    return expr(f"(greatest({size_expr}, 1) - 1) div greatest(segment_bytes, 1)")


def unlocks(role: str) -> Column:
    """Check that the key for ``role`` unwraps the data key and both size columns are valid."""
    return unwrap_data_key(role).isNotNull() & expr(
        "content_length >= 0 AND segment_bytes >= 1"
    )


def plan_segment_reads(objects: DataFrame, ring: Keyring) -> DataFrame:
    """Add the parsed descriptor and a ``READY`` or ``LOCKED`` status, without exposing secrets."""
    status = when(unlocks("kek"), "READY").otherwise("LOCKED")
    keyed_df = with_secret(with_descriptor(objects), ring)
    return with_column_once(keyed_df, "status", status).drop("kek_secret")


def encrypt_segment(plaintext_col: str, data_key: Column | str) -> Column:
    """Encrypt a segment, using its number and last-segment flag as AAD."""
    return crypto.encrypt(plaintext_col, data_key, _segment_aad())


def encrypt_spans(spans: DataFrame) -> DataFrame:
    """Split plaintext ``content`` into encrypted segments, numbered from ``first_segment``."""
    indices = sequence(lit(0), last_segment("octet_length(content)"))
    size = col("segment_bytes")

    def split_content(content: Column) -> Column:
        return transform(
            indices, lambda index: substring(content, index * size + 1, size)
        )

    # Referencing the column inside the transform would copy the full payload once per segment.
    chunks = bind_once("content", split_content)
    return (
        spans.select("*", posexplode(chunks).alias("piece_no", "piece"))
        .withColumn("segment_no", expr("bigint(first_segment) + piece_no"))
        .withColumn("content", encrypt_segment("piece", "data_key"))
        .drop("piece", "piece_no", "data_key")
    )


def join_segments_in_parts(
    plan: DataFrame,
    segments: DataFrame,
    *extra_cols: str,
    wanted: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Join a materialized plan's ``READY`` objects to their segments, yielding the result in parts.

    Duplicate, orphaned and out-of-range segments are dropped. Each segment gets its object's
    ``ENVELOPE_COLUMNS`` and ``extra_cols``. ``wanted`` restricts the result to the segments it
    lists and adds its other columns. Segments are selected without reading any content.
    """
    ready_df = plan.where("status = 'READY'").select(
        "version_id", *ENVELOPE_COLUMNS, *extra_cols
    )
    indexed_df = with_row_id(segments)
    deduped_df = indexed_df.groupBy(SEGMENT_ID_COLUMNS).agg(
        F.min("place").alias("place")
    )
    if wanted is not None:
        deduped_df = deduped_df.join(wanted, SEGMENT_ID_COLUMNS)
    lookup_df = deduped_df.join(Lookup.measured(ready_df).join_side, "version_id")
    lookup_df = lookup_df.where(col("segment_no").between(0, last_segment()))
    return broadcast_join_in_parts(
        indexed_df, lookup_df, "inner", on=[*SEGMENT_ID_COLUMNS, "place"]
    )


def unwrap_with_keyring(ring: Keyring, wrapped_key_col: str, role: str) -> Column:
    """Unwrap the data key in ``wrapped_key_col`` with the keyring entry for ``role``."""
    label_col, version_col, _ = key_columns(role)
    return crypto.unwrap(
        wrapped_key_col, label_col, version_col, lookup_secret(ring, role)
    )


def open_segments(segments: DataFrame, ring: Keyring) -> DataFrame:
    """Decrypt segments, adding ``plain_offset``, ``is_last`` and, if valid, ``plaintext``."""
    data_key = unwrap_with_keyring(ring, "wrapped_key", "kek")
    expected_bytes = "least(segment_bytes, content_length - segment_no * segment_bytes)"
    plaintext = crypto.decrypt("content", data_key, _segment_aad())
    decrypted_df = with_column_once(segments, "plaintext", plaintext)
    return decrypted_df.withColumns(
        {
            "plaintext": expr(
                f"if(octet_length(plaintext) = {expected_bytes}, plaintext, NULL)"
            ),
            "plain_offset": expr("segment_no * segment_bytes"),
            "is_last": col("segment_no") == last_segment(),
        }
    )


def check_segments(plan: DataFrame, segments: DataFrame, ring: Keyring) -> DataFrame:
    """Verify ``READY`` objects, setting ``SEGMENT_MISSING`` or ``SEGMENT_CHANGED`` on failure."""
    counts_df = union_parts(
        open_segments(part, ring)
        .groupBy("version_id")
        .agg(count("content").alias("present"), count("plaintext").alias("sound"))
        for part in join_segments_in_parts(plan, segments)
    )
    totals_df = (
        counts_df.groupBy("version_id").sum("present", "sound").toDF(*counts_df.columns)
    )
    status = finalize_status(
        SEGMENT_MISSING="coalesce(present, 0) <= last",
        SEGMENT_CHANGED="sound <= last",
        READY="true",
    )
    joined_df = plan.join(totals_df, "version_id", "left").withColumn(
        "last", last_segment()
    )
    return joined_df.withColumn("status", status).select(plan.columns)


def _segment_aad() -> Column:
    return crypto.segment_aad("segment_no", col("segment_no") == last_segment())
