"""Convert a plan into *outcomes*: one row per planned object, holding its copy if the status is ``OK``.

Each outcome has the object table columns describing the copy, plus ``status``, the plan's own
columns, and ``source_*`` columns describing the source object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    map_concat,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lakeseal.functions.common import utc_now
from lakeseal.functions.descriptors import (
    DESCRIPTOR_ENTRY,
    LOWER_LABEL,
    LOWER_VERSION,
    canonical_descriptor,
    metadata_entry,
)
from lakeseal.functions.names import (
    LOADED_PREFIX,
    ROTATED_PREFIX,
    destination_key,
    is_under,
    source_key,
)
from lakeseal.operators.envelope import encrypt_payloads, reencrypt_payloads
from lakeseal.operators.keys import with_descriptor
from lakeseal.schemas import OBJECT_COLUMNS, OBJECT_ID_COLUMNS

COPY_CONTENT_TYPE = "application/octet-stream"

# Predicate on a plan joined to a copy listing: true if the existing copy is up to date.
COPY_IS_CURRENT = "copy_label = new_label AND copy_version = new_version AND copy_modified > last_modified"


def descriptor_metadata() -> Column:
    """Build user metadata that identifies the ``new`` key by its canonical descriptor."""
    return create_map(
        lit(DESCRIPTOR_ENTRY), canonical_descriptor("new_label", "new_version")
    )


def loader_metadata() -> Column:
    """Build user metadata with separate entries for the ``new`` key's label and version."""
    return create_map(lit(LOWER_LABEL), "new_label", lit(LOWER_VERSION), "new_version")


def as_rotated_copies(plan: DataFrame) -> DataFrame:
    """Assign each object the destination key and metadata of its rotated copy.

    ``content_md5`` and ``sse_kms_key_id`` are preserved; the source's user metadata is not.
    """
    return _as_copies(plan, ROTATED_PREFIX, user_metadata=descriptor_metadata())


def as_loaded_copies(plan: DataFrame, rotatable: bool = True) -> DataFrame:
    """Assign each object the destination key and metadata of its loaded copy.

    A ``rotatable`` copy includes a descriptor so later jobs can look up its key in the key ring.
    """
    metadata = loader_metadata()
    if rotatable:
        metadata = map_concat(metadata, descriptor_metadata())
    return _as_copies(
        plan,
        LOADED_PREFIX,
        user_metadata=metadata,
        content_md5=lit(None).cast("string"),
        sse_kms_key_id=col("key_arn"),
    ).drop("key_arn")


def rotation_outcomes(plan: DataFrame) -> DataFrame:
    """Re-encrypt the objects in a rotation plan and return their outcomes."""
    return reencrypt_payloads(as_rotated_copies(plan))


def load_outcomes(plan: DataFrame, rotatable: bool = True) -> DataFrame:
    """Encrypt the objects in a load plan and return their outcomes."""
    return encrypt_payloads(as_loaded_copies(plan, rotatable))


def get_status_columns(outcomes: DataFrame) -> list[str]:
    """Return the outcome columns that are still needed after the copy is written."""
    retained_columns = ("bucket", "object_key", "content_length", "sse_kms_key_id")
    return [
        name
        for name in outcomes.columns
        if name in retained_columns or name not in OBJECT_COLUMNS
    ]


def to_status_rows(outcomes: DataFrame) -> DataFrame:
    """Return outcomes without payloads, keyed by source, with the copy's key as ``dest_key``."""
    status_df = outcomes.select(get_status_columns(outcomes))
    return status_df.withColumnsRenamed(
        {"object_key": "dest_key", "source_key": "object_key"}
    )


def copies_by_source(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the copies under a staging prefix, keyed by their source's ``object_key``."""
    return objects.where(is_under(prefix)).withColumn("object_key", source_key(prefix))


def list_rotated_copies(objects: DataFrame) -> DataFrame:
    """List each rotated copy's descriptor label, version and modification time, keyed by source."""
    return _list_copies(
        with_descriptor(copies_by_source(objects, ROTATED_PREFIX), "copy")
    )


def list_loaded_copies(objects: DataFrame) -> DataFrame:
    """List each loaded copy's key label (if encrypted), version and modification time by source."""
    key_columns = {
        "copy_label": when(col("wrapped_key").isNotNull(), metadata_entry(LOWER_LABEL)),
        "copy_version": metadata_entry(LOWER_VERSION),
    }
    return _list_copies(
        copies_by_source(objects, LOADED_PREFIX).withColumns(key_columns)
    )


def _list_copies(copies: DataFrame) -> DataFrame:
    copy_exprs = [
        "copy_label",
        "copy_version",
        "last_modified AS copy_modified",
        "true AS had_copy",
    ]
    return copies.selectExpr(*OBJECT_ID_COLUMNS, *copy_exprs)


def _as_copies(plan: DataFrame, prefix: str, **attributes: Column) -> DataFrame:
    now = utc_now()
    return plan.withColumns(
        {
            "source_key": col("object_key"),
            "source_version_id": col("version_id"),
            "source_modified": col("last_modified"),
            "source_size": col("size"),
            "object_key": destination_key(prefix),
            "version_id": shiftrightunsigned(xxhash64("bucket", "object_key", now), 1),
            "last_modified": now,
            "content_type": lit(COPY_CONTENT_TYPE),
            **attributes,
        }
    )
