"""Merge a batch of upserts and deletes into an object table."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.common import digest
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.keys import with_descriptor
from lakeseal.operators.marks import (
    broadcast_join_in_parts,
    with_row_id,
    exclude_objects,
)
from lakeseal.operators.versions import VERSION_ORDER, latest_versions
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def merge_changes(objects: DataFrame, changes: DataFrame, output_dir: str) -> Run:
    """Merge ``changes`` into ``objects``, keeping the latest version of each object.

    Writes the resulting store to ``objects`` and the effective changes to ``applied``. Computing
    those changes and deduplicating upserts does not read payloads. The merge is idempotent.
    """
    version_keys = [*OBJECT_ID_COLUMNS, "version_id"]
    upserts = with_row_id(changes).where("NOT is_delete_marker")
    with new_run(objects.sparkSession, output_dir) as run:
        applied = run.write("applied", _effective_changes(objects, changes))
        deduplicated_ids = (
            upserts.join(applied, version_keys)
            .groupBy(version_keys)
            .agg(F.min("place").alias("place"))
        )
        upsert_parts = broadcast_join_in_parts(
            upserts, deduplicated_ids, "inner", on=deduplicated_ids.columns
        )
        for part in chain(exclude_objects(objects, applied), upsert_parts):
            run.write("objects", part.select(OBJECT_COLUMNS))
    return run


def add_objects(objects: DataFrame, upserts: DataFrame, output_dir: str) -> Run:
    """Upsert an object table, such as a job's ``copies``, into the store."""
    return merge_changes(
        objects, upserts.withColumn("is_delete_marker", lit(False)), output_dir
    )


def _effective_changes(objects: DataFrame, changes: DataFrame) -> DataFrame:
    version_order = struct(*VERSION_ORDER)
    stored_versions = objects.select(
        *OBJECT_ID_COLUMNS, version_order.alias("stored_order")
    )
    is_insert = col("stored_order").isNull() & ~col("is_delete_marker")
    change_type = first_matching_status(
        DELETED="is_delete_marker",
        INSERTED="stored_order IS NULL",
        otherwise="REPLACED",
    )
    return (
        latest_versions(changes)
        .join(stored_versions, OBJECT_ID_COLUMNS, "left")
        .where(is_insert | (version_order > col("stored_order")))
        .select(*OBJECT_ID_COLUMNS, "version_id", change_type.alias("origin"))
    )


def merge_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the store and list the result with each object's ``origin``."""
    tables = Tables(spark, data_dir)
    run = merge_changes(
        tables.objects, tables.changes, create_scratch_folder(spark, "merge")
    )
    version_columns = ["version_id", "last_modified", "size"]
    return (
        with_descriptor(run.read("objects"))
        .withColumn("content_sha256", digest("content"))
        .join(run.read("applied").drop("version_id"), OBJECT_ID_COLUMNS, "left")
        .fillna("KEPT", "origin")
        .select(
            *OBJECT_ID_COLUMNS,
            "origin",
            *version_columns,
            *KEY_ID_COLUMNS,
            "content_sha256"
        )
    )
