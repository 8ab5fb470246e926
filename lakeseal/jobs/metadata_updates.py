"""Rewrite the store with updated descriptors and wrapped keys. Payloads are copied unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, nvl2

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.common import digest
from lakeseal.functions.descriptors import metadata_with_descriptor
from lakeseal.jobs.rewrap import with_rewrapped_key
from lakeseal.operators.envelope import envelope_id, open_objects
from lakeseal.operators.marks import broadcast_join_in_parts
from lakeseal.plans.rotation import plan_rotation
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def apply_updates(objects: DataFrame, updates: DataFrame, output_dir: str) -> Run:
    """Apply descriptor and optional wrapped key updates, and write the store to ``objects``.

    An update only applies to the envelope it was computed from. Otherwise, an object that has
    since been overwritten or re-encrypted would get a stale key that cannot decrypt its payload.
    """
    join_keys = [*OBJECT_ID_COLUMNS, "envelope_id"]
    wrapped_key_expr = (
        "wrapped_key" if "wrapped_key" in updates.columns else "binary(NULL)"
    )
    changes = updates.selectExpr(
        *join_keys, "key_descriptor", f"{wrapped_key_expr} AS new_wrapped_key"
    )
    with new_run(objects.sparkSession, output_dir) as run:
        for part in broadcast_join_in_parts(
            objects.select("*", envelope_id()), changes, on=join_keys
        ):
            run.write("objects", _apply_update_columns(part))
    return run


def rewrap_store(
    objects: DataFrame, manifest: Manifest, keyring: Keyring, output_dir: str
) -> Run:
    """Rewrap the selected data keys and write the store to ``objects`` in a single scan.

    ``failures`` lists the selected objects that still use their old key, with the reason.
    """
    rewrapped = with_rewrapped_key(
        plan_rotation(objects, manifest, keyring, keep_unselected=True)
    )
    failures = rewrapped.where("status NOT IN ('OK', 'UNSELECTED')").select(
        *OBJECT_ID_COLUMNS, "status"
    )
    with new_run(objects.sparkSession, output_dir) as run:
        run.write_all(objects=_apply_update_columns(rewrapped), failures=failures)
    return run


def _apply_update_columns(df: DataFrame) -> DataFrame:
    metadata = metadata_with_descriptor("key_descriptor")
    updated_columns = {
        "user_metadata": nvl2("key_descriptor", metadata, "user_metadata"),
        "wrapped_key": coalesce("new_wrapped_key", "wrapped_key"),
    }
    return df.withColumns(updated_columns).select(OBJECT_COLUMNS)


def apply_rewrapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with keys rewrapped per the manifest, then decrypt and hash each object."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "rewrap")
    run = rewrap_store(
        tables.objects, tables.rotation_manifest, tables.ring, output_dir
    )
    return open_objects(run.read("objects"), tables.ring).select(
        *OBJECT_ID_COLUMNS, *KEY_ID_COLUMNS, digest("plaintext").alias("plain_sha256")
    )
