"""Metadata-only key rotation: rewrap each object's data key without re-encrypting its payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakeseal.execution import with_column_once
from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions import crypto
from lakeseal.functions.descriptors import canonical_descriptor
from lakeseal.functions.status import if_ok, if_ready, finalize_status
from lakeseal.operators.envelope import envelope_id, unwrap_data_key
from lakeseal.operators.keys import key_columns
from lakeseal.plans.rotation import plan_rotation
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def with_rewrapped_key(plan: DataFrame) -> DataFrame:
    """Finalize a rotation plan's status and add ``key_descriptor`` and ``new_wrapped_key``.

    Both columns are populated only for ``OK`` rows.
    """
    unwrapped = with_column_once(plan, "data_key", if_ready(unwrap_data_key("old")))
    return unwrapped.withColumn(
        "status", finalize_status(UNWRAP_FAILED="data_key IS NULL")
    ).withColumns(
        {
            "key_descriptor": if_ok(canonical_descriptor("new_label", "new_version")),
            "new_wrapped_key": crypto.wrap("data_key", *key_columns("new")),
        }
    )


def rewrap(
    objects: DataFrame, manifest: Manifest, keyring: Keyring, output_dir: str
) -> Run:
    """Write each selected object's new descriptor and wrapped key to ``metadata_updates``.

    This allows an old key to be retired with only a metadata scan. It does not remediate a leak,
    since anyone who had the old key may have retained the data keys.
    """
    updates = with_rewrapped_key(plan_rotation(objects, manifest, keyring)).select(
        *OBJECT_ID_COLUMNS,
        envelope_id(),
        "new_label",
        expr("nvl2(new_label, new_version, NULL) AS new_version"),
        "status",
        "key_descriptor",
        col("new_wrapped_key").alias("wrapped_key"),
    )
    with new_run(objects.sparkSession, output_dir) as run:
        run.write_split(updates, metadata_updates="status = 'OK'", otherwise="failures")
    return run


def rewrap_data_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrap the selected objects' data keys with their new keys, leaving payloads unchanged."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "rewrap")
    run = rewrap(tables.objects, tables.rotation_manifest, tables.ring, output_dir)
    return run.read("metadata_updates", "failures").drop("envelope_id")
