"""Re-encrypt objects whose keys are exposed: leaked keyring keys and ARN-derived keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.descriptors import (
    canonical_descriptor,
    descriptor_text,
    metadata_with_descriptor,
    target_label,
)
from lakeseal.functions.key_material import derive_arn_key
from lakeseal.functions.status import first_matching_status, if_ok
from lakeseal.jobs.results import write_copies
from lakeseal.operators.copies import rotation_outcomes
from lakeseal.operators.envelope import reencrypt_payloads
from lakeseal.operators.keys import (
    with_descriptor,
    with_effective_key_name,
    with_secret,
)
from lakeseal.schemas import OBJECT_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring, get_secret
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def replace_key(
    objects: DataFrame,
    keyring: Keyring,
    leaked_label: str,
    leaked_version: str,
    label: str,
    version: str,
    output_dir: str,
) -> Run:
    """Re-encrypt in place every object that uses a leaked key or any key with the same secret.

    The run's ``objects`` table is the whole store, rewritten in one pass without a shuffle. The
    extra ``replacement`` column records the outcome for each affected row. Objects that could not
    be re-encrypted are left unchanged and listed in ``still_exposed``.
    """
    with_key_ids = with_descriptor(objects, "old").withColumns(
        {
            "new_label": target_label(lit(label), "old_label"),
            "new_version": lit(version),
            "leaked_secret": get_secret(keyring, leaked_label, leaked_version),
            "before": struct(*OBJECT_COLUMNS),
        }
    )
    status = first_matching_status(
        UNAFFECTED="(old_secret = leaked_secret) IS NOT TRUE",
        NO_SAFE_KEY="new_secret IS NULL OR new_secret = leaked_secret",
        otherwise="READY",
    )
    plan = with_secret(
        with_secret(with_key_ids, keyring, "old"), keyring, "new"
    ).withColumn("status", status)

    descriptor = canonical_descriptor("new_label", "new_version")
    updates = {name: col(name) for name in ("content", "wrapped_key", "size")}
    updates["user_metadata"] = metadata_with_descriptor(descriptor)
    columns = {name: col(f"before.{name}") for name in OBJECT_COLUMNS}
    columns |= {
        name: coalesce(if_ok(value), columns[name]) for name, value in updates.items()
    }
    replacement = struct(
        "old_label", "old_version", "new_label", "status", "plain_sha256"
    )
    columns["replacement"] = when(expr("status != 'UNAFFECTED'"), replacement)
    updated_objects = reencrypt_payloads(plan).withColumns(columns).select(*columns)

    with new_run(objects.sparkSession, output_dir) as run:
        run.write("objects", updated_objects)
        run.write("still_exposed", _read_replacements(run).where("status != 'OK'"))
    return run


def _read_replacements(run: Run) -> DataFrame:
    affected = run.read("objects").where("replacement.status IS NOT NULL")
    return affected.select(*OBJECT_ID_COLUMNS, "replacement.*")


def migrate_to_ring_keys(objects: DataFrame, keyring: Keyring, output_dir: str) -> Run:
    """Write copies of loader objects, re-encrypted with the keyring keys of the same label."""
    with_key_ids = with_effective_key_name(
        with_descriptor(objects.where("wrapped_key IS NOT NULL"))
    )
    loader_objects = with_key_ids.where("is_loader_object").selectExpr(
        *OBJECT_COLUMNS,
        "own_label AS old_label",
        "own_version AS old_version",
        "own_label AS new_label",
        "own_version AS new_version",
    )
    status = first_matching_status(
        BAD_ARN="old_secret IS NULL",
        MISSING_NEW_KEY="new_secret IS NULL",
        otherwise="READY",
    )
    plan = (
        with_secret(loader_objects, keyring, "new")
        .withColumn("old_secret", derive_arn_key("sse_kms_key_id"))
        .withColumn("status", status)
    )
    with new_run(objects.sparkSession, output_dir) as run:
        write_copies(run, rotation_outcomes(plan))
    return run


def replace_leaked_key(
    spark: SparkSession,
    data_dir: str,
    *,
    leaked_label: str = "kek_billing",
    leaked_version: str = "v1",
    label: str = "next",
    version: str = "v4",
) -> DataFrame:
    """Re-encrypt all objects that use a leaked key and return the status of each."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "key-replacement")
    run = replace_key(
        tables.objects,
        tables.ring,
        leaked_label,
        leaked_version,
        label,
        version,
        output_dir,
    )
    return _read_replacements(run)


def migrate_loader_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate objects from ARN-derived keys to keyring keys and return per-object status."""
    tables = Tables(spark, data_dir)
    run = migrate_to_ring_keys(
        tables.objects, tables.ring, create_scratch_folder(spark, "migration")
    )
    return run.read("copies", "failures").select(
        "bucket",
        col("source_key").alias("object_key"),
        col("new_label").alias("kek_label"),
        col("new_version").alias("kek_version"),
        "status",
        if_ok(col("object_key")).alias("dest_key"),
        if_ok(descriptor_text()).alias("key_descriptor"),
        "plain_sha256",
    )
