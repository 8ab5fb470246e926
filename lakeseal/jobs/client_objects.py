"""Jobs for objects written by the storage vendor's encryption client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, map_filter, when

from lakeseal.execution import repartition_small_scan
from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.descriptors import (
    canonical_descriptor,
    metadata_entry,
    metadata_with_descriptor,
)
from lakeseal.functions.status import first_matching_status, if_ok, finalize_status
from lakeseal.jobs.results import publish_outcomes
from lakeseal.operators.client_envelope import (
    ENVELOPE_ENTRIES,
    LENGTH_ENTRY,
    client_format,
    client_rotation_outcomes,
    with_client_plaintext,
)
from lakeseal.operators.envelope import seal_plaintext
from lakeseal.operators.keys import with_effective_key, with_secret
from lakeseal.plans.rotation import KEY_CHANGE, plan_rotation
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def rotate_client_objects(
    objects: DataFrame, manifest: Manifest, keyring: Keyring, output_dir: str
) -> Run:
    """Rotate the selected objects' keys, writing copies in a client-compatible format."""
    outcomes = client_rotation_outcomes(plan_rotation(objects, manifest, keyring))
    return publish_outcomes(outcomes, manifest, output_dir)


def import_client_objects(
    objects: DataFrame,
    keyring: Keyring,
    output_dir: str,
    formats: tuple[str, ...] = ("V1", "V2"),
) -> Run:
    """Re-encrypt objects in ``formats`` with keyring keys, writing ``objects`` and ``failures``.

    The new envelope authenticates whatever plaintext it is given, so an object is rejected as
    ``CLAIM_WRONG`` if its plaintext does not match the recorded length or MD5. ``proven`` is false
    if the source had neither an authentication tag nor an MD5.
    """
    is_supported = coalesce(client_format().isin(*formats), lit(False))
    # A placeholder wrapped key marks supported objects as encrypted, so that key resolution can
    # detect loader objects among them.
    with_keys = with_effective_key(
        objects.withColumn("wrapped_key", when(is_supported, lit(b""))), keyring
    )
    with_target_ids = with_keys.selectExpr(
        "*", "own_label AS new_label", "own_version AS new_version"
    )
    plan_status = first_matching_status(
        UNSUPPORTED_FORMAT="wrapped_key IS NULL",
        NO_KEY="own_secret IS NULL",
        MISSING_NEW_KEY="new_secret IS NULL",
        otherwise="READY",
    )
    final_status = finalize_status(
        READ_FAILED="content IS NULL",
        DECRYPT_FAILED="plaintext IS NULL",
        CLAIM_WRONG="length != string(octet_length(plaintext))"
        " OR content_md5 != base64(unhex(md5(plaintext)))",
    )
    non_envelope_metadata = map_filter(
        "user_metadata", lambda name, _: ~name.isin(*ENVELOPE_ENTRIES)
    )
    descriptor = canonical_descriptor("new_label", "new_version")
    decrypted = (
        with_client_plaintext(
            with_secret(with_target_ids, keyring, "new").withColumn(
                "status", plan_status
            ),
            "own",
        )
        .withColumns(
            {
                "length": metadata_entry(LENGTH_ENTRY),
                "user_metadata": non_envelope_metadata,
            }
        )
        .withColumns(
            {
                "status": final_status,
                "user_metadata": metadata_with_descriptor(descriptor),
            }
        )
        .withColumn("plaintext", if_ok("plaintext"))
    )
    outcomes = seal_plaintext(decrypted).select(
        *OBJECT_COLUMNS,
        col("new_label").alias("kek_label"),
        col("new_version").alias("kek_version"),
        "status",
        if_ok(expr("format != 'V1' OR content_md5 IS NOT NULL")).alias("proven"),
        "plain_sha256",
    )
    with new_run(objects.sparkSession, output_dir) as run:
        run.write_split(outcomes, objects="status = 'OK'", otherwise="failures")
    return run


def rotate_client_library_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate client-encrypted objects, preserving their formats, and return per-object status."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "client-rotation")
    rotation_args = tables.rotation_manifest, tables.ring
    run = rotate_client_objects(tables.client_objects, *rotation_args, output_dir)
    return run.read("status").select(
        *OBJECT_ID_COLUMNS,
        "rule_id",
        "dest_key",
        *KEY_CHANGE,
        "status",
        "content_length",
        "plain_sha256",
    )


def import_client_library_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert client-encrypted objects to the authenticated format, rejecting corrupt ones."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "client-import")
    run = import_client_objects(
        repartition_small_scan(tables.client_objects), tables.ring, output_dir
    )
    outcome_columns = ["status", "proven", "plain_sha256", "content", "wrapped_key"]
    return run.read("objects", "failures").select(
        *OBJECT_ID_COLUMNS, *KEY_ID_COLUMNS, *outcome_columns
    )
