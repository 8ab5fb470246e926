"""End-to-end round trip: load, rotate and decrypt, with each job reading the previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.names import LOADED_PREFIX, ROTATED_PREFIX, source_key
from lakeseal.jobs.decrypt import decrypt
from lakeseal.jobs.results import write_copies
from lakeseal.operators.copies import load_outcomes, rotation_outcomes
from lakeseal.plans.load import plan_load
from lakeseal.plans.rotation import plan_rotation
from lakeseal.schemas import OBJECT_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest, rotation_rule_per_bucket
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def rehearse_lifecycle(
    objects: DataFrame,
    manifest: Manifest,
    keyring: Keyring,
    label: str,
    version: str,
    output_dir: str,
) -> DataFrame:
    """Load using ``manifest``, rotate all copies to ``label`` and ``version``, then decrypt them.

    Returns the final status of each loadable object. Each object lands in exactly one failure
    table or in the plaintext table, so the result is their union and needs no join.
    """
    load_run = _write_outcomes(
        load_outcomes(plan_load(objects, manifest, keyring)), f"{output_dir}/loaded"
    )
    rotation_manifest = rotation_rule_per_bucket(
        manifest.rules, LOADED_PREFIX, label, version
    )
    plan = plan_rotation(_read_copies(load_run), rotation_manifest, keyring)
    rotation_run = _write_outcomes(rotation_outcomes(plan), f"{output_dir}/rotated")
    decrypt_run = decrypt(
        _read_copies(rotation_run), keyring, f"{output_dir}/decrypted"
    )

    final_prefix = ROTATED_PREFIX + LOADED_PREFIX
    failures = (
        _read_failures(load_run, LOADED_PREFIX, "LOAD_FAILED")
        .union(_read_failures(rotation_run, final_prefix, "ROTATE_FAILED"))
        .union(_read_failures(decrypt_run, final_prefix, "DECRYPT_FAILED"))
    )
    successes = decrypt_run.read("plaintext").select(
        "bucket",
        source_key(final_prefix).alias("object_key"),
        "status",
        col("object_key").alias("final_key"),
        col("kek_label").alias("final_label"),
        "content_length",
        "plain_sha256",
    )
    return successes.unionByName(failures, allowMissingColumns=True)


def _write_outcomes(outcomes: DataFrame, output_dir: str) -> Run:
    with new_run(outcomes.sparkSession, output_dir) as run:
        write_copies(run, outcomes)
    return run


def _read_copies(run: Run) -> DataFrame:
    return run.read("copies").select(OBJECT_COLUMNS)


def _read_failures(run: Run, prefix: str, status: str) -> DataFrame:
    original_key = source_key(prefix).alias("object_key")
    return run.read("failures").select(
        "bucket", original_key, lit(status).alias("status")
    )


def load_rotate_decrypt(
    spark: SparkSession, data_dir: str, *, label: str = "next", version: str = "v3"
) -> DataFrame:
    """Encrypt, rotate and decrypt the loadable objects to show that their content round-trips."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "lifecycle")
    return rehearse_lifecycle(
        tables.objects, tables.load_manifest, tables.ring, label, version, output_dir
    )
