"""Resume a partially completed rotation or load.

The run's ``copies`` table is the full set: the store's existing copies with the new ones upserted.
``failures`` lists the objects to retry, and ``skipped`` lists those whose copy was up to date.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.names import LOADED_PREFIX, ROTATED_PREFIX, is_under
from lakeseal.operators.copies import (
    COPY_IS_CURRENT,
    load_outcomes,
    list_loaded_copies,
    list_rotated_copies,
    rotation_outcomes,
)
from lakeseal.operators.marks import broadcast_join_in_parts, exclude_objects
from lakeseal.operators.selection import with_winning_rule
from lakeseal.plans.load import needs_load, plan_load, with_load_key
from lakeseal.plans.rotation import plan_rotation, with_rotation_keys
from lakeseal.schemas import OBJECT_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def resume_rotation(
    objects: DataFrame, manifest: Manifest, keyring: Keyring, output_dir: str
) -> Run:
    """Rotate only the objects that have no newer copy encrypted with their target key."""
    sources_with_copies = with_winning_rule(objects, manifest).join(
        list_rotated_copies(objects), OBJECT_ID_COLUMNS
    )
    parts = _with_copy_state(objects, with_rotation_keys(sources_with_copies))
    outcome_parts = (
        rotation_outcomes(_mark_skipped(plan_rotation(part, manifest, keyring)))
        for part in parts
    )
    return _merge_with_existing_copies(
        outcome_parts, objects.where(is_under(ROTATED_PREFIX)), output_dir
    )


def resume_load(
    objects: DataFrame, manifest: Manifest, keyring: Keyring, output_dir: str
) -> Run:
    """Encrypt only the plaintext objects that have no newer copy encrypted with their load key."""
    loadable = with_load_key(objects.where(needs_load()), manifest)
    sources_with_copies = loadable.join(list_loaded_copies(objects), OBJECT_ID_COLUMNS)
    parts = _with_copy_state(objects, sources_with_copies)
    outcome_parts = (
        load_outcomes(_mark_skipped(plan_load(part, manifest, keyring)))
        for part in parts
    )
    return _merge_with_existing_copies(
        outcome_parts, objects.where(is_under(LOADED_PREFIX)), output_dir
    )


def _with_copy_state(
    objects: DataFrame, sources_with_copies: DataFrame
) -> Iterator[DataFrame]:
    """Return the objects in parts, with ``had_copy`` and ``is_current`` flags added."""
    copy_states = sources_with_copies.selectExpr(
        *OBJECT_ID_COLUMNS, "had_copy", f"{COPY_IS_CURRENT} AS is_current"
    )
    return (
        part.fillna(False, "had_copy")
        for part in broadcast_join_in_parts(objects, copy_states)
    )


def _mark_skipped(plan: DataFrame) -> DataFrame:
    return plan.withColumn("status", expr("if(is_current, 'SKIPPED', status)")).drop(
        "is_current"
    )


def _merge_with_existing_copies(
    outcome_parts: Iterable[DataFrame], existing_copies: DataFrame, output_dir: str
) -> Run:
    with new_run(existing_copies.sparkSession, output_dir) as run:
        for part in outcome_parts:
            run.write_split(
                part,
                copies="status = 'OK'",
                skipped="status = 'SKIPPED'",
                otherwise="failures",
            )
        new_copies = run.read("copies")
        for part in exclude_objects(existing_copies, new_copies.where("had_copy")):
            unchanged_copies = part.select(OBJECT_COLUMNS)
            run.write(
                "copies",
                new_copies.limit(0).unionByName(
                    unchanged_copies, allowMissingColumns=True
                ),
            )
    return run


def _read_actions(run: Run, success_action: str) -> DataFrame:
    outcomes = run.read("copies", "skipped", "failures").where("status IS NOT NULL")
    return outcomes.selectExpr(
        "bucket",
        "source_key AS object_key",
        "rule_id",
        f"CASE status WHEN 'OK' THEN '{success_action}' WHEN 'SKIPPED' THEN status ELSE 'FAILED' END action",
        "status = 'OK' AND had_copy AS replaced_copy",
        "plain_sha256",
    )


def rotate_manifest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted rotation and report each object as skipped, rotated or failed."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "resumed-rotation")
    run = resume_rotation(
        tables.objects, tables.rotation_manifest, tables.ring, output_dir
    )
    return _read_actions(run, "ROTATED")


def bulk_encrypt_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load and report each object as skipped, encrypted or failed."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "resumed-load")
    run = resume_load(tables.objects, tables.load_manifest, tables.ring, output_dir)
    return _read_actions(run, "ENCRYPTED")
