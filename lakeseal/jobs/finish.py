"""Finalize a rotation or load: verify each copy against its source, then delete the source.

Sources and copies are decrypted in one scan, and only digests are shuffled for comparison.
Decisions are persisted before they are applied, and the resulting store is written as a new table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, first, struct, when

from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.common import digest
from lakeseal.functions.descriptors import target_label
from lakeseal.functions.names import (
    LOADED_PREFIX,
    ROTATED_PREFIX,
    destination_key,
    is_under,
    source_key,
)
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.envelope import open_objects
from lakeseal.operators.keys import with_descriptor
from lakeseal.operators.marks import (
    union_parts,
    broadcast_join_in_parts,
    exclude_objects,
)
from lakeseal.operators.selection import filter_exclude, with_winning_rule
from lakeseal.plans.load import needs_load
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables


def verify_copies(
    objects: DataFrame, manifest: Manifest, keyring: Keyring
) -> DataFrame:
    """Return a ``verdict`` for each rotated copy: ``VERIFIED`` or the first failed check.

    Copies are first matched to their sources by object key, so no other objects are decrypted.
    """
    pair_keys = explode(array("object_key", source_key(ROTATED_PREFIX))).alias(
        "object_key"
    )
    object_ids = objects.where(is_under(ROTATED_PREFIX)).select("bucket", pair_keys)
    comparison_fields = struct(
        digest("plaintext").alias("sha256"),
        expr("nvl2(kek_label, array(kek_label, kek_version), NULL)").alias("key"),
        array(target_label("rule_label", "kek_label"), "rule_version").alias("target"),
        array("content_md5", "sse_kms_key_id").alias("attributes"),
    )
    verdict = first_matching_status(
        ORPHAN="source IS NULL",
        COPY_UNREADABLE="copy.sha256 IS NULL",
        SOURCE_UNREADABLE="source.sha256 IS NULL",
        CONTENT_DIFFERS="copy.sha256 != source.sha256",
        WRONG_KEY="copy.key IS DISTINCT FROM source.target",
        ATTRIBUTES_DIFFER="copy.attributes IS DISTINCT FROM source.attributes",
        otherwise="VERIFIED",
    )
    parts = broadcast_join_in_parts(objects, object_ids, "inner")
    parts_with_rules = (
        with_winning_rule(part, manifest, keep_unselected=True) for part in parts
    )
    comparison_parts = (
        open_objects(part, keyring).select(
            *OBJECT_ID_COLUMNS, comparison_fields.alias("facts")
        )
        for part in parts_with_rules
    )
    pairs = _pair_sources_with_copies(union_parts(comparison_parts), ROTATED_PREFIX)
    return pairs.where("copy IS NOT NULL").select(
        "bucket",
        destination_key(ROTATED_PREFIX).alias("copy_key"),
        col("object_key").alias("source_key"),
        verdict.alias("verdict"),
        col("copy.sha256").alias("copy_sha256"),
        col("source.sha256").alias("source_sha256"),
    )


def promote(
    objects: DataFrame, manifest: Manifest, keyring: Keyring, output_dir: str
) -> Run:
    """Replace each source with its copy if the plaintext matches and the copy uses the target key.

    Writes the resulting store to ``objects`` and the verification results to ``verdicts``.
    """
    with new_run(objects.sparkSession, output_dir) as run:
        run.write("verdicts", verify_copies(objects, manifest, keyring))
        pair_keys = "explode(array(source_key, copy_key)) AS object_key"
        affected_ids = _read_promotable_copies(run).selectExpr(
            "bucket", pair_keys, "true AS concerned"
        )
        for part in broadcast_join_in_parts(objects, affected_ids):
            updated_objects = (
                part.withColumn("source_key", source_key(ROTATED_PREFIX))
                .where("concerned IS NULL OR object_key != source_key")
                .withColumn("object_key", expr("if(concerned, source_key, object_key)"))
            )
            run.write("objects", updated_objects.select(OBJECT_COLUMNS))
    return run


def purge_plaintext(objects: DataFrame, keyring: Keyring, output_dir: str) -> Run:
    """Delete each plaintext object whose loaded copy decrypts to identical content.

    Writes the resulting store to ``objects`` and records each plaintext object in either
    ``deletions`` or ``retained``.
    """
    decrypted = open_objects(
        objects.where(needs_load() | is_under(LOADED_PREFIX)), keyring
    )
    plaintext = when(needs_load(), col("content")).otherwise(col("plaintext"))
    comparison_fields = struct("version_id", "size", digest(plaintext).alias("sha256"))
    action = first_matching_status(
        KEPT_NO_COPY="copy IS NULL",
        KEPT_UNREADABLE="source.sha256 IS NULL",
        KEPT_BAD_COPY="copy.sha256 IS NULL",
        KEPT_DIFFERENT="copy.sha256 != source.sha256",
        otherwise="DELETED",
    )
    pairs = _pair_sources_with_copies(
        decrypted.withColumn("facts", comparison_fields), LOADED_PREFIX
    )
    actions = filter_exclude(pairs.where("source IS NOT NULL"), LOADED_PREFIX).select(
        *OBJECT_ID_COLUMNS,
        action.alias("action"),
        col("copy.version_id").alias("copy_version_id"),
        when(action == "DELETED", col("source.size")).otherwise(0).alias("freed_bytes"),
    )
    with new_run(objects.sparkSession, output_dir) as run:
        run.write_split(actions, deletions="action = 'DELETED'", otherwise="retained")
        for part in exclude_objects(objects, run.read("deletions")):
            run.write("objects", part.select(OBJECT_COLUMNS))
    return run


def _pair_sources_with_copies(objects: DataFrame, prefix: str) -> DataFrame:
    """Return each object's ``facts`` as ``source`` and its copy's ``facts`` as ``copy``.

    Either may be null. A copy appears twice because it can also be the source of another copy.
    """
    stack_expr = "stack(2, object_key, facts, NULL, copy_of, NULL, facts) AS (object_key, source, copy)"
    copy_of = when(is_under(prefix), source_key(prefix))
    return (
        objects.withColumn("copy_of", copy_of)
        .selectExpr("bucket", stack_expr)
        .where("object_key IS NOT NULL")
        .groupBy(OBJECT_ID_COLUMNS)
        .agg(
            *(first(side, ignorenulls=True).alias(side) for side in ("source", "copy"))
        )
    )


def _read_promotable_copies(run: Run) -> DataFrame:
    return run.read("verdicts").where("verdict IN ('VERIFIED', 'ATTRIBUTES_DIFFER')")


def verify_rotated_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every rotated copy in the store against its source before anything is deleted."""
    tables = Tables(spark, data_dir)
    return verify_copies(tables.objects, tables.rotation_manifest, tables.ring)


def promote_rotated_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace source objects with their verified copies and list the resulting store."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "promotion")
    run = promote(tables.objects, tables.rotation_manifest, tables.ring, output_dir)
    promotions = _read_promotable_copies(run).selectExpr(
        "bucket", "source_key AS object_key", "verdict"
    )
    return (
        with_descriptor(run.read("objects"))
        .withColumn("content_sha256", digest("content"))
        .join(promotions, OBJECT_ID_COLUMNS, "left")
        .withColumn("promoted", expr("verdict IS NOT NULL"))
        .select(
            *OBJECT_ID_COLUMNS,
            "promoted",
            "version_id",
            "size",
            *KEY_ID_COLUMNS,
            "content_sha256",
        )
    )


def purge_loaded_plaintext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete plaintext objects with a verified encrypted copy and return per-object actions."""
    tables = Tables(spark, data_dir)
    run = purge_plaintext(
        tables.objects, tables.ring, create_scratch_folder(spark, "purge")
    )
    return run.read("deletions", "retained")
