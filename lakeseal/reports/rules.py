"""Reports on manifest rules: matches, coverage gaps, overrides and metadata loss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr

from lakeseal.functions.common import byte_count, count_where, total
from lakeseal.functions.descriptors import DESCRIPTOR_ENTRY
from lakeseal.functions.names import ROTATED_PREFIX, folder
from lakeseal.operators.copies import COPY_CONTENT_TYPE
from lakeseal.operators.counts import count_by_rule
from lakeseal.operators.envelope import decrypt_payloads
from lakeseal.operators.keys import with_descriptor
from lakeseal.operators.selection import (
    filter_exclude,
    join_matching_rules,
    filter_selected_objects,
    filter_unselected_objects,
    with_winning_rule,
)
from lakeseal.plans.rotation import plan_rotation
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables


def rule_matches(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Return all matching rule-object pairs. ``wins`` flags the rule that takes precedence."""
    selected = with_winning_rule(objects.select(OBJECT_ID_COLUMNS), manifest)
    return join_matching_rules(selected, manifest).selectExpr(
        "matching_rule_id AS rule_id",
        *OBJECT_ID_COLUMNS,
        "matching_rule_id = rule_id AS wins",
    )


def count_rule_overrides(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Count the objects for which each rule is overridden by each later rule."""
    selected = with_winning_rule(
        objects.select(*OBJECT_ID_COLUMNS, "size"), manifest
    ).selectExpr(
        *OBJECT_ID_COLUMNS,
        "size",
        "rule_id AS winning_rule_id",
        "array(rule_label, rule_version) AS winning_key",
    )
    is_effective = bool_or(expr("rule_id = winning_rule_id")).over(
        Window.partitionBy("rule_id")
    )
    return (
        join_matching_rules(
            selected, manifest, "array(kek_label, kek_version) AS rule_key"
        )
        .groupBy(col("matching_rule_id").alias("rule_id"), "winning_rule_id")
        .agg(
            count("*").alias("objects"),
            total("size").alias("bytes"),
            expr("any(rule_key != winning_key)").alias("other_key"),
        )
        .withColumn("fully_overridden", ~is_effective)
        .where("rule_id != winning_rule_id")
    )


def find_coverage_gaps(
    objects: DataFrame, rotation: Manifest, load: Manifest
) -> DataFrame:
    """Summarize the objects that no rule rotates or encrypts, by bucket and top-level folder.

    Encrypted objects are checked against ``rotation`` and unencrypted ones against ``load``.
    ``excluded`` counts those that match a rule's prefix but are filtered out by an exclude.
    """
    sources = filter_exclude(objects, ROTATED_PREFIX)
    not_rotated = _find_uncovered_objects(
        sources.where("wrapped_key IS NOT NULL"), rotation, "NOT_ROTATED"
    )
    not_encrypted = _find_uncovered_objects(
        sources.where("wrapped_key IS NULL"), load, "NOT_ENCRYPTED"
    )
    return (
        not_rotated.union(not_encrypted)
        .groupBy("bucket", folder("object_key", 1).alias("top_folder"), "gap")
        .agg(
            count("*").alias("objects"),
            total("size").alias("bytes"),
            count_where("excluded").alias("excluded"),
            F.min("object_key").alias("first_key"),
            F.min("last_modified").alias("oldest_write"),
        )
    )


def _find_uncovered_objects(
    objects: DataFrame, manifest: Manifest, gap: str
) -> DataFrame:
    unselected = filter_unselected_objects(
        objects.select(*OBJECT_ID_COLUMNS, "size", "last_modified"), manifest
    )
    joined = with_winning_rule(
        unselected, manifest.without_excludes(), keep_unselected=True
    )
    return joined.selectExpr(
        *unselected.columns, f"'{gap}' AS gap", "rule_id IS NOT NULL AS excluded"
    )


def find_lost_metadata(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Summarize the user metadata entries and content types that rotated copies would lose."""
    rotated = with_descriptor(filter_selected_objects(objects, manifest)).where(
        "kek_label IS NOT NULL"
    )
    entry_sql = "('user_metadata' AS kind, entry.key, entry.value)"
    entries_sql = f"transform(map_entries(user_metadata), entry -> {entry_sql})"
    content_type_sql = (
        "('content_type' AS kind, content_type AS key, content_type AS value)"
    )
    preserved_key_sql = (
        f"if(kind = 'user_metadata', '{DESCRIPTOR_ENTRY}', '{COPY_CONTENT_TYPE}')"
    )
    return (
        rotated.selectExpr(
            "bucket", f"inline(array_append({entries_sql}, {content_type_sql}))"
        )
        .where(f"key != {preserved_key_sql}")
        .groupBy("bucket", "kind", col("key").alias("name"))
        .agg(
            count("*").alias("objects"),
            count_distinct("value").alias("distinct_values"),
            total(byte_count("value")).alias("value_bytes"),
        )
    )


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the rules of both manifests to objects, and flag the rule that takes precedence."""
    tables = Tables(spark, data_dir)
    rotation = rule_matches(tables.objects, tables.rotation_manifest)
    load = rule_matches(tables.objects, tables.load_manifest)
    return rotation.selectExpr("'rotation' AS manifest", "*").union(
        load.selectExpr("'load'", "*")
    )


def count_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects each rotation rule matches, takes precedence for and can re-encrypt."""
    tables = Tables(spark, data_dir)
    plan = plan_rotation(tables.objects, tables.rotation_manifest, tables.ring)
    return count_by_rule(decrypt_payloads(plan, "old"), tables.rotation_manifest)


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rotation rules overridden by later rules, and whether their keys differ."""
    tables = Tables(spark, data_dir)
    return count_rule_overrides(tables.objects, tables.rotation_manifest)


def manifest_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the data that the manifests would leave unrotated or unencrypted."""
    tables = Tables(spark, data_dir)
    return find_coverage_gaps(
        tables.objects, tables.rotation_manifest, tables.load_manifest
    )


def metadata_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user metadata and content types that a rotation would drop from its copies."""
    tables = Tables(spark, data_dir)
    return find_lost_metadata(tables.objects, tables.rotation_manifest)
