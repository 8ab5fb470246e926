"""Reports on key usage, missing keys and key retirement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, expr

from lakeseal.execution import Lookup
from lakeseal.functions.common import digest, total
from lakeseal.functions.descriptors import descriptor_text
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.envelope import decrypt_payloads
from lakeseal.operators.keys import with_descriptor
from lakeseal.operators.selection import with_winning_rule
from lakeseal.plans.load import needs_load
from lakeseal.plans.rotation import KEY_CHANGE, plan_rotation, with_rotation_keys
from lakeseal.schemas import KEY_ID_COLUMNS
from lakeseal.sources.keyrings import (
    Keyring,
    get_current_keys,
    get_published_keys,
    with_next_revision,
)
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables


def usage_by_key(objects: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return usage and first publication time for each key in the keyring or in a descriptor."""
    by_descriptor = objects.groupBy("bucket", descriptor_text()).agg(
        count("*").alias("objects"),
        total("size").alias("bytes"),
        F.min("last_modified").alias("oldest_write"),
        F.max("last_modified").alias("newest_write"),
    )
    used_keys = with_descriptor(by_descriptor).where("kek_label IS NOT NULL")
    current_keys = get_current_keys(secrets).select(*KEY_ID_COLUMNS, "status")
    published_keys = get_published_keys(secrets).select(*KEY_ID_COLUMNS, "published_at")
    state = first_matching_status(
        USABLE="any(status = 'OK')", UNUSABLE="count(status) > 0", otherwise="ABSENT"
    )
    return (
        _union_by_name(used_keys, current_keys, published_keys)
        .groupBy(KEY_ID_COLUMNS)
        .agg(
            state.alias("state"),
            F.min("published_at").alias("first_published"),
            total("objects").alias("objects"),
            total("bytes").alias("bytes"),
            count_distinct("bucket").alias("buckets"),
            F.min("oldest_write").alias("oldest_write"),
            F.max("newest_write").alias("newest_write"),
        )
        .where("objects > 0 OR state != 'ABSENT'")
    )


def find_missing_keys(
    objects: DataFrame, rotation: Manifest, load: Manifest, keyring: Keyring
) -> DataFrame:
    """Return the manifests' required ``OLD``, ``NEW`` and ``LOAD`` keys that are unavailable."""
    rule_columns = ["bucket", "rule_id", "rule_label", "rule_version"]
    aggs = [count("*").alias("objects"), total("size").alias("bytes")]
    rotated = (
        with_winning_rule(objects, rotation)
        .groupBy(*rule_columns, descriptor_text())
        .agg(*aggs)
    )
    loaded = (
        with_winning_rule(objects.where(needs_load()), load)
        .groupBy(rule_columns)
        .agg(*aggs)
    )
    unpivot_sql = (
        "stack(2, 'OLD', old_label, old_version, 'NEW', new_label, new_version)"
    )
    required_keys = _union_by_name(
        with_rotation_keys(rotated)
        .where("old_label IS NOT NULL")
        .selectExpr("*", f"{unpivot_sql} AS (needed_as, kek_label, kek_version)"),
        loaded.selectExpr(
            "*",
            "'LOAD' AS needed_as",
            "rule_label AS kek_label",
            "rule_version AS kek_version",
        ),
    )
    reason = first_matching_status(ABSENT="status IS NULL", UNUSABLE="status != 'OK'")
    return (
        required_keys.join(
            keyring.join_side.select(*KEY_ID_COLUMNS, "status"), KEY_ID_COLUMNS, "left"
        )
        .where(reason.isNotNull())
        .groupBy("needed_as", *KEY_ID_COLUMNS, reason.alias("reason"))
        .agg(
            total("objects").alias("objects"),
            total("bytes").alias("bytes"),
            count_distinct("bucket").alias("buckets"),
            F.min("rule_id").alias("first_rule_id"),
        )
    )


def assess_key_retirement(
    objects: DataFrame, manifest: Manifest, keyring: Keyring
) -> DataFrame:
    """Count the objects a rotation would leave on, move from and move to each usable key."""
    plan = plan_rotation(objects, manifest, keyring, keep_unselected=True)
    transition_counts = (
        decrypt_payloads(plan, "old").groupBy(*KEY_CHANGE, "status").count()
    )
    old_key_outcome = first_matching_status(
        leaving="status = 'OK'", unselected="status = 'UNSELECTED'", otherwise="blocked"
    )
    key_outcomes = transition_counts.withColumn(
        "departure", old_key_outcome
    ).selectExpr(
        "count",
        "stack(2, old_label, old_version, departure,"
        " new_label, new_version, if(status = 'OK', 'arriving', NULL))"
        " AS (kek_label, kek_version, fate)",
    )
    usable_keys = keyring.table.where("status = 'OK'").selectExpr(
        *KEY_ID_COLUMNS, "true AS usable"
    )
    outcome_names = ["unselected", "blocked", "leaving", "arriving"]
    aggs = [
        total(expr(f"if(fate = '{name}', count, 0)")).alias(name)
        for name in outcome_names
    ]
    return (
        _union_by_name(key_outcomes, usable_keys)
        .groupBy(KEY_ID_COLUMNS)
        .agg(bool_or("usable").alias("usable"), *aggs)
        .where("usable")
        .selectExpr(
            *KEY_ID_COLUMNS,
            "unselected + blocked + leaving AS objects_now",
            *outcome_names,
            "unselected + blocked + arriving = 0 AS retirable",
        )
    )


def diff_key_revisions(secrets: DataFrame) -> DataFrame:
    """Return the keys ``ADDED``, ``REMOVED`` or ``CHANGED`` between consecutive revisions."""
    keys = get_published_keys(with_next_revision(secrets)).withColumn(
        "print", digest("kek_secret")
    )
    unpivot_sql = "stack(2, revision, print, NULL, next_revision, NULL, print)"
    change = first_matching_status(
        ADDED="count(before) = 0",
        REMOVED="count(now) = 0",
        CHANGED="max(now) != max(before)",
    )
    return (
        keys.selectExpr(*KEY_ID_COLUMNS, f"{unpivot_sql} AS (revision, now, before)")
        .groupBy("revision", *KEY_ID_COLUMNS)
        .agg(change.alias("change"))
        .where("change IS NOT NULL")
        .join(secrets.select("revision", "published_at"), "revision")
    )


def revision_impact(objects: DataFrame, secrets: DataFrame) -> DataFrame:
    """Count the stored objects affected by each key change, and how many predate the change."""
    changes = Lookup.pinned(diff_key_revisions(secrets))
    affected_objects = with_descriptor(objects).join(changes.join_side, KEY_ID_COLUMNS)
    return (
        _union_by_name(affected_objects, changes.table)
        .groupBy("revision", *KEY_ID_COLUMNS, "change")
        .agg(
            count("object_key").alias("objects"),
            total("size").alias("bytes"),
            expr("count_if(last_modified < published_at)").alias("written_before"),
        )
    )


def _union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas, so that one aggregation can replace outer joins."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each key's age and how much data it protects."""
    tables = Tables(spark, data_dir)
    return usage_by_key(tables.objects, tables.secrets)


def missing_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys to add to the keyring, or to repair, before the manifests can run cleanly."""
    tables = Tables(spark, data_dir)
    return find_missing_keys(
        tables.objects, tables.rotation_manifest, tables.load_manifest, tables.ring
    )


def key_retirement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys would be unused once the rotated copies have replaced their sources."""
    tables = Tables(spark, data_dir)
    return assess_key_retirement(tables.objects, tables.rotation_manifest, tables.ring)


def secrets_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored objects affected by each added, removed or changed key."""
    tables = Tables(spark, data_dir)
    return revision_impact(tables.objects, tables.secrets)
