"""Explain why a manifest selects or skips each object."""

from pyspark.sql import DataFrame, SparkSession

from lakeseal.execution import Lookup
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.selection import is_prior_output, with_winning_rule
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables


def selection_verdicts(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each object's selection verdict and the rule that selects or excludes it."""
    buckets_df = manifest.rules.selectExpr("bucket", "true AS has_rules").distinct()
    selection_df = with_winning_rule(
        objects.select(OBJECT_ID_COLUMNS), manifest, keep_unselected=True
    )
    prefix_matches_df = with_winning_rule(
        selection_df.selectExpr(*OBJECT_ID_COLUMNS, "rule_id AS selecting_rule_id"),
        manifest.without_excludes(),
        keep_unselected=True,
    )
    verdict = first_matching_status(
        PRIOR_OUTPUT="is_prior_output",
        SELECTED="selecting_rule_id IS NOT NULL",
        EXCLUDED="rule_id IS NOT NULL",
        OUTSIDE_PREFIXES="has_rules",
        otherwise="NO_RULE_FOR_BUCKET",
    )
    return (
        prefix_matches_df.join(
            Lookup(buckets_df, manifest.verdicts.fits_broadcast).join_side,
            "bucket",
            "left",
        )
        .withColumn("is_prior_output", is_prior_output(manifest))
        .withColumn("verdict", verdict)
        .selectExpr(
            *OBJECT_ID_COLUMNS,
            "verdict",
            "coalesce(selecting_rule_id, rule_id) AS rule_id"
        )
    )


def explain_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why the rotation manifest selects or skips each object."""
    tables = Tables(spark, data_dir)
    return selection_verdicts(tables.objects, tables.rotation_manifest)
