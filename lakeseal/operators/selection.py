"""Select objects by prefix or manifest. All matching is literal and uses the full object key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from lakeseal.functions.names import is_under
from lakeseal.sources.manifests import Manifest

_MATCH_COLUMNS = ("rule_bucket", "rule_prefix", "rule_exclude")


def filter_prefix(
    objects: DataFrame, bucket: str | None = None, prefix: str = ""
) -> DataFrame:
    """Return objects whose key starts with ``prefix``, optionally limited to one bucket."""
    if bucket is not None:
        objects = objects.where(col("bucket") == bucket)
    return objects.where(is_under(prefix)) if prefix else objects


def build_prefix_scope(bucket: str | None, prefix: str) -> dict[str, list[str]] | None:
    """Build the listing scope that covers the objects selected by ``filter_prefix``."""
    return None if bucket is None else {bucket: [prefix]}


def filter_key_range(
    objects: DataFrame, first_key: str | None, last_key: str | None
) -> DataFrame:
    """Filter to the inclusive key range in UTF-8 order. ``None`` leaves that end unbounded."""
    if first_key is not None:
        objects = objects.where(col("object_key") >= first_key)
    return objects if last_key is None else objects.where(col("object_key") <= last_key)


def filter_exclude(objects: DataFrame, exclude_prefix: str | None) -> DataFrame:
    """Drop keys that start with ``exclude_prefix``. ``None`` drops nothing; ``""`` drops all."""
    return (
        objects if exclude_prefix is None else objects.where(~is_under(exclude_prefix))
    )


def is_prior_output(manifest: Manifest) -> Column:
    """Check whether an object is under the manifest's reserved output prefix."""
    return (
        lit(False)
        if manifest.reserved_prefix is None
        else is_under(manifest.reserved_prefix)
    )


def filter_prior_outputs(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Drop the copies from earlier runs, so that a job never consumes its own output."""
    return objects.where(~is_prior_output(manifest))


def filter_selected_objects(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Return objects selected by any rule, without duplicating those that match several."""
    return _filter_in_scope(objects, manifest).join(
        _select_rule_columns(manifest), _match_condition(), "left_semi"
    )


def filter_unselected_objects(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Return objects that no rule selects."""
    return objects.join(
        _select_rule_columns(manifest), _selection_condition(manifest), "left_anti"
    )


def join_matching_rules(
    objects: DataFrame, manifest: Manifest, *rule_exprs: str
) -> DataFrame:
    """Return one row per object and matching rule.

    Adds ``matching_rule_id`` and any ``rule_exprs``, which are SQL expressions over the rule.
    """
    rules_df = _select_rule_columns(
        manifest, "rule_id AS matching_rule_id", *rule_exprs
    )
    return objects.join(rules_df, _selection_condition(manifest)).drop(*_MATCH_COLUMNS)


def with_winning_rule(
    objects: DataFrame, manifest: Manifest, keep_unselected: bool = False
) -> DataFrame:
    """Attach the last rule that selects each object, since later lines override earlier ones.

    Adds ``rule_id``, ``rule_label``, ``rule_version`` and, for a load manifest, ``key_arn``.
    An anti-join against the rules removes matches overridden by a later rule. Unlike ranking the
    matches, this avoids shuffling the objects and their payloads.
    """
    rule_exprs = ["rule_id", "kek_label AS rule_label", "kek_version AS rule_version"]
    if "key_arn" in manifest.lines.columns:
        rule_exprs.append("key_arn")
    rules_df = _select_rule_columns(manifest, *rule_exprs)
    if keep_unselected:
        matches_df = objects.join(rules_df, _selection_condition(manifest), "left")
    else:
        matches_df = _filter_in_scope(objects, manifest).join(
            rules_df, _match_condition()
        )
    later_rules_df = _select_rule_columns(manifest, "rule_id AS later_rule_id")
    is_overridden = expr("later_rule_id > rule_id") & _match_condition()
    return matches_df.drop(*_MATCH_COLUMNS).join(
        later_rules_df, is_overridden, "left_anti"
    )


def _filter_in_scope(objects: DataFrame, manifest: Manifest) -> DataFrame:
    return filter_prior_outputs(objects.where(manifest.scan_filter()), manifest)


def _select_rule_columns(manifest: Manifest, *rule_exprs: str) -> DataFrame:
    # Invalid lines have a null bucket, so they never match in a join.
    return manifest.verdicts.join_side.selectExpr(
        "bucket AS rule_bucket",
        "prefix AS rule_prefix",
        "exclude_prefix AS rule_exclude",
        *rule_exprs,
    )


def _match_condition() -> Column:
    return expr(
        "bucket = rule_bucket AND startswith(object_key, rule_prefix)"
        " AND startswith(object_key, rule_exclude) IS NOT TRUE"
    )


def _selection_condition(manifest: Manifest) -> Column:
    return _match_condition() & ~is_prior_output(manifest)
