"""Manifests: JSON Lines files in which each line selects objects and their encryption key."""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    posexplode,
    split,
    struct,
    substring,
    to_json,
)

from lakeseal.execution import Lookup
from lakeseal.functions.common import any_of, parse_json_map, sql_string_literal
from lakeseal.functions.names import ROTATED_PREFIX
from lakeseal.functions.status import first_matching_status
from lakeseal.schemas import MANIFEST_SCHEMA
from lakeseal.sources.text_files import is_table, read_one_file
from lakeseal.sources.validation import warn_if_any_rows

# For each manifest format, a mapping from rule column to source JSON field.
ROTATION_MEMBERS = {
    "bucket": "bucket",
    "prefix": "prefix",
    "exclude_prefix": "exclude",
    "kek_label": "dpKekLabel",
    "kek_version": "dpKekVersion",
}
LOAD_MEMBERS = {
    "bucket": "loadBucket",
    "prefix": "prefix",
    "exclude_prefix": "exclude",
    "key_arn": "keyArn",
    "kek_label": "dpKekLabel",
    "kek_version": "dpKekVersion",
}
OPTIONAL_MEMBER = "exclude"

# Prefixes are progressively truncated and deduplicated until at most this many remain.
SCOPE_PREFIXES = 256
_TRUNCATION_LENGTHS = (1024, 64, 32, 24, 16, 12, 8, 6, 4, 3, 2, 1)


@dataclass(frozen=True)
class Manifest:
    """A validated manifest. Its rules never select object keys under ``reserved_prefix``."""

    verdicts: Lookup
    reserved_prefix: str | None = None

    @property
    def lines(self) -> DataFrame:
        """All non-blank lines with their status. Rule columns are set only for ``OK`` lines."""
        return self.verdicts.table

    @property
    def rules(self) -> DataFrame:
        """The rules parsed from valid lines."""
        return self.lines.where("status = 'OK'").drop("status")

    @property
    def rejected_lines(self) -> DataFrame:
        """The line number and rejection reason of each invalid line."""
        rejected = self.lines.where("status != 'OK'")
        return rejected.selectExpr("rule_id AS line_no", "status AS reason")

    def before(self, line_no: int | None) -> "Manifest":
        """Return a manifest of the lines before ``line_no``, or all lines if it is ``None``."""
        if line_no is None:
            return self
        return replace(
            self, verdicts=Lookup.pinned(self.lines.where(col("rule_id") < line_no))
        )

    def without_excludes(self) -> "Manifest":
        """Return a copy with no exclusions, so each rule selects everything under its prefix."""
        overrides = {
            "exclude_prefix": lit(None).cast("string"),
            "excludes_all": lit(False),
        }
        updated = Lookup(
            self.lines.withColumns(overrides), self.verdicts.fits_broadcast
        )
        return replace(self, verdicts=updated)

    @cached_property
    def scope(self) -> dict[str, list[str]]:
        """A mapping from bucket to a short list of key prefixes covering all selected objects."""
        prefixes_df = self.rules.where("NOT excludes_all").select("bucket", "prefix")

        def truncate_prefixes(length: int) -> DataFrame:
            return prefixes_df.withColumn(
                "prefix", substring("prefix", 1, length)
            ).distinct()

        for candidate_df in chain(
            [prefixes_df], map(truncate_prefixes, _TRUNCATION_LENGTHS)
        ):
            if len(rows := candidate_df.take(SCOPE_PREFIXES + 1)) <= SCOPE_PREFIXES:
                break
        else:
            rows = truncate_prefixes(0).collect()
        by_bucket: dict[str, list[str]] = {}
        for bucket, prefix in sorted(rows):
            by_bucket.setdefault(bucket, []).append(prefix)
        return {
            bucket: _drop_nested_prefixes(prefixes)
            for bucket, prefixes in by_bucket.items()
        }

    def scan_filter(self) -> Column:
        """Return the scope as a literal predicate that every selected object satisfies.

        Unlike the join with the rules, it is pushed down to the Parquet scan, so a manifest that
        covers a small part of each bucket reads only those parts.
        """
        by_predicate: dict[str, list[str]] = {}
        for bucket, prefixes in self.scope.items():
            terms = [
                f"startswith(object_key, {sql_string_literal(p)})"
                for p in prefixes
                if p
            ]
            by_predicate.setdefault(any_of(terms or ["true"]), []).append(
                sql_string_literal(bucket)
            )
        clauses = [
            f"bucket IN ({', '.join(buckets)}) AND {pred}"
            for pred, buckets in by_predicate.items()
        ]
        return expr(any_of(clauses))


def _drop_nested_prefixes(prefixes: list[str]) -> list[str]:
    root_prefixes: list[str] = []
    for prefix in sorted(prefixes):
        if not root_prefixes or not prefix.startswith(root_prefixes[-1]):
            root_prefixes.append(prefix)
    return root_prefixes


def read_manifest_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file as lines numbered from 0, or a ``.parquet`` table of such lines."""
    if is_table(path):
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    numbered_lines = posexplode(split("value", "\n")).alias("line_no", "line")
    lines = read_one_file(spark, path).select(numbered_lines)
    return lines.selectExpr("bigint(line_no) AS line_no", "line")


def parse_rotation_manifest(lines: DataFrame) -> Manifest:
    """Parse and validate rotation rules. They never select copies written by a rotation."""
    return _build_manifest(
        Lookup.pinned(validate_lines(lines, ROTATION_MEMBERS)), ROTATED_PREFIX
    )


def parse_load_manifest(lines: DataFrame) -> Manifest:
    """Parse and validate load rules."""
    return _build_manifest(Lookup.pinned(validate_lines(lines, LOAD_MEMBERS)), None)


def single_rotation_rule(
    spark: SparkSession,
    bucket: str,
    prefix: str,
    label: str,
    version: str,
    exclude: str | None = None,
) -> Manifest:
    """Build a single-rule rotation manifest, for rotating a prefix without a manifest file."""
    values = (
        pa.array([value], pa.string())
        for value in (bucket, prefix, exclude, label, version)
    )
    excludes_all = exclude is not None and prefix.startswith(exclude)
    rule = pa.table(
        [[0], ["OK"], *values, [excludes_all]],
        ["rule_id", "status", *ROTATION_MEMBERS, "excludes_all"],
    )
    return _build_manifest(
        Lookup(spark.createDataFrame(rule), fits_broadcast=True), ROTATED_PREFIX
    )


def rotation_rule_per_bucket(
    buckets: DataFrame,
    prefix: str,
    label: str,
    version: str,
    exclude: str | None = None,
) -> Manifest:
    """Build a manifest with one rotation rule per bucket, numbered by its lowest ``rule_id``."""
    values = [col("bucket"), *map(lit, (prefix, exclude, label, version))]
    fields = [
        v.alias(name) for v, name in zip(values, ROTATION_MEMBERS.values(), strict=True)
    ]
    numbered_buckets = buckets.groupBy("bucket").agg(F.min("rule_id").alias("line_no"))
    line = to_json(struct(*fields))
    return parse_rotation_manifest(
        numbered_buckets.select("line_no", line.alias("line"))
    )


def validate_lines(lines: DataFrame, field_mapping: dict[str, str]) -> DataFrame:
    """Assign a status to each non-blank line and extract rule columns from the ``OK`` ones."""
    required_fields = [
        field for field in field_mapping.values() if field != OPTIONAL_MEMBER
    ]
    status = first_matching_status(
        BAD_JSON="members IS NULL",
        MISSING_FIELD=" OR ".join(
            f"members['{field}'] IS NULL" for field in required_fields
        ),
        otherwise="OK",
    )
    rule_exprs = [
        f"if(status = 'OK', members['{field}'], NULL) AS {column}"
        for column, field in field_mapping.items()
    ]
    excludes_all = "if(status = 'OK', startswith(prefix, exclude_prefix) IS TRUE, NULL)"
    return (
        lines.where(col("line").rlike(r"[^ \t\r\n]"))
        .withColumn("members", parse_json_map("line"))
        .withColumn("status", status)
        .selectExpr(
            "line_no AS rule_id",
            "status",
            *rule_exprs,
            f"{excludes_all} AS excludes_all",
        )
    )


def _build_manifest(validated_lines: Lookup, reserved_prefix: str | None) -> Manifest:
    warnings = {
        "status != 'OK'": "Manifest lines %s are invalid and select nothing.",
        "excludes_all": "Manifest lines %s exclude everything that their prefix selects.",
    }
    for condition, message in warnings.items():
        warn_if_any_rows(
            validated_lines.table.where(condition).select("rule_id"), message
        )
    return Manifest(validated_lines, reserved_prefix)
