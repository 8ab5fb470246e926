"""Scalability tests: physical plans, broadcast size checks and partitioning of large groups."""

import random
import re
from itertools import accumulate, pairwise

import pytest

from lakeseal.catalog import named_queries
from lakeseal.execution import BROADCAST_LIMIT_SETTING, Lookup
from lakeseal.jobs.finish import verify_copies
from lakeseal.operators.components import connected_components
from lakeseal.operators.copies import load_outcomes, rotation_outcomes
from lakeseal.operators.envelope import open_objects
from lakeseal.operators.marks import (
    MIN_PART_BYTES,
    union_parts,
    broadcast_join_in_parts,
    exclude_objects,
)
from lakeseal.operators.ordering import with_exclusive_running_total
from lakeseal.operators.selection import filter_selected_objects
from lakeseal.plans.load import plan_load
from lakeseal.plans.rotation import plan_rotation
from lakeseal.reports.integrity import scrub, spot_check
from lakeseal.sources.runs import Run
from lakeseal.sources.tables import Tables, read_objects
from tests.support.plans import get_exchanged_columns
from tests.support.rows import (
    assert_same_rows,
    rotation_line,
    sealed,
    tuples,
    write_table,
)
from tests.test_queries import assert_matches_reference


@pytest.fixture
def plan_of(capsys, setting):
    def explain(df):
        with (
            setting("spark.sql.maxMetadataStringLength", "100000"),
            setting("spark.sql.debug.maxToStringFields", "1000"),
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def get_pushed_filters(plan):
    return re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan).group(1)


def test_payloads_are_processed_once_without_shuffle(spark, folders, plan_of, setting):
    tables = Tables(spark, folders["sample"])
    objects_df, keyring = tables.objects, tables.ring
    rotation_df = rotation_outcomes(
        plan_rotation(objects_df, tables.rotation_manifest, keyring)
    )
    load_df = load_outcomes(plan_load(objects_df, tables.load_manifest, keyring))
    # Decryption and encryption each take two AES calls: one for the data key, one for the payload.
    cases = [
        (rotation_df, (2, 2)),
        (load_df, (0, 2)),
        (scrub(objects_df, keyring), (2, 0)),
    ]
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        for df, expected_calls in cases:
            plan = plan_of(df)
            assert (
                plan.count("aesDecrypt"),
                plan.count("aesEncrypt"),
            ) == expected_calls
            assert (
                count_shuffles(plan),
                plan.count("FileScan"),
                plan.count("Python"),
            ) == (0, 1, 0)


def test_manifest_bucket_and_prefix_filters_are_pushed_down(make_tables, plan_of):
    tables = make_tables(
        sealed("a"), rotation=[rotation_line("data/"), rotation_line("data/x/")]
    )
    filters = get_pushed_filters(
        plan_of(filter_selected_objects(tables.objects, tables.rotation_manifest))
    )
    assert (
        "EqualTo(bucket,lake)" in filters
        and "StringStartsWith(object_key,data/)" in filters
    )


def test_all_prefixes_of_realistic_manifest_are_pushed_down(spark, folders, plan_of):
    tables = Tables(spark, folders["sample"])
    manifests = {
        plan_rotation: tables.rotation_manifest,
        plan_load: tables.load_manifest,
    }
    for build_plan, manifest in manifests.items():
        filters = get_pushed_filters(
            plan_of(build_plan(tables.objects, manifest, tables.ring))
        )
        prefixes = {
            prefix for prefix_list in manifest.scope.values() for prefix in prefix_list
        } - {""}
        assert len(prefixes) > 1
        assert all(
            f"StringStartsWith(object_key,{prefix})" in filters for prefix in prefixes
        )


@pytest.mark.parametrize(
    "rules, last_pushed", [(100, "data/00099/"), (30_000, "data/299")]
)
def test_manifest_of_any_size_is_validated_and_pushed_down_despite_empty_prefix(
    make_tables, plan_of, caplog, monkeypatch, rules, last_pushed
):
    monkeypatch.setattr("lakeseal.sources.manifests.SCOPE_PREFIXES", 301)
    lines = [rotation_line(f"data/{n:05d}/") for n in range(rules)]
    lines += ["{", rotation_line("", "all")]
    objects = [
        sealed("data/00099/a"),
        sealed("data/0009"),
        sealed("x"),
        sealed("y", bucket="all"),
    ]
    tables = make_tables(*objects, rotation=lines)
    selected_df = filter_selected_objects(tables.objects, tables.rotation_manifest)
    assert f"[{rules}] are invalid" in caplog.text
    assert f"StringStartsWith(object_key,{last_pushed})" in get_pushed_filters(
        plan_of(selected_df)
    )
    assert sorted(tuples(selected_df.select("object_key"))) == [
        ("data/00099/a",),
        ("y",),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "encryption_coverage",
        "explain_selection",
        "extract_key_descriptors",
        "folder_size_rollup",
        "key_usage",
        "load_dry_run",
        "manifest_coverage_gaps",
        "match_rules",
        "metadata_loss_report",
        "missing_keys_report",
        "reconcile_listing",
        "rotation_dry_run",
        "rule_overlaps",
        "secrets_revision_impact",
    ],
)
def test_metadata_queries_prune_payload_column_and_use_equi_joins(
    spark, folders, plan_of, name
):
    plan = plan_of(named_queries()[name](spark, folders["sample"]))
    assert "stored_objects" in plan
    assert not re.search(
        "content:binary|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_spot_check_reads_only_files_containing_sampled_objects(make_tables, tmp_path):
    tables = make_tables()
    for key in "abcd":
        write_table(tmp_path / f"{key}.parquet", "stored_objects", [sealed(key)])
    objects_df = read_objects(tables.spark, str(tmp_path))
    in_memory_df = tables.spark.createDataFrame(objects_df.toArrow(), objects_df.schema)
    (expected,) = tuples(spot_check(in_memory_df, tables.ring, per_key=1))

    result_df = spot_check(objects_df, tables.ring, per_key=1)
    for key in set("abcd") - {expected[1]}:
        (tmp_path / f"{key}.parquet").write_bytes(b"made unreadable for the test")
    assert tuples(result_df) == [expected]


def test_lookup_is_broadcast_only_below_limit(spark, plan_of, setting):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 100) AS text")
    for make_lookup in (Lookup.measured, Lookup.pinned):
        for limit, strategy in (
            (20_000, "BroadcastHashJoin"),
            (10_000, "SortMergeJoin"),
        ):
            with setting(BROADCAST_LIMIT_SETTING, str(limit)):
                assert strategy in plan_of(
                    spark.range(10).join(make_lookup(lookup_df).join_side, "id")
                )


@pytest.mark.parametrize(
    "limit, several_parts", [(10**7, False), (2 * 10**5, True), (0, True)]
)
def test_broadcast_join_in_parts_bounds_part_size_and_avoids_shuffle(
    spark, plan_of, setting, output, limit, several_parts
):
    source_df = spark.range(0, 1800, 1, 3).selectExpr(
        "'lake' AS bucket", "string(id) AS object_key"
    )
    source_df.write.parquet(output)
    objects_df = spark.read.parquet(output).where("object_key != '6'")
    step = 2 if limit else 6
    lookup_df = source_df.where(f"object_key % {step} = 0").selectExpr(
        "*", "repeat('x', 100) AS note"
    )
    with setting(BROADCAST_LIMIT_SETTING, str(limit)):
        parts = list(broadcast_join_in_parts(objects_df, lookup_df))
    assert (len(parts) > 1) == several_parts and not any(
        count_shuffles(plan_of(part)) for part in parts
    )
    results = list(map(tuples, parts))
    assert (
        max(sum(len(row[2] or "") for row in rows) for rows in results)
        < limit + MIN_PART_BYTES
    )
    expected = [
        ("lake", str(n), None if n % step else "x" * 100) for n in range(1800) if n != 6
    ]
    assert_same_rows(sum(results, []), expected)


def test_exclude_objects_is_exact_for_exploded_rows_and_non_file_sources(
    spark, setting, output
):
    spark.range(500).write.parquet(output)
    explode_expr = "explode(array('keep' || id, 'drop' || id)) AS object_key"
    for source_df in (spark.read.parquet(output), spark.range(500)):
        objects_df = source_df.selectExpr("'lake' AS bucket", explode_expr)
        with setting(BROADCAST_LIMIT_SETTING, "30000"):
            result_df = union_parts(
                exclude_objects(objects_df, objects_df.where("object_key LIKE 'drop%'"))
            )
        assert sorted(tuples(result_df)) == sorted(
            ("lake", f"keep{n}") for n in range(500)
        )


@pytest.mark.parametrize(
    "name",
    [
        "apply_rewrapped_keys",
        "bulk_encrypt_resume",
        "merge_store_changes",
        "promote_rotated_copies",
        "purge_loaded_plaintext",
        "rotate_manifest_resume",
        "stream_rotate_changes",
    ],
)
def test_payloads_are_not_shuffled_when_lookup_exceeds_broadcast_limit(
    spark, folders, setting, monkeypatch, name
):
    written_dfs, original_write = [], Run.write
    monkeypatch.setattr(
        Run, "write", lambda *args: written_dfs.append(args[2]) or original_write(*args)
    )
    original_write_split = Run.write_split
    monkeypatch.setattr(
        Run,
        "write_split",
        lambda run, df, **kwargs: written_dfs.append(df)
        or original_write_split(run, df, **kwargs),
    )
    monkeypatch.setattr("lakeseal.streaming.upserts.FOLD_EVERY", 2)
    with (
        setting(BROADCAST_LIMIT_SETTING, str(MIN_PART_BYTES)),
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert_matches_reference(spark, name, folders["awkward"])
        assert any("content" in df.columns for df in written_dfs)
        assert not any("content" in get_exchanged_columns(df) for df in written_dfs)


def test_verify_copies_decrypts_only_copies_and_their_sources(
    make_tables, setting, monkeypatch
):
    tables = make_tables(*map(sealed, ["a", "re-encrypted/a", "b", "re-encrypted/c"]))
    decrypted = []

    def open_objects_spy(objects_df, keyring):
        decrypted.extend(key for (key,) in tuples(objects_df.select("object_key")))
        return open_objects(objects_df, keyring)

    monkeypatch.setattr("lakeseal.jobs.finish.open_objects", open_objects_spy)
    with setting(BROADCAST_LIMIT_SETTING, "0"):
        verify_copies(tables.objects, tables.rotation_manifest, tables.ring)
    assert sorted(decrypted) == ["a", "re-encrypted/a", "re-encrypted/c"]


def test_running_totals_are_exact_when_group_spans_range_partitions(spark, setting):
    df = spark.range(3000).selectExpr(
        "int(id % 10 = 0) AS bucket", "id", "id % 17 AS size"
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        totals_df = with_exclusive_running_total(df, "bucket", "id", "size", "before")
        assert len(totals_df.inputFiles()) > 2
        result = sorted(tuples(totals_df.select("bucket", "id", "size", "before")))
    assert len(result) == 3000
    for bucket in (0, 1):
        sizes, running_totals = zip(
            *(row[2:] for row in result if row[0] == bucket), strict=True
        )
        assert running_totals == (0, *accumulate(sizes[:-1]))


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(0).sample(range(100), 100)
    chain = nodes[:70]
    star = nodes[70:99]
    isolated = nodes[99:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (isolated[0], isolated[0]),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(group)) for group in (chain, star, isolated) for node in group
    ]
    assert sorted(tuples(components_df)) == sorted(expected)
