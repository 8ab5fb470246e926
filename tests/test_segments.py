"""Tests for segmented objects. All tampering is simulated."""

import random
import time

import pytest
from pyspark.sql.functions import expr

from lakeseal.execution import BROADCAST_LIMIT_SETTING
from lakeseal.jobs.segment_reads import export_segments, read_ranges
from lakeseal.jobs.segment_rotation import rotate_segments
from lakeseal.jobs.segments import (
    load_in_segments,
    load_tree_in_segments,
    store_from_run,
)
from lakeseal.operators.segments import SegmentedStore, open_segments
from lakeseal.schemas import RANGE_REQUEST_SCHEMA, SEGMENT_SCHEMA
from tests.support import aes
from tests.support.model import segment_aad, unwrap
from tests.support.rows import (
    ARN,
    NEW_KEY,
    OLD_KEY,
    collect_by_key,
    plain,
    secret,
    tuples,
)
from tests.support.segmented import segmented
from tests.support.trees import read_files_recursively, make_files

SIZES = {"empty": 0, "short": 7, "even": 20, "long": 45, "twin": 45}
CONTENTS = {key: random.Random(key).randbytes(size) for key, size in SIZES.items()}


def test_files_round_trip_through_load_rotate_and_export(
    spark, make_tables, tmp_path, output, setting
):
    tables = make_tables()
    root = make_files(tmp_path / "tree/lake", CONTENTS).removesuffix("/lake")
    load_run = load_tree_in_segments(
        spark, root, tables.load_manifest, tables.ring, output, 10, 25
    )
    loaded = store_from_run(load_run)
    assert loaded.segments.count() == 1 + 1 + 2 + 5 + 5
    with setting(BROADCAST_LIMIT_SETTING, "0"):
        rotated = store_from_run(
            rotate_segments(loaded, tables.rotation_manifest, tables.ring, output)
        )
        export_segments(rotated, tables.ring, str(tmp_path / "out"), output)
    assert read_files_recursively(tmp_path / "out/lake/re-encrypted") == CONTENTS

    def unwrap_data_keys(store, kek):
        rows = collect_by_key(store.objects, "version_id").items()
        return {
            version_id: unwrap(row["wrapped_key"], kek, secret(kek))
            for version_id, row in rows
        }

    old_keys = unwrap_data_keys(loaded, OLD_KEY)
    new_keys = unwrap_data_keys(rotated, NEW_KEY)
    assert len({*old_keys.values(), *new_keys.values()} - {None}) == 2 * len(CONTENTS)
    assert set(unwrap_data_keys(rotated, OLD_KEY).values()) == {None}
    assert tuples(rotated.objects.select("sse_kms_key_id").distinct()) == [(ARN,)]
    segments = tuples(rotated.segments)
    assert len({content[:12] for *_, content in segments}) == len(segments)
    for version_id, segment_no, content in segments:
        aads = [segment_aad(segment_no, is_last) for is_last in (False, True)]
        assert any(
            aes.decrypt(new_keys[version_id], content, aad) is not None for aad in aads
        )
        assert all(
            aes.decrypt(old_keys[version_id], content, aad) is None for aad in aads
        )


def test_segmentation_time_is_linear_in_object_size(make_tables, output):
    # Copying this payload once per segment would move 256 GB.
    tables = make_tables(plain("large", bytes(32 * 1024 * 1024)))
    start = time.monotonic()
    run = load_in_segments(
        tables.objects, tables.load_manifest, tables.ring, output, 4096
    )
    assert time.monotonic() - start < 45
    assert store_from_run(run).segments.count() == 8192


def test_export_writes_nothing_for_tampered_objects(
    spark, make_tables, tmp_path, output
):
    # Each lambda takes an object's five segments, its segments from a second load, and the
    # segments of another object.
    cases = {
        "untouched": ("WRITTEN", lambda original, *_: original),
        "changed": (
            "SEGMENT_CHANGED",
            lambda original, *_: original | {1: original[1][::-1]},
        ),
        "moved": (
            "SEGMENT_CHANGED",
            lambda original, *_: original | {0: original[1], 1: original[0]},
        ),
        "missing": (
            "SEGMENT_MISSING",
            lambda original, *_: {n: original[n] for n in (0, 2, 3, 4)},
        ),
        "cut off": (
            "SEGMENT_MISSING",
            lambda original, *_: {n: original[n] for n in range(4)},
        ),
        "cut off and resized": (
            "SEGMENT_CHANGED",
            lambda original, *_: {n: original[n] for n in range(4)},
        ),
        "from another load": (
            "SEGMENT_CHANGED",
            lambda original, reloaded, _: original | {1: reloaded[1]},
        ),
        "from another object": (
            "SEGMENT_CHANGED",
            lambda original, _, other: original | {1: other[1]},
        ),
    }
    tables = make_tables(*(plain(key, CONTENTS["long"]) for key in cases))
    load_args = (tables.load_manifest, tables.ring, output, 10)
    first, second = (
        store_from_run(load_in_segments(tables.objects, *load_args)) for _ in range(2)
    )
    version_ids = dict(tuples(first.objects.select("object_key", "version_id")))
    loads = tuples(first.segments), tuples(second.segments)

    def get_segments(load_index, key):
        return {
            n: content
            for version_id, n, content in loads[load_index]
            if version_id == version_ids[key]
        }

    rows = [
        (version_ids[key], *segment)
        for key, (_, tamper) in cases.items()
        for segment in tamper(
            get_segments(0, key), get_segments(1, key), get_segments(0, "untouched")
        ).items()
    ]
    length_expr = expr("if(endswith(object_key, 'resized'), 40, content_length)")
    objects_df = first.objects.withColumn("content_length", length_expr)
    store = SegmentedStore(objects_df, spark.createDataFrame(rows * 2, SEGMENT_SCHEMA))
    run = export_segments(store, tables.ring, str(tmp_path / "out"), output)
    statuses = dict(tuples(run.read("status").select("object_key", "status")))
    assert statuses == {key: status for key, (status, _) in cases.items()}
    assert read_files_recursively(tmp_path / "out") == {
        "lake/untouched": CONTENTS["long"]
    }


def test_range_read_requires_and_decrypts_only_overlapping_segments(
    spark, make_tables, output, monkeypatch
):
    content = random.Random(0).randbytes(95)
    row, segments = segmented("a", content)
    tables = make_tables(
        segmented_objects=[row], object_segments=segments[:1] + segments[2:]
    )
    ranges = [(3, 6), (9, 10), (20, 29), (29, 41), (85, None), (94, 999)]
    requests = [
        (request_id, row["version_id"], *bounds)
        for request_id, bounds in enumerate(ranges)
    ]
    decrypted_segments = set()

    def open_segments_spy(df, keyring):
        decrypted_segments.update(
            segment_no for (segment_no,) in tuples(df.select("segment_no"))
        )
        return open_segments(df, keyring)

    monkeypatch.setattr("lakeseal.jobs.segment_reads.open_segments", open_segments_spy)
    store = SegmentedStore(tables.segmented_objects, tables.segments)
    requests_df = spark.createDataFrame(requests, RANGE_REQUEST_SCHEMA)
    run = read_ranges(store, requests_df, tables.ring, output)

    actual = {}
    for request_id, offset, chunk, *_ in sorted(tuples(run.read("plaintext"))):
        assert content[offset:].startswith(chunk)
        actual[request_id] = actual.get(request_id, b"") + chunk
    expected = {
        0: content[3:7],
        2: content[20:30],
        3: content[29:42],
        4: content[85:],
        5: content[94:],
    }
    assert actual == expected and decrypted_segments == {0, 2, 3, 4, 8, 9}
    assert (
        collect_by_key(run.read("status"), "request_id")[1]["status"]
        == "SEGMENT_MISSING"
    )


@pytest.mark.parametrize(
    "fault, status", [({"wrapped_key": None}, "LOCKED"), ({}, "SEGMENT_MISSING")]
)
def test_rotation_rejects_corrupt_object_without_partial_output(
    make_tables, output, fault, status
):
    row, segments = segmented("a", CONTENTS["long"], **fault)
    tables = make_tables(segmented_objects=[row], object_segments=segments[1:])
    store = SegmentedStore(tables.segmented_objects, tables.segments)
    run = rotate_segments(store, tables.rotation_manifest, tables.ring, output)
    assert tuples(run.read("status").select("status")) == [(status,)]
    assert tuples(run.read("rule_counts").select("ok", "failed")) == [(0, 1)]
    assert all(table.isEmpty() for table in store_from_run(run))
