"""Tests for jobs that operate on file trees. All corruption is synthetic."""

import errno
import hashlib
import os
import random
import subprocess
import sys
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pytest

import lakeseal
from lakeseal.jobs.segment_reads import export_segments
from lakeseal.sources.file_tasks import (
    rows_to_batches,
    read_headers,
    read_chunks,
    batches_to_rows,
)
from lakeseal.sources.file_trees import list_tree, read_file_metadata
from tests.support.rows import NOON, collect_by_key, sealed, tuples
from tests.support.trees import make_files

SAFE_KEYS = [
    "_SUCCESS",
    ".dot",
    "_h/y",
    "x._COPYING_",
    "d=1/z",
    "sp ace+%.txt",
    "größe/表",
    "a:*",
]
SAFE_KEYS += [".lakeseal-partial-x", ".staging/0/x"]
UNSAFE_KEYS = [
    "../x",
    "/abs",
    "dir/",
    "a//b",
    "a/./b",
    "new\nline",
    "x" * 256,
    "",
    "_h",
]

KILLED_WRITER_SCRIPT = """
import os, sys
from lakeseal.sources import volumes

def parts():
    yield b"half" * 100_000
    os.kill(os.getpid(), 9)

getattr(volumes, sys.argv[1])(sys.argv[2]).write(sys.argv[3], parts())
"""


def simulate_writer_crash(volume_cls, root, path):
    command = [
        sys.executable,
        "-c",
        KILLED_WRITER_SCRIPT,
        volume_cls.__name__,
        str(root),
        path,
    ]
    assert (
        subprocess.run(command, cwd=Path(lakeseal.__file__).parents[1]).returncode == -9
    )


def read_statuses(run):
    return dict(tuples(run.read("status").select("object_key", "status")))


def test_lists_each_file_once_when_tree_exceeds_per_task_limit(spark, tmp_path):
    paths = [f"hot/{a}/{b}/{c}" for a in range(4) for b in range(4) for c in range(3)]
    paths += ["cold/a", "deep/" + "d/" * 12 + "a", ".staging/a"]
    root = make_files(tmp_path, dict.fromkeys([*paths, "beside-the-buckets"], b""))
    os.symlink(tmp_path, tmp_path / "cold" / "loop")
    os.mkdir(root.encode() + b"/cold/\xff")
    listing = list_tree(spark, root, entries_per_task=5)
    assert sorted(f"{bucket}/{key}" for bucket, key in tuples(listing.files)) == sorted(
        paths
    )
    assert dict(tuples(listing.set_aside)) == {
        "beside-the-buckets": "NO_BUCKET",
        "cold/loop": "NOT_A_FILE",
        "cold/\\xff": "BAD_NAME",
    }


def test_groups_reads_by_folder_and_splits_large_folders_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakeseal.sources.file_trees.read_task_count", lambda *_: 4)
    paths = [f"lake/{folder}/{n}" for folder in range(500) for n in range(8)]
    paths += [f"lake/full/{n}" for n in range(4200)]
    root = make_files(tmp_path, dict.fromkeys(paths, b""))
    metadata_df = read_file_metadata(list_tree(spark, root).files, root)
    rows = tuples(
        metadata_df.selectExpr("spark_partition_id()", "bucket || '/' || object_key")
    )
    assert sorted(path for _, path in rows) == sorted(paths)
    partition_folders = [
        (partition_id, path.split("/")[1]) for partition_id, path in rows
    ]
    folder_visits = [folder for (_, folder), _ in groupby(partition_folders)]
    assert len(folder_visits) < 2 * 500 and folder_visits.count("full") == 4


def test_file_prefetch_is_bounded(tmp_path, monkeypatch):
    fadvise_calls = []
    keys = [str(n) for n in range(1000)]
    monkeypatch.setattr(
        os, "posix_fadvise", lambda *args: fadvise_calls.append(args), raising=False
    )
    root = make_files(tmp_path, {f"a/{key}": key.encode() for key in keys})
    headers = read_headers(
        [("a", key) for key in ["gone", *keys]], f"file:{root}", bare=False
    )
    assert next(headers) == ("a", "gone", None, None, None, "READ_FAILED")
    assert 100 < len(fadvise_calls) < len(keys)
    assert list(headers) == [("a", key, None, 0, len(key), None) for key in keys]
    assert len(fadvise_calls) == len(keys)


def test_listing_prunes_out_of_scope_folders(spark, tmp_path):
    paths = ["a/data/x/1", "a/database/2", "a/logs/3", "b/data/4"]
    listing = list_tree(
        spark, make_files(tmp_path, dict.fromkeys(paths, b"")), {"a": ["data"]}
    )
    assert set(collect_by_key(listing.files)) == {"data/x/1", "database/2"}


def test_reports_deleted_or_resized_files(spark, tmp_path):
    root = make_files(tmp_path, {"a/gone": b"", "a/fine": b"123"})
    listing = list_tree(spark, root)
    (tmp_path / "a/gone").unlink()
    metadata_df = read_file_metadata(listing.files, root).select(
        "object_key", "size", "read_error"
    )
    assert sorted(tuples(metadata_df)) == [
        ("fine", 3, None),
        ("gone", None, "READ_FAILED"),
    ]

    def collect_chunks(path, size):
        return list(read_chunks([(path, 0, size, 2)], f"file:{root}"))

    assert collect_chunks("a/fine", 3) == [(0, False, b"12"), (1, True, b"3")]
    assert collect_chunks("a/fine", 4)[-1] == (1, True, None)
    assert (
        collect_chunks("a/fine", 2) == collect_chunks("a/gone", 0) == [(0, True, None)]
    )


def test_edge_case_and_duplicate_rows_round_trip_through_size_limited_batches(
    monkeypatch,
):
    monkeypatch.setattr("lakeseal.sources.file_tasks.BATCH_BYTES", 10)
    dtypes = [
        pa.string(),
        pa.binary(),
        pa.bool_(),
        pa.int64(),
        pa.timestamp("us"),
        pa.binary(),
    ]
    row = ("größe\x00", b"\xff\x00\x00", True, 2**63 - 1, NOON, b"12")
    rows = [
        row,
        (None,) * 6,
        ("", b"", False, 0, NOON, b""),
        row,
        row,
        row,
        (None,) * 6,
    ]
    batches = list(rows_to_batches(rows, pa.schema(zip("abcdef", dtypes, strict=True))))
    assert [batch.num_rows for batch in batches] == [4, 2, 1]
    assert repr(list(batches_to_rows(batches))) == repr(rows)
    assert repr(list(batches_to_rows([batches[0][:0], batches[0][2:]]))) == repr(
        rows[2:4]
    )
