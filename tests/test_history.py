"""Tests for daily key usage: shuffle behavior and edge cases. All rows are synthetic."""

from datetime import timedelta

import pytest

from lakeseal.reports.history import daily_key_usage
from tests.support.plans import get_plan_nodes
from tests.support.rows import (
    NEW_KEY,
    NOON,
    OLD_KEY,
    assert_same_rows,
    plain,
    sealed,
    tuples,
)


def put(key, days=0, size=1, **columns):
    return sealed(
        key, size=size, **{"last_modified": NOON + timedelta(days), **columns}
    )


def delete(key, days=0, **columns):
    return plain(
        key,
        None,
        is_delete_marker=True,
        last_modified=NOON + timedelta(days),
        **columns,
    )


def usage_row(key, days, object_count, size, count_delta):
    return *key, NOON.date() + timedelta(days), object_count, size, count_delta


EDGE_CASE_NAMES = [
    ("a", "b/c"),
    ("a/b", "c"),
    ("a", ""),
    ("a", None),
    ("", "a"),
    ("A", "b/c"),
]
EDGE_CASE_NAMES += [(None, "1/a"), (None, ""), (None, None), ("é", "e"), ("e", "é")]
EDGE_CASE_FEEDS = {
    "no rows": ([], []),
    "similar and missing names": (
        [put(key, bucket=bucket) for bucket, key in EDGE_CASE_NAMES * 2],
        [usage_row(OLD_KEY, 0, 11, 11, 11)],
    ),
    "repeats around midnight": (
        [
            put("a", 0.5, 3, under=NEW_KEY),
            put("a", 0.49999, 2),
            put("a", -0.5),
            delete("a", 2),
        ]
        * 2,
        [
            usage_row(OLD_KEY, 0, 1, 2, 1),
            usage_row(OLD_KEY, 1, 0, 0, -1),
            usage_row(NEW_KEY, 1, 1, 3, 1),
            usage_row(NEW_KEY, 2, 0, 0, -1),
        ],
    ),
    "no size or descriptor": (
        [
            put("a", size=None),
            put("a", 1, key_descriptor=None),
            put("b", key_descriptor="{"),
        ],
        [usage_row(OLD_KEY, 0, 1, 0, 1), usage_row(OLD_KEY, 1, 0, 0, -1)],
    ),
    "different rows with one id": (
        [
            put("a", under=NEW_KEY, version_id=-1),
            put("a", version_id=-1),
            delete("b", version_id=-2),
            put("b", version_id=-2),
        ],
        [usage_row(NEW_KEY, 0, 1, 1, 1)],
    ),
    "a version without a time comes first and enters on no day": (
        [put("a", last_modified=None), put("a", -30_000, under=NEW_KEY)],
        [usage_row(OLD_KEY, -30_000, -1, -1, -1), usage_row(NEW_KEY, -30_000, 1, 1, 1)],
    ),
}


@pytest.mark.parametrize(
    "versions, expected", EDGE_CASE_FEEDS.values(), ids=EDGE_CASE_FEEDS
)
def test_daily_key_usage_handles_edge_cases(make_tables, versions, expected):
    assert_same_rows(
        tuples(daily_key_usage(make_tables(versions=versions).versions)), expected
    )


def test_versions_shuffle_once_preaggregated_by_day_without_object_key(make_tables):
    hot_versions = [put("busy", n % 3) for n in range(600)]
    usage_df = daily_key_usage(
        make_tables(versions=[*hot_versions, put("quiet", 1)]).versions
    )
    assert_same_rows(
        usage_df.collect(),
        [usage_row(OLD_KEY, 0, 1, 1, 1), usage_row(OLD_KEY, 1, 2, 2, 1)],
    )
    shuffles = [
        node for node in get_plan_nodes(usage_df) if node.nodeName() == "Exchange"
    ]
    (versions_shuffle,) = [
        node for node in shuffles if "size" in node.schema().catalogString()
    ]
    assert "object_key" not in list(versions_shuffle.schema().fieldNames())
    assert versions_shuffle.metrics().apply("shuffleRecordsWritten").value() == 3 + 1
