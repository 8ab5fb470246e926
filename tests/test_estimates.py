"""Check that approximate queries stay within their error bounds relative to exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lakeseal.plans.sizing import estimate_size_quantiles, estimate_split_keys
from lakeseal.reports.traffic import estimate_hot_folders, estimate_objects_per_key
from lakeseal.sources.tables import Tables
from tests.support.model import parse_descriptor
from tests.support.rows import tuples


@pytest.fixture(scope="module", params=["sample", "awkward", "empty", "large"])
def store(request, spark, folders):
    """Return (objects, versions). The large dataset exceeds every sample and sketch size."""
    if request.param != "large":
        tables = Tables(spark, folders[request.param])
        return tables.objects, tables.versions
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        "if(id % 3 > 0, 'hot', 'cold-' || id % 7) AS bucket",
        "'top/' || if(id % 2 = 0, id, int(sqrt(id))) || '/' || id % 90001 AS object_key",
        "id * id % 100003 AS size",
        "timestamp_ntz '2025-01-01 00:00:00' + id * INTERVAL 1 MINUTE AS last_modified",
        """'{"dpKeKLabel":"k","dpKeKVersion":"' || length(id) || '"}' AS key_descriptor""",
        "false AS is_delete_marker",
    )
    return df, df


def sorted_by_bucket(objects_df, column):
    values = defaultdict(list)
    for bucket, value in sorted(tuples(objects_df.select("bucket", column))):
        values[bucket].append(value)
    return values


def assert_quantile(values, estimate, quantile, rank_error):
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + rank_error) * len(values)
    assert upper_rank >= (quantile - rank_error) * len(values)


def test_size_quantiles(store):
    sizes = sorted_by_bucket(store[0], "size")
    rows = tuples(estimate_size_quantiles(store[0]))
    assert sorted(row[0] for row in rows) == list(sizes)
    for bucket, count, *estimates, max_size in rows:
        assert (count, max_size) == (len(sizes[bucket]), sizes[bucket][-1])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(sizes[bucket], estimate, quantile, 0.005)


def test_listing_split_keys(store):
    keys = sorted_by_bucket(store[0], "object_key")
    rows = sorted(tuples(estimate_split_keys(store[0], ranges=8)))
    assert [row[:2] for row in rows] == [
        (bucket, n) for bucket in keys for n in range(1, 8)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[2]))
    for bucket, split_no, split_key, count in rows:
        assert count == len(keys[bucket])
        assert_quantile(keys[bucket], split_key, split_no / 8, 0.02)


def test_hot_folders(store):
    names = tuples(store[1].select("bucket", "object_key"))
    exact = Counter(
        (bucket, re.match("([^/]*/){0,2}", key).group()) for bucket, key in names
    )
    rows = tuples(estimate_hot_folders(store[1]))
    reported = {row[:2] for row in rows}
    assert len(reported) == len(rows)
    assert {
        folder for folder, count in exact.items() if count >= 0.002 * len(names)
    } <= reported
    for bucket, prefix, estimate, total_rows in rows:
        assert total_rows == len(names)
        assert exact[bucket, prefix] >= 0.001 * len(names)
        assert abs(estimate - exact[bucket, prefix]) <= 0.001 * len(names)


def test_objects_per_key(store):
    puts_df = store[1].where("NOT is_delete_marker")
    names = defaultdict(set)
    timestamps = defaultdict(list)
    for descriptor, ts, *name in tuples(
        puts_df["key_descriptor", "last_modified", "bucket", "object_key"]
    ):
        for period in (
            (f"{ts:%Y-%m}", "all") if (key := parse_descriptor(descriptor)) else ()
        ):
            names[*key, period].add(tuple(name))
            timestamps[*key, period].append(ts)
    rows = tuples(estimate_objects_per_key(store[1]))
    assert sorted(row[:3] for row in rows) == sorted(names)
    for row in rows:
        exact = len(names[row[:3]])
        assert row[3] >= 1 and abs(row[3] - exact) <= max(3, 0.05 * exact)
        assert row[4:] == (min(timestamps[row[:3]]), max(timestamps[row[:3]]))
