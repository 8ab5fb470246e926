"""Tests for streaming jobs across restarts, replayed batches and out-of-order data."""

import shutil
from contextlib import nullcontext
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from lakeseal.execution import BROADCAST_LIMIT_SETTING
from lakeseal.operators.copies import to_status_rows
from lakeseal.schemas import CHANGE_SCHEMA, VERSION_SCHEMA
from lakeseal.sources.runs import list_published_runs
from lakeseal.sources.tables import Tables
from lakeseal.streaming.activity import track_rotation_runs, track_write_rates
from lakeseal.streaming.alerts import alert_on_bad_writes
from lakeseal.streaming.copies import (
    get_current_copies,
    encrypt_changes,
    get_failed_puts,
    rotate_changes,
)
from lakeseal.streaming.feeds import read_feed, replay
from lakeseal.streaming.lag import track_encryption_lag
from lakeseal.streaming.upserts import UpsertTable
from lakeseal.streaming.usage import track_key_usage
from tests.support.plans import get_plan_nodes, count_scanned_rows
from tests.support.rows import (
    ARN,
    NOON,
    OLD_KEY,
    assert_same_rows,
    collect_by_key,
    plain,
    decrypt_row,
    sealed,
    secret,
    tuples,
    write_table,
)

CHANGES = "object_changes"
VERSIONS = "object_versions"
# Each entry is (job, source table, Tables attributes passed as job arguments).
JOBS = [
    (rotate_changes, CHANGES, ["rotation_manifest", "ring"]),
    (encrypt_changes, CHANGES, ["load_manifest", "ring"]),
    (alert_on_bad_writes, CHANGES, ["load_manifest", "ring"]),
    (track_encryption_lag, VERSIONS, ["load_manifest"]),
    (track_key_usage, VERSIONS, []),
    (track_write_rates, VERSIONS, []),
    (track_rotation_runs, VERSIONS, []),
]


class Feed:
    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / "feed"
        self.table = table
        self.folder.mkdir()

    def deliver(self, *rows):
        staging_path = self.folder / "_arriving"
        write_table(staging_path, self.table, rows)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def stream(self):
        schema = CHANGE_SCHEMA if self.table == CHANGES else VERSION_SCHEMA
        return read_feed(self.spark, str(self.folder), schema)


def at(minutes):
    return {"last_modified": NOON + timedelta(minutes=minutes)}


def simulate_crash_before_commit(output):
    """Delete the latest checkpoint commit, as if the query crashed after writing that batch's output."""
    commits_dir = Path(output, "progress", "commits")
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


def get_deterministic_rows(df):
    return tuples(to_status_rows(df) if "content" in df.columns else df)


@pytest.mark.parametrize(
    "job, table, steering", JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, folders, tmp_path, output, monkeypatch, job, table, steering
):
    # Make the second batch also compact the first batch into its run.
    monkeypatch.setattr("lakeseal.streaming.upserts.FOLD_EVERY", 2)
    tables = Tables(spark, folders["awkward"])
    feed = Feed(spark, tmp_path, table)
    steering = [getattr(tables, name) for name in steering]
    rows = pq.read_table(tables.path(table)).to_pylist()
    for batch_rows in (rows[::2], rows[1::2]):
        feed.deliver(*batch_rows)
        job(feed.stream(), *steering, output).catch_up()
        simulate_crash_before_commit(output)
    restarted_df = job(feed.stream(), *steering, output).catch_up()
    single_batch_df = job(feed.stream(), *steering, f"{output}-at-once").catch_up()
    assert_same_rows(
        get_deterministic_rows(restarted_df), get_deterministic_rows(single_batch_df)
    )


def test_newer_changes_supersede_copy_and_stale_changes_are_ignored(
    make_tables, tmp_path, output
):
    tables = make_tables()
    feed = Feed(tables.spark, tmp_path, CHANGES)

    def process_changes(*changes):
        feed.deliver(*changes)
        job = rotate_changes(
            feed.stream(), tables.rotation_manifest, tables.ring, output
        )
        copies = collect_by_key(get_current_copies(job.catch_up()))
        return {
            key.removeprefix("re-encrypted/"): decrypt_row(row)
            for key, row in copies.items()
        }

    puts = [sealed(key, b"1", **at(1)) for key in "abc"]
    assert process_changes(*puts) == dict.fromkeys("abc", b"1")
    delete = plain("b", None, is_delete_marker=True, **at(2))
    assert process_changes(sealed("a", b"2", **at(2)), delete, plain("c", **at(2))) == {
        "a": b"2"
    }
    assert process_changes(*(sealed(key, b"0", **at(0)) for key in "abc")) == {
        "a": b"2"
    }


def test_failed_puts_are_quarantined_and_copies_use_rule_arn(
    make_tables, tmp_path, output
):
    tables = make_tables()
    feed = Feed(tables.spark, tmp_path, CHANGES)
    feed.deliver(plain("good"), plain("bad", None))
    result_df = encrypt_changes(
        feed.stream(), tables.load_manifest, tables.ring, output
    ).catch_up()
    assert tuples(get_failed_puts(result_df)["object_key", "status"]) == [
        ("bad", "READ_FAILED")
    ]
    assert (
        collect_by_key(get_current_copies(result_df))["encrypted/good"][
            "sse_kms_key_id"
        ]
        == ARN
    )


def test_load_stream_does_not_persist_plaintext_or_keys(
    make_tables, setting, tmp_path, output
):
    tables = make_tables()
    feed = Feed(tables.spark, tmp_path, CHANGES)
    feed.deliver(plain("some-name", b"made-up plaintext"))
    with setting("spark.sql.parquet.compression.codec", "none"):
        encrypt_changes(
            feed.stream(), tables.load_manifest, tables.ring, output
        ).catch_up()
    output_bytes = b"".join(
        path.read_bytes() for path in Path(output).rglob("*") if path.is_file()
    )
    assert b"some-name" in output_bytes
    assert (
        b"made-up plaintext" not in output_bytes and secret(OLD_KEY) not in output_bytes
    )


def test_late_put_merges_two_rotation_runs(spark, tmp_path, output):
    feed = Feed(spark, tmp_path, VERSIONS)
    for minutes, expected in (((0, 60), [(1,), (1,)]), ((30,), [(3,)])):
        feed.deliver(*(sealed("re-encrypted/a", **at(minute)) for minute in minutes))
        runs_df = track_rotation_runs(feed.stream(), output).catch_up()
        assert tuples(runs_df.select("copies")) == expected


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, output
):
    feed = Feed(spark, tmp_path, VERSIONS)
    feed.deliver(plain("a"))
    original_conf = spark.conf.getAll
    track_write_rates(feed.stream(), output).catch_up()
    assert list(Path(output, "progress", "state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_deduplication_uses_one_state_lookup_per_row(spark, tmp_path, output):
    feed = Feed(spark, tmp_path, VERSIONS)
    puts = [plain(str(n)) for n in range(100)]
    feed.deliver(*puts, *puts[:10])
    query = track_write_rates(feed.stream(), output).start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    state_operators = {
        op.operatorName: op for op in query.recentProgress[0].stateOperators
    }
    metrics = state_operators["dedupe"].customMetrics
    assert (metrics["rocksdbGetCount"], metrics["rocksdbPutCount"]) == (110, 100)


def test_edge_case_and_duplicate_versions_count_once_regardless_of_state_row_tracking(
    spark, setting, tmp_path, output
):
    feed = Feed(spark, tmp_path, VERSIONS)
    versions = [
        plain("re-encrypted/a", **at(-61)),
        plain("encrypted/a", size=None),
        plain("", is_delete_marker=True),
        plain(None, bucket=None, last_modified=None),
    ]
    for track_rows, batch_rows in (
        ("true", versions[:2]),
        (None, versions * 2),
        ("true", versions),
    ):
        feed.deliver(*batch_rows)
        conf_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
        with setting(conf_key, track_rows) if track_rows else nullcontext():
            daily_rates_df = track_write_rates(feed.stream(), output).catch_up()
    expected = [("lake", NOON.date(), 2, 1, 4, 1, 1, 1), (None, None, 1, 0, 4, 0, 0, 0)]
    assert_same_rows(tuples(daily_rates_df), expected)


def test_put_transitions_from_pending_to_overdue_to_encrypted(
    make_tables, tmp_path, output
):
    tables = make_tables()
    feed = Feed(tables.spark, tmp_path, VERSIONS)
    steps = [
        ([plain("a"), sealed("other", **at(24 * 60))], ("PENDING", None)),
        ([sealed("other", **at(24 * 60 + 1))], ("OVERDUE", None)),
        ([sealed("encrypted/a", **at(24 * 60))], ("ENCRYPTED", 24 * 3600)),
        (
            [sealed("encrypted/a", **at(-1)), sealed("encrypted/a", **at(0))],
            ("ENCRYPTED", 0),
        ),
    ]
    for rows, expected in steps:
        feed.deliver(*rows)
        lag_df = track_encryption_lag(
            feed.stream(), tables.load_manifest, output
        ).catch_up()
        assert tuples(lag_df.select("state", "lag_seconds")) == [expected]


def test_running_job_processes_new_feed_files(spark, tmp_path, output):
    feed = Feed(spark, tmp_path, VERSIONS)
    job = track_key_usage(feed.stream(), output)
    query = job.start(every="100 milliseconds")
    try:
        for count, key in enumerate("ab", 1):
            feed.deliver(sealed(key))
            query.processAllAvailable()
            assert tuples(job.result().select("live_objects")) == [(count,)]
    finally:
        query.stop()


def test_single_file_archive_is_replayed_in_multiple_batches(spark, folders, output):
    batch_sizes = []
    tables = Tables(spark, folders["awkward"])
    stream_df = replay(spark, tables.path(VERSIONS), VERSION_SCHEMA)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=output
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == tables.versions.count()


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(spark, output):
    table = UpsertTable(spark, output, ["id"])
    for batch_id in (0, 1, 1):
        table.upsert(spark.range(1), batch_id)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.upsert(spark.range(1), 0)


def test_upsert_table_compaction_preserves_rows(spark, output, monkeypatch):
    monkeypatch.setattr("lakeseal.streaming.upserts.FOLD_EVERY", 2)
    table = UpsertTable(spark, output, ["id"])
    expected = {}
    for batch_id in range(7):
        ids = range(batch_id % 3, batch_id + 1)
        batch_df = spark.range(ids.start, ids.stop, 1, 1).selectExpr(
            "id", f"{batch_id} AS value"
        )
        assert sorted(tuples(table.upsert(batch_df, batch_id))) == [
            (n, batch_id) for n in ids
        ]
        expected |= dict.fromkeys(ids, batch_id)
        assert sorted(tuples(table.read())) == sorted(expected.items())

    assert [run.number for run in table.folded_runs()] == [0, 1, 2, 4]
    for run in table.folded_runs():
        shutil.rmtree(run.folder.removeprefix("file:"))
    assert sorted(tuples(table.read())) == sorted(expected.items())
    with pytest.raises(FileNotFoundError, match="missing"):
        table.read_after(4)


def test_stream_deletes_only_its_own_compacted_runs(spark, output, monkeypatch):
    monkeypatch.setattr("lakeseal.streaming.upserts.FOLD_EVERY", 2)
    monkeypatch.setattr("lakeseal.streaming.upserts.GRACE_BATCHES", 1)
    for batch_ids in ([0], [1, 2, 3, 4]):
        table = UpsertTable(spark, output, ["id"])
        for batch_id in batch_ids:
            table.upsert(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert [run.number for run in list_published_runs(spark, output)] == [0, 3, 4]
    assert table.read().count() == 5


def test_lookup_prunes_zones_and_shuffles_hot_key_once_per_task(spark, output, setting):
    table = UpsertTable(spark, output, ["id"], zone=xxhash64("id"))
    table.upsert(spark.range(0, 400_000, 1, 1), 0)
    lookup_keys_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "if(id = 9, 123456L, 7L) AS id"
    )
    with setting(BROADCAST_LIMIT_SETTING, "0"):
        matched_df = table.read_after(0, lookup_keys_df)
    assert sorted(matched_df.collect()) == [(7,), (123456,)]
    assert 0 < count_scanned_rows(matched_df) < 100_000
    shuffles = [
        node for node in get_plan_nodes(matched_df) if node.nodeName() == "Exchange"
    ]
    lookup_key_shuffles = [
        node for node in shuffles if "Scan parquet" not in node.toString()
    ]
    assert [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in lookup_key_shuffles
    ] == [3]
