"""Tests for the output tables of jobs that merge into or delete from an existing set of objects."""

from datetime import timedelta

import pytest

from lakeseal.jobs.exposure import migrate_to_ring_keys, replace_key
from lakeseal.jobs.finish import promote, purge_plaintext
from lakeseal.jobs.listing import read_listing, write_listing
from lakeseal.jobs.load import load
from lakeseal.jobs.merge import merge_changes
from lakeseal.jobs.metadata_updates import apply_updates
from lakeseal.jobs.recovery import recover_keys
from lakeseal.jobs.resume import resume_load, resume_rotation
from lakeseal.jobs.rewrap import rewrap
from lakeseal.jobs.rotate import rotate
from lakeseal.schemas import OBJECT_COLUMNS
from lakeseal.sources.runs import get_latest_run
from lakeseal.sources.tables import Tables
from tests.support import aes
from tests.support.model import ReferenceModel, arn_key, canonical
from tests.support.rows import (
    ARN,
    NEW_KEY,
    NOON,
    OLD_KEY,
    assert_same_rows,
    collect_by_key,
    unwrap_row_key,
    plain,
    decrypt_row,
    sealed,
    tuples,
)

ONE_SECOND_AFTER_NOON = NOON + timedelta(seconds=1)


def test_resume_rotation_replaces_stale_copies_and_preserves_others(
    make_tables, output
):
    current = sealed(
        "re-encrypted/done", under=NEW_KEY, last_modified=ONE_SECOND_AFTER_NOON
    )
    orphan = sealed("re-encrypted/gone")
    stale = sealed("re-encrypted/stale", b"old", NEW_KEY)
    sources = [sealed("done"), sealed("stale", b"new"), sealed("fresh"), plain("bad")]
    tables = make_tables(*sources, current, orphan, stale)
    run = resume_rotation(tables.objects, tables.rotation_manifest, tables.ring, output)

    copies = collect_by_key(run.read("copies"))
    assert set(copies) == {
        f"re-encrypted/{key}" for key in ("done", "gone", "stale", "fresh")
    }
    assert copies["re-encrypted/done"]["content"] == current["content"]
    assert copies["re-encrypted/gone"]["content"] == orphan["content"]
    assert decrypt_row(copies["re-encrypted/stale"]) == b"new"
    assert tuples(run.read("failures").select("source_key", "status")) == [
        ("bad", "NO_DESCRIPTOR")
    ]


def test_resuming_completed_load_encrypts_nothing(make_tables, output):
    tables = make_tables(plain("a"), plain("b"))
    job_args = (tables.load_manifest, tables.ring, output)
    copies_df = load(tables.objects, *job_args).read("copies").select(OBJECT_COLUMNS)
    resumed_run = resume_load(tables.objects.union(copies_df), *job_args)
    assert collect_by_key(
        resumed_run.read("copies").select(OBJECT_COLUMNS)
    ) == collect_by_key(copies_df)
    assert resumed_run.read("skipped").count() == 2


def test_rotate_then_promote_preserves_objects_under_new_key(make_tables, output):
    tables = make_tables(sealed("a", b"first"), sealed("b", b""), plain("c"))
    job_args = (tables.rotation_manifest, tables.ring, output)
    copies_df = rotate(tables.objects, *job_args).read("copies").select(OBJECT_COLUMNS)
    promoted_df = promote(tables.objects.union(copies_df), *job_args).read("objects")

    assert promoted_df.columns == OBJECT_COLUMNS
    rows = collect_by_key(promoted_df)
    assert rows.pop("c") == collect_by_key(tables.objects)["c"]
    assert {key: decrypt_row(row) for key, row in rows.items()} == {
        "a": b"first",
        "b": b"",
    }
    assert rows["a"] == collect_by_key(copies_df)["re-encrypted/a"] | {
        "object_key": "a"
    }


def test_purge_deletes_only_originals_with_verified_copy(make_tables, output):
    originals = [plain("same", b"1"), plain("changed", b"2"), plain("alone")]
    copies = [sealed("encrypted/same", b"1"), sealed("encrypted/changed", b"1")]
    tables = make_tables(*originals, *copies)
    run = purge_plaintext(tables.objects, tables.ring, output)
    assert set(collect_by_key(run.read("deletions"))) == {"same"}
    assert collect_by_key(run.read("objects")) == collect_by_key(
        tables.objects.where("object_key != 'same'")
    )


def test_merge_overwrites_all_columns_on_put_and_is_idempotent(make_tables, output):
    put = plain("a", None, last_modified=ONE_SECOND_AFTER_NOON)
    changes = [
        put,
        put,
        plain("b", is_delete_marker=True, last_modified=ONE_SECOND_AFTER_NOON),
        sealed("c"),
    ]
    tables = make_tables(sealed("a", content_md5="old"), sealed("b"), changes=changes)
    merged_df = merge_changes(tables.objects, tables.changes, output).read("objects")

    assert merged_df.schema == tables.objects.schema
    assert set(collect_by_key(merged_df)) == {"a", "c"}
    assert collect_by_key(merged_df)["a"] == {
        name: put.get(name) for name in OBJECT_COLUMNS
    }
    second_run = merge_changes(merged_df, tables.changes, output)
    assert second_run.read("applied").isEmpty()
    assert collect_by_key(second_run.read("objects")) == collect_by_key(merged_df)


def test_replacing_leaked_key_changes_only_the_envelope(make_tables, output):
    metadata = {"owner": "finance", "x-amz-matdesc": canonical(OLD_KEY)}
    leaked = sealed("leaked", b"text", user_metadata=metadata, content_type="text/csv")
    tables = make_tables(
        leaked, sealed("cut", content=b"cut"), sealed("safe", under=NEW_KEY)
    )
    run = replace_key(tables.objects, tables.ring, *OLD_KEY, "next", "v3", output)

    before = collect_by_key(tables.objects)
    after = collect_by_key(run.read("objects").select(OBJECT_COLUMNS))
    old_row = before.pop("leaked")
    new_row = after.pop("leaked")
    assert after == before
    changed_columns = {
        name for name in OBJECT_COLUMNS if old_row[name] != new_row[name]
    }
    assert changed_columns == {"content", "wrapped_key", "user_metadata"}
    assert dict(new_row["user_metadata"]) == metadata | {
        "x-amz-matdesc": canonical(NEW_KEY)
    }
    assert decrypt_row(new_row) == b"text"
    assert aes.decrypt(unwrap_row_key(old_row), new_row["content"]) is None
    assert set(collect_by_key(run.read("still_exposed"))) == {"cut"}


def test_migrated_copies_decrypt_with_keyring_key_and_preserve_md5_and_arn(
    make_tables, output
):
    metadata = {"dpKekLabel": OLD_KEY[0], "dpKekVersion": OLD_KEY[1]}
    preserved_fields = {"content_md5": "claim", "sse_kms_key_id": ARN}
    tables = make_tables(
        sealed(
            "a", b"text", kek=arn_key(ARN), user_metadata=metadata, **preserved_fields
        )
    )
    run = migrate_to_ring_keys(tables.objects, tables.ring, output)
    (copy,) = collect_by_key(run.read("copies")).values()
    assert decrypt_row(copy) == b"text"
    assert preserved_fields.items() <= copy.items()


def test_recovered_descriptors_make_objects_decryptable(make_tables, output):
    tables = make_tables(sealed("a", b"text", user_metadata=None))
    updates_df = recover_keys(tables.objects, tables.secrets, output).read(
        "metadata_updates"
    )
    repaired_df = apply_updates(tables.objects, updates_df, output).read("objects")
    assert decrypt_row(collect_by_key(repaired_df)["a"]) == b"text"


def test_multi_pass_recovery_matches_reference_model(spark, folders, output):
    tables = Tables(spark, folders["awkward"])
    run = recover_keys(tables.objects, tables.secrets, output, keys_per_pass=12)
    result_df = run.read("metadata_updates", "lost").drop(
        "envelope_id", "key_descriptor"
    )
    assert_same_rows(
        tuples(result_df), ReferenceModel(tables.folder).recover_lost_keys()
    )


def test_rewrapped_key_is_not_applied_to_overwritten_payload(make_tables, output):
    tables = make_tables(sealed("a", b"then"))
    rewrap_run = rewrap(tables.objects, tables.rotation_manifest, tables.ring, output)
    overwritten_df = make_tables(sealed("a", b"now")).objects
    replace_run = replace_key(
        tables.objects, tables.ring, *OLD_KEY, "next", "v3", output
    )
    for objects_df in (
        overwritten_df,
        replace_run.read("objects").select(OBJECT_COLUMNS),
    ):
        run = apply_updates(objects_df, rewrap_run.read("metadata_updates"), output)
        assert collect_by_key(run.read("objects")) == collect_by_key(objects_df)


def test_read_listing_filters_by_bucket(make_tables, output):
    buckets = ["", "007", "7", "a/b", "é" * 200, "é" * 201]
    tables = make_tables(versions=[plain("a", bucket=bucket) for bucket in buckets])
    write_listing(tables.versions, output)
    run = get_latest_run(tables.spark, output)
    for bucket in buckets:
        assert tuples(read_listing(run, bucket).select("bucket")) == [(bucket,)]
