"""Verify job output by decrypting it with OpenSSL. All corruption is synthetic."""

import pytest
from lakeseal.jobs.load import load, load_with_arn_keys
from lakeseal.jobs.rewrap import rewrap
from lakeseal.jobs.rotate import rotate
from lakeseal.plans.load import DerivableKeyWarning
from tests.support import aes
from tests.support.model import arn_key, canonical, unwrap
from tests.support.rows import (
    ARN,
    NEW_KEY,
    OLD_KEY,
    collect_by_key,
    unwrap_row_key,
    plain,
    decrypt_row,
    sealed,
    secret,
)

PAYLOADS = [
    b"",
    b"x",
    b"x" * 15,
    b"x" * 16,
    b"x" * 17,
    bytes(range(256)),
    b"large" * 400_000,
]


def flip_bit(data, position):
    return data[:position] + bytes([data[position] ^ 1]) + data[position + 1 :]


def test_openssl_helper_matches_published_gcm_vector():
    message = aes.encrypt(bytes(16), bytes(16), iv=bytes(12))
    assert (
        message[12:].hex()
        == "0388dace60b6a392f328c2b971b2fe78ab6e47d42cec13bdf53a67b21257bddf"
    )


def test_rotated_copies_decrypt_only_with_new_key(make_tables, output):
    sources = [sealed(str(i), payload) for i, payload in enumerate(PAYLOADS)]
    tables = make_tables(*sources)
    run = rotate(tables.objects, tables.rotation_manifest, tables.ring, output)
    copies = collect_by_key(run.read("copies"))
    for source, payload in zip(sources, PAYLOADS, strict=True):
        copy = copies[f"re-encrypted/{source['object_key']}"]
        assert decrypt_row(copy) == payload
        assert (copy["content_length"], copy["size"]) == (
            len(payload),
            len(copy["content"]),
        )
        assert unwrap(copy["wrapped_key"], NEW_KEY, secret(OLD_KEY)) is None
        assert aes.decrypt(unwrap_row_key(source), copy["content"]) is None


def test_rotated_copy_preserves_md5_and_kms_key_id_and_resets_metadata(
    make_tables, output
):
    metadata = {"x-amz-matdesc": canonical(OLD_KEY), "owner": "finance"}
    preserved = {"content_md5": "not even base64", "sse_kms_key_id": ARN}
    source = sealed("a", user_metadata=metadata, content_type="text/csv", **preserved)
    tables = make_tables(source)
    run = rotate(tables.objects, tables.rotation_manifest, tables.ring, output)
    copy = collect_by_key(run.read("copies"))["re-encrypted/a"]
    assert preserved.items() <= copy.items()
    assert copy["user_metadata"] == [("x-amz-matdesc", canonical(NEW_KEY))]
    assert copy["content_type"] == "application/octet-stream"
    assert copy["last_modified"] > source["last_modified"]


def test_data_keys_and_ivs_are_unique_across_objects_and_runs(make_tables, output):
    tables = make_tables(*(plain(str(i), b"the same") for i in range(500)))
    runs = [
        load(tables.objects, tables.load_manifest, tables.ring, output)
        for _ in range(2)
    ]
    copies = [
        copy for run in runs for copy in collect_by_key(run.read("copies")).values()
    ]
    assert {decrypt_row(copy) for copy in copies} == {b"the same"}
    assert {len(unwrap_row_key(copy)) for copy in copies} == {32}
    assert len({unwrap_row_key(copy) for copy in copies}) == 1000
    assert (
        len({copy[col][:12] for copy in copies for col in ("content", "wrapped_key")})
        == 2000
    )
    assert len({copy["version_id"] for copy in copies}) == 1000


def test_loaded_copy_has_key_descriptor_in_both_formats(make_tables, output):
    tables = make_tables(
        plain("a", content_md5="claim", user_metadata={"owner": "finance"})
    )
    run = load(tables.objects, tables.load_manifest, tables.ring, output)
    copy = collect_by_key(run.read("copies"))["encrypted/a"]
    assert dict(copy["user_metadata"]) == {
        "dpKekLabel": "kek_billing",
        "dpKekVersion": "v1",
        "x-amz-matdesc": canonical(OLD_KEY),
    }
    assert (copy["content_md5"], copy["sse_kms_key_id"]) == (None, ARN)


def test_load_with_arn_keys_warns_and_writes_loader_format(make_tables, output):
    tables = make_tables(plain("a", b"payload"))
    with pytest.warns(DerivableKeyWarning):
        run = load_with_arn_keys(tables.objects, tables.load_manifest, output)
    copy = collect_by_key(run.read("copies"))["encrypted/a"]
    assert dict(copy["user_metadata"]) == {
        "dpKekLabel": "kek_billing",
        "dpKekVersion": "v1",
    }
    data_key = unwrap(copy["wrapped_key"], OLD_KEY, arn_key(ARN))
    assert aes.decrypt(data_key, copy["content"]) == b"payload"


def test_rewrap_preserves_data_key(make_tables, output):
    source = sealed("a")
    tables = make_tables(source)
    run = rewrap(tables.objects, tables.rotation_manifest, tables.ring, output)
    update = collect_by_key(run.read("metadata_updates"))["a"]
    assert unwrap(update["wrapped_key"], NEW_KEY, secret(NEW_KEY)) == unwrap_row_key(
        source
    )
