"""Tests for rotating and importing encryption client formats. All corruption is synthetic."""

from lakeseal.jobs.client_objects import import_client_objects, rotate_client_objects
from tests.support.client_objects import FORMATS, client_object, decrypt_client_object
from tests.support.model import canonical
from tests.support.rows import (
    NEW_KEY,
    OLD_KEY,
    collect_by_key,
    decrypt_row,
    sealed,
    tuples,
)


def test_rotated_copies_preserve_format_and_decrypt_with_new_key(make_tables, output):
    cases = {
        f"{v}-{size}": (b"x" * size, v) for v in FORMATS for size in (0, 15, 16, 1000)
    }
    sources = {key: client_object(key, *case) for key, case in cases.items()}
    tables = make_tables(*sources.values())
    run = rotate_client_objects(
        tables.objects, tables.rotation_manifest, tables.ring, output
    )

    copies = collect_by_key(run.read("copies"), "source_key")
    for key, (plaintext, _) in cases.items():
        copy = copies[key]
        metadata = dict(copies[key]["user_metadata"])
        assert metadata.keys() == sources[key]["user_metadata"].keys()
        assert metadata["x-amz-matdesc"] == canonical(NEW_KEY)
        assert decrypt_client_object(metadata, copy["content"]) == plaintext
        assert copy["size"] == len(copy["content"])


def test_rotation_rejects_invalid_and_unsupported_objects(make_tables, output):
    intact_row = client_object("cut", b"x" * 40, "V1")
    undecryptable = [
        *(
            client_object(f"wrong-key-{n}", b"text", "V1", kek=n.to_bytes(32))
            for n in range(2000)
        ),
        client_object("wrong-key", b"text", "V2", kek=bytes(32)),
        client_object("wrong-gcm-key", b"text", "V2_GCM", kek=bytes(32)),
        client_object("iv", b"text", "V2", **{"x-amz-iv": "not base64!"}),
        intact_row | {"content": intact_row["content"][:32]},
    ]
    metadata_mismatches = [
        client_object(
            "length", b"text", "V1", **{"x-amz-unencrypted-content-length": "5"}
        ),
        client_object(
            "md5", b"text", "V1", **{"x-amz-unencrypted-content-md5": "AAAA"}
        ),
        client_object("content-md5", b"text", "V1") | {"content_md5": "AAAA"},
    ]
    unsupported = [
        sealed("own"),
        client_object("kms", b"text", "V2", **{"x-amz-wrap-alg": "kms"}),
    ]
    tables = make_tables(*undecryptable, *metadata_mismatches, *unsupported)
    run = rotate_client_objects(
        tables.objects, tables.rotation_manifest, tables.ring, output
    )
    assert dict(tuples(run.read("status").groupBy("status").count())) == {
        "DECRYPT_FAILED": len(undecryptable),
        "CLAIM_WRONG": len(metadata_mismatches),
        "UNSUPPORTED_FORMAT": len(unsupported),
    }


def test_import_converts_to_native_format_and_preserves_user_metadata(
    make_tables, output
):
    noncanonical_descriptor = '{"dpKekLabel": "kek_billing", "dpKekVersion": "v1"}'
    metadata = {"owner": "finance", "x-amz-matdesc": noncanonical_descriptor}
    sources = [client_object(name, name.encode(), name, **metadata) for name in FORMATS]
    tables = make_tables(
        client_objects=[row | {"content_type": "text/csv"} for row in sources]
    )
    run = import_client_objects(tables.client_objects, tables.ring, output, FORMATS)
    imported = collect_by_key(run.read("objects"))
    for name in FORMATS:
        row = imported[name]
        assert (decrypt_row(row), row["content_type"]) == (name.encode(), "text/csv")
        assert dict(row["user_metadata"]) == metadata | {
            "x-amz-matdesc": canonical(OLD_KEY)
        }
