"""Builders for small test tables. All keys, secrets and resource names here are synthetic."""

import base64
import hashlib
import itertools
import json
import os
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeseal.schemas import (
    CHANGE_SCHEMA,
    OBJECT_SCHEMA,
    SEGMENTED_OBJECT_COLUMNS,
    VERSION_SCHEMA,
)
from tests.support import aes
from tests.support.model import canonical, parse_descriptor, unwrap

NOON = datetime(2025, 3, 8, 12)
OLD_KEY = ("kek_billing", "v1")
NEW_KEY = ("next_billing", "v3")
ARN = "arn:example:kms:test:0:key/00000000-1111-2222-3333-444444444444"

_LINES = pa.schema({"line_no": pa.int64(), "line": pa.string()})
_OBJECTS = to_arrow_schema(OBJECT_SCHEMA)
SCHEMAS = {
    "stored_objects": _OBJECTS,
    "object_changes": to_arrow_schema(CHANGE_SCHEMA),
    "object_versions": to_arrow_schema(VERSION_SCHEMA),
    "client_objects": pa.schema(
        field
        for field in _OBJECTS
        if field.name not in ("content_length", "cipher", "wrapped_key")
    ),
    "segmented_objects": pa.schema(
        [
            *(field for field in _OBJECTS if field.name in SEGMENTED_OBJECT_COLUMNS),
            ("segment_bytes", pa.int64()),
            ("key_descriptor", pa.string()),
        ]
    ),
    "object_segments": pa.schema(
        {"version_id": pa.int64(), "segment_no": pa.int64(), "content": pa.binary()}
    ),
    "range_requests": pa.schema(
        dict.fromkeys(
            ["request_id", "version_id", "first_byte", "last_byte"], pa.int64()
        )
    ),
    "rotation_manifest": _LINES,
    "load_manifest": _LINES,
    "secrets_documents": pa.schema(
        {
            "revision": pa.int64(),
            "published_at": pa.timestamp("us"),
            "body": pa.string(),
        }
    ),
}
_version_ids = itertools.count(1)


def secret(key):
    return hashlib.sha256(repr(key).encode()).digest()


def b64(data):
    return base64.b64encode(data).decode()


def secrets_body(keys):
    """Build a JSON secrets document from keys, or from a mapping of keys to encoded secrets."""
    encoded_secrets = (
        keys if isinstance(keys, dict) else {key: b64(secret(key)) for key in keys}
    )
    body = {}
    for (label, version), encoded_secret in encoded_secrets.items():
        body.setdefault(label, {})[version] = encoded_secret
    return json.dumps(body)


def plain(key, content=b"text", **columns):
    return {
        "version_id": next(_version_ids),
        "bucket": "lake",
        "object_key": key,
        "last_modified": NOON,
        "size": len(content or b""),
        "content": content,
        "is_delete_marker": False,
        "published_at": NOON,
        **columns,
    }


def sealed(
    key, plaintext=b"text", under=OLD_KEY, kek=None, data_key=None, iv=None, **columns
):
    data_key = data_key or os.urandom(32)
    envelope = {
        "wrapped_key": aes.encrypt(
            kek or secret(under), data_key, canonical(under).encode()
        ),
        "user_metadata": {"x-amz-matdesc": canonical(under)},
        "key_descriptor": canonical(under),
    }
    return plain(key, aes.encrypt(data_key, plaintext, iv=iv), **envelope) | columns


def unwrap_row_key(row):
    key = parse_descriptor(dict(row["user_metadata"])["x-amz-matdesc"])
    return unwrap(row["wrapped_key"], key, secret(key))


def decrypt_row(row):
    return aes.decrypt(unwrap_row_key(row), row["content"])


def rotation_line(prefix="", bucket="lake", label="next", version="v3", **members):
    rule = {
        "bucket": bucket,
        "prefix": prefix,
        "dpKekLabel": label,
        "dpKekVersion": version,
    }
    return json.dumps(rule | members)


def load_line(prefix="", bucket="lake", key=OLD_KEY, arn=ARN, **members):
    rule = {"loadBucket": bucket, "prefix": prefix, "keyArn": arn}
    return json.dumps(rule | {"dpKekLabel": key[0], "dpKekVersion": key[1]} | members)


def write_table(path, table, rows):
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_folder(
    folder,
    objects=(),
    changes=(),
    versions=(),
    rotation=None,
    load=None,
    secrets=None,
    **overrides,
):
    """Write a data folder. By default, one rotation and one load rule cover the ``lake`` bucket."""

    def build_manifest_rows(lines, default):
        lines = [default] if lines is None else lines
        return [
            {"line_no": line_no, "line": line} for line_no, line in enumerate(lines)
        ]

    if secrets is None:
        secrets = [
            {
                "revision": 1,
                "published_at": NOON,
                "body": secrets_body([OLD_KEY, NEW_KEY]),
            }
        ]
    tables = {
        "stored_objects": objects,
        "object_changes": changes,
        "object_versions": versions,
        "rotation_manifest": build_manifest_rows(rotation, rotation_line()),
        "load_manifest": build_manifest_rows(load, load_line()),
        "secrets_documents": secrets,
    }
    for table in SCHEMAS:
        write_table(
            f"{folder}/{table}.parquet", table, (tables | overrides).get(table, ())
        )
    return str(folder)


def tuples(table):
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_by_key(df, column="object_key"):
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[column]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{column} is not unique"
    return rows_by_key


def assert_same_rows(actual, expected):
    actual = Counter(actual)
    expected = Counter(expected)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert not missing and not extra, f"missing {missing[:3]}, unexpected {extra[:3]}"
