"""Read and write WARC 1.1 archives with one gzip member per record and deduplicated payloads."""

import gzip
import string
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from hashlib import sha1
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    ifnull,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_seconds,
)

from lakeseal.execution import Lookup, materialize, working_tables
from lakeseal.filesystem import SharedPath, passing_folder
from lakeseal.llm.capture_index import index_captures
from lakeseal.llm.skew import join_groups
from lakeseal.llm.tables import read_table
from lakeseal.sources.file_trees import map_rows
from lakeseal.sources.volumes import open_volume

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields linking a record to its source row, and a revisit to its original response's row.
PAGE_FIELD = "Lakeseal-Page-ID"
ORIGINAL_FIELD = "Lakeseal-Refers-To-Page-ID"

RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, file string, offset long, length long,"
    " payload binary"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 64 * 1024


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    timestamp_column: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive each row's ``url`` and ``html``, returning each ``file``, ``n_records`` and ``size``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    gets a response record and the rest get revisit records. ``timestamp_column`` holds the capture
    time, which defaults to 1970-01-01. Files roll over on reaching ``file_bytes``, and task retries
    are idempotent.

    Null HTML becomes an empty payload, long payloads are not truncated, and a null or empty URL
    becomes ``about:blank``. Duplicate rows produce duplicate records. A row with a null ID becomes
    a response that is never referenced. Empty input produces no files.
    """
    spark = pages.sparkSession
    epoch_seconds = (
        _epoch_seconds(pages, timestamp_column) if timestamp_column else lit(None)
    )
    payload = ifnull("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        unhex(sha2(payload, 256)),
        "url",
        epoch_seconds,
        payload,
    ).toDF("page_id", "content_key", "url", "seconds", "payload")

    with working_tables(spark, "warc") as materializer:
        meets_min_size = octet_length("payload") >= min_revisit_bytes
        keys = materializer(
            captures.where(meets_min_size).select("page_id", "content_key")
        )
        originals = keys.groupBy("content_key").agg(
            F.min("page_id").alias("refers_to"), count("*").alias("n_rows")
        )
        revisits = (
            join_groups(
                keys, materializer(originals.where("n_rows > 1")), "content_key"
            )
            .where("page_id > refers_to")
            .select("page_id", "content_key", "refers_to")
            .distinct()
        )
        records = (
            captures.join(
                Lookup.measured(materializer(revisits)).join_side, keys.columns, "left"
            )
            .selectExpr(
                "page_id",
                "url",
                "ifnull(seconds, 0L) AS seconds",
                "payload",
                "refers_to",
            )
            .sortWithinPartitions("page_id", "url", "seconds", "payload")
        )
        write_partition = partial(
            _write_files,
            root=SharedPath(spark, archive_dir).uri(),
            file_bytes=file_bytes,
        )
        files = map_rows(
            records, write_partition, "file string, n_records long, size long"
        )
        return materialize(files, "warc")


def read_archives(
    files: DataFrame, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from each ``file`` in ``archive_dir`` as ``RECORD_SCHEMA``.

    ``offset`` and ``length`` locate a record's gzip member. Revisits have a null ``payload`` but
    report the original response's size and digest. Records from other writers have a null
    ``page_id``. A truncated or corrupt file fails the job.
    """
    root = SharedPath(files.sparkSession, archive_dir).uri()
    read_partition = partial(_read_files, root=root, payloads=payloads)
    partitioned_files = files.select("file").repartitionByRange(
        max(1, files.count()), "file"
    )
    return map_rows(partitioned_files, read_partition, RECORD_SCHEMA)


def _epoch_seconds(pages: DataFrame, column: str) -> Column:
    """Convert to epoch seconds, treating naive timestamps as UTC regardless of session time zone."""
    if dict(pages.dtypes)[column] == "timestamp":
        return unix_seconds(column)
    return (col(column) - expr("timestamp_ntz'1970-01-01'")).cast("long")


def _digest(content: bytes) -> str:
    return b32encode(sha1(content, usedforsecurity=False).digest()).decode()


def _serialize_record(
    page_id: int | None,
    url: str | None,
    epoch_seconds: int,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = _digest(payload)

    def make_record_id(page_key: int | str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key} {digest}').urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    warc_headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(
            f"{url} {epoch_seconds}" if page_id is None else page_id
        ),
        "WARC-Date": (EPOCH + timedelta(seconds=epoch_seconds))
        .isoformat()
        .replace("+00:00", "Z"),
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        PAGE_FIELD: page_id,
    }
    if refers_to is not None:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(refers_to),
            "WARC-Truncated": "length",
            ORIGINAL_FIELD: refers_to,
        }
    return _serialize_headers("WARC/1.1", warc_headers) + block + _DOUBLE_CRLF


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _write_files(rows: Iterable[tuple], root: str, file_bytes: int) -> Iterator[tuple]:
    volume, partition_id = open_volume(root), TaskContext.get().partitionId()
    members = (
        gzip.compress(_serialize_record(*row), compresslevel=6, mtime=0) for row in rows
    )

    def iter_file_members(first_member: bytes) -> Iterator[bytes]:
        nonlocal n_records, size
        for member in chain([first_member], members):
            yield member
            n_records, size = n_records + 1, size + len(member)
            if size >= file_bytes:
                return

    for file_index, first_member in enumerate(members):
        name, n_records, size = (
            f"{partition_id // 1000:04d}/{partition_id:07d}-{file_index:04d}.warc.gz",
            0,
            0,
        )
        volume.write(name, iter_file_members(first_member))
        yield name, n_records, size


def _read_files(rows: Iterable[tuple], root: str, payloads: bool) -> Iterator[tuple]:
    volume = open_volume(root)
    for (name,) in rows:
        with volume.open(name) as file:
            for offset, length, record in _gzip_members(file):
                if parsed := _parse_record(record, f"{name} at {offset}"):
                    *metadata, payload = parsed
                    yield *metadata, name, offset, length, payload if payloads else None


def _gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise EOFError(f"The archive ends within the record at {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_DOUBLE_CRLF)
    pairs = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_int_field(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name.lower(), "")
    return int(value) if value.removeprefix("-").isdecimal() else None


def _parse_record(record: bytes, location: str) -> tuple | None:
    warc_headers, body = _split_headers_and_body(record)
    block = body.removesuffix(_DOUBLE_CRLF)
    if not record.startswith(b"WARC/") or _parse_int_field(
        warc_headers, "Content-Length"
    ) != len(block):
        raise ValueError(f"Not one whole WARC record: {location}")
    http_headers, payload = _split_headers_and_body(block)
    record_type = warc_headers.get("warc-type")
    if record_type == "response":
        size, digest = len(payload), _digest(payload)
    elif record_type == "revisit":
        size = _parse_int_field(http_headers, "Content-Length")
        payload = None
        digest = (
            warc_headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        return None
    capture = (
        _parse_int_field(warc_headers, PAGE_FIELD),
        warc_headers.get("warc-target-uri"),
        warc_headers.get("warc-date"),
    )
    return (
        *capture,
        record_type,
        _parse_int_field(warc_headers, ORIGINAL_FIELD),
        size,
        digest,
        payload,
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return each record with its capture index position."""
    with passing_folder(spark, "archives") as archive_dir:
        files = write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        index = index_captures(read_archives(files, archive_dir, payloads=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *record_columns, "url_key", "timestamp", "capture_no", "position"
    )
