"""Executor-side functions that list, read and write a file tree using Arrow batches.

A plaintext object's file contains only its content. An encrypted object's file starts with a
preamble (a magic number, then the header's length and CRC-32) and a JSON header with its metadata
and wrapped key. Storing them in one file means a crash cannot separate a payload from its key.

Content is streamed as *chunks*, consecutive rows within a task, so no file has to fit in memory.
"""

import os
import struct
import sys
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

from lakeseal.sources.volumes import FILE, FOLDER, STAGING, Entry, Volume, open_volume

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"\x89SEAL\r\n\x01"
PREAMBLE = ">8sII"
PREAMBLE_BYTES = struct.calcsize(PREAMBLE)
BATCH_ROWS = 4096
BATCH_BYTES = 32 * 1024 * 1024
PREFETCH_FILES = 256
DIGEST_BYTES = 256 * 1024

Batches = Iterable[pa.RecordBatch]
# Key prefixes to include for each bucket, or None to include everything.
Scope = dict[str, list[str]] | None


class FileChunk(NamedTuple):
    """An input row for the writer. A file is written only if all its chunks have status ``OK``."""

    path: str
    header: bytes | None
    is_last: bool
    status: str
    content: bytes | None
    plaintext: bytes | None
    report: tuple


class _BadChunkError(Exception):
    """Raised with the status of a failed chunk to abort writing its file."""


def walk(
    entries: Iterable[Entry], connect: Callable[[], Volume], scope: Scope, budget: int
) -> Iterator[Entry]:
    """Recursively expand the folders in ``(path, kind)`` entries into their contents.

    After ``budget`` entries have been visited, subfolders are yielded unexpanded for other tasks.
    """
    volume = connect()
    for start_path, kind in entries:
        if kind != FOLDER:
            yield start_path, kind
            continue
        pending = deque([start_path])
        while pending and (budget > 0 or pending[0] == start_path):
            for path, kind in _list_children(volume, pending.popleft(), scope):
                budget -= 1
                if kind == FOLDER and budget > 0:
                    pending.append(path)
                else:
                    yield path, kind
        yield from ((folder, FOLDER) for folder in pending)


def _list_children(volume: Volume, folder: str, scope: Scope) -> Iterator[Entry]:
    for name, kind in volume.entries(folder):
        if kind == FILE or _overlaps_scope(folder + name, scope):
            yield folder + name, kind


def _overlaps_scope(folder: str, scope: Scope) -> bool:
    if scope is None or folder.startswith(STAGING):
        return True
    bucket, _, key = folder.partition("/")
    return any(
        key.startswith(prefix) or prefix.startswith(key)
        for prefix in scope.get(bucket, ())
    )


def read_headers(files: Iterable[tuple], root: str, bare: bool) -> Iterator[tuple]:
    """Append the header, content offset, content size and read error to each ``(bucket, key)``.

    If ``bare`` is set, all files are treated as headerless. Missing files and permission errors
    are reported as ``READ_FAILED``. Other errors fail the task, which Spark retries.
    """
    volume = open_volume(root)
    for bucket, key in _prefetch_files(files, volume):
        try:
            with volume.open(f"{bucket}/{key}") as file:
                header = None if bare else read_header(file)
                offset = file.tell()
                metadata = header, offset, file.seek(0, os.SEEK_END) - offset, None
        except (FileNotFoundError, PermissionError):
            metadata = None, None, None, "READ_FAILED"
        yield bucket, key, *metadata


def _prefetch_files(files: Iterable[tuple], volume: Volume) -> Iterator[tuple]:
    """Prefetch in batches to avoid a blocking disk read per file when the tree exceeds memory."""
    files = iter(files)
    while batch := list(islice(files, PREFETCH_FILES)):
        volume.prefetch(f"{bucket}/{key}" for bucket, key in batch)
        yield from batch


def read_header(file: BinaryIO) -> bytes | None:
    """Return an encrypted file's header or ``None``, leaving the file positioned at its content."""
    preamble = file.read(PREAMBLE_BYTES)
    if len(preamble) == PREAMBLE_BYTES:
        magic, length, checksum = struct.unpack(PREAMBLE, preamble)
        if magic == MAGIC and 0 < length <= file.seek(0, os.SEEK_END):
            file.seek(PREAMBLE_BYTES)
            header = file.read(length)
            if zlib.crc32(header) == checksum:
                return header
    file.seek(0)
    return None


def encode_file_header(header: bytes | None) -> bytes:
    """Encode an encrypted file's preamble and header. Return empty bytes if there is no header."""
    if header is None:
        return b""
    return struct.pack(PREAMBLE, MAGIC, len(header), zlib.crc32(header)) + header


def read_chunks(files: Iterable[tuple], root: str) -> Iterator[tuple]:
    """Yield ``(*extra, index, is_last, bytes)`` per chunk of each input file.

    Input rows are ``(path, offset, size, chunk_size, *extra)``. The last chunk's content is null
    if the path is null, or if the file is missing, is inaccessible or has changed size.
    """
    volume = open_volume(root)
    for path, offset, size, chunk_size, *extra in files:
        index, content = 0, None
        try:
            if path is not None:
                with volume.open(path) as file:
                    file.seek(offset)
                    while size - index * chunk_size > chunk_size:
                        yield *extra, index, False, file.read(chunk_size)
                        index += 1
                    last_chunk = file.read(size - index * chunk_size)
                    if file.tell() == offset + size == file.seek(0, os.SEEK_END):
                        content = last_chunk
        except (FileNotFoundError, PermissionError):
            content = None
        yield *extra, index, True, content


def read_piece_batches(batches: Batches, root: str) -> Batches:
    """Apply ``read_chunks`` to Arrow batches without converting pass-through columns to Python."""
    schema = pa.schema(
        {
            "row": pa.int64(),
            "piece_no": pa.int64(),
            "is_last": pa.bool_(),
            "content": pa.binary(),
        }
    )
    for batch in batches:
        files = (
            (*file, i)
            for i, file in enumerate(batches_to_rows([batch.select(range(4))]))
        )
        passthrough = batch.select(range(4, batch.num_columns))
        for chunks in rows_to_batches(read_chunks(files, root), schema):
            columns = [*passthrough.take(chunks["row"]).columns, *chunks.columns[1:]]
            yield pa.record_batch(
                columns, [*passthrough.schema.names, *schema.names[1:]]
            )


def read_spans(spans: Iterable[tuple], root: str) -> Iterator[tuple]:
    """Read the byte range given by each ``(bucket, key, offset, size, ...)`` row and append it."""
    volume = open_volume(root)
    for span in spans:
        bucket, key, offset, size = span[:4]
        with volume.open(f"{bucket}/{key}") as file:
            file.seek(offset)
            content = file.read(size)
        if len(content) != size:
            raise OSError(f"{bucket}/{key} has shrunk since it was listed")
        yield *span, content


def write(rows: Iterable[tuple], root: str | None, read_back: bool) -> Iterator[tuple]:
    """Write each file from its consecutive chunks, and yield its report, status, size and digest.

    The size and digest are computed from the chunks' ``plaintext`` or, with ``read_back``, from
    the written file. Without a root, chunk statuses are checked but nothing is written.
    """
    volume = open_volume(root) if root else None
    chunks = (FileChunk(*row[:6], row[6:]) for row in rows)

    def iter_file_parts(chunk: FileChunk) -> Iterator[bytes]:
        nonlocal size
        yield encode_file_header(chunk.header)
        while chunk.status == "OK":
            yield chunk.content
            size += len(chunk.plaintext or b"")
            digest.update(chunk.plaintext or b"")
            if chunk.is_last:
                return
            chunk = next(chunks)
        status = chunk.status
        while not chunk.is_last:
            chunk = next(chunks)
        raise _BadChunkError(status)

    for first_chunk in chunks:
        size, digest, parts = 0, sha256(), iter_file_parts(first_chunk)
        try:
            if volume is None or first_chunk.status != "OK":
                deque(parts, maxlen=0)
            else:
                write_file(
                    volume,
                    first_chunk.path,
                    list(parts) if first_chunk.is_last else parts,
                )
        except _BadChunkError as error:
            yield *first_chunk.report, error.args[0], None, None
            continue
        if read_back:
            with volume.open(first_chunk.path) as file:
                digest, size = sha256(), file.seek(0, os.SEEK_END)
                file.seek(0)
                for offset in range(0, size, DIGEST_BYTES):
                    digest.update(file.read(min(DIGEST_BYTES, size - offset)))
        yield *first_chunk.report, "OK", size, digest.hexdigest()


def write_file(volume: Volume, path: str, parts: Iterable[bytes]) -> None:
    """Write one file, validating its path to prevent path traversal."""
    if not {"", ".", ".."}.isdisjoint(path.split("/")):
        raise ValueError(f"Not a path below the root: {path!r}")
    volume.write(path, parts)


def digest_pieces(batches: Batches, column: str, name: str) -> Batches:
    """Add ``name``: the SHA-256 of ``column`` across an object's chunks, set on its last chunk."""
    hasher = sha256()
    for batch in batches:
        digests = []
        for chunk, is_last in zip(
            batch[column], batch["is_last"].to_pylist(), strict=True
        ):
            if chunk.is_valid:
                hasher.update(chunk.as_buffer())
            digests.append(hasher.hexdigest() if is_last and chunk.is_valid else None)
            hasher = sha256() if is_last else hasher
        yield batch.append_column(name, pa.array(digests, pa.string()))


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*map(_column_to_list, batch.columns), strict=True)


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy where possible to avoid per-value scalars.

    NumPy preserves null strings, bytes and booleans, but would cast integers with nulls to floats.
    """
    preserves_nulls = column.type in (pa.string(), pa.binary(), pa.bool_())
    if preserves_nulls or (pa.types.is_integer(column.type) and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group tuples into Arrow batches, capped by both rows and bytes as payload sizes vary."""
    binary_indices = [i for i, field in enumerate(schema) if field.type == pa.binary()]
    batch, buffered_bytes = [], 0
    for row in rows:
        batch.append(row)
        for i in binary_indices:
            buffered_bytes += len(row[i] or b"")
        if len(batch) == BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*batch, strict=True)), schema)
            batch, buffered_bytes = [], 0
    if batch:
        yield pa.record_batch(list(zip(*batch, strict=True)), schema)
