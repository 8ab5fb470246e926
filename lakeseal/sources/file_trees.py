"""An object store backed by a file tree, one file per object at ``<root>/<bucket>/<object_key>``.

Files are read and written as *chunks*: consecutive rows within a task, with ``piece_no`` and
``is_last`` columns. Their order matters, so there must be no shuffle between reader and writer.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from lakeseal.execution import materialize
from lakeseal.filesystem import SharedPath
from lakeseal.functions.common import sql_string_literal
from lakeseal.functions.names import object_path
from lakeseal.functions.status import first_matching_status, if_ready
from lakeseal.schemas import OBJECT_COLUMNS, OBJECT_ID_COLUMNS, OBJECT_SCHEMA
from lakeseal.sources import file_tasks
from lakeseal.sources.file_tasks import Scope, rows_to_batches, batches_to_rows
from lakeseal.sources.volumes import FILE, FOLDER, STAGING, Volume, open_volume

ENTRIES_PER_LISTING_TASK = 100_000
FOLDERS_PER_LISTING_TASK = 1_000
BYTES_PER_READ_TASK = 256 * 1024 * 1024
FILES_PER_READ_TASK = 10_000
RANGES_PER_READ_TASK = 128

# If the header has ``segment_bytes``, the content is a sequence of segments, not a single message.
_HEADER_SCHEMA = StructType(
    [
        field
        for field in OBJECT_SCHEMA
        if field.name not in (*OBJECT_ID_COLUMNS, "size", "content")
    ]
).add("segment_bytes", LongType())
_HEADER_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class Listing(NamedTuple):
    """The ``bucket`` and ``object_key`` of each file, and the ``path`` of each skipped entry.

    The ``status`` in ``set_aside`` is ``NOT_A_FILE`` (such as a symlink), ``BAD_NAME`` (not UTF-8),
    ``NO_BUCKET`` (a file directly under the root) or ``UNFINISHED`` (left by a killed writer).
    """

    files: DataFrame
    set_aside: DataFrame


def map_rows(
    df: DataFrame, task: Callable[[Iterable[tuple]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Run an I/O task over each partition's rows, transferring them in Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: rows_to_batches(task(batches_to_rows(batches)), arrow_schema),
        schema,
    )


def list_tree(
    spark: SparkSession,
    root: str,
    scope: Scope = None,
    entries_per_task: int = ENTRIES_PER_LISTING_TASK,
) -> Listing:
    """List all files, including hidden and empty ones, partitioned for reading.

    ``scope`` maps buckets to key prefixes. Folders that cannot contain matching keys are pruned.
    """
    connect = partial(open_volume, SharedPath(spark, root).uri())
    root_df = spark.range(0, 1, 1, 1).selectExpr("'' AS path")
    return list_folders(root_df, connect, scope, entries_per_task)


def list_folders(
    folders: DataFrame,
    connect: Callable[[], Volume],
    scope: Scope,
    entries_per_task: int = ENTRIES_PER_LISTING_TASK,
    listing_tasks: int | None = None,
) -> Listing:
    """Recursively list each ``path`` on the volume that tasks open with ``connect``.

    Each task visits a bounded number of entries and returns its unvisited folders. These are
    repartitioned for the next pass, so even a tree skewed toward one bucket is listed in parallel.
    """
    parallelism = folders.sparkSession.sparkContext.defaultParallelism
    is_folder = col("kind") == FOLDER

    def expand_folders(entries: DataFrame, budget: int) -> DataFrame:
        walk = partial(file_tasks.walk, connect=connect, scope=scope, budget=budget)
        return map_rows(entries, walk, "path string, kind string")

    # The folders visited within a budget depend on entry order, which can change on a task retry.
    # List one full level at a time before a shuffle to keep its input deterministic.
    top_level = expand_folders(
        folders.select("path", lit(FOLDER).alias("kind")), budget=0
    )
    frontier = expand_folders(
        top_level.repartition(listing_tasks or parallelism, "path"), budget=0
    )
    pass_results, num_pending, num_files = [], 1, 0
    while num_pending:
        num_tasks = listing_tasks or max(
            parallelism, num_pending // FOLDERS_PER_LISTING_TASK
        )
        repartitioned = frontier.repartition(num_tasks, "path")
        walked = expand_folders(repartitioned, entries_per_task)
        listed = materialize(
            walked.withColumn("place", monotonically_increasing_id()), "listing"
        )
        num_pending, num_new = listed.select(
            count_if(is_folder), count_if(~is_folder)
        ).first()
        num_files += num_new
        pass_results.append(listed)
        frontier = listed.where(is_folder).drop("place")

    skip_reason = first_matching_status(
        UNFINISHED=f"startswith(path, {sql_string_literal(STAGING)})",
        NO_BUCKET=f"kind = '{FILE}' AND NOT contains(path, '/')",
    )
    entries = reduce(DataFrame.union, pass_results).where(~is_folder)
    entries = entries.select(
        "path", "place", coalesce(skip_reason, "kind").alias("status")
    )
    files = entries.where(col("status") == FILE).selectExpr(
        "substring_index(path, '/', 1) AS bucket",
        "substr(path, instr(path, '/') + 1) AS object_key",
        "place",
    )
    return Listing(
        _repartition_by_listing_range(files, num_files),
        entries.where(col("status") != FILE).drop("place"),
    )


def _repartition_by_listing_range(files: DataFrame, num_files: int) -> DataFrame:
    """Repartition files by contiguous ranges of their listing position, ``place``.

    Without this locality, each file in a large tree costs a source and a destination directory
    lookup. Ranges are short so that a folder of many or large files still spans many tasks.
    """
    num_tasks = read_task_count(files.sparkSession, num_files)
    range_size = max(1, num_files // (num_tasks * RANGES_PER_READ_TASK))
    return files.repartition(num_tasks, expr(f"place div {range_size}")).drop("place")


def read_task_count(spark: SparkSession, num_files: int, total_bytes: int = 0) -> int:
    """Return the number of read tasks to use for the given file count and total size."""
    parallelism = spark.sparkContext.defaultParallelism
    return max(
        parallelism,
        num_files // FILES_PER_READ_TASK,
        total_bytes // BYTES_PER_READ_TASK,
    )


def read_file_metadata(files: DataFrame, root: str, bare: bool = False) -> DataFrame:
    """Read file headers into an object table with null content.

    A plaintext file has no metadata except its size, and ``bare`` treats every file as plaintext.
    Adds ``segment_bytes``, ``content_start`` and ``read_error`` (``READ_FAILED`` or null).
    """
    headers = map_rows(
        files.select(OBJECT_ID_COLUMNS).sortWithinPartitions(OBJECT_ID_COLUMNS),
        partial(file_tasks.read_headers, root=_resolve_uri(files, root), bare=bare),
        "bucket string, object_key string, header binary, content_start bigint, size bigint,"
        " read_error string",
    )
    header = from_json(col("header").cast("string"), _HEADER_SCHEMA, _HEADER_OPTIONS)
    parsed = headers.withColumns(
        {"header": header, "content": lit(None).cast("binary")}
    )
    parsed = parsed.select("*", "header.*")
    return parsed.select(
        *OBJECT_COLUMNS, "segment_bytes", "content_start", "read_error"
    )


def read_chunks(plan: DataFrame, root: str, chunk_size: Column) -> DataFrame:
    """Expand each file metadata row into one row per chunk of its ``content``, in order.

    A null ``chunk_size`` reads the whole file as one chunk. A file that is not ``READY`` yields
    one chunk with null content. If a file cannot be read in full, its last chunk has null content.
    """
    metadata = plan.drop("content", "content_start")
    read_size = greatest(coalesce(chunk_size, "size"), lit(1)).alias("piece_bytes")
    extent = [
        if_ready(object_path()).alias("path"),
        "content_start",
        col("size").alias("extent"),
    ]
    return plan.select(*extent, read_size, *metadata.columns).mapInArrow(
        partial(file_tasks.read_piece_batches, root=_resolve_uri(plan, root)),
        f"{metadata.schema.toDDL()}, piece_no bigint, is_last boolean, content binary",
    )


def read_file_spans(spans: DataFrame, root: str) -> DataFrame:
    """Add ``content`` by reading ``span_bytes`` bytes at ``span_start`` from each row's file."""
    span_columns = [*OBJECT_ID_COLUMNS, "span_start", "span_bytes"]
    reordered = spans.select(*span_columns, *spans.drop(*span_columns).columns)
    read = partial(file_tasks.read_spans, root=_resolve_uri(spans, root))
    return map_rows(reordered, read, f"{reordered.schema.toDDL()}, content binary")


def with_object_digest(chunks: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the SHA-256 of ``column`` across an object's chunks, set on its last chunk."""
    add_digest = partial(file_tasks.digest_pieces, column=column, name=name)
    return chunks.mapInArrow(add_digest, f"{chunks.schema.toDDL()}, {name} string")


def write_object_files(
    chunks: DataFrame, root: str | None, report_cols: list[str]
) -> DataFrame:
    """Write objects whose chunks are all ``OK``. Encrypted objects get a metadata header.

    Returns one row per object with ``report_cols``, the first non-``OK`` status (or ``OK``), and
    the ``content_length`` and ``plain_sha256`` of the chunks' ``plaintext``. Without an ``is_last``
    column, each row is a whole object. Without a root, nothing is written.

    Like ``write_plaintext_files``, this is lazy: files are written when the result is evaluated.
    A retried task overwrites its files.
    """
    fields = [name for name in _HEADER_SCHEMA.fieldNames() if name in chunks.columns]
    header = when(
        expr("wrapped_key IS NOT NULL"), to_json(struct(fields), _HEADER_OPTIONS)
    )
    plaintext = col("plaintext") if "plaintext" in chunks.columns else lit(None)
    results = _write_files(
        chunks, root, header, col("content"), plaintext, report_cols, read_back=False
    )
    return results.toDF(*report_cols, "status", "content_length", "plain_sha256")


def write_plaintext_files(
    chunks: DataFrame, root: str, report_cols: list[str]
) -> DataFrame:
    """Write ``plaintext`` to headerless files, with the same semantics as ``write_object_files``.

    These are not authenticated later, so each is read back for ``file_bytes`` and ``file_sha256``.
    """
    null_col = lit(None)
    results = _write_files(
        chunks, root, null_col, col("plaintext"), null_col, report_cols, read_back=True
    )
    return results.toDF(*report_cols, "status", "file_bytes", "file_sha256")


def _write_files(
    chunks: DataFrame,
    root: str | None,
    header: Column,
    content: Column,
    plaintext: Column,
    report_cols: list[str],
    read_back: bool,
) -> DataFrame:
    is_last = col("is_last") if "is_last" in chunks.columns else lit(True)
    header = header.cast("binary")
    plaintext = plaintext.cast("binary")
    fields = [object_path(), header, is_last, "status", content, plaintext]
    df = chunks.select(*fields, *report_cols).toDF(
        *file_tasks.FileChunk._fields[:-1], *report_cols
    )
    write = partial(
        file_tasks.write, root=root and _resolve_uri(chunks, root), read_back=read_back
    )
    result_ddl = "status string, byte_count bigint, sha256 string"
    return map_rows(
        df, write, f"{chunks.select(report_cols).schema.toDDL()}, {result_ddl}"
    )


def _resolve_uri(df: DataFrame, root: str) -> str:
    return SharedPath(df.sparkSession, root).uri()
