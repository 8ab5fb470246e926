"""Load objects in segments, so that they support range reads and need not fit in memory.

A run persists a segmented store as the ``segmented_objects`` and ``object_segments`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from lakeseal.execution import materialize
from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.common import byte_count, digest, total, utc_now
from lakeseal.jobs.files import plan_tree_load
from lakeseal.jobs.tree_conversion import store_as_tree
from lakeseal.operators.envelope import with_wrapped_data_key
from lakeseal.operators.marks import union_parts
from lakeseal.operators.segments import (
    SegmentedStore,
    unwrap_with_keyring,
    open_segments,
    plan_segment_reads,
    encrypt_spans,
    join_segments_in_parts,
)
from lakeseal.plans.load import plan_load
from lakeseal.schemas import (
    KEY_ID_COLUMNS,
    OBJECT_ID_COLUMNS,
    SEGMENT_COLUMNS,
    SEGMENTED_OBJECT_COLUMNS,
)
from lakeseal.sources.file_trees import list_tree, read_file_spans, read_task_count
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables

SEGMENT_BYTES = 1024 * 1024
SPAN_BYTES = 8 * 1024 * 1024


def store_from_run(run: Run) -> SegmentedStore:
    """Read the segmented store written by a run."""
    objects = run.read("segmented_objects").select(SEGMENTED_OBJECT_COLUMNS)
    return SegmentedStore(objects, run.read("object_segments").select(SEGMENT_COLUMNS))


def load_in_segments(
    objects: DataFrame,
    manifest: Manifest,
    ring: Keyring,
    output: str,
    segment_bytes: int = SEGMENT_BYTES,
) -> Run:
    """Encrypt each loadable object that has content and a usable key into segments.

    An object's metadata is written with its first segment, so that both have the same data key.
    """
    ready = plan_load(objects, manifest, ring).where(
        "status = 'READY' AND content IS NOT NULL"
    )
    with_metadata = _with_segment_metadata(
        ready.withColumn("size", byte_count("content")), segment_bytes
    )
    segments = encrypt_spans(with_metadata.withColumn("first_segment", lit(0)))
    object_metadata = when(
        col("segment_no") == 0, struct(SEGMENTED_OBJECT_COLUMNS)
    ).alias("object")
    with new_run(objects.sparkSession, output) as run:
        written = run.write(
            "object_segments", segments.select(*SEGMENT_COLUMNS, object_metadata)
        )
        run.write(
            "segmented_objects", written.where("segment_no = 0").select("object.*")
        )
    return run


def load_tree_in_segments(
    spark: SparkSession,
    root: str,
    manifest: Manifest,
    ring: Keyring,
    output: str,
    segment_bytes: int = SEGMENT_BYTES,
    span_bytes: int = SPAN_BYTES,
) -> Run:
    """Encrypt the selected files into segments, regardless of their size or content.

    Each file is read in spans of about ``span_bytes``, possibly by many tasks. These must share
    one data key, even across retries, so the object metadata is written first. Files that cannot
    be loaded go to ``failures``, and entries that are not objects go to ``set_aside``.
    """
    listing = list_tree(spark, root, manifest.scope)
    plan = plan_tree_load(listing.files, root, manifest, ring).withColumns(
        {"version_id": monotonically_increasing_id(), "last_modified": utc_now()}
    )
    files = _with_segment_metadata(plan, segment_bytes)
    span_bytes = max(1, span_bytes // segment_bytes) * segment_bytes
    with new_run(spark, output) as run:
        planned = files.select(
            *SEGMENTED_OBJECT_COLUMNS, "new_label", "new_version", "status"
        )
        run.write_split(
            planned, segmented_objects="status = 'READY'", otherwise="failures"
        )
        ready = run.read("segmented_objects")
        num_tasks = read_task_count(
            spark, *ready.select(count("*"), total("content_length")).first()
        )
        span_starts = expr(
            f"explode(sequence(0, greatest(content_length - 1, 0), {span_bytes}))"
        )
        spans = (
            ready.withColumn("span_start", span_starts)
            .withColumn(
                "span_bytes", expr(f"least({span_bytes}, content_length - span_start)")
            )
            .withColumn("first_segment", expr("span_start div segment_bytes"))
            .repartition(num_tasks, "version_id", "span_start")
        )
        data_key = unwrap_with_keyring(ring, "wrapped_key", "new")
        segments = encrypt_spans(
            read_file_spans(spans, root).withColumn("data_key", data_key)
        )
        run.write_all(
            object_segments=segments.select(SEGMENT_COLUMNS),
            set_aside=listing.set_aside,
        )
    return run


def describe_segments(store: SegmentedStore, ring: Keyring) -> DataFrame:
    """Decrypt each segment independently and return its position, key ID, size and digest."""
    plan = materialize(plan_segment_reads(store.objects, ring), "segmented")
    return union_parts(
        open_segments(part, ring).select(
            *OBJECT_ID_COLUMNS,
            "segment_no",
            "plain_offset",
            "is_last",
            *KEY_ID_COLUMNS,
            byte_count("plaintext").alias("plain_bytes"),
            digest("plaintext").alias("plain_sha256"),
        )
        for part in join_segments_in_parts(plan, store.segments, *OBJECT_ID_COLUMNS)
    )


def _with_segment_metadata(plan: DataFrame, segment_bytes: int) -> DataFrame:
    return with_wrapped_data_key(plan).withColumns(
        {
            "content_length": col("size"),
            "segment_bytes": lit(segment_bytes).cast("bigint"),
            "content_md5": lit(None).cast("string"),
            "sse_kms_key_id": col("key_arn"),
        }
    )


def encrypt_in_segments(
    spark: SparkSession, data_dir: str, *, segment_bytes: int = 4096
) -> DataFrame:
    """Encrypt the loadable objects in segments, then decrypt and describe each independently."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "segments")
    run = load_in_segments(
        tables.objects, tables.load_manifest, tables.ring, output, segment_bytes
    )
    return describe_segments(store_from_run(run), tables.ring)


def encrypt_files_in_segments(
    spark: SparkSession, data_dir: str, *, segment_bytes: int = 4096
) -> DataFrame:
    """Encrypt a file tree of the plaintext objects in segments, without buffering whole files."""
    tables = Tables(spark, data_dir)
    root = store_as_tree(tables, "wrapped_key IS NULL")
    output = create_scratch_folder(spark, "segments")
    load_args = tables.load_manifest, tables.ring
    run = load_tree_in_segments(spark, root, *load_args, output, segment_bytes)
    return describe_segments(store_from_run(run), tables.ring)
