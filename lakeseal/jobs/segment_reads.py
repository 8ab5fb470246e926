"""Decrypt segmented objects, either in full to regular files or by byte range.

Segments are validated first, in their source partitions. Only the segments of valid objects and
ranges are then shuffled and sorted, still encrypted, and decrypted by the task that writes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, greatest, least

from lakeseal.execution import Lookup, materialize
from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions.status import (
    first_matching_status,
    if_ok,
    if_ready,
    finalize_status,
)
from lakeseal.jobs.decrypt import publish_export, written_files
from lakeseal.operators.folders import with_file_safety
from lakeseal.operators.marks import union_parts
from lakeseal.operators.segments import (
    ENVELOPE_COLUMNS,
    SEGMENT_ID_COLUMNS,
    SegmentedStore,
    check_segments,
    open_segments,
    plan_segment_reads,
    join_segments_in_parts,
)
from lakeseal.operators.selection import filter_prefix
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.file_trees import with_object_digest, write_plaintext_files
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables

# Salt the join key to spread the requests for a hot segment over up to this many tasks.
SALTS = 256


def export_segments(
    store: SegmentedStore,
    ring: Keyring,
    root: str,
    output: str,
    bucket: str | None = None,
    prefix: str = "",
) -> Run:
    """Decrypt each intact object to a regular file under ``root``, one segment at a time."""
    objects = filter_prefix(store.objects, bucket, prefix)
    plan = materialize(
        with_file_safety(plan_segment_reads(objects, ring), objects), "segmented"
    )
    status = finalize_status(UNSAFE_NAME="NOT file_safe", READY="true")
    checked = check_segments(plan, store.segments, ring).withColumn("status", status)
    checked = materialize(checked, "segmented")

    segments = union_parts(
        join_segments_in_parts(checked, store.segments, *OBJECT_ID_COLUMNS)
    )
    chunks = open_segments(
        _partition_and_sort_segments(segments, "version_id"), ring
    ).selectExpr("*", "'OK' status")
    report_columns = ["version_id", *OBJECT_ID_COLUMNS]
    outcomes = write_plaintext_files(chunks, root, report_columns).unionByName(
        checked.where("status != 'READY'").select(*report_columns, "status"),
        allowMissingColumns=True,
    )
    return publish_export(outcomes, root, output, bucket, prefix)


def read_ranges(
    store: SegmentedStore, requests: DataFrame, ring: Keyring, output: str
) -> Run:
    """Decrypt bytes ``first_byte`` to ``last_byte`` of a ``version_id`` for each ``request_id``.

    Both bounds are inclusive. A null or too large ``last_byte`` reads to the end of the object.
    The run's ``plaintext`` table holds the valid ranges as chunks keyed by ``request_id`` and
    ``plain_offset``. Its ``status`` table has one row per request, with the count of required
    segments that are missing or corrupt and the first such segment. Segments that no request
    needs are not decrypted.
    """
    plan = materialize(plan_segment_reads(store.objects, ring), "segmented")
    ranges = materialize(_plan_ranges(requests, plan, store.segments), "ranges")
    join_keys = [*SEGMENT_ID_COLUMNS, "salt"]
    parts = join_segments_in_parts(
        plan,
        store.segments,
        wanted=_explode_required_segments(ranges).select(join_keys).distinct(),
    )
    checked_parts = (
        open_segments(part, ring).selectExpr(
            *join_keys,
            *ENVELOPE_COLUMNS,
            "content",
            "content IS NOT NULL AS present",
            "plaintext IS NOT NULL AS sound",
        )
        for part in parts
    )
    required_segments = materialize(union_parts(checked_parts), "needed-segments")
    checked = materialize(_check_ranges(ranges, required_segments), "ranges")

    valid_segments = _explode_required_segments(checked).join(
        required_segments, join_keys
    )
    chunks = _slice_to_range(
        open_segments(_partition_and_sort_segments(valid_segments, "request_id"), ring)
    )
    with new_run(plan.sparkSession, output) as run:
        written = run.write(
            "plaintext", with_object_digest(chunks, "plaintext", "plain_sha256")
        )
        digests = written.where("is_last").select("request_id", "plain_sha256")
        results = checked.replace("READY", "OK", "status").join(
            digests, "request_id", "left"
        )
        status_columns = [
            "request_id",
            "version_id",
            "status",
            "bad_segments",
            "first_bad_segment",
        ]
        size = if_ok(expr("last_byte - first_byte + 1")).alias("plain_bytes")
        run.write("status", results.select(*status_columns, size, "plain_sha256"))
    return run


def _partition_and_sort_segments(segments: DataFrame, partition_key: str) -> DataFrame:
    return segments.repartition(partition_key).sortWithinPartitions(
        partition_key, "segment_no"
    )


def _plan_ranges(
    requests: DataFrame, plan: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the status and segment bounds of each request.

    Lookups stop at ``last_stored``, since an incorrect length can imply arbitrarily many segments.
    """
    last_stored = segments.groupBy("version_id").agg(
        F.max("segment_no").alias("last_stored")
    )
    objects = plan.join(last_stored, "version_id", "left").select(
        "version_id", "content_length", "segment_bytes", "last_stored", "status"
    )
    status = first_matching_status(
        NO_OBJECT="status IS NULL",
        LOCKED="status != 'READY'",
        READY="first_byte BETWEEN 0 AND last_byte",
        otherwise="BAD_RANGE",
    )
    return (
        requests.select("request_id", "version_id", "first_byte", "last_byte")
        .join(Lookup.computed(objects, "segmented").join_side, "version_id", "left")
        .withColumn(
            "last_byte", expr("least(last_byte, greatest(content_length, 0) - 1)")
        )
        .withColumn("status", status)
        .withColumn("first_segment", if_ready(expr("first_byte div segment_bytes")))
        .withColumn("last_segment", if_ready(expr("last_byte div segment_bytes")))
        .withColumn("last_stored", greatest("last_stored", "first_segment"))
        .withColumn("last_stored", least("last_stored", "last_segment"))
        .drop("content_length", "segment_bytes")
    )


def _explode_required_segments(ranges: DataFrame) -> DataFrame:
    return ranges.where("status = 'READY'").selectExpr(
        "*",
        f"pmod(xxhash64(request_id), {SALTS}) AS salt",
        "explode(sequence(first_segment, last_stored)) AS segment_no",
    )


def _check_ranges(ranges: DataFrame, required_segments: DataFrame) -> DataFrame:
    segment_stats = (
        _explode_required_segments(ranges)
        .join(required_segments, [*SEGMENT_ID_COLUMNS, "salt"], "left")
        .groupBy("request_id")
        .agg(
            count_if("present").alias("present"),
            count_if("sound").alias("sound"),
            expr("min(if(sound, NULL, segment_no)) AS first_unsound"),
        )
    )
    count = "last_segment - first_segment + 1"
    first_unstored = expr("if(last_stored < last_segment, last_stored + 1, NULL)")
    return ranges.join(segment_stats, "request_id", "left").select(
        *ranges.drop("status").columns,
        expr(f"{count} - sound AS bad_segments"),
        coalesce("first_unsound", first_unstored).alias("first_bad_segment"),
        finalize_status(
            SEGMENT_MISSING=f"present < {count}",
            SEGMENT_CHANGED=f"sound < {count}",
            READY="true",
        ).alias("status"),
    )


def _slice_to_range(decrypted: DataFrame) -> DataFrame:
    """Trim each decrypted segment to the requested byte range."""
    skip_bytes = "greatest(first_byte - plain_offset, 0)"
    length = (
        f"least(last_byte - plain_offset + 1, octet_length(plaintext)) - {skip_bytes}"
    )
    return decrypted.selectExpr(
        "request_id",
        f"plain_offset + {skip_bytes} AS plain_offset",
        f"substring(plaintext, int({skip_bytes} + 1), int({length})) AS plaintext",
        "segment_no = last_segment AS is_last",
    )


def export_segmented_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt each segmented object to a regular file and return a per-file report."""
    tables = Tables(spark, data_dir)
    store = SegmentedStore(tables.segmented_objects, tables.segments)
    folder = create_scratch_folder(spark, "export")
    run = export_segments(store, tables.ring, f"{folder}/tree", f"{folder}/runs")
    return written_files(run)


def read_segment_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the requested byte ranges and report those with corrupt or missing segments."""
    tables = Tables(spark, data_dir)
    store = SegmentedStore(tables.segmented_objects, tables.segments)
    output = create_scratch_folder(spark, "ranges")
    return read_ranges(store, tables.range_requests, tables.ring, output).read("status")
