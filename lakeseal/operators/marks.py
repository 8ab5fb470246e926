"""Join results computed on narrow rows back to the payload rows without shuffling payloads.

The lookup rows are sorted by the source file of the rows they match. The files are then read in
groups, and each group is broadcast joined with only its own lookup rows.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from lakeseal.execution import broadcast_limit, materialize, estimate_row_bytes
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.tables import file_metadata

MIN_PART_BYTES = 16 * 1024


def broadcast_join_in_parts(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str = "left",
    on: Sequence[str] = OBJECT_ID_COLUMNS,
) -> Iterator[DataFrame]:
    """Yield the parts of a ``left`` or ``inner`` join with the distinct rows of a flat table.

    The broadcast limit applies per part, so the parts should be computed sequentially. An inner
    join scans only the files that contain a matching row. Input that is not a direct file scan is
    treated as a single file and is scanned once per part.
    """
    file_path = file_metadata(df, "file_path")
    source_df = df.withColumn(
        "source_file", lit("") if file_path is None else file_path
    )
    join_keys = [*on, "source_file"]
    file_lookup_df = source_df.select(join_keys).join(lookup_df, list(on)).distinct()
    file_lookup_df = materialize(
        file_lookup_df.sortWithinPartitions("source_file"), "marks"
    )
    sizes = (
        file_lookup_df.groupBy("source_file")
        .agg(F.sum(estimate_row_bytes(file_lookup_df)))
        .collect()
    )
    max_bytes = max(MIN_PART_BYTES, broadcast_limit(df))
    for group_filter, files, group_bytes in group_files_by_size(sizes, max_bytes):
        if how == "inner":
            group_filter &= col("source_file").isin(files)
        num_parts = max(1, math.ceil(group_bytes / max_bytes))
        for index in range(num_parts):
            part_filter = group_filter & (
                num_parts == 1 or pmod(xxhash64(*on), lit(num_parts)) == index
            )
            broadcast_df = broadcast(file_lookup_df.where(part_filter))
            yield source_df.where(part_filter).join(broadcast_df, join_keys, how).drop(
                "source_file"
            )


def group_files_by_size(
    sizes: Iterable[tuple[str, int]], max_bytes: int
) -> Iterator[tuple[Column, list[str], int]]:
    """Group files in path order up to ``max_bytes``, yielding (predicate, files, size) per group.

    The predicates are ``source_file`` ranges that together cover all paths, even unlisted ones.
    """
    groups, group_sizes = [[]], [0]
    for file_path, size in sorted(sizes):
        if groups[-1] and group_sizes[-1] + size > max_bytes:
            groups.append([])
            group_sizes.append(0)
        groups[-1].append(file_path)
        group_sizes[-1] += size
    split_predicates = [col("source_file") >= files[0] for files in groups[1:]]
    lower_bounds = [lit(True), *split_predicates, lit(False)]
    for index, files in enumerate(groups):
        yield lower_bounds[index] & ~lower_bounds[index + 1], files, group_sizes[index]


def union_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the parts, materializing all but the last so only one broadcast exists at a time."""
    *leading_parts, last_part = parts
    return reduce(
        DataFrame.union,
        [*(materialize(part, "part") for part in leading_parts), last_part],
    )


def exclude_objects(objects: DataFrame, excluded_df: DataFrame) -> Iterator[DataFrame]:
    """Anti-join ``objects`` with ``excluded_df`` on object ID, yielding the result in parts."""
    for part in broadcast_join_in_parts(
        objects, excluded_df.selectExpr(*OBJECT_ID_COLUMNS, "true AS is_named")
    ):
        yield part.where("is_named IS NULL").select(objects.columns)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add ``place``, a row ID that distinguishes duplicate rows and is stable across scans.

    The ID needs file metadata, so input that is not a direct file scan is materialized first.
    """
    if file_metadata(df, "row_index") is None:
        df = materialize(df, "placed")
    row_id = xxhash64(file_metadata(df, "file_path"), file_metadata(df, "row_index"))
    return df.withColumn("place", row_id)
