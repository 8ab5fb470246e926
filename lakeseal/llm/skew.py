"""Skew-tolerant joins and pairwise comparisons that spread large groups across many tasks."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, greatest, least

from lakeseal.execution import Materializer, shuffle_partitions

MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 64

# Compares rows across two blocks, or within a single block if the flag is set.
Compare = Callable[[pa.Table, pa.Table, bool], pa.Table]


def join_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``df`` to ``groups``, which has one row per key with its row count in ``n_rows``.

    Hot keys use a broadcast join to avoid shuffling their rows. A hot key must account for more
    than ``1 / MAX_HOT_KEYS`` of the rows, so fewer than ``MAX_HOT_KEYS`` keys are broadcast. Both
    inputs are scanned more than once and should be materialized.
    """
    total_rows = groups.agg(F.sum("n_rows")).first()[0] or 0
    is_hot = col("n_rows") > max(MIN_HOT_ROWS, total_rows // MAX_HOT_KEYS)
    hot_groups = groups.where(is_hot)
    non_hot_df = df.join(broadcast(hot_groups.select(join_key)), join_key, "left_anti")
    return df.join(broadcast(hot_groups), join_key).unionByName(
        non_hot_df.join(groups.where(~is_hot), join_key)
    )


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Compare,
    schema: str,
    materializer: Materializer,
    fan_out: int = 4096,
) -> DataFrame:
    """Compare each ``active`` member of a ``group`` with every other member exactly once.

    Each group is split into blocks with a total ``weight`` of about 1. ``compare`` receives two
    blocks at a time, joined to ``payloads`` on their common columns, so a task holds at most two
    blocks regardless of group size. Inactive members are not compared with each other. A member
    compared against more than ``fan_out`` blocks is replicated by multiple tasks.
    """
    join_keys = [name for name in payloads.columns if name in members.columns]
    hash_expr = f"xxhash64({', '.join(join_keys)})"
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n_rows"),
        count_if("active").alias("n_active"),
        expr("ceil(sum(if(active, least(weight, 1), 0)))").alias("active_blocks"),
        expr("ceil(sum(if(active, 0, least(weight, 1))))").alias("other_blocks"),
    )
    members_with_sizes = join_groups(
        members, materializer(group_sizes.where("n_rows > 1 AND n_active > 0")), "group"
    )
    blocks = members_with_sizes.selectExpr(
        *members.drop("active", "weight").columns,
        f"if(active, pmod({hash_expr}, active_blocks),"
        f" active_blocks + pmod({hash_expr}, other_blocks)) AS block",
        "active_blocks + if(active, other_blocks, 0) AS partners",
        "n_active = 1 AS alone",
    )
    tiles = (
        _explode_partners(blocks.join(payloads, join_keys), fan_out)
        .where("NOT (alone AND block = partner)")
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partners", "partner", "alone")
    )

    def compare_tile(key, tile):
        _, low, high = key
        left, right = (
            tile.filter(pc.equal(tile["block"], block)) for block in (low, high)
        )
        return compare(left, right, low == high)

    return tiles.groupBy("group", "low", "high").applyInArrow(compare_tile, schema)


def _explode_partners(df: DataFrame, fan_out: int) -> DataFrame:
    """Replicate each row for every ``partner`` below ``partners``, in stripes of ``fan_out``."""
    stripes = df.withColumn(
        "stripe", expr(f"explode(sequence(0, partners - 1, {fan_out}))")
    )
    exceeds_fan_out = col("partners") > fan_out
    repartitioned = stripes.where(exceeds_fan_out).repartition(
        shuffle_partitions(df), "group", "block", "stripe"
    )
    partner = expr(
        f"explode(sequence(stripe, least(stripe + {fan_out}, partners) - 1))"
    )
    return (
        stripes.where(~exceeds_fan_out)
        .union(repartitioned)
        .withColumn("partner", partner)
        .drop("stripe")
    )
