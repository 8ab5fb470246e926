"""Order-dependent aggregates for groups that are too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from lakeseal.execution import Lookup, materialize
from lakeseal.functions.common import total


def with_exclusive_running_total(
    df: DataFrame, group_col: str, order_col: str, value_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``value_col`` over the preceding rows in each group.

    A window per group would send a skewed group to a single task. Instead, the rows are range
    partitioned into roughly equal partitions. Each partition computes a local running total and
    adds an offset, the total of the preceding partitions, from a small lookup table.
    """
    partitioned_df = df.repartitionByRange(group_col, order_col).withColumn(
        "range_no", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned_df = materialize(partitioned_df, "ranges")

    preceding_frame = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(group_col).orderBy("range_no").rowsBetween(*preceding_frame)
    )
    local_window = (
        Window.partitionBy(group_col, "range_no")
        .orderBy(order_col)
        .rowsBetween(*preceding_frame)
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "range_no")
        .agg(total(value_col).alias(value_col))
        .select(
            group_col,
            "range_no",
            F.sum(value_col).over(offset_window).alias("range_start"),
        )
    )
    return (
        partitioned_df.withColumn(name, F.sum(value_col).over(local_window))
        .join(
            Lookup.computed(offsets_df, "range-starts").join_side,
            [group_col, "range_no"],
        )
        .withColumn(name, expr(f"coalesce(range_start, 0) + coalesce({name}, 0)"))
        .drop("range_no", "range_start")
    )
