from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, spark_partition_id

from lakeseal.execution import working_tables
from lakeseal.llm.skew import compare_in_tiles, join_groups
from tests.support.rows import tuples


def test_hot_key_rows_stay_distributed_across_partitions(spark, setting):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 4) AS key"
    )
    groups_df = df.groupBy("key").agg(count("*").alias("n_rows"))
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = join_groups(df, groups_df, "key").select(
            "id", "key", spark_partition_id()
        )
        rows = tuples(joined_df)
    assert sorted(id for id, _, _ in rows) == list(range(3000))
    assert len({partition for _, key, partition in rows if key == -1}) == 6


@pytest.mark.parametrize("fan_out", [2, 4, 4096])
def test_compares_each_pair_with_active_member_once_in_bounded_tiles(spark, fan_out):
    def emit_pairs(left, right, same_block):
        a = left["name"].to_pylist()
        b = right["name"].to_pylist()
        pairs = [sorted((x, y)) for x in a for y in b if x < y or not same_block]
        sizes = pa.array([len(a) + len(b)] * len(pairs), pa.int64())
        return pa.table({"pair": pa.array(pairs, pa.list_(pa.int64())), "size": sizes})

    members_df = spark.range(90).selectExpr(
        "id div 80 AS group", "id", "id % 3 = 0 AS active", "0.1D AS weight"
    )
    payloads_df = spark.range(90).selectExpr("id", "id AS name")
    with working_tables(spark, "test") as materialize:
        schema = "pair array<long>, size long"
        actual = tuples(
            compare_in_tiles(
                members_df, payloads_df, emit_pairs, schema, materialize, fan_out
            )
        )
    pairs = combinations(range(90), 2)
    expected = [[a, b] for a, b in pairs if a // 80 == b // 80 and 0 in (a % 3, b % 3)]
    assert sorted(pair for pair, _ in actual) == expected
    assert max(size for _, size in actual) < 40
