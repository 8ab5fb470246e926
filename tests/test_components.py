import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from lakeseal.operators.components import connected_components, with_min_neighbor
from tests.support.rows import tuples


def test_components_match_brute_force_for_star_chain_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(150, leaf) for leaf in range(300)] + [
        (node, node + 1) for node in range(299, 320)
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(140)]
    expected = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if expected[a] != expected[b]]:
        for a, b in unmerged_edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert sorted(tuples(components_df)) == sorted(expected.items())


@pytest.mark.parametrize(("end", "hub", "lowest"), [("a", 9000, 0), ("b", -1, -1)])
def test_skewed_join_spreads_hub_edges_across_partitions(
    spark, setting, end, hub, lowest
):
    edges = [(max(hub, leaf), min(hub, leaf)) for leaf in range(4000)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    with (
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting("spark.sql.shuffle.partitions", "32"),
    ):
        joined = tuples(
            with_min_neighbor(edges_df, end).select("lowest", spark_partition_id())
        )
    assert [min_neighbor for min_neighbor, _ in joined] == [lowest] * 4000
    assert max(Counter(partition_id for _, partition_id in joined).values()) < 1000
