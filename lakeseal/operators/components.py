"""Connected components of a graph represented as an edge list."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from lakeseal.execution import Materializer, materialize, shuffle_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its smallest reachable node as ``component``."""
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    assignments = assign_component_ids(
        edges, partial(materialize, purpose="components")
    )
    return nodes.join(assignments, "node", "left").select(
        "node", coalesce("component", "node").alias("component")
    )


def assign_component_ids(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the ``component`` of every ``node`` except the smallest node of each component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", which need a polylogarithmic number of iterations even for long chains.
    """
    oriented_edges = _orient_edges(edges)
    while not _is_star_forest(oriented_edges := materializer(oriented_edges)):
        oriented_edges = _small_star(_large_star(oriented_edges))
    return oriented_edges.toDF("node", "component")


def with_min_neighbor(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum of the ``endpoint`` node and its neighbors, to edges with ``a > b``.

    A high-degree node can skew the join, so edges are joined on node and salt. Each node's minimum
    is replicated only for the salts that occur in its edges.
    """
    salt = pmod(xxhash64("a", "b"), lit(shuffle_partitions(edges)))
    salted = edges.withColumn("salt", salt)
    min_neighbors = (
        salted.selectExpr(
            f"stack(2, a, b, NULL, {endpoint}, {endpoint}, salt) AS ({endpoint}, near, salt)"
        )
        .groupBy(endpoint)
        .agg(F.min("near").alias("lowest"), collect_set("salt").alias("salts"))
        .select(endpoint, "lowest", explode("salts").alias("salt"))
    )
    return salted.join(min_neighbors, [endpoint, "salt"]).select("a", "b", "lowest")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``a > b``, dropping self-loops and duplicates."""
    return (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return _orient_edges(with_min_neighbor(edges, "b").selectExpr("a", "lowest AS b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return _orient_edges(
        with_min_neighbor(edges, "a").selectExpr(
            "if(b = lowest, a, b) AS a", "lowest AS b"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, is_child)")
    violation_flags = endpoints.groupBy("node").agg(
        expr("any(is_child) AND count(*) > 1").alias("tangled")
    )
    return violation_flags.where("tangled").isEmpty()
