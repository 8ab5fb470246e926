"""Helpers for building small synthetic corpora and checking results against brute force."""

import random
import re

import duckdb
from pyspark.sql.functions import lit

from lakeseal.llm.tables import corpus_sql
from tests.support.rows import assert_same_rows, tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id kept score label group value digest rest positions n_rows n_words host length n_tokens"
    " shard payload matches findings component_id vector weight refers_to"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break here \x00 \U0001f600 É é",
]


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, length):
    """Generate random words. Different seeds produce lists with practically no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("klmnoprstuvwé", k=rng.randint(3, 11)))
        for _ in range(length)
    ]


def with_conflicting_columns(df):
    """Add a dummy column for each conflicting name not already in the DataFrame."""
    return df.withColumns(
        {name: lit("junk") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def expected_components(nodes, edges):
    component = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def assert_matches_sql(spark, query, folder):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    result = query(spark, folder)
    expected = connection.sql(corpus_sql(query))
    assert result.columns == expected.columns
    assert_same_rows(tuples(result), expected.fetchall())


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
