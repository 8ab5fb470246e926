"""Compare each exact query with its equivalent SQL or the row-by-row reference model."""

from functools import cache

import duckdb
import pytest

from lakeseal.catalog import equivalent_sql, named_queries
from lakeseal.execution import BROADCAST_LIMIT_SETTING
from tests.support.model import ReferenceModel
from tests.support.rows import SCHEMAS, assert_same_rows, tuples

QUERIES = named_queries()
EXACT_QUERIES = [name for name in QUERIES if not name.startswith(("approx_", "learn_"))]
CONCURRENT_QUERIES = 6

get_reference_model = cache(ReferenceModel)


def assert_matches_reference(spark, name, data_dir):
    # Ciphertext is nondeterministic, so the envelope tests verify it by decrypting it instead.
    result_df = QUERIES[name](spark, data_dir).drop("content", "wrapped_key")
    if sql := equivalent_sql(QUERIES[name]):
        conn = duckdb.connect()
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(tuples(result_df), expected.fetchall())
    else:
        assert_same_rows(
            tuples(result_df), getattr(get_reference_model(data_dir), name)()
        )


@pytest.mark.parametrize(
    "name",
    [
        "data_key_reuse_audit",
        "merge_store_changes",
        "promote_rotated_copies",
        "purge_loaded_plaintext",
        "rotate_manifest_resume",
        "rotation_batches",
        "sampled_decrypt_check",
        "stream_key_usage",
        "writes_under_stale_keys",
    ],
)
def test_query_matches_reference_with_zero_broadcast_limit(
    spark, name, folders, setting
):
    with setting(BROADCAST_LIMIT_SETTING, "0"):
        assert_matches_reference(spark, name, folders["awkward"])
