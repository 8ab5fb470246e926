"""Helpers for reading corpus tables and the reference SQL used to validate queries on them."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` if it is unset. Several copies of
    each text batch are held outside the executor heap, and Spark's default allows up to 64 MiB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` cleaned by ``sanitize_text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def corpus_sql(query: Callable[..., DataFrame]) -> str:
    """Load the packaged brute-force DuckDB SQL that returns the same rows as ``query``."""
    return (resources.files(__package__) / f"{query.__name__}.sql").read_text("utf-8")
