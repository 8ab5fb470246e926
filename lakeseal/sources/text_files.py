"""Helpers for reading configuration files."""

from pyspark.sql import DataFrame, SparkSession


def is_table(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than a text file."""
    return path.rstrip("/").endswith(".parquet")


def read_one_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole text file into a single row with a ``value`` column.

    Spark skips files whose names start with ``_`` or ``.``, so raise rather than return no rows.
    """
    df = spark.read.text(path, wholetext=True)
    if len(df.inputFiles()) != 1:
        raise ValueError(
            f"Expected one file whose name has no leading '_' or '.': {path}"
        )
    return df
