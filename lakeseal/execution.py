"""Execution helpers for size-based join hints, lineage truncation and single evaluation."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from lakeseal.filesystem import passing_folder, create_scratch_folder

BROADCAST_LIMIT_SETTING = "spark.lakeseal.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
MAX_PINNED_ROWS = 20_000
_BYTES_PER_FIELD = 16

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join: broadcast if its measured size allows, otherwise shuffled."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Estimate a flat DataFrame's size in one aggregation. It should be cheap to read twice."""
        size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
        return cls(df, size_bytes < broadcast_limit(df))

    @classmethod
    def computed(cls, df: DataFrame, purpose: str) -> "Lookup":
        """Materialize a DataFrame that grows with the store to shared storage, then measure it."""
        return cls.measured(materialize(df, purpose))

    @classmethod
    def pinned(cls, df: DataFrame) -> "Lookup":
        """Collect a small DataFrame to the driver so that every step sees the same snapshot.

        If it exceeds the row or broadcast limit, it stays distributed and is measured instead.
        """
        snapshot = df.limit(MAX_PINNED_ROWS + 1).toArrow()
        if snapshot.num_rows > MAX_PINNED_ROWS or snapshot.nbytes >= broadcast_limit(
            df
        ):
            return cls.measured(df)
        return cls(df.sparkSession.createDataFrame(snapshot, df.schema), True)

    @property
    def join_side(self) -> DataFrame:
        """The table with a broadcast or sort-merge join hint, depending on its size."""
        return self.table.hint("broadcast" if self.fits_broadcast else "merge")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of each row of a flat DataFrame."""
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return F.expr(" + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *length_exprs]))


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's lakeseal broadcast threshold in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they survive executor loss."""
    return _materialize_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_ids = count()
    with passing_folder(spark, purpose) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{next(table_ids)}")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter and join condition that
    references it. It does not inline generators, so exploding a one-element array prevents this.
    """
    return rows.withColumn(name, explode(array(expr)))


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan to use all cores if it has fewer partitions than default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism, "bucket", "object_key")
