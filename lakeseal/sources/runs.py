"""Atomic publishing of job output.

Each job run writes its Parquet tables to ``<output>/run-<number>-<id>/table=<name>`` and then
creates an empty marker file. Readers use the latest run that has a marker, so incomplete runs
stay invisible, reruns create no duplicates, and earlier output is never overwritten.
"""

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lakeseal.filesystem import SharedPath
from lakeseal.functions.status import first_matching_status

PUBLISHED_MARKER = "_PUBLISHED"

# Payloads are unique and can be very large, so disable dictionary encoding and statistics for
# them, and check the page size starting from the first row.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary#content": "false",
    "parquet.enable.dictionary#wrapped_key": "false",
    "parquet.column.statistics.enabled#content": "false",
    "parquet.page.size.row.check.min": "1",
}


class Run:
    """The output tables of a single job run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schemas: dict[str, StructType] = {}

    @property
    def number(self) -> int:
        return int(self.folder.rsplit("-", 2)[1])

    def path(self, table: str) -> str:
        return f"{self.folder}/table={table}"

    def has(self, table: str) -> bool:
        return bool(SharedPath(self.spark, self.path(table)).glob())

    def read(self, *tables: str) -> DataFrame:
        """Read one or more tables that share a schema."""
        reader = self.spark.read
        if tables[0] in self._schemas:
            reader = reader.schema(self._schemas[tables[0]])
        return reader.parquet(*map(self.path, tables))

    def write(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Append rows to a table and return the table as read from storage."""
        _create_writer(df).partitionBy(*partition_by).parquet(self.path(table))
        self._schemas.setdefault(table, df.schema)
        return self.read(table)

    def write_all(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently, so that small writes do not leave cores idle."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.write), table, df
                )
                for table, df in tables.items()
            ]
        for future in futures:
            future.result()

    def write_split(
        self, df: DataFrame, otherwise: str, **conditions: str
    ) -> DataFrame:
        """Write each row to the first table whose SQL condition it matches, in a single pass.

        Returns all rows as read from storage. This avoids decrypting twice and yields the stored
        ciphertext instead of re-encrypting.
        """
        routed_df = df.withColumn(
            "table", first_matching_status(otherwise, **conditions)
        )
        _create_writer(routed_df).partitionBy("table").parquet(self.folder)
        tables = [*conditions, otherwise]
        for table in tables:
            self._schemas[table] = df.schema
            if not self.has(table):
                self.write(table, df.limit(0))
        return self.read(*tables)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    if secret_columns := [
        name for name in df.columns if name.endswith(("_secret", "data_key"))
    ]:
        raise ValueError(f"Refusing to write key material: {secret_columns}")
    return df.write.mode("append").options(**_PARQUET_OPTIONS)


@contextmanager
def new_run(
    spark: SparkSession, output: str, number: int | None = None
) -> Iterator[Run]:
    """Yield a new run under ``output`` and publish it if the block exits without an error."""
    if number is None:
        number = (
            max((run.number for run in list_published_runs(spark, output)), default=0)
            + 1
        )
    run = Run(spark, f"{output.rstrip('/')}/run-{number:010d}-{uuid.uuid4().hex[:12]}")
    yield run
    SharedPath(spark, f"{run.folder}/{PUBLISHED_MARKER}").touch()


def list_published_runs(
    spark: SparkSession, output: str, numbers: Sequence[int] = ()
) -> list[Run]:
    """List published runs under ``output``, oldest first, optionally filtered by run number."""
    pattern = (
        "{" + ",".join(f"{number:010d}" for number in numbers) + "}" if numbers else "*"
    )
    markers = SharedPath(spark, f"{output}/run-{pattern}-*/{PUBLISHED_MARKER}").glob()
    return [Run(spark, marker.rpartition("/")[0]) for marker in markers]


def get_latest_run(spark: SparkSession, output: str) -> Run:
    """Return the latest published run."""
    runs = list_published_runs(spark, output)
    if not runs:
        raise FileNotFoundError(f"No finished run below {output}")
    return runs[-1]


def combine_runs(runs: Sequence[Run]) -> Run:
    """Combine runs under one output path for reading, using a glob that matches only them."""
    output = runs[0].folder.rpartition("/")[0]
    names = ",".join(run.folder.rpartition("/")[2] for run in runs)
    return Run(runs[0].spark, f"{output}/{{{names}}}")
