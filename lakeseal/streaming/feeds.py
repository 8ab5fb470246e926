"""Helpers for reading feeds as streams and running streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakeseal.filesystem import is_local, create_scratch_folder
from lakeseal.schemas import CHANGE_SCHEMA, VERSION_SCHEMA
from lakeseal.sources.tables import Tables

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
_MIN_ROWS_PER_CORE = 10_000

# Use RocksDB: streaming deduplication keeps every version id in state, which outgrows the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used in progress reports and costs an extra lookup per new id.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start. ``result`` reads its output table at any time.

    The checkpoint is stored in ``<output>/progress``, so a job recreated with the same output
    resumes where it stopped.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(self.writer.trigger(processingTime=every))

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.result()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config at startup, so the defaults can be unset afterwards.
        with _apply_state_defaults(self.spark):
            return writer.start(checkpointLocation=f"{self.output}/progress")


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any config keys not set on the session."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Every state partition writes files in each batch, and Spark defaults to 200 partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an archived feed in about ``num_batches`` micro-batches to backfill a job's output.

    An archive with enough files is streamed in place. Otherwise it is first split into at least
    one file per batch or, if it is large, about one file per core per batch.
    """
    archive = spark.read.schema(schema).parquet(path)
    if len(archive.inputFiles()) < num_batches:
        rows_per_batch = max(1, ceil(archive.count() / num_batches))
        rows_per_core = max(
            _MIN_ROWS_PER_CORE, rows_per_batch // spark.sparkContext.defaultParallelism
        )
        path = f"{create_scratch_folder(spark, 'replay')}/feed"
        archive.write.option(
            "maxRecordsPerFile", min(rows_per_batch, rows_per_core)
        ).parquet(path)
        archive = spark.read.schema(schema).parquet(path)
    return read_feed(spark, path, schema, ceil(len(archive.inputFiles()) / num_batches))


def replay_changes(tables: Tables) -> DataFrame:
    return replay(tables.spark, tables.path("object_changes"), CHANGE_SCHEMA)


def replay_versions(tables: Tables) -> DataFrame:
    return replay(tables.spark, tables.path("object_versions"), VERSION_SCHEMA)
