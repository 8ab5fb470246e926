"""A merge-on-read table for streaming upserts, backed by plain Parquet.

Each batch publishes only its own rows, as a run numbered by batch id, and readers keep the latest
row per key. Write cost therefore scales with the batch rather than the table, and a batch replayed
after a restart is detected and skipped. To limit read amplification, every 8th batch compacts the
previous 7 into its own run, every 64th the previous 63, and so on.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number
from pyspark.sql.types import StructType

from lakeseal.execution import Lookup, broadcast_limit, estimate_row_bytes
from lakeseal.filesystem import SharedPath
from lakeseal.functions.common import any_of
from lakeseal.operators.marks import union_parts, broadcast_join_in_parts, with_row_id
from lakeseal.sources.runs import Run, get_latest_run, new_run, list_published_runs

FOLD_EVERY = 8
# Retain compacted runs for this many batches so that readers started before compaction can finish.
GRACE_BATCHES = 64
ZONES = 1 << 16
MAX_ZONE_RANGES = 64
_TABLE = "rows"


class UpsertTable:
    """A table with one row per ``key``: the greatest by ``order_by``, with ties to the last write.

    Every batch from 0 on must be upserted, even if empty. ``zone`` is a numeric clustering value
    derived from the key and shared by keys that tend to arrive together. Files are sorted by it
    for data skipping, so a lookup reads only the Parquet pages of the zones it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        zone: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._key = list(key)
        self._order = [*order_by, "batch_id"]
        self._zone = lit(0) if zone is None else pmod(zone, lit(ZONES)).cast("int")
        self._schema: StructType | None = None
        self._own_runs: dict[int, Run] = {}

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Publish a batch idempotently and return its published rows."""
        df = df.withColumns(
            {"batch_id": lit(batch_id).cast("bigint"), "zone": self._zone}
        )
        self._schema = df.schema
        published = list_published_runs(
            self.spark, self.folder, [batch_id, batch_id + 1]
        )
        if published and published[-1].number > batch_id:
            raise RuntimeError(
                f"{self.folder} is ahead of its stream. Was the progress deleted?"
            )
        if published:
            # Force evaluation: a stateful stream commits its state only when the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            runs_to_compact = _find_covering_runs(
                batch_id - _batches_in_run(batch_id) + 1, batch_id - 1
            )
            with new_run(self.spark, self.folder, batch_id) as run:
                for part in self._contents(
                    df, self._scan(runs_to_compact) if runs_to_compact else None
                ):
                    run.write(_TABLE, part)
            self._own_runs[batch_id] = run
            self._reclaim(batch_id)
        return (
            self._scan([batch_id])
            .where(col("batch_id") == batch_id)
            .drop("batch_id", "zone")
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self.read_after(get_latest_run(self.spark, self.folder).number)

    def read_after(
        self, batch_id: int, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot as of ``batch_id``, optionally semi-joined to ``lookup_keys``.

        ``lookup_keys`` may contain a subset of the key columns.
        """
        df = self._scan(_find_covering_runs(0, batch_id))
        if lookup_keys is not None:
            keys = lookup_keys.distinct()
            bytes_by_zone = dict(
                keys.groupBy(self._zone).agg(F.sum(estimate_row_bytes(keys))).collect()
            )
            lookup = Lookup(
                keys, sum(bytes_by_zone.values()) < broadcast_limit(keys)
            ).join_side
            df = df.where(_build_zone_filter(sorted(bytes_by_zone))).join(
                lookup, keys.columns, "left_semi"
            )
        return self._resolve(df).drop("batch_id", "zone")

    def folded_runs(self) -> list[Run]:
        """Return the runs superseded by compaction. They can be deleted once no reader uses them.

        A running stream cleans up the runs it wrote itself, but not those from before it started.
        """
        runs = list_published_runs(self.spark, self.folder)
        # The last batch may still be replayed, in which case it reads the previous snapshot.
        retained = {
            number for run in runs[-2:] for number in _find_covering_runs(0, run.number)
        }
        return [run for run in runs if run.number not in retained]

    def _reclaim(self, batch_id: int) -> None:
        recent_ids = range(batch_id - GRACE_BATCHES, batch_id + 1)
        retained = {
            number
            for recent_id in recent_ids
            for number in _find_covering_runs(0, recent_id)
        }
        for number in self._own_runs.keys() - retained:
            SharedPath(
                self.spark, self._own_runs.pop(number).folder
            ).remove_own_folder()

    def _scan(self, run_numbers: list[int]) -> DataFrame:
        runs = {
            run.number: run
            for run in list_published_runs(self.spark, self.folder, run_numbers)
        }
        if missing := sorted(set(run_numbers) - runs.keys()):
            raise FileNotFoundError(
                f"The runs {missing} are missing below {self.folder}"
            )
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*(run.path(_TABLE) for run in runs.values()))

    def _contents(
        self, df: DataFrame, rows_to_compact: DataFrame | None
    ) -> Iterable[DataFrame]:
        """Yield a run's contents: the batch plus the current rows of the runs being compacted."""
        merged = (
            df if rows_to_compact is None else self._resolve(rows_to_compact.union(df))
        )
        yield merged.sortWithinPartitions("zone")

    def _resolve(self, df: DataFrame) -> DataFrame:
        # Spark also applies the row_number limit within each task, which limits skew on hot keys.
        newest_first = Window.partitionBy(self._key).orderBy(*map(desc, self._order))
        ranked = df.withColumn("age", row_number().over(newest_first))
        return ranked.where("age = 1").drop("age")


class PayloadTable(UpsertTable):
    """An upsert table for wide rows. Deduplicates on narrow columns to avoid shuffling payloads."""

    def _contents(
        self, df: DataFrame, rows_to_compact: DataFrame | None
    ) -> Iterable[DataFrame]:
        yield df
        if rows_to_compact is not None:
            yield from self._current_parts(rows_to_compact)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return union_parts(self._current_parts(df))

    def _current_parts(self, df: DataFrame) -> Iterable[DataFrame]:
        indexed = with_row_id(df)
        latest_row_ids = super()._resolve(indexed).select(*self._key, "place")
        parts = broadcast_join_in_parts(
            indexed, latest_row_ids, "inner", on=latest_row_ids.columns
        )
        return (part.select(df.columns) for part in parts)


def _build_zone_filter(zones: list[int]) -> str:
    """Build a range predicate that covers the sorted zones and skips the widest gaps between them.

    Rows written before zones were introduced have a null zone and always match.
    """
    gaps = sorted(pairwise(zones), key=lambda gap: gap[0] - gap[1])[
        : MAX_ZONE_RANGES - 1
    ]
    inner_bounds = [bound for gap in gaps if gap[1] > gap[0] + 1 for bound in gap]
    bounds = sorted(zones[:1] + inner_bounds + zones[-1:])
    ranges = [
        f"zone >= {lo} AND zone <= {hi}"
        for lo, hi in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    return any_of([*ranges, "zone IS NULL"])


def _batches_in_run(batch_id: int) -> int:
    num_batches = 1
    while (batch_id + 1) % (num_batches * FOLD_EVERY) == 0:
        num_batches *= FOLD_EVERY
    return num_batches


def _find_covering_runs(first_batch: int, last_batch: int) -> list[int]:
    """Return the numbers of the fewest runs that cover ``first_batch`` through ``last_batch``."""
    run_numbers = []
    while last_batch >= first_batch:
        run_numbers.append(last_batch)
        last_batch -= _batches_in_run(last_batch)
    return run_numbers
