"""Find corpus positions whose hash also occurs in another document, or in an earlier one.

There is an occurrence for nearly every second word, so occurrences are shuffled as packed binary
rows, one per text batch and hash bucket. Each batch resolves its own duplicates map-side and only
sends the first document of each hash for global comparison, so a hot key adds little bucket skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from lakeseal.llm.arrays import factorize, mix64, run_start_mask
from lakeseal.llm.words import to_binary_array

# A packed row with null keys holds occurrences that were already matched map-side.
PACK_SCHEMA = "bucket long, keys binary, ids binary, positions binary"


def in_earlier_document(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose group also contains a smaller document id."""
    min_ids = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids[groups] < ids


def in_other_document(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose group also contains a different document id."""
    is_shared = np.zeros(len(groups), bool)
    is_shared[groups[in_earlier_document(groups, ids)]] = True
    return is_shared[groups]


@dataclass(frozen=True)
class OccurrenceSearch:
    """Groups occurrences by bucket and key, and finds those that satisfy ``rule``.

    Bucket and key come from independent hashes, so the false-positive rate per occurrence does not
    grow with corpus size as long as the number of buckets scales with it.
    """

    rule: Callable[[np.ndarray, np.ndarray], np.ndarray]
    key_type: type
    buckets: int

    def pack(
        self,
        keys: np.ndarray,
        partition_hashes: np.ndarray,
        ids: np.ndarray,
        positions: np.ndarray,
    ) -> pa.RecordBatch:
        """Pack a batch of occurrences by bucket. Each has a key hash and a partition hash."""
        groups = factorize(keys)
        matched_indices = np.flatnonzero(self.rule(groups, ids))
        candidate_indices = np.flatnonzero(~in_earlier_document(groups, ids))
        fields = [keys.astype(self.key_type), ids, positions.astype(np.int32)]

        def pack_by_bucket(indices: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
            buckets = (hashes[indices] % self.buckets).astype(
                np.min_scalar_type(self.buckets)
            )
            order = np.argsort(buckets, kind="stable")
            bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
            offsets = np.append(bucket_starts, len(order))
            sorted_indices = indices[order]
            packed = [
                to_binary_array(field[sorted_indices], offsets).cast(pa.binary())
                for field in fields
            ]
            column_names = ["bucket", "keys", "ids", "positions"]
            return pa.record_batch(
                [buckets[order[bucket_starts]].astype(np.int64), *packed], column_names
            )

        # Partition map-side matches by document id hash to avoid skew from common passages.
        matched_batch = pack_by_bucket(matched_indices, mix64(ids.view(np.uint64)))
        matched_batch = matched_batch.set_column(
            1, "keys", pa.nulls(len(matched_batch), pa.binary())
        )
        return pa.concat_batches(
            [pack_by_bucket(candidate_indices, partition_hashes), matched_batch]
        )

    def find(self, packed: DataFrame) -> DataFrame:
        """Return the matching ``positions`` for each ``doc_id`` with at least one match."""
        matches = packed.groupBy("bucket").applyInArrow(
            lambda bucket: self._settle(bucket), "doc_id long, position int"
        )
        return matches.groupBy("doc_id").agg(collect_set("position").alias("positions"))

    def _settle(self, packed: pa.Table) -> pa.Table:
        def unpack(rows: pa.Table, column: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows[column].to_pylist()), dtype)

        candidates = packed.filter(packed["keys"].is_valid())
        matched = packed.filter(packed["keys"].is_null())
        ids = unpack(candidates, "ids", np.int64)
        positions = unpack(candidates, "positions", np.int32)
        is_match = self.rule(factorize(unpack(candidates, "keys", self.key_type)), ids)
        return pa.table(
            {
                "doc_id": np.append(ids[is_match], unpack(matched, "ids", np.int64)),
                "position": np.append(
                    positions[is_match], unpack(matched, "positions", np.int32)
                ),
            }
        )
