"""Best-fit-decreasing bin packing of documents into variable-length training sequences.

Only documents longer than the maximum sequence length are split (Ding et al., "Fewer Truncations
Improve Language Modeling"). Chunks are assigned longest first to the open sequence with the
tightest fit, regardless of its length. If none has capacity, a new sequence is opened at the length
with the lowest estimated cost per token. Finally, each sequence is resized to the cheapest length
that fits its contents.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from lakeseal.execution import materialize
from lakeseal.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    text_slices,
)
from lakeseal.llm.tables import read_table
from lakeseal.llm.words import Words

# Maps each allowed sequence length to the cost of one training step at that length.
Costs = Mapping[int, float]

_CHUNK_COLUMNS = ("doc_id", "chunk_no", "first_token", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "offset")


def transformer_costs(lengths: Iterable[int], model_width: int = 4096) -> Costs:
    """Estimate the cost per length: a linear term for weights and a quadratic one for attention."""
    return {length: length * (1 + length / (6 * model_width)) for length in lengths}


DEFAULT_COSTS = transformer_costs([512, 1024, 2048, 4096])


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, as a tokenizer-free measure of length."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in text_slices(texts):
            counts[batch_slice] = Words.of(texts[batch_slice]).counts
        return pa.array(counts)

    return count_words(text)


def pack_documents(
    docs: DataFrame,
    n_tokens: Column | str,
    costs: Costs = DEFAULT_COSTS,
    shard_chunks: int = 4096,
) -> DataFrame:
    """Assign each document chunk to a sequence, using the keys of ``costs`` as allowed lengths.

    Each output row describes chunk ``chunk_no`` of ``doc_id``: ``n_tokens`` tokens starting at
    ``first_token``, placed at ``offset`` in ``sequence_id``, which is padded to
    ``sequence_length``. Chunks are hash-partitioned into shards of about ``shard_chunks`` chunks.
    Shards are packed independently with ties broken by id, so the result does not depend on input
    partitioning or order.

    A document with a null, zero or negative length yields one row with zero tokens and null
    placement columns. Duplicate rows and null ids are packed too. Empty input returns no rows.
    """
    lengths = docs.select("doc_id", n_tokens).toDF("doc_id", "length")
    chunks, shards = _chunk_and_shard(lengths, costs, shard_chunks)
    return (
        chunks.where("n_tokens > 0")
        .select(*_CHUNK_COLUMNS, "shard")
        .groupBy("shard")
        .applyInArrow(
            partial(_pack_shard, dict(costs), shards),
            _long_columns_ddl(*_CHUNK_COLUMNS, *_PLACEMENT_COLUMNS),
        )
        .unionByName(
            chunks.where("n_tokens = 0").select(*_CHUNK_COLUMNS),
            allowMissingColumns=True,
        )
    )


def pack_tokens(
    docs: DataFrame,
    token_ids: Column | str,
    pad_id: int,
    costs: Costs = DEFAULT_COSTS,
    shard_chunks: int = 4096,
) -> DataFrame:
    """Pack token id arrays as in ``pack_documents`` and return one row per sequence.

    Each row has a ``sequence_id``, ``token_ids`` padded to an allowed length, and ordered
    ``chunks`` whose ``offset`` and ``n_tokens`` define the attention mask boundaries. Long arrays
    are split without truncation, null and empty arrays are skipped, and null tokens become
    ``pad_id``. Duplicate rows and null ids are packed too. Empty input returns no rows.
    """
    tokens_df = docs.select("doc_id", token_ids).toDF("doc_id", "tokens")
    tokens_df = tokens_df.withColumns(
        {"length": array_size("tokens"), "digest": xxhash64("tokens")}
    )
    chunks, shards = _chunk_and_shard(tokens_df, costs, shard_chunks)
    chunks_ddl = f"array<struct<{_long_columns_ddl(*_CHUNK_COLUMNS, 'offset')}>>"
    return (
        chunks.where("n_tokens > 0")
        .selectExpr(
            *_CHUNK_COLUMNS,
            "shard",
            "slice(tokens, int(first_token) + 1, int(n_tokens)) tokens",
        )
        .groupBy("shard")
        .applyInArrow(
            partial(_build_shard_sequences, dict(costs), shards, pad_id),
            f"sequence_id long, token_ids array<int>, chunks {chunks_ddl}",
        )
    )


def sequence_usage(packed: DataFrame) -> DataFrame:
    """Aggregate sequence, token and padding counts by ``sequence_length``."""
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_length")
        .agg(
            expr("count_if(offset = 0) AS n_sequences"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn("n_padding", expr("n_sequences * sequence_length - n_tokens"))
    )


def best_fit(sizes: list[int], costs: Costs) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins by best fit. ``sizes`` must be sorted in descending order.

    Return each item's bin id, each item's offset within its bin, and each bin's length.
    """
    unreserved = sizes[::-1]
    open_bins = []
    loads = []
    bin_ids = []
    offsets = []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            remaining, bin_id = open_bins.pop(best_index)
        else:
            remaining = _open_bin(size, unreserved, costs)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    return (
        bin_ids,
        offsets,
        [next(length for length in by_cost if length >= load) for load in loads],
    )


def _open_bin(size: int, unreserved: list[int], costs: Costs) -> int:
    """Return the bin length with the lowest cost per token when greedily filled.

    ``unreserved`` holds the sizes not yet reserved for a bin, in ascending order. It is modified in
    place to remove the current item and the items expected to share its bin.
    """
    del unreserved[bisect_right(unreserved, size) :]
    if unreserved and unreserved[-1] == size:
        unreserved.pop()

    def simulate_fill(length: int) -> tuple[float, int, list[int]]:
        remaining = length - size
        cursor = len(unreserved)
        fill_indices = []
        while (cursor := bisect_right(unreserved, remaining, 0, cursor) - 1) >= 0:
            remaining -= unreserved[cursor]
            fill_indices.append(cursor)
        return costs[length] / (length - remaining), length, fill_indices

    _, length, fill_indices = min(
        simulate_fill(length) for length in costs if length >= size
    )
    for index in fill_indices:
        del unreserved[index]
    return length


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _chunk_and_shard(
    df: DataFrame, costs: Costs, shard_chunks: int
) -> tuple[DataFrame, int]:
    """Split rows by ``length`` into hash-sharded chunks; return the chunks and the shard count."""
    if not costs or min(costs) < 1:
        raise ValueError(
            "There must be permitted sequence lengths, all of them positive"
        )
    max_len = max(costs)
    casts = {
        "doc_id": expr("bigint(doc_id)"),
        "length": expr("greatest(bigint(length), 0)"),
    }
    # Salt duplicate rows with an occurrence number so they spread across shards without skew.
    row_counts = (
        df.withColumns(casts).groupBy(df.columns).agg(count("*").alias("repeats"))
    )
    chunks = (
        materialize(row_counts, "lengths")
        .selectExpr("*", "explode(sequence(1, repeats)) AS repeat")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(length - 1, 0) DIV {max_len})) AS chunk_no",
        )
        .withColumn("first_token", col("chunk_no") * max_len)
        .withColumn("n_tokens", expr(f"least(length - first_token, {max_len})"))
    )
    shards = max(1, math.ceil(chunks.where("n_tokens > 0").count() / shard_chunks))
    chunk_hash = xxhash64(*df.drop("tokens").columns, "repeat", "chunk_no")
    return chunks.withColumn("shard", pmod(chunk_hash, lit(shards))), shards


def _pack_shard(costs, shards, chunks):
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("chunk_no", "ascending"),
    ]
    chunks = chunks.sort_by(sort_keys)
    bin_ids, offsets, lengths = map(
        np.array, best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    placements = [
        bin_ids * shards + chunks["shard"].to_numpy(),
        lengths[bin_ids],
        offsets,
    ]
    chunks = chunks.drop_columns("shard")
    return pa.table(
        [*chunks.columns, *placements], [*chunks.column_names, *_PLACEMENT_COLUMNS]
    )


def _build_shard_sequences(costs, shards, pad_id, chunks):
    sort_keys = [("sequence_id", "ascending"), ("offset", "ascending")]
    packed = _pack_shard(costs, shards, chunks).sort_by(sort_keys)
    is_seq_start = run_start_mask(packed["sequence_id"].to_numpy())
    seq_offsets = lengths_to_offsets(packed["sequence_length"].to_numpy()[is_seq_start])
    chunk_starts = (
        seq_offsets[np.cumsum(is_seq_start) - 1] + packed["offset"].to_numpy()
    )
    token_ids = np.full(seq_offsets[-1], pad_id, np.int32)
    tokens = pc.list_flatten(packed["tokens"]).fill_null(pad_id).to_numpy()
    token_ids[ranges(chunk_starts, packed["n_tokens"].to_numpy())] = tokens
    chunk_structs = (
        packed.select([*_CHUNK_COLUMNS, "offset"]).to_struct_array().combine_chunks()
    )
    return pa.table(
        {
            "sequence_id": packed["sequence_id"].filter(is_seq_start),
            "token_ids": to_list_array(seq_offsets, token_ids),
            "chunks": to_list_array(
                np.append(np.flatnonzero(is_seq_start), len(packed)), chunk_structs
            ),
        }
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 4,096 words, with one row per chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"), word_count())
