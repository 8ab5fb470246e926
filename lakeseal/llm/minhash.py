"""Near-duplicate document detection using bottom-k MinHash sketches of word shingles.

All shingles are hashed with one function, and a sketch holds a document's k smallest hashes. An
inverted index on those hashes finds overlapping documents. The k smallest hashes in the union of
two sketches estimate the Jaccard similarity, and candidate pairs are verified on the full sets.

Posting lists are never expanded into all pairs. Each list has a pivot, and documents that match the
pivot are already connected. Only the remaining documents are compared with the rest of the list.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from lakeseal.execution import Materializer, Lookup, materialize, working_tables
from lakeseal.llm.arrays import (
    Batches,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
    split_batches,
)
from lakeseal.llm.calibration import binomial_lower_bound
from lakeseal.llm.skew import compare_in_tiles, join_groups
from lakeseal.llm.tables import select_id_and_text, read_table
from lakeseal.llm.words import Words, window_hashes, window_starts
from lakeseal.operators.components import assign_component_ids

_NO_VALUE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and sketch parameters for near-duplicate document search.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. ``miss`` bounds the probability that the sketches
    miss such a link. A task compares two blocks of about ``block_documents`` documents or
    ``block_shingles`` shingles at a time.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss: float = 1e-6
    block_documents: int = 512
    block_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1 or self.min_shared < 1:
            raise ValueError(f"Sketches cannot find links with these settings: {self}")

    @property
    def min_shared(self) -> int:
        """Minimum number of hashes in a full union sketch that both documents must share."""
        return binomial_lower_bound(self.sketch_size, self.percent / 100, self.miss)


def near_duplicate_components(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each connected component is identified by its smallest id, which is the one kept. Words are
    split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hashes.
    Texts are never truncated, and one with too few words becomes a single shingle. Null or blank
    texts have no links. Rows with a null id have no links or component and are kept. Duplicate rows
    get identical results, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    with working_tables(docs.sparkSession, "minhash") as materializer:
        schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
        sketches = materializer(
            texts.mapInArrow(partial(_compute_sketches, similarity=similarity), schema)
        )
        is_valid = expr("doc_id IS NOT NULL AND n_shingles > 0")
        # Deduplicate identical shingle sets, using the smallest id as the representative.
        distinct = materializer(
            sketches.where(is_valid)
            .groupBy("digest")
            .agg(F.min("doc_id"), count("*"), first("n_shingles"), first("sketch"))
            .toDF("digest", "id", "n_rows", "n_shingles", "sketch")
        )
        members = _group_by_pivot(
            _build_inverted_index(distinct, similarity, materializer), materializer
        )
        edges = _find_verified_edges(members, distinct, texts, similarity, materializer)
        components = assign_component_ids(edges, materializer).withColumnRenamed(
            "node", "id"
        )
        digest_components = distinct.join(components, "id", "left").selectExpr(
            "digest", "n_rows", "coalesce(component, id) AS component_id"
        )
        doc_components = join_groups(
            sketches.where(is_valid), materializer(digest_components), "digest"
        )
        result = doc_components.select("doc_id", "n_shingles", "component_id").union(
            sketches.where(~is_valid).select("doc_id", "n_shingles", "doc_id")
        )
        return materialize(
            result.withColumn("kept", expr("doc_id <=> component_id")), "minhash"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` marks as kept, with all their columns."""
    duplicate_ids = (
        near_duplicate_components(docs, similarity).where("NOT kept").select("doc_id")
    )
    lookup = Lookup.measured(duplicate_ids).join_side
    return docs.join(lookup, docs["doc_id"] == lookup["doc_id"], "left_anti")


def _build_inverted_index(
    distinct: DataFrame, similarity: MinHashConfig, materializer: Materializer
) -> DataFrame:
    """Build ``(value, id, typicality)`` postings in which every viable pair shares a hash.

    Uses prefix filtering: a pair needs some minimum number t of shared hashes to pass the estimate,
    so each document can be omitted from t - 1 posting lists. Omitting it from the longest ones
    keeps boilerplate passages from generating candidates.
    """
    min_overlap = ceil(size("sketch") * similarity.min_shared / similarity.sketch_size)
    postings = distinct.select("id", min_overlap.alias("needed"), "sketch").select(
        "id", "needed", explode("sketch").alias("value")
    )
    shared_hashes = materializer(
        postings.groupBy("value").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    hashes_by_frequency = sort_array(collect_list(struct("n_rows", "value")))["value"]
    return materializer(
        join_groups(postings, shared_hashes, "value")
        .groupBy("id")
        .agg(hashes_by_frequency, count("*") - F.min("needed") + 1, F.sum("n_rows"))
        .toDF("id", "shared", "listed", "typicality")
        .where("listed > 0")
        .selectExpr(
            "explode(slice(shared, 1, int(listed))) AS value", "id", "typicality"
        )
    )


def _group_by_pivot(postings: DataFrame, materializer: Materializer) -> DataFrame:
    """Merge posting lists that share a pivot and return their ``(group, id)`` members.

    The pivot is the member whose hashes are the most frequent. Among variants of one text, that is
    the one most similar to all the others.
    """
    pivot = min_by("id", struct(-col("typicality"), "id")).alias("group")
    pivots = (
        postings.groupBy("value")
        .agg(pivot, count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    return (
        join_groups(postings, materializer(pivots), "value")
        .select("group", "id")
        .distinct()
    )


def _find_verified_edges(
    members: DataFrame,
    distinct: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to preserve each group's connected components."""
    weight = greatest(
        col("n_shingles") / similarity.block_shingles,
        lit(1 / similarity.block_documents),
    )
    members = materializer(
        members.join(distinct.select("id", weight.alias("weight")), "id")
    )
    candidate_ids = Lookup.measured(members.selectExpr("id AS doc_id")).join_side
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    compute_shingles = partial(_compute_full_shingle_sets, similarity=similarity)
    shingle_sets = materializer(
        candidate_texts.mapInArrow(compute_shingles, "id long, shingles array<long>")
    )

    def compare_members(flagged_members: DataFrame) -> DataFrame:
        compare_fn = partial(
            _link_blocks, similarity=similarity, min_shared=similarity.min_shared
        )
        return materializer(
            compare_in_tiles(
                flagged_members,
                shingle_sets,
                compare_fn,
                "a long, b long",
                materializer,
            )
        )

    pivot_edges = compare_members(members.withColumn("active", expr("id = group")))
    pivot_matches = pivot_edges.selectExpr("a AS group", "b AS id", "false AS active")
    non_pivots = members.where("id != group").join(
        pivot_matches, ["group", "id"], "left"
    )
    return pivot_edges.union(
        compare_members(materializer(non_pivots.fillna({"active": True})))
    )


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, shingle_size), 0)
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    starts, _ = window_starts(padded_offsets, shingle_size)
    hashes = window_hashes(padded, starts, shingle_size).view(np.int64)
    sorted_hashes = map(
        np.sort, np.split(hashes, np.searchsorted(starts, padded_offsets[1:-1]))
    )
    return [values[run_start_mask(values)] for values in sorted_hashes]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets([len(values) for values in sets]), np.concatenate(sets)
    )


def _compute_sketches(batches: Batches, similarity: MinHashConfig) -> Batches:
    for batch in split_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(values) for values in shingle_sets],
                "digest": [
                    blake2b(values, digest_size=16).digest() for values in shingle_sets
                ],
                "sketch": _sets_to_list_array(
                    [values[: similarity.sketch_size] for values in shingle_sets]
                ),
            }
        )


def _compute_full_shingle_sets(batches: Batches, similarity: MinHashConfig) -> Batches:
    for batch in split_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {"id": batch["doc_id"], "shingles": _sets_to_list_array(shingle_sets)}
        )


class _ShingleBlock:
    """Shingle sets for a block of documents, with an inverted index on their sketch hashes."""

    def __init__(self, rows: pa.Table, sketch_size: int):
        self.values, self.sizes = flatten_list_array(rows["shingles"])
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        sketch_lengths = np.minimum(self.sizes, sketch_size)
        values = self.values[ranges(self.starts, sketch_lengths)]
        doc_indices = lengths_to_parent_indices(sketch_lengths)
        self.sketches = np.full((len(rows), sketch_size), _NO_VALUE)
        self.sketches[doc_indices, ranges(0, sketch_lengths)] = values
        order = np.argsort(values)
        self.listed_values = values[order]
        self.listed_owners = doc_indices[order]

    def overlaps(self, sketch: np.ndarray) -> np.ndarray:
        """Count the hashes that each document's sketch shares with ``sketch``."""
        starts, ends = (
            self.listed_values.searchsorted(sketch, side) for side in ("left", "right")
        )
        doc_indices = self.listed_owners[ranges(starts, ends - starts)]
        return np.bincount(doc_indices, minlength=len(self.sizes))

    def estimates(
        self, sketch: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared and total hash counts of the union sketch with each candidate."""
        merged = np.sort(
            np.hstack(
                [self.sketches[candidates], np.tile(sketch, (len(candidates), 1))]
            )
        )
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_sketch = (np.cumsum(~is_duplicate, 1) <= self.sketches.shape[1]) & (
            merged != _NO_VALUE
        )
        return (in_sketch & is_duplicate).sum(1), (in_sketch & ~is_duplicate).sum(1)

    def intersections(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the size of each candidate's intersection with a full shingle set."""
        candidate_shingles = self.values[
            ranges(self.starts[candidates], self.sizes[candidates])
        ]
        is_shared = (
            shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
            == candidate_shingles
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


def _link_blocks(
    left: pa.Table,
    right: pa.Table,
    same: bool,
    similarity: MinHashConfig,
    min_shared: int,
) -> pa.Table:
    """Return a spanning forest of the edges from ``a`` in the left block to ``b`` in the right."""
    sketch_size = similarity.sketch_size
    block = _ShingleBlock(right, sketch_size)
    values, counts = flatten_list_array(left["shingles"])
    offsets = lengths_to_offsets(counts)
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    components = right_ids.copy() if same else np.concatenate([left_ids, right_ids])
    right_components = components[len(components) - len(right) :]
    sources, targets = [], []
    for row, doc_id in enumerate(left_ids):
        shingles = values[offsets[row] : offsets[row + 1]]
        sketch = shingles[:sketch_size]
        is_unconnected = right_components != components[row]
        is_unconnected[: row if same else 0] = False
        if not is_unconnected.any():
            continue
        has_min_overlap = block.overlaps(sketch) * sketch_size >= min_shared * len(
            sketch
        )
        candidates = np.flatnonzero(is_unconnected & has_min_overlap)
        num_shared, num_sampled = block.estimates(sketch, candidates)
        candidates = candidates[num_shared * sketch_size >= min_shared * num_sampled]
        intersection_sizes = block.intersections(shingles, candidates)
        union_sizes = len(shingles) + block.sizes[candidates] - intersection_sizes
        candidates = candidates[
            100 * intersection_sizes >= similarity.percent * union_sizes
        ]
        matched_components, first_indices = np.unique(
            right_components[candidates], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        sources += [doc_id] * len(matched_components)
        targets += right_ids[candidates[first_indices]].tolist()
    return pa.table(
        {"a": pa.array(sources, pa.int64()), "b": pa.array(targets, pa.int64())}
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at five-word shingle Jaccard >= 85%, keeping each cluster's lowest id."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), MinHashConfig(85)
    )
