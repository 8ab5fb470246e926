"""Near-duplicate embedding detection using collision counting on 1-D random projections.

Similar unit vectors have similar values under almost any random projection, while dissimilar ones
rarely do. The vectors are sorted along each projection, a window is centred on each vector, and a
pair's collisions are counted across all projections (Huang et al., "Query-Aware Locality-Sensitive
Hashing"). A pair is verified if its count reaches a lower bound that a pair at the similarity
threshold meets with near certainty.

Collisions are counted within LSH buckets (cells), so the cost is not quadratic in the rows per
label. The sign bits of additional projections partition each label into cells, using as many
independent hash tables (``cuttings``) as the target recall requires. Rows are shuffled to their
cells as one byte per projection. The full vector, whatever its dimension, is only shuffled to cells
where it has a candidate pair to verify.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    expr,
    first,
    greatest,
    lit,
    log2,
    when,
    xxhash64,
)

from lakeseal.execution import Materializer, materialize, working_tables
from lakeseal.llm.arrays import Batches, flatten_list_array, to_list_array
from lakeseal.llm.calibration import binomial_lower_bound
from lakeseal.llm.skew import compare_in_tiles, join_groups
from lakeseal.llm.tables import read_table
from lakeseal.operators.components import assign_component_ids

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
WINDOW_DEVIATIONS = 1.5
# Projected values have unit variance and are quantized to this many steps per unit to fit a byte.
STEPS_PER_UNIT = 32
_VALUES_PER_STEP = 1 << 20

# The variant distinguishes different rows that have the same id.
_VECTOR_KEY = ["id", "variant"]
_MEMBER_COLUMNS = ["group", "cutting", *_VECTOR_KEY]


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate vector search.

    A pair at exactly ``min_cosine`` is found with probability ``recall`` regardless of table size,
    and more similar pairs with higher probability. Pairs in a dense cluster share the same
    projections, so their false negatives are correlated. ``cell_size`` is the target size of a
    cell, and of the blocks that an oversized cell is split into.
    """

    min_cosine: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    cell_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                f"Projections cannot find links with these settings: {self}"
            )

    @property
    def half_window(self) -> float:
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def half_window_steps(self) -> int:
        """Window half-width in quantization steps, rounded up so that no collision is lost."""
        return math.ceil(self.half_window * STEPS_PER_UNIT)

    @property
    def min_collisions(self) -> int:
        """Collision threshold. Uses half of the false-negative budget; bucketing uses the rest."""
        collision_prob = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        return binomial_lower_bound(
            self.projections, collision_prob, (1 - self.recall) / 2
        )

    def cuttings(self, num_bits: int) -> int:
        """Return the number of hash tables needed for a similar pair to share at least one cell."""
        miss_prob = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** num_bits
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if num_bits else 1


def embedding_components(
    vectors: DataFrame, closeness: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Rows are linked if they have the same ``label`` and equal-length ``embedding`` arrays whose
    double-precision cosine similarity meets the threshold. Each connected component is identified
    by its smallest id, which is the one kept. A row has no links if its id or label is null, or if
    its vector is null, empty, all zeros or contains a null or non-finite value. Duplicate rows are
    linked to each other and get identical results. Different rows that share an id have separate
    link counts, but their neighbours belong to one component. Empty input returns no rows.
    """
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    hashes = [xxhash64(lit(seed), "label", "embedding") for seed in (1, 2)]
    hashed = vectors.select(
        col("vec_id").cast("long"),
        when(is_valid, concat_ws(" ", *hashes)),
        expr("concat(size(embedding), ' ', string(label))"),
        "embedding",
    ).toDF("vec_id", "digest", "space", "vector")
    with working_tables(vectors.sparkSession, "embeddings") as materializer:
        # Deduplicate identical vectors, using the smallest id as the representative.
        distinct = materializer(
            hashed.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("vec_id"), F.count("*"), first("space"), first("vector"))
            .toDF("digest", "id", "copies", "space", "vector")
            .withColumn("variant", F.hash("digest"))
        )
        edges = materializer(
            _find_similar_vectors(distinct.drop("digest"), closeness, materializer)
        )
        components = assign_component_ids(
            edges.selectExpr("id AS a", "reaches AS b"), materializer
        )
        link_counts = edges.groupBy(_VECTOR_KEY).agg(F.sum("links").alias("links"))
        digest_components = (
            distinct.join(link_counts, _VECTOR_KEY, "left")
            .join(components.withColumnRenamed("node", "id"), "id", "left")
            .selectExpr(
                "digest",
                "copies AS n_rows",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "coalesce(component, id) AS component_id",
            )
        )
        id_digests = materializer(hashed.select("vec_id", "digest"))
        result = (
            join_groups(id_digests, materializer(digest_components), "digest")
            .select("vec_id", "n_links", "component_id")
            .union(
                id_digests.where("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
            )
            .withColumn("kept", expr("vec_id <=> component_id"))
        )
        return materialize(result, "embeddings")


def _find_similar_vectors(
    distinct: DataFrame, closeness: CosineSimilarityConfig, materializer: Materializer
) -> DataFrame:
    """Return the ``links`` count and smallest reachable id (``reaches``) per tile and linked id."""
    space_sizes = materializer(
        distinct.groupBy("space").agg(F.count("*").alias("n_rows"))
    )
    num_bits = greatest(ceil(log2(col("n_rows") / closeness.cell_size)), lit(0))
    with_num_bits = (
        join_groups(distinct, space_sizes, "space")
        .withColumn("signs", num_bits)
        .drop("n_rows")
    )
    projected_schema = f"{with_num_bits.schema.toNullable().toDDL()}, cells array<int>, places array<byte>"
    projected = materializer(
        with_num_bits.mapInArrow(partial(_project_batches, closeness), projected_schema)
    )
    members = projected.selectExpr(
        "*", "posexplode(cells) AS (cutting, cell)"
    ).withColumn("group", concat_ws(" ", "cutting", "cell", "space"))

    def compare_members(
        df: DataFrame, compare_fn: Callable, schema: str, *extra_columns: str
    ) -> DataFrame:
        constant_columns = {"active": lit(True), "weight": lit(1 / closeness.cell_size)}
        df = df.select(_MEMBER_COLUMNS).withColumns(constant_columns)
        payloads = projected.select(*_VECTOR_KEY, "cells", "places", *extra_columns)
        return compare_in_tiles(
            df, payloads, partial(compare_fn, closeness), schema, materializer
        )

    candidates = compare_members(
        members, _find_candidates, "group string, cutting int, id long, variant int"
    )
    links_schema = "id long, variant int, links long, reaches long"
    return compare_members(
        materializer(candidates.distinct()),
        _link_blocks,
        links_schema,
        "copies",
        "vector",
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(column)[0].reshape(len(column), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel())


def _scaled_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return float64 vectors scaled by powers of two to keep squares in range; preserves cosines."""
    vectors = _to_matrix(rows["vector"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _project(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project the normalized vectors onto the given directions, one output row per direction."""
    return directions @ vectors.T / np.linalg.norm(vectors, axis=1)


def _partition_projections(
    closeness: CosineSimilarityConfig, count: int, dimension: int
) -> np.ndarray:
    return np.random.default_rng([closeness.seed, 1]).standard_normal(
        (count, dimension)
    )


def _collision_projections(
    closeness: CosineSimilarityConfig, dimension: int
) -> np.ndarray:
    """Sample directions in orthogonal blocks, so that a bad draw cannot inflate all distances."""
    rng = np.random.default_rng([closeness.seed, 2])
    count = closeness.projections
    blocks = rng.standard_normal(
        (math.ceil(count / dimension), dimension, min(count, dimension))
    )
    return np.hstack(np.linalg.qr(blocks).Q).T[:count] * math.sqrt(dimension)


def quantize_projections(
    vectors: np.ndarray, closeness: CosineSimilarityConfig
) -> np.ndarray:
    """Return one int8 per projection and vector. Clipping outliers can only reduce distances."""
    projected = _project(
        vectors, _collision_projections(closeness, dimension=vectors.shape[1])
    )
    return np.floor(projected * STEPS_PER_UNIT).clip(-128, 127).astype(np.int8)


def _project_batches(closeness: CosineSimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        shapes = np.column_stack([dimensions, batch["signs"].to_numpy()])
        for shape in np.unique(shapes, axis=0):
            rows = batch.filter((shapes == shape).all(1))
            num_bits = int(shape[1])
            vectors = _scaled_vectors(rows)
            num_tables = closeness.cuttings(num_bits)
            directions = _partition_projections(
                closeness, num_tables * num_bits, dimension=shape[0]
            )
            sign_bits = _project(vectors, directions).T > 0
            cells = sign_bits.reshape(len(rows), num_tables, num_bits) @ (
                1 << np.arange(num_bits)
            )
            rows = rows.append_column(
                "cells", _matrix_to_list_array(cells.astype(np.int32))
            )
            yield rows.append_column(
                "places",
                _matrix_to_list_array(quantize_projections(vectors, closeness).T),
            )


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections (input rows) on which each target falls within each query's window."""
    rank_dtype = np.min_scalar_type(targets.shape[1])
    counts = np.zeros((queries.shape[1], targets.shape[1]), np.uint8)
    for query_values, target_values in zip(queries, targets, strict=True):
        order = np.argsort(target_values)
        ranks = np.argsort(order).astype(rank_dtype)
        start = np.searchsorted(
            target_values[order], query_values - half_window, "left"
        ).astype(rank_dtype)
        end = np.searchsorted(
            target_values[order], query_values + half_window, "right"
        ).astype(rank_dtype)
        # Ranks are unsigned, so those before the window wrap around and exceed its length.
        counts += ((ranks - start[:, None]) < (end - start)[:, None]).view(np.uint8)
    return counts


def _colliding_pairs(
    closeness: CosineSimilarityConfig, left: pa.Table, right: pa.Table, same: bool
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a tile's rows and the row indices of each pair that meets the collision threshold."""
    rows = left if same else pa.concat_tables([left, right])
    if not (len(left) and len(right)):
        return rows, np.zeros(0, np.int64), np.zeros(0, np.int64)
    projected = (
        _to_matrix(block["places"]).T.astype(np.int16, "C") for block in (left, right)
    )
    is_candidate = (
        count_collisions(*projected, closeness.half_window_steps)
        >= closeness.min_collisions
    )
    a, b = np.nonzero(np.triu(is_candidate, 1) if same else is_candidate)
    b = b + len(rows) - len(right)

    # Deduplicate pairs: count each only in the first hash table where it shares a cell.
    for previous_cells in _to_matrix(rows["cells"]).T[: rows["cutting"][0].as_py()]:
        is_new = previous_cells[a] != previous_cells[b]
        a, b = a[is_new], b[is_new]
    return rows, a, b


def _find_candidates(
    closeness: CosineSimilarityConfig, left: pa.Table, right: pa.Table, same: bool
) -> pa.Table:
    rows, a, b = _colliding_pairs(closeness, left, right, same)
    return rows.select(_MEMBER_COLUMNS).filter(
        np.bincount(np.append(a, b), minlength=len(rows)) > 0
    )


def _link_blocks(
    closeness: CosineSimilarityConfig, left: pa.Table, right: pa.Table, same: bool
) -> pa.Table:
    rows, a, b = _colliding_pairs(closeness, left, right, same)
    is_similar = _cosines(_scaled_vectors(rows), a, b) >= closeness.min_cosine
    a, b = a[is_similar], b[is_similar]
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, np.append(a, b), rows["copies"].to_numpy()[np.append(b, a)])
    ids, nodes = np.unique(rows["id"].to_numpy(), return_inverse=True)
    root_ids = ids[_local_components(len(ids), nodes[a], nodes[b])][nodes]
    columns = {
        "id": rows["id"],
        "variant": rows["variant"],
        "links": link_counts,
        "reaches": root_ids,
    }
    return pa.table(columns).filter(link_counts > 0)


def _cosines(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    dot_products = np.zeros(len(a))
    chunk_size = max(1, _VALUES_PER_STEP // vectors.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(a), chunk_size)
    ):
        dot_products[chunk] = np.einsum(
            "ij,ij->i", vectors[a[chunk]], vectors[b[chunk]]
        )
    norms = np.linalg.norm(vectors, axis=1)
    return dot_products / (norms[a] * norms[b])


def _local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Find a tile's connected components, so that a dense cluster emits one row per member."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.93, keeping each cluster's lowest id."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))
