import numpy as np
import pytest

from lakeseal.llm.embeddings import (
    CosineSimilarityConfig,
    count_collisions,
    embedding_components,
    near_duplicate_embeddings,
    quantize_projections,
)
from tests.llm.support import (
    assert_matches_sql,
    expected_components,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(noise - vectors * (noise * vectors).sum(1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_corpus_components_match_reference_sql(spark, corpus):
    assert_matches_sql(spark, near_duplicate_embeddings, corpus)


@pytest.fixture(scope="module")
def hard_case(spark):
    """Build pairs just above and below the threshold, a dense cluster, and brute-force results."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((300, 32)))
    cluster = rotate_to_cosine(np.repeat(base[:1], 300, 0), 0.96, rng)
    above = rotate_to_cosine(base[:200], 0.930001, rng)
    below = rotate_to_cosine(base[200:], 0.929999, rng)
    vectors = rng.permutation(
        np.vstack([base, 7 * above, below, cluster, *[cluster[0]] * 80])
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    component = expected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (id, adjacency[id].sum() - 1, root, root == id)
        for id, root in component.items()
    ]
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    return spark.createDataFrame(rows, SCHEMA), expected


def test_high_recall_search_matches_brute_force(hard_case):
    vectors, expected = hard_case
    result = embedding_components(
        vectors, CosineSimilarityConfig(recall=1 - 1e-8, cell_size=64)
    )
    assert_same_rows(tuples(result), expected)


def test_default_search_meets_recall_without_false_positives(hard_case):
    vectors, expected = hard_case
    result = sorted(
        tuples(embedding_components(vectors, CosineSimilarityConfig(cell_size=64)))
    )
    degrees, true_degrees = (
        np.array([row[1] for row in rows]) for rows in (result, expected)
    )
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= CosineSimilarityConfig().recall * true_degrees.sum()


def test_recall_is_calibrated_for_independent_pairs_at_threshold(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((3000, 32)))
    vectors = np.vstack([base, rotate_to_cosine(base, 0.930001, rng)]).tolist()
    df = spark.createDataFrame(
        [(id, vector, 0) for id, vector in enumerate(vectors)], SCHEMA
    )
    result = embedding_components(df, CosineSimilarityConfig(recall=0.9, cell_size=256))
    assert 0.9 <= result.where("NOT kept").count() / len(base) < 1


def test_invalid_vectors_are_isolated_and_extreme_magnitudes_match(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    isolated = (
        [(vector, 1) for vector in invalid * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    connected = [
        (100, [1.0, 2.0], 1),
        (101, [1e300, 2e300], 1),
        *[(102, [1e-300, 2e-300], 1)] * 2,
    ]
    rows = [
        *((id, *row) for id, row in enumerate(isolated)),
        (None, [1.0, 2.0], 1),
        *connected,
    ]
    expected = [(id, 0, id, True) for id in [*range(len(isolated)), None]]
    expected += [(id, 3, 100, id == 100) for id, _, _ in connected]
    result = embedding_components(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert_same_rows(tuples(result), expected)


def test_collision_counts_are_exact_and_prune_most_distant_pairs():
    rng = np.random.default_rng(0)
    config = CosineSimilarityConfig()
    projections = (
        rng.standard_normal((48, 64)) @ l2_normalize(rng.standard_normal((355, 64))).T
    )
    for queries, targets in (
        np.split(projections, [99], 1),
        np.split(projections, [100], 1),
    ):
        counts = count_collisions(queries, targets, config.half_window)
        distances = np.abs(queries[:, :, None] - targets[:, None, :])
        assert (counts == (distances <= config.half_window).sum(0)).all()
        assert (counts >= config.min_collisions).mean() < 0.001


@pytest.mark.parametrize("dimension", [64, 768])
def test_quantized_projections_separate_threshold_pairs_from_distant_pairs(dimension):
    rng = np.random.default_rng(0)
    config = CosineSimilarityConfig()
    base = l2_normalize(rng.standard_normal((500, dimension)))
    paired_vectors = base, rotate_to_cosine(base, config.min_cosine, rng)
    projections = (
        quantize_projections(vectors, config).astype(np.int16)
        for vectors in paired_vectors
    )
    is_candidate = (
        count_collisions(*projections, config.half_window_steps)
        >= config.min_collisions
    )
    assert (
        is_candidate.diagonal().all()
        and is_candidate[~np.eye(500, dtype=bool)].mean() < 0.002
    )


def test_distinct_rows_with_duplicate_ids_are_matched_independently(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [0.0, 1.0], 1),
        (1, [1.0, 0.0, 0.0], 0),
        (1, [-1.0, 0.0], 0),
    ]
    rows += [(2, [1.0, 0.1], 0), (3, [0.1, 1.0], 0), (4, [1.0, 0.1, 0.0], 0)]
    expected = [(1, 1, 1, True)] * 2 + [(1, 0, 1, True)] * 2
    expected += [(2, 1, 1, False), (3, 0, 3, True), (4, 1, 1, False)]
    assert_same_rows(
        tuples(embedding_components(spark.createDataFrame(rows, SCHEMA))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(spark.createDataFrame([], SCHEMA)).collect() == []
