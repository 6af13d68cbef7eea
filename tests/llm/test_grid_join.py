import math
from collections import Counter

import numpy as np
import pytest

from spendlens.llm import grid_join
from spendlens.llm.grid_join import (
    Grid,
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
    assign_blocks,
)
from spendlens.llm.queries import embedding_duplicates
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, read_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)).tolist()
    roots = connected_components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (n, degrees[n], roots.get(n, n), roots.get(n, n) == n)
        for n in range(len(unit_vectors))
    ]


@pytest.mark.parametrize(("dims", "threshold"), [(3, 0.999), (24, 0.95)])
def test_clusters_duplicates_and_singletons_match_brute_force(
    spark, monkeypatch, dims, threshold
):
    monkeypatch.setattr(grid_join, "LEAF_VECTORS", 7)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, dims))
    near_duplicates = base_vectors[rng.integers(0, 30, 400)] + rng.normal(
        scale=0.22, size=(400, dims)
    )
    exact_duplicates = np.tile(base_vectors[0], (300, 1))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, near_duplicates, exact_duplicates, base_vectors[:9] * 3]
        )
    )
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(df, threshold, block_size=40, sample_size=100)
    assert_same_rows(result, brute_force_dedup(vectors, threshold))


def test_prunes_distant_block_pairs(spark):
    circle = [(n, 1, [math.cos(n / 160), math.sin(n / 160)]) for n in range(1000)]
    points = spark.createDataFrame(
        circle, "node long, line_count long, embedding array<double>"
    )
    grid = Grid(np.eye(2, grid_join.GRID_AXES), 0.999)
    assert (
        50
        <= find_candidate_block_pairs(assign_blocks(points, grid, 20), grid).count()
        < 50 * 51 / 2 / 5
    )


def test_block_size_decreases_with_vector_dimension(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "BLOCK_COMPONENTS", 100)
    rows = [
        (100 * dim + n, 1, [n + 1.0] * dim) for dim in (2, 10, 300) for n in range(60)
    ]
    points = spark.createDataFrame(
        rows, "node long, line_count long, embedding array<double>"
    )
    blocks_df = assign_blocks(points, Grid(np.eye(2, grid_join.GRID_AXES), 0.95), 40)
    block_sizes = blocks_df.groupBy("dim", "block").count().groupBy("dim").max("count")
    assert_same_rows(block_sizes, [(2, 40), (10, 10), (300, 1)])


def test_handles_edge_case_vectors(spark, nothing_is_small):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [*enumerate(invalid_vectors * 2, 100), (None, [1.0, 0.0])]
    rows += [
        (1, [1e-300, 0.0]),
        (2, [1e300, 1e290]),
        (3, [1.0, 0.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    # Cosine similarity is exactly 19 / 20 for the first pair and just below that for the second.
    rows += [(5, [3.0, 3.0, 1.0, 1.0, 0.0]), (6, [3.0, 3.0, 1.0, 0.0, 1.0])]
    rows += [
        (7, [-3.0, -3.0, -1.0, -1.0, 0.0]),
        (8, [-3.0, -3.0, -1.0, 0.0, -1.000000001]),
    ]
    rows += [(9, [0.0, 2.0])] * 2
    expected = [(n, 0, n, True) for n in [*range(100, 114), None, 3, 4, 7, 8]]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (5, 1, 5, True), (6, 1, 5, False)]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert_same_rows(result, expected + [(9, 1, 9, True)] * 2)


def test_sample_embedding_duplicates_match_brute_force(spark):
    rows = sorted(
        read_rows(data_dir("sf0.01"), "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]), 0.95)
    assert_same_rows(embedding_duplicates(spark, data_dir("sf0.01")), expected)
