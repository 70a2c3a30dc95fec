"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import brute_force_components
from tests.support import assert_rows
from tickstrata.literals import create_local_dataframe
from tickstrata.llm import embedding_dedup
from tickstrata.llm.embedding_dedup import embedding_components


def compute_components(spark, ids, vectors, **options):
    df = create_local_dataframe(
        spark, zip(ids, vectors, strict=True), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    return embedding_components(df, **options).select(
        "vec_id", "component_id", "n_links", "kept"
    )


def assert_matches_brute_force(spark, vectors, draw, **options):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    ids = draw.permutation(len(vectors)).tolist()
    expected = brute_force_components(ids, lambda i, j: adjacency[i, j])
    actual_df = compute_components(spark, ids, vectors.tolist(), **options)
    assert_rows(actual_df, [(*row, row[0] == row[1]) for row in expected])


@pytest.mark.parametrize(
    ("dims", "options"),
    [
        (64, {}),
        (64, {"cell_rows": 20}),
        (13, {"cell_rows": 8, "block_dims": 3, "seed": 5}),
    ],
)
def test_matches_brute_force(strained, dims, options):
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(40, dims))
    near_threshold = (
        centres[rng.integers(40, size=300)] + rng.normal(size=(300, dims)) / 3
    )
    dense_cluster = centres[0] + rng.normal(size=(200, dims)) / 30
    vectors = np.vstack(
        [near_threshold, dense_cluster, near_threshold[:20], 7 * near_threshold[:5]]
    )
    assert_matches_brute_force(strained, vectors, rng, **options)


def test_preserves_links_between_adjacent_clusters_and_to_outliers(spark):
    rng = np.random.default_rng(0)
    angles = np.array([0.0, 0.45, 0.9, 1.5])
    centres = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((4, 4))])
    noise_scales = rng.choice([0.02, 0.08, 0.25], size=(700, 1))
    vectors = centres[rng.integers(4, size=700)] + noise_scales * rng.normal(
        size=(700, 6)
    )
    assert_matches_brute_force(
        spark, np.vstack([vectors, vectors[:30]]), rng, cell_rows=16, block_dims=2
    )


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    tally_row_counts = []

    def spy_on_tally(*args, original_tally=embedding_dedup.tally_in_tiles):
        tallies_df = original_tally(*args)
        tally_row_counts.append(tallies_df.count())
        return tallies_df

    monkeypatch.setattr(embedding_dedup, "tally_in_tiles", spy_on_tally)
    rng = np.random.default_rng(1)
    cluster_size = 10_000
    dense_cluster = rng.normal(size=64) + rng.normal(size=(cluster_size, 64)) / 10
    vectors = np.vstack([dense_cluster, rng.normal(size=(500, 64))])
    actual_df = compute_components(spark, range(len(vectors)), vectors.tolist())
    singletons = [(n, n, 0, True) for n in range(cluster_size, len(vectors))]
    assert_rows(
        actual_df,
        [*((n, 0, cluster_size - 1, n == 0) for n in range(cluster_size)), *singletons],
    )
    assert tally_row_counts == [0]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    vectors = [*invalid_vectors, *invalid_vectors, [1.0, 0.0], [1.0, 0.0, 0.0]]
    actual_df = compute_components(spark, range(len(vectors)), vectors)
    assert_rows(actual_df, [(n, n, 0, True) for n in range(len(vectors))])


def test_handles_extreme_magnitudes_null_or_duplicate_ids_and_threshold_boundary(spark):
    vectors = [
        [1e300, 0.0],
        [3.0, 4.0],
        [1e-300, 0.0],
        [-1.0, 0.0],
        [-1.0, 0.0],
        [0.0, -1.0],
    ]
    actual_df = compute_components(
        spark, [5, 2, None, 7, 7, None], vectors, threshold=0.6
    )
    linked_rows = [(5, 2, 2, False), (2, 2, 2, True), (None, 2, 2, False)]
    assert_rows(
        actual_df,
        [*linked_rows, (7, 7, 1, True), (7, 7, 1, True), (None, None, 0, True)],
    )
