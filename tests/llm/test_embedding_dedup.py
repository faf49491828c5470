"""Tests for cosine similarity estimates and embedding deduplication against exact references."""

import math

import numpy as np
import pytest

from epilake.llm.binary_codes import Quantiser, normalise_rows
from epilake.llm.embedding_dedup import SearchSettings, group_by_cosine_similarity
from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.rows import make_df, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector in ``vectors``, return a random unit vector with similarity ``cosine``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_groups(spark, vectors, **settings):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))
    ).repartition(3)
    return sorted(
        collect_tuples(
            group_by_cosine_similarity(vectors_df, 0.9, SearchSettings(**settings))
        )
    )


def test_estimates_are_unbiased_and_upper_bounds_hold():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(50, 48)) + 0.5)
    vectors, queries = normalise_rows(vectors), normalise_rows(
        make_vectors_at_cosine(vectors, 0.6, rng)
    )
    estimates, upper_bounds = [], []
    for seed in range(200):
        quantiser = Quantiser.fit(vectors, seed)
        estimates.append(
            np.diag(quantiser.estimate(*quantiser.encode(vectors), queries))
        )
        upper_bounds.append(
            np.diag(
                quantiser.estimate(*quantiser.encode(vectors), queries, confidence=3)
            )
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.003)
    assert np.mean(estimates, axis=0) == pytest.approx(0.6, abs=0.02)
    assert (
        np.mean(np.array(upper_bounds) >= 0.6) > 0.998 and np.mean(upper_bounds) < 0.9
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    above, below = np.split(normalize_vectors(rng.normal(size=(3000, 64))), 2)
    matches = make_vectors_at_cosine(above, 0.9 + 1e-9, rng)
    non_matches = make_vectors_at_cosine(below, 0.9 - 1e-9, rng)
    groups = collect_embedding_groups(
        spark, np.vstack([above, 5 * matches, below, non_matches]), cell_rows=40
    )
    link_counts = np.array([n_links for _, n_links, _, _ in groups])
    assert (
        link_counts[:3000].mean() > 0.97
        and link_counts[:1500].tolist() == link_counts[1500:3000].tolist()
    )
    assert link_counts.max() == 1 and not link_counts[3000:].any()


@pytest.mark.usefixtures("as_if_large")
def test_large_and_transitive_groups_match_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(300, 40)))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.94, rng))
    near_duplicates = make_vectors_at_cosine(
        np.repeat(base_vectors[1:2], 200, axis=0), 0.98, rng
    )
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, *chain[1:], near_duplicates, *[base_vectors[1:2]] * 200]
        )
    )

    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), root, root == n) for n, root in enumerate(roots)
    ]
    assert (
        collect_embedding_groups(spark, vectors, cell_rows=40, block_rows=100, recall=1)
        == expected
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        *[(3, [1.0, 0.0])] * 2,
        *((4, [1e300, 1e299]), (5, [1e-300]), (None, [2.0, 0.1]), (6, [-1.0, 0.0])),
        *((7, None), (8, None), (9, []), (10, [0.0, -0.0]), (11, [0.0, -0.0])),
        *((12, [1.0, None]), (13, [1.0, math.nan]), (14, [math.inf, 0.0])),
    ]
    groups_df = group_by_cosine_similarity(
        with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    )
    expected_duplicates = [(vec_id, 4, 3, vec_id == 3) for vec_id in (3, 3, 4, 5, None)]
    assert_same_rows(
        collect_tuples(groups_df),
        expected_duplicates + [(n, 0, n, True) for n in range(6, 15)],
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert (
        collect_tuples(group_by_cosine_similarity(make_df(spark, VECTORS_SCHEMA, rows)))
        == [(1, 0, 1, True)][: len(rows)]
    )
