"""Test that the binary code index finds near-duplicates with high recall and no false positives."""

import math
from collections import Counter

import numpy as np
import pytest

from ratingscope.llm.binary_codes import fit_quantiser, learn_rotation
from ratingscope.llm.embedding_dedup import EmbeddingDedup
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import collect_multiset, collect_sorted_rows
from tests.llm.corpora import get_component_min_ids, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)


def compute_similarity_mask(vectors):
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("shift", [0, 0.8])
def test_high_recall_and_no_false_positives_near_threshold(spark, shift):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(shift, np.linspace(0.5, 1.5, 64), (900, 64)))
    vectors = np.vstack(
        (
            base,
            rotate_vectors(base[:600], 0.901, rng),
            rotate_vectors(base[600:], 0.899, rng),
        )
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    rows = collect_sorted_rows(
        EmbeddingDedup(bucket_size=64).components(df), "vec_id", "n_links"
    )
    link_counts = np.array(rows)[:, 1]
    expected_counts = compute_similarity_mask(vectors).sum(axis=1)
    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() >= 0.95 * expected_counts.sum()


def test_tiled_dense_cluster_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(100, 32)))
    dense_cluster = rotate_vectors(np.repeat(base[:1], 70, axis=0), 0.999, rng)
    vectors = np.vstack(
        (dense_cluster, base, base[5:6], base[5:6], 1e20 * base[6:7], base[7:9])
    )
    ids = [*range(173), None, 78]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = list(enumerate([*invalid_vectors, [*base[9], 0.0]], start=500))
    df = embeddings(spark, [*zip(ids, vectors.tolist()), *singletons])

    adjacency = compute_similarity_mask(vectors)
    roots = get_component_min_ids(ids, zip(*adjacency.nonzero()))
    expected = [
        (i, n, root, i == root) for i, n, root in zip(ids, adjacency.sum(axis=1), roots)
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in singletons]
    assert collect_multiset(
        EmbeddingDedup(bucket_size=16, block_size=25).components(df)
    ) == Counter(expected)


def test_empty_table(spark):
    assert EmbeddingDedup().components(embeddings(spark, [])).collect() == []


def test_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(2)
    true_rotation = np.linalg.qr(rng.normal(size=(4, 4)))[0]
    points = rng.normal(rng.choice([-1, 1], (500, 4)), 0.1) @ true_rotation
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(4))
    assert np.abs(points @ rotation).mean() > np.abs(points).mean()


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    sample = normalize_vectors(np.random.default_rng(3).normal(1, 1, (4000, 16)))
    keys = fit_quantiser(sample, 4, 0.9, 0.9, seed=0).encode(sample)
    assert np.abs((keys & 1).mean(axis=0) - 0.5).max() < 0.1
