"""Tests that similarity links match a brute-force comparison, up to the recall of the index."""

import math

import numpy as np
import pytest

from coursemart.llm import linking
from coursemart.llm.embeddings import group_similar_vectors
from coursemart.llm.itq import (
    fit_codebook,
    hamming_distance,
    learn_rotation,
    normalize_rows,
)
from tests.llm.brute_force import min_component_ids
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def _make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _get_actual_and_expected_duplicates(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
):
    embeddings = vectors.astype(np.float32)
    rows = zip(range(len(embeddings)), embeddings.tolist(), labels.tolist())
    actual = group_similar_vectors(
        table(spark, rows, VECTORS_SCHEMA), **options
    ).toPandas()
    unit_vectors = normalize_rows(embeddings.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return actual.sort_values("vec_id"), adjacency


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 16)) * np.linspace(0.2, 2, 16)
    learned_rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    np.testing.assert_allclose(
        learned_rotation @ learned_rotation.T, np.eye(16), atol=1e-9
    )
    assert (
        np.abs(points @ learned_rotation).sum() > np.abs(points @ random_rotation).sum()
    )


@pytest.mark.parametrize(("dimensions", "offset"), [(64, 0), (64, 1), (200, 0), (8, 0)])
def test_codes_are_balanced_and_match_held_out_pairs(dimensions, offset):
    rng = np.random.default_rng(2)
    sample, held_out = np.split(
        normalize_rows(rng.normal(offset, size=(6000, dimensions))), [4000]
    )
    codebook = fit_codebook(sample, 0.93, recall=0.99, key_bits=12)
    assert (
        np.abs(
            ((held_out - codebook.mean) @ codebook.directions > 0).mean(0) - 0.5
        ).max()
        < 0.1
    )
    keys, sketches = codebook.encode(held_out)
    near_keys, near_sketches = codebook.encode(
        _make_vectors_at_cosine(held_out, 0.93, rng)
    )
    is_match = (keys == near_keys).any(axis=1) & (
        hamming_distance(sketches, near_sketches) <= codebook.radius
    )
    assert is_match.mean() > 0.95


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.normal(size=(1500, 64)))
    neighbors = [
        _make_vectors_at_cosine(unit_vectors[:1000], 0.9301, rng),
        _make_vectors_at_cosine(unit_vectors[1000:], 0.9299, rng),
    ]
    vectors = np.vstack([unit_vectors * 3, *neighbors])
    actual, adjacency = _get_actual_and_expected_duplicates(
        spark, vectors, np.arange(3000) % 3, sample_size=1000
    )
    expected_link_counts = adjacency.sum(axis=1) - 1
    assert (actual.n_links <= expected_link_counts).all()
    assert actual.n_links.sum() >= 0.9 * expected_link_counts.sum() == 1800


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "NODES_PER_SLICE", 100)
    rng = np.random.default_rng(4)
    unit_vectors = normalize_rows(rng.normal(size=(600, 32)))
    cluster = _make_vectors_at_cosine(unit_vectors[[0] * 400], 0.995, rng)
    angles = np.arange(8)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [
            unit_vectors,
            cluster,
            cluster[:30],
            unit_vectors[[1] * 200],
            chain,
            chain[:2],
            chain,
        ]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - len(chain)
    actual, adjacency = _get_actual_and_expected_duplicates(
        spark, vectors, labels.astype(int)
    )
    assert list(actual.n_links) == list(adjacency.sum(axis=1) - 1)
    assert list(actual.component_id) == min_component_ids(
        range(len(vectors)), adjacency
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = (
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0], 2)]
    rows += [(20, [3e38, 0.0], 1)] * 2 + [(None, [1e-40, 0.0], 1), (21, [0.0, 1.0], 1)]
    rows += [
        (30, [1.0, 0.0, 0.0], 1),
        (31, [1.0, 0.1, 0.0], 1),
        (32, [1.0] * 50_000, 1),
    ]
    vectors = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "node", "norm", "kept", "digest"
    )
    assert to_sorted_tuples(group_similar_vectors(vectors)) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        *[(20, 2, 20, True)] * 2,
        *[(21, 0, 21, True), (30, 1, 30, True), (31, 1, 30, False), (32, 0, 32, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []
