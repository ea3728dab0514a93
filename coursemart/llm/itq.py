"""Learn binary codes for vectors by iterative quantisation (ITQ) and split them into hash keys.

Unit vectors are centred, projected onto their principal components and rotated to minimise the
quantisation error of taking signs, which also balances the bits. See Gong and Lazebnik, "Iterative
Quantization" (2011). As in Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing"
(2012), each substring of the code is the key of one hash table. One rotation gives too few bits for
high recall, so the code concatenates several, learned from different random initialisations.
"""

from typing import NamedTuple

import numpy as np

SKETCH_WORDS = 2

_SKETCH_BITS = 64 * SKETCH_WORDS
_MAX_COMPONENTS = 64
_MAX_TABLES = 64
_ITERATIONS = 30
_PROBES = 4_000


class Codebook(NamedTuple):
    """Vector encoding parameters and the maximum Hamming distance between candidates' sketches.

    The code starts with ``tables`` keys of ``key_bits`` bits. Its first 128 bits are the *sketch*.
    """

    mean: np.ndarray
    directions: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-table hash keys and the sketch for each row of ``unit_vectors``."""
        bits = (unit_vectors - self.mean) @ self.directions > 0
        substrings = bits[:, : self.tables * self.key_bits]
        weights = 1 << np.arange(self.key_bits, dtype=np.int32)
        keys = (
            substrings.reshape(len(unit_vectors), self.tables, self.key_bits) @ weights
        )
        return keys, np.packbits(bits[:, :_SKETCH_BITS], axis=1).view(np.int64)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between sketches stored as 64-bit words along the last axis."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        signs = np.where(projected @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(projected.T @ signs)
        rotation = u @ vt
    return rotation


def fit_codebook(
    unit_vectors: np.ndarray,
    min_cosine: float,
    recall: float,
    key_bits: int,
    seed: int = 0,
) -> Codebook:
    """Fit a codebook to a sample of unit vectors, with just enough tables to reach ``recall``.

    Recall is measured on the worst case: sample vectors paired with copies rotated to a cosine
    similarity of exactly ``min_cosine``. Keys are shortened if 64 tables are not enough, so the
    target is always reached.
    """
    rng = np.random.default_rng(seed)
    mean = unit_vectors.mean(axis=0)
    centred = unit_vectors - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    projected = centred @ components
    probes = _generate_perturbed_pairs(unit_vectors, min_cosine, rng)

    directions, num_tables = components[:, :0], 1
    while True:
        while directions.shape[1] < max(_SKETCH_BITS, num_tables * key_bits):
            directions = np.hstack(
                [directions, components @ learn_rotation(projected, rng)]
            )
        codebook = Codebook(mean, directions, num_tables, key_bits, _SKETCH_BITS)
        (keys, sketches), (perturbed_keys, perturbed_sketches) = map(
            codebook.encode, probes
        )
        distances = hamming_distance(sketches, perturbed_sketches)
        # Allow the sketch filter to use 10% of the false negative budget.
        radius = int(np.quantile(distances, 1 - (1 - recall) / 10, method="higher"))
        if (
            (keys == perturbed_keys).any(axis=1) & (distances <= radius)
        ).mean() >= recall:
            return codebook._replace(radius=radius)
        if num_tables < _MAX_TABLES:
            num_tables = min(_MAX_TABLES, num_tables + 1 + num_tables // 8)
        else:
            key_bits -= 1


def _generate_perturbed_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled vectors and perturbed copies with the given cosine similarity.

    Each copy is rotated towards another sample, as real differences follow the data distribution.
    """
    anchors, targets = unit_vectors[rng.integers(len(unit_vectors), size=(2, _PROBES))]
    targets = targets + rng.normal(scale=1e-6, size=targets.shape)
    orthogonal = normalize_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
