"""Brute-force reference implementations of the near-duplicate operators."""

from collections.abc import Sequence

import numpy as np
import xxhash

from tests.llm.corpus import split_on_whitespace


def simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def within_hamming_distance(
    fingerprints: Sequence[int], max_distance: int = 3
) -> np.ndarray:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def min_component_ids(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum id in each id's connected component. ``adjacency`` must be symmetric."""
    min_ids = np.array(ids)
    while True:
        propagated = np.where(adjacency, min_ids, min_ids[:, None]).min(axis=1)
        if (propagated == min_ids).all():
            return min_ids.tolist()
        min_ids = propagated
