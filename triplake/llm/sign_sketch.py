"""Compact sign sketches (SimHash) that filter out almost all dissimilar vector pairs.

Each bit records which side of a random hyperplane a vector lies on. Two vectors at angle `a`
differ in a bit with probability `a / pi`, so their Hamming distance is binomial. See Charikar,
"Similarity estimation techniques from rounding algorithms" (2002).
"""

import math

import numpy as np

BITS = 256

_SEED = 1 << 32


def compute_sign_sketches(vectors: np.ndarray) -> np.ndarray:
    """Return a sketch of `BITS` bits, packed into bytes, for each row of `vectors`."""
    normals = np.random.default_rng(_SEED).standard_normal((vectors.shape[1], BITS))
    return np.packbits(vectors @ normals >= 0, axis=1)


def hamming_threshold(cosine: float, max_miss_rate: float = 1e-9) -> int:
    """Return the Hamming distance threshold for a cosine similarity.

    A pair with this similarity exceeds the threshold with probability at most `max_miss_rate`.
    """
    p_mismatch = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for distance in range(BITS, 0, -1):
        tail_prob += (
            math.comb(BITS, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (BITS - distance)
        )
        if tail_prob > max_miss_rate:
            return distance
    return 0


def hamming_distances(sketches: bytes) -> np.ndarray:
    """Return the pairwise Hamming distance matrix for a buffer of concatenated sketches."""
    words = np.frombuffer(sketches, np.uint64).reshape(-1, BITS // 64)
    distances = np.zeros((len(words), len(words)), np.uint16)
    for word in words.T:
        distances += np.bitwise_count(word[:, None] ^ word)
    return distances
