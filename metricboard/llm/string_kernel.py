"""The gap-weighted subsequence kernel of Lodhi et al. (2002) between words, and its Nyström approximation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from metricboard.llm.ragged import Ragged

# A subsequence has three characters and may skip up to MAX_GAPS others. Each skip multiplies its weight by DECAY.
MAX_GAPS = 2
DECAY = 0.7

_CODE_BITS = 20
_CODE_MULTIPLIERS = (
    np.uint32(0x9E3779B1),
    np.uint32(0x85EBCA77),
    np.uint32(0xC2B2AE3D),
)
_WORDS_PER_BATCH = 1024


class LandmarkKernel:
    """Computes the subsequence kernel between words and a fixed list of landmark words.

    Similarity is based on shared subsequences, including start- and end-of-word markers, so "idiiot" and "idxiot"
    stay close to "idiot". The kernel is the squared cosine similarity of the subsequence weight vectors: 1 for
    identical words, and near 0 for words that only share a syllable.
    """

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = list(landmarks)
        landmark_indices, hashes, weights = _extract_subsequence_features(
            self.landmarks
        )
        order = np.argsort(hashes, kind="stable")
        counts = np.bincount(hashes, minlength=1 << _CODE_BITS)
        self._is_shared = counts > 0
        self._holders = Ragged.of_lengths(landmark_indices[order], counts)
        self._weights = weights[order]

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in batches of consecutive words, with a row per word and a column per landmark."""
        n_landmarks = len(self.landmarks)
        for start in range(0, max(len(words), 1), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            word_indices, hashes, weights = _extract_subsequence_features(batch)
            is_shared = self._is_shared[hashes]
            word_indices = word_indices[is_shared]
            hashes = hashes[is_shared]
            weights = weights[is_shared]
            posting_starts = self._holders.bounds[hashes]
            counts = self._holders.bounds[hashes + 1] - posting_starts
            posting_indices = Ragged.ranges(posting_starts, counts).values
            flat_indices = (
                np.repeat(word_indices * n_landmarks, counts)
                + self._holders.values[posting_indices]
            )
            cosines = np.bincount(
                flat_indices,
                np.repeat(weights, counts) * self._weights[posting_indices],
                len(batch) * n_landmarks,
            )
            yield np.square(cosines, dtype=np.float32).reshape(len(batch), n_landmarks)

    def weigh(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of each word's landmark similarities, weighted by ``coefficients``."""
        return np.concatenate(
            [
                np.einsum("wl,l->w", batch, coefficients)
                for batch in self.similarities(words)
            ]
        )

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping similarities to Nyström features, whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.similarities(self.landmarks))).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-5
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)


def _extract_subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and weight of each word's distinct subsequences, L2-normalized per word."""
    code_points = np.frombuffer(
        "".join(f"\x02{word}\x03" for word in words).encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, words), np.int64) + 2
    )
    first, second, third = (
        code_points * multiplier for multiplier in _CODE_MULTIPLIERS
    )
    keys = []
    for gaps in range(MAX_GAPS + 1):
        starts = np.flatnonzero(word_indices[gaps + 2 :] == word_indices[: -gaps - 2])
        endpoint_hashes = first[starts] + third[starts + gaps + 2]
        base_keys = word_indices[starts] << (_CODE_BITS + 2) | gaps
        for middle in range(1, gaps + 2):
            keys.append(
                base_keys
                | (endpoint_hashes + second[starts + middle]) >> (32 - _CODE_BITS) << 2
            )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(np.diff(keys >> 2, prepend=-1))
    weights = np.add.reduceat((DECAY ** np.arange(MAX_GAPS + 1))[keys & 3], run_starts)
    word_indices = keys[run_starts] >> (_CODE_BITS + 2)
    hashes = keys[run_starts] >> 2 & (1 << _CODE_BITS) - 1
    return (
        word_indices,
        hashes,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )
