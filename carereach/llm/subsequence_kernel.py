"""The gap-weighted subsequence kernel on short strings (Lodhi et al., JMLR 2002), with Nyström features.

Two strings are similar if they share subsequences of length three. Each skipped symbol multiplies the weight of
a match by `decay`, so an inserted character weakens a match but doesn't break it. Symbols are UTF-8 bytes, with
a boundary marker at each end of the string. The kernel is normalised so that k(x, x) = 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

_BOUNDARY_BYTE = ord(" ")
_SUBSEQUENCES_PER_BATCH = 1 << 17
_MIN_EIGENVALUE = 1e-4


class Strings(NamedTuple):
    """Short strings stored as spans of a shared byte array."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "Strings":
        """Return the strings at the given indices."""
        return Strings(self.data, self.starts[indices], self.lengths[indices])


class _Batch(NamedTuple):
    """A batch of equal-length strings.

    `numbers` holds their indices in the input. `codes` has one column per string and one row per position triple.
    """

    numbers: np.ndarray
    codes: np.ndarray
    gap_weights: np.ndarray
    norms: np.ndarray


def _kernel_norms(symbols: np.ndarray, decay: float) -> np.ndarray:
    """Return sqrt(k(x, x)) for each column x.

    k(x, x) is the sum, over all middle-symbol matches, of the weighted matches before times those after.
    """
    length = len(symbols)
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    gap_weights = np.where(gaps >= 0, decay ** gaps.clip(0), 0).astype(np.float32)
    matches = (symbols[:, None] == symbols[None, :]).astype(np.float32)
    before, after = (
        w @ (w @ matches.reshape(length, -1)).reshape(matches.shape)
        for w in (gap_weights, gap_weights.T)
    )
    return np.sqrt(np.einsum("ijw,ijw,ijw->w", matches, before, after))


@dataclass(frozen=True)
class _SubsequenceEncoder:
    """Encodes subsequences as integers. Bytes absent from every landmark cannot match, so they all map to digit 0."""

    digits: np.ndarray
    base: int
    decay: float

    def batches(self, strings: Strings) -> Iterator[_Batch]:
        for length in np.flatnonzero(np.bincount(strings.lengths)):
            first, middle, last = np.array(list(combinations(range(length + 2), 3))).T
            gap_weights = (self.decay ** (last - first - 2)).astype(np.float32)
            same_length = np.flatnonzero(strings.lengths == length)
            step = max(_SUBSEQUENCES_PER_BATCH // len(first), 1)
            for indices in np.split(same_length, range(step, len(same_length), step)):
                symbols = np.full((length + 2, len(indices)), _BOUNDARY_BYTE, np.uint8)
                symbols[1:-1] = strings.data[
                    strings.starts[indices] + np.arange(length)[:, None]
                ]
                digits = self.digits[symbols]
                codes = (
                    (digits * self.base**2)[first]
                    + (digits * self.base)[middle]
                    + digits[last]
                )
                yield _Batch(
                    indices, codes, gap_weights, _kernel_norms(symbols, self.decay)
                )


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of kernels against the landmarks, precomputed as one weight per subsequence."""

    coder: _SubsequenceEncoder
    weights: np.ndarray

    def __call__(self, strings: Strings) -> np.ndarray:
        values = np.zeros(len(strings.starts))
        for batch in self.coder.batches(strings):
            values[batch.numbers] = (
                batch.gap_weights @ self.weights.take(batch.codes) / batch.norms
            )
        return values


class Nystroem:
    """A feature map whose inner products approximate the kernel, and are exact if either string is a landmark."""

    def __init__(self, landmarks: Strings, decay: float):
        used = np.arange(256) == _BOUNDARY_BYTE
        for start, length in zip(landmarks.starts, landmarks.lengths):
            used[landmarks.data[start : start + length]] = True
        self._coder = _SubsequenceEncoder(
            (used.cumsum() * used).astype(np.int32), int(used.sum()) + 1, decay
        )
        self._known = np.unique(
            np.concatenate(
                [batch.codes.ravel() for batch in self._coder.batches(landmarks)]
            )
        )
        self._columns = np.full(self._coder.base**3, len(self._known), np.int32)
        self._columns[self._known] = np.arange(len(self._known))
        self._landmarks = np.empty(
            (len(landmarks.starts), len(self._known)), np.float32
        )
        for indices, vectors in self._vectors(landmarks):
            self._landmarks[indices] = vectors
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._landmarks @ self._landmarks.T).astype(float)
        )
        self._whitening = (
            eigenvectors / np.sqrt(eigenvalues.clip(_MIN_EIGENVALUE))
        ).astype(np.float32)

    def _vectors(self, strings: Strings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of string indices and their normalised weights for each subsequence found in a landmark."""
        width = len(self._known) + 1
        for batch in self._coder.batches(strings):
            vectors = np.zeros((len(batch.numbers), width), np.float32)
            flat_indices = (
                self._columns[batch.codes] + np.arange(len(batch.numbers)) * width
            )
            np.add.at(
                vectors.ravel(),
                flat_indices.ravel(),
                np.outer(batch.gap_weights, 1 / batch.norms).ravel(),
            )
            yield batch.numbers, vectors[:, :-1]

    def kernel(self, strings: Strings) -> np.ndarray:
        """Return the kernel matrix between the strings and the landmarks."""
        kernel = np.empty((len(strings.starts), len(self._landmarks)), np.float32)
        for indices, vectors in self._vectors(strings):
            kernel[indices] = vectors @ self._landmarks.T
        return kernel

    def features(self, strings: Strings) -> np.ndarray:
        """Return the Nyström features of each string."""
        return self.kernel(strings) @ self._whitening

    def kernel_sum(self, feature_weights: np.ndarray) -> KernelSum:
        """Return a callable for `features(strings) @ feature_weights` whose cost is independent of landmark count."""
        weights = np.zeros(len(self._columns), np.float32)
        weights[self._known] = (self._whitening @ feature_weights).astype(
            np.float32
        ) @ self._landmarks
        return KernelSum(self._coder, weights)
