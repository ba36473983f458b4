"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), and an SVM trained on its Nystroem approximation.

Two words are similar if they share character subsequences, contiguous or not: each skipped character multiplies an
occurrence's weight by `DECAY`. Word boundaries count as characters, and feature vectors are L2-normalised.
Subsequences are hashed into about a million features, of which a word has about a hundred, so hash collisions add
well under 0.001 to a kernel value on average. Words are UTF-32 encoded binary values.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterbell.llm.arrays import (
    to_byte_buffer,
    split_by_size,
    mix64,
    sizes_to_offsets,
    ranges,
    run_starts,
)

SUBSEQUENCE_LENGTHS = (3, 5)
MAX_GAPS = 2
DECAY = 0.7

# Each occurrence is packed into a 32-bit sort key: word index (at most 1024 words), feature index and gap count.
_COORDINATE_BITS, _GAP_BITS = 20, 2
_WORD_SHIFT = _COORDINATE_BITS + _GAP_BITS
_LETTERS_PER_BATCH = 3000
FEATURE_DIM = 1 << _COORDINATE_BITS
_RIDGE = 1e-4


class Features(NamedTuple):
    """Sparse feature vectors of words in the kernel's feature space, in COO format."""

    word: np.ndarray
    coordinate: np.ndarray
    value: np.ndarray


def _subsequence_keys(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    letters = np.insert(data.view(np.uint32), np.repeat(offsets // 4, 2)[1:-1], 0)
    word_bits = np.repeat(
        np.arange(len(words), dtype=np.uint32) << _WORD_SHIFT, np.diff(offsets) // 4 + 2
    )
    # A letter hashes differently in each slot of a subsequence. The feature index is the XOR of those hashes.
    slots = np.arange(max(SUBSEQUENCE_LENGTHS))[:, None]
    slot_hashes = (mix64(letters + (slots << 32)) % FEATURE_DIM << _GAP_BITS).astype(
        np.uint32
    )
    keys = []
    for length, gaps in product(SUBSEQUENCE_LENGTHS, range(MAX_GAPS + 1)):
        last = length + gaps - 1
        count = max(len(letters) - last, 0)
        valid_starts = np.flatnonzero(word_bits[:count] == word_bits[last:])
        endpoint_keys = (
            word_bits[:count]
            | slot_hashes[0][:count] ^ slot_hashes[length - 1][last:]
            | gaps
        )
        for inner_offsets in combinations(range(1, last), length - 2):
            inner_hashes = (
                slot[offset : offset + count]
                for slot, offset in zip(slot_hashes[1:], inner_offsets)
            )
            keys.append(
                reduce(np.bitwise_xor, inner_hashes, endpoint_keys).take(valid_starts)
            )
    return np.sort(np.concatenate(keys))


def _extract_features(words: pa.Array) -> Features:
    keys = _subsequence_keys(words)
    decays = (DECAY ** np.arange(1 << _GAP_BITS, dtype=np.float32)).take(
        keys & (1 << _GAP_BITS) - 1
    )
    keys >>= _GAP_BITS
    duplicates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    keys = np.delete(keys, duplicates)
    values = np.delete(decays, duplicates)
    np.add.at(values, duplicates - np.arange(len(duplicates)) - 1, decays[duplicates])
    starts = np.searchsorted(
        keys, np.arange(len(words), dtype=np.uint32) << _COORDINATE_BITS
    )
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values**2, starts)), np.diff(starts, append=len(keys))
    )
    return Features(keys >> _COORDINATE_BITS, keys & FEATURE_DIM - 1, values)


def _iter_feature_batches(words: pa.Array) -> Iterator[tuple[slice, Features]]:
    for start, end in split_by_size(
        pc.binary_length(words).to_numpy() // 4 + 2, _LETTERS_PER_BATCH
    ):
        yield slice(start, end), _extract_features(words[start:end])


def _extract_features_batched(words: pa.Array) -> Features:
    batches = [
        (batch.word + rows.start, batch.coordinate, batch.value)
        for rows, batch in _iter_feature_batches(words)
    ]
    return Features(*map(np.concatenate, zip(*batches)))


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel matrix between `words` and `landmarks`. Words must be non-empty."""
    landmark_features = _extract_features_batched(landmarks)
    matrix = np.zeros((len(words), len(landmarks)), np.float32)
    sort_order = np.argsort(landmark_features.coordinate)
    offsets = sizes_to_offsets(
        np.bincount(landmark_features.coordinate, minlength=FEATURE_DIM)
    )
    for rows, batch in _iter_feature_batches(words):
        match_counts = offsets[batch.coordinate + 1] - offsets[batch.coordinate]
        matches = sort_order[ranges(offsets[batch.coordinate], match_counts)]
        flat_indices = (
            np.repeat(batch.word, match_counts) * len(landmarks)
            + landmark_features.word[matches]
        )
        products = (
            np.repeat(batch.value, match_counts) * landmark_features.value[matches]
        )
        matrix[rows] = np.bincount(flat_indices, products, matrix[rows].size).reshape(
            -1, len(landmarks)
        )
    return matrix


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM decision function: a weighted sum of kernel values against the landmarks, plus a bias.

    The sum is stored as one weight per feature, so scoring cost is independent of the number of landmarks.
    """

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the signed margin of each word. Words must be non-empty."""
        margins = np.full(len(words), self.bias)
        weights = np.zeros(FEATURE_DIM, np.float32)
        weights[self.coordinates] = self.weights
        for rows, batch in _iter_feature_batches(words):
            margins[rows] += np.add.reduceat(
                batch.value * weights.take(batch.coordinate), run_starts(batch.word)
            )
        return margins


def _fit_linear_svm(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method in the primal (Chapelle, 2007), with a line search."""

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(np.sign(targets) * (targets - features @ weights), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ hinge_losses(weights) ** 2

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(30):
        active = hinge_losses(weights) > 0
        weighted = features[active].T * costs[active]
        step = (
            np.linalg.solve(
                weighted @ features[active] + np.eye(len(weights)),
                weighted @ targets[active],
            )
            - weights
        )
        previous_loss = loss(weights)
        weights = min(
            (weights + step.astype(np.float32) / 2**halvings for halvings in range(6)),
            key=loss,
        )
        if loss(weights) > 0.999 * previous_loss:
            break
    return weights


def fit_kernel_machine(
    words: pa.Array, targets: np.ndarray, costs: np.ndarray, landmarks: pa.Array
) -> KernelMachine:
    """Fit a kernel SVM to the signed target margins `targets` (usually +1 or -1), weighting violations by `costs`.

    The Nystroem method (Williams and Seeger, 2001) maps kernel values against the landmarks to features whose
    inner products approximate the kernel, so a linear SVM can be fitted on them.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    projection = eigenvectors / np.sqrt(np.maximum(eigenvalues, _RIDGE))
    features = np.ones((len(words), len(landmarks) + 1), np.float32)
    np.matmul(kernel_matrix(words, landmarks), projection, out=features[:, 1:])
    weights = _fit_linear_svm(
        features, targets.astype(np.float32), costs.astype(np.float32)
    )
    basis = _extract_features_batched(landmarks)
    coefs = np.bincount(
        basis.coordinate, basis.value * (projection @ weights[1:])[basis.word]
    )
    return KernelMachine(
        np.flatnonzero(coefs), coefs[coefs != 0].astype(np.float32), float(weights[0])
    )
