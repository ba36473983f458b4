"""Exact word shingle sets for a batch of texts, and their circulant MinHash signatures."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from afterbell.llm.arrays import (
    hash_strings,
    mix64,
    sizes_to_offsets,
    from_byte_buffer,
    ranges,
    run_starts,
)

# Number of hash buckets for shingles. Collisions only inflate the estimated similarity slightly.
_UNIVERSE_SIZE = 1 << 20
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets in CSR layout: text `i` has the batch-local shingle IDs `members[offsets[i]:offsets[i + 1]]`.

    IDs come from dictionary encoding rather than hashing, so set sizes and intersections are exact.
    """

    offsets: np.ndarray
    members: np.ndarray
    words: pa.Array
    # One row per shingle, holding 1-based indices into `words`; 0 pads the single shingle of a short text.
    shingles: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build shingle sets from `texts`, lowercasing A-Z and splitting on ASCII whitespace.

        A text with at least one but fewer than `width` words produces a single shingle.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        text_ids = tokens.value_parent_indices().filter(is_word).to_numpy()
        n_words = np.bincount(text_ids, minlength=len(texts))
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)

        starts = sizes_to_offsets(n_words + width)
        padded = np.zeros(starts[-1], np.int32)
        padded[np.arange(len(text_ids)) + text_ids * width] = (
            words.indices.to_numpy() + 1
        )
        windows = sliding_window_view(padded, width)[
            ranges(starts[:-1], n_shingles)
        ].ravel()
        shingles = from_byte_buffer(
            windows, np.arange(0, len(windows) + 1, width)
        ).dictionary_encode()

        pairs = np.sort(
            np.repeat(np.arange(len(texts)) << 32, n_shingles)
            | shingles.indices.to_numpy()
        )
        pairs = pairs[run_starts(pairs)]
        distinct = np.frombuffer(
            shingles.dictionary.buffers()[2] or b"",
            np.int32,
            len(shingles.dictionary) * width,
        )
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
        return cls(
            offsets, pairs & 0xFFFFFFFF, words.dictionary, distinct.reshape(-1, width)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.members[self.offsets[text] : self.offsets[text + 1]]

    def hashes(self) -> np.ndarray:
        """Return a hash for each entry of `members` that is stable across batches."""
        word_hashes = np.insert(hash_strings(self.words), 0, 0)
        factors = mix64(np.arange(self.shingles.shape[1])) | 1
        return mix64(
            sum(
                (word_hashes * factor)[ids]
                for ids, factor in zip(self.shingles.T, factors)
            )
        )[self.members]


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which uses two permutations instead of one for each of the `length` hashes.

    The first permutation shuffles the set's elements. Hash k is the minimum over those elements of the second
    permutation, circularly shifted by k. An element's hash values are thus a contiguous slice of that permutation.
    """

    def __init__(self, length: int, seed: int, universe: int = _UNIVERSE_SIZE):
        rng = np.random.RandomState(seed)
        self.first, self.second = (
            rng.permutation(universe).astype(np.int32) for _ in range(2)
        )
        self._shifted = sliding_window_view(
            np.resize(self.second, universe + length - 1), length
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row for each set of `hashes` delimited by `offsets`."""
        permuted = self.first[hashes % len(self.first)]
        signatures = np.full(
            (len(offsets) - 1, self._shifted.shape[1]), len(self.first), np.int32
        )
        for signature, start, end in zip(
            signatures, offsets.tolist(), offsets[1:].tolist()
        ):
            for batch_start in range(start, end, _SHINGLES_PER_BATCH):
                values = self._shifted[
                    permuted[batch_start : min(batch_start + _SHINGLES_PER_BATCH, end)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures
