"""Sentence and word tokenization for batches of texts, with simple obfuscation removed.

Words are lowercased and stripped of non-letters, so "i.d-i.o.t" is one word. Consecutive single letters are merged.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from afterbell.llm.arrays import (
    code_points,
    build_lowercase_table,
    from_byte_buffer,
    split_batches,
)

# Longer runs of letters are split into multiple words.
MAX_WORD_LETTERS = 64


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, `word` is its index into `distinct` (UTF-32), and `sentence` and `text` are the indices of the
    sentence and text that contain it.
    """

    distinct: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        words, ends_sentence, word_counts = zip(
            *(_split_words(part["text"]) for part in split_batches([batch]))
        )
        encoded = pa.concat_arrays(words).dictionary_encode()
        ends_sentence = np.concatenate(ends_sentence)
        word_counts = np.concatenate(word_counts)
        sentence_indices = np.cumsum(ends_sentence, dtype=np.int32) - ends_sentence
        text_indices = np.repeat(
            np.arange(len(word_counts), dtype=np.int32), word_counts
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sentence_indices,
            text_indices,
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words (lowercase letters only), whether each ends a sentence, and the word count per text."""
    codepoints, offsets = code_points(texts)
    letters = build_lowercase_table(codepoints).astype(np.uint32)[codepoints]
    letter_cumsum = np.cumsum(letters > 0, dtype=np.int32)
    separators = np.flatnonzero(codepoints <= ord(" "))
    sentence_ends = separators[
        (codepoints[separators] == ord("\n"))
        | np.isin(codepoints[separators - 1], list(b".!?"))
    ]
    is_word_end, is_sentence_end = np.zeros((2, letter_cumsum[-1] + 1), bool)
    is_word_end[0] = is_word_end[letter_cumsum[separators]] = is_sentence_end[
        letter_cumsum[sentence_ends]
    ] = True

    bounds = np.flatnonzero(is_word_end)
    word_lengths = np.diff(bounds)
    is_word_end[bounds[1:-1][(word_lengths[:-1] == 1) & (word_lengths[1:] == 1)]] = (
        False
    )
    for index in np.flatnonzero(word_lengths > MAX_WORD_LETTERS):
        is_word_end[bounds[index] : bounds[index + 1] : MAX_WORD_LETTERS] = True
    bounds = np.flatnonzero(is_word_end | is_sentence_end)
    word_counts = np.diff(
        np.searchsorted(bounds, letter_cumsum[offsets[1:] - 1]), prepend=0
    )
    return (
        from_byte_buffer(letters[letters > 0], bounds),
        is_sentence_end[bounds[1:]],
        word_counts,
    )
