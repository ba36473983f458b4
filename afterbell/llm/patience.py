"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of `pairs` with strictly increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def find_unique_word_positions(
    words: Sequence[str], positions: range
) -> dict[str, int]:
    """Map each word that occurs exactly once within `positions` to its position, in order of occurrence."""
    position_by_word = {}
    for pos in positions:
        position_by_word[words[pos]] = None if words[pos] in position_by_word else pos
    return {word: pos for word, pos in position_by_word.items() if pos is not None}


def align(template: Sequence[str], text: Sequence[str], window: range) -> list[Pair]:
    """Return increasing pairs of positions at which `template` and the `window` of `text` have the same word.

    Words that occur exactly once on both sides are candidate anchors, and their longest increasing subsequence is
    kept. Each gap between anchors is aligned the same way, since more words are unique within it. A gap with no
    anchor falls back to matching only its common prefix and suffix.
    """
    aligned = []
    gaps = [(range(len(template)), window)]
    while gaps:
        template_range, text_range = gaps.pop()
        if not template_range or not text_range:
            continue
        text_positions = find_unique_word_positions(text, text_range)
        unique_matches = [
            (pos, text_positions[word])
            for word, pos in find_unique_word_positions(
                template, template_range
            ).items()
            if word in text_positions
        ]
        end_matches = [
            (template_range[end], text_range[end])
            for end in (0, -1)
            if template[template_range[end]] == text[text_range[end]]
        ]
        if anchors := longest_increasing_subsequence(unique_matches) or end_matches[:1]:
            aligned += anchors
            bounds = pairwise(
                [
                    (template_range.start - 1, text_range.start - 1),
                    *anchors,
                    (template_range.stop, text_range.stop),
                ]
            )
            gaps += [(range(a + 1, c), range(b + 1, d)) for (a, b), (c, d) in bounds]
    return sorted(aligned)
