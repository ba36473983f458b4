"""Detection of license texts and notices by aligning documents with templates using patience diff.

A Spark-side prefilter sends a text to Python only if it contains a template keyword. Words that occur exactly once in
a template then act as anchors for candidate positions, and the template is aligned with a window around each one.
Windows are needed because patience diff relies on unique words, and few words are unique across a long document.
A match's coverage is the fraction of the template's words that were aligned.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, when

from afterbell.llm.arrays import split_batches
from afterbell.llm.corpus import let, select_texts
from afterbell.llm.license_templates import TEMPLATES, Template
from afterbell.llm.patience import align, find_unique_word_positions

MIN_COVERAGE = 0.75

_WORD = re.compile(r"[0-9]++(?:\.[0-9]++)*+|[^\W_]++")
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def _tokenize(text: str) -> list[str]:
    """Split text into lowercase words and version numbers, normalising "licence" to "license" and "3.0" to "3"."""
    return [
        word.lower().replace("licenc", "licens").removesuffix(".0")
        for word in _WORD.findall(text)
    ]


class _Aligner:
    """Finds occurrences of a single template in a tokenized document."""

    def __init__(self, template: Template, min_coverage: float):
        self.license = template.license
        self.words = _tokenize(template.text)
        self.key_words = _tokenize(template.key_words)
        if not self.key_words or not set(self.key_words) <= set(self.words):
            raise ValueError(
                f"a template of {template.license} must have key words, all from its text"
            )
        self._unique = find_unique_word_positions(self.words, range(len(self.words)))
        self._needed = min_coverage * len(self.words)
        # Maximum number of word insertions or deletions allowed on either side of an anchor.
        self._slack = len(self.words) // 4

    def occurrences(self, words: list[str]) -> Iterator[list[int]]:
        """Yield the positions of the aligned words for each occurrence of the template."""
        starts = sorted(
            position - self._unique[word]
            for position, word in enumerate(words)
            if word in self._unique
        )
        min_votes = self._needed - (len(self.words) - len(self._unique))
        covered_positions = set()
        for start, _ in Counter(starts).most_common():
            votes = bisect_right(starts, start + self._slack) - bisect_left(
                starts, start - self._slack
            )
            if votes < min_votes or start + len(self.words) // 2 in covered_positions:
                continue
            window = range(
                max(start - self._slack, 0),
                min(start + len(self.words) + self._slack, len(words)),
            )
            positions = [position for _, position in align(self.words, words, window)]
            if len(positions) >= self._needed and {
                words[position] for position in positions
            }.issuperset(self.key_words):
                covered_positions.update(range(positions[0], positions[-1] + 1))
                yield positions


def _find_matches(
    text: str | None, aligners: Sequence[_Aligner]
) -> list[tuple[str, float, int, int]]:
    if text is None:
        return []
    words = _tokenize(text)
    vocabulary = set(words)
    spans = [word.span() for word in _WORD.finditer(text)]
    candidates = [
        (-len(positions), len(aligner.words), aligner.license, positions)
        for aligner in aligners
        if vocabulary.issuperset(aligner.key_words)
        for positions in aligner.occurrences(words)
    ]
    matches, covered_positions = [], set()
    for _, template_length, license, positions in sorted(candidates):
        if 2 * len(covered_positions.intersection(positions)) < len(positions):
            covered_positions.update(positions)
            matches.append(
                (
                    license,
                    len(positions) / template_length,
                    spans[positions[0]][0],
                    spans[positions[-1]][1],
                )
            )
    return sorted(matches, key=lambda match: match[2:])


def _scan_batches(
    aligners: Sequence[_Aligner], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        matches = [_find_matches(text, aligners) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
            }
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Detect licenses in each document, returning `doc_id`, its sorted distinct `licenses` and all `matches`.

    Every input row is preserved, including rows with null or duplicate IDs. Each match has a `license`, a `coverage`,
    and `start` and `end` (exclusive) offsets in code points. When matches mostly overlap, the one with the most
    aligned words is kept, with ties broken by higher coverage and then by license name. Empty texts have no matches.
    Does not shuffle.
    """
    aligners = [_Aligner(template, min_coverage) for template in templates]
    prefilter_keywords = sorted(
        {
            re.sub("(?<=licen)s.*", "", max(aligner.key_words, key=len))
            for aligner in aligners
        }
    )
    has_keyword = let(
        lower("text"),
        lambda text: reduce(or_, map(text.contains, prefilter_keywords), lit(False)),
    )
    candidates = select_texts(docs).withColumn("text", when(has_keyword, col("text")))
    schema = "doc_id long, matches array<struct<license: string, coverage: double, start: int, end: int>>"
    scanned = candidates.mapInArrow(partial(_scan_batches, aligners), schema)
    return scanned.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )
