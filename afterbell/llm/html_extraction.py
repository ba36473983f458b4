"""Main-text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores, and a single linear scan finds the contiguous region with the
highest sum. Boilerplate inside that region, such as ads, is then removed.

A token's weight is the log-odds that a token with the same features is content. Weights are learned from labelled
pages, meaning pages whose markup identifies the article element. Each labelled page is used both as is and with that
marker masked, so the weights learned for elements and class names generalise to unmarked pages.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64

from afterbell.llm.arrays import split_batches
from afterbell.llm.corpus import sanitize_text
from afterbell.llm.html_tokens import (
    BLOCK_TAGS,
    FURNITURE,
    INSIDE,
    LINK,
    TAG,
    UNMARKED,
    Token,
    iter_token_views,
)

TRAINING_PAGES = 10_000
MAX_FEATURES = 20_000

# Minimum weight magnitude. Applies when the log-odds have the wrong sign, e.g. a word in a footer or a tag in an article.
_MIN_WEIGHT = 0.001
# Pseudo-count given to a feature prefix's estimate when it serves as the prior for the next, more specific prefix.
_SMOOTHING = 20
_GENERAL_FEATURES = 3


def _content_prior(features: Sequence[str]) -> float:
    """Return the prior probability that a token is content, which is the fallback for unseen features."""
    kind, zone, role, name, _ = features
    if zone != UNMARKED:
        return 0.99 if zone == INSIDE else 0.01
    if role == FURNITURE:
        return 0.05
    if kind == TAG:
        return 0.5 if name in ("p", "br", "h1", "h2", "h3") else 0.1
    return 0.5 if role == LINK else 0.9


@dataclass(frozen=True)
class Weights:
    """Token scoring model that maps feature tuples and their prefixes to (content count, total count)."""

    counts: dict[tuple[str, ...], tuple[int, int]] = field(default_factory=dict)

    def of(self, features: tuple[str, ...]) -> float:
        """Return the weight of a single tag or word."""
        probability = _content_prior(features)
        for prefix_length in range(_GENERAL_FEATURES, len(features) + 1):
            content_count, total_count = self.counts.get(
                features[:prefix_length], (0, 0)
            )
            probability = (content_count + _SMOOTHING * probability) / (
                total_count + _SMOOTHING
            )
        probability = min(max(probability, 0.01), 0.99)
        log_odds = math.log(probability / (1 - probability))
        return (
            min(log_odds, -_MIN_WEIGHT)
            if features[0] == TAG
            else max(log_odds, _MIN_WEIGHT)
        )


def _iter_training_examples(page: str) -> Iterator[tuple[tuple[str, ...], bool, int]]:
    """Yield (features, label, count) for each token of a labelled page, once per zone it could appear in."""
    marked_view, *masked_views = iter_token_views(page)
    for masked_view in masked_views:
        for ((kind, zone, *other_features), count, _), masked_token in zip(
            marked_view, masked_view
        ):
            for example_zone in {zone, masked_token.features[1], UNMARKED}:
                yield (kind, example_zone, *other_features), zone == INSIDE, count


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        counts = Counter()
        for page in batch["html"].to_pylist():
            for features, is_content, count in _iter_training_examples(page):
                counts[features, is_content] += count
        if counts:
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())],
                ["features", "is_content", "count"],
            )


def learn_weights(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> Weights:
    """Learn token weights from the labelled pages in a sample of about `training_pages` rows.

    All rows are used if `pages` has fewer. Sampling hashes the page ID and HTML, so it is deterministic across runs.
    """
    stride = max(math.ceil(pages.count() / training_pages), 1)
    tokens = (
        pages.filter(pmod(xxhash64("page_id", "html"), lit(stride)) == 0)
        .select(sanitize_text("html").alias("html"))
        .mapInArrow(
            _count_tokens, "features array<string>, is_content boolean, count long"
        )
        .selectExpr(
            "*", f"explode(sequence({_GENERAL_FEATURES}, size(features))) AS size"
        )
    )
    counts = tokens.groupBy(F.slice("features", 1, "size").alias("prefix")).agg(
        expr("sum(IF(is_content, count, 0))"), F.sum("count").alias("total")
    )
    top_prefixes = counts.orderBy(desc("total"), "prefix").take(MAX_FEATURES)
    return Weights(
        {
            tuple(prefix): (content_count, total_count)
            for prefix, content_count, total_count in top_prefixes
        }
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice of `scores` with the maximum sum, using Kadane's algorithm.

    Ties go to the first slice. The slice is empty if no score is positive.
    """
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_slice


def _tokens_to_text(tokens: Iterable[Token]) -> str:
    blocks = [[]]
    for (kind, _, role, name, _), _, text in tokens:
        if kind == TAG and name in BLOCK_TAGS:
            blocks.append([])
        elif role != FURNITURE:
            blocks[-1].append(text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _extract_text_batches(
    weights: Weights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_weight = lru_cache(MAX_FEATURES)(weights.of)

    def extract_page_text(page: str) -> str:
        tokens = next(iter_token_views(page))
        return _tokens_to_text(
            tokens[
                find_max_subarray(
                    get_weight(features) * count for features, count, _ in tokens
                )
            ]
        )

    for batch in split_batches(batches, "html"):
        texts = pa.array(map(extract_page_text, batch["html"].to_pylist()), pa.string())
        yield batch.drop_columns("html").append_column("text", texts)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the main text from each page's `html`, returning `page_id`, `url` and `text`.

    Every input row is preserved, including rows with nulls or duplicate IDs. Whitespace within a block is collapsed
    to a single space, and blocks are joined with newlines. Null, empty and boilerplate-only pages produce an empty
    string. Does not shuffle.
    """
    html_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return html_df.mapInArrow(
        partial(_extract_text_batches, weights), "page_id long, url string, text string"
    )
