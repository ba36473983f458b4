"""A distributed suffix array for finding repeated symbol sequences across many documents.

A symbol that occurs only once cannot be part of a repeat, so suffixes are truncated before it and only runs of
repeated symbols are indexed. Suffixes are ranked by prefix doubling (Manber and Myers, 1993): the rank by the first
2h symbols at position i is derived from the ranks by h symbols at i and i + h. A rank is a suffix array index shared
by equal suffixes, so it stays valid while other ranks are refined, and finished suffixes can skip later iterations.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from afterbell.llm.corpus import DOCUMENT_KEY
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import SlicedWindow
from afterbell.operators.unions import union_all
from afterbell.scratch import checkpoint, checkpoint_to_parquet

POSITION_COLUMNS = [*DOCUMENT_KEY, "place"]
SOURCE_COLUMNS = ["source_doc", "source_version", "source_place"]

# Symbols are hash-partitioned into shards. Each shard has its own rank range, so no cross-shard count is needed.
_SHARDS, _SHARD_BITS = 1 << 14, 48
# A scan block holds at most 2**BLOCK_BITS adjacent suffixes.
BLOCK_BITS = 20
# Sentinel rank for positions past the end of a run.
_END_SENTINEL = -1
_SCAN_COLUMNS = ["rank", "length", *POSITION_COLUMNS, *SOURCE_COLUMNS]

Position = tuple[int, int, int]


def _compute_initial_ranks(symbols: DataFrame) -> DataFrame:
    """Return each position of a repeated symbol with its `rank`, run length (`stretch`) and suffix length (`left`)."""
    shard = pmod(xxhash64("symbol"), lit(_SHARDS))
    offset = F.sum("count").over(Window.partitionBy(shard).orderBy("symbol")) - col(
        "count"
    )
    repeated = symbols.groupBy("symbol").count().filter("count > 1")
    ranks = repeated.select(
        "symbol", (shiftleft(shard, _SHARD_BITS) + offset).alias("rank")
    )
    by_doc = Window.partitionBy(*DOCUMENT_KEY).orderBy("place")
    by_run = Window.partitionBy(*DOCUMENT_KEY, "skipped")
    return (
        symbols.join(ranks, "symbol")
        .select(*POSITION_COLUMNS, "rank")
        .distinct()
        .withColumn("skipped", col("place") - row_number().over(by_doc))
        .withColumns(
            {
                "stretch": count("*").over(by_run),
                "left": F.max("place").over(by_run) - col("place") + 1,
            }
        )
        .drop("skipped")
    )


def _with_next_rank(suffixes: DataFrame, step: int) -> DataFrame:
    next_rank = lead("rank", step).over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("place")
    )
    return suffixes.withColumn(
        "next", when(col("left") > step, next_rank).otherwise(_END_SENTINEL)
    )


def _refine_ranks(suffixes: DataFrame) -> DataFrame:
    """Return each distinct (`rank`, `next`) with its `refined` rank and the `previous` value of `next` in that rank."""
    # Very frequent symbols skew `rank`, so hot ranks are sliced. After aggregation each (rank, next) pair is a
    # single row, so no pair needs further splitting.
    slicer = replace(HotKeySlicer.fit(["rank"], "next", suffixes), crowded=())
    window = SlicedWindow(
        suffixes.groupBy("rank", "next").count(), ["rank"], ["next"], slicer
    )
    columns = {
        "refined": col("rank") + F.sum("count").over(window.so_far) - col("count"),
        "previous": lag("next").over(window.spec),
    }
    return window.evaluate(
        columns, window.aggregate_before(count=F.sum, next=F.max)
    ).drop("count")


def _rank_suffixes(symbols: DataFrame) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Return the suffixes with their final `rank`, and the output of `_refine_ranks` for each doubling step."""
    suffixes = checkpoint(_with_next_rank(_compute_initial_ranks(symbols), 1))
    max_run_length = suffixes.select(F.max("stretch")).first()[0] or 0
    step, finished, refinements = 1, [], {}
    while step < max_run_length:
        if step > 1:
            # A regular checkpoint would retain Spark's size estimate, whose number of digits doubles with every step.
            suffixes = checkpoint_to_parquet(
                _with_next_rank(suffixes, step), "suffixes"
            )
        active = col("left") >= step
        refinements[step] = checkpoint(_refine_ranks(suffixes.filter(active)))
        finished.append(suffixes.filter(col("stretch") < step))
        refined = (
            suffixes.filter(active)
            .join(refinements[step], ["rank", "next"])
            .withColumn("rank", col("refined"))
        )
        # Short suffixes of a long run are also finished, but are retained because longer ones look up their ranks.
        retained = suffixes.filter(~active & (col("stretch") >= step))
        suffixes = refined.select(*retained.columns).union(retained)
        step = 2 * step
    ranked = union_all([*finished, suffixes]).select(*POSITION_COLUMNS, "rank", "left")
    return checkpoint_to_parquet(ranked.hint("rebalance"), "suffixes"), refinements


def _build_lcp_array(refinements: dict[int, DataFrame]) -> DataFrame:
    """Build the longest common prefix (LCP) array as (`rank`, `length`) rows, omitting zero lengths.

    Adjacent suffixes split at a given step match on the first `step` symbols and differ within the next `step`.
    The earlier steps binary-search for the mismatch: it is in the second half if the first halves had the same rank.
    """
    pairs = []
    for step, refinement in sorted(refinements.items(), reverse=True):
        if pairs:
            unresolved = union_all(pairs)
            for side in ("a", "b"):
                halves = refinement.selectExpr(
                    f"refined AS {side}", f"rank AS {side}_head", f"next AS {side}_tail"
                )
                fallback = {f"{side}_head": coalesce(f"{side}_head", side)}
                unresolved = (
                    unresolved.join(halves, side, "left")
                    .withColumns(fallback)
                    .fillna({f"{side}_tail": _END_SENTINEL})
                )
            mismatch_exprs = [
                f"IF(a_head = b_head, {side}_tail, {side}_head) AS {side}"
                for side in ("a", "b")
            ]
            pairs = [
                unresolved.selectExpr(
                    "rank",
                    f"length + IF(a_head = b_head, {step}, 0) AS length",
                    *mismatch_exprs,
                )
            ]
        split_pairs = refinement.filter("previous IS NOT NULL")
        pairs.append(
            split_pairs.selectExpr(
                "refined AS rank", f"{step}L AS length", "previous AS a", "next AS b"
            )
        )
    return union_all(pairs).select("rank", "length")


def _scan_block(
    entries: Iterable[tuple[int, int, Position]], is_final_pass: bool
) -> Iterator[tuple[int | None, ...]]:
    """Traverse the LCP intervals of a block of adjacent suffixes bottom-up, yielding rows of `_SCAN_COLUMNS`.

    When two intervals merge at some depth, the later of their first occurrences matches the earlier for exactly that
    length. Intervals that may extend beyond the block (at most two per depth) are emitted with a null source for the
    final pass.
    """
    stack = []

    def merge_down_to(depth: int) -> Iterator[tuple[int, ...]]:
        while len(stack) > 1 and stack[-1][1] >= max(depth, stack[-2][1]):
            (_, length, position), (rank, outer_length, outer_position) = (
                stack.pop(),
                stack.pop(),
            )
            stack.append((rank, outer_length, min(position, outer_position)))
            if length:
                yield rank, length, *max(position, outer_position), *min(
                    position, outer_position
                )

    for entry in entries:
        yield from merge_down_to(entry[1])
        stack.append(entry)
    if is_final_pass:
        yield from merge_down_to(0)
    else:
        yield from (
            (rank, length, *position, None, None, None)
            for rank, length, position in stack
        )


def _scan_blocks(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = (
        [column.to_numpy().tolist() for column in batch.columns] for batch in batches
    )
    entries = (
        entry
        for rank, length, *position in columns
        for entry in zip(rank, length, zip(*position))
    )
    blocks = groupby(entries, lambda entry: entry[0] >> bits)
    for rows in batched(
        (row for _, block in blocks for row in _scan_block(block, bits == _SHARD_BITS)),
        10_000,
    ):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)], _SCAN_COLUMNS
        )


def _scan_lcp_intervals(entries: DataFrame, bits: int) -> DataFrame:
    partitioned = entries.select("rank", "length", *POSITION_COLUMNS).repartition(
        shiftright("rank", bits)
    )
    schema = ", ".join(f"{name} long" for name in _SCAN_COLUMNS)
    return partitioned.sortWithinPartitions("rank").mapInArrow(
        partial(_scan_blocks, bits), schema
    )


def find_longest_previous_matches(
    symbols: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return each position that starts a repeat, with the `length` and `SOURCE_COLUMNS` of its longest earlier match.

    `symbols` must contain `POSITION_COLUMNS` and `symbol`, and is read twice. Positions are ordered by
    `POSITION_COLUMNS`, `place` values must be consecutive, and duplicate rows are ignored. Matches never cross
    document boundaries.
    """
    suffixes, refinements = _rank_suffixes(symbols)
    earliest = checkpoint(
        suffixes.groupBy("rank").agg(F.min(struct(*POSITION_COLUMNS)).alias("first"))
    )
    duplicates = suffixes.join(earliest, "rank").filter(
        struct(*POSITION_COLUMNS) != col("first")
    )
    full_matches = duplicates.select(*POSITION_COLUMNS, "left", "first.*").toDF(
        *POSITION_COLUMNS, "length", *SOURCE_COLUMNS
    )
    if not refinements:
        return full_matches
    entries = (
        earliest.select("rank", "first.*")
        .join(_build_lcp_array(refinements), "rank", "left")
        .fillna({"length": 0})
    )
    within_blocks = checkpoint(_scan_lcp_intervals(entries, block_bits))
    across_blocks = _scan_lcp_intervals(
        within_blocks.filter("source_doc IS NULL"), _SHARD_BITS
    )
    return full_matches.unionByName(
        within_blocks.dropna().union(across_blocks).drop("rank")
    )
