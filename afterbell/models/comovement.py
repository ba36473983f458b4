"""Cluster symbols by the correlation of their daily returns.

Ticks are first aggregated into one short return vector per symbol. Symbol pairs are never materialized as rows: the
correlation matrix is split into tiles, each computed with matrix products and emitting at most one edge per symbol.

For symbols with returns on the same days, correlation equals the cosine similarity of their centred returns. These
symbols are sorted into blocks of similar vectors, and the triangle inequality prunes tiles whose blocks are far apart
in angle. Symbols with different days are correlated over their overlapping days, so their tiles are never pruned.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, least, xxhash64

from afterbell.market.daily import compute_daily_returns
from afterbell.operators.components import connected_components
from afterbell.operators.ranks import with_row_number
from afterbell.scratch import checkpoint
from afterbell.shipping import pickled_by_value
from afterbell.sources.tables import read_trades

MIN_OVERLAP_DAYS = 15
MIN_CORRELATION = 0.8
SYMBOLS_PER_BLOCK = 1_000

# A variance this small relative to the sum of squares is rounding error, so the returns are treated as constant.
_RELATIVE_TOLERANCE = 1e-12
_ANGLE_TOLERANCE = 1e-6
_SYMBOL_SAMPLE_SIZE = 2_000


def _compute_adjacency_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Flag the row pairs that reach `MIN_CORRELATION` over enough overlapping days. NaN marks a missing day."""
    left_mask, right_mask = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    overlap_days = left_mask @ right_mask.T
    sum_x = x @ right_mask.T
    sum_y = left_mask @ y.T
    squares_x = overlap_days * (x**2 @ right_mask.T)
    squares_y = overlap_days * (left_mask @ y.T**2)
    var_x = squares_x - sum_x**2
    var_y = squares_y - sum_y**2
    has_variance = (var_x > _RELATIVE_TOLERANCE * squares_x) & (
        var_y > _RELATIVE_TOLERANCE * squares_y
    )
    min_covariance = (MIN_CORRELATION - _RELATIVE_TOLERANCE) * np.sqrt(
        np.abs(var_x * var_y)
    )
    return (
        (overlap_days >= MIN_OVERLAP_DAYS)
        & has_variance
        & (overlap_days * (x @ y.T) - sum_x * sum_y >= min_covariance)
    )


def _build_return_matrix(vectors: pd.DataFrame, num_days: int) -> np.ndarray:
    returns = np.full((len(vectors), num_days), np.nan)
    for row, day_indices, values in zip(
        returns, vectors["days"], vectors["values"], strict=True
    ):
        row[day_indices] = values
    return returns


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )


def _compute_unit_vectors(vectors: pd.DataFrame, num_days: int) -> np.ndarray:
    returns = _build_return_matrix(vectors, num_days)
    return _normalize(
        np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    )


def _select_pivots(unit_vectors: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to `num_pivots` vectors by farthest-first traversal, inserting each after its nearest pivot."""
    pivot_indices = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    for _ in range(min(num_pivots, len(unit_vectors))):
        similarities = unit_vectors @ unit_vectors[max_similarity.argmin()]
        pivot_indices.insert(
            similarities[pivot_indices].argmax() + 1 if pivot_indices else 0,
            max_similarity.argmin(),
        )
        max_similarity = np.maximum(max_similarity, similarities)
    return unit_vectors[pivot_indices]


def _with_nearest_pivot(
    pivots: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(
            pivot=(_compute_unit_vectors(batch, pivots.shape[1]) @ pivots.T).argmax(
                axis=1
            )
        )


def _compute_bounding_cone(num_days: int, block: pd.DataFrame) -> pd.DataFrame:
    """Compute a cone bounding the block's unit vectors. `calendar` is null unless all symbols have the same days."""
    unit_vectors = _compute_unit_vectors(block, num_days)
    axis = _normalize(unit_vectors.sum(axis=0))
    calendars = {tuple(days.tolist()) for days in block["days"]}
    radius = np.arccos(np.clip((unit_vectors @ axis).min(), -1, 1))
    calendar = str(*calendars) if len(calendars) == 1 else None
    return pd.DataFrame(
        [
            {
                "block": block["block"].iloc[0],
                "calendar": calendar,
                "axis": axis,
                "radius": radius,
            }
        ]
    )


def _find_candidate_blocks(
    cones: pd.DataFrame, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield, for each block, the candidate blocks that may contain symbols correlated with its own."""
    for block in (block for batch in batches for block in batch.itertuples()):
        angles = np.arccos(np.clip(np.stack(cones["axis"]) @ block.axis, -1, 1))
        exceeds_max_angle = (
            angles - cones["radius"] - block.radius
            > math.acos(MIN_CORRELATION) + _ANGLE_TOLERANCE
        )
        candidates = cones["block"][
            ~(exceeds_max_angle & (cones["calendar"] == block.calendar))
        ]
        yield pd.DataFrame({"block": block.block, "partner": candidates})


def _compute_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
    """Reduce the tile's correlated pairs to at most one edge per symbol, preserving the connected components."""
    returns = _build_return_matrix(tile, max(days.max() for days in tile["days"]) + 1)
    left_indices, right_indices = (
        np.flatnonzero(tile["block"] == tile[side])
        for side in ("left_block", "right_block")
    )
    rows, columns = np.nonzero(
        _compute_adjacency_matrix(returns[left_indices], returns[right_indices])
    )
    src = left_indices[rows]
    dst = right_indices[columns]
    root = np.arange(len(tile))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        np.minimum.at(root, dst, root[src])
        root = root[root]
    symbols = tile["symbol"].to_numpy()
    return pd.DataFrame({"symbol": symbols, "peer": symbols[root]})[
        root != np.arange(len(tile))
    ]


def build_return_vectors(returns: DataFrame) -> DataFrame:
    """Collect daily returns into `days` and `values` arrays sorted by day, for each symbol with enough history."""
    return checkpoint(
        returns.groupBy("symbol")
        .agg(expr("sort_array(collect_list(struct(day, value))) AS returns"))
        .where(f"size(returns) >= {MIN_OVERLAP_DAYS}")
        .selectExpr("symbol", "returns.day AS days", "returns.value AS values")
    )


def assign_tiles(
    vectors: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Assign each vector to a `block` and replicate it to each of its candidate tiles (`left_block`, `right_block`).

    Symbols are sorted by pivots chosen from a bounded sample, which affects only how many tiles are pruned.
    """
    num_symbols, num_days = vectors.selectExpr(
        "count(*)", "coalesce(max(array_max(days)), 0) + 1"
    ).first()
    sample = (
        vectors.orderBy(xxhash64("symbol"))
        .limit(_SYMBOL_SAMPLE_SIZE)
        .toArrow()
        .to_pandas()
    )
    pivots = _select_pivots(
        _compute_unit_vectors(sample, num_days),
        math.ceil(num_symbols / symbols_per_block),
    )
    with_pivot = vectors.mapInPandas(
        partial(pickled_by_value(_with_nearest_pivot), pivots),
        f"{vectors.schema.toDDL()}, pivot int",
    )
    numbered = with_row_number(
        with_pivot, [xxhash64("days"), col("pivot"), col("symbol")], "place"
    )
    blocks = numbered.selectExpr(
        *vectors.columns, f"(place - 1) div {symbols_per_block} AS block"
    )
    cone_schema = "block long, calendar string, axis array<double>, radius double"
    cones = checkpoint(
        blocks.groupBy("block").applyInPandas(
            lambda block: _compute_bounding_cone(num_days, block), cone_schema
        )
    )
    tiles = cones.mapInPandas(
        partial(_find_candidate_blocks, cones.toArrow().to_pandas()),
        "block long, partner long",
    )
    tile_columns = {
        "left_block": least("block", "partner"),
        "right_block": greatest("block", "partner"),
    }
    return blocks.join(tiles, "block").withColumns(tile_columns)


def find_correlated_groups(
    returns: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Label each symbol that has enough daily returns with the minimum symbol and size of its connected component."""
    vectors = build_return_vectors(returns)
    tile_keys = ["left_block", "right_block"]
    # Tiles are small but compute-intensive, so set an explicit partition count to prevent AQE from coalescing them.
    num_partitions = int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = assign_tiles(vectors, symbols_per_block).repartition(
        num_partitions, *tile_keys
    )
    edges = tiles.groupBy(*tile_keys).applyInPandas(
        pickled_by_value(_compute_tile_edges), "symbol string, peer string"
    )
    components = connected_components(edges).withColumnRenamed("node", "symbol")
    members = vectors.join(components, "symbol", "left").selectExpr(
        "symbol", "coalesce(root, symbol) AS group_symbol"
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols whose daily returns are correlated, either directly or through a chain of other symbols."""
    return find_correlated_groups(compute_daily_returns(read_trades(spark, data_dir)))
