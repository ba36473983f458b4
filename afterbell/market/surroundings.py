"""Quote activity in a time window around each trade.

A range join or a sliding window frame costs O(trades * quotes) during a burst. Instead, time is bucketed into
blocks of the same length as the window, so each window is a suffix of one block plus a prefix of the next.
Forward and backward running aggregates then evaluate every window in constant time (van Herk, 1992).
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from afterbell.functions.times import MICROSECOND, epoch_micros
from afterbell.operators.joins import broadcast_if_small
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import SlicedWindow
from afterbell.operators.unions import union_all
from afterbell.schemas import SERIES_KEYS
from afterbell.sources.tables import read_ticks

QUOTE_WINDOW_RADIUS = timedelta(seconds=5)

# Each trade is exploded into three marker rows: window start, trade time and exclusive window end.
_START, _OWN, _PAST_END = range(3)
_PRICE_AGGREGATES = {"bid_pr": F.min, "ask_pr": F.max}


def _union_markers_and_quotes(
    trades: DataFrame, quotes: DataFrame, radius_us: int
) -> DataFrame:
    """Union trade markers with quotes, adding each row's time (`at`) and block start (`block`) in microseconds."""
    event_us = epoch_micros(col("event_tm"))
    marker_times = f"array(at - {radius_us}, at, at + {radius_us} + 1)"
    markers = trades.withColumn("at", event_us).selectExpr(
        *SERIES_KEYS, "event_tm", f"posexplode({marker_times}) AS (mark, at)"
    )
    price_exprs = [
        f"IF({name} > 0, {name}, NULL) AS {name}" for name in _PRICE_AGGREGATES
    ]
    quote_rows = quotes.withColumn("at", event_us).selectExpr(
        *SERIES_KEYS, "at", "1L AS quotes", *price_exprs
    )
    return union_all([markers, quote_rows]).withColumn(
        "block", expr(f"at - pmod(at, {2 * radius_us + 1})")
    )


def _compute_marker_stats(window: SlicedWindow, radius_us: int) -> DataFrame:
    """Aggregate the quotes between each marker and the single block boundary inside its trade's window.

    `place` is the quote count, negated for markers before the boundary. The start and end markers also get the
    minimum bid and maximum ask of those quotes.
    """
    marker_type = col("mark")
    is_before_boundary = expr(
        f"mark = {_START} OR (mark = {_OWN} AND at - block >= {radius_us})"
    )
    suffix_agg, prefix_agg = (
        F.sum("quotes").over(frame) for frame in (window.from_here, window.so_far)
    )
    columns = {
        "place": coalesce(
            when(is_before_boundary, -suffix_agg).otherwise(prefix_agg), lit(0)
        )
    }
    for name, agg_func in _PRICE_AGGREGATES.items():
        suffix_agg, prefix_agg = (
            agg_func(name).over(frame) for frame in (window.from_here, window.so_far)
        )
        columns[f"best_{name}"] = when(marker_type == _START, suffix_agg).when(
            marker_type == _PAST_END, prefix_agg
        )
    contexts = [
        aggregate(quotes=F.sum, **_PRICE_AGGREGATES)
        for aggregate in (window.aggregate_before, window.aggregate_after)
    ]
    return window.evaluate(columns, *contexts).filter(marker_type.isNotNull())


def with_surrounding_quotes(
    trades: DataFrame, quotes: DataFrame, radius: timedelta = QUOTE_WINDOW_RADIUS
) -> DataFrame:
    """Add the quote counts, lowest bid and highest ask within `radius` of each trade.

    Quotes with the same timestamp as the trade count towards `quotes_after`.
    """
    radius_us = radius // MICROSECOND
    partition_keys = ["block", *SERIES_KEYS]
    timeline = _union_markers_and_quotes(trades, quotes, radius_us)
    slicer = HotKeySlicer.fit(partition_keys, "at", timeline)
    # `quotes` is null for markers, so they sort before quotes with the same timestamp.
    marker_stats = _compute_marker_stats(
        SlicedWindow(timeline, partition_keys, ["at", "quotes"], slicer), radius_us
    )

    start_offset, trade_offset, end_offset = (
        expr(f"max(IF(mark = {marker}, place, NULL))")
        for marker in (_START, _OWN, _PAST_END)
    )
    window_stats = marker_stats.groupBy("event_tm", *SERIES_KEYS).agg(
        (trade_offset - start_offset).alias("quotes_before"),
        (end_offset - trade_offset).alias("quotes_after"),
        F.min("best_bid_pr").alias("low_bid_pr"),
        F.max("best_ask_pr").alias("high_ask_pr"),
    )
    # Reusing the aggregate's shuffle is cheaper, but prevents Spark from splitting a skewed timestamp in the join.
    joined = trades.join(
        broadcast_if_small(window_stats) if slicer.crowded else window_stats,
        ["event_tm", *SERIES_KEYS],
    )
    return joined.select(
        *trades.columns, "quotes_before", "quotes_after", "low_bid_pr", "high_ask_pr"
    )


def quotes_around_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote activity in the five seconds before and after every stored trade, for surveillance."""
    return with_surrounding_quotes(*read_ticks(spark, data_dir))
