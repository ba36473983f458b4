"""Consolidated quotes across exchanges: best bid and offer (BBO) and trade-through detection.

Each exchange that quotes a symbol on a given day is assigned a lane: a column in which its latest quote is
forward-filled. A single window pass then yields every prevailing quote at each tick, without replicating ticks
per exchange. A symbol with more than `MAX_LANES` exchanges is processed once per panel (a batch of lanes), and
the per-panel results are combined.
"""

import operator
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, greatest, lead, least, when

from afterbell.functions.prices import is_priced_trade
from afterbell.functions.times import interval
from afterbell.operators.asof import IS_FACT, AsOfTimeline
from afterbell.operators.joins import LookupTable
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import ContextProvider, SlicedWindow, last_non_null
from afterbell.schemas import QUOTE_ORDER, QUOTE_VALUE_COLUMNS, TRADE_COLUMNS
from afterbell.sources.tables import read_quotes, read_ticks

MAX_QUOTE_AGE = timedelta(seconds=60)
MAX_LANES = 16

_SYMBOL_DAY_KEYS = ["trade_dt", "symbol"]
_BEST_PRICE_FUNCTIONS = {"bid": greatest, "ask": least}
_BEST_PRICE_AGGREGATES = {"bid": F.max, "ask": F.min}


class _LaneAssignment:
    """Maps exchanges to lanes and panels for each symbol and day."""

    def __init__(self, quotes: DataFrame):
        grouped_venues = (
            quotes.select(*_SYMBOL_DAY_KEYS, "exchange")
            .distinct()
            .groupBy(*_SYMBOL_DAY_KEYS)
        )
        self._venues = LookupTable(
            grouped_venues.agg(collect_list("exchange").alias("venues")),
            _SYMBOL_DAY_KEYS,
        )
        max_venues = self._venues.rows.selectExpr("max(size(venues))").first()[0] or 1
        self._width = min(max_venues, MAX_LANES)
        self.has_panels = max_venues > MAX_LANES
        self.keys = (
            [*_SYMBOL_DAY_KEYS, "panel"] if self.has_panels else _SYMBOL_DAY_KEYS
        )

    def assign(self, ticks: DataFrame) -> DataFrame:
        """Replicate each tick of a quoted symbol per `panel` and add its exchange's `lane` relative to that panel."""
        panel_expr = (
            f"explode(sequence(0, (size(venues) - 1) div {self._width}))"
            if self.has_panels
            else "0"
        )
        lane_expr = f"array_position(venues, exchange) - 1 - panel * {self._width}"
        replicated = self._venues.join(ticks).selectExpr("*", f"{panel_expr} AS panel")
        return replicated.selectExpr(*ticks.columns, "panel", f"{lane_expr} AS lane")

    def standing(
        self, window: SlicedWindow, is_quote: str = "true"
    ) -> tuple[dict[str, Column], ContextProvider]:
        """Return window expressions for each lane's latest quote (null if stale) and their context provider.

        The bid or ask price is null unless both that price and its size are positive.
        """
        prices = [
            f"IF({side}_pr > 0 AND {side}_size > 0, {side}_pr, NULL) AS {side}_pr"
            for side in _BEST_PRICE_AGGREGATES
        ]
        quote = f"struct(event_tm, {', '.join(prices)}, bid_size, ask_size)"
        cutoff_tm = col("event_tm") - interval(MAX_QUOTE_AGE)
        columns = {}
        for lane in range(self._width):
            latest = last_non_null(
                expr(f"IF({is_quote} AND lane = {lane}, {quote}, NULL)")
            ).over(window.so_far)
            columns[f"lane_{lane}"] = when(latest["event_tm"] >= cutoff_tm, latest)
        return columns, window.rows_before(
            where=f"{is_quote} AND lane BETWEEN 0 AND {self._width - 1}", per=["lane"]
        )


def _best_price(best_fn: Callable[..., Column], prices: Sequence[Column]) -> Column:
    return best_fn(*prices) if len(prices) > 1 else prices[0]


def _combine_panels(panel_bbo: DataFrame) -> DataFrame:
    group_keys = [*_SYMBOL_DAY_KEYS, "event_tm"]
    aggregations = []
    for side, best_agg in _BEST_PRICE_AGGREGATES.items():
        price_col, size_col = f"{side}_pr", f"{side}_size"
        is_best = col(price_col) == best_agg(price_col).over(
            Window.partitionBy(*group_keys)
        )
        panel_bbo = panel_bbo.withColumn(size_col, when(is_best, col(size_col)))
        aggregations += [
            best_agg(price_col).alias(price_col),
            F.sum(size_col).alias(size_col),
        ]
    return panel_bbo.groupBy(*group_keys).agg(*aggregations)


def consolidate_quotes(quotes: DataFrame) -> DataFrame:
    """Return the best bid and ask across exchanges, with the total size at each, per symbol and quote timestamp."""
    lanes = _LaneAssignment(quotes)
    window = SlicedWindow(
        lanes.assign(quotes),
        lanes.keys,
        QUOTE_ORDER,
        HotKeySlicer.fit(_SYMBOL_DAY_KEYS, "event_tm", quotes),
    )
    lane_quotes, quote_context = lanes.standing(window)
    next_tm = lead("event_tm").over(window.spec)
    ticks = window.evaluate(
        {**lane_quotes, "next_tm": next_tm},
        quote_context,
        window.aggregate_after(event_tm=F.min),
    )
    last_per_timestamp = ticks.filter("NOT next_tm <=> event_tm")

    columns = []
    for side, best_fn in _BEST_PRICE_FUNCTIONS.items():
        price_size_pairs = [
            (col(f"{name}.{side}_pr"), col(f"{name}.{side}_size").cast("long"))
            for name in lane_quotes
        ]
        best_price = _best_price(best_fn, [price for price, _ in price_size_pairs])
        total_size = reduce(
            operator.add,
            [
                when(price == best_price, size).otherwise(0)
                for price, size in price_size_pairs
            ],
        )
        columns += [
            best_price.alias(f"{side}_pr"),
            when(best_price.isNotNull(), total_size).alias(f"{side}_size"),
        ]
    panel_bbo = last_per_timestamp.select(*_SYMBOL_DAY_KEYS, "event_tm", *columns)

    market_state = """CASE WHEN bid_pr > ask_pr THEN 'crossed' WHEN bid_pr = ask_pr THEN 'locked'
        WHEN bid_pr < ask_pr THEN 'normal' ELSE 'incomplete' END AS market_state"""
    renamed_columns = [f"{name} AS best_{name}" for name in QUOTE_VALUE_COLUMNS]
    bbo = _combine_panels(panel_bbo) if lanes.has_panels else panel_bbo
    return bbo.selectExpr(*_SYMBOL_DAY_KEYS, "event_tm", *renamed_columns, market_state)


def find_trade_throughs(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the distinct trades priced below another exchange's prevailing bid or above its prevailing ask."""
    lanes = _LaneAssignment(quotes)
    probes = lanes.assign(trades.filter(is_priced_trade()))
    slicer = HotKeySlicer.fit(_SYMBOL_DAY_KEYS, "event_tm", trades, quotes)
    timeline = AsOfTimeline(
        probes,
        lanes.assign(quotes),
        lanes.keys,
        QUOTE_ORDER,
        slicer,
        strict=True,
        distinct=True,
    )
    lane_quotes, quote_context = lanes.standing(timeline.window, IS_FACT)

    def get_away_prices(side: str) -> list[Column]:
        return [
            expr(f"IF(lane != {index}, {name}.{side}_pr, NULL)")
            for index, name in enumerate(lane_quotes)
        ]

    matched = timeline.answer(lane_quotes, quote_context).select(
        *TRADE_COLUMNS,
        *[
            _best_price(fn, get_away_prices(side)).alias(f"away_{side}_pr")
            for side, fn in _BEST_PRICE_FUNCTIONS.items()
        ],
    )
    if lanes.has_panels:
        aggregations = [
            fn(f"away_{side}_pr").alias(f"away_{side}_pr")
            for side, fn in _BEST_PRICE_AGGREGATES.items()
        ]
        matched = matched.groupBy(*TRADE_COLUMNS).agg(*aggregations)
    shortfall = expr("greatest(away_bid_pr - trade_pr, trade_pr - away_ask_pr)")
    return matched.withColumn("shortfall", shortfall).filter("shortfall > 0")


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's best bid and offer over time, flagging locked and crossed markets."""
    return consolidate_quotes(read_quotes(spark, data_dir))


def trade_throughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check best execution: return trades executed at a worse price than another exchange was quoting."""
    return find_trade_throughs(*read_ticks(spark, data_dir))
