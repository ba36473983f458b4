"""Execution analytics that match trades to quotes from the same exchange."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lag, posexplode, when

from afterbell.functions.prices import is_priced_trade, is_usable_quote, twice_mid
from afterbell.functions.times import MICROSECOND, interval
from afterbell.operators.asof import IS_FACT, AsOfTimeline, asof_join
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import SlicedWindow, last_non_null
from afterbell.operators.tallies import count_by_first_match
from afterbell.schemas import (
    QUOTE_ORDER,
    QUOTE_VALUE_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TRADE_ORDER,
)
from afterbell.sources.tables import read_ticks

MAX_QUOTE_AGE = timedelta(seconds=60)
IMPACT_HORIZON = timedelta(minutes=5)

_SIDE_CONDITIONS = {
    "buy_count": "side > 0",
    "sell_count": "side < 0",
    "unknown_count": "true",
}
_SPREAD_EXPRESSIONS = {
    "effective_spread": "price - before",
    "realized_spread": "price - later",
    "price_impact": "later - before",
}


def _direction(price: Column, benchmark: Column) -> Column:
    """Return 1 if `price` is above `benchmark`, -1 if below, and null if they are equal or either is null."""
    return when(price > benchmark, 1).when(price < benchmark, -1)


def with_prevailing_quote(
    trades: DataFrame, quotes: DataFrame, max_age: timedelta = MAX_QUOTE_AGE
) -> DataFrame:
    """As-of join each trade to the last usable quote strictly before it, nulling quotes older than `max_age`."""
    quote_columns = {"quote_tm": col("event_tm")} | {
        name: col(name) for name in QUOTE_VALUE_COLUMNS
    }
    slicer = HotKeySlicer.fit(SERIES_KEYS, "event_tm", trades, quotes)
    matched = asof_join(
        trades,
        quotes.filter(is_usable_quote()),
        SERIES_KEYS,
        QUOTE_ORDER,
        quote_columns,
        slicer,
        strict=True,
    )
    is_fresh = col("event_tm") - col("quote_tm") <= interval(max_age)
    return matched.withColumns(
        {name: when(is_fresh, col(name)) for name in quote_columns}
    )


def with_trade_side(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the priced trades with a `side` column: 1 if buyer-initiated, -1 if seller-initiated, otherwise null.

    Uses the Lee and Ready (1991) algorithm: compare the price with the prevailing same-day mid price (quote rule)
    and, if that is inconclusive, fall back to the most recent same-day trade price change (tick test).
    """
    slicer = HotKeySlicer.fit(SERIES_DAY_KEYS, "event_tm", trades, quotes)
    window = SlicedWindow(
        trades.filter(is_priced_trade()), SERIES_DAY_KEYS, TRADE_ORDER, slicer
    )
    tick_direction = _direction(col("trade_pr"), lag("trade_pr").over(window.spec))
    price_changes = window.evaluate(
        {"change": tick_direction}, window.rows_before()
    ).withColumn("no_change", isnull("change"))

    # Among exact duplicates only the first row can have a price change, so it must stay first when re-sorted.
    sort_keys = [*QUOTE_ORDER, "trade_pr", "no_change"]
    timeline = AsOfTimeline(
        price_changes,
        quotes.filter(is_usable_quote()),
        SERIES_DAY_KEYS,
        sort_keys,
        slicer,
        strict=True,
    )
    running_window = timeline.window.so_far
    quote_rule_side = _direction(
        F.expr("trade_pr * 2"), last_non_null(twice_mid()).over(running_window)
    )
    side = coalesce(quote_rule_side, last_non_null("change").over(running_window))
    context = timeline.window.rows_before(
        where=f"{IS_FACT} OR change IS NOT NULL", per=[IS_FACT]
    )
    return timeline.answer({"side": side}, context).drop("change", "no_change")


def count_order_flow(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count buys, sells and unclassified trades per series and day, and add the net flow (buys minus sells)."""
    counts = count_by_first_match(
        with_trade_side(trades, quotes), SERIES_DAY_KEYS, _SIDE_CONDITIONS
    )
    return counts.withColumn("net_flow", F.expr("buy_count - sell_count"))


def compute_mean_spreads(
    trades: DataFrame, quotes: DataFrame, horizon: timedelta = IMPACT_HORIZON
) -> DataFrame:
    """Compute the mean effective spread per series and day, decomposed into realized spread and price impact.

    A single as-of join looks up two mid prices per trade: one just before it and one `horizon` after it.
    """
    trade_key = [*SERIES_DAY_KEYS, "trade_tm", "trade_pr"]
    probe_times = array(
        col("event_tm") - interval(MICROSECOND), col("event_tm") + interval(horizon)
    )
    probes = (
        trades.filter(is_priced_trade())
        .withColumn("trade_tm", col("event_tm"))
        .select(*trade_key, posexplode(probe_times).alias("is_later", "event_tm"))
    )
    slicer = HotKeySlicer.fit(SERIES_DAY_KEYS, "event_tm", probes, quotes)
    quote_columns = {"twice_mid": twice_mid()}
    trade_mids = (
        asof_join(
            probes,
            quotes.filter(is_usable_quote()),
            SERIES_DAY_KEYS,
            QUOTE_ORDER,
            quote_columns,
            slicer,
        )
        .groupBy(*trade_key)
        .agg(
            F.expr("sum(is_later) AS copies"),
            F.expr("trade_pr * 2 AS price"),
            F.expr("max(IF(is_later = 0, twice_mid, NULL)) AS before"),
            F.expr("max(IF(is_later = 1, twice_mid, NULL)) AS later"),
        )
        .filter("before IS NOT NULL")
        .withColumn(
            "signed_copies",
            F.expr("copies * CAST(sign(price - before) AS INT)").cast("decimal(16,0)"),
        )
    )
    means = [
        F.expr(f"double(sum(signed_copies * ({expr}))) / sum(copies) AS {name}")
        for name, expr in _SPREAD_EXPRESSIONS.items()
    ]
    return trade_mids.groupBy(*SERIES_DAY_KEYS).agg(
        F.sum("copies").alias("trade_count"), *means
    )


def trades_with_prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored trade with its prevailing quote, or nulls if that quote is stale or missing."""
    return with_prevailing_quote(*read_ticks(spark, data_dir))


def trade_side_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order flow of every series."""
    return count_order_flow(*read_ticks(spark, data_dir))


def execution_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily execution quality metrics for every series."""
    return compute_mean_spreads(*read_ticks(spark, data_dir))
