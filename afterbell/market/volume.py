"""Traded volume and message traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    get,
    grouping_id,
    lit,
    try_divide,
)

from afterbell.functions.times import time_bucket_index
from afterbell.operators.unions import union_trades_and_quotes, record_type_counts
from afterbell.operators.versions import single_version
from afterbell.schemas import TRADE, TRADE_VALUE_COLUMNS
from afterbell.sources.staging import filter_identifiable_events
from afterbell.sources.tables import read_quotes, read_staged_table, read_ticks

PROFILE_INTERVAL = timedelta(minutes=30)
HEAVY_HITTER_PERCENT = 2

_ROLLUP_KEYS = ["trade_dt", "exchange", "symbol"]
_ROLLUP_LEVELS = ["symbol", "exchange", "day", "total"]


def get_settled_trades(events: DataFrame) -> DataFrame:
    """Return the latest version of each staged trade, if it has a positive price and size.

    Only the staging table has trade sizes. A trade whose latest correction is invalid is dropped; it does not fall
    back to an earlier version.
    """
    return single_version(
        filter_identifiable_events(events, TRADE), TRADE_VALUE_COLUMNS
    ).filter("trade_pr > 0 AND trade_size > 0")


def compute_daily_vwap(trades: DataFrame) -> DataFrame:
    """Compute volume, exact turnover and volume-weighted average price per day and symbol, across all exchanges."""
    return (
        trades.groupBy("trade_dt", "symbol")
        .agg(
            expr("count(*) AS trade_count"),
            expr("sum(trade_size) AS volume"),
            expr("sum(trade_pr * trade_size) AS turnover"),
        )
        .withColumn("vwap", expr("double(turnover) / volume"))
    )


def compute_volume_profile(
    trades: DataFrame, interval: timedelta = PROFILE_INTERVAL
) -> DataFrame:
    """Compute each symbol's volume, volume share and cumulative share per time-of-day bucket, across all dates."""
    start_minute = (
        time_bucket_index(col("event_tm"), interval)
        * (interval // timedelta(minutes=1))
        % (24 * 60)
    )
    symbol_window = Window.partitionBy("symbol")
    total_volume = F.sum("volume").over(symbol_window)
    return (
        trades.groupBy("symbol", start_minute.alias("minute"))
        .agg(F.sum("trade_size").alias("volume"))
        .select(
            "symbol",
            expr(
                "format_string('%02d:%02d', minute div 60, minute % 60) AS slot_start"
            ),
            "volume",
            (col("volume") / total_volume).alias("volume_share"),
            (
                F.sum("volume").over(symbol_window.orderBy("minute")) / total_volume
            ).alias("cumulative_share"),
        )
    )


def roll_up_activity(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count trades and quotes by day, exchange and symbol, with subtotals and a grand total.

    The rollup replicates each input row once per level, so the ticks are pre-aggregated to the finest grain first.
    """
    count_columns = ["trade_count", "quote_count"]
    level = get(lit(_ROLLUP_LEVELS), bit_count(grouping_id()))
    return (
        union_trades_and_quotes(trades, quotes)
        .groupBy(*_ROLLUP_KEYS)
        .agg(*record_type_counts())
        .rollup(*_ROLLUP_KEYS)
        .agg(
            level.alias("group_level"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .select("group_level", *_ROLLUP_KEYS, *count_columns)
        .withColumn("quotes_per_trade", try_divide("quote_count", "trade_count"))
    )


def find_heavy_hitters(
    quotes: DataFrame, min_percent: int = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return the symbols that account for at least `min_percent` of a day's quotes.

    One counter per symbol and day takes less space than a sketch would, so `approx_rows` is an exact count.
    """
    symbol_counts = quotes.groupBy("trade_dt", "symbol").agg(
        count("*").alias("approx_rows")
    )
    daily_totals = symbol_counts.groupBy("trade_dt").agg(
        F.sum("approx_rows").alias("day_rows")
    )
    return symbol_counts.join(daily_totals, "trade_dt").filter(
        f"approx_rows * 100 >= day_rows * {min_percent}"
    )


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, turnover and VWAP per symbol, after applying trade corrections."""
    return compute_daily_vwap(get_settled_trades(read_staged_table(spark, data_dir)))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's intraday volume curve in 30-minute buckets, for order scheduling."""
    return compute_volume_profile(
        get_settled_trades(read_staged_table(spark, data_dir))
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and the quote-to-trade ratio of the stored ticks, at four aggregation levels."""
    return roll_up_activity(*read_ticks(spark, data_dir))


def heavy_quote_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that dominate each day's quote traffic, for capacity planning."""
    return find_heavy_hitters(read_quotes(spark, data_dir))
