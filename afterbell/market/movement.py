"""Bid and ask price movement relative to an earlier day's trade price."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last

from afterbell.functions.prices import is_usable_quote, last_by, price_changes_from
from afterbell.market.daily import compute_daily_closes
from afterbell.market.tape import with_last_trade
from afterbell.operators.joins import join_lookup
from afterbell.operators.skew import HotKeySlicer
from afterbell.schemas import (
    REPORT_COLUMNS,
    REPORT_VALUE_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TRADE_ORDER,
)
from afterbell.settings import DEFAULT_EARLIER_DATE, BasePrice
from afterbell.sources.tables import read_ticks, read_trades


def get_first_and_closing_trades(trades: DataFrame, day: date) -> DataFrame:
    """Return the time and price of each series' first and last trade on `day`.

    Ties on the earliest timestamp resolve to the last trade in tick order, i.e. the highest sequence number.
    """
    price = col("trade_pr")
    reverse_time_key = col("trade_dt").cast("timestamp_ntz") - col("event_tm")
    return (
        trades.filter(col("trade_dt") == day)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.min("event_tm").alias("first_tm"),
            last_by(price, [reverse_time_key, *TRADE_ORDER[1:]]).alias("first_pr"),
            F.max("event_tm").alias("closing_tm"),
            last_by(price, TRADE_ORDER).alias("closing_pr"),
        )
    )


def get_base_prices(
    trades: DataFrame, day: date, base: BasePrice = BasePrice.FIRST
) -> DataFrame:
    """Return one `base_pr` per series that traded on `day`, null if the selected trade has no price."""
    return get_first_and_closing_trades(trades, day).selectExpr(
        *SERIES_KEYS, f"{BasePrice(base)}_pr AS base_pr"
    )


def compute_movement_from_base(
    base_prices: DataFrame,
    trades: DataFrame,
    quotes: DataFrame,
    keep_unmatched: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Enrich the distinct quotes with the last trade, its moving average, and the movement from `base_prices`.

    `base_prices` (see `get_base_prices`) is joined first so that quotes dropped for having no match are never
    shuffled. Precomputed trade and quote `counts` are passed to `HotKeySlicer.fit`.
    """
    quotes_with_base = join_lookup(
        quotes, base_prices, SERIES_KEYS, "left" if keep_unmatched else "inner"
    )
    enriched = with_last_trade(
        quotes_with_base,
        trades,
        HotKeySlicer.fit(SERIES_KEYS, "event_tm", trades, quotes, counts=counts),
    )
    return enriched.withColumns(price_changes_from("base_pr")).selectExpr(
        *quotes.columns, *REPORT_VALUE_COLUMNS
    )


def compute_quote_movements(
    trades: DataFrame,
    quotes: DataFrame,
    earlier_date: date,
    base: BasePrice = BasePrice.FIRST,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return the movement report rows, retaining the quote's `arrival_tm` so that each row is unique."""
    return compute_movement_from_base(
        get_base_prices(trades, earlier_date, base), trades, quotes, keep_unmatched
    )


def get_previous_closes(trades: DataFrame, series_days: DataFrame) -> DataFrame:
    """Return the latest close before each series and `trade_dt` in `series_days`, omitting those without one.

    Inputs are reduced to one row per series and day, so the window size is independent of tick volume.
    """
    closes = compute_daily_closes(trades, SERIES_KEYS).selectExpr(
        *SERIES_DAY_KEYS,
        "struct(trade_dt AS close_dt, close_pr AS closing_pr) AS close",
    )
    probes_first_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        "trade_dt", col("close").isNotNull()
    )
    return (
        closes.unionByName(
            series_days.select(*SERIES_DAY_KEYS).distinct(), allowMissingColumns=True
        )
        .withColumn(
            "previous", last("close", ignorenulls=True).over(probes_first_window)
        )
        .filter("close IS NULL AND previous IS NOT NULL")
        .select(*SERIES_DAY_KEYS, "previous.*")
    )


def with_previous_close(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Deduplicate quotes and add their movement from the latest close before their trade date."""
    joined = join_lookup(
        quotes.distinct(),
        get_previous_closes(trades, quotes),
        SERIES_DAY_KEYS,
        "left",
        like=quotes,
    )
    return joined.withColumns(price_changes_from("closing_pr"))


def summarize_movement(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Summarize usable quotes against the previous close, per series and day.

    Returns the lowest bid and highest ask relative to the close, and the counts of bids above it and asks below it.
    """
    usable_quotes = quotes.filter(is_usable_quote())
    return (
        join_lookup(
            usable_quotes.distinct(),
            get_previous_closes(trades, quotes),
            SERIES_DAY_KEYS,
            like=usable_quotes,
        )
        .groupBy(*SERIES_DAY_KEYS, "closing_pr")
        .agg(
            count("*").alias("quote_count"),
            expr("min(bid_pr) - closing_pr AS low_bid_movement"),
            expr("max(ask_pr) - closing_pr AS high_ask_movement"),
            expr("count_if(bid_pr > closing_pr) AS above_count"),
            expr("count_if(ask_pr < closing_pr) AS below_count"),
        )
    )


def earlier_day_prices(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Return the report's two candidate base prices: each series' first and closing trade on `day`."""
    return get_first_and_closing_trades(read_trades(spark, data_dir), day)


def movement_against_close(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Return the movement report relative to the close on `day`, keeping quotes with no matching close."""
    trades, quotes = read_ticks(spark, data_dir)
    return compute_quote_movements(
        trades, quotes, day, BasePrice.CLOSING, keep_unmatched=True
    ).select(*REPORT_COLUMNS)


def movement_against_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct stored quote with its movement from the latest close before its trade date."""
    trades, quotes = read_ticks(spark, data_dir)
    return with_previous_close(quotes, trades)


def daily_movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote movement from the previous close, aggregated to one row per series and day."""
    trades, quotes = read_ticks(spark, data_dir)
    return summarize_movement(quotes, trades)
