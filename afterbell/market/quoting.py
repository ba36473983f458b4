"""Per-series quote analytics: snapshots, time-weighted spread and realized volatility."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    sequence,
    struct,
    when,
)

from afterbell.functions.prices import (
    depth,
    is_usable_quote,
    last_by,
    spread,
    twice_mid,
)
from afterbell.functions.times import (
    SESSION_CLOSE,
    SESSION_OPEN,
    interval,
    micros_between,
    on_trade_date,
    time_bucket_index,
)
from afterbell.operators.slices import SlicedWindow
from afterbell.schemas import (
    QUOTE_ORDER,
    QUOTE_VALUE_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from afterbell.sources.tables import read_quotes

SAMPLING_INTERVAL = timedelta(minutes=5)


def compute_quote_snapshots(
    quotes: DataFrame, step: timedelta = SAMPLING_INTERVAL
) -> DataFrame:
    """Sample the prevailing quote per series and day at every `step` from session open to close, inclusive.

    Only the last quote at or before each grid point is shuffled. It is then forward-filled up to the next such
    quote. Grid points before the day's first quote are emitted with null quote values.
    """
    last_point, remainder = divmod(SESSION_CLOSE - SESSION_OPEN, step)
    if remainder:
        raise ValueError("the step must divide the session evenly")
    time_to_close = on_trade_date(SESSION_CLOSE) - col("event_tm")
    steps_to_close = floor(time_to_close.cast("long") / step.total_seconds()).cast(
        "long"
    )
    is_at_or_before_close = time_to_close >= interval(timedelta(0))
    first_point = when(
        is_at_or_before_close, greatest(last_point - steps_to_close, lit(0))
    ).otherwise(last_point + 1)
    quote = struct(col("event_tm").alias("quote_tm"), *QUOTE_VALUE_COLUMNS)

    grid_window = Window.partitionBy(*SERIES_DAY_KEYS).orderBy("first_point")
    fill_start = when(row_number().over(grid_window) > 1, col("first_point")).otherwise(
        0
    )
    fill_end = lead("first_point", default=last_point + 2).over(grid_window) - 1
    snapshot_tm = on_trade_date(SESSION_OPEN) + interval(step) * col("point")
    return (
        quotes.groupBy(*SERIES_DAY_KEYS, first_point.alias("first_point"))
        .agg(last_by(quote, QUOTE_ORDER).alias("quote"))
        .withColumn("points", sequence(fill_start, fill_end))
        .withColumn("point", explode("points"))
        .filter(f"point <= {last_point}")
        .withColumn("quote", expr("IF(point >= first_point, quote, NULL)"))
        .select(*SERIES_DAY_KEYS, snapshot_tm.alias("snapshot_tm"), "quote.*")
    )


def compute_time_weighted_liquidity(quotes: DataFrame) -> DataFrame:
    """Compute the mean spread and depth of usable quotes per series and day, weighted by in-session duration.

    Every quote, usable or not, supersedes the previous one.
    """
    window = SlicedWindow(quotes, SERIES_DAY_KEYS, QUOTE_ORDER)
    valid_from = greatest("event_tm", on_trade_date(SESSION_OPEN))
    valid_to = least(lead("event_tm").over(window.spec), on_trade_date(SESSION_CLOSE))
    weighted_quotes = window.evaluate(
        {"weight": micros_between(valid_from, valid_to)},
        window.aggregate_after(event_tm=F.min),
    )
    decimal_weight = col("weight").cast("decimal(11,0)")
    quoted_us = F.sum("weight")
    return (
        weighted_quotes.filter(is_usable_quote() & (col("weight") > 0))
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            quoted_us.alias("quoted_us"),
            (F.sum(spread() * decimal_weight).cast("double") / quoted_us).alias(
                "mean_spread"
            ),
            (F.sum(depth() * decimal_weight).cast("double") / quoted_us).alias(
                "mean_depth"
            ),
        )
    )


def compute_mid_returns(
    quotes: DataFrame, keys: Sequence[str], step: timedelta = SAMPLING_INTERVAL
) -> DataFrame:
    """Compute the log return (`value`) of the last usable mid price per day, `keys` and time bucket (`slot`).

    Buckets without usable quotes are skipped. Each return is relative to the previous non-empty bucket of the
    same day, so it is null for the day's first bucket.
    """
    previous_twice_mid = lag("twice_mid").over(
        Window.partitionBy("trade_dt", *keys).orderBy("slot")
    )
    return (
        quotes.filter(is_usable_quote())
        .groupBy(
            "trade_dt", *keys, time_bucket_index(col("event_tm"), step).alias("slot")
        )
        .agg(last_by(twice_mid(), QUOTE_ORDER).cast("double").alias("twice_mid"))
        .select(
            "trade_dt",
            *keys,
            "slot",
            log(col("twice_mid") / previous_twice_mid).alias("value"),
        )
    )


def compute_daily_volatility(quotes: DataFrame) -> DataFrame:
    """Compute realized volatility per series and day: the root sum of squared five-minute mid returns, not annualized."""
    grouped_returns = compute_mid_returns(quotes, SERIES_KEYS).groupBy(*SERIES_DAY_KEYS)
    return grouped_returns.agg(
        expr("count(value) AS return_count"),
        expr("sqrt(sum(value * value)) AS volatility"),
    )


def quote_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored quotes resampled onto a five-minute grid."""
    return compute_quote_snapshots(read_quotes(spark, data_dir))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily quoted spread and depth, weighted by quote duration."""
    return compute_time_weighted_liquidity(read_quotes(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily realized volatility of every series."""
    return compute_daily_volatility(read_quotes(spark, data_dir))
