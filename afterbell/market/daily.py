"""Daily prices and returns. Ticks are aggregated to daily rows before any sort or join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
    split,
    when,
)

from afterbell.functions.prices import (
    first_by,
    is_priced_trade,
    last_by,
    ratio_sort_keys,
)
from afterbell.operators.joins import join_lookup
from afterbell.operators.ranks import compute_medians
from afterbell.schemas import SERIES_KEYS, SERIES_DAY_KEYS, TICK_ORDER, TRADE_ORDER
from afterbell.scratch import checkpoint
from afterbell.sources.dated_table import collect_distinct_dates
from afterbell.sources.tables import read_trades

TOP_MOVERS_COUNT = 5
MIN_DAYS_FOR_BETA = 10


def _previous_close() -> Column:
    return lag("close_pr").over(Window.partitionBy(*SERIES_KEYS).orderBy("trade_dt"))


def compute_daily_closes(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `close_pr`, the last positive price in tick order, per trade date and `keys`."""
    close_price = last_by(col("trade_pr"), [*TICK_ORDER, "exchange", "trade_pr"])
    return (
        trades.filter(is_priced_trade())
        .groupBy("trade_dt", *keys)
        .agg(close_price.alias("close_pr"))
    )


def compute_daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate positive trade prices into OHLC bars per series and day, with the close-to-close change."""
    return (
        trades.filter(is_priced_trade())
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            first_by(col("trade_pr"), TRADE_ORDER).alias("open_pr"),
            F.max("trade_pr").alias("high_pr"),
            F.min("trade_pr").alias("low_pr"),
            last_by(col("trade_pr"), TRADE_ORDER).alias("close_pr"),
            count("*").alias("trade_count"),
        )
        .withColumn("previous_close_pr", _previous_close())
        .withColumn("close_change", expr("close_pr - previous_close_pr"))
    )


def find_top_movers(trades: DataFrame, top_n: int = TOP_MOVERS_COUNT) -> DataFrame:
    """Return the `top_n` gainers and `top_n` losers per day and exchange, ranked by close-to-close price ratio."""
    close_columns = ["close_pr", "previous_close_pr"]
    magnitude_keys = ratio_sort_keys(greatest(*close_columns), least(*close_columns))
    partition_keys = ["trade_dt", "exchange", "direction"]
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        *[key.desc() for key in magnitude_keys], "symbol"
    )
    return (
        compute_daily_closes(trades, SERIES_KEYS)
        .withColumn("previous_close_pr", _previous_close())
        .filter("close_pr != previous_close_pr")
        .withColumn("direction", expr("IF(close_pr > previous_close_pr, 'up', 'down')"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(f"mover_rank <= {top_n}")
        .selectExpr(
            *partition_keys,
            "mover_rank",
            "symbol",
            *close_columns,
            "double(close_pr) / previous_close_pr AS price_ratio",
        )
    )


def compute_daily_returns(trades: DataFrame) -> DataFrame:
    """Compute each symbol's log return (`value`) from the previous trading day, where both days have a close.

    Closes are computed across all exchanges. `day` is a zero-based index over the dates with any priced trade.
    """
    closes = checkpoint(compute_daily_closes(trades, ["symbol"]))
    trading_dates = split(lit(",".join(map(str, collect_distinct_dates(closes)))), ",")
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    # Use decimal division so that equal relative moves at different price levels give exactly the same return.
    ratio = col("close_pr") / lag("close_pr").over(symbol_window)
    return (
        closes.withColumn(
            "day",
            (array_position(trading_dates, col("trade_dt").cast("string")) - 1).cast(
                "int"
            ),
        )
        .withColumn(
            "value", when(lag("day").over(symbol_window) == col("day") - 1, log(ratio))
        )
        .filter("value IS NOT NULL")
        .select("symbol", "day", "value")
    )


def compute_betas(returns: DataFrame, min_days: int = MIN_DAYS_FOR_BETA) -> DataFrame:
    """Compute each symbol's beta and correlation against the market return, defined as the daily median return.

    `returns` is the output of `compute_daily_returns`.
    """
    market_returns = compute_medians(returns, ["day"], "value").withColumnRenamed(
        "median", "market"
    )
    return (
        join_lookup(returns, market_returns, ["day"])
        .groupBy("symbol")
        .agg(
            expr("count(*) AS day_count"),
            expr("covar_pop(value, market) AS covariance"),
            expr(
                "IF(min(market) < max(market), var_pop(market), NULL) AS market_variance"
            ),
            expr("IF(min(value) < max(value), var_pop(value), NULL) AS variance"),
        )
        .filter(f"day_count >= {min_days}")
        .selectExpr(
            "symbol",
            "day_count",
            "try_divide(covariance, market_variance) AS beta",
            "try_divide(covariance, sqrt(variance * market_variance)) AS correlation",
        )
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day price history of every series."""
    return compute_daily_bars(read_trades(spark, data_dir))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five close-to-close gainers and losers per day and exchange."""
    return find_top_movers(read_trades(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's beta and correlation with the market."""
    return compute_betas(compute_daily_returns(read_trades(spark, data_dir)))
