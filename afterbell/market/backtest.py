"""Backtest of the report's moving average signal: go long one share while the last trade price is above its moving
average, and short one share while it is below."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lead, lit, when

from afterbell.functions.prices import has_depth, is_usable_quote
from afterbell.market.tape import with_last_trade
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import SlicedWindow, lag_non_null, last_non_null
from afterbell.schemas import QUOTE_ORDER, SERIES_KEYS, SERIES_DAY_KEYS
from afterbell.sources.tables import read_ticks

MONEY_TYPE = "decimal(38,14)"


def compute_daily_pnl(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the order count, exact P&L, cumulative P&L and drawdown per series and day.

    Orders fill without fees at the quote that triggers the signal. Quotes with an ask above twice the bid are
    skipped. Each day starts flat, and any open position is closed at the day's last tradable quote.
    """
    tradable = quotes.filter(
        is_usable_quote() & has_depth() & expr("ask_pr <= 2 * bid_pr")
    )
    signal = expr("nullif(int(sign(last_trade_pr - last_moving_avg_pr)), 0)")
    signals = with_last_trade(tradable, trades).select(
        *tradable.columns, signal.alias("signal")
    )

    window = SlicedWindow(
        signals,
        SERIES_DAY_KEYS,
        QUOTE_ORDER,
        HotKeySlicer.fit(SERIES_DAY_KEYS, "event_tm", tradable),
    )
    current_position = coalesce(lag_non_null("signal").over(window.spec), lit(0))
    has_next_quote = lead("event_tm").over(window.spec).isNotNull()
    target_position = coalesce(
        when(has_next_quote, last_non_null("signal").over(window.so_far)), lit(0)
    )
    context = window.rows_before(where="signal IS NOT NULL"), window.aggregate_after(
        event_tm=F.min
    )
    daily_pnl = (
        window.evaluate({"bought": target_position - current_position}, *context)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            expr("count_if(bought != 0) AS order_count"),
            expr("sum(-bought * IF(bought > 0, ask_pr, bid_pr))")
            .cast(MONEY_TYPE)
            .alias("profit"),
        )
    )
    by_date = Window.partitionBy(*SERIES_KEYS).orderBy("trade_dt")
    # Leave one digit of precision spare so that Spark does not round the decimal subtraction.
    cumulative_pnl = col("total_profit").cast("decimal(37,14)")
    drawdown = greatest(F.max(cumulative_pnl).over(by_date), lit(0)) - cumulative_pnl
    return daily_pnl.withColumn(
        "total_profit", F.sum("profit").over(by_date)
    ).withColumn("drawdown", drawdown.cast(MONEY_TYPE))


def moving_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average strategy on the stored ticks and return its P&L per series and day."""
    return compute_daily_pnl(*read_ticks(spark, data_dir))
