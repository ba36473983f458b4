"""An equal-weighted price index per exchange, computed at one-minute intervals and chain-linked across days.

Individual series are never exploded to one row per minute of the day. Each minute in which a series trades yields
one delta to its contribution. The deltas are summed per exchange and minute, and running totals are computed only
over those sums.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    greatest,
    lag,
    last,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from afterbell.functions.prices import is_priced_trade, last_by
from afterbell.functions.times import (
    SESSION_CLOSE,
    SESSION_OPEN,
    interval,
    on_trade_date,
    seconds_between,
)
from afterbell.schemas import SERIES_KEYS, SERIES_DAY_KEYS, TRADE_ORDER
from afterbell.sources.tables import read_trades

BASE_INDEX_LEVEL = 100

_MINUTE = timedelta(minutes=1)
_LAST_MINUTE_OFFSET = (SESSION_CLOSE - SESSION_OPEN) // _MINUTE
_EXCHANGE_DAY_KEYS = ["trade_dt", "exchange"]
# A constituent's contribution to each index metric at its current price.
_CONTRIBUTION_EXPRESSIONS = {
    "advancing_count": "bigint(price > previous_close)",
    "declining_count": "bigint(price < previous_close)",
    "log_move": "ln(double(price) / double(previous_close))",
}


def _aggregate_changes_by_minute(trades: DataFrame) -> DataFrame:
    """Sum contribution deltas per exchange, day and `mark`, the minute offset at which a trade takes effect.

    Trades after the close are assigned to `_LAST_MINUTE_OFFSET + 1`.
    """
    minutes_since_open = ceil(
        seconds_between(on_trade_date(SESSION_OPEN), col("event_tm")) / 60
    )
    minute_offset = greatest(
        lit(0), least(minutes_since_open, lit(_LAST_MINUTE_OFFSET + 1))
    ).cast("int")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("trade_dt", "mark")
    is_new_day = lag("trade_dt").over(series_window) != col("trade_dt")
    deltas = {
        name: F.expr(expr)
        - when(col("opens_day"), 0).otherwise(lag(F.expr(expr)).over(series_window))
        for name, expr in _CONTRIBUTION_EXPRESSIONS.items()
    }
    return (
        trades.filter(is_priced_trade())
        .groupBy(*SERIES_DAY_KEYS, minute_offset.alias("mark"))
        .agg(last_by(col("trade_pr"), TRADE_ORDER).alias("price"))
        .withColumns(
            {
                "opens_day": is_new_day,
                "close": when(is_new_day, lag("price").over(series_window)),
            }
        )
        .withColumn(
            "previous_close", last("close", ignorenulls=True).over(series_window)
        )
        .withColumns(deltas)
        .filter("previous_close IS NOT NULL")
        .groupBy(*_EXCHANGE_DAY_KEYS, "mark")
        .agg(
            count_if("opens_day").alias("member_count"),
            *(F.sum(name).alias(name) for name in deltas),
        )
    )


def compute_price_index(trades: DataFrame) -> DataFrame:
    """Compute the index level and the constituent, advancing and declining counts per exchange and session minute.

    A day's constituents are the series with a priced trade on both that day and an earlier day. Advances and
    declines are measured against the previous close.
    """
    deltas_by_minute = map_from_entries(
        collect_list(struct("mark", struct(*_CONTRIBUTION_EXPRESSIONS)))
    ).alias("by_mark")
    mean_log_return = col("log_move") / col("member_count")
    prior_days_window = (
        Window.partitionBy("exchange")
        .orderBy("trade_dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = Window.partitionBy(*_EXCHANGE_DAY_KEYS).orderBy("mark")
    return (
        _aggregate_changes_by_minute(trades)
        .groupBy(*_EXCHANGE_DAY_KEYS)
        .agg(
            deltas_by_minute,
            *(F.sum(name).alias(name) for name in ("member_count", "log_move")),
        )
        .withColumn(
            "log_base", coalesce(F.sum(mean_log_return).over(prior_days_window), lit(0))
        )
        .withColumn("mark", explode(sequence(lit(0), lit(_LAST_MINUTE_OFFSET))))
        .withColumn("change", try_element_at("by_mark", col("mark")))
        .withColumns(
            {
                name: F.sum(coalesce(f"change.{name}", lit(0))).over(running_window)
                for name in _CONTRIBUTION_EXPRESSIONS
            }
        )
        .select(
            *_EXCHANGE_DAY_KEYS,
            (on_trade_date(SESSION_OPEN) + interval(_MINUTE) * col("mark")).alias(
                "mark_tm"
            ),
            "member_count",
            "advancing_count",
            "declining_count",
            (BASE_INDEX_LEVEL * exp(col("log_base") + mean_log_return)).alias(
                "index_level"
            ),
        )
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a market-wide price index per exchange, with counts of advancing and declining symbols."""
    return compute_price_index(read_trades(spark, data_dir))
