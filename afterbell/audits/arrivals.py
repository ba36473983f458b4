"""Metrics for tick arrival latency and out-of-order arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from afterbell.functions.times import micros_between
from afterbell.operators.ranks import value_at_rank, with_cumulative_counts
from afterbell.operators.slices import SlicedWindow
from afterbell.operators.unions import union_trades_and_quotes
from afterbell.sources.tables import read_quotes, read_ticks

DELAY_PERCENTILES = (50, 95, 99)
MINUTE_US = 60_000_000

_DATE_EXCHANGE_KEYS = ["trade_dt", "exchange"]


def compute_delay_percentiles(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of the event-to-arrival delay per record type, date and exchange."""
    keys = ["rec_type", *_DATE_EXCHANGE_KEYS]
    delay = micros_between(col("event_tm"), col("arrival_tm"))
    delay_counts = (
        union_trades_and_quotes(trades, quotes)
        .groupBy(*keys, delay.alias("delay_us"))
        .agg(
            expr("count(*) AS count"),
            expr("count_if(CAST(arrival_tm AS DATE) > trade_dt) AS next_day_count"),
        )
    )
    percentile_ranks = {
        f"p{p}_us": expr(f"(row_count * {p} + 99) div 100") for p in DELAY_PERCENTILES
    }
    return (
        with_cumulative_counts(delay_counts, keys, "delay_us")
        .groupBy(*keys, "row_count")
        .agg(
            *[
                value_at_rank("delay_us", rank).alias(name)
                for name, rank in percentile_ranks.items()
            ],
            expr("max(delay_us) AS max_us"),
            expr("sum(IF(delay_us < 0, count, 0)) AS early_count"),
            expr("sum(next_day_count) AS next_day_count"),
        )
    )


def count_out_of_order_quotes(quotes: DataFrame) -> DataFrame:
    """Count out-of-order quotes and measure their lateness per date and exchange.

    A quote is out of order if one with a later event time arrived before it. Quotes with the same arrival
    time are sorted by event time, so they never count as out of order relative to each other.
    """
    order_by = ["arrival_tm", "event_tm"]
    window = SlicedWindow(
        quotes.select(*_DATE_EXCHANGE_KEYS, *order_by), _DATE_EXCHANGE_KEYS, order_by
    )
    lateness = micros_between(col("event_tm"), F.max("event_tm").over(window.so_far))
    return (
        window.evaluate(
            {"lateness_us": lateness}, window.aggregate_before(event_tm=F.max)
        )
        .groupBy(*_DATE_EXCHANGE_KEYS)
        .agg(
            expr("count(*) AS quote_count"),
            expr("count_if(lateness_us > 0) AS overtaken_count"),
            expr(f"count_if(lateness_us > {MINUTE_US}) AS over_minute_count"),
            expr("max(lateness_us) AS max_lateness_us"),
        )
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays per feed, with counts of ticks that arrived early or after their trade date."""
    return compute_delay_percentiles(*read_ticks(spark, data_dir))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order quotes, which determines the watermark delay a streaming job needs."""
    return count_out_of_order_quotes(read_quotes(spark, data_dir))
