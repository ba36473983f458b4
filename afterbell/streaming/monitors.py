"""Live alerts and feed statistics.

Feed statistics are a windowed aggregation in Spark's state store, with a few hundred rows per exchange and day
regardless of volume. Alerts scale with the symbol count, so each micro-batch writes partial counts, summed on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lead, lit, window
from pyspark.sql.types import LongType, StringType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.prices import is_usable_quote
from afterbell.functions.times import calendar_date, micros_between
from afterbell.market.daily import compute_daily_closes
from afterbell.operators.joins import join_lookup
from afterbell.operators.unions import record_type_counts, union_all
from afterbell.schemas import (
    PRICE,
    QUOTE,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TRADE,
    build_schema,
)
from afterbell.scratch import checkpoint, new_scratch_dir
from afterbell.sources.dated_table import DatePartitionedTable, collect_distinct_dates
from afterbell.sources.staging import filter_by_record_type
from afterbell.sources.tables import QUOTES, STAGED_EVENTS, read_trades
from afterbell.streaming.log import BatchLog, make_latest_by_key_merge
from afterbell.streaming.runtime import Trigger, start_foreach_batch, read_table_stream

ALERT_PERCENT = 3
PERIOD, PERIOD_STEP = "15 minutes", "5 minutes"
MAX_NORMAL_DELAY_US = 60_000_000

_ALERT_SCHEMA = build_schema(
    SERIES_DAY_KEYS,
    direction=StringType(),
    closing_pr=PRICE,
    first_breach_tm=TimestampNTZType(),
    breach_count=LongType(),
)
_PERIOD_SCHEMA = build_schema(
    ["exchange"],
    period_start=TimestampNTZType(),
    **dict.fromkeys(
        ["trade_count", "quote_count", "delayed_count", "max_delay_us"], LongType()
    ),
)


class _PreviousCloseLookup:
    """A lookup of the previous close for any trade date, precomputed for a stream whose dates are not known in advance.

    Each close is forward-filled through the date of the next close in a date-partitioned table. The last close of
    each series applies to all later dates.
    """

    def __init__(self, trades: DataFrame):
        spark = trades.sparkSession
        next_dt = lead("trade_dt").over(
            Window.partitionBy(*SERIES_KEYS).orderBy("trade_dt")
        )
        closes = checkpoint(
            compute_daily_closes(trades, SERIES_KEYS).withColumn("next_dt", next_dt)
        )
        self._by_date = DatePartitionedTable(
            spark,
            new_scratch_dir(spark, "closes"),
            build_schema(SERIES_DAY_KEYS, close_pr=PRICE),
        )
        self._by_date.append(
            closes.withColumn(
                "trade_dt", expr("explode(sequence(trade_dt + 1, next_dt))")
            )
        )
        self._last = checkpoint(
            closes.filter("next_dt IS NULL").withColumnRenamed("trade_dt", "last_dt")
        )

    def join(self, quotes: DataFrame) -> DataFrame:
        """Inner join `quotes` to their previous close as `closing_pr`, reading only the partitions for their dates."""
        dates = collect_distinct_dates(quotes)
        exploded_dates = explode(lit(dates).cast("array<date>"))
        forward_filled_closes = self._last.withColumn(
            "trade_dt", exploded_dates
        ).filter("trade_dt > last_dt")
        closes = union_all(
            [self._by_date.read_dates(dates), forward_filled_closes]
        ).selectExpr(*SERIES_DAY_KEYS, "close_pr AS closing_pr")
        return join_lookup(quotes, closes, SERIES_DAY_KEYS)


def _merge_alerts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SERIES_DAY_KEYS, "direction", "closing_pr").agg(
        F.min("first_breach_tm").alias("first_breach_tm"),
        F.sum("breach_count").alias("breach_count"),
    )


def _get_alert_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(
        spark,
        path,
        _ALERT_SCHEMA,
        _merge_alerts,
        time="first_breach_tm",
        date_column="trade_dt",
    )


def _get_period_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(
        spark,
        path,
        _PERIOD_SCHEMA,
        make_latest_by_key_merge("exchange", "period_start"),
        time="period_start",
    )


def start_movement_alerts(
    quotes: DataFrame, trades: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain one alert per series, day and direction in which a quote moved more than 3% from the previous close."""
    direction_expr = f"""CASE WHEN bid_pr * 100 > closing_pr * {100 + ALERT_PERCENT} THEN 'up'
        WHEN ask_pr * 100 < closing_pr * {100 - ALERT_PERCENT} THEN 'down' END AS direction"""
    close_lookup = _PreviousCloseLookup(trades)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        breaches = close_lookup.join(batch_df).selectExpr(
            "*", direction_expr, "event_tm AS first_breach_tm", "1L AS breach_count"
        )
        _get_alert_log(batch_df.sparkSession, path).add(
            _merge_alerts(breaches.filter("direction IS NOT NULL")), batch_id
        )

    return start_foreach_batch(
        quotes.filter(is_usable_quote()), path, write_batch, trigger
    )


def start_feed_monitor(
    events: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain message counts and delays per exchange over sliding windows of arrival time."""
    window_stats = (
        filter_by_record_type(events, TRADE, QUOTE)
        .dropna(subset=["exchange", "arrival_tm", "event_tm"])
        .withColumn("delay_us", micros_between(col("event_tm"), col("arrival_tm")))
        .groupBy(
            "exchange",
            window("arrival_tm", PERIOD, PERIOD_STEP)["start"].alias("period_start"),
        )
        .agg(
            *record_type_counts("partition"),
            expr(f"count_if(delay_us > {MAX_NORMAL_DELAY_US}) AS delayed_count"),
            expr("max(delay_us) AS max_delay_us"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark does not rebalance state store output, so repartition explicitly. An exchange has at most 288 windows a day.
        repartitioned_df = batch_df.repartition(
            "exchange", calendar_date("period_start")
        )
        _get_period_log(batch_df.sparkSession, path).add(repartitioned_df, batch_id)

    return start_foreach_batch(window_stats, path, write_batch, trigger)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the alerts raised so far."""
    return _get_alert_log(spark, path).read()


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """Return the feed monitor's windows so far, including those that are still open."""
    return _get_period_log(spark, path).read()


def stream_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored quotes, compare them with the previous closes, and return the alerts raised."""
    path = new_scratch_dir(spark, "alerts")
    quotes = read_table_stream(spark, data_dir, QUOTES)
    trades = read_trades(spark, data_dir)
    start_movement_alerts(quotes, trades, path).awaitTermination()
    return read_alerts(spark, path)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events through the feed monitor, and return all its windows."""
    path = new_scratch_dir(spark, "feed-monitor")
    start_feed_monitor(
        read_table_stream(spark, data_dir, STAGED_EVENTS), path
    ).awaitTermination()
    return read_periods(spark, path)
