"""Aggregate the trade stream into one-minute OHLC bars."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.prices import is_priced_trade
from afterbell.functions.times import slot_start
from afterbell.schemas import PRICE, SERIES_KEYS, TRADE_ORDER, build_schema
from afterbell.scratch import new_scratch_dir
from afterbell.sources.tables import TRADES
from afterbell.streaming.log import BatchLog
from afterbell.streaming.runtime import Trigger, start_foreach_batch, read_table_stream

BAR_LENGTH = timedelta(minutes=1)

# Each bar stores its first and last trades as structs, so that late-arriving trades can be merged into it.
_MINUTE_BAR_SCHEMA = build_schema(
    SERIES_KEYS,
    bar_start=TimestampNTZType(),
    first=build_schema(TRADE_ORDER),
    high_pr=PRICE,
    low_pr=PRICE,
    last=build_schema(TRADE_ORDER),
    trade_count=LongType(),
)


def _merge_bars(parts: DataFrame) -> DataFrame:
    agg_funcs = {
        "first": F.min,
        "high_pr": F.max,
        "low_pr": F.min,
        "last": F.max,
        "trade_count": F.sum,
    }
    return parts.groupBy("bar_start", *SERIES_KEYS).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )


def _get_bar_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, _MINUTE_BAR_SCHEMA, _merge_bars, time="bar_start")


def add_to_bars(trades: DataFrame, batch_id: int, path: str) -> None:
    """Write partial bars for a micro-batch of priced trades, to be merged with others for the same minute."""
    single_trade_bars = trades.select(
        *SERIES_KEYS,
        slot_start(col("event_tm"), BAR_LENGTH).alias("bar_start"),
        *[struct(*TRADE_ORDER).alias(name) for name in ("first", "last")],
        *[col("trade_pr").alias(name) for name in ("high_pr", "low_pr")],
        lit(1).cast("long").alias("trade_count"),
    )
    _get_bar_log(trades.sparkSession, path).add(
        _merge_bars(single_trade_bars), batch_id
    )


def start_minute_bars(
    trades: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that maintains OHLC bars per series and minute. Late trades are bucketed by event time."""
    return start_foreach_batch(
        trades.filter(is_priced_trade()), path, partial(add_to_bars, path=path), trigger
    )


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the bars computed so far."""
    price_exprs = [
        "first.trade_pr AS open_pr",
        "high_pr",
        "low_pr",
        "last.trade_pr AS close_pr",
    ]
    return (
        _get_bar_log(spark, path)
        .read()
        .selectExpr(*SERIES_KEYS, "bar_start", *price_exprs, "trade_count")
    )


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored trades and return their one-minute bars."""
    path = new_scratch_dir(spark, "bars")
    start_minute_bars(
        read_table_stream(spark, data_dir, TRADES), path
    ).awaitTermination()
    return read_bars(spark, path)
