"""Join the trade and quote streams to find the recent bid or ask that each trade executed against."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import IntegerType, StringType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.prices import is_priced_trade
from afterbell.functions.times import interval, time_bucket_index
from afterbell.operators.skew import has_hot_key
from afterbell.operators.unions import union_trades_and_quotes, union_all
from afterbell.schemas import PRICE, SERIES_KEYS, build_schema
from afterbell.scratch import new_scratch_dir
from afterbell.sources.tables import QUOTES, TRADES
from afterbell.streaming.log import BatchLog, MinuteRanges
from afterbell.streaming.runtime import (
    Trigger,
    start_foreach_batch,
    split_kinds,
    read_table_stream,
)

MAX_QUOTE_AGE = timedelta(seconds=2)

_TRADE_SCHEMA = build_schema([*SERIES_KEYS, "event_tm", "event_seq_nb", "trade_pr"])
_QUOTE_SCHEMA = build_schema(
    [*SERIES_KEYS, "event_tm", "event_seq_nb", "bid_pr", "ask_pr"]
)
_MATCH_SCHEMA = build_schema(
    SERIES_KEYS,
    trade_tm=TimestampNTZType(),
    trade_seq_nb=IntegerType(),
    trade_pr=PRICE,
    quote_tm=TimestampNTZType(),
    quote_seq_nb=IntegerType(),
    side=StringType(),
)


def match_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each trade to the quotes at most two seconds older whose bid or ask equals the trade price.

    The join key includes the price and a two-second time bucket, which spreads a busy series over many keys and
    makes nearly every candidate pair a match. Trades are deduplicated first to avoid join fan-out; duplicate
    quotes may still produce duplicate matches.
    """
    time_bucket = time_bucket_index(col("event_tm"), MAX_QUOTE_AGE)
    bucketed_trades = (
        trades.select(*_TRADE_SCHEMA.names)
        .distinct()
        .withColumn("cell", explode(array(time_bucket - 1, time_bucket)))
        .withColumnsRenamed({"event_tm": "trade_tm", "event_seq_nb": "trade_seq_nb"})
    )
    explode_sides_expr = """inline(IF(bid_pr = ask_pr,
        array(struct(bid_pr AS trade_pr, 'both' AS side)),
        array(struct(bid_pr AS trade_pr, 'bid' AS side), struct(ask_pr AS trade_pr, 'ask' AS side))))"""
    if has_hot_key(quotes, [*SERIES_KEYS, "event_tm"]):
        quotes = quotes.select(*_QUOTE_SCHEMA.names).distinct()
    bucketed_quotes = quotes.withColumn("cell", time_bucket).selectExpr(
        *SERIES_KEYS,
        "cell",
        "event_tm AS quote_tm",
        "event_seq_nb AS quote_seq_nb",
        explode_sides_expr,
    )
    is_recent = col("trade_tm").between(
        col("quote_tm"), col("quote_tm") + interval(MAX_QUOTE_AGE)
    )
    candidate_pairs = bucketed_trades.join(
        bucketed_quotes.hint("merge"), ["cell", *SERIES_KEYS, "trade_pr"]
    )
    return candidate_pairs.filter(is_recent).select(*_MATCH_SCHEMA.names)


def _get_match_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, _MATCH_SCHEMA, time="trade_tm")


def append_matches(ticks: DataFrame, batch_id: int, path: str) -> None:
    """Store a micro-batch's ticks and append the matches they produce, skipping those written by earlier batches.

    Rows from earlier batches are read only for the minutes around the new ticks.
    """
    spark = ticks.sparkSession
    trade_log = BatchLog(spark, f"{path}/_state/trades", _TRADE_SCHEMA)
    quote_log = BatchLog(spark, f"{path}/_state/quotes", _QUOTE_SCHEMA)
    match_log = _get_match_log(spark, path)
    new_trades, new_quotes = split_kinds(ticks)
    new_trades = trade_log.add(new_trades, batch_id)
    new_quotes = quote_log.add(new_quotes, batch_id)

    affected_ranges = MinuteRanges.of(union_all([new_trades, new_quotes]), margin=1)
    old_trades, old_quotes, old_matches = (
        log.entries(affected_ranges).filter(col("batch_id") < batch_id)
        for log in (trade_log, quote_log, match_log)
    )
    matches = match_trades(new_trades, new_quotes.union(old_quotes)).union(
        match_trades(old_trades, new_quotes)
    )
    match_log.add(
        matches.distinct().join(old_matches, _MATCH_SCHEMA.names, "left_anti"), batch_id
    )


def start_matching(
    trades: DataFrame, quotes: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that appends each match exactly once, as soon as both its trade and its quote have arrived."""
    ticks = union_trades_and_quotes(
        trades.filter(is_priced_trade()).select(*_TRADE_SCHEMA.names),
        quotes.select(*_QUOTE_SCHEMA.names),
    )
    return start_foreach_batch(ticks, path, partial(append_matches, path=path), trigger)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return the matches written so far."""
    return _get_match_log(spark, path).read()


def stream_trade_quote_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored trades and quotes, and return their matches."""
    path = new_scratch_dir(spark, "matches")
    trades, quotes = (
        read_table_stream(spark, data_dir, name) for name in (TRADES, QUOTES)
    )
    start_matching(trades, quotes, path).awaitTermination()
    return read_matches(spark, path)
