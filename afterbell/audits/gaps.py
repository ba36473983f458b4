"""Gap detection for stored ticks: missing sequence numbers and session intervals without quotes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    least,
    sequence,
    shiftright,
    sort_array,
)

from afterbell.functions.times import (
    SESSION_CLOSE,
    SESSION_OPEN,
    interval,
    micros_between,
    on_trade_date,
    time_bucket_index,
)
from afterbell.operators.joins import broadcast_if_small
from afterbell.operators.unions import union_trades_and_quotes, union_all
from afterbell.schemas import SERIES_DAY_KEYS
from afterbell.scratch import checkpoint
from afterbell.sources.tables import read_quotes, read_ticks

LONGEST_NORMAL_PAUSE = timedelta(minutes=30)

# Sequence numbers are packed into a bitmap with 2**6 numbers per word and 2**20 per page.
_WORD_BITS, _PAGE_BITS = 6, 20


def _add_previous_range_end(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `below` column to each [`low`, `high`] range, holding the previous range's upper bound."""
    return ranges.withColumn(
        "below", lag("high").over(Window.partitionBy(*keys).orderBy("low"))
    )


def find_sequence_gaps(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Find the ranges of 32-bit sequence numbers missing between each group's minimum and maximum.

    The numbers are packed into 64-bit bitmasks before the shuffle, then unpacked into contiguous ranges. Gaps
    are found within each page and between pages, so no window partition has more than half a page of rows.
    """
    word_size = 1 << _WORD_BITS

    def decode_mask_sql(mask_col: str) -> str:
        set_bits_sql = (
            f"filter(sequence(0, {word_size - 1}), bit -> bit_get({mask_col}, bit) = 1)"
        )
        return f"transform({set_bits_sql}, bit -> word * {word_size}L + bit)"

    ranges = (
        df.groupBy(*keys, shiftright(seq_col, _WORD_BITS).alias("word"))
        .agg(expr(f"bit_or(shiftleft(1L, pmod({seq_col}, {word_size}))) AS mask"))
        .selectExpr(
            "*",
            "mask & ~shiftleft(mask, 1) AS lows",
            "mask & ~shiftrightunsigned(mask, 1) AS highs",
        )
        .selectExpr(
            *keys,
            f"shiftright(word, {_PAGE_BITS - _WORD_BITS}) AS page",
            f"inline(arrays_zip({decode_mask_sql('lows')}, {decode_mask_sql('highs')})) AS (low, high)",
        )
    )
    page_bounds = ranges.groupBy(*keys, "page").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    return (
        union_all(
            [
                _add_previous_range_end(ranges, [*keys, "page"]),
                _add_previous_range_end(page_bounds, keys),
            ]
        )
        .filter("low - below > 1")
        .selectExpr(
            *keys,
            "CAST(below + 1 AS INT) AS gap_from",
            "CAST(low - 1 AS INT) AS gap_to",
            "low - below - 1 AS missing_count",
        )
    )


def _find_quote_gap_intervals(quotes: DataFrame, threshold: timedelta) -> DataFrame:
    """Find the session intervals longer than `threshold` in which a series has no quotes.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last quote are needed.
    """
    session_open = on_trade_date(SESSION_OPEN)
    session_close = on_trade_date(SESSION_CLOSE)
    clamped_time = least(greatest("event_tm", session_open), session_close)
    boundaries = concat(
        flatten(collect_list(array("first", "last"))),
        array(session_open, session_close),
    )
    return (
        quotes.withColumn("mark", clamped_time)
        .groupBy(*SERIES_DAY_KEYS, time_bucket_index(col("mark"), threshold))
        .agg(F.min("mark").alias("first"), F.max("mark").alias("last"))
        .groupBy(*SERIES_DAY_KEYS)
        .agg(sort_array(boundaries).alias("marks"))
        .selectExpr("*", "posexplode(marks) AS (place, silent_from)")
        .selectExpr(
            *SERIES_DAY_KEYS, "silent_from", "get(marks, place + 1) AS silent_to"
        )
        .filter(col("silent_to") - col("silent_from") > interval(threshold))
    )


def find_quote_gaps(
    quotes: DataFrame, threshold: timedelta = LONGEST_NORMAL_PAUSE
) -> DataFrame:
    """Find each series' quote gaps and count the symbol's quotes on other exchanges during each gap.

    Quotes on other exchanges suggest a feed outage; none suggests a trading halt. A series has no quotes within
    its own gap, so the join does not need to filter on exchange.
    """
    gaps = checkpoint(_find_quote_gap_intervals(quotes, threshold))
    start = col("silent_from")
    end = col("silent_to")
    buckets = explode(
        sequence(time_bucket_index(start, threshold), time_bucket_index(end, threshold))
    )
    other_exchange_quotes = (
        quotes.select(
            "trade_dt",
            "symbol",
            "event_tm",
            time_bucket_index(col("event_tm"), threshold).alias("slot"),
        )
        .join(
            broadcast_if_small(gaps.withColumn("slot", buckets)),
            ["trade_dt", "symbol", "slot"],
        )
        .filter("event_tm > silent_from AND event_tm < silent_to")
    )
    return (
        union_all([gaps, other_exchange_quotes])
        .groupBy(*gaps.columns)
        .agg(
            micros_between(start, end).alias("silence_us"),
            count("event_tm").alias("quotes_elsewhere"),
        )
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sequence number ranges missing from the stored ticks, for retransmission requests to the exchange."""
    return find_sequence_gaps(
        union_trades_and_quotes(*read_ticks(spark, data_dir)),
        ["rec_type", *SERIES_DAY_KEYS],
        "event_seq_nb",
    )


def quote_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely trading halts and feed outages: gaps of over 30 minutes in a series' quotes."""
    return find_quote_gaps(read_quotes(spark, data_dir))
