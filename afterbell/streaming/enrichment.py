"""Streaming version of the report: enrich quotes with the last trade price and moving average.

Besides the enriched quotes, the job stores all trades, plus each series' last few trades per minute, half-hour,
day and 64-day bucket. A micro-batch reads all trades only for the minutes it touches. Outside those it reads just
the closing trades, from coarser buckets at greater distances, so its cost does not grow with the day or the history.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.times import calendar_date, time_bucket_index, slot_start
from afterbell.market.tape import (
    closing_trades,
    get_affected_time_ranges,
    with_last_trade,
)
from afterbell.operators.joins import broadcast_if_small
from afterbell.operators.skew import ROW_COUNT, HotKeySlicer
from afterbell.operators.unions import union_trades_and_quotes, union_all
from afterbell.schemas import (
    LAST_TRADE_COLUMNS,
    QUOTE_COLUMNS,
    SERIES_KEYS,
    TRADE_COLUMNS,
    TRADE_SCHEMA,
    build_schema,
)
from afterbell.scratch import checkpoint, new_scratch_dir
from afterbell.sources.tables import QUOTES, TRADES
from afterbell.streaming.log import (
    DAY,
    MINUTE,
    BatchLog,
    MinuteRanges,
    make_latest_by_key_merge,
)
from afterbell.streaming.runtime import (
    Trigger,
    start_foreach_batch,
    split_kinds,
    read_table_stream,
)

_ENRICHED_SCHEMA = build_schema([*QUOTE_COLUMNS, *LAST_TRADE_COLUMNS])
# Each width must be a multiple of the previous one.
_BUCKET_WIDTHS = (MINUTE, 30 * MINUTE, DAY, 64 * DAY)


class _TradeHistory:
    """Stores all trades seen so far, plus the closing trades at each bucket width."""

    def __init__(self, spark: SparkSession, path: str):
        self._trades = BatchLog(spark, f"{path}/trades", TRADE_SCHEMA)
        self._closing = {
            width: self._closing_log(spark, path, width) for width in _BUCKET_WIDTHS
        }

    @staticmethod
    def _closing_log(spark: SparkSession, path: str, width: timedelta) -> BatchLog:
        merge = partial(
            closing_trades,
            keys=[*SERIES_KEYS, time_bucket_index(col("event_tm"), width)],
        )
        period = DAY if width < DAY else _BUCKET_WIDTHS[-1]
        return BatchLog(
            spark,
            f"{path}/closing-{width // MINUTE}",
            TRADE_SCHEMA,
            merge,
            period=period,
        )

    def add(self, trades: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch's trades and their closing-trade rollups, and return the stored trades."""
        rollup = trades = self._trades.add(trades, batch_id)
        for log in self._closing.values():
            rollup = log.add(log.merge(rollup), batch_id)
        return trades

    def around(self, time_ranges: MinuteRanges) -> DataFrame:
        """Return the trades in `time_ranges`, plus the closing trades outside them that their ticks may depend on."""
        dfs = [self._trades.entries(time_ranges)]
        scan_ranges = time_ranges
        for log, next_width in zip(
            self._closing.values(), [*_BUCKET_WIDTHS[1:], None], strict=True
        ):
            covered_ranges = scan_ranges
            scan_ranges = next_width and scan_ranges.widened(next_width)
            dfs.append(log.entries(scan_ranges).filter(~covered_ranges.hold()))
        return union_all(dfs).select(*TRADE_COLUMNS)


def _get_enriched_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(
        spark,
        path,
        _ENRICHED_SCHEMA,
        make_latest_by_key_merge(*QUOTE_COLUMNS),
        adds_merged=True,
    )


def _find_stale_quotes(
    enriched: BatchLog, history: _TradeHistory, new_trades: DataFrame
) -> DataFrame:
    changed_ranges = new_trades.groupBy(*SERIES_KEYS, calendar_date()).agg(
        F.min("event_tm").alias("first_tm"), F.max("event_tm").alias("last_tm")
    )
    affected_ranges = broadcast_if_small(
        get_affected_time_ranges(
            changed_ranges, history.around(MinuteRanges.of(new_trades))
        )
    )
    candidates = enriched.entries(
        MinuteRanges.of(affected_ranges, "from_tm", "until_tm")
    ).join(affected_ranges, SERIES_KEYS)
    return candidates.filter("event_tm BETWEEN from_tm AND until_tm")


def _get_ranges_and_counts(quotes: DataFrame) -> tuple[MinuteRanges, DataFrame]:
    """Return the minute ranges covered by `quotes` and the quote count per series.

    Both are computed in one pass: Spark cannot prune a micro-batch, so every pass reads all columns of both streams.
    """
    minutes = quotes.select(
        *SERIES_KEYS, slot_start(col("event_tm"), MINUTE).alias("event_tm")
    )
    grouped = minutes.groupingSets([SERIES_KEYS, ["event_tm"]], *minutes.columns)
    counts = checkpoint(
        grouped.agg(
            count("*").alias(ROW_COUNT), (grouping("event_tm") == 1).alias("is_series")
        )
    )
    return MinuteRanges.of(counts.filter("NOT is_series")), counts.filter(
        "is_series"
    ).select(*SERIES_KEYS, ROW_COUNT)


def enrich_batch(ticks: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's trades, then enrich its quotes and any stored quotes that those trades make stale."""
    enriched = _get_enriched_log(ticks.sparkSession, path)
    history = _TradeHistory(ticks.sparkSession, f"{path}/_state")
    new_trades, quotes = split_kinds(ticks)
    new_trades = history.add(new_trades, batch_id)
    quotes = quotes.select(*QUOTE_COLUMNS)
    if batch_id > 0:
        quotes = checkpoint(
            quotes.union(
                _find_stale_quotes(enriched, history, new_trades).select(*QUOTE_COLUMNS)
            )
        )
    time_ranges, quote_counts = _get_ranges_and_counts(quotes)
    trades = history.around(time_ranges)
    counts = quote_counts.union(trades.select(*SERIES_KEYS, lit(1)))
    slicer = HotKeySlicer.fit(SERIES_KEYS, "event_tm", quotes, trades, counts=counts)
    enriched.add(with_last_trade(quotes, trades, slicer), batch_id)


def start_enrichment(
    trades: DataFrame, quotes: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that enriches each distinct quote with its last trade, even if that trade arrives later."""
    return start_foreach_batch(
        union_trades_and_quotes(trades, quotes),
        path,
        partial(enrich_batch, path=path),
        trigger,
    )


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read the quotes enriched so far."""
    return _get_enriched_log(spark, path).read()


def stream_quotes_with_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored trades and quotes, and return the enriched quotes."""
    path = new_scratch_dir(spark, "enriched-quotes")
    trades, quotes = (
        read_table_stream(spark, data_dir, table_name)
        for table_name in (TRADES, QUOTES)
    )
    start_enrichment(trades, quotes, path).awaitTermination()
    return read_enriched(spark, path)
