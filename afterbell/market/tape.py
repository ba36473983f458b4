"""Merge trades and quotes into one tape and enrich each quote with the last trade as of its timestamp."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    lag,
    row_number,
    when,
)

from afterbell.functions.prices import midpoint, mean_ignore_nulls
from afterbell.functions.times import micros_between, time_bucket_index
from afterbell.operators.asof import IS_FACT, AsOfTimeline, asof_join
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import SlicedWindow, lag_non_null, last_non_null
from afterbell.operators.unions import union_trades_and_quotes, union_all
from afterbell.schemas import (
    AVERAGE_PRICE,
    LAST_TRADE_COLUMNS,
    QUOTE,
    QUOTE_COLUMNS,
    QUOTE_VALUE_COLUMNS,
    SERIES_KEYS,
    TRADE_COLUMNS,
    TRADE_ORDER,
)
from afterbell.sources.tables import read_ticks, read_trades

# Later ticks can depend on the last two trades of a series and on its last two trades with a non-null price.
_LOOK_BACK, _PRICED_OR_NOT = 2, "trade_pr IS NULL"


def _lag_trade_price(window: SlicedWindow, offset: int, is_trade: str) -> Column:
    """Return the price `offset` trades before the row. The struct distinguishes a null price from a non-trade row."""
    return lag_non_null(f"IF({is_trade}, struct(trade_pr), NULL)", offset).over(
        window.spec
    )["trade_pr"]


def _last_trade_columns(
    last_known_pr: Column, latest_pr: Column, previous_pr: Column
) -> dict[str, Column]:
    """Build the last non-null price and moving average columns from the last known and two latest trade prices.

    If either of the two latest prices is null, the last average covered a single price and equals `last_known_pr`.
    """
    last_average = coalesce(midpoint(latest_pr, previous_pr), last_known_pr).cast(
        AVERAGE_PRICE
    )
    return {"last_trade_pr": last_known_pr, "last_moving_avg_pr": last_average}


def with_moving_average(trades: DataFrame) -> DataFrame:
    """Add `moving_avg`: the mean of the current and previous trade prices, ignoring nulls and spanning days."""
    window = SlicedWindow(trades, SERIES_KEYS, TRADE_ORDER)
    average = mean_ignore_nulls(col("trade_pr"), lag("trade_pr").over(window.spec))
    return window.evaluate({"moving_avg": average}, window.rows_before())


def with_last_trade_per_history(
    quotes: DataFrame,
    trades: DataFrame,
    history_filters: Mapping[str, str],
    slicer: HotKeySlicer | None = None,
) -> DataFrame:
    """Apply `with_last_trade` to several trade histories in one pass.

    `history_filters` maps each output column prefix to the SQL predicate that selects that history's trades.
    """
    timeline = AsOfTimeline(
        quotes, trades, SERIES_KEYS, TRADE_ORDER, slicer, distinct=True
    )
    window, columns = timeline.window, {}
    for prefix, condition in history_filters.items():
        is_trade = f"{IS_FACT} AND ({condition})"
        last_known_pr = last_non_null(expr(f"IF({is_trade}, trade_pr, NULL)")).over(
            window.so_far
        )
        values = _last_trade_columns(
            last_known_pr,
            _lag_trade_price(window, 1, is_trade),
            _lag_trade_price(window, 2, is_trade),
        )
        columns |= {prefix + name: value for name, value in values.items()}
    return timeline.answer(
        columns,
        window.rows_before(
            _LOOK_BACK, IS_FACT, per=[_PRICED_OR_NOT, *history_filters.values()]
        ),
    )


def with_last_trade(
    quotes: DataFrame, trades: DataFrame, slicer: HotKeySlicer | None = None
) -> DataFrame:
    """Deduplicate quotes and add the last non-null trade price and moving average at or before each.

    The averages are computed in the same window as the as-of join, so trades and quotes are shuffled only once.
    """
    return with_last_trade_per_history(quotes, trades, {"": "true"}, slicer)


def closing_trades(trades: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Return the trades later ticks can depend on: each group's last two priced and last two null-price trades."""
    latest_first = Window.partitionBy(*keys, expr(_PRICED_OR_NOT)).orderBy(
        *map(desc, TRADE_ORDER)
    )
    return (
        trades.withColumn("_place", row_number().over(latest_first))
        .filter(f"_place <= {_LOOK_BACK}")
        .drop("_place")
    )


def get_affected_time_ranges(changes: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the quote time ranges affected by changes to a series' trades between `first_tm` and `last_tm`.

    Each range runs from `from_tm` to `until_tm`: a trade has no effect once two priced trades have followed it.
    `trades` may be incomplete, since a missing trade only widens the range.
    """
    minute = time_bucket_index(col("event_tm"), timedelta(minutes=1))
    trade_times = closing_trades(
        trades.filter("trade_pr IS NOT NULL"), [*SERIES_KEYS, minute]
    ).select(*SERIES_KEYS, "event_tm")
    changed_ranges = changes.selectExpr(
        *SERIES_KEYS, "last_tm AS event_tm", "first_tm AS from_tm"
    )
    latest_first = Window.partitionBy(*SERIES_KEYS).orderBy(
        desc("event_tm"), desc_nulls_last("from_tm")
    )
    second_next_trade_tm = lag_non_null(
        "IF(from_tm IS NULL, event_tm, NULL)", _LOOK_BACK
    ).over(latest_first)
    until_tm = coalesce(
        second_next_trade_tm, expr("TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'")
    )
    affected_ranges = union_all([trade_times, changed_ranges]).select(
        *SERIES_KEYS, "from_tm", until_tm.alias("until_tm")
    )
    return affected_ranges.filter("from_tm IS NOT NULL")


def build_merged_tape(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union and deduplicate trades and quotes, adding the last trade price and moving average to each row.

    Averages are computed before deduplication. In a run of duplicate trades, the second is averaged with its own
    price and so can differ from the first; all later duplicates equal the second.
    """
    slicer = HotKeySlicer.fit(SERIES_KEYS, "event_tm", trades, quotes)
    ticks = union_trades_and_quotes(trades, quotes).withColumn(
        "is_quote", col("rec_type") == QUOTE
    )
    window = SlicedWindow(
        ticks,
        SERIES_KEYS,
        ["event_tm", "is_quote", *TRADE_ORDER[1:], *QUOTE_VALUE_COLUMNS],
        slicer,
    )
    is_trade = ~col("is_quote")
    current_pr = col("trade_pr")
    lag1_pr, lag2_pr = (
        _lag_trade_price(window, offset, "NOT is_quote") for offset in (1, 2)
    )

    columns = _last_trade_columns(
        last_known_pr=last_non_null(current_pr).over(window.so_far),
        latest_pr=when(is_trade, current_pr).otherwise(lag1_pr),
        previous_pr=when(is_trade, lag1_pr).otherwise(lag2_pr),
    )
    columns["moving_avg"] = when(is_trade, mean_ignore_nulls(current_pr, lag1_pr))
    differs_from_first = is_trade & ~mean_ignore_nulls(current_pr, lag2_pr).eqNullSafe(
        current_pr
    )
    columns["is_new"] = (window.ties_before == 0) | (
        (window.ties_before == 1) & differs_from_first
    )

    tape = window.evaluate(
        columns, window.rows_before(_LOOK_BACK, "NOT is_quote", per=[_PRICED_OR_NOT])
    )
    tape = tape.filter("is_new").selectExpr(
        *TRADE_COLUMNS,
        "moving_avg",
        *QUOTE_VALUE_COLUMNS,
        "rec_type",
        *LAST_TRADE_COLUMNS,
    )
    # Duplicates split across slices leave a row in each slice, so skewed input needs a final deduplication.
    return tape.distinct() if slicer.crowded else tape


def with_trade_age(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Deduplicate quotes and add the price, time and age of the last priced trade at or before each."""
    values = {"last_trade_pr": col("trade_pr"), "last_trade_tm": col("event_tm")}
    slicer = HotKeySlicer.fit(SERIES_KEYS, "event_tm", trades, quotes)
    priced_trades = trades.filter("trade_pr IS NOT NULL")
    joined = asof_join(
        quotes, priced_trades, SERIES_KEYS, TRADE_ORDER, values, slicer, distinct=True
    )
    age_us = micros_between(col("last_trade_tm"), col("event_tm"))
    return joined.select(*QUOTE_COLUMNS, *values, age_us.alias("trade_age_us"))


def trade_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored trade with its two-trade moving average."""
    return with_moving_average(read_trades(spark, data_dir))


def quote_trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored trades and quotes as one tape, with the last trade forward-filled onto every row."""
    return build_merged_tape(*read_ticks(spark, data_dir))


def quotes_with_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored quote with the most recent trade of its series and that trade's age."""
    trades, quotes = read_ticks(spark, data_dir)
    return with_trade_age(quotes, trades)
