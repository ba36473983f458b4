"""Time-based and exponential moving averages (EMA) of trade prices."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    first,
    inline,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
)

from afterbell.functions.prices import is_priced_trade
from afterbell.functions.times import MICROSECOND, interval
from afterbell.operators.asof import AsOfTimeline
from afterbell.operators.skew import SLICE, HotKeySlicer
from afterbell.operators.unions import union_all
from afterbell.schemas import SERIES_KEYS, TRADE_COLUMNS, TRADE_ORDER
from afterbell.sources.tables import read_trades

MOVING_AVERAGE_WINDOW = timedelta(minutes=30)
EMA_ALPHA = 0.1

# Small enough that a term decayed by this factor is negligible in a double, yet its inverse does not overflow.
_MIN_DECAY_FACTOR = 1e-100


def with_time_moving_average(
    trades: DataFrame, lookback: timedelta = MOVING_AVERAGE_WINDOW
) -> DataFrame:
    """Add the count and mean of the series' non-null prices over the trailing `lookback`, including both bounds.

    Spark recomputes a sliding window frame for every row. Instead, each price is added to an exact running sum at
    its event time and subtracted after `lookback`, so the cost per trade does not grow with the trading rate.
    """
    event_time = col("event_tm")
    addition = expr("struct(event_tm, 1L AS step, trade_pr AS amount)")
    removal = struct(
        (event_time + interval(lookback + MICROSECOND)).alias("event_tm"),
        expr("-1L AS step"),
        expr("-trade_pr AS amount"),
    )
    deltas = trades.filter("trade_pr IS NOT NULL").select(
        *SERIES_KEYS, inline(array(addition, removal))
    )
    timeline = AsOfTimeline(trades, deltas, SERIES_KEYS, ["event_tm"])
    count = F.sum("step").over(timeline.window.so_far)
    total = F.sum("amount").over(timeline.window.so_far)
    columns = {
        "trade_count": coalesce(count, lit(0)),
        "moving_avg": try_divide(total.cast("double"), count),
    }
    return timeline.answer(
        columns, timeline.window.aggregate_before(step=F.sum, amount=F.sum)
    )


def _with_decayed_sum(df: DataFrame, keys: Sequence[str], decay: float) -> DataFrame:
    """Add `decayed`, the running sum of `term` with each term multiplied by `decay` per step of `position`.

    Scaling by `decay ** -position` turns this into an ordinary running sum. The scale resets for each block of
    positions to avoid overflow. Only the previous block is carried over, since earlier ones are negligible.
    """
    block_size = math.ceil(math.log(_MIN_DECAY_FACTOR) / math.log(decay))
    scale = expr(f"pow({decay}D, position % {block_size})")
    scaled = df.withColumns(
        {"_block": expr(f"position div {block_size}"), "_scaled": col("term") / scale}
    )
    current_block = Window.partitionBy(*keys, "_block").orderBy("position")
    previous_block = Window.partitionBy(*keys).orderBy("_block").rangeBetween(-1, -1)
    carryover = (
        coalesce(F.sum("_scaled").over(previous_block), lit(0.0)) * decay**block_size
    )
    return (
        scaled.withColumn("_own", F.sum("_scaled").over(current_block))
        .withColumn("decayed", (col("_own") + carryover) * scale)
        .drop("_block", "_scaled", "_own")
    )


def _compute_initial_emas(sliced: DataFrame, decay: float) -> DataFrame:
    """Return the EMA at the start of each slice as `value`, computed from one summary row per preceding slice."""
    latest_first = Window.partitionBy(SLICE, *SERIES_KEYS).orderBy(
        *map(desc, TRADE_ORDER)
    )
    by_slice = Window.partitionBy(*SERIES_KEYS).orderBy(SLICE)
    summaries = (
        sliced.withColumn("steps_to_end", row_number().over(latest_first) - 1)
        .groupBy(SLICE, *SERIES_KEYS)
        .agg(
            expr("count(*) AS size"),
            expr("max_by(value, steps_to_end) AS first_pr"),
            expr(f"sum(value * pow({decay}D, steps_to_end)) * {1 - decay}D AS term"),
        )
        .withColumns(
            {
                "position": F.sum("size").over(by_slice),
                "first_pr": first("first_pr").over(by_slice),
            }
        )
    )
    # Seed each series with its first price, so that its first EMA equals that price.
    seed = expr(f"first_pr * pow({decay}D, position - size)") + lag(
        "decayed", default=0.0
    ).over(by_slice)
    return _with_decayed_sum(summaries, SERIES_KEYS, decay).select(
        SLICE, *SERIES_KEYS, seed.alias("value")
    )


def with_ema(trades: DataFrame, alpha: float = EMA_ALPHA) -> DataFrame:
    """Return the priced trades with a per-series `ema`, defined as `alpha * price + (1 - alpha) * previous_ema`.

    The recurrence is linear, so the slices of a hot series can be processed in parallel: each is prefixed with
    a seed row holding its initial EMA.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    slicer = HotKeySlicer.fit(SERIES_KEYS, "event_tm", trades)
    decay = 1 - alpha
    sliced = slicer.assign(trades.filter(is_priced_trade()), TRADE_ORDER).withColumn(
        "value", expr("double(trade_pr)")
    )
    if slicer.cuts:
        sliced = union_all(
            [sliced, _compute_initial_emas(sliced.filter(slicer.is_hot()), decay)]
        )
    position = (
        row_number().over(Window.partitionBy(SLICE, *SERIES_KEYS).orderBy(*TRADE_ORDER))
        - 1
    )
    terms = sliced.withColumn("position", position).withColumn(
        "term", expr(f"value * IF(position = 0, 1, {alpha}D)")
    )
    averaged = _with_decayed_sum(terms, [SLICE, *SERIES_KEYS], decay)
    return averaged.filter("trade_pr IS NOT NULL").selectExpr(
        *TRADE_COLUMNS, "decayed AS ema"
    )


def trade_moving_average_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored trade with its trailing 30-minute average price."""
    return with_time_moving_average(read_trades(spark, data_dir))


def trade_price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential moving average of trade prices over each series' full history."""
    return with_ema(read_trades(spark, data_dir))
