"""Outlier detection for trade prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    inline,
    lag,
    shiftright,
    sort_array,
    struct,
)

from afterbell.functions.prices import midpoint, is_priced_trade
from afterbell.operators.clipping import sigma_clip
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import SlicedWindow
from afterbell.schemas import SERIES_KEYS, SERIES_DAY_KEYS, TRADE_COLUMNS, TRADE_ORDER
from afterbell.sources.tables import read_trades

NEIGHBOURS_PER_SIDE = 5
MIN_NEIGHBOURS = 4
SPIKE_PERCENT = 10


def _median(sorted_prices: Column) -> Column:
    size = F.size(sorted_prices)
    return midpoint(
        get(sorted_prices, shiftright(size - 1, 1)),
        get(sorted_prices, shiftright(size, 1)),
    )


def find_spikes(trades: DataFrame) -> DataFrame:
    """Find distinct priced trades that deviate more than 10% from the median of the five trades on each side."""
    priced_trades = trades.filter(is_priced_trade()).distinct()
    window = SlicedWindow(
        priced_trades,
        SERIES_KEYS,
        TRADE_ORDER,
        HotKeySlicer.fit(SERIES_KEYS, "event_tm", trades),
    )
    offsets = [
        offset
        for offset in range(-NEIGHBOURS_PER_SIDE, NEIGHBOURS_PER_SIDE + 1)
        if offset
    ]
    neighbour_prices = array(
        *[lag("trade_pr", offset).over(window.spec) for offset in offsets]
    )
    with_neighbours = window.evaluate(
        {"neighbours": sort_array(array_compact(neighbour_prices))},
        window.rows_before(NEIGHBOURS_PER_SIDE),
        window.rows_after(NEIGHBOURS_PER_SIDE),
    )
    neighbour_stats = struct(
        _median(col("neighbours")).alias("median_pr"),
        F.size("neighbours").alias("neighbour_count"),
    )
    # `inline` blocks predicate pushdown, which would otherwise repeat the neighbour sort in the filters.
    return (
        with_neighbours.select(*TRADE_COLUMNS, inline(array(neighbour_stats)))
        .filter(f"neighbour_count >= {MIN_NEIGHBOURS}")
        .filter(f"abs(trade_pr - median_pr) * 100 > median_pr * {SPIKE_PERCENT}")
    )


def clip_daily_prices(trades: DataFrame) -> DataFrame:
    """Compute the mean and range of prices per series and date after iterative sigma clipping."""
    clipped = sigma_clip(trades.filter(is_priced_trade()), SERIES_DAY_KEYS, "trade_pr")
    column_mapping = {
        "passes": "rounds",
        "mean": "mean_pr",
        "low": "low_pr",
        "high": "high_pr",
    }
    return clipped.withColumnsRenamed(column_mapping)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades that look mistyped."""
    return find_spikes(read_trades(spark, data_dir))


def clipped_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a daily mean price that is robust to outliers."""
    return clip_daily_prices(read_trades(spark, data_dir))
