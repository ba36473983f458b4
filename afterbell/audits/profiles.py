"""Data profiling of the staging and stored tables, using exact counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    struct,
    trim,
    unix_date,
    upper,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    TimestampNTZType,
)

from afterbell.functions.times import epoch_micros
from afterbell.operators.joins import join_lookup
from afterbell.operators.skew import repartition_unless_skewed
from afterbell.operators.tallies import count_by_first_match
from afterbell.operators.unions import (
    union_trades_and_quotes,
    record_type_counts,
    union_all,
)
from afterbell.schemas import EVENT_KEY, SERIES_KEYS, SERIES_DAY_KEYS
from afterbell.settings import DEFAULT_EARLIER_DATE
from afterbell.sources.tables import read_quotes, read_staged_table, read_ticks

# Order matters: each quote is counted under the first matching condition.
_QUOTE_STATUS_CONDITIONS = {
    "null_price": "bid_pr IS NULL OR ask_pr IS NULL",
    "bad_price": "bid_pr <= 0 OR ask_pr <= 0",
    "bad_size": "bid_size <= 0 OR ask_size <= 0",
    "crossed": "bid_pr > ask_pr",
    "locked": "bid_pr = ask_pr",
    "sound": "true",
}


def _encode_value(field: StructField) -> Column:
    """Losslessly encode a column as a (number, text) struct, so all columns are counted in one compact shuffle."""
    value = col(field.name)
    number = lit(None)
    text = lit(None)
    match field.dataType:
        case IntegerType() | LongType():
            number = value
        case DateType():
            number = unix_date(value)
        case TimestampNTZType():
            number = epoch_micros(value)
        case DecimalType(precision=precision, scale=scale) if precision <= 18:
            number = value * expr(f"1E{scale}BD")
        case _:
            text = value
    return struct(
        number.cast("long").alias("number"), text.cast("string").alias("text")
    )


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every other column, grouped by `by` (output as `kind`)."""
    fields = [field for field in df.schema if field.name != by]
    is_null = expr("number IS NULL AND text IS NULL")
    column_name = get(lit([field.name for field in fields]), "pos").alias("column_name")
    return (
        df.select(col(by).alias("kind"), posexplode(array(*map(_encode_value, fields))))
        .groupBy("kind", "pos", "col.number", "col.text")
        .count()
        .groupBy("kind", column_name)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def count_by_date(ticks: DataFrame) -> DataFrame:
    """Count rows, distinct rows, events and series per trade date, rolling each level up from the previous one."""
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        F.max("arrival_tm").alias("arrival_tm"),
    ]
    counts = (
        repartition_unless_skewed(ticks, EVENT_KEY)
        .groupBy(*ticks.columns)
        .agg(count("*").alias("row_count"))
    )
    rollup_levels = {
        "distinct_rows": EVENT_KEY,
        "event_count": SERIES_DAY_KEYS,
        "series_count": ["trade_dt"],
    }
    for name, keys in rollup_levels.items():
        counts = counts.groupBy(*keys).agg(*agg_exprs, count("*").alias(name))
        agg_exprs.append(F.sum(name).alias(name))
    date_label = "CAST(trade_dt AS STRING) AS date_label"
    return counts.selectExpr(
        date_label, "row_count", *rollup_levels, "arrival_tm AS last_arrival_tm"
    )


def count_quotes_by_status(quotes: DataFrame) -> DataFrame:
    """Count quotes per date and exchange by status: null price, bad price, bad size, crossed, locked or valid."""
    return count_by_first_match(
        quotes,
        ["trade_dt", "exchange"],
        _QUOTE_STATUS_CONDITIONS,
        count("*").alias("quote_count"),
    )


def find_series_without_base_price(
    trades: DataFrame, quotes: DataFrame, earlier_date: date
) -> DataFrame:
    """Find quoted series with no trades on `earlier_date` and count the quotes the movement report drops.

    The series are identified first, so only their quotes need to be deduplicated.
    """
    trade_date = col("trade_dt")
    untraded_series = (
        union_all([trades.select(*SERIES_DAY_KEYS), quotes.select(*SERIES_KEYS)])
        .groupBy(*SERIES_KEYS)
        .agg(
            bool_or(trade_date.eqNullSafe(earlier_date)).alias("traded"),
            F.max(when(trade_date < earlier_date, trade_date)).alias("last_trade_dt"),
        )
        .withColumn(
            "traded_elsewhere", bool_or("traded").over(Window.partitionBy("symbol"))
        )
        .filter("NOT traded")
    )
    return (
        join_lookup(quotes, untraded_series, SERIES_KEYS)
        .distinct()
        .groupBy(*untraded_series.columns)
        .agg(count("*").alias("dropped_quotes"))
        .select(*SERIES_KEYS, "dropped_quotes", "last_trade_dt", "traded_elsewhere")
    )


def find_misspellings(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find series whose symbol or exchange is space-padded or not uppercase, along with their normalized keys.

    `meant_tick_count` is the number of ticks already stored under the normalized keys.
    """
    normalized_keys = {f"meant_{name}": upper(trim(name)) for name in SERIES_KEYS}
    is_normalized = expr("symbol = meant_symbol AND exchange = meant_exchange")
    normalized_tick_count = when(
        is_normalized, expr("trade_count + quote_count")
    ).otherwise(0)
    return (
        union_trades_and_quotes(trades, quotes)
        .groupBy(*SERIES_KEYS)
        .agg(*record_type_counts())
        .withColumns(normalized_keys)
        .withColumn(
            "meant_tick_count",
            F.sum(normalized_tick_count).over(Window.partitionBy(*normalized_keys)),
        )
        .filter(~is_normalized)
    )


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null and distinct counts for each staged column by record type, as a pre-load check."""
    return profile_columns(read_staged_table(spark, data_dir), by="partition")


def stored_date_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-date counts for the trade and quote tables, to detect low-volume dates and duplicate loads."""
    return union_trades_and_quotes(*map(count_by_date, read_ticks(spark, data_dir)))


def quote_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of stored quotes that are well-formed but fail market data validity checks."""
    return count_quotes_by_status(read_quotes(spark, data_dir))


def misspelt_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report series with unnormalized keys, which averages and reports treat as separate from the intended series."""
    return find_misspellings(*read_ticks(spark, data_dir))


def unreported_quotes(
    spark: SparkSession, data_dir: str, earlier_date: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """List the series that are silently dropped from the movement report."""
    return find_series_without_base_price(*read_ticks(spark, data_dir), earlier_date)
