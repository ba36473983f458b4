"""Table maintenance. The queries here run on a working copy and do not modify the data directory."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators.skew import has_hot_key
from afterbell.operators.versions import single_version
from afterbell.plans.load import merge_into
from afterbell.schemas import EVENT_KEY, TRADE
from afterbell.scratch import new_scratch_dir
from afterbell.settings import DEFAULT_EARLIER_DATE
from afterbell.sources.dated_table import DatePartitionedTable, collect_distinct_dates
from afterbell.sources.staging import filter_identifiable_events
from afterbell.sources.tables import (
    QUOTES,
    TABLE_SCHEMAS,
    TRADES,
    read_staged_table,
    read_table,
)


def compact(table: DatePartitionedTable, dates: Collection[date] | None = None) -> None:
    """Rewrite the partitions for `dates` (default: all), deduplicating to exactly one row per event, the latest."""
    stored_df = (
        table.recover().read() if dates is None else table.recover().read_dates(dates)
    )
    value_cols = [
        name for name in table.schema.names if name not in (*EVENT_KEY, "arrival_tm")
    ]
    if has_hot_key(stored_df, EVENT_KEY):
        table.rewrite(single_version(stored_df, value_cols))
    else:
        table.rewrite(
            single_version(stored_df.repartitionByRange(*EVENT_KEY), value_cols),
            arranged=True,
        )


def create_working_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> DatePartitionedTable:
    """Copy a tick table to the shared scratch directory, partitioned by trade date, without a shuffle."""
    table = DatePartitionedTable(
        spark, new_scratch_dir(spark, table_name), TABLE_SCHEMAS[table_name]
    )
    table.append(read_table(spark, data_dir, table_name), arranged=True)
    return table


def merge_trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged trades and corrections into the trade history and return the result."""
    table = create_working_copy(spark, data_dir, TRADES)
    incoming = filter_identifiable_events(read_staged_table(spark, data_dir), TRADE)
    merge_into(table, incoming, collect_distinct_dates(incoming))
    return table.read()


def compact_quote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote history without the duplicates and superseded versions left by appends."""
    table = create_working_copy(spark, data_dir, QUOTES)
    compact(table)
    return table.read()


def trade_date_slice(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Write the trades partitioned by date and read back only the partition for `day`."""
    return create_working_copy(spark, data_dir, TRADES).read_dates([day])
