"""Report job: enrich each quote with its last trade price, moving average and price movement since the earlier date."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import DateType

from afterbell.functions.times import calendar_date
from afterbell.market.movement import (
    get_base_prices,
    compute_movement_from_base,
    compute_quote_movements,
)
from afterbell.market.tape import closing_trades
from afterbell.operators.joins import broadcast_if_small
from afterbell.operators.ranks import with_row_number
from afterbell.operators.skew import ROW_COUNT, repartition_by_sampled_ranges
from afterbell.operators.unions import union_all
from afterbell.plans.load import get_tick_tables
from afterbell.plans.outlines import TickSummaries
from afterbell.schemas import (
    QUOTE,
    QUOTE_VALUE_COLUMNS,
    REPORT_COLUMNS,
    SERIES_KEYS,
    TRADE,
    build_schema,
)
from afterbell.scratch import checkpoint, new_scratch_dir
from afterbell.settings import DEFAULT_EARLIER_DATE, DEFAULT_REPORT_DATE, Settings
from afterbell.sources.dated_table import DatePartitionedTable, collect_distinct_dates
from afterbell.sources.status import REPORT_JOB, StatusTable
from afterbell.sources.tables import QUOTES, TRADES, table_path

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def _order_within_date() -> list[Column]:
    """Return the sort order within a date: by series, then newest first.

    `arrival_tm` is only a tiebreaker, so that any date can be range-partitioned.
    """
    newest_first = [desc("event_tm"), desc("event_seq_nb")]
    return [
        *map(asc, SERIES_KEYS),
        *newest_first,
        *map(asc, QUOTE_VALUE_COLUMNS),
        asc("arrival_tm"),
    ]


def _published_order() -> list[Column]:
    return [desc("trade_dt"), *_order_within_date()]


def get_report_table(spark: SparkSession, settings: Settings) -> DatePartitionedTable:
    """Return the report table. It is partitioned by `date` so that `trade_dt` stays in the data files."""
    return DatePartitionedTable(
        spark, settings.report, build_schema(REPORT_COLUMNS, date=DateType()), "date"
    )


def _read_ticks(spark: SparkSession, settings: Settings) -> tuple[DataFrame, DataFrame]:
    tables = get_tick_tables(spark, settings)
    return tables[TRADE].read(), tables[QUOTE].read()


def _build_full_report(
    trades: DataFrame, quotes: DataFrame, settings: Settings
) -> DataFrame:
    return compute_quote_movements(
        trades,
        quotes,
        settings.earlier_date,
        settings.base_price,
        settings.keep_unmatched,
    )


def _get_prior_closing_trades(
    trades: DataFrame, quote_days: list[date], trade_summary: DataFrame | None
) -> DataFrame:
    """Return each series' closing trade from the gap (days without quotes) before each of `quote_days`.

    If `trade_summary` is given, it is used to prune partitions that have no trades in any gap.
    """
    days_after = F.size(
        F.filter(lit(quote_days).cast("array<date>"), lambda day: day > col("day"))
    )
    is_in_gap = ~col("day").isin(quote_days) & (days_after > 0)
    if trade_summary is not None:
        pruned_dates = [
            day
            for day, count in trade_summary.groupBy("trade_dt")
            .agg(count_if(is_in_gap))
            .collect()
            if not count
        ]
        trades = trades.filter(~col("trade_dt").isin(pruned_dates).eqNullSafe(True))
    gap_trades = (
        trades.withColumn("day", calendar_date())
        .filter(is_in_gap)
        .withColumn("days_after", days_after)
    )
    return checkpoint(
        closing_trades(gap_trades, [*SERIES_KEYS, "days_after"]).drop(
            "day", "days_after"
        )
    )


def _rebuild_dates(
    spark: SparkSession,
    settings: Settings,
    dates: Collection[date],
    outlines: TickSummaries,
    outline_trades: bool = False,
) -> int:
    """Rebuild the report partitions for the given trade dates and return the number of rows written.

    Full trade data is needed only for the calendar dates of those quotes. Other trades are reduced to a few per series
    at read time, so a quote with an outlier timestamp adds one day of trades rather than the whole range in between.

    With `outline_trades`, planning uses the trade summary instead of scanning the ticks. This is worthwhile when the
    summary has to be computed anyway.
    """
    trade_table, quote_table = get_tick_tables(spark, settings).values()
    quotes = quote_table.read_where(dates)
    quote_summary = outlines.outline_quotes(dates)
    (trades, trade_dates), quote_days = outlines.trades_for(
        quote_summary
    ), collect_distinct_dates(quote_summary, "day")
    trade_summary = row_counts = None
    if outline_trades and trade_dates:
        trade_summary = outlines.outline_trades(trade_dates)
        row_counts = union_all(
            [quote_summary, trade_summary.filter(col("day").isin(quote_days))]
        ).select(*SERIES_KEYS, ROW_COUNT)
    required_trades = _get_prior_closing_trades(
        trades, quote_days, trade_summary
    ).unionByName(trades.filter(calendar_date().isin(quote_days)))
    base_prices = get_base_prices(
        trade_table.read_where([settings.earlier_date]),
        settings.earlier_date,
        settings.base_price,
    )
    report_df = compute_movement_from_base(
        base_prices, required_trades, quotes, settings.keep_unmatched, row_counts
    )
    return _publish(
        get_report_table(spark, settings), report_df, quotes, dates, quote_summary
    )[0]


def _publish(
    table: DatePartitionedTable,
    rows: DataFrame,
    quotes: DataFrame,
    dates: Collection[date] = (),
    quoted: DataFrame | None = None,
) -> tuple[int, list[date]]:
    """Write the report rows for `quotes` in sorted order, overwriting their date partitions and those in `dates`.

    Passing the quote summary as `quoted` avoids extra scans of the quotes. Returns the row count and the dates written.
    """
    observation = Observation()
    sort_order = ["date", *_order_within_date()]
    range_key = struct(
        "trade_dt",
        *SERIES_KEYS,
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - event_tm AS age")
    )
    rows = rows.withColumn("date", col("trade_dt"))
    row_counts = (
        None if quoted is None else quoted.withColumnRenamed("last_tm", "event_tm")
    )
    sorted_df = (
        (
            repartition_by_sampled_ranges(rows, quotes, range_key, row_counts)
            or rows.repartitionByRange(*sort_order)
        )
        .observe(
            observation, F.count("*").alias("rows"), collect_set("date").alias("dates")
        )
        .sortWithinPartitions(*sort_order)
    )
    table.replace(sorted_df, dates, arranged=True)
    return observation.get["rows"], observation.get["dates"]


def run_report(
    spark: SparkSession, settings: Settings, report_date: date | None = None
) -> int:
    """Write the report for `report_date` (all dates by default) and return its row count.

    Only the partitions written are overwritten. When a partition's files are read in file name order, rows are
    sorted by symbol and exchange, newest quote first.
    """
    table = get_report_table(spark, settings)
    with StatusTable(spark, settings.status).tracking(REPORT_JOB) as dates:
        if report_date:
            dates.append(report_date)
            row_count = _rebuild_dates(
                spark, settings, dates, TickSummaries(table, settings)
            )
        else:
            # Record a failure for every stored date, but a success only for the dates that produced rows.
            dates += get_tick_tables(spark, settings)[QUOTE].stored_dates()
            trades, quotes = _read_ticks(spark, settings)
            row_count, dates[:] = _publish(
                table, _build_full_report(trades, quotes, settings), quotes
            )
    logger.info("wrote %d report rows", row_count)
    return row_count


def refresh_report(
    spark: SparkSession, settings: Settings, also: Collection[date] = ()
) -> int:
    """Rebuild the dates that tick changes may have affected since the last refresh, plus the dates in `also`.

    Returns the number of rows written. Change-tracking state is saved only at the end, so an interrupted refresh is
    redone on the next run. The first refresh builds every date.
    """
    with StatusTable(spark, settings.status).tracking(REPORT_JOB) as dates:
        summaries = TickSummaries(get_report_table(spark, settings), settings)
        dates += sorted({*summaries.stale_dates(), *also})
        row_count = (
            _rebuild_dates(spark, settings, dates, summaries, outline_trades=True)
            if dates
            else 0
        )
    summaries.store()
    logger.info("refreshed %d report dates with %d rows", len(dates), row_count)
    return row_count


def read_report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the stored report."""
    return get_report_table(spark, settings).read_or_empty().drop("date")


def export_report(spark: SparkSession, settings: Settings, path: str) -> DataFrame:
    """Export the full report with row numbers to a new directory, preserving the published order across files."""
    report_df = _build_full_report(*_read_ticks(spark, settings), settings)
    numbered_df = with_row_number(report_df, _published_order(), "row_nb").select(
        "row_nb", *REPORT_COLUMNS
    )
    numbered_df.write.parquet(path)
    return spark.read.schema(numbered_df.schema).parquet(path)


def preview_report(
    spark: SparkSession, settings: Settings, size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `size` report rows in published order, each with the report's total row count.

    The order and count depend only on the quotes, so only the previewed rows are joined to trades.
    """
    trades, quotes = _read_ticks(spark, settings)
    report_quotes = quotes.distinct()
    if not settings.keep_unmatched:
        traded_series = (
            trades.filter(col("trade_dt") == settings.earlier_date)
            .select(*SERIES_KEYS)
            .distinct()
        )
        report_quotes = report_quotes.join(
            broadcast_if_small(traded_series), SERIES_KEYS, "left_semi"
        )
    top_quotes = report_quotes.orderBy(*_published_order()).limit(size)
    quotes_with_count = top_quotes.withColumn(
        "report_rows", report_quotes.agg(F.count("*")).scalar()
    )
    preview_quotes = with_row_number(quotes_with_count, _published_order(), "row_nb")
    preview_trades = trades.join(broadcast(preview_quotes), SERIES_KEYS, "left_semi")
    report_df = _build_full_report(preview_trades, preview_quotes, settings)
    return (
        report_df.selectExpr("int(row_nb) AS row_nb", *REPORT_COLUMNS, "report_rows")
        .orderBy("row_nb")
        .limit(size)
    )


def _scratch_settings(
    spark: SparkSession, data_dir: str, earlier_date: date
) -> Settings:
    table_paths = {
        "trades": table_path(data_dir, TRADES),
        "quotes": table_path(data_dir, QUOTES),
    }
    return Settings.under(new_scratch_dir(spark, "report"), earlier_date, **table_paths)


def quote_movement_report(
    spark: SparkSession, data_dir: str, earlier_date: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Run the report job on the stored ticks and return its output."""
    settings = _scratch_settings(spark, data_dir, earlier_date)
    run_report(spark, settings)
    return read_report(spark, settings)


def report_refresh_date(
    spark: SparkSession,
    data_dir: str,
    earlier_date: date = DEFAULT_EARLIER_DATE,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Build and return the report for a single date, carrying prices forward from earlier days."""
    settings = _scratch_settings(spark, data_dir, earlier_date)
    run_report(spark, settings, report_date)
    return read_report(spark, settings)


def report_ordered_export(
    spark: SparkSession, data_dir: str, earlier_date: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Return the full report in published order, with row numbers for pagination."""
    settings = _scratch_settings(spark, data_dir, earlier_date)
    return export_report(spark, settings, new_scratch_dir(spark, "export"))


def report_preview(
    spark: SparkSession, data_dir: str, earlier_date: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Return the report's first 20 rows and total row count as a sanity check for a run."""
    return preview_report(spark, _scratch_settings(spark, data_dir, earlier_date))
