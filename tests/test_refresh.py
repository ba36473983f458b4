"""Tests for incremental report refresh: late corrections, withdrawn deliveries and partition pruning."""

from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from afterbell.operators.skew import ROW_COUNT, ROWS_PER_SLICE_SETTING
from afterbell.plans import report, withdrawal
from afterbell.plans.load import merge_into, get_tick_tables
from afterbell.plans.nightly import run_end_of_day
from afterbell.plans.outlines import TickSummaries
from afterbell.plans.report import (
    read_report,
    refresh_report,
    get_report_table,
    run_report,
)
from afterbell.plans.withdrawal import withdraw
from afterbell.schemas import QUOTE, TRADE
from afterbell.sources.dated_table import DatePartitionedTable
from afterbell.sources.staging import read_staged_events
from tests.comparison import with_row_counter
from tests.ticks import (
    FRIDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    column,
    csv_line,
    list_data_files,
    write_landing_file,
    to_prices,
    quote,
    make_quotes_df,
    make_trade,
    make_trades_df,
    to_sorted_tuples,
)

WEEK = [WEDNESDAY + timedelta(days) for days in range(-2, 5)]


def test_refresh_updates_only_stale_dates_and_reads_only_required_partitions(
    spark, settings, monkeypatch
):
    tables = get_tick_tables(spark, settings)
    report_table = get_report_table(spark, settings)
    tables[TRADE].append(
        make_trades_df(
            spark,
            *(
                make_trade(f"1{hour}:00", 10, day=day)
                for day in WEEK
                for hour in range(3)
            ),
        )
    )
    tables[QUOTE].append(
        make_quotes_df(spark, *(quote("09:00", day=day) for day in WEEK))
    )
    assert refresh_report(spark, settings) == len(WEEK)
    assert (
        TickSummaries(
            report_table, replace(settings, keep_unmatched=True)
        ).stale_dates()
        == WEEK
    )

    merge_into(
        tables[TRADE],
        make_trades_df(spark, make_trade("12:00", 20, delay=9)),
        [WEDNESDAY],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report, "_publish", Mock(side_effect=InterruptedError))
        refresh_report(spark, settings)
    assert refresh_report(spark, settings) == 1
    files = list_data_files(settings.report)
    assert refresh_report(spark, settings) == 0
    assert list_data_files(settings.report) == files
    assert column(read_report(spark, settings), "last_moving_avg_pr") == to_prices(
        None, 10, 10, 15, 10, 10, 10
    )

    for day in set(WEEK) - {WEDNESDAY, WEEK[-1]}:
        for file in list_data_files(f"{settings.trades}/trade_dt={day}"):
            file.write_text(
                "made unreadable for the test, which shows that it is not opened"
            )
    report_table.rewrite(report_table.read_dates([FRIDAY]))
    assert TickSummaries(report_table, settings).stale_dates() == [FRIDAY]
    tables[QUOTE].append(
        make_quotes_df(spark, quote("10:00", day=date(2020, 1, 2), trade_dt=WEEK[-1]))
    )
    assert run_report(spark, settings, WEEK[-1]) == 2
    assert column(
        read_report(spark, settings).filter(f"trade_dt = '{WEEK[-1]}'"), "last_trade_pr"
    ) == to_prices(None, 10)

    merge_into(
        tables[TRADE],
        make_trades_df(spark, make_trade("10:00", 9, delay=9)),
        [WEDNESDAY],
    )
    assert TickSummaries(report_table, settings).stale_dates() == WEEK


def test_refresh_does_not_reread_quotes_after_publishing(spark, settings, monkeypatch):
    tables = get_tick_tables(spark, settings)
    tables[TRADE].append(
        make_trades_df(spark, make_trade("10:00", 10), make_trade("11:00", 10))
    )
    tables[QUOTE].append(
        make_quotes_df(spark, quote("09:00"), quote("09:00", day=THURSDAY))
    )

    def publish_and_corrupt_quotes(*args, publish=report._publish):
        result = publish(*args)
        for file in list_data_files(settings.quotes):
            file.write_text(
                "made unreadable for the test, which shows that it is not opened"
            )
        return result

    monkeypatch.setattr(report, "_publish", publish_and_corrupt_quotes)
    assert refresh_report(spark, settings) == 2
    merge_into(
        tables[TRADE],
        make_trades_df(spark, make_trade("11:00", 20, delay=9)),
        [WEDNESDAY],
    )
    assert TickSummaries(get_report_table(spark, settings), settings).stale_dates() == [
        THURSDAY
    ]


def test_refresh_scans_quotes_once_for_summary_and_once_for_report(
    spark, settings, configure, monkeypatch
):
    configure({ROWS_PER_SLICE_SETTING: "8"})
    tables = get_tick_tables(spark, settings)
    symbols = [f"S{number}" for number in range(100)]
    tables[TRADE].append(
        make_trades_df(
            spark, *(make_trade("10:00", 10, symbol=name) for name in symbols)
        )
    )
    tables[QUOTE].append(
        make_quotes_df(spark, *(quote("11:00", symbol=name) for name in symbols))
    )
    rows_read = spark.sparkContext.accumulator(0)

    def read_with_row_counter(table, dates, read_dates=DatePartitionedTable.read_dates):
        df = read_dates(table, dates)
        return with_row_counter(df, rows_read) if table.path == settings.quotes else df

    monkeypatch.setattr(DatePartitionedTable, "read_dates", read_with_row_counter)
    assert refresh_report(spark, settings) == len(symbols)
    assert rows_read.value == 2 * len(symbols)


def test_refresh_forward_fills_prices_from_days_without_quotes_including_edge_cases(
    spark, settings
):
    settings = replace(settings, keep_unmatched=True)
    trades = [
        make_trade("10:00", 7, day=WEEK[0], symbol=None),
        make_trade("10:00", 8, day=TUESDAY, trade_dt=None),
    ]
    trades += [
        *[make_trade("09:00", 10, day=TUESDAY)] * 2,
        make_trade("12:00", None),
        make_trade("12:00", 1, event_tm=None),
    ]
    trades += [make_trade("10:00", 20, day=THURSDAY, trade_dt=FRIDAY)]
    quotes = [
        quote("10:00", symbol=None),
        *[quote("11:00")] * 2,
        quote("11:00", None, day=FRIDAY),
    ]
    tables = get_tick_tables(spark, settings)
    tables[TRADE].append(make_trades_df(spark, *trades))
    tables[QUOTE].append(make_quotes_df(spark, *quotes))
    assert refresh_report(spark, settings) == 3
    assert column(read_report(spark, settings), "last_trade_pr") == to_prices(7, 8, 20)
    assert column(read_report(spark, settings), "last_moving_avg_pr") == to_prices(
        7, 9, 20
    )
    assert refresh_report(spark, settings, also=[THURSDAY]) == 0


def test_summaries_stored_without_row_counts_do_not_invalidate_report(spark, settings):
    tables = get_tick_tables(spark, settings)
    tables[TRADE].append(
        make_trades_df(spark, make_trade("10:00", 10), make_trade("10:30", 10))
    )
    tables[QUOTE].append(make_quotes_df(spark, quote("11:00")))
    refresh_report(spark, settings)
    paths = {
        record_type: f"{settings.report}/_outlines/{record_type}"
        for record_type in tables
    }
    for path in paths.values():
        summary_df = spark.read.parquet(path).withColumn(
            "version", expr("replace(version, 'counted', 'None')")
        )
        summary_df.drop(ROW_COUNT).checkpoint().write.parquet(
            path, mode="overwrite", partitionBy="trade_dt"
        )
    assert refresh_report(spark, settings) == 0
    assert to_sorted_tuples(
        spark.read.parquet(paths[TRADE]).dropna(subset="symbol"), ROW_COUNT
    ) == [(2,)]


def test_single_date_nightly_run_also_refreshes_dates_affected_by_late_correction(
    spark, settings
):
    write_landing_file(
        settings.landing,
        "csv/2020-08-05/NYSE/a.txt",
        csv_line(make_trade("10:00", 10)),
        csv_line(quote("11:00")),
    )
    run_end_of_day(spark, settings, resume=True, report_date=WEDNESDAY)
    correction = make_trade("10:00", 20, delay=86_400)
    write_landing_file(
        settings.landing,
        "csv/2020-08-06/NYSE/a.txt",
        csv_line(correction),
        csv_line(quote("11:00", day=THURSDAY)),
    )
    run_end_of_day(spark, settings, resume=True, report_date=THURSDAY)
    assert column(read_report(spark, settings), "last_trade_pr") == to_prices(20, 20)


def test_withdrawal_restores_superseded_records_and_is_idempotent(
    spark, settings, monkeypatch
):
    write_landing_file(
        settings.landing,
        "csv/2020-08-05/NYSE/a.txt",
        csv_line(make_trade("10:00", 10)),
        csv_line(quote("11:00")),
    )
    bad_ticks = [
        make_trade("10:00", 99, delay=86_400),
        quote("11:00"),
        quote("11:00", day=FRIDAY),
    ]
    write_landing_file(
        settings.landing,
        "csv/2020-08-06/NYSE/a.txt",
        *map(csv_line, bad_ticks),
        "noise",
    )
    run_end_of_day(spark, settings)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(withdrawal, "refresh_report", Mock(side_effect=InterruptedError))
        withdraw(spark, settings, "csv_2020-08-06")
    withdraw(spark, settings, "csv_2020-08-06")

    assert to_sorted_tuples(
        read_report(spark, settings), "event_tm", "last_trade_pr"
    ) == [(at("11:00"), 10)]
    assert get_tick_tables(spark, settings)[QUOTE].read().count() == 1
    assert (
        column(read_staged_events(spark, settings.staging), "source_label")
        == ["csv_2020-08-05"] * 2
    )
    files = list_data_files(settings.report) + list_data_files(settings.quotes)
    assert withdraw(spark, settings, "csv_2020-08-06").isEmpty()
    assert list_data_files(settings.report) + list_data_files(settings.quotes) == files
