"""Tests for the quote movement report: computed values on handcrafted ticks, and storage layout."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from afterbell.market.movement import (
    get_first_and_closing_trades,
    compute_quote_movements,
)
from afterbell.market.tape import (
    build_merged_tape,
    with_last_trade,
    with_moving_average,
)
from afterbell.plans.load import get_tick_tables
from afterbell.plans.report import export_report, read_report, run_report
from afterbell.plans.sql import QUOTE_MOVEMENT_REPORT
from afterbell.schemas import QUOTE, TRADE
from afterbell.settings import BasePrice
from afterbell.sources.status import FAILED, StatusTable
from afterbell.sources.tables import QUOTES, TRADES, read_ticks, table_path
from tests.awkward import LARGE_DATA_CONF, DAYS
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.ticks import (
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    column,
    list_data_files,
    to_prices,
    quote,
    make_quotes_df,
    make_trade,
    make_trades_df,
    to_sorted_tuples,
)

MANY_FILES_CONF = {
    "spark.sql.shuffle.partitions": "11",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def awkward_settings(settings, awkward_dir):
    return replace(
        settings,
        trades=table_path(awkward_dir, TRADES),
        quotes=table_path(awkward_dir, QUOTES),
    )


def read_in_name_order(directory):
    return pa.concat_tables(
        pq.ParquetFile(file).read() for file in list_data_files(directory)
    )


def test_moving_average_spans_days_and_ignores_null_prices(spark):
    ticks = [
        make_trade("16:00", 10, day=TUESDAY),
        make_trade("10:00", 11),
        make_trade("11:00", None),
        make_trade("12:00", None),
    ]
    ticks += [make_trade("13:00", "0.00000000000001"), make_trade("14:00", 0)]
    averages = column(with_moving_average(make_trades_df(spark, *ticks)), "moving_avg")
    assert averages == to_prices(
        10, 10.5, 11, None, "0.00000000000001", "0.000000000000005"
    )


def test_quote_gets_last_trade_in_same_series_as_of_event_time(spark):
    trades = [
        make_trade("09:00", 99, exchange="NASDAQ"),
        make_trade("10:00", 10, seq=8),
        make_trade("10:00", 12, seq=9),
    ]
    quotes = [
        quote("09:30"),
        quote("10:00"),
        quote("10:00"),
        quote("09:00", day=THURSDAY),
    ]
    enriched = with_last_trade(
        make_quotes_df(spark, *quotes),
        make_trades_df(spark, *trades, make_trade("11:00", None)),
    )
    assert column(enriched, "last_trade_pr") == to_prices(None, 12, 12)
    assert column(enriched, "last_moving_avg_pr") == to_prices(None, 11, 12)


def test_moving_average_is_computed_before_tape_is_deduplicated(spark):
    trades = make_trades_df(
        spark,
        *[make_trade("10:00", 10)] * 2,
        *[make_trade("11:00", 12)] * 3,
        *[make_trade("12:00", None)] * 3
    )
    tape = build_merged_tape(trades, make_quotes_df(spark, *[quote("11:00")] * 3))
    assert column(tape.filter("rec_type = 'T'"), "moving_avg") == to_prices(
        10, 11, 12, None, 12
    )
    assert column(tape.filter("rec_type = 'Q'"), "last_moving_avg_pr") == to_prices(12)


@pytest.mark.parametrize(
    ("base", "keep_unmatched", "expected"),
    [
        (BasePrice.FIRST, False, [("AAA", 9)]),
        (BasePrice.CLOSING, True, [("AAA", 8), ("BBB", None)]),
    ],
)
def test_report_options(spark, base, keep_unmatched, expected):
    trades = make_trades_df(
        spark,
        make_trade("09:30", 10),
        make_trade("09:30", 11, seq=2),
        make_trade("16:00", 12),
    )
    quotes = make_quotes_df(
        spark,
        *[quote("10:00", 20, 21, day=THURSDAY, symbol=name) for name in ("AAA", "BBB")]
    )
    movements = compute_quote_movements(trades, quotes, WEDNESDAY, base, keep_unmatched)
    assert to_sorted_tuples(movements, "symbol", "bid_pr_movement") == expected


def test_ticks_are_shuffled_once_and_date_filter_is_pushed_down(spark, awkward_dir):
    trades, quotes = read_ticks(spark, awkward_dir)
    assert get_physical_plan(with_last_trade(quotes, trades)).count("Exchange") == 1
    assert get_physical_plan(build_merged_tape(trades, quotes)).count("Exchange") == 1
    assert "EqualTo(trade_dt,2020-08-05)" in get_physical_plan(
        get_first_and_closing_trades(trades, WEDNESDAY)
    )


@pytest.mark.parametrize("size", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_report_files_are_sorted_by_date_series_and_descending_event_time(
    spark, awkward_settings, configure, size
):
    configure(MANY_FILES_CONF | size)
    row_count = run_report(spark, awkward_settings)
    stored = read_in_name_order(awkward_settings.report)
    sort_keys = [
        *((name, "ascending") for name in ("trade_dt", "symbol", "exchange")),
        ("event_tm", "descending"),
    ]
    assert len(list_data_files(awkward_settings.report)) > 2 * len(DAYS)
    assert stored.num_rows == row_count
    assert stored.equals(stored.sort_by(sort_keys))


def test_export_row_numbers_are_consecutive_across_files(
    spark, awkward_settings, configure, tmp_path
):
    configure(MANY_FILES_CONF)
    exported = export_report(spark, awkward_settings, str(tmp_path / "export"))
    assert len(list_data_files(tmp_path / "export")) > 1
    assert read_in_name_order(tmp_path / "export")["row_nb"].to_pylist() == list(
        range(1, exported.count() + 1)
    )


def test_refreshing_each_date_matches_full_report(spark, awkward_settings, awkward_dir):
    for day in DAYS:
        files = list_data_files(awkward_settings.report)
        run_report(spark, awkward_settings, day)
        assert set(files) < set(list_data_files(awkward_settings.report))
    run_report(spark, awkward_settings, DAYS[-1])
    assert_matches_sql(
        read_report(spark, awkward_settings), QUOTE_MOVEMENT_REPORT, awkward_dir
    )


def test_refresh_with_no_rows_clears_partition(spark, settings):
    tables = get_tick_tables(spark, settings)
    tables[TRADE].append(make_trades_df(spark, make_trade("10:00", 10)))
    tables[QUOTE].append(
        make_quotes_df(spark, quote("10:00"), quote("10:00", day=THURSDAY))
    )
    assert run_report(spark, settings) == 2
    assert run_report(spark, replace(settings, earlier_date=TUESDAY), THURSDAY) == 0
    assert to_sorted_tuples(read_report(spark, settings), "trade_dt") == [(WEDNESDAY,)]


def test_missing_table_is_recorded_as_job_failure(spark, settings):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_report(spark, settings, THURSDAY)
    status_df = StatusTable(spark, settings.status).read()
    assert to_sorted_tuples(status_df, "job_id", "job_status") == [
        ("analytical_ETL_report_2020-08-06", FAILED)
    ]
    assert not Path(settings.report).exists()
