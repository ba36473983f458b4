"""Hand-computed boundary cases for the market statistics: exact time limits, tied timestamps and null prices."""

import math
from datetime import timedelta

import pytest

from afterbell.audits.gaps import quote_silences
from afterbell.audits.outliers import price_spikes
from afterbell.market.averages import trade_price_ema
from afterbell.market.backtest import moving_average_backtest
from afterbell.market.consolidated import best_bid_offer, trade_throughs
from afterbell.market.daily import market_beta
from afterbell.market.execution import (
    count_order_flow,
    execution_spreads,
    trade_side_flow,
)
from afterbell.market.index import market_index
from afterbell.market.quoting import quote_snapshots, time_weighted_spread
from afterbell.market.surroundings import quotes_around_trades
from afterbell.plans.restatement import report_restatement
from tests.ticks import (
    FRIDAY,
    THURSDAY,
    WEDNESDAY,
    at,
    quote,
    make_quotes_df,
    staged,
    make_trade,
    make_trades_df,
    to_sorted_tuples,
    write_tables,
)

OTHER_EXCHANGE = {"exchange": "NASDAQ"}
BEST_QUOTE_COLUMNS = ["best_bid_pr", "best_bid_size", "best_ask_pr", "market_state"]
SPILL_THRESHOLD_SETTING = "spark.shuffle.spill.numElementsForceSpillThreshold"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, trades=(), quotes=(), events=()):
        tables = {
            "eod_trades": list(trades),
            "eod_quotes": list(quotes),
            "staged_events": list(map(staged, events)),
        }
        return query(spark, write_tables(tmp_path, **tables))

    return run_query


def test_trade_at_mid_is_classified_by_tick_rule(run):
    unclassified = make_trade("09:59", 9)
    uptick_without_prior_quote = make_trade("10:00", 10)
    above_mid = make_trade("10:01", 12)
    downtick_at_mid = make_trade("10:02", 11)
    zero_tick_at_mid = make_trade("10:03", 11)
    trades = [
        unclassified,
        uptick_without_prior_quote,
        above_mid,
        downtick_at_mid,
        zero_tick_at_mid,
        make_trade("10:04", None),
    ]
    flow_df = run(
        trade_side_flow, trades, [quote("10:00", 10, 12), quote("10:00:30", 30, 20)]
    )
    assert to_sorted_tuples(
        flow_df, "buy_count", "sell_count", "unknown_count", "net_flow"
    ) == [(2, 2, 1, 0)]


def test_duplicate_trades_keep_their_side_when_sort_spills(spark):
    duplicates_df = (
        make_trades_df(spark, make_trade("10:02", 12))
        .selectExpr("*", "explode(sequence(1, 5000)) AS copy")
        .drop("copy")
    )
    trades_df = make_trades_df(
        spark, make_trade("10:00", 11), make_trade("10:01", 10)
    ).union(duplicates_df)
    # Sorts read this setting from the application's SparkConf, not from the session config.
    spark_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    spark_conf.set(SPILL_THRESHOLD_SETTING, "1000")
    try:
        assert to_sorted_tuples(
            count_order_flow(trades_df, make_quotes_df(spark)),
            "buy_count",
            "sell_count",
        ) == [(5000, 1)]
    finally:
        spark_conf.remove(SPILL_THRESHOLD_SETTING)


def test_spreads_use_mids_strictly_before_trade_and_exactly_five_minutes_after(run):
    quotes = [
        quote("09:59", 9, 11),
        quote("10:00", 50, 52),
        quote("10:05", 10, 11),
        quote("10:05:00.000001", 70, 71),
    ]
    spreads_df = run(
        execution_spreads,
        [make_trade("09:59", 20), make_trade("10:00", 12), make_trade("10:00", None)],
        quotes,
    )
    assert to_sorted_tuples(
        spreads_df, "trade_count", "effective_spread", "realized_spread", "price_impact"
    ) == [(1, 4, 3, 1)]


def test_best_bid_offer_expires_quotes_older_than_sixty_seconds(run):
    quotes = [
        quote("10:00", 10, 12),
        quote("10:01", 10, 11, **OTHER_EXCHANGE),
        quote("10:01:00.000001", None, 13, **OTHER_EXCHANGE),
    ]
    quotes += [
        quote("10:01:01", 13, 14),
        quote("10:01:02", 1, 2),
        quote("10:01:02", 14, 15, seq=2),
    ]
    assert [
        row[1:]
        for row in to_sorted_tuples(
            run(best_bid_offer, quotes=quotes), "event_tm", *BEST_QUOTE_COLUMNS
        )
    ] == [
        (10, 100, 12, "normal"),
        (10, 200, 11, "normal"),
        (None, None, 13, "incomplete"),
        (13, 100, 13, "locked"),
        (14, 100, 13, "crossed"),
    ]


def test_trade_through_requires_prior_quote_from_other_exchange_within_sixty_seconds(
    run,
):
    same_time = make_trade("10:00", 20)
    at_ask = make_trade("10:00:10", 11)
    same_exchange = make_trade("10:00:20", 20, **OTHER_EXCHANGE)
    trades = [
        same_time,
        at_ask,
        same_exchange,
        make_trade("10:00:30", 7),
        make_trade("10:00:40", None),
    ]
    trades += [
        make_trade("10:01", 13),
        make_trade("10:01", 13),
        make_trade("10:01:00.000001", 20),
    ]
    result_df = run(trade_throughs, trades, [quote("10:00", 10, 11, **OTHER_EXCHANGE)])
    assert to_sorted_tuples(result_df, "event_tm", "shortfall") == [
        (at("10:00:30"), 3),
        (at("10:01"), 2),
    ]


def test_spread_is_weighted_by_session_time_and_unpriced_quote_ends_interval(run):
    quotes = [
        quote("09:00", 10, 11),
        quote("10:30", None, None),
        quote("13:00", 1, 99),
        quote("13:00", 10, 15, seq=2),
    ]
    result_df = run(time_weighted_spread, quotes=[*quotes, quote("16:00", 1, 99)])
    assert to_sorted_tuples(result_df, "quoted_us", "mean_spread", "mean_depth") == [
        (4 * 3_600_000_000, 4, 200)
    ]


def test_snapshots_include_quotes_at_snapshot_time_and_with_null_prices(run):
    quotes = [
        quote("09:35", 1),
        quote("09:35", 2, seq=2),
        quote("09:40:00.000001", None),
        quote("16:00", 3),
    ]
    snapshots = to_sorted_tuples(
        run(quote_snapshots, quotes=[*quotes, quote("16:00:01", 4)]),
        "snapshot_tm",
        "bid_pr",
        "ask_pr",
    )
    assert [row[1:] for row in snapshots] == [
        (None, None),
        (2, 11),
        (2, 11),
        *[(None, 11)] * 75,
        (3, 11),
    ]


def test_five_second_window_around_trade_is_inclusive(run):
    excluded_quotes = [
        quote("09:59:54.999999", 1, 99),
        quote("10:00:05.000001", 1, 99),
        quote("10:00", 1, 99, **OTHER_EXCHANGE),
    ]
    included_quotes = [
        quote("09:59:55", 9, 11),
        *[quote("10:00", None, 0)] * 2,
        quote("10:00:05", 0, 13),
    ]
    result_df = run(
        quotes_around_trades,
        [make_trade("10:00", None), make_trade("11:00", 10)],
        excluded_quotes + included_quotes,
    )
    rows = to_sorted_tuples(
        result_df, "quotes_before", "quotes_after", "low_bid_pr", "high_ask_pr"
    )
    assert rows == [(0, 0, None, None), (1, 3, 9, 13)]


def test_ema_updates_once_per_priced_trade(run):
    trades = [
        make_trade("10:00", 10),
        make_trade("11:00", None),
        make_trade("12:00", 0),
        *[make_trade("10:00", 20, day=THURSDAY)] * 2,
    ]
    assert [
        ema for (ema,) in to_sorted_tuples(run(trade_price_ema, trades), "ema")
    ] == pytest.approx([10, 11, 11.9])


def test_beta_uses_median_return_as_benchmark_and_requires_ten_returns(run):
    factors = {"FLAT": 1, "HALF": 2, "SAME": 4, "SHORT": 4, "THRICE": 64, "TWICE": 16}
    trades = [
        make_trade(
            "10:00", factor ** (day % 2), day=WEDNESDAY + timedelta(day), symbol=symbol
        )
        for symbol, factor in factors.items()
        for day in range(11 - (symbol == "SHORT"))
    ]
    betas = {row.symbol: row[1:] for row in run(market_beta, trades).collect()}
    expected_nonzero = {
        symbol: pytest.approx((10, math.log(factors[symbol], 4), 1))
        for symbol in ("HALF", "SAME", "THRICE", "TWICE")
    }
    assert betas == {"FLAT": (10, 0, None), **expected_nonzero}


def test_correction_restates_quotes_until_second_subsequent_trade(run):
    trades = [make_trade(f"1{hour}:00", 10) for hour in range(4)]
    quotes = [
        quote("10:59"),
        quote("11:00"),
        quote("12:00"),
        quote("13:00"),
        quote("10:00", symbol="NEW"),
    ]
    events = [
        make_trade("11:00", 20, delay=9),
        make_trade("12:00", 99),
        make_trade("10:00", 7, symbol="NEW"),
    ]
    restated_df = run(report_restatement, trades, quotes, events)
    assert to_sorted_tuples(
        restated_df,
        "event_tm",
        "change_type",
        "old_last_moving_avg_pr",
        "new_last_moving_avg_pr",
    ) == [
        (at("10:00"), "added", None, 7),
        (at("11:00"), "changed", 10, 15),
        (at("12:00"), "changed", 10, 15),
    ]


def test_quote_silences_reports_only_gaps_over_thirty_minutes(run):
    nyse_quotes = [
        quote("10:00"),
        quote("10:30:00.000001", None, None),
        quote("15:30"),
        quote("17:00"),
    ]
    nasdaq_quotes = [
        quote("10:00", **OTHER_EXCHANGE),
        *[quote("10:15", **OTHER_EXCHANGE)] * 2,
        quote("15:30", **OTHER_EXCHANGE),
    ]
    gaps_df = run(quote_silences, quotes=nyse_quotes + nasdaq_quotes).filter(
        "exchange = 'NYSE'"
    )
    assert to_sorted_tuples(
        gaps_df, "silent_from", "silence_us", "quotes_elsewhere"
    ) == [
        (at("10:00"), 1_800_000_001, 2),
        (at("10:30:00.000001"), 17_999_999_999, 0),
    ]


def test_price_spike_requires_over_ten_percent_deviation_and_four_distinct_neighbours(
    run,
):
    series = {
        "AT": [10, 10, 11, 10, 10],
        "OVER": [10, 10, 11.01, None, 10, 10],
        "FEW": [10, 10, 99, 10],
    }
    trades = [
        make_trade(f"10:0{minute}", price, symbol=symbol)
        for symbol in series
        for minute, price in enumerate(series[symbol])
    ]
    assert to_sorted_tuples(
        run(price_spikes, trades * 2), "symbol", "median_pr", "neighbour_count"
    ) == [("OVER", 10, 4)]


def test_backtest_buys_at_ask_sells_at_bid_and_closes_positions_daily(run):
    trades = [
        make_trade("09:30", 10),
        make_trade("10:00", 12),
        make_trade("11:00", 12),
        make_trade("12:00", 8),
    ]
    no_signal = quote("09:45")
    buy_one = quote("10:00", 10, 11)
    hold = quote("11:00")
    sell_two = quote("12:00", 15, 16)
    quotes = [
        no_signal,
        buy_one,
        hold,
        sell_two,
        quote("13:00", 12, 13),
        quote("14:00", 1, 3),
    ]
    quotes += [
        quote("10:00", 10, 11, day=THURSDAY),
        quote("11:00", 18, 20, day=THURSDAY),
    ]
    result_df = run(moving_average_backtest, trades, quotes)
    daily_pnl = to_sorted_tuples(
        result_df, "trade_dt", "order_count", "profit", "total_profit", "drawdown"
    )
    assert daily_pnl == [(WEDNESDAY, 3, 6, 6, 0), (THURSDAY, 2, -10, -4, 10)]


def test_index_is_chain_linked_on_closes_including_after_hours_trades(run):
    trades = [
        make_trade("10:00", 10),
        make_trade("10:00", 8, symbol="BBB"),
        make_trade("12:00", 160, day=FRIDAY),
    ]
    trades += [
        make_trade("09:31", 40, day=THURSDAY),
        make_trade("09:31:01", 2, day=THURSDAY, symbol="BBB"),
    ]
    index_df = run(market_index, [*trades, make_trade("17:00", 160, day=THURSDAY)])
    rows = [
        (*row[1:4], round(row[4], 9))
        for row in to_sorted_tuples(index_df, "mark_tm", *index_df.columns[3:])
    ]
    assert rows == [
        (2, 0, 0, 100),
        (2, 1, 0, 200),
        *[(2, 1, 1, 100)] * 389,
        *[(1, 0, 0, 200)] * 391,
    ]
