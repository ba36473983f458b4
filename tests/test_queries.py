"""Compare every built-in query that has an exact result with its reference SQL."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from afterbell.audits import (
    arrivals,
    corrections,
    deliveries,
    gaps,
    outliers,
    profiles,
    quarantine,
)
from afterbell.audits import sql as audits_sql
from afterbell.cli import discover_queries
from afterbell.market import (
    averages,
    backtest,
    consolidated,
    daily,
    execution,
    index,
    movement,
    quoting,
    surroundings,
    tape,
    volume,
)
from afterbell.market import sql as market_sql
from afterbell.models import comovement, forecast
from afterbell.models import sql as models_sql
from afterbell.plans import load, maintenance, nightly, report, restatement, tracking
from afterbell.plans import sql as plans_sql
from afterbell.sources import parsing
from afterbell.sources import sql as sources_sql
from afterbell.streaming import bars, bursts, enrichment, ingest, matches, monitors
from afterbell.streaming import sql as streaming_sql
from tests.awkward import LARGE_DATA_CONF
from tests.comparison import assert_matches_sql, get_physical_plan

# These queries take a different code path when a single event accounts for a large share of the rows.
SKEW_SENSITIVE_QUERIES = {
    load.eod_load: plans_sql.EOD_LOAD,
    maintenance.compact_quote_store: plans_sql.COMPACT_QUOTE_STORE,
    report.quote_movement_report: plans_sql.QUOTE_MOVEMENT_REPORT,
    restatement.report_restatement: plans_sql.REPORT_RESTATEMENT,
    tape.quote_trade_tape: market_sql.QUOTE_TRADE_TAPE,
    tape.quotes_with_last_trade: market_sql.QUOTES_WITH_LAST_TRADE,
    averages.trade_moving_average_30min: market_sql.TRADE_MOVING_AVERAGE_30MIN,
    averages.trade_price_ema: market_sql.TRADE_PRICE_EMA,
    backtest.moving_average_backtest: market_sql.MOVING_AVERAGE_BACKTEST,
    consolidated.best_bid_offer: market_sql.BEST_BID_OFFER,
    consolidated.trade_throughs: market_sql.TRADE_THROUGHS,
    execution.trade_side_flow: market_sql.TRADE_SIDE_FLOW,
    execution.execution_spreads: market_sql.EXECUTION_SPREADS,
    quoting.time_weighted_spread: market_sql.TIME_WEIGHTED_SPREAD,
    surroundings.quotes_around_trades: market_sql.QUOTES_AROUND_TRADES,
    arrivals.out_of_order_arrivals: audits_sql.OUT_OF_ORDER_ARRIVALS,
    corrections.trade_version_history: audits_sql.TRADE_VERSION_HISTORY,
    corrections.trades_as_known_at: audits_sql.TRADES_AS_OF,
    corrections.correction_summary: audits_sql.CORRECTION_SUMMARY,
    corrections.conflicting_versions: audits_sql.CONFLICTING_VERSIONS,
    corrections.stage_store_reconciliation: audits_sql.STAGE_STORE_RECONCILIATION,
    outliers.price_spikes: audits_sql.PRICE_SPIKES,
    profiles.stored_date_inventory: audits_sql.STORED_DATE_INVENTORY,
    bursts.stream_quote_bursts: streaming_sql.QUOTE_BURSTS,
    matches.stream_trade_quote_matches: streaming_sql.TRADE_QUOTE_MATCHES,
}

TICK_QUERIES = SKEW_SENSITIVE_QUERIES | {
    load.eod_load_resume: plans_sql.EOD_LOAD_RESUME,
    maintenance.merge_trade_corrections: plans_sql.MERGE_TRADE_CORRECTIONS,
    maintenance.trade_date_slice: plans_sql.TRADE_DATE_SLICE,
    nightly.nightly_catch_up: plans_sql.NIGHTLY_CATCH_UP,
    report.report_refresh_date: plans_sql.REPORT_REFRESH_DATE,
    report.report_ordered_export: plans_sql.REPORT_ORDERED_EXPORT,
    report.report_preview: plans_sql.REPORT_PREVIEW,
    tracking.job_status_table: plans_sql.JOB_STATUS_TABLE,
    tracking.job_status_lookup: plans_sql.JOB_STATUS_LOOKUP,
    tape.trade_moving_average: market_sql.TRADE_MOVING_AVERAGE,
    movement.earlier_day_prices: market_sql.EARLIER_DAY_PRICES,
    movement.movement_against_close: market_sql.MOVEMENT_AGAINST_CLOSE,
    movement.movement_against_previous_close: market_sql.MOVEMENT_AGAINST_PREVIOUS_CLOSE,
    movement.daily_movement_summary: market_sql.DAILY_MOVEMENT_SUMMARY,
    daily.daily_price_bars: market_sql.DAILY_PRICE_BARS,
    daily.top_daily_movers: market_sql.TOP_DAILY_MOVERS,
    index.market_index: market_sql.MARKET_INDEX,
    execution.trades_with_prevailing_quote: market_sql.TRADES_WITH_PREVAILING_QUOTE,
    quoting.quote_snapshots: market_sql.QUOTE_SNAPSHOTS,
    quoting.realized_volatility: market_sql.REALIZED_VOLATILITY,
    volume.daily_vwap: market_sql.DAILY_VWAP,
    volume.intraday_volume_profile: market_sql.INTRADAY_VOLUME_PROFILE,
    volume.activity_rollup: market_sql.ACTIVITY_ROLLUP,
    volume.heavy_quote_symbols: market_sql.HEAVY_QUOTE_SYMBOLS,
    arrivals.arrival_delays: audits_sql.ARRIVAL_DELAYS,
    gaps.sequence_gaps: audits_sql.SEQUENCE_GAPS,
    gaps.quote_silences: audits_sql.QUOTE_GAPS,
    outliers.clipped_daily_price: audits_sql.CLIPPED_DAILY_PRICE,
    profiles.staged_column_profile: audits_sql.STAGED_COLUMN_PROFILE,
    profiles.quote_validity_audit: audits_sql.QUOTE_VALIDITY_AUDIT,
    profiles.misspelt_series: audits_sql.MISSPELT_SERIES,
    profiles.unreported_quotes: audits_sql.UNREPORTED_QUOTES,
    quarantine.bad_record_report: audits_sql.BAD_RECORD_REPORT,
}

# The queries added here need raw landing data or weeks of history, or the streaming tests already
# run them on the edge-case ticks.
EXACT_MATCH_QUERIES = TICK_QUERIES | {
    parsing.parse_csv_lines: sources_sql.PARSE_CSV_LINES,
    parsing.parse_json_lines: sources_sql.PARSE_JSON_LINES,
    tracking.outstanding_jobs: plans_sql.OUTSTANDING_JOBS,
    deliveries.source_date_labels: audits_sql.DELIVERY_SUMMARY,
    deliveries.delivery_reconciliation: audits_sql.DELIVERY_RECONCILIATION,
    deliveries.resent_lines: audits_sql.RESENT_LINES,
    deliveries.json_key_drift: audits_sql.JSON_KEY_DRIFT,
    quarantine.reject_reasons: audits_sql.REJECT_REASONS,
    quarantine.quarantine_replay: audits_sql.QUARANTINE_REPLAY,
    daily.market_beta: market_sql.MARKET_BETA,
    comovement.comovement_groups: models_sql.COMOVEMENT_GROUPS,
    forecast.volatility_forecast: models_sql.VOLATILITY_FORECAST,
    ingest.stream_latest_trades: streaming_sql.LATEST_TRADES,
    enrichment.stream_quotes_with_last_trade: streaming_sql.ENRICHED_QUOTES,
    monitors.stream_movement_alerts: streaming_sql.MOVEMENT_ALERTS,
    monitors.stream_feed_monitor: streaming_sql.FEED_PERIODS,
    bars.stream_minute_bars: streaming_sql.MINUTE_BARS,
}

THREAD_STATE = threading.local()


def run(session, query, data_dir):
    THREAD_STATE.plans = []
    result = query(session, data_dir)
    return result.toArrow(), "".join([*THREAD_STATE.plans, get_physical_plan(result)])


def with_plan_capture(write_method):
    def wrapper(target, *args, **kwargs):
        if hasattr(THREAD_STATE, "plans"):
            THREAD_STATE.plans.append(
                get_physical_plan(
                    target if isinstance(target, DataFrame) else target._df
                )
            )
        return write_method(target, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield a future per selected test case with its result rows and physical plans, including intermediate writes.

    The queries are small, so they finish much faster when run concurrently.
    """
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(name, value)
    sessions = {
        "sample_dir": spark,
        "empty_dir": spark,
        "awkward_dir": large_data_session,
        "crowded_dir": large_data_session,
    }
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    pool, futures = ThreadPoolExecutor(6), {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", with_plan_capture(DataFrameWriter.parquet)
        )
        patch.setattr(DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint))
        for tables, query in ((case["tables"], case["query"]) for case in selected):
            futures[tables, query] = pool.submit(
                run, sessions[tables], query, request.getfixturevalue(tables)
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "query"),
    [
        *product(["sample_dir"], EXACT_MATCH_QUERIES),
        *product(["awkward_dir"], TICK_QUERIES),
        *product(["crowded_dir"], SKEW_SENSITIVE_QUERIES),
    ],
)
def test_query_matches_reference_sql(request, runs, tables, query):
    rows, plan = runs[tables, query].result()
    assert_matches_sql(
        rows, EXACT_MATCH_QUERIES[query], request.getfixturevalue(tables)
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("tables", "query"), list(product(["empty_dir"], discover_queries().values()))
)
def test_query_returns_no_rows_for_empty_tables(runs, tables, query):
    rows, _ = runs[tables, query].result()
    assert rows.num_rows == 0
