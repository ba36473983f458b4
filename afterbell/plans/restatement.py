"""Find the published report rows that change when late trades and corrections are merged."""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.functions.prices import price_changes_from
from afterbell.market.movement import get_base_prices
from afterbell.market.tape import with_last_trade_per_history
from afterbell.operators.joins import LookupTable, broadcast_if_small
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.versions import get_accepted_versions
from afterbell.schemas import (
    EVENT_KEY,
    QUOTE_COLUMNS,
    REPORT_VALUE_COLUMNS,
    SERIES_KEYS,
    TRADE,
)
from afterbell.scratch import checkpoint
from afterbell.settings import DEFAULT_EARLIER_DATE
from afterbell.sources.staging import filter_identifiable_events
from afterbell.sources.tables import read_staged_table, read_ticks

# Maps each report version's column prefix to the filter that selects its trades.
_HISTORY_CONDITIONS = {"old_": "is_stored", "new_": "is_merged"}


def _union_trade_histories(stored_trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the stored and changed trades, flagging whether each is in the table before and after the merge."""
    replaced_keys = broadcast_if_small(
        changes.selectExpr(*EVENT_KEY, "true AS is_replaced").distinct()
    )
    flagged_trades = stored_trades.join(replaced_keys, EVENT_KEY, "left").selectExpr(
        *stored_trades.columns, "true AS is_stored", "is_replaced IS NULL AS is_merged"
    )
    return flagged_trades.unionByName(
        changes.selectExpr("*", "false AS is_stored", "true AS is_merged")
    )


def _find_affected_series(
    trades: DataFrame, changes: DataFrame, earlier_date: date
) -> DataFrame:
    """Return the reported series that have changes, with their old and new base prices and earliest change time."""
    old_prices, new_prices = (
        get_base_prices(trades.filter(condition), earlier_date)
        for condition in _HISTORY_CONDITIONS.values()
    )
    return (
        changes.groupBy(*SERIES_KEYS)
        .agg(F.min("event_tm").alias("first_change_tm"))
        .join(
            new_prices.selectExpr(*SERIES_KEYS, "base_pr AS new_base_pr"), SERIES_KEYS
        )
        .join(
            old_prices.selectExpr(
                *SERIES_KEYS, "base_pr AS old_base_pr", "true AS in_old"
            ),
            SERIES_KEYS,
            "left",
        )
    )


def compute_restated_rows(
    stored_trades: DataFrame,
    quotes: DataFrame,
    incoming_trades: DataFrame,
    earlier_date: date,
) -> DataFrame:
    """Return the report rows added or changed by merging `incoming_trades` into `stored_trades`.

    Each row has both old and new values. Neither report is built in full: only quotes that a change can affect are
    as-of joined to the old and new trade histories, in a single pass, which avoids joining the two reports.
    """
    changes = checkpoint(get_accepted_versions(stored_trades, incoming_trades))
    trades = checkpoint(_union_trade_histories(stored_trades, changes))
    affected_series = LookupTable(
        _find_affected_series(trades, changes, earlier_date), SERIES_KEYS
    )
    is_affected = "event_tm >= first_change_tm OR in_old IS NULL OR NOT old_base_pr <=> new_base_pr"
    candidate_quotes = (
        affected_series.join(quotes).filter(is_affected).selectExpr(*QUOTE_COLUMNS)
    )

    slicer = HotKeySlicer.fit(SERIES_KEYS, "event_tm", stored_trades, changes, quotes)
    enriched_quotes = with_last_trade_per_history(
        candidate_quotes,
        affected_series.join(trades, "left_semi"),
        _HISTORY_CONDITIONS,
        slicer,
    )
    movements = {
        f"{prefix}{name}": movement
        for prefix in _HISTORY_CONDITIONS
        for name, movement in price_changes_from(f"{prefix}base_pr").items()
    }
    is_unchanged = " AND ".join(
        f"old_{name} <=> new_{name}" for name in REPORT_VALUE_COLUMNS
    )
    value_pairs = [
        (f"IF(in_old, old_{name}, NULL) AS old_{name}", f"new_{name}")
        for name in REPORT_VALUE_COLUMNS
    ]
    return (
        affected_series.join(enriched_quotes, like=quotes)
        .withColumns(movements)
        .filter(f"in_old IS NULL OR NOT ({is_unchanged})")
        .selectExpr(
            *QUOTE_COLUMNS,
            "IF(in_old, 'changed', 'added') AS change_type",
            *chain(*value_pairs),
        )
    )


def report_restatement(
    spark: SparkSession, data_dir: str, earlier_date: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Return the report rows that the staged trades would add or change."""
    incoming_trades = filter_identifiable_events(
        read_staged_table(spark, data_dir), TRADE
    )
    return compute_restated_rows(
        *read_ticks(spark, data_dir), incoming_trades, earlier_date
    )
