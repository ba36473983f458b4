"""Exact decimal price arithmetic and validity checks for trade and quote prices."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, max_by, min_by, struct

from afterbell.schemas import AVERAGE_PRICE, PRICE


def is_priced_trade() -> Column:
    """Check that the trade price is positive."""
    return expr("trade_pr > 0")


def is_usable_quote() -> Column:
    """Check that the bid and ask prices are positive and the quote is not crossed."""
    return expr("bid_pr > 0 AND bid_pr <= ask_pr")


def has_depth() -> Column:
    """Check that the bid and ask sizes are both positive."""
    return expr("bid_size > 0 AND ask_size > 0")


def midpoint(first: Column, second: Column) -> Column:
    """Return the exact mean of two prices, or null if either is null."""
    return ((first + second) * expr("0.5")).cast(AVERAGE_PRICE)


def mean_ignore_nulls(first: Column, second: Column) -> Column:
    """Return the exact mean of two prices, ignoring nulls."""
    return coalesce(midpoint(first, second), first, second).cast(AVERAGE_PRICE)


def twice_mid() -> Column:
    """Return bid plus ask, which sorts and compares like the mid price without needing an extra decimal place."""
    return expr("bid_pr + ask_pr")


def spread() -> Column:
    """Return the bid-ask spread (ask minus bid)."""
    return expr("ask_pr - bid_pr")


def depth() -> Column:
    """Return bid size plus ask size as a BIGINT, since the sum can overflow 32 bits."""
    return expr("CAST(bid_size AS BIGINT) + ask_size")


def price_changes_from(base_price_col: str) -> dict[str, Column]:
    """Return the bid and ask price changes relative to `base_price_col`, keyed by output column name."""
    return {
        f"{side}_movement": col(side) - col(base_price_col)
        for side in ("bid_pr", "ask_pr")
    }


def first_by(value: Column, order_by: Sequence[str | Column]) -> Column:
    """Aggregate function: return `value` from the group's first row by `order_by`, even if it is null."""
    return min_by(value, struct(*order_by))


def last_by(value: Column, order_by: Sequence[str | Column]) -> Column:
    """Aggregate function: return `value` from the group's last row by `order_by`, even if it is null."""
    return max_by(value, struct(*order_by))


def ratio_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that order ratios of positive prices exactly.

    Two such ratios may first differ at the 34th decimal place, beyond the precision of a single decimal division.
    This uses two-step long division: the quotient to 14 decimal places, then the remainder over the denominator.
    """
    scaled = (numerator * expr(f"1E{PRICE.scale}BD")).cast(
        f"decimal({PRICE.precision},0)"
    )
    remainder = (scaled % denominator).cast(PRICE)
    return [(scaled - remainder) / denominator, remainder / denominator]
