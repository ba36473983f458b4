"""Unions of DataFrames with different schemas."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from afterbell.schemas import QUOTE, TRADE


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_trades_and_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union trades and quotes, adding a leading `rec_type` discriminator column."""
    dfs_by_type = {TRADE: trades, QUOTE: quotes}
    return union_all(
        df.selectExpr(f"'{record_type}' AS rec_type", "*")
        for record_type, df in dfs_by_type.items()
    )


def record_type_counts(type_col: str = "rec_type") -> list[Column]:
    """Return the `trade_count` and `quote_count` aggregates, based on the record type in `type_col`."""
    aliases = {TRADE: "trade_count", QUOTE: "quote_count"}
    return [
        expr(f"count_if({type_col} = '{record_type}') AS {alias}")
        for record_type, alias in aliases.items()
    ]
