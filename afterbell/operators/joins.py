"""Joins that broadcast a lookup table only if its measured size is within the broadcast threshold.

Spark only learns the size of an aggregate after it has started shuffling the other side of the join. Materializing
and measuring the lookup table first avoids that shuffle.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from afterbell.operators.skew import hot_key_filter
from afterbell.scratch import checkpoint

MAX_BROADCAST_SETTING = "spark.afterbell.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
# Estimate row size from its JSON encoding; the field names approximate the hash table overhead.
_SIZE_BYTES_SQL = "sum(octet_length(to_json(struct(*))))"


def _get_max_broadcast_bytes(lookup_df: DataFrame) -> int:
    return int(
        lookup_df.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def _fits_broadcast(lookup_df: DataFrame) -> bool:
    (size_bytes,) = lookup_df.selectExpr(_SIZE_BYTES_SQL).first()
    return (size_bytes or 0) <= _get_max_broadcast_bytes(lookup_df)


def large_date_filter(lookup_df: DataFrame) -> Column:
    """Return a predicate matching the largest trade dates by size, as few as needed for the rest to be broadcast."""
    sizes = dict(lookup_df.groupBy("trade_dt").agg(expr(_SIZE_BYTES_SQL)).collect())
    dates = sorted(sizes, key=sizes.get)
    max_bytes = _get_max_broadcast_bytes(lookup_df)
    large_dates = [
        day
        for day, total in zip(dates, accumulate(map(sizes.get, dates)), strict=True)
        if total > max_bytes
    ]
    return coalesce(
        col("trade_dt").isin([day for day in large_dates if day]),
        lit(None in large_dates),
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it is small enough.

    Larger tables use a sort-merge join. AQE splits skewed keys in that join, unless a downstream aggregation or
    window partitions by the join keys; use `join_lookup` in that case.
    """
    lookup_df = checkpoint(lookup_df)
    return (
        broadcast(lookup_df) if _fits_broadcast(lookup_df) else lookup_df.hint("merge")
    )


class LookupTable:
    """A table that is unique on `keys`, checkpointed and measured once for reuse across joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = checkpoint(rows)
        self._keys = list(keys)
        self._is_small = _fits_broadcast(self.rows)

    def join(
        self, rows: DataFrame, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Join `rows`, which may be skewed on the join keys, with this table.

        If the table is too large to broadcast, only its hot-key rows are broadcast and the rest use a sort-merge join.
        Hot keys are sampled from `like`, a cheap scan upstream of `rows`, or from `rows` if it is not given.
        """
        if self._is_small:
            return rows.join(broadcast(self.rows), self._keys, how)
        is_hot = hot_key_filter(rows if like is None else like, self._keys)
        if is_hot is None:
            return rows.join(self.rows.hint("merge"), self._keys, how)
        hot_joined_df = rows.filter(is_hot).join(
            broadcast(self.rows.filter(is_hot)), self._keys, how
        )
        return hot_joined_df.union(
            rows.filter(~is_hot).join(self.rows.hint("merge"), self._keys, how)
        )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` with a single-use lookup table. See `LookupTable.join`."""
    return LookupTable(lookup_df, keys).join(rows, how, like)
