"""Skew-resistant ordered windows over series of any length.

`Window.partitionBy(series)` processes a series' entire history in one task, and one symbol can account for a third
of all ticks. This module splits hot series into time slices and evaluates windows per series and slice. The state a
slice needs from other slices (the previous trade, a running total) is reduced before the shuffle to a few context
rows, which are added at the slice boundaries. Standard window functions then return exactly the same result as
the unsliced window. Series that are not hot are not split and need no context rows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    last,
    lead,
    lit,
    rank,
    row_number,
    sequence,
)

from afterbell.operators.skew import SLICE, HotKeySlicer
from afterbell.operators.unions import union_all

# Sort order within a slice: context rows from earlier slices, the slice's own rows, context rows from later slices.
_POSITION = "_place"
_BEFORE, _OWN, _AFTER = -1, 0, 1

Aggregate = Callable[[str], Column]
# Builds context rows lazily. Only called if at least one series is split.
ContextProvider = Callable[[], DataFrame]


def lag_non_null(expression: str, offset: int = 1) -> Column:
    """Window function: return the `offset`-th non-null value of a SQL expression before the current row."""
    return expr(f"lag({expression}, {offset}) IGNORE NULLS")


def last_non_null(column: str | Column) -> Column:
    """Window function: return the last non-null value of `column` in the frame."""
    return last(column, ignorenulls=True)


class SlicedWindow:
    """The window `PARTITION BY keys ORDER BY order_by`, evaluated per slice.

    Define window functions over `spec`, or over a cumulative frame such as `so_far`, and pass them to `evaluate`
    with the context providers they need:

        window = SlicedWindow(trades, SERIES_KEYS, TRADE_ORDER)
        high = F.max("trade_pr").over(window.so_far)
        window.evaluate({"all_time_high": high}, window.aggregate_before(trade_pr=F.max))

    If `rows` is expensive to compute, pass a `slicer` fitted on its source tables.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slicer: HotKeySlicer | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._slicer = slicer or HotKeySlicer.fit(keys, order_by[0], rows)
        if not set(self._slicer.keys) <= set(keys):
            raise ValueError(f"the keys must include the slicer's, {self._slicer.keys}")
        self._rows = self._slicer.assign(rows, order_by).withColumn(
            _POSITION, lit(_OWN)
        )
        self.spec = Window.partitionBy(SLICE, *keys).orderBy(_POSITION, *order_by)
        self.so_far = self.spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def until_here(self) -> WindowSpec:
        """The frame of all preceding rows, excluding the current row."""
        return self.spec.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def from_here(self) -> WindowSpec:
        """The frame of the current and all following rows, sorted in reverse because Spark rescans a forward frame."""
        return self.so_far.orderBy(*map(desc, [_POSITION, *self._order]))

    @property
    def ties_before(self) -> Column:
        """The number of preceding rows in the slice that tie with the current row. Ties span slices only at hot points."""
        return row_number().over(self.spec) - rank().over(self.spec)

    def rows_before(
        self, num_rows: int = 1, where: str = "true", per: Sequence[str] = ()
    ) -> ContextProvider:
        """Provide the last `num_rows` rows before the slice that match `where`, grouped by the expressions in `per`."""
        return partial(self._nearest_rows, num_rows, where, per, _BEFORE)

    def rows_after(
        self, num_rows: int = 1, where: str = "true", per: Sequence[str] = ()
    ) -> ContextProvider:
        """Provide the first `num_rows` rows after the slice that match `where`, grouped by the expressions in `per`."""
        return partial(self._nearest_rows, num_rows, where, per, _AFTER)

    def aggregate_before(self, **aggregates: Aggregate) -> ContextProvider:
        """Provide the sum, minimum or maximum of each column over all earlier slices."""
        return partial(self._aggregate, aggregates, _BEFORE)

    def aggregate_after(self, **aggregates: Aggregate) -> ContextProvider:
        """Provide the sum, minimum or maximum of each column over all later slices."""
        return partial(self._aggregate, aggregates, _AFTER)

    def evaluate(
        self, columns: Mapping[str, Column], *context_providers: ContextProvider
    ) -> DataFrame:
        """Return the input rows with the window `columns` added.

        The repartition is explicit so that the window functions' arguments are computed after the single shuffle.
        """
        padded_df = union_all(
            [
                self._rows,
                *(provider() for provider in context_providers if self._slicer.cuts),
            ]
        )
        windowed_df = padded_df.repartition(SLICE, *self._keys).withColumns(
            dict(columns)
        )
        return windowed_df.filter(f"{_POSITION} = {_OWN}").drop(SLICE, _POSITION)

    def _nearest_rows(
        self, num_rows: int, where: str, per: Sequence[str], position: int
    ) -> DataFrame:
        """Replicate each slice's boundary rows into the slices beyond it, until `num_rows` closer rows supersede them."""
        forward_sort, reverse_sort = (asc, desc) if position == _BEFORE else (desc, asc)
        farthest_slice = self._slicer.slice_range()[1 if position == _BEFORE else 0]
        group_keys = [*self._keys, *map(expr, per)]
        boundary_window = Window.partitionBy(SLICE, *group_keys).orderBy(
            *map(reverse_sort, self._order)
        )
        cross_slice_window = Window.partitionBy(*group_keys).orderBy(
            forward_sort(SLICE), desc("_from_edge")
        )
        # Spark also applies a row-number limit on the map side, so only the boundary rows of a slice are shuffled.
        boundary_df = (
            self._rows.filter(self._slicer.is_hot() & expr(where))
            .withColumn("_from_edge", row_number().over(boundary_window))
            .filter(f"_from_edge <= {num_rows}")
        )
        return (
            boundary_df.withColumn(
                "_reach",
                coalesce(
                    lead(SLICE, num_rows).over(cross_slice_window), farthest_slice
                ),
            )
            .filter(f"_reach != {SLICE}")
            .withColumns(
                {
                    SLICE: explode(sequence(col(SLICE) - position, "_reach")),
                    _POSITION: lit(position),
                }
            )
            .drop("_from_edge", "_reach")
        )

    def _aggregate(
        self, aggregates: Mapping[str, Aggregate], position: int
    ) -> DataFrame:
        forward_sort = asc if position == _BEFORE else desc
        cumulative_window = (
            Window.partitionBy(*self._keys)
            .orderBy(forward_sort(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_aggs = [
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        ]
        cumulative_aggs = [
            aggregate(name).over(cumulative_window).alias(name)
            for name, aggregate in aggregates.items()
        ]
        summary_df = (
            self._rows.filter(self._slicer.is_hot())
            .groupBy(SLICE, *self._keys)
            .agg(*slice_aggs)
        )
        return summary_df.select(
            SLICE, *self._keys, lit(position).alias(_POSITION), *cumulative_aggs
        )
