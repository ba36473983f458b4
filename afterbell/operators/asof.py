"""As-of joins: match each row with the most recent row of another table.

Both tables are unioned into one timeline and the match is forward-filled, so the cost is linear.
A range join would pair each row with every earlier row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import ContextProvider, SlicedWindow, last_non_null
from afterbell.operators.unions import union_all

_SIDE = "_side"
# SQL predicate that is true for a timeline's fact rows and false for its probe rows.
IS_FACT = f"{_SIDE} != 0"


class AsOfTimeline:
    """The union of an as-of join's left side (`probe_df`) and right side (`fact_df`), ordered by time per key.

    `order_by` is the sort order of the fact rows and starts with the time column. A fact row sorts before a probe
    row with the same timestamp, unless `strict` is set. With `distinct`, identical probe rows are deduplicated.
    The inputs are unioned by name, so columns with the same name must have the same type.
    """

    def __init__(
        self,
        probe_df: DataFrame,
        fact_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slicer: HotKeySlicer | None = None,
        *,
        strict: bool = False,
        distinct: bool = False,
    ):
        slicer = slicer or HotKeySlicer.fit(keys, order_by[0], probe_df, fact_df)
        # Duplicates sort adjacently, so deduplicating in the window saves a shuffle, unless a hot timestamp splits
        # them across slices.
        self._skips_copies = distinct and not slicer.crowded
        if distinct and slicer.crowded:
            probe_df = probe_df.distinct()
        union_df = union_all(
            [
                probe_df.withColumn(_SIDE, lit(0)),
                fact_df.withColumn(_SIDE, lit(1 if strict else -1)),
            ]
        )
        tie_breakers = (
            [*order_by, *probe_df.columns] if self._skips_copies else order_by
        )
        sort_columns = [
            name
            for name in dict.fromkeys([order_by[0], _SIDE, *tie_breakers])
            if name not in keys
        ]
        self.window = SlicedWindow(union_df, keys, sort_columns, slicer)
        self._probe_columns = probe_df.columns

    def answer(
        self, columns: Mapping[str, Column], *context_providers: ContextProvider
    ) -> DataFrame:
        """Return the probe rows with `columns` added, each a window expression over `self.window`."""
        is_output_row = col(_SIDE) == 0
        if self._skips_copies:
            is_output_row &= self.window.ties_before == 0
        windowed_df = self.window.evaluate(
            {**columns, "_wanted": is_output_row}, *context_providers
        )
        return windowed_df.filter("_wanted").selectExpr(*self._probe_columns, *columns)


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    slicer: HotKeySlicer | None = None,
    *,
    strict: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Add to each left row the `values` of the last right row, by `order_by`, at or before its timestamp.

    All values come from the same right row, and are null if there is no match. See `AsOfTimeline` for the options.
    """
    timeline = AsOfTimeline(
        left_df, right_df, keys, order_by, slicer, strict=strict, distinct=distinct
    )
    right_values = when(
        expr(IS_FACT), struct(*[value.alias(name) for name, value in values.items()])
    )
    latest_match = last_non_null(right_values).over(timeline.window.so_far)
    joined_df = timeline.answer(
        {"_match": latest_match}, timeline.window.rows_before(where=IS_FACT)
    )
    return joined_df.selectExpr(*left_df.columns, "_match.*")
