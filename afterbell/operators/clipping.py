"""Sigma clipping: iteratively remove each group's outliers until none remain.

Values are first aggregated into a frequency table. The retained values of a group are always a contiguous range
of its distinct values. Low-cardinality groups are collected into an array and clipped to convergence within one
row. High-cardinality groups stay distributed and need one aggregation per pass.

Both paths summarize the retained values in a struct named `state`:

    low, high       minimum and maximum retained value
    size            number of retained values
    centre          a reference value within that range
    total, squares  sum and sum of squares of the offsets from `centre`
    passes          number of passes that removed at least one value
"""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from afterbell.operators.joins import broadcast_if_small
from afterbell.operators.unions import union_all
from afterbell.scratch import checkpoint

MAX_ARRAY_SIZE = 10_000
SIGMA_THRESHOLD = 3

# Offsets are exact decimal differences, so identical values have zero variance and rounding error stays far below
# this tolerance.
_ROUNDING_TOLERANCE = 1e-12


def _within_limit_sql(value_sql: str) -> str:
    """Build a SQL predicate: the value is within `SIGMA_THRESHOLD` sample standard deviations of the `state` mean."""
    mean_offset = "state.total / state.size"
    distance = (
        f"pow(double({value_sql} - state.centre) - {mean_offset}, 2) * (state.size - 1)"
    )
    limit = f"(state.squares - state.total * {mean_offset}) * {SIGMA_THRESHOLD**2 * (1 + _ROUNDING_TOLERANCE)}D"
    return f"(state.low = state.high OR {distance} <= {limit})"


def _is_retained_sql(value_sql: str) -> str:
    """Build a SQL predicate: the value is retained by the next clipping pass over `state`."""
    return f"{value_sql} >= state.low AND {value_sql} <= state.high AND {_within_limit_sql(value_sql)}"


_IS_CONVERGED = (
    f"({_within_limit_sql('state.low')} AND {_within_limit_sql('state.high')})"
)


def _clip_with_arrays(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's final `state` from an array of its distinct values."""

    def state_sql(entries_sql: str, passes_sql: str) -> str:
        centre = "kept[size(kept) div 2].value"
        offset = f"double(entry.value - {centre})"
        return f"""transform(array({entries_sql}), kept -> struct(
            kept[0].value AS low,
            element_at(kept, -1).value AS high,
            aggregate(kept, 0L, (sum, entry) -> sum + entry.count) AS size,
            {centre} AS centre,
            aggregate(kept, 0D, (sum, entry) -> sum + entry.count * {offset}) AS total,
            aggregate(kept, 0D, (sum, entry) -> sum + entry.count * pow({offset}, 2)) AS squares,
            {passes_sql} AS passes))[0]"""

    next_state = state_sql(
        f"filter(entries, entry -> {_is_retained_sql('entry.value')})",
        "state.passes + 1",
    )
    # Each pass removes at least one distinct value, so one iteration per array element guarantees convergence.
    final_state = f"aggregate(entries, {state_sql('entries', '0')}, (state, step) -> IF({_IS_CONVERGED}, state, {next_state}))"
    return (
        counts_df.groupBy(*keys)
        .agg(
            expr("sum(count) AS row_count"),
            expr("sort_array(collect_list(struct(value, count))) AS entries"),
        )
        .selectExpr(*keys, "row_count", f"{final_state} AS state")
    )


def _clip_iteratively(counts_df: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the final `state` of the groups that converge in each pass. `counts_df` must have an initial `centre`."""
    retained_df = counts_df = checkpoint(counts_df)
    mean_sql = f"CAST(state.centre + state.total / state.size AS {counts_df.schema['value'].dataType.simpleString()})"
    for num_passes in itertools.count():
        state_sql = f"""struct(
            min(value) AS low,
            max(value) AS high,
            sum(count) AS size,
            centre,
            sum(count * double(value - centre)) AS total,
            sum(count * pow(double(value - centre), 2)) AS squares,
            {num_passes} AS passes) AS state"""
        states_df = checkpoint(
            retained_df.groupBy(*keys, "centre").agg(expr(state_sql)).drop("centre")
        )
        yield states_df.filter(_IS_CONVERGED)
        unconverged_df = states_df.filter(f"NOT {_IS_CONVERGED}")
        if unconverged_df.isEmpty():
            return
        inliers_df = counts_df.join(
            broadcast_if_small(unconverged_df), list(keys)
        ).filter(_is_retained_sql("value"))
        retained_df = inliers_df.withColumn("centre", expr(mean_sql))


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_array_size: int = MAX_ARRAY_SIZE,
) -> DataFrame:
    """Iteratively remove values more than three sample standard deviations from their group's mean.

    `value_col` must be a decimal column. Returns one row per group with `kept_count`, `removed_count`, the number
    of `passes` that removed values, and the `mean`, `low` and `high` of the retained values.
    """
    counts_df = checkpoint(df.groupBy(*keys, col(value_col).alias("value")).count())
    large_groups_df = broadcast_if_small(
        counts_df.groupBy(*keys)
        .agg(
            expr("sum(count) AS row_count"),
            expr("max_by(value, count) AS centre"),
            expr("count(*) AS width"),
        )
        .filter(f"width > {max_array_size}")
    )
    state_dfs = [
        _clip_with_arrays(
            counts_df.join(large_groups_df, list(keys), "left_anti"), keys
        )
    ]
    if not large_groups_df.isEmpty():
        state_dfs += _clip_iteratively(
            counts_df.join(large_groups_df, list(keys)), [*keys, "row_count"]
        )
    return union_all(state_dfs).selectExpr(
        *keys,
        "state.size AS kept_count",
        "row_count - state.size AS removed_count",
        "state.passes",
        "state.centre + state.total / state.size AS mean",
        "state.low",
        "state.high",
    )
