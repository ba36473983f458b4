"""Row numbers and exact percentiles without shuffling a whole group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from afterbell.operators.slices import SlicedWindow
from afterbell.scratch import checkpoint

# `monotonically_increasing_id` stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort `df` by `order_by` and prepend a 1-based global row number as `output_col`.

    Each range partition numbers its own rows, offset by the row counts of the preceding partitions. The checkpoint
    keeps the partitioning stable between counting the rows and reading them.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=1,
        )
    )
    # Pass a single JSON string literal, because a list would be sent to Spark element by element.
    partition_offset = get(from_json(lit(str(offsets)), "array<bigint>"), partition_id)
    return sorted_df.select(
        (partition_offset + col("_id") % (1 << _ROW_OFFSET_BITS)).alias(output_col),
        *df.columns,
    )


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count `rows_so_far` and the group total `row_count` to a frequency table.

    `counts_df` has one `count` per group and distinct `value_col`, and is checkpointed so it is computed only once.
    Aggregate the result with `value_at_rank` to get exact percentiles.
    """
    window = SlicedWindow(checkpoint(counts_df), keys, [value_col])
    full_frame = window.spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "rows_so_far": F.sum("count").over(window.so_far),
        "row_count": F.sum("count").over(full_frame),
    }
    return window.evaluate(
        columns,
        window.aggregate_before(count=F.sum),
        window.aggregate_after(count=F.sum),
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate over `with_cumulative_counts` output that selects the value at a 1-based ascending `rank`."""
    return F.min(when(col("rows_so_far") >= rank, col(value_col)))


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of a non-null column per group, averaging the two middle values for even counts."""
    lower, upper = (
        value_at_rank(value_col, expr(f"(row_count + {offset}) div 2"))
        for offset in (1, 2)
    )
    counts_df = with_cumulative_counts(
        df.groupBy(*keys, value_col).count(), keys, value_col
    )
    return counts_df.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
