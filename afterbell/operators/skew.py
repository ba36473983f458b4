"""Skew handling: detect hot keys, which are too large for one task, and compute their split points.

Detection is based on a sample, which only affects how work is distributed, never the result. A caller that already
has row counts can pass `counts`, a small table with a `ROW_COUNT` for each group of rows, to avoid a scan.
"""

import json
import math
from bisect import bisect
from collections import Counter
from collections.abc import Collection, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, TimestampNTZType

from afterbell.functions.times import epoch_micros
from afterbell.operators.unions import union_all
from afterbell.scratch import checkpoint

ROWS_PER_SLICE_SETTING = "spark.afterbell.rowsPerSlice"
SLICE = "_slice"
ROW_COUNT = "row_count"

# The slice size defaults to an eighth of a shuffle partition, with a minimum so that splitting does not cost more
# than it saves. A key is hot once it exceeds four slices.
_SLICES_PER_PARTITION = 8
_MIN_ROWS_PER_SLICE = 100_000
_HOT_KEY_THRESHOLD_SLICES = 4
# Together these cap the sample at about a million pairs of numbers, regardless of input size.
_MAX_SLICES = 50_000
_SAMPLE_ROWS_PER_SLICE = 20
# Within that cap, pre-aggregated counts are sampled more densely, so their coarser grain does not unbalance the ranges.
_SAMPLE_ROWS_PER_COUNTED_RANGE = 500


@dataclass(frozen=True)
class _Sample:
    """A collected sample in which `per_slice` rows represent one slice of the input."""

    rows: Sequence[Row] = ()
    per_slice: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *columns: Column,
        total: int | None = None,
        largest: int | None = None,
    ) -> Self:
        """Sample the numeric `columns` of `df`. The sample is empty if `df` or its `largest` key is too small to be hot."""
        conf = df.sparkSession.conf
        total = df.count() if total is None else total
        default_slice_size = total // (
            _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
        )
        target_slice_size = int(
            conf.get(ROWS_PER_SLICE_SETTING, None)
            or max(default_slice_size, _MIN_ROWS_PER_SLICE)
        )
        slice_size = max(target_slice_size, total // _MAX_SLICES, 1)
        if (largest or total) <= _HOT_KEY_THRESHOLD_SLICES * slice_size:
            return cls()
        per_slice = min(_SAMPLE_ROWS_PER_SLICE, slice_size)
        return cls(
            df.sample(per_slice / slice_size, seed=0).select(*columns).collect(),
            per_slice,
        )

    def hot[Value: Hashable](self, values: Iterable[Value]) -> set[Value]:
        """Return the sampled `values` whose frequency exceeds the hot key threshold."""
        return {
            value
            for value, count in Counter(values).items()
            if count > _HOT_KEY_THRESHOLD_SLICES * self.per_slice
        }


def _get_total_and_max(counts: DataFrame) -> tuple[int, int]:
    total, largest = counts.agg(F.sum(ROW_COUNT), F.max(ROW_COUNT)).first()
    return total or 0, largest or 0


def _collection_literal(value: object, schema: str | ArrayType) -> Column:
    """Build a single literal from a list or dictionary; `lit` would send it to Spark element by element."""
    return from_json(lit(json.dumps(value)), schema)


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return expr(f"hash({', '.join(keys)}) IN ({', '.join(map(str, sorted(hashes)))})")


def hot_key_filter(
    df: DataFrame,
    keys: Sequence[str],
    total: int | None = None,
    largest: int | None = None,
) -> Column | None:
    """Return a predicate matching the hot values of `keys` (at most 12,500), or None if there are none.

    Keys are matched by hash, so rare false positives are possible. Passing `total` skips the row count, and a low
    enough upper bound on the row count of the `largest` key skips sampling.
    """
    sample = _Sample.of(df, F.hash(*keys), total=total, largest=largest)
    hot_hashes = sample.hot(key_hash for (key_hash,) in sample.rows)
    return _key_hash_in(keys, hot_hashes) if hot_hashes else None


def has_hot_key(
    df: DataFrame,
    keys: Sequence[str],
    total: int | None = None,
    largest: int | None = None,
) -> bool:
    """Return whether any value of `keys` has too many rows for one task."""
    return hot_key_filter(df, keys, total, largest) is not None


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` for a chain of aggregations whose grouping keys all include `keys`.

    Normally the whole chain reuses one shuffle by `keys`. If a key is hot, `df` is returned unchanged, so each
    aggregation does a partial aggregation before its own shuffle.
    """
    return df if has_hot_key(df, keys) else df.repartition(*keys)


def repartition_by_sampled_ranges(
    df: DataFrame,
    sample_source: DataFrame,
    key: Column,
    counts: DataFrame | None = None,
) -> DataFrame | None:
    """Range-partition `df` by the struct `key`, with bounds sampled from `sample_source`, a cheap scan of its rows.

    Spark's built-in range partitioning computes `df` a second time to sample it. Returns None if the input is small
    enough for that cost to be negligible, or if a single key value fills a whole range.

    `counts` has one row per run of adjacent keys in `sample_source`, with the columns of the run's first key. It is
    sampled instead of `sample_source`, unless a run is larger than a twentieth of a range.
    """
    conf = df.sparkSession.conf
    total, longest_run = (
        (sample_source.count(), None) if counts is None else _get_total_and_max(counts)
    )
    if total <= int(conf.get(ROWS_PER_SLICE_SETTING, None) or _MIN_ROWS_PER_SLICE):
        return None
    num_partitions = min(int(conf.get("spark.sql.shuffle.partitions")), _MAX_SLICES)
    samples_per_range = _SAMPLE_ROWS_PER_SLICE
    if longest_run and longest_run * samples_per_range * num_partitions <= total:
        samples_per_range = min(
            _SAMPLE_ROWS_PER_COUNTED_RANGE,
            samples_per_range * _MAX_SLICES // num_partitions,
        )
        num_copies = (
            col(ROW_COUNT) * (samples_per_range * num_partitions / total) + rand(seed=0)
        ).cast("int")
        sampled_keys = counts.select(
            explode(array_repeat(key, num_copies)).alias("key")
        )
    else:
        sampled_keys = sample_source.sample(
            min(samples_per_range * num_partitions / total, 1.0), seed=0
        ).select(key.alias("key"))
    is_bound_sql = f"(key, index) -> (index + 1) % {samples_per_range} = 0"
    (bounds_json,) = sampled_keys.selectExpr(
        f"to_json(filter(sort_array(collect_list(key)), {is_bound_sql}))"
    ).first()
    bounds = json.loads(bounds_json)
    if any(lower == upper for lower, upper in pairwise(bounds)):
        return None
    bounds_array = _collection_literal(
        bounds, ArrayType(sampled_keys.schema["key"].dataType)
    )
    ranged_df = df.withColumns({"_key": key, "_range": lit(0)})
    row_key = col("_key")
    range_id = col("_range")
    for bit in reversed(range(len(bounds).bit_length())):
        candidate_id = range_id + (1 << bit)
        ranged_df = ranged_df.withColumn(
            "_range",
            when(
                row_key >= get(bounds_array, candidate_id - 1), candidate_id
            ).otherwise(range_id),
        )
    return (
        ranged_df.drop("_key").repartitionById(len(bounds) + 1, "_range").drop("_range")
    )


def _axis_as_double(df: DataFrame, axis: str) -> Column:
    """Cast the `axis` column to double. Rounding may make close values equal, but never reorders them."""
    is_timestamp = isinstance(df.schema[axis].dataType, TimestampNTZType)
    return (epoch_micros(col(axis)) if is_timestamp else col(axis)).cast("double")


def _with_bucket(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence[float]
) -> DataFrame:
    """Add `output_col`, the number of ascending `bounds` at or below `value`, using binary search."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_value", outputCol="_bucket"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", value))
    return bucketed_df.selectExpr(*df.columns, f"int(_bucket) AS {output_col}")


@dataclass(frozen=True)
class HotKeySlicer:
    """Splits the hot values of `keys` into slices along `axis`, a non-null timestamp or numeric column.

    Keys are identified by hash. A collision is harmless: it only splits a key unnecessarily.
    """

    keys: tuple[str, ...]
    axis: str
    # Ascending split points by hot key hash. An axis value with several slices' worth of rows appears several times.
    cuts: Mapping[int, Sequence[float]] = field(default_factory=dict)
    # Hot points: (key hash, axis value) pairs that are hot on their own, so no split on the axis can divide them.
    crowded: Collection[tuple[int, float]] = ()

    @classmethod
    def fit(
        cls,
        keys: Sequence[str],
        axis: str,
        *dfs: DataFrame,
        counts: DataFrame | None = None,
    ) -> Self:
        """Find the hot keys in the union of `dfs` and use each key's `axis` quantiles as its split points.

        The inputs are counted and sampled eagerly, so they should be cheap to compute: scans without a shuffle.
        Given their `counts`, grouped by `keys` or a finer grain, they are read once, and only if a key is hot.
        """
        total = largest = None
        if counts is not None:
            total, largest = _get_total_and_max(
                counts.groupBy(*keys).agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
            )
        points_df = union_all(df.selectExpr(*keys, axis) for df in dfs)
        sample = _Sample.of(
            points_df,
            F.hash(*keys),
            _axis_as_double(points_df, axis),
            total=total,
            largest=largest,
        )
        axis_values_by_key = {
            key: [] for key in sample.hot(key for key, _ in sample.rows)
        }
        for key, axis_value in sample.rows:
            if key in axis_values_by_key:
                axis_values_by_key[key].append(axis_value)
        cuts = {
            key: sorted(values)[sample.per_slice :: sample.per_slice]
            for key, values in axis_values_by_key.items()
        }
        return cls(tuple(keys), axis, cuts, crowded=sample.hot(map(tuple, sample.rows)))

    def is_hot(self) -> Column:
        """Return a predicate matching the rows of hot keys."""
        return _key_hash_in(self.keys, self.cuts)

    def assign(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add the `SLICE` id. For a hot key it increases with `order_by` and stays within the key's `slice_range`.

        Any other key forms a single slice whose id is the key's hash, so sorts rarely have to compare key strings.
        """
        if order_by[0] != self.axis:
            raise ValueError(
                f"the order must start with the slicer's axis, {self.axis}"
            )
        if not self.cuts:
            return df.withColumn(SLICE, F.hash(*self.keys))
        sliced_df = self._cut_by_axis(df)
        return (
            self._spread_crowded_points(sliced_df, order_by)
            if self.crowded
            else sliced_df
        )

    def slice_range(self) -> Column:
        """Return the [first, last] slice ids of the row's hot key. The lookup is linear, so use it on few rows."""
        ranges, first_slice = {}, 0
        for key in sorted(self.cuts):
            ranges[key] = (first_slice, first_slice + len(self.cuts[key]))
            first_slice += len(self.cuts[key])
        return _collection_literal(ranges, "map<string, array<int>>")[
            F.hash(*self.keys).cast("string")
        ]

    def _cut_by_axis(self, df: DataFrame) -> DataFrame:
        """Assign slice ids across all hot keys in (hash, axis) order.

        The axis value is first replaced by its rank among all split points, so that the pair fits in one double.
        """
        split_points = sorted({cut for cuts in self.cuts.values() for cut in cuts})
        num_ranks = len(split_points) + 1
        key_hash = F.hash(*self.keys)
        bound_counts = Counter(
            sorted(
                key * num_ranks + bisect(split_points, cut)
                for key in self.cuts
                for cut in self.cuts[key]
            )
        )
        ranked_df = _with_bucket(
            df,
            "_rank",
            when(self.is_hot(), _axis_as_double(df, self.axis)).otherwise(0.0),
            split_points,
        )
        bucketed_df = _with_bucket(
            ranked_df,
            SLICE,
            key_hash.cast("long") * num_ranks + col("_rank"),
            list(bound_counts),
        )
        hot_slice_id = get(
            _collection_literal(
                list(accumulate(bound_counts.values(), initial=0)), "array<int>"
            ),
            SLICE,
        )
        return bucketed_df.withColumn(
            SLICE, when(self.is_hot(), hot_slice_id).otherwise(key_hash)
        ).drop("_rank")

    def _spread_crowded_points(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Split hot points by range-partitioning on the full sort order and a row id.

        This handles even a single tick that was re-sent millions of times. A hot point's rows are redistributed over
        the preceding empty slices between its repeated split points. Only these rows are checkpointed, which keeps
        their ids and ranges stable across task retries.
        """
        cuts = sorted((key, cut) for key in self.cuts for cut in self.cuts[key])
        cut_counts = Counter(cuts)
        hot_points_by_slice = [
            {"point": cut[1], "room": cut_counts[cut]} if cut in self.crowded else None
            for cut in cuts
        ]
        slice_start = get(
            _collection_literal(
                [None, *hot_points_by_slice], "array<struct<point double, room long>>"
            ),
            SLICE,
        )
        is_hot_point = self.is_hot() & slice_start["point"].eqNullSafe(
            _axis_as_double(df, self.axis)
        )

        hot_point_df = checkpoint(
            df.filter(is_hot_point).withColumn("_row_id", monotonically_increasing_id())
        )
        ranged_df = hot_point_df.repartitionByRange(
            sum(cut_counts[cut] for cut in self.crowded), SLICE, *order_by, "_row_id"
        )
        ranged_df = checkpoint(ranged_df.withColumn("_part", spark_partition_id()))
        partition_spans = ranged_df.groupBy(SLICE).agg(
            expr("max(_part) AS _last"), expr("max(_part) - min(_part) AS _width")
        )
        slice_offset = (
            (col("_last") - col("_part")) * slice_start["room"] / (col("_width") + 1)
        ).cast("int")
        redistributed_df = ranged_df.join(broadcast(partition_spans), SLICE).withColumn(
            SLICE, col(SLICE) - slice_offset
        )
        return df.filter(~is_hot_point).union(redistributed_df.select(*df.columns))
