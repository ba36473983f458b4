"""Append-only streaming tables, where the cost of a write depends on the micro-batch size, not the partition size.

A correction may arrive weeks late, so no watermark can bound the state. Instead each micro-batch appends its own rows,
which are merged with earlier ones on read. A day partition is compacted once it has accumulated many batches.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import DateType, LongType, StructField, StructType

from afterbell.functions.times import time_bucket_index, slot_start
from afterbell.sources.dated_table import DatePartitionedTable
from afterbell.sources.files import StoragePath, parse_partition_values
from afterbell.sources.tables import create_empty_df

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
# Compact a day partition once it has MIN_ADDITIONS batches that make up at least a quarter of its bytes, which limits
# write amplification. At MAX_ADDITIONS batches, compact it regardless of their size.
MIN_ADDITIONS, MAX_ADDITIONS = 16, 256

_MAX_RANGES = 32
_PAGE_ROWS = 2_000

MergeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MinuteRanges:
    """A small set of half-open minute index ranges, used as a filter that can be pushed down to Parquet's page index."""

    ranges: Sequence[tuple[int, int]]

    @classmethod
    def covering(cls, ranges: Iterable[tuple[int, int]]) -> Self:
        """Merge `ranges` into at most `_MAX_RANGES` ranges, preserving only the widest gaps."""
        if not (ranges := sorted(ranges)):
            return cls([])
        (min_start, max_end), gaps = ranges[0], []
        for start, end in ranges:
            if start > max_end:
                gaps.append((max_end, start))
            max_end = max(max_end, end)
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        bounds = [
            min_start,
            *sorted(bound for gap in widest_gaps for bound in gap),
            max_end,
        ]
        return cls(list(zip(bounds[::2], bounds[1::2], strict=True)))

    @classmethod
    def of(
        cls,
        df: DataFrame,
        start_col: str = "event_tm",
        end_col: str = "event_tm",
        margin: int = 0,
    ) -> Self:
        """Build ranges covering `start_col` to `end_col` of every row, padded by `margin` minutes on both sides."""
        start, end = (
            time_bucket_index(col(name), MINUTE) for name in (start_col, end_col)
        )
        return cls.covering(
            df.groupBy(start - margin).agg(F.max(end + 1 + margin)).collect()
        )

    def widened(self, width: timedelta) -> Self:
        """Return these ranges rounded outwards to whole time buckets of `width`."""
        step = width // MINUTE
        return self.covering(
            (start - start % step, end + -end % step) for start, end in self.ranges
        )

    def hold(self) -> Column:
        """Return a predicate that is true when the row's `minute` falls within any of the ranges."""
        return reduce(
            or_,
            (col("minute").between(start, end - 1) for start, end in self.ranges),
            lit(False),
        )


def make_latest_by_key_merge(*key_cols: str) -> MergeFn:
    """Return a merge function that keeps the row from the latest micro-batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in key_cols))
        return (
            df.groupBy(*key_cols)
            .agg(max_by(values, "batch_id").alias("newest"))
            .select(*key_cols, "newest.*")
        )

    return merge


@dataclass(frozen=True)
class BatchLog:
    """A merge-on-read table stored as `<path>/day=<date>/batch=<id>/`, with added `minute` and `batch_id` columns.

    Rows are sorted by the minute of `time`, and partitioned by its `period` bucket or by `date_column` if set.
    `merge` reduces rows to an equivalent smaller set, and must be safe to reapply to partially merged results.
    A retried micro-batch overwrites its own partitions.
    Set `adds_merged` only if `merge` is a no-op on the rows of any single micro-batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFn = lambda df: df
    time: str = "event_tm"
    period: timedelta = DAY
    date_column: str | None = None
    adds_merged: bool = False

    @property
    def _file_schema(self) -> StructType:
        return StructType(
            [
                *self.schema,
                *(StructField(name, LongType()) for name in ("minute", "batch_id")),
            ]
        )

    @property
    def _table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path, self._file_schema.add("day", DateType()), "day"
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return its rows, read back from storage."""
        self._table.recover()
        if days_to_compact := [
            day for day in self._days_of(batch_id - 1) if self._is_crowded(day)
        ]:
            self._compact(days_to_compact, batch_id - 1)
        output_df = self._arrange(df, batch_id).withColumn("batch", col("batch_id"))
        options = {
            "partitionOverwriteMode": "dynamic",
            "parquet.page.row.count.limit": _PAGE_ROWS,
        }
        writer = output_df.sortWithinPartitions("day", "batch", "minute").write.options(
            **options
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=["day", "batch"])
        return self._read(
            [
                f"{self.path}/day={day}/batch={batch_id}"
                for day in self._days_of(batch_id)
            ]
        )

    def read(self) -> DataFrame:
        """Return the merged rows of all micro-batches so far. With `adds_merged`, already merged days skip the shuffle."""
        premerged_paths = self._sole_additions() if self.adds_merged else {}
        merged_df = self.merge(self.entries(without=premerged_paths)).select(
            *self.schema.names
        )
        return (
            merged_df.union(
                self._read(list(premerged_paths.values())).select(*self.schema.names)
            )
            if premerged_paths
            else merged_df
        )

    def entries(
        self, within: MinuteRanges | None = None, without: Collection[date] = ()
    ) -> DataFrame:
        """Return the unmerged rows, excluding the days in `without`. Partitions and pages outside `within` are pruned."""
        paths_by_day = {
            day: path
            for day, path in self._table.folders().items()
            if day not in without
        }
        if within is None:
            return self._read(list(paths_by_day.values()))
        day_ranges = [
            (start // (DAY // MINUTE), end // (DAY // MINUTE))
            for start, end in within.widened(self.period).ranges
        ]
        matching_paths = [
            paths_by_day[day]
            for day in paths_by_day
            if any(start < day.toordinal() <= end for start, end in day_ranges)
        ]
        return self._read(
            list(paths_by_day.values()) if self.date_column else matching_paths
        ).filter(within.hold())

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _arrange(self, df: DataFrame, batch_id: int) -> DataFrame:
        time_col = col(self.time)
        day = (
            col(self.date_column)
            if self.date_column
            else slot_start(time_col, self.period).cast("date")
        )
        metadata_cols = {
            "minute": time_bucket_index(time_col, MINUTE),
            "batch_id": lit(batch_id).cast("long"),
            "day": day,
        }
        return (
            df.select(*self.schema.names)
            .withColumns(metadata_cols)
            .hint("rebalance", "day")
        )

    def _days_of(self, batch_id: int) -> list[date]:
        batch_dirs = StoragePath(self.spark, self.path).glob(f"day=*/batch={batch_id}")
        return [
            date.fromisoformat(parse_partition_values(batch_dir)[0])
            for batch_dir in batch_dirs
        ]

    def _sole_additions(self) -> dict[date, str]:
        """Map each day that consists of a single batch or a single compacted file to that path.

        Reading that exact path prevents a batch written concurrently by a running stream from being returned unmerged.
        """
        day_dirs = {
            day: StoragePath(self.spark, path)
            for day, path in self._table.folders().items()
        }
        names_by_day = {
            day: day_dir.glob("{batch=*,*.parquet}")
            for day, day_dir in day_dirs.items()
        }
        return {
            day: f"{day_dirs[day].uri}/{names[0]}"
            for day, names in names_by_day.items()
            if len(names) == 1
        }

    def _is_crowded(self, day: date) -> bool:
        day_dir = StoragePath(self.spark, f"{self.path}/day={day}")
        batch_count = len(day_dir.glob("batch=*"))
        if not MIN_ADDITIONS <= batch_count < MAX_ADDITIONS:
            return batch_count >= MAX_ADDITIONS
        return 3 * day_dir.size("batch=*/*.parquet") >= day_dir.size("*.parquet")

    def _compact(self, days: list[date], last_batch_id: int) -> None:
        """Compact `days` up to `last_batch_id`. Later batches are dropped: they are uncommitted and will be rewritten."""
        committed_df = self._read([f"{self.path}/day={day}" for day in days]).filter(
            col("batch_id") <= last_batch_id
        )
        merged_df = self._arrange(self.merge(committed_df), last_batch_id)
        self._table.rewrite(
            merged_df.sortWithinPartitions("day", "minute"), arranged=True
        )
