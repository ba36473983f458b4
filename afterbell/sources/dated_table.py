"""Date-partitioned Parquet tables. Concurrent writers to the same table are not supported."""

import dataclasses
import hashlib
from collections import defaultdict
from collections.abc import Collection
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from afterbell.operators.unions import union_all
from afterbell.sources.files import UniqueDirectory, StoragePath, parse_partition_values
from afterbell.sources.tables import create_empty_df

# Spark ignores paths that start with an underscore, so these are hidden from readers of the table.
_PENDING = "_pending"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


def collect_distinct_dates(
    df: DataFrame, column: str | Column = "trade_dt"
) -> list[date]:
    """Collect the distinct non-null dates of `df` in ascending order. The result has at most one value per day."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


@dataclasses.dataclass(frozen=True)
class DatePartitionedTable:
    """A table stored as `<path>/<date_column>=<date>/`.

    Writes shuffle by date to limit the number of files per partition. Pass `arranged=True` for data that is
    already partitioned that way, to skip the shuffle and preserve row order.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = "trade_dt"

    @property
    def _root(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _own_dates(self) -> list[date]:
        partition_dirs = self._root.glob(f"{self.date_column}=[0-9]*")
        return [
            date.fromisoformat(parse_partition_values(partition_dir)[0])
            for partition_dir in partition_dirs
        ]

    def _unpublished(self) -> list[Self]:
        """Return the pending tables that an interrupted rewrite wrote in full but did not publish.

        Readers use their partitions instead of the main table's, which may be only partially replaced.
        """
        ready_dirs = [
            self._root / marker.removesuffix(_READY)
            for marker in self._root.glob(f"{_PENDING}/*/{_READY}")
        ]
        return [
            dataclasses.replace(self, path=ready_dir.uri)
            for ready_dir in ready_dirs
            if not (ready_dir / _PUBLISHED).exists()
        ]

    def _holders(self) -> dict[date, Self]:
        return {
            day: table
            for table in (self, *self._unpublished())
            for day in table._own_dates()
        }

    def is_new(self) -> bool:
        """Return whether the table has no date partitions yet."""
        return (
            not self._root.has_match(f"{self.date_column}=*")
            and not self._unpublished()
        )

    def folders(self) -> dict[date, str]:
        """Return the partition directory for each date, using only the file listing."""
        return {day: table._folder(day) for day, table in self._holders().items()}

    def stored_dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(self._holders())

    def versions(self) -> dict[date, str]:
        """Return a hash of each partition's file names, which changes with every write to that partition."""
        file_names_by_date = defaultdict(list)
        for file_path in sorted(self.read_dates(self.stored_dates()).inputFiles()):
            *_, partition_dir, file_name = file_path.split("/")
            file_names_by_date[
                date.fromisoformat(parse_partition_values(partition_dir)[0])
            ].append(file_name)
        return {
            day: hashlib.sha256("/".join(names).encode()).hexdigest()[:16]
            for day, names in file_names_by_date.items()
        }

    def read(self) -> DataFrame:
        """Read the full table, which must exist."""
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )
        for pending_table in self._unpublished():
            is_replaced = (
                col(self.date_column).isin(pending_table._own_dates()).eqNullSafe(True)
            )
            df = df.filter(~is_replaced).union(pending_table.read())
        return df

    def read_or_empty(self) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read()
            if self._root.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the partitions for `dates` without listing or opening the files of any other partition."""
        paths_by_base = defaultdict(list)
        for day, table in self._holders().items():
            if day in dates:
                paths_by_base[table.path].append(table._folder(day))
        dfs = [
            self.spark.read.schema(self.schema).option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        return union_all(dfs or [create_empty_df(self.spark, self.schema)]).selectExpr(
            *self.schema.names
        )

    def read_where(self, dates: Collection[date]) -> DataFrame:
        """Like `read_dates`, for a table that must exist but may be unpartitioned."""
        return (
            self.read().filter(col(self.date_column).isin(*dates))
            if self.is_new()
            else self.read_dates(dates)
        )

    def append(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Append the rows of `df` to their date partitions."""
        self.recover()
        self._arrange(df, arranged).write.parquet(
            self.path, mode="append", partitionBy=self.date_column
        )

    def replace(
        self, df: DataFrame, dates: Collection[date] = (), *, arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any partitions in `dates` that it has no rows for.

        `df` must not be derived from this table; use `rewrite` for that.
        """
        self.recover()
        df = self._arrange(df, arranged)
        if not dates or set(dates).isdisjoint(self.stored_dates()):
            self._overwrite(df)
            return
        observation = Observation()
        self._overwrite(
            df.observe(observation, collect_set(self.date_column).alias("dates"))
        )
        self._vacate(set(dates).difference(observation.get["dates"]))

    def rewrite(
        self, df: DataFrame, dates: Collection[date] = (), *, arranged: bool = False
    ) -> None:
        """Like `replace`, but `df` may be derived from the partitions it overwrites, if read after `recover`.

        Spark overwrites a partition by deleting it and then moving the new one in, so a failure in between would
        lose the only copy of that date. The new rows are therefore written in full to a pending directory first.
        """
        if self.is_new():
            self.replace(df, arranged=arranged)
            return
        pending_dir = UniqueDirectory(self.spark, f"{self.path}/{_PENDING}")
        pending_table = dataclasses.replace(self, path=pending_dir.uri)
        pending_table.append(df, arranged=arranged)
        (pending_dir / _READY).touch()
        self._overwrite(pending_table.read())
        if dates:
            self._vacate(set(dates).difference(pending_table.stored_dates()))
        # Delete the marker first so that a partially deleted directory is never treated as ready.
        pending_dir.remove(_READY)
        pending_dir.remove()

    def recover(self) -> Self:
        """Publish the pending data of any interrupted rewrite. Its directory is kept and marked as published."""
        for pending_table in self._unpublished():
            self._overwrite(pending_table.read())
            (pending_table._root / _PUBLISHED).touch()
        return self

    def _arrange(self, df: DataFrame, arranged: bool) -> DataFrame:
        """Select the table's columns and rebalance by date unless `arranged` is set.

        Unlike `repartition`, the rebalance hint splits a skewed date across multiple tasks.
        """
        df = df.selectExpr(*self.schema.names)
        return df if arranged else df.hint("rebalance", self.date_column)

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.date_column)

    def _vacate(self, dates: set[date]) -> None:
        for day in dates.intersection(self.stored_dates()):
            empty_df = create_empty_df(self.spark, self.schema).drop(self.date_column)
            empty_df.write.parquet(self._folder(day), mode="overwrite")
