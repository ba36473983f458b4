"""Summaries (outlines) of the tick tables as of the last report refresh, used for change detection.

A summary has one row per series, trade date and event calendar date. That is enough to determine which report dates
a change can affect and which trade dates a report date depends on, without reading the ticks. Each row records the
version of its date partition and, for quotes, that of the report partition. A change is therefore detected regardless
of which job made it or how that job was interrupted. Each row also has a tick count, which a refresh uses to balance
its work.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from afterbell.functions.times import calendar_date
from afterbell.market.movement import get_base_prices
from afterbell.market.tape import closing_trades, get_affected_time_ranges
from afterbell.operators.joins import broadcast_if_small
from afterbell.operators.skew import ROW_COUNT
from afterbell.operators.unions import union_all
from afterbell.plans.load import get_tick_tables
from afterbell.schemas import QUOTE, SERIES_KEYS, SERIES_DAY_KEYS, TRADE, TRADE_COLUMNS
from afterbell.scratch import checkpoint
from afterbell.settings import Settings
from afterbell.sources.dated_table import DatePartitionedTable, collect_distinct_dates
from afterbell.sources.files import StoragePath

_GRAIN = [*SERIES_DAY_KEYS, "day"]
_TRADE_DETAIL_COLUMNS = [name for name in TRADE_COLUMNS if name not in SERIES_DAY_KEYS]

_Summarizer = Callable[[Collection[date]], DataFrame]


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("event_tm").alias("first_tm"),
        F.max("event_tm").alias("last_tm"),
        count("*").alias(ROW_COUNT),
    ]


def _summarize_quotes(quotes: DataFrame) -> DataFrame:
    return (
        quotes.withColumn("day", calendar_date())
        .groupBy(*_GRAIN)
        .agg(*_time_range_aggregates())
    )


def _summarize_trades(trades: DataFrame, settings: Settings) -> DataFrame:
    trades_with_day = trades.withColumn("day", calendar_date())
    digest = F.sum(xxhash64(*_TRADE_DETAIL_COLUMNS).cast("decimal(20)")).alias("digest")
    daily_stats = trades_with_day.groupBy(*_GRAIN).agg(
        *_time_range_aggregates(), digest
    )
    closing_agg = collect_list(struct(*_TRADE_DETAIL_COLUMNS)).alias("closing")
    base_prices = get_base_prices(trades, settings.earlier_date, settings.base_price)
    # Lead with the hash so that the sort rarely has to compare the series key strings.
    last_trades = closing_trades(trades_with_day, [F.hash(*_GRAIN), *_GRAIN])
    # Trades with a null series key match no closing trades in this join, but are still counted.
    return daily_stats.join(
        last_trades.groupBy(*_GRAIN).agg(closing_agg), _GRAIN, "left"
    ).join(
        base_prices.withColumn("trade_dt", lit(settings.earlier_date)),
        SERIES_DAY_KEYS,
        "left",
    )


class _TableSummary:
    """The stored summary of one tick table, plus a recomputed summary of the dates `changed` since it was written."""

    def __init__(
        self,
        tick_table: DatePartitionedTable,
        path: str,
        summarizer: _Summarizer,
        versions: dict[date, str],
    ):
        self._ticks = tick_table
        self._outline = summarizer
        self._versions = versions
        schema = summarizer([]).withColumn("version", lit("")).schema
        self.stored = DatePartitionedTable(tick_table.spark, path, schema).recover()
        stored_versions = dict(
            self.stored.read_or_empty()
            .select("trade_dt", "version")
            .distinct()
            .collect()
        )
        self.changed = {
            day
            for day in {*stored_versions, *self._versions}
            if stored_versions.get(day) != self._versions.get(day)
        }

    @cached_property
    def kept(self) -> DataFrame:
        return self.stored.read_dates(self._versions.keys() - self.changed)

    @cached_property
    def fresh(self) -> DataFrame:
        """The summary of the changed dates. Each gets a marker row with a null series, so empty dates have a version too."""
        dates = sorted(self.changed.intersection(self._versions))
        date_array = lit(dates).cast("array<date>")
        version_array = lit([self._versions[day] for day in dates])
        markers = self._ticks.spark.range(1, numPartitions=1).select(
            explode(date_array).alias("trade_dt")
        )
        summary = union_all([self._outline(dates), markers])
        version = map_from_arrays(date_array, version_array.cast("array<string>"))[
            col("trade_dt")
        ]
        return checkpoint(summary.withColumn("version", version))

    @cached_property
    def current(self) -> DataFrame:
        return self.kept.unionByName(self.fresh)


class TickSummaries:
    """The trade and quote summaries used to refresh the report incrementally, stored in the report's directory."""

    def __init__(self, report: DatePartitionedTable, settings: Settings):
        self._report = report
        self._tables = get_tick_tables(report.spark, settings)
        self._settings = settings
        self._path = f"{report.path}/_outlines"
        self._quoted: dict[frozenset[date], DataFrame] = {}

    def _of(
        self, record_type: str, summarizer: _Summarizer, version_tags: dict[date, str]
    ) -> _TableSummary:
        tick_table = self._tables[record_type]
        settings = self._settings
        options = (
            f"{settings.earlier_date} {settings.base_price} {settings.keep_unmatched}"
        )
        versions = {
            day: f"{version} {version_tags.get(day)} {options}"
            for day, version in tick_table.versions().items()
        }
        return _TableSummary(
            tick_table, f"{self._path}/{record_type}", summarizer, versions
        )

    @cached_property
    def _trades(self) -> _TableSummary:
        """The trade summary. If stored without row counts, it lacks the "counted" tag and is rebuilt.

        That rebuild does not make any report date stale.
        """
        table = self._tables[TRADE]
        version_tags = dict.fromkeys(table.stored_dates(), "counted")
        return self._of(
            TRADE,
            lambda dates: _summarize_trades(table.read_dates(dates), self._settings),
            version_tags,
        )

    def _quotes(self) -> _TableSummary:
        return self._of(QUOTE, self._quoted_on, self._report.versions())

    def _quoted_on(self, dates: Collection[date]) -> DataFrame:
        for cached_dates, summary in self._quoted.items():
            if cached_dates.issuperset(dates):
                return summary.filter(col("trade_dt").isin(*dates))
        return _summarize_quotes(self._tables[QUOTE].read_dates(dates))

    def outline_quotes(self, dates: Collection[date]) -> DataFrame:
        """Summarize the quotes for `dates`. The result is cached so that `store` does not have to reread them."""
        summary = self._quoted[frozenset(dates)] = checkpoint(
            _summarize_quotes(self._tables[QUOTE].read_where(dates))
        )
        return summary

    def outline_trades(self, dates: Collection[date]) -> DataFrame:
        """Return the trade summary for `dates`. This summarizes all changed dates, which `store` also needs."""
        return self._trades.current.filter(col("trade_dt").isin(*dates))

    def stale_dates(self) -> list[date]:
        """Return the dates whose quotes or report have changed, or that a changed trade or base price can affect."""
        quote_summary = self._quotes()
        if not self._trades.changed or quote_summary.stored.is_new():
            return sorted(quote_summary.changed)
        before = self._trades.stored.read_dates(self._trades.changed)
        after = self._trades.fresh
        is_earlier_date = col("trade_dt") == self._settings.earlier_date
        trade_changes = _symmetric_difference(
            before, after, [*_GRAIN, "first_tm", "last_tm", "digest"]
        )
        base_price_changes = _symmetric_difference(
            before.filter(is_earlier_date),
            after.filter(is_earlier_date),
            [*SERIES_KEYS, "base_pr"],
        )
        changed_series_closes = _closing(
            self._trades.current.join(trade_changes, SERIES_KEYS, "left_semi")
        )
        candidates_df = quote_summary.kept.join(
            union_all(
                [
                    get_affected_time_ranges(trade_changes, changed_series_closes),
                    base_price_changes,
                ]
            ),
            SERIES_KEYS,
        )
        stale_df = candidates_df.filter(
            "from_tm IS NULL OR (first_tm <= until_tm AND last_tm >= from_tm)"
        )
        return sorted(quote_summary.changed.union(collect_distinct_dates(stale_df)))

    def trades_for(
        self, quote_summary: DataFrame
    ) -> tuple[DataFrame, Collection[date]]:
        """Return a superset of the trades that the quotes in `quote_summary` depend on, and the date partitions read.

        An already summarized partition is read only if one of its series traded on a calendar date on which it was
        quoted. Other partitions are pruned and represented by the closing trades in their summary.
        """
        table = self._tables[TRADE]
        if not StoragePath(table.spark, self._path).exists():
            return table.read(), table.stored_dates()
        quote_keys = broadcast_if_small(
            quote_summary.select(*SERIES_KEYS, "day").distinct()
        )
        dates_to_read = self._trades.changed.union(
            collect_distinct_dates(
                self._trades.kept.join(quote_keys, quote_keys.columns, "left_semi")
            )
        )
        pruned_date_closes = _closing(
            self._trades.kept.filter(~col("trade_dt").isin(dates_to_read))
        )
        return (
            table.read_dates(dates_to_read).unionByName(pruned_date_closes),
            dates_to_read,
        )

    def store(self) -> None:
        """Persist the changed summaries, recording that the report is up to date with the tick tables."""
        for summary in (self._trades, self._quotes()):
            if summary.changed:
                summary.stored.rewrite(summary.fresh, summary.changed)


def _symmetric_difference(
    before: DataFrame, after: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Return the distinct values of `columns` that appear in exactly one of `before` and `after`."""
    combined_df = union_all(df.select(*columns).distinct() for df in (before, after))
    return combined_df.groupBy(*columns).count().filter("count = 1")


def _closing(summary: DataFrame) -> DataFrame:
    return summary.select(*SERIES_DAY_KEYS, inline("closing"))
