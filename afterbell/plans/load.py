"""The end-of-day load: write staged events to the date-partitioned trade and quote tables."""

from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from enum import StrEnum

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from afterbell.operators.unions import union_trades_and_quotes
from afterbell.operators.versions import (
    DateStats,
    get_accepted_versions,
    collect_date_stats,
    get_latest_versions,
    upsert,
)
from afterbell.schemas import EVENT_KEY, QUOTE, QUOTE_SCHEMA, TRADE, TRADE_SCHEMA
from afterbell.scratch import checkpoint, new_scratch_dir, temporary_scratch
from afterbell.settings import Settings
from afterbell.sources.dated_table import DatePartitionedTable, collect_distinct_dates
from afterbell.sources.staging import (
    filter_identifiable_events,
    filter_by_record_type,
    read_staged_events,
    list_staged_deliveries,
)
from afterbell.sources.status import DELIVERY_LOAD_JOB, LOAD_JOBS, StatusTable
from afterbell.sources.tables import (
    STAGED_EVENTS,
    read_job_runs,
    read_ticks,
    table_path,
)


class LoadMode(StrEnum):
    """How the load handles existing date partitions."""

    # Append the staged rows. Not idempotent: a rerun creates duplicates.
    APPEND = "append"
    # Overwrite the date partition. Use when the staging table holds complete days.
    REPLACE = "replace"
    # Like REPLACE, but skips dates already recorded as successful.
    RESUME = "resume"
    # Upsert new events and later corrections. Idempotent, and safe for late-arriving records of old dates.
    MERGE = "merge"


def get_tick_tables(
    spark: SparkSession, settings: Settings
) -> dict[str, DatePartitionedTable]:
    """Return the trade and quote tables, keyed by record type."""
    return {
        TRADE: DatePartitionedTable(spark, settings.trades, TRADE_SCHEMA),
        QUOTE: DatePartitionedTable(spark, settings.quotes, QUOTE_SCHEMA),
    }


def merge_into(
    table: DatePartitionedTable,
    incoming: DataFrame,
    dates: Collection[date],
    sizes: Mapping[date | None, DateStats] | None = None,
) -> None:
    """Upsert `incoming`, whose trade dates are `dates`, into `table`. Unchanged partitions are not rewritten.

    Most rows in a nightly batch belong to a new partition and are written directly, with no comparison against
    stored data. Passing the per-date stats as `sizes` avoids recomputing them.
    """
    incoming = incoming.selectExpr(*table.schema.names)
    existing_dates = sorted(set(dates).intersection(table.recover().stored_dates()))
    is_existing_date = col("trade_dt").isin(existing_dates)
    if existing_dates:
        with temporary_scratch(table.spark):
            late_arrivals = checkpoint(incoming.filter(is_existing_date))
            changes = checkpoint(
                get_accepted_versions(table.read_dates(existing_dates), late_arrivals)
            )
            if changed_dates := collect_distinct_dates(changes):
                table.rewrite(
                    upsert(table.read_dates(changed_dates), changes, EVENT_KEY),
                    arranged=True,
                )
    if len(existing_dates) < len(dates) or table.is_new():
        new_date_stats = (
            None
            if sizes is None
            else {day: sizes[day] for day in dates if day not in existing_dates}
        )
        table.replace(
            get_latest_versions(incoming.filter(~is_existing_date), new_date_stats),
            arranged=True,
        )


def _load_record_type(
    table: DatePartitionedTable,
    kind: str,
    settings: Settings,
    mode: LoadMode,
    only: Sequence[str] | None,
) -> None:
    status = StatusTable(table.spark, settings.status)
    job = LOAD_JOBS[kind]
    with status.tracking(job) as dates:
        staged_df = filter_by_record_type(
            read_staged_events(table.spark, settings.staging), kind
        )
        selected_df = (
            staged_df
            if only is None
            else staged_df.filter(col("source_label").isin(*only))
        )
        date_stats = collect_date_stats(selected_df)
        staged_dates = sorted(date_stats.keys() - {None})
        dates += (
            status.unfinished(job, staged_dates)
            if mode == LoadMode.RESUME
            else staged_dates
        )
        match mode:
            case LoadMode.APPEND:
                table.append(
                    get_latest_versions(selected_df, date_stats), arranged=True
                )
            case LoadMode.REPLACE | LoadMode.RESUME:
                full_date_stats = (
                    {day: date_stats[day] for day in dates} if only is None else None
                )
                latest_df = get_latest_versions(
                    staged_df.filter(col("trade_dt").isin(dates)), full_date_stats
                )
                table.replace(latest_df, dates, arranged=True)
            case LoadMode.MERGE:
                merge_into(
                    table,
                    filter_identifiable_events(selected_df, kind),
                    dates,
                    date_stats,
                )


def run_load(
    spark: SparkSession,
    settings: Settings,
    mode: LoadMode = LoadMode.MERGE,
    only: Sequence[str] | None = None,
) -> None:
    """Write the latest version of every staged trade and quote, partitioned by trade date, all dates in one write.

    `only` limits the load to the deliveries with these labels; modes that overwrite partitions then rebuild the
    affected dates from all staged rows. The two tables are independent and are loaded concurrently.
    """
    tables = get_tick_tables(spark, settings)
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_load_record_type),
                table,
                kind,
                settings,
                LoadMode(mode),
                only,
            )
            for kind, table in tables.items()
        ]
    for future in futures:
        future.result()


def load_new_deliveries(
    spark: SparkSession, settings: Settings, mode: LoadMode = LoadMode.MERGE
) -> None:
    """Load the staged deliveries that are new or have grown since they were last loaded.

    Progress is tracked per delivery because a late-arriving record can change a date that was already loaded.
    """
    status = StatusTable(spark, settings.status)
    with status.tracking(DELIVERY_LOAD_JOB) as pending_names:
        deliveries = list_staged_deliveries(spark, settings.staging)
        pending_names += status.unfinished(DELIVERY_LOAD_JOB, deliveries)
        run_load(
            spark, settings, mode, only=[deliveries[name] for name in pending_names]
        )


def _scratch_settings(spark: SparkSession, data_dir: str) -> Settings:
    return Settings.under(
        new_scratch_dir(spark, "load"), staging=table_path(data_dir, STAGED_EVENTS)
    )


def read_stored_ticks(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the union of the trade and quote tables."""
    tables = get_tick_tables(spark, settings)
    return union_trades_and_quotes(tables[TRADE].read(), tables[QUOTE].read())


def eod_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged events into new trade and quote tables, and return their union."""
    settings = _scratch_settings(spark, data_dir)
    run_load(spark, settings, LoadMode.APPEND)
    return read_stored_ticks(spark, settings)


def eod_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load on a working copy of the trade and quote tables, and return their union."""
    settings = _scratch_settings(spark, data_dir)
    StatusTable(spark, settings.status).append(read_job_runs(spark, data_dir))
    for table, ticks in zip(
        get_tick_tables(spark, settings).values(),
        read_ticks(spark, data_dir),
        strict=True,
    ):
        table.append(ticks, arranged=True)
    run_load(spark, settings, LoadMode.RESUME)
    return read_stored_ticks(spark, settings)
