"""Detect bursts of rapid quoting in the quote stream.

Spark's session windows require a watermark and process a whole series in one task. Instead, each micro-batch
pre-aggregates its new events into two-second buckets. A bucket's events always belong to the same burst, and a
series has at most 43,200 rows a day regardless of its quote rate. The buckets are sessionized into runs, and
overlapping or adjacent runs are merged across micro-batches.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import LongType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.times import calendar_date, interval, time_bucket_index
from afterbell.schemas import EVENT_KEY, SERIES_KEYS, build_schema
from afterbell.scratch import checkpoint, new_scratch_dir
from afterbell.sources.tables import QUOTES
from afterbell.streaming.log import BatchLog, MinuteRanges
from afterbell.streaming.runtime import Trigger, start_foreach_batch, read_table_stream

MAX_GAP = timedelta(seconds=2)
MIN_EVENTS = 5

_RUN_SCHEMA = build_schema(
    SERIES_KEYS,
    burst_start=TimestampNTZType(),
    burst_end=TimestampNTZType(),
    event_count=LongType(),
)


def _merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the runs in each group that overlap or are at most `MAX_GAP` apart."""
    window = Window.partitionBy(*keys).orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_funcs = {"burst_start": F.min, "burst_end": F.max, "event_count": F.sum}
    return (
        runs.withColumn(
            "follows_gap", col("burst_start") - prev_max_end > interval(MAX_GAP)
        )
        .withColumn("run", count_if("follows_gap").over(window))
        .groupBy(*keys, "run")
        .agg(*[func(name).alias(name) for name, func in agg_funcs.items()])
        .select(*_RUN_SCHEMA.names)
    )


def _merge_runs_by_day(runs: DataFrame) -> DataFrame:
    return _merge_runs(
        runs.withColumn("day", calendar_date("burst_start")), ["day", *SERIES_KEYS]
    )


def _get_run_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, _RUN_SCHEMA, _merge_runs_by_day, time="burst_start")


def _is_near_day_boundary() -> Column:
    padded_start = col("burst_start") - interval(MAX_GAP)
    padded_end = col("burst_end") + interval(MAX_GAP)
    return padded_start.cast("date") != padded_end.cast("date")


def update_bursts(quotes: DataFrame, batch_id: int, path: str) -> None:
    """Deduplicate a micro-batch against stored events in its time ranges, then write the new events and runs."""
    event_log = BatchLog(
        quotes.sparkSession, f"{path}/_state/events", build_schema(EVENT_KEY)
    )
    seen_events = event_log.entries(MinuteRanges.of(quotes)).filter(
        col("batch_id") < batch_id
    )
    buckets = (
        event_log.add(
            quotes.distinct().join(seen_events, EVENT_KEY, "left_anti"), batch_id
        )
        .groupBy(*SERIES_KEYS, time_bucket_index(col("event_tm"), MAX_GAP))
        .agg(
            F.min("event_tm").alias("burst_start"),
            F.max("event_tm").alias("burst_end"),
            count("*").alias("event_count"),
        )
    )
    _get_run_log(quotes.sparkSession, path).add(_merge_runs_by_day(buckets), batch_id)


def start_quote_bursts(
    quotes: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that tracks bursts: runs of at least five quote events with gaps of at most two seconds."""
    return start_foreach_batch(
        quotes.select(*EVENT_KEY), path, partial(update_bursts, path=path), trigger
    )


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read the bursts detected so far, including those that are still open."""
    is_burst = col("event_count") >= MIN_EVENTS
    near_midnight = _is_near_day_boundary()
    runs = checkpoint(_get_run_log(spark, path).read().filter(is_burst | near_midnight))
    return (
        runs.filter(~near_midnight)
        .union(_merge_runs(runs.filter(near_midnight), SERIES_KEYS))
        .filter(is_burst)
    )


def stream_quote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored quotes and return their bursts, deduplicating re-sent quotes."""
    path = new_scratch_dir(spark, "bursts")
    start_quote_bursts(
        read_table_stream(spark, data_dir, QUOTES), path
    ).awaitTermination()
    return read_bursts(spark, path)
