"""Deduplication and upserts of event versions. Skew-safe even for an event that was sent a billion times."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, rank, struct

from afterbell.operators.joins import broadcast_if_small, large_date_filter
from afterbell.operators.skew import has_hot_key
from afterbell.schemas import EVENT_KEY
from afterbell.scratch import checkpoint

# Keeps a bucket of ordinary events well below the hot key threshold, which is half a partition.
_BUCKETS_PER_PARTITION = 4


class DateStats(NamedTuple):
    """A trade date's row count and an upper bound on the row count of any single event."""

    rows: int
    largest_event: int


def collect_date_stats(ticks: DataFrame) -> dict[date | None, DateStats]:
    """Collect stats per trade date in one pass. Events are counted in hash buckets to avoid shuffling the ticks."""
    num_partitions = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(F.hash(*EVENT_KEY), _BUCKETS_PER_PARTITION * num_partitions)
    stats_df = (
        ticks.groupBy("trade_dt", bucket)
        .count()
        .groupBy("trade_dt")
        .agg(F.sum("count"), F.max("count"))
    )
    return {
        day: DateStats(row_count, largest)
        for day, row_count, largest in stats_df.collect()
    }


def _drop_superseded(ticks: DataFrame) -> DataFrame:
    """Drop superseded versions by anti-joining only the few corrected events. Spark splits the join where it is skewed."""
    corrected_events = (
        ticks.groupBy(*EVENT_KEY)
        .agg(
            F.min("arrival_tm").alias("first_tm"),
            F.max("arrival_tm").alias("newest_tm"),
        )
        .filter("first_tm < newest_tm")
    )
    key_condition = " AND ".join(
        f"tick.{name} <=> corrected.{name}" for name in EVENT_KEY
    )
    is_superseded = expr(f"{key_condition} AND arrival_tm < newest_tm")
    return ticks.alias("tick").join(
        broadcast_if_small(corrected_events).alias("corrected"),
        is_superseded,
        "left_anti",
    )


def get_latest_versions(
    ticks: DataFrame, date_stats: Mapping[date | None, DateStats] | None = None
) -> DataFrame:
    """Return the rows with the latest arrival time for each event. Ties are kept, and null keys compare equal.

    The result is clustered by trade date, so a date-partitioned write can reuse the deduplication shuffle.
    The ticks are sampled for hot events only if their date stats show that one is possible. Passing `date_stats`
    skips the `collect_date_stats` pass.
    """
    date_stats = collect_date_stats(ticks) if date_stats is None else date_stats
    total = sum(stats.rows for stats in date_stats.values())
    largest = max((stats.largest_event for stats in date_stats.values()), default=0)
    valid_df = ticks.filter("arrival_tm IS NOT NULL")
    if has_hot_key(ticks, EVENT_KEY, total, largest):
        return _drop_superseded(valid_df).hint("rebalance", "trade_dt")
    latest_first = Window.partitionBy(*EVENT_KEY).orderBy(desc("arrival_tm"))
    ranked_df = valid_df.repartitionByRange(*EVENT_KEY).withColumn(
        "_age", rank().over(latest_first)
    )
    return ranked_df.filter("_age = 1").drop("_age")


def single_version(ticks: DataFrame, values: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest arrival per event, breaking ties by the greatest `values`, with nulls sorting lowest."""
    latest_version = F.max(struct("arrival_tm", *values)).alias("version")
    return ticks.groupBy(*EVENT_KEY).agg(latest_version).select(*EVENT_KEY, "version.*")


def get_accepted_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest `incoming` rows of each event that is new or arrived later than all its stored versions.

    For dates with few incoming rows, `stored` is filtered to the incoming keys with a broadcast semi-join, so
    late-arriving records do not shuffle the history.
    """
    incoming_keys = incoming.select(*EVENT_KEY)
    is_large_date = large_date_filter(incoming_keys)
    small_date_matches = stored.filter(~is_large_date).join(
        broadcast(incoming_keys.filter(~is_large_date)), EVENT_KEY, "left_semi"
    )
    stored_candidates = small_date_matches.unionByName(stored.filter(is_large_date))
    arrivals = incoming.select(*EVENT_KEY, "arrival_tm").unionByName(
        stored_candidates.select(*EVENT_KEY, col("arrival_tm").alias("stored_tm")),
        allowMissingColumns=True,
    )
    accepted_arrivals = (
        arrivals.groupBy(*EVENT_KEY)
        .agg(
            F.max("arrival_tm").alias("arrival_tm"),
            F.max("stored_tm").alias("stored_tm"),
        )
        .filter("stored_tm IS NULL OR stored_tm < arrival_tm")
    )
    return incoming.join(
        accepted_arrivals, [*EVENT_KEY, "arrival_tm"], "left_semi"
    ).select(*stored.columns)


def upsert(stored: DataFrame, changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `stored`, replacing all rows with a matching key. `key_cols` must include the trade date.

    Only the changes, and dates with too many changes to broadcast, are shuffled. If `stored` is clustered by trade
    date, so is the result.
    """
    changed_keys = checkpoint(changes.select(*key_cols).distinct())
    is_large_date = large_date_filter(changed_keys)
    unchanged_small_df = stored.filter(~is_large_date).join(
        broadcast(changed_keys.filter(~is_large_date)), list(key_cols), "left_anti"
    )
    unchanged_large_df = stored.filter(is_large_date).join(
        changed_keys.filter(is_large_date).hint("merge"), list(key_cols), "left_anti"
    )
    return unchanged_small_df.unionByName(
        unchanged_large_df.unionByName(changes).hint("rebalance", "trade_dt")
    ).select(*stored.columns)
