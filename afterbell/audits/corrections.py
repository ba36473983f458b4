"""Version history, conflict detection and reconciliation for corrected events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    desc_nulls_first,
    expr,
    lead,
    lit,
    max_by,
    nullif,
    when,
)

from afterbell.functions.times import micros_between
from afterbell.operators.skew import repartition_unless_skewed, has_hot_key
from afterbell.operators.slices import SlicedWindow
from afterbell.operators.tallies import count_by_first_match
from afterbell.schemas import (
    EVENT_KEY,
    QUOTE,
    QUOTE_COLUMNS,
    TRADE,
    TRADE_COLUMNS,
    VALUE_COLUMNS_BY_RECORD_TYPE,
)
from afterbell.scratch import checkpoint, new_scratch_dir
from afterbell.settings import DEFAULT_CUTOFF
from afterbell.sources.dated_table import DatePartitionedTable
from afterbell.sources.staging import filter_identifiable_events
from afterbell.sources.tables import read_quotes, read_staged_table, read_trades

_PARTITION_AND_EVENT_KEY = ["partition", *EVENT_KEY]

# Order matters: each event is counted under the first matching condition.
_RECONCILIATION_CONDITIONS = {
    "only_staged": "stored_tm IS NULL",
    "only_stored": "staged_tm IS NULL",
    "staged_newer": "staged_tm > stored_tm",
    "stored_newer": "stored_tm > staged_tm",
    "matching": "NOT one_sided_tm <=> stored_tm",
    "differing": "true",
}


def _rank_versions(trades: DataFrame) -> DataFrame:
    by_arrival = Window.partitionBy(*EVENT_KEY).orderBy("arrival_tm")
    # The default RANGE frame includes all rows tied on arrival time; the last one's lead is the next distinct arrival.
    next_arrival = nullif(F.max("next_tm").over(by_arrival), col("arrival_tm"))
    return (
        trades.repartition(*EVENT_KEY)
        .distinct()
        .withColumn("next_tm", lead("arrival_tm").over(by_arrival))
        .withColumns(
            {"version_nb": dense_rank().over(by_arrival), "valid_to": next_arrival}
        )
    )


def _rank_versions_skewed(trades: DataFrame) -> DataFrame:
    """Rank versions like `_rank_versions`, using extra shuffles to handle event keys too large for one task."""
    arrivals = checkpoint(trades.select(*EVENT_KEY, "arrival_tm").distinct())
    window = SlicedWindow(
        arrivals.withColumn("step", lit(1)), EVENT_KEY, ["arrival_tm"]
    )
    window_columns = {
        "version_nb": F.sum("step").over(window.so_far).cast("int"),
        "valid_to": lead("arrival_tm").over(window.spec),
    }
    context = [
        window.aggregate_before(step=F.sum),
        window.aggregate_after(arrival_tm=F.min),
    ]
    return trades.distinct().join(
        window.evaluate(window_columns, *context), [*EVENT_KEY, "arrival_tm"]
    )


def build_version_history(trades: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of distinct trade versions, each with a version number and validity period.

    Versions with the same arrival time share a version number and validity period.
    """
    versions = (
        _rank_versions_skewed(trades)
        if has_hot_key(trades, EVENT_KEY)
        else _rank_versions(trades)
    )
    validity_exprs = [
        "arrival_tm AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    ]
    return versions.selectExpr(*EVENT_KEY, "trade_pr", "version_nb", *validity_exprs)


def get_trades_as_of(trades: DataFrame, cut_off: datetime) -> DataFrame:
    """Return the distinct trade versions that were current at `cut_off`, flagging events revised later."""
    arrived_by_cutoff = col("arrival_tm") <= lit(str(cut_off)).cast("timestamp_ntz")
    # Null out versions that arrived after the cutoff, so they deduplicate to one row per event that sorts first.
    masked_columns = [
        when(arrived_by_cutoff, col(name)).alias(name)
        for name in ("arrival_tm", "trade_pr")
    ]
    latest_first = Window.partitionBy(*EVENT_KEY).orderBy(
        desc_nulls_first("arrival_tm")
    )
    return (
        repartition_unless_skewed(trades.select(*EVENT_KEY, *masked_columns), EVENT_KEY)
        .distinct()
        .withColumn("age", dense_rank().over(latest_first))
        .filter("age <= 2")
        .withColumn("in_force_tm", F.max("arrival_tm").over(latest_first))
        .filter("arrival_tm = in_force_tm")
        .selectExpr(*TRADE_COLUMNS, "age = 2 AS revised_later")
    )


def summarize_corrections(events: DataFrame) -> DataFrame:
    """Count corrected staged events and find the longest correction delay per record type, date and exchange."""
    versions = repartition_unless_skewed(
        filter_identifiable_events(events, TRADE, QUOTE), EVENT_KEY
    )
    arrival_counts = versions.groupBy(*_PARTITION_AND_EVENT_KEY, "arrival_tm").count()
    per_event = arrival_counts.groupBy(*_PARTITION_AND_EVENT_KEY).agg(
        micros_between(F.min("arrival_tm"), F.max("arrival_tm")).alias("correction_us"),
        (F.sum("count") - max_by("count", "arrival_tm")).alias("superseded_rows"),
    )
    return per_event.groupBy(
        col("partition").alias("rec_type"), "trade_dt", "exchange"
    ).agg(
        count("*").alias("event_count"),
        count_if(col("correction_us") > 0).alias("corrected_events"),
        F.sum("superseded_rows").alias("superseded_rows"),
        F.max("correction_us").alias("longest_correction_us"),
    )


def find_conflicts(events: DataFrame) -> DataFrame:
    """Find staged events whose latest versions share an arrival time but differ in price or size."""
    value_columns = [
        when(col("partition") == record_type, col(name)).alias(name)
        for record_type, names in VALUE_COLUMNS_BY_RECORD_TYPE.items()
        for name in names
    ]
    return (
        repartition_unless_skewed(
            filter_identifiable_events(events, TRADE, QUOTE), EVENT_KEY
        )
        .groupBy(*_PARTITION_AND_EVENT_KEY, "arrival_tm", *value_columns)
        .count()
        .groupBy(*_PARTITION_AND_EVENT_KEY, "arrival_tm")
        .agg(count("*").alias("variant_count"), F.sum("count").alias("row_count"))
        .groupBy(*_PARTITION_AND_EVENT_KEY)
        .agg(
            F.max("arrival_tm").alias("arrival_tm"),
            max_by("variant_count", "arrival_tm").alias("variant_count"),
            max_by("row_count", "arrival_tm").alias("row_count"),
        )
        .filter("variant_count > 1")
        .withColumnRenamed("partition", "rec_type")
    )


def reconcile_quotes(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the latest staged and stored versions of each quote and count the outcomes per trade date."""
    combined = staged.selectExpr(*QUOTE_COLUMNS, "true AS is_staged").unionByName(
        stored.selectExpr(*QUOTE_COLUMNS, "false AS is_staged")
    )
    per_event = (
        repartition_unless_skewed(combined, EVENT_KEY)
        .groupBy(*QUOTE_COLUMNS)
        .agg(
            expr("bool_or(is_staged) AS in_staged"),
            expr("bool_or(NOT is_staged) AS in_stored"),
        )
        .groupBy(*EVENT_KEY)
        .agg(
            expr("max(IF(in_staged, arrival_tm, NULL)) AS staged_tm"),
            expr("max(IF(in_stored, arrival_tm, NULL)) AS stored_tm"),
            expr("max(IF(in_staged != in_stored, arrival_tm, NULL)) AS one_sided_tm"),
        )
    )
    return count_by_first_match(per_event, ["trade_dt"], _RECONCILIATION_CONDITIONS)


def _read_stored_and_staged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = filter_identifiable_events(
        read_staged_table(spark, data_dir), TRADE
    ).select(*TRADE_COLUMNS)
    return read_trades(spark, data_dir).unionByName(staged)


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit trail of all stored and staged trades."""
    history = build_version_history(_read_stored_and_staged_trades(spark, data_dir))
    table = DatePartitionedTable(
        spark, new_scratch_dir(spark, "trade-history"), history.schema
    )
    table.replace(history)
    return table.read()


def trades_as_known_at(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a point-in-time snapshot of the trade table, for audits and backtests without look-ahead bias."""
    return get_trades_as_of(_read_stored_and_staged_trades(spark, data_dir), cut_off)


def correction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and delay of trade and quote corrections per exchange."""
    return summarize_corrections(read_staged_table(spark, data_dir))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged events with conflicting versions that the load cannot resolve."""
    return find_conflicts(read_staged_table(spark, data_dir))


def stage_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what reloading the quotes would change: new, missing, newer, older and differing events per date."""
    return reconcile_quotes(
        filter_identifiable_events(read_staged_table(spark, data_dir), QUOTE),
        read_quotes(spark, data_dir),
    )
