"""Roll back a faulty delivery from the staging table, the tick tables and the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from afterbell.operators.unions import union_trades_and_quotes, union_all
from afterbell.operators.versions import get_latest_versions
from afterbell.plans.load import get_tick_tables
from afterbell.plans.report import refresh_report
from afterbell.schemas import QUOTE, TRADE
from afterbell.scratch import checkpoint
from afterbell.settings import Settings
from afterbell.sources.dated_table import collect_distinct_dates
from afterbell.sources.staging import (
    filter_identifiable_events,
    has_streaming_metadata,
    read_staged_events,
    clear_staged_delivery,
)
from afterbell.sources.status import WITHDRAWAL_JOB, StatusTable

_COPY_COUNT_COLUMNS = ["copies_before", "copies_after"]


def _diff_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = union_all(
        [
            before_df.withColumn("copies_before", lit(1)),
            after_df.withColumn("copies_after", lit(1)),
        ]
    )
    count_exprs = [count(name).alias(name) for name in _COPY_COUNT_COLUMNS]
    return (
        combined_df.groupBy(*before_df.columns)
        .agg(*count_exprs)
        .filter("copies_before != copies_after")
    )


def withdraw(spark: SparkSession, settings: Settings, label: str) -> DataFrame:
    """Undo the delivery `label`, such as "csv_2020-08-06", and return the stored rows whose number of copies changed.

    The trade dates that it touched are rebuilt from the other staged deliveries, which must be all that were loaded
    for them, so the versions that it superseded return. Its staged rows go last: until then a stopped withdrawal
    can be run again. Its files stay in the landing area, where only a resumed extract leaves them alone.
    """
    if has_streaming_metadata(spark, settings.staging):
        raise ValueError(
            f"{settings.staging} belongs to a stream, whose rows cannot be taken back"
        )
    staged_events = read_staged_events(spark, settings.staging)
    is_faulty = col("source_label") == label
    diffs_by_type = {}
    with StatusTable(spark, settings.status).tracking(WITHDRAWAL_JOB) as labels:
        labels.append(label)
        for record_type, table in get_tick_tables(spark, settings).items():
            ticks = filter_identifiable_events(staged_events, record_type)
            affected_dates = collect_distinct_dates(ticks.filter(is_faulty))
            remaining_ticks = ticks.filter(
                ~is_faulty & col("trade_dt").isin(affected_dates)
            ).select(*table.schema.names)
            restored_ticks = checkpoint(get_latest_versions(remaining_ticks))
            diffs_by_type[record_type] = checkpoint(
                _diff_row_counts(table.read_dates(affected_dates), restored_ticks)
            )
            table.replace(restored_ticks, affected_dates, arranged=True)
        refresh_report(spark, settings)
        clear_staged_delivery(spark, settings.staging, label)
    diff_df = union_trades_and_quotes(diffs_by_type[TRADE], diffs_by_type[QUOTE])
    return diff_df.select(
        *diff_df.drop(*_COPY_COUNT_COLUMNS).columns, *_COPY_COUNT_COLUMNS
    )
