"""Streaming versions of the extract and trade load jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from afterbell.operators.unions import union_all
from afterbell.operators.versions import single_version
from afterbell.schemas import TRADE, TRADE_COLUMNS, TRADE_VALUE_COLUMNS, build_schema
from afterbell.scratch import new_scratch_dir
from afterbell.sources.landing import FEEDS, check_no_hidden_files
from afterbell.sources.staging import PARTITION_COLUMNS, filter_identifiable_events
from afterbell.sources.tables import STAGED_EVENTS
from afterbell.streaming.log import BatchLog
from afterbell.streaming.runtime import (
    Trigger,
    start_foreach_batch,
    create_checkpointed_writer,
    read_table_stream,
)


def start_extract(
    spark: SparkSession,
    landing_path: str,
    staging_path: str,
    trigger: Trigger = None,
    **options: str,
) -> StreamingQuery:
    """Validate both feeds' files as they land and append them to staging, partitioned by record type and delivery.

    The file sink's commit log ensures each file is ingested exactly once. `options` are passed to the sources.
    """
    check_no_hidden_files(spark, landing_path, [feed.pattern() for feed in FEEDS])
    streams = [
        feed.read(
            spark.readStream.options(**options), f"{landing_path}/{feed.pattern()}"
        )
        for feed in FEEDS
    ]
    writer = create_checkpointed_writer(union_all(streams), staging_path, trigger)
    return writer.partitionBy(*PARTITION_COLUMNS).format("parquet").start(staging_path)


def _get_trade_log(spark: SparkSession, path: str) -> BatchLog:
    keep_latest = partial(single_version, values=TRADE_VALUE_COLUMNS)
    return BatchLog(
        spark,
        path,
        build_schema([*TRADE_COLUMNS, "trade_size"]),
        keep_latest,
        date_column="trade_dt",
    )


def start_latest_trades(
    events: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert staged trades into a table partitioned by trade date. Reads return the latest version of each trade."""

    def upsert(trades: DataFrame, batch_id: int) -> None:
        _get_trade_log(trades.sparkSession, path).add(trades, batch_id)

    return start_foreach_batch(
        filter_identifiable_events(events, TRADE).select(*TRADE_COLUMNS, "trade_size"),
        path,
        upsert,
        trigger,
    )


def read_latest_trades(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each trade ingested so far."""
    return _get_trade_log(spark, path).read()


def stream_latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into a new trade table, and return that table."""
    path = new_scratch_dir(spark, "latest-trades")
    start_latest_trades(
        read_table_stream(spark, data_dir, STAGED_EVENTS), path
    ).awaitTermination()
    return read_latest_trades(spark, path)
