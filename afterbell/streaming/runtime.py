"""Sources and sinks shared by the streaming jobs.

Every step of a micro-batch is idempotent, which together with the checkpoint gives exactly-once results.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from afterbell.schemas import QUOTE, TRADE
from afterbell.scratch import temporary_scratch
from afterbell.sources.files import StoragePath
from afterbell.sources.tables import TABLE_SCHEMAS, table_path

# Arguments for `DataStreamWriter.trigger`, such as {"processingTime": "1 minute"}.
# None processes all available data and then stops.
Trigger = dict[str, Any] | None


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream. `options` are passed to the source, e.g. `maxBytesPerTrigger`."""
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Read the files of `table_name` as a stream."""
    schema = TABLE_SCHEMAS[table_name]
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), schema, **options
    ).selectExpr(*schema.names)


def create_checkpointed_writer(
    stream_df: DataFrame, path: str, trigger: Trigger
) -> DataStreamWriter:
    """Create a writer that checkpoints inside the table at `path`, so the table and checkpoint are deleted together."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_foreach_batch(
    stream_df: DataFrame,
    path: str,
    batch_fn: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls `batch_fn` with the new or updated rows of each micro-batch and its batch id."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return (
        create_checkpointed_writer(stream_df, path, trigger)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def split_kinds(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch by record type into trades and quotes."""
    return ticks.filter(col("rec_type") == TRADE), ticks.filter(
        col("rec_type") == QUOTE
    )
