"""Readers for the named tables in a data directory.

A table is stored at `<data_dir>/<name>.parquet`, as a single file or an optionally partitioned directory.
Schemas are explicit, so opening a table does not read Parquet footers for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from afterbell import schemas

CSV_LINES = "csv_lines"
JSON_LINES = "json_lines"
LANDING_FILES = "landing_files"
STAGED_EVENTS = "staged_events"
TRADES = "eod_trades"
QUOTES = "eod_quotes"
JOB_RUNS = "job_runs"

TABLE_SCHEMAS = {
    CSV_LINES: schemas.LINE_SCHEMA,
    JSON_LINES: schemas.LINE_SCHEMA,
    LANDING_FILES: schemas.LISTING_SCHEMA,
    STAGED_EVENTS: schemas.EVENT_SCHEMA,
    TRADES: schemas.TRADE_SCHEMA,
    QUOTES: schemas.QUOTE_SCHEMA,
    JOB_RUNS: schemas.STATUS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate unions and joins with it."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its columns in schema order, regardless of how it is partitioned."""
    schema = TABLE_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table_name))
        .selectExpr(*schema.names)
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines with their source file paths."""
    return read_table(spark, data_dir, CSV_LINES)


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON lines with their source file paths."""
    return read_table(spark, data_dir, JSON_LINES)


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file listing of the landing area."""
    return read_table(spark, data_dir, LANDING_FILES)


def read_staged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged trades, quotes and bad records."""
    return read_table(spark, data_dir, STAGED_EVENTS)


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored trade history."""
    return read_table(spark, data_dir, TRADES)


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored quote history."""
    return read_table(spark, data_dir, QUOTES)


def read_ticks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored trades and quotes."""
    return read_trades(spark, data_dir), read_quotes(spark, data_dir)


def read_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw job status reports."""
    return read_table(spark, data_dir, JOB_RUNS)
