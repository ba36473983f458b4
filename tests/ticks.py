"""Builders for small test datasets. All symbols, prices and timestamps are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterbell.schemas import (
    HEADER_FIELDS,
    QUOTE_SCHEMA,
    TRADE_SCHEMA,
    VALUE_COLUMNS_BY_RECORD_TYPE,
)
from afterbell.sources.parsing import JSON_KEYS
from afterbell.sources.tables import TABLE_SCHEMAS

TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = (date(2020, 8, day) for day in (4, 5, 6, 7))


def price(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def to_prices(*values: object) -> list[Decimal | None]:
    return [price(value) for value in values]


def at(time: str, day: date = WEDNESDAY) -> datetime:
    return datetime.fromisoformat(f"{day} {time}")


def _make_tick(
    time: str,
    day: date = WEDNESDAY,
    seq: int = 1,
    delay: float = 1,
    **overrides: object,
) -> dict:
    event_tm = at(time, day)
    series_key = {"symbol": "AAA", "exchange": "NYSE"}
    time_fields = {
        "trade_dt": day,
        "event_tm": event_tm,
        "arrival_tm": event_tm + timedelta(seconds=delay),
    }
    return series_key | time_fields | {"event_seq_nb": seq} | overrides


def make_trade(time: str, value: object, **overrides) -> dict:
    return {"trade_pr": price(value), "trade_size": 100} | _make_tick(time, **overrides)


def quote(time: str, bid: object = 10, ask: object = 11, **overrides) -> dict:
    return {
        "bid_pr": price(bid),
        "bid_size": 100,
        "ask_pr": price(ask),
        "ask_size": 100,
    } | _make_tick(time, **overrides)


def staged(tick: dict) -> dict:
    record_type = "T" if "trade_pr" in tick else "Q"
    defaults = dict.fromkeys(
        ["trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size"], 0
    )
    return (
        defaults
        | {"rec_type": record_type, "partition": record_type, "bad_rec": ""}
        | tick
    )


def to_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def make_trades_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), TRADE_SCHEMA)


def make_quotes_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), QUOTE_SCHEMA)


def write_tables(data_dir: Path, part: int = 0, **tables: list[dict]) -> str:
    """Write one Parquet part file to each named table under `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(rows, TABLE_SCHEMAS[name]), table_dir / f"part-{part}.parquet"
        )
    return str(data_dir)


def column(df: DataFrame, name: str, by: str = "event_tm") -> list:
    """Collect the values of column `name`, ordered by column `by`."""
    return [row[name] for row in df.orderBy(by, name).collect()]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def _get_feed_values(tick: dict) -> dict[str, object]:
    event = staged(tick)
    timestamps = {
        name: f"{event[name]:%Y-%m-%d %H:%M:%S.%f}"
        for name in ("arrival_tm", "event_tm")
    }
    values = event | timestamps | {"trade_dt": str(event["trade_dt"])}
    return {
        name: values[name]
        for name in (*HEADER_FIELDS, *VALUE_COLUMNS_BY_RECORD_TYPE[event["rec_type"]])
    }


def csv_line(tick: dict, **texts: str) -> str:
    """Serialize a tick as a CSV feed line, overriding the named fields with the raw strings in `texts`."""
    return ",".join(map(str, (_get_feed_values(tick) | texts).values()))


def json_line(tick: dict, **texts: str) -> str:
    """Serialize a tick as a JSON feed line, overriding the named fields with the raw JSON values in `texts`."""
    values = {
        name: json.dumps(value) if isinstance(value, str) else value
        for name, value in _get_feed_values(tick).items()
    }
    return (
        "{"
        + ",".join(
            f'"{JSON_KEYS.get(name, name)}":{text}'
            for name, text in (values | texts).items()
        )
        + "}"
    )


def write_landing_file(landing_dir: str, path: str, *lines: str) -> None:
    """Write `lines` to a text file at `path`, relative to the landing directory."""
    file_path = Path(landing_dir, path)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def list_data_files(directory: str) -> list[Path]:
    """List Parquet part files under `directory` recursively, sorted by path. Rewritten files get new names."""
    return sorted(Path(directory).rglob("part-*.parquet"))
