"""Schemas, keys and sort orders for the tick tables.

Timestamps are exchange-local times without a time zone, so results never depend on the session time zone.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRADE, QUOTE, BAD = "T", "Q", "B"

PRICE = DecimalType(17, 14)
PRICE_CHANGE = DecimalType(18, 14)
AVERAGE_PRICE = DecimalType(21, 18)

COLUMN_TYPES: dict[str, DataType] = {
    "trade_dt": DateType(),
    "arrival_tm": TimestampNTZType(),
    "rec_type": StringType(),
    "symbol": StringType(),
    "event_tm": TimestampNTZType(),
    "event_seq_nb": IntegerType(),
    "exchange": StringType(),
    "trade_pr": PRICE,
    "trade_size": IntegerType(),
    "bid_pr": PRICE,
    "bid_size": IntegerType(),
    "ask_pr": PRICE,
    "ask_size": IntegerType(),
    "partition": StringType(),
    "bad_rec": StringType(),
    "last_trade_pr": PRICE,
    "last_moving_avg_pr": AVERAGE_PRICE,
    "bid_pr_movement": PRICE_CHANGE,
    "ask_pr_movement": PRICE_CHANGE,
}

SERIES_KEYS = ["symbol", "exchange"]
SERIES_DAY_KEYS = ["trade_dt", *SERIES_KEYS]
# Not unique: a correction repeats the key with a later arrival_tm.
EVENT_KEY = [*SERIES_DAY_KEYS, "event_tm", "event_seq_nb"]

# Tick fields in feed order: the header, followed by the value columns for the record type.
HEADER_FIELDS = [
    "trade_dt",
    "arrival_tm",
    "rec_type",
    "symbol",
    "event_tm",
    "event_seq_nb",
    "exchange",
]
TRADE_VALUE_COLUMNS = ["trade_pr", "trade_size"]
QUOTE_VALUE_COLUMNS = ["bid_pr", "bid_size", "ask_pr", "ask_size"]
VALUE_COLUMNS_BY_RECORD_TYPE = {TRADE: TRADE_VALUE_COLUMNS, QUOTE: QUOTE_VALUE_COLUMNS}

TRADE_COLUMNS = [*EVENT_KEY, "arrival_tm", "trade_pr"]
QUOTE_COLUMNS = [*EVENT_KEY, "arrival_tm", *QUOTE_VALUE_COLUMNS]
EVENT_COLUMNS = [
    *HEADER_FIELDS,
    *TRADE_VALUE_COLUMNS,
    *QUOTE_VALUE_COLUMNS,
    "partition",
    "bad_rec",
]
LAST_TRADE_COLUMNS = ["last_trade_pr", "last_moving_avg_pr"]
REPORT_VALUE_COLUMNS = [*LAST_TRADE_COLUMNS, "bid_pr_movement", "ask_pr_movement"]
REPORT_COLUMNS = [*EVENT_KEY, *QUOTE_VALUE_COLUMNS, *REPORT_VALUE_COLUMNS]

# Sort order within a series. Only exact duplicates tie, so results never depend on input order.
TICK_ORDER = ["event_tm", "event_seq_nb", "arrival_tm", "trade_dt"]
TRADE_ORDER = [*TICK_ORDER, "trade_pr"]
QUOTE_ORDER = [*TICK_ORDER, *QUOTE_VALUE_COLUMNS]


def build_schema(columns: Iterable[str], **extra_fields: DataType) -> StructType:
    """Build a schema from the named tick columns, followed by `extra_fields`."""
    field_types = {name: COLUMN_TYPES[name] for name in columns} | extra_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


EVENT_SCHEMA = build_schema(EVENT_COLUMNS)
TRADE_SCHEMA = build_schema(TRADE_COLUMNS)
QUOTE_SCHEMA = build_schema(QUOTE_COLUMNS)
REPORT_SCHEMA = build_schema(REPORT_COLUMNS)
LINE_SCHEMA = build_schema(
    [], line_id=LongType(), file_path=StringType(), line=StringType()
)
LISTING_SCHEMA = build_schema(
    [], file_path=StringType(), modified_tm=TimestampNTZType()
)
STATUS_SCHEMA = build_schema(
    [], job_id=StringType(), job_status=StringType(), execution_time=TimestampNTZType()
)
