"""DuckDB SQL reference implementation of the parsing rules, used by the tests to verify the Spark code."""

CSV_FIELDS = """
SELECT * EXCLUDE (f), true AS is_object,
    f[1] AS raw_trade_dt, f[2] AS raw_arrival_tm, f[3] AS raw_rec_type, f[4] AS raw_symbol,
    f[5] AS raw_event_tm, f[6] AS raw_event_seq_nb, f[7] AS raw_exchange,
    f[8] AS raw_trade_pr, f[9] AS raw_trade_size,
    f[8] AS raw_bid_pr, f[9] AS raw_bid_size, f[10] AS raw_ask_pr, f[11] AS raw_ask_size
FROM (SELECT *, string_split(line, ',') AS f FROM {lines})
"""

JSON_FIELDS = r"""
SELECT * EXCLUDE (j), coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    j ->> 'trade_dt' AS raw_trade_dt, j ->> 'file_tm' AS raw_arrival_tm, j ->> 'event_type' AS raw_rec_type,
    j ->> 'symbol' AS raw_symbol, j ->> 'event_tm' AS raw_event_tm, j ->> 'event_seq_nb' AS raw_event_seq_nb,
    j ->> 'exchange' AS raw_exchange, j ->> 'price' AS raw_trade_pr, j ->> 'size' AS raw_trade_size,
    j ->> 'bid_pr' AS raw_bid_pr, j ->> 'bid_size' AS raw_bid_size,
    j ->> 'ask_pr' AS raw_ask_pr, j ->> 'ask_size' AS raw_ask_size
FROM (
    SELECT *, CASE WHEN json_valid(line)
        THEN regexp_replace(line, '("(?:price|bid_pr|ask_pr)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
    END AS j
    FROM {lines}
)
"""

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_TIMESTAMP_FORMAT = (
    _DATE_PATTERN + r" ([01]?\d|2[0-3]):\d\d?:\d\d?\.\d{1,6}",
    "TIMESTAMP",
)
_INTEGER_FORMAT = (r" *[+-]?\d+ *", "INTEGER")
_PRICE_FORMAT = (r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", "DECIMAL(17,14)")
_FIELD_FORMATS = {
    "trade_dt": (_DATE_PATTERN, "DATE"),
    **dict.fromkeys(["arrival_tm", "event_tm"], _TIMESTAMP_FORMAT),
    **dict.fromkeys(
        ["event_seq_nb", "trade_size", "bid_size", "ask_size"], _INTEGER_FORMAT
    ),
    **dict.fromkeys(["trade_pr", "bid_pr", "ask_pr"], _PRICE_FORMAT),
}


def typed_fields_sql(fields_query: str) -> str:
    """Build a query that adds a typed column for each raw column of `fields_query`."""
    casts = ", ".join(
        f"CASE WHEN regexp_full_match(raw_{name}, '{pattern}') THEN try_cast(raw_{name} AS {sql_type}) END AS {name}"
        for name, (pattern, sql_type) in _FIELD_FORMATS.items()
    )
    string_columns = (
        "raw_rec_type AS rec_type, raw_symbol AS symbol, raw_exchange AS exchange"
    )
    return f"SELECT *, {string_columns}, {casts} FROM ({fields_query})"


def events_sql(fields_query: str, leading_columns: str = "") -> str:
    """Build a query that converts the rows of `fields_query` to events, selecting `leading_columns` first."""
    return f"""
WITH checked AS (
    SELECT *, trade_dt IS NOT NULL AND arrival_tm IS NOT NULL AND symbol IS NOT NULL AND event_tm IS NOT NULL
        AND event_seq_nb IS NOT NULL AND exchange IS NOT NULL
        AND CASE rec_type
            WHEN 'T' THEN trade_pr IS NOT NULL AND trade_size IS NOT NULL
            WHEN 'Q' THEN bid_pr IS NOT NULL AND bid_size IS NOT NULL
                AND ask_pr IS NOT NULL AND ask_size IS NOT NULL
            ELSE false
        END AS good
    FROM ({typed_fields_sql(fields_query)})
)
SELECT {leading_columns} trade_dt, arrival_tm, rec_type, symbol, event_tm, event_seq_nb, exchange,
    if(rec_type = 'T', trade_pr, 0) AS trade_pr, if(rec_type = 'T', trade_size, 0) AS trade_size,
    if(rec_type = 'Q', bid_pr, 0) AS bid_pr, if(rec_type = 'Q', bid_size, 0) AS bid_size,
    if(rec_type = 'Q', ask_pr, 0) AS ask_pr, if(rec_type = 'Q', ask_size, 0) AS ask_size,
    rec_type AS partition, '' AS bad_rec
FROM checked WHERE good
UNION ALL BY NAME
SELECT {leading_columns} 'B' AS partition, line AS bad_rec FROM checked WHERE NOT good
"""


ALL_FIELDS = f"""
SELECT 'csv' AS source_format, * FROM ({CSV_FIELDS.format(lines="csv_lines")})
UNION ALL
SELECT 'json', * FROM ({JSON_FIELDS.format(lines="json_lines")})
"""

PARSE_CSV_LINES = events_sql(CSV_FIELDS.format(lines="csv_lines"))

PARSE_JSON_LINES = events_sql(JSON_FIELDS.format(lines="json_lines"))
