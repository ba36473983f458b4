"""Reference DuckDB SQL for this package, used by the tests to validate the Spark results."""

from afterbell.market.sql import (
    EVENT_KEY,
    IDENTIFIED_EVENTS,
    REPORT_COLUMNS,
    earlier_day_prices_sql,
    enriched_quotes,
)

TRADE_COLUMNS = f"{EVENT_KEY}, arrival_tm, trade_pr"
QUOTE_COLUMNS = f"{EVENT_KEY}, arrival_tm, bid_pr, bid_size, ask_pr, ask_size"


def loaded_ticks_sql(events: str) -> str:
    """Return SQL that selects the latest versions of the trades and quotes in `events`."""
    return f"""
WITH newest AS (FROM {events} QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY partition, {EVENT_KEY}))
SELECT 'T' AS rec_type, {TRADE_COLUMNS} FROM newest WHERE partition = 'T'
UNION ALL BY NAME
SELECT 'Q' AS rec_type, {QUOTE_COLUMNS} FROM newest WHERE partition = 'Q'
"""


def quote_movements_sql(trades: str, quotes: str) -> str:
    """Return a subquery for the movement report rows, including `arrival_tm`."""
    return f"""(
    SELECT q.*, bid_pr - first_pr AS bid_pr_movement, ask_pr - first_pr AS ask_pr_movement
    FROM ({enriched_quotes(trades, quotes)}) q JOIN ({earlier_day_prices_sql(trades)}) USING (symbol, exchange)
)"""


EOD_LOAD = loaded_ticks_sql("staged_events")

EOD_LOAD_RESUME = f"""
WITH unfinished AS (
    SELECT DISTINCT partition AS rec_type, trade_dt FROM staged_events
    WHERE partition IN ('T', 'Q') AND 'EOD_load_' || if(partition = 'T', 'trades_', 'quotes_') || trade_dt
        NOT IN (SELECT job_id FROM job_runs WHERE job_status = 'succeeded')
), store AS (
    SELECT 'T' AS rec_type, * FROM eod_trades UNION ALL BY NAME SELECT 'Q' AS rec_type, * FROM eod_quotes
)
SELECT * FROM store ANTI JOIN unfinished USING (rec_type, trade_dt)
UNION ALL
SELECT * FROM ({EOD_LOAD}) SEMI JOIN unfinished USING (rec_type, trade_dt)
"""


def _upsert_sql(table: str, record_type: str, columns: str) -> str:
    return f"""
WITH accepted AS (
    SELECT {columns} FROM ({loaded_ticks_sql(IDENTIFIED_EVENTS)})
    LEFT JOIN (SELECT {EVENT_KEY}, max(arrival_tm) AS stored_tm FROM {table} GROUP BY ALL) USING ({EVENT_KEY})
    WHERE rec_type = '{record_type}' AND (stored_tm IS NULL OR arrival_tm > stored_tm)
)
SELECT * FROM {table} ANTI JOIN accepted USING ({EVENT_KEY}) UNION ALL SELECT * FROM accepted
"""


MERGE_TRADE_CORRECTIONS = _upsert_sql("eod_trades", "T", TRADE_COLUMNS)

NIGHTLY_CATCH_UP = f"""
WITH trades AS ({MERGE_TRADE_CORRECTIONS}), quotes AS ({_upsert_sql("eod_quotes", "Q", QUOTE_COLUMNS)})
SELECT {REPORT_COLUMNS} FROM {quote_movements_sql("trades", "quotes")}
"""

COMPACT_QUOTE_STORE = f"""
SELECT * FROM eod_quotes QUALIFY 1 = row_number() OVER (
    PARTITION BY {EVENT_KEY}
    ORDER BY arrival_tm DESC, bid_pr DESC NULLS LAST, bid_size DESC, ask_pr DESC NULLS LAST, ask_size DESC
)
"""

TRADE_DATE_SLICE = "SELECT * FROM eod_trades WHERE trade_dt = DATE '2020-08-05'"

QUOTE_MOVEMENT_REPORT = (
    f"SELECT {REPORT_COLUMNS} FROM {quote_movements_sql('eod_trades', 'eod_quotes')}"
)

REPORT_REFRESH_DATE = f"{QUOTE_MOVEMENT_REPORT} WHERE trade_dt = DATE '2020-08-06'"

REPORT_ORDERED_EXPORT = f"""
SELECT row_number() OVER (
    ORDER BY trade_dt DESC, symbol, exchange, event_tm DESC, event_seq_nb DESC,
        bid_pr NULLS FIRST, bid_size, ask_pr NULLS FIRST, ask_size
) AS row_nb, *
FROM ({QUOTE_MOVEMENT_REPORT})
"""

REPORT_PREVIEW = f"""
SELECT * REPLACE (row_nb::INTEGER AS row_nb), count(*) OVER () AS report_rows
FROM ({REPORT_ORDERED_EXPORT}) QUALIFY row_nb <= 20
"""

_REPORT_VALUE_COLUMNS = [
    "last_trade_pr",
    "last_moving_avg_pr",
    "bid_pr_movement",
    "ask_pr_movement",
]

REPORT_RESTATEMENT = f"""
WITH before AS (SELECT *, row({QUOTE_COLUMNS}) AS quote FROM {quote_movements_sql("eod_trades", "eod_quotes")}),
merged AS ({MERGE_TRADE_CORRECTIONS}),
after AS (SELECT *, row({QUOTE_COLUMNS}) AS quote FROM {quote_movements_sql("merged", "eod_quotes")})
SELECT a.* EXCLUDE (quote, {", ".join(_REPORT_VALUE_COLUMNS)}), if(b.symbol IS NULL, 'added', 'changed') AS change_type,
    {", ".join(f"b.{name} AS old_{name}, a.{name} AS new_{name}" for name in _REPORT_VALUE_COLUMNS)}
FROM (FROM after EXCEPT FROM before) a LEFT JOIN before b ON a.quote IS NOT DISTINCT FROM b.quote
"""

COVERED_JOB_IDS = f"""
SELECT 'extract__' || split_part(file_path, '/', 1) || '_' || split_part(file_path, '/', 2) AS job_id
FROM landing_files WHERE file_path LIKE 'csv/%' OR file_path LIKE 'json/%'
UNION
SELECT 'EOD_load_' || if(partition = 'T', 'trades_', 'quotes_') || trade_dt
FROM staged_events WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL
UNION
SELECT 'analytical_ETL_report_' || trade_dt FROM ({QUOTE_MOVEMENT_REPORT})
"""

JOB_STATUS_TABLE = """
SELECT *, count(*) OVER (PARTITION BY job_id) - 1 AS refused_count FROM job_runs
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY execution_time NULLS LAST, job_status NULLS LAST) = 1
"""

JOB_STATUS_LOOKUP = """
SELECT * FROM job_runs QUALIFY 1 = row_number() OVER (
    PARTITION BY job_id ORDER BY execution_time DESC NULLS LAST, job_status DESC NULLS LAST
)
"""

OUTSTANDING_JOBS = f"""
SELECT *, (SELECT count(*) FROM job_runs WHERE job_id = due.job_id) AS report_count
FROM ({COVERED_JOB_IDS}) due LEFT JOIN ({JOB_STATUS_LOOKUP}) USING (job_id)
WHERE job_status IS DISTINCT FROM 'succeeded'
"""
