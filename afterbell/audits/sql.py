"""DuckDB SQL reference queries that the tests use to validate this package's Spark results."""

from afterbell.market.sql import (
    EVENT_KEY,
    IDENTIFIED_EVENTS,
    PRICED_TRADES,
    TRADE_ORDER,
)
from afterbell.schemas import EVENT_COLUMNS, HEADER_FIELDS, VALUE_COLUMNS_BY_RECORD_TYPE
from afterbell.sources.sql import (
    ALL_FIELDS,
    CSV_FIELDS,
    JSON_FIELDS,
    events_sql,
    typed_fields_sql,
)

DELIVERY_SUMMARY = """
SELECT parts[1] || '_' || parts[2] AS source_label, parts[1] AS source_format, parts[2] AS folder_date,
    count(*) AS file_count, max(modified_tm) AS last_modified_tm
FROM (SELECT *, string_split(file_path, '/') AS parts FROM landing_files)
WHERE file_path LIKE 'csv/%' OR file_path LIKE 'json/%'
GROUP BY ALL
"""

DELIVERY_RECONCILIATION = rf"""
SELECT file_path, count(modified_tm) > 0 AS listed,
    regexp_full_match(file_path, '(csv/[^/]*/NYSE|json/[^/]*/NASDAQ)/[^/]*\.txt') AS picked_up,
    count(partition) AS line_count, count(*) FILTER (partition = 'T') AS trade_count,
    count(*) FILTER (partition = 'Q') AS quote_count, count(*) FILTER (partition = 'B') AS bad_count,
    count(*) FILTER (trade_dt::VARCHAR != split_part(file_path, '/', 2)) AS off_date_count
FROM landing_files FULL JOIN ({events_sql(ALL_FIELDS, "file_path,")}) USING (file_path)
GROUP BY file_path
"""

RESENT_LINES = r"""
SELECT file_path, count(*) AS line_count, count(*) - count(DISTINCT line) AS repeated_count,
    count(*) FILTER (file_path != first_path) AS resent_count
FROM (
    SELECT *, first(file_path) OVER (PARTITION BY line ORDER BY modified_tm NULLS LAST, file_path) AS first_path
    FROM (
        FROM csv_lines WHERE regexp_full_match(file_path, 'csv/[^/]*/NYSE/[^/]*\.txt')
        UNION ALL
        FROM json_lines WHERE regexp_full_match(file_path, 'json/[^/]*/NASDAQ/[^/]*\.txt')
    ) LEFT JOIN landing_files USING (file_path)
)
GROUP BY file_path
"""

JSON_KEY_DRIFT = """
SELECT split_part(file_path, '/', 2) AS folder_date, key AS json_key,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS value_type,
    count(*) AS line_count,
    key IN ('trade_dt', 'file_tm', 'event_type', 'symbol', 'event_tm', 'event_seq_nb', 'exchange',
        'price', 'size', 'bid_pr', 'bid_size', 'ask_pr', 'ask_size') AS expected
FROM json_lines, json_each(CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END)
GROUP BY ALL
"""

BAD_RECORD_REPORT = """
SELECT bad_rec, count(*) AS occurrences, length(bad_rec)::INTEGER AS char_count,
    CASE WHEN regexp_full_match(bad_rec, ' *') THEN 'blank' WHEN regexp_matches(bad_rec, '^ *[{[]') THEN 'json'
        ELSE 'text' END AS looks_like
FROM staged_events WHERE partition = 'B' GROUP BY bad_rec
"""


def _first_null_field_sql(prefix: str) -> str:
    branches = [
        f"WHEN rec_type = '{rec_type}' AND {prefix}{name} IS NULL THEN '{name}'"
        for rec_type, value_columns in VALUE_COLUMNS_BY_RECORD_TYPE.items()
        for name in (*HEADER_FIELDS, *value_columns)
    ]
    return f"CASE {' '.join(branches)} END"


REJECT_REASONS = f"""
SELECT source_format, line_id, file_path,
    CASE WHEN NOT is_object THEN 'not_object' WHEN coalesce(rec_type, '') NOT IN ('T', 'Q') THEN 'unknown_kind'
        WHEN missing IS NOT NULL THEN 'missing_field' WHEN malformed IS NOT NULL THEN 'bad_value' END AS reason,
    coalesce(missing, malformed) AS field_name
FROM (SELECT *, {_first_null_field_sql("raw_")} AS missing, {_first_null_field_sql("")} AS malformed FROM ({typed_fields_sql(ALL_FIELDS)}))
WHERE reason IS NOT NULL
"""

_QUARANTINE = "(SELECT bad_rec AS line FROM staged_events WHERE partition = 'B' AND ltrim(bad_rec, ' ')"
_REPAIRED_FIELDS = f"""
SELECT * REPLACE (
    upper(raw_rec_type) AS raw_rec_type, replace(raw_trade_dt, '/', '-') AS raw_trade_dt,
    replace(raw_arrival_tm, 'T', ' ') || if(raw_arrival_tm LIKE '%.%', '', '.0') AS raw_arrival_tm,
    replace(raw_event_tm, 'T', ' ') || if(raw_event_tm LIKE '%.%', '', '.0') AS raw_event_tm
)
FROM (
    SELECT line, trim(COLUMNS('raw_.*'), ' ') FROM (
        {JSON_FIELDS.format(lines=_QUARANTINE + " LIKE '{%')")}
        UNION ALL
        {CSV_FIELDS.format(lines=_QUARANTINE + " NOT LIKE '{%')")}
    )
)
"""

QUARANTINE_REPLAY = events_sql(_REPAIRED_FIELDS)

STAGED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT partition AS kind, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
    FROM staged_events GROUP BY partition"""
    for name in EVENT_COLUMNS
    if name != "partition"
)

STORED_TICKS = """(
    SELECT 'T' AS rec_type, * FROM eod_trades UNION ALL BY NAME SELECT 'Q' AS rec_type, * FROM eod_quotes
)"""

STORED_DATE_INVENTORY = f"""
SELECT rec_type, trade_dt::VARCHAR AS date_label, count(*) AS row_count, count(DISTINCT tick) AS distinct_rows,
    count(DISTINCT (symbol, exchange, event_tm, event_seq_nb)) AS event_count,
    count(DISTINCT (symbol, exchange)) AS series_count, max(arrival_tm) AS last_arrival_tm
FROM {STORED_TICKS} tick GROUP BY ALL
"""

QUOTE_VALIDITY_AUDIT = """
SELECT trade_dt, exchange, count(*) AS quote_count, count(*) FILTER (gap IS NULL) AS null_price,
    count(gap) FILTER (NOT priced) AS bad_price, count(gap) FILTER (priced AND NOT sized) AS bad_size,
    count(*) FILTER (priced AND sized AND gap < 0) AS crossed,
    count(*) FILTER (priced AND sized AND gap = 0) AS locked,
    count(*) FILTER (priced AND sized AND gap > 0) AS sound
FROM (
    SELECT *, ask_pr - bid_pr AS gap, least(bid_pr, ask_pr) > 0 AS priced, least(bid_size, ask_size) > 0 AS sized
    FROM eod_quotes
)
GROUP BY ALL
"""

MISSPELT_SERIES = f"""
WITH ticks AS (FROM {STORED_TICKS})
SELECT *, (SELECT count(*) FROM ticks WHERE symbol = s.meant_symbol AND exchange = s.meant_exchange) AS meant_tick_count
FROM (
    SELECT symbol, exchange, count(*) FILTER (rec_type = 'T') AS trade_count,
        count(*) FILTER (rec_type = 'Q') AS quote_count,
        upper(trim(symbol, ' ')) AS meant_symbol, upper(trim(exchange, ' ')) AS meant_exchange
    FROM ticks GROUP BY symbol, exchange
) s
WHERE symbol != meant_symbol OR exchange != meant_exchange
"""

UNREPORTED_QUOTES = """
WITH traded AS (SELECT symbol, exchange FROM eod_trades WHERE trade_dt = DATE '2020-08-05')
SELECT symbol, exchange, count(*) AS dropped_quotes,
    (SELECT max(t.trade_dt) FROM eod_trades t
        WHERE t.symbol = q.symbol AND t.exchange = q.exchange AND t.trade_dt < DATE '2020-08-05') AS last_trade_dt,
    symbol IN (SELECT symbol FROM traded) AS traded_elsewhere
FROM (SELECT DISTINCT * FROM eod_quotes ANTI JOIN traded USING (symbol, exchange)) q
GROUP BY symbol, exchange
"""

STORED_AND_STAGED_TRADES = f"""(
    SELECT * FROM eod_trades
    UNION
    SELECT {EVENT_KEY}, arrival_tm, trade_pr FROM {IDENTIFIED_EVENTS} WHERE partition = 'T'
)"""

TRADE_VERSION_HISTORY = f"""
SELECT {EVENT_KEY}, trade_pr, dense_rank() OVER w::INTEGER AS version_nb, arrival_tm AS valid_from,
    min(arrival_tm) OVER (w GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS valid_to, valid_to IS NULL AS is_current
FROM {STORED_AND_STAGED_TRADES} WINDOW w AS (PARTITION BY {EVENT_KEY} ORDER BY arrival_tm)
"""

TRADES_AS_OF = f"""
SELECT *, max(arrival_tm) OVER w > TIMESTAMP '2020-08-07 12:00:00' AS revised_later
FROM {STORED_AND_STAGED_TRADES} WINDOW w AS (PARTITION BY {EVENT_KEY})
QUALIFY arrival_tm = max(arrival_tm) FILTER (arrival_tm <= TIMESTAMP '2020-08-07 12:00:00') OVER w
"""

STAGE_STORE_RECONCILIATION = f"""
WITH sides AS (
    SELECT side, {EVENT_KEY}, arrival_tm, list_sort(list(DISTINCT (bid_pr, bid_size, ask_pr, ask_size))) AS books
    FROM (
        FROM (
            SELECT 'staged' AS side, * FROM {IDENTIFIED_EVENTS} WHERE partition = 'Q'
            UNION ALL BY NAME
            SELECT 'stored' AS side, * FROM eod_quotes
        )
        QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY side, {EVENT_KEY})
    )
    GROUP BY ALL
)
SELECT trade_dt, count(*) FILTER (b.side IS NULL) AS only_staged, count(*) FILTER (a.side IS NULL) AS only_stored,
    count(*) FILTER (a.arrival_tm > b.arrival_tm) AS staged_newer,
    count(*) FILTER (a.arrival_tm < b.arrival_tm) AS stored_newer,
    count(*) FILTER (a.arrival_tm = b.arrival_tm AND a.books IS NOT DISTINCT FROM b.books) AS matching,
    count(*) FILTER (a.arrival_tm = b.arrival_tm AND a.books IS DISTINCT FROM b.books) AS differing
FROM (FROM sides WHERE side = 'staged') a FULL JOIN (FROM sides WHERE side = 'stored') b USING ({EVENT_KEY})
GROUP BY trade_dt
"""

CORRECTION_SUMMARY = f"""
SELECT partition AS rec_type, trade_dt, exchange, count(DISTINCT ({EVENT_KEY})) AS event_count,
    count(DISTINCT ({EVENT_KEY})) FILTER (age_us > 0) AS corrected_events,
    count(*) FILTER (age_us > 0) AS superseded_rows, max(age_us) AS longest_correction_us
FROM (
    SELECT *, epoch_us(max(arrival_tm) OVER (PARTITION BY partition, {EVENT_KEY})) - epoch_us(arrival_tm) AS age_us
    FROM {IDENTIFIED_EVENTS}
)
GROUP BY partition, trade_dt, exchange
"""

CONFLICTING_VERSIONS = f"""
SELECT partition AS rec_type, {EVENT_KEY}, arrival_tm,
    if(partition = 'T', count(DISTINCT (trade_pr, trade_size)), count(DISTINCT (bid_pr, bid_size, ask_pr, ask_size)))
        AS variant_count,
    count(*) AS row_count
FROM (FROM {IDENTIFIED_EVENTS} QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY partition, {EVENT_KEY}))
GROUP BY partition, {EVENT_KEY}, arrival_tm HAVING variant_count > 1
"""

SEQUENCE_GAPS = f"""
SELECT rec_type, trade_dt, symbol, exchange, below + 1 AS gap_from, event_seq_nb - 1 AS gap_to,
    event_seq_nb::BIGINT - below - 1 AS missing_count
FROM (
    SELECT *, lag(event_seq_nb) OVER w AS below FROM {STORED_TICKS}
    WINDOW w AS (PARTITION BY rec_type, trade_dt, symbol, exchange ORDER BY event_seq_nb)
)
WHERE missing_count > 0
"""

ARRIVAL_DELAYS = f"""
SELECT rec_type, trade_dt, exchange, len(delays) AS row_count,
    delays[ceil(50 * row_count / 100)::BIGINT] AS p50_us, delays[ceil(95 * row_count / 100)::BIGINT] AS p95_us,
    delays[ceil(99 * row_count / 100)::BIGINT] AS p99_us, delays[-1] AS max_us, early_count, next_day_count
FROM (
    SELECT rec_type, trade_dt, exchange, list_sort(list(epoch_us(arrival_tm) - epoch_us(event_tm))) AS delays,
        count(*) FILTER (arrival_tm < event_tm) AS early_count,
        count(*) FILTER (arrival_tm::DATE > trade_dt) AS next_day_count
    FROM {STORED_TICKS} GROUP BY ALL
)
"""

OUT_OF_ORDER_ARRIVALS = """
SELECT trade_dt, exchange, count(*) AS quote_count, count(*) FILTER (lateness > 0) AS overtaken_count,
    count(*) FILTER (lateness > 60000000) AS over_minute_count, greatest(max(lateness), 0) AS max_lateness_us
FROM (
    SELECT *, epoch_us(max(event_tm) OVER w) - epoch_us(event_tm) AS lateness FROM eod_quotes
    WINDOW w AS (PARTITION BY trade_dt, exchange ORDER BY arrival_tm RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
GROUP BY ALL
"""

QUOTE_GAPS = """
WITH marks AS (
    SELECT DISTINCT trade_dt, symbol, exchange,
        unnest([trade_dt + TIME '09:30', event_tm, trade_dt + TIME '16:00']) AS silent_from
    FROM eod_quotes
), silences AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY silent_from) AS silent_to
    FROM marks WHERE silent_from BETWEEN trade_dt + TIME '09:30' AND trade_dt + TIME '16:00'
    QUALIFY silent_to - silent_from > INTERVAL 30 MINUTES
)
SELECT *, epoch_us(silent_to) - epoch_us(silent_from) AS silence_us, (
    SELECT count(*) FROM eod_quotes q
    WHERE q.trade_dt = s.trade_dt AND q.symbol = s.symbol AND q.exchange != s.exchange
        AND event_tm > silent_from AND event_tm < silent_to
) AS quotes_elsewhere
FROM silences s
"""

PRICE_SPIKES = f"""
SELECT * EXCLUDE (prices),
    (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1])::DECIMAL(25,14) * 0.5 AS median_pr,
    len(prices)::INTEGER AS neighbour_count
FROM (
    SELECT *, list_sort(list(trade_pr) OVER (
        PARTITION BY symbol, exchange ORDER BY {TRADE_ORDER}
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
    )) AS prices
    FROM (SELECT DISTINCT * FROM {PRICED_TRADES})
)
WHERE neighbour_count >= 4 AND abs(trade_pr - median_pr) > 0.1 * median_pr
"""

CLIPPED_DAILY_PRICE = f"""
WITH RECURSIVE clipping AS (
    SELECT trade_dt, symbol, exchange, count(*) AS total, 0 AS rounds, list(trade_pr) AS prices
    FROM {PRICED_TRADES} GROUP BY trade_dt, symbol, exchange
    UNION ALL
    SELECT trade_dt, symbol, exchange, total, rounds + 1, kept FROM (
        SELECT *, [price FOR price IN prices IF abs(price - mean) <= 3 * deviation + 1e-12] AS kept
        FROM (SELECT *, list_avg(prices) AS mean, list_stddev_samp(prices) AS deviation FROM clipping)
    )
    WHERE len(kept) < len(prices) AND len(prices) > 1
)
SELECT trade_dt, symbol, exchange, len(prices) AS kept_count, total - len(prices) AS removed_count, rounds,
    list_avg(prices) AS mean_pr, list_min(prices) AS low_pr, list_max(prices) AS high_pr
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY trade_dt, symbol, exchange)
"""
