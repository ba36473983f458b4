"""Reference DuckDB queries for the final results of the streaming jobs, used by the tests to validate the Spark code."""

from afterbell.market.sql import (
    EVENT_KEY,
    IDENTIFIED_EVENTS,
    PRICED_TRADES,
    TRADE_ORDER,
    USABLE_QUOTES,
    enriched_quotes,
    previous_close_sql,
)

LATEST_TRADES = f"""
SELECT {EVENT_KEY}, arrival_tm, trade_pr, trade_size FROM {IDENTIFIED_EVENTS} WHERE partition = 'T'
QUALIFY 1 = row_number() OVER (
    PARTITION BY {EVENT_KEY} ORDER BY arrival_tm DESC, trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST
)
"""

ENRICHED_QUOTES = enriched_quotes("eod_trades", "eod_quotes")

MOVEMENT_ALERTS = f"""
SELECT trade_dt, symbol, exchange,
    CASE WHEN bid_pr > 1.03 * closing_pr::DECIMAL(25,14) THEN 'up'
        WHEN ask_pr < 0.97 * closing_pr::DECIMAL(25,14) THEN 'down' END AS direction,
    closing_pr, min(event_tm) AS first_breach_tm, count(*) AS breach_count
FROM {previous_close_sql(USABLE_QUOTES)} WHERE direction IS NOT NULL GROUP BY ALL
"""

MINUTE_BARS = f"""
SELECT symbol, exchange, date_trunc('minute', event_tm) AS bar_start,
    first(trade_pr ORDER BY {TRADE_ORDER}) AS open_pr, max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
    last(trade_pr ORDER BY {TRADE_ORDER}) AS close_pr, count(*) AS trade_count
FROM {PRICED_TRADES} GROUP BY symbol, exchange, bar_start
"""

QUOTE_BURSTS = f"""
WITH gaps AS (
    SELECT *, event_tm - lag(event_tm) OVER (PARTITION BY symbol, exchange ORDER BY event_tm) AS gap
    FROM (SELECT DISTINCT {EVENT_KEY} FROM eod_quotes)
), runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 2 SECONDS) OVER w AS run
    FROM gaps WINDOW w AS (PARTITION BY symbol, exchange ORDER BY event_tm)
)
SELECT symbol, exchange, min(event_tm) AS burst_start, max(event_tm) AS burst_end, count(*) AS event_count
FROM runs GROUP BY symbol, exchange, run HAVING count(*) >= 5
"""

FEED_PERIODS = """
SELECT exchange, period_start, count(*) FILTER (partition = 'T') AS trade_count,
    count(*) FILTER (partition = 'Q') AS quote_count, count(*) FILTER (delay_us > 60000000) AS delayed_count,
    max(delay_us) AS max_delay_us
FROM (
    SELECT *, epoch_us(arrival_tm) - epoch_us(event_tm) AS delay_us,
        time_bucket(INTERVAL 5 MINUTES, arrival_tm) - to_minutes(unnest([0, 5, 10])) AS period_start
    FROM staged_events
)
WHERE partition IN ('T', 'Q') AND exchange IS NOT NULL AND delay_us IS NOT NULL
GROUP BY ALL
"""

TRADE_QUOTE_MATCHES = f"""
SELECT DISTINCT symbol, exchange, t.event_tm AS trade_tm, t.event_seq_nb AS trade_seq_nb, trade_pr,
    q.event_tm AS quote_tm, q.event_seq_nb AS quote_seq_nb,
    CASE WHEN bid_pr = ask_pr THEN 'both' WHEN trade_pr = bid_pr THEN 'bid' ELSE 'ask' END AS side
FROM {PRICED_TRADES} t JOIN eod_quotes q USING (symbol, exchange)
WHERE q.event_tm BETWEEN t.event_tm - INTERVAL 2 SECONDS AND t.event_tm AND trade_pr IN (bid_pr, ask_pr)
"""
