"""DuckDB reference queries for this package's exact results, used by the tests to validate the Spark output."""

from afterbell.market.sql import (
    DAILY_RETURNS,
    REALIZED_VOLATILITY,
    USABLE_QUOTES,
    last_quotes_sql,
)

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE daily AS ({DAILY_RETURNS}), links AS (
    SELECT a.symbol, b.symbol AS peer FROM daily a JOIN daily b USING (day_nb) GROUP BY ALL
    HAVING count(*) >= 15 AND corr(a.log_return, b.log_return) BETWEEN 0.8 AND 1.1
), reached AS (
    SELECT symbol, symbol AS peer FROM daily GROUP BY symbol HAVING count(*) >= 15
    UNION
    SELECT reached.symbol, links.peer FROM reached JOIN links ON reached.peer = links.symbol
)
SELECT symbol, min(peer) AS group_symbol, count(*) OVER (PARTITION BY min(peer)) AS group_size
FROM reached GROUP BY symbol
"""

LIQUIDITY_FEATURES = """
SELECT symbol, exchange, ln(count(*)) AS log_quotes, ln(avg((ask_pr - bid_pr) / ask_pr)) AS log_spread,
    ln(avg(bid_size::BIGINT + ask_size)) AS log_depth
FROM eod_quotes WHERE bid_pr > 0 AND bid_pr < ask_pr AND bid_size > 0 AND ask_size > 0 GROUP BY ALL
"""

_USABLE_QUOTES_WITH_SIZE = f"(FROM {USABLE_QUOTES} WHERE bid_size > 0 AND ask_size > 0)"

MID_MOVES = f"""
SELECT trade_dt, symbol, exchange, event_tm, bid_size / (bid_size::BIGINT + ask_size) AS imbalance,
    lead(bid_pr + ask_pr) OVER w > bid_pr + ask_pr AS went_up
FROM {last_quotes_sql(_USABLE_QUOTES_WITH_SIZE, "trade_dt, symbol, exchange, event_tm")}
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm)
QUALIFY lead(bid_pr + ask_pr) OVER w != bid_pr + ask_pr
"""

VOLATILITY_FORECAST = f"""
WITH examples AS (
    SELECT *, ln(volatility) AS y, lag(ln(volatility)) OVER w AS a,
        avg(ln(volatility)) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS b
    FROM ({REALIZED_VOLATILITY}) WHERE volatility > 0
    WINDOW w AS (PARTITION BY symbol, exchange ORDER BY trade_dt) QUALIFY row_number() OVER w > 5
), model AS (
    SELECT nullif(var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2, 0) AS determinant,
        (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant AS slope_a,
        (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant AS slope_b,
        avg(y) - slope_a * avg(a) - slope_b * avg(b) AS intercept
    FROM examples WHERE trade_dt < DATE '2020-08-03'
)
SELECT trade_dt, symbol, exchange, volatility,
    (SELECT exp(intercept + slope_a * a + slope_b * b) FROM model) AS forecast
FROM examples WHERE trade_dt >= DATE '2020-08-03'
"""

MINUTE_ACTIVITY = """
WITH ticks AS (
    SELECT *, 'T' AS rec_type, if(trade_pr > 0, trade_pr::DOUBLE, NULL) AS price FROM eod_trades
    UNION ALL BY NAME
    SELECT *, 'Q' AS rec_type, if(bid_pr > 0 AND bid_pr <= ask_pr, (bid_pr + ask_pr) / 2, NULL) AS price FROM eod_quotes
)
SELECT symbol, date_trunc('minute', event_tm) AS minute_start,
    count(*) FILTER (rec_type = 'Q') AS quote_count, count(*) FILTER (rec_type = 'T') AS trade_count,
    avg(1e4 * if(price > 0, (ask_pr - bid_pr) / ask_pr, NULL)) AS spread_bp,
    avg(bid_size::BIGINT + ask_size) FILTER (bid_size > 0 AND ask_size > 0) AS depth,
    1e4 * ln(max(price) / min(price)) AS range_bp
FROM ticks GROUP BY ALL
"""
