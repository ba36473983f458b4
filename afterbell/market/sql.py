"""DuckDB SQL reference queries for this package, used by the tests to validate the Spark results."""

TRADE_ORDER = "row(event_tm, event_seq_nb, arrival_tm, trade_dt, exchange, trade_pr IS NOT NULL, trade_pr)"
QUOTE_ORDER = """row(event_tm, event_seq_nb, arrival_tm, trade_dt,
    bid_pr IS NOT NULL, bid_pr, bid_size, ask_pr IS NOT NULL, ask_pr, ask_size)"""
EVENT_KEY = "trade_dt, symbol, exchange, event_tm, event_seq_nb"
REPORT_COLUMNS = f"""{EVENT_KEY}, bid_pr, bid_size, ask_pr, ask_size,
    last_trade_pr, last_moving_avg_pr, bid_pr_movement, ask_pr_movement"""

USABLE_QUOTES = "(SELECT * FROM eod_quotes WHERE bid_pr > 0 AND bid_pr <= ask_pr)"
PRICED_TRADES = "(SELECT * FROM eod_trades WHERE trade_pr > 0)"
IDENTIFIED_EVENTS = """(
    SELECT * FROM staged_events
    WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
        AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL
)"""


def last_quotes_sql(quotes: str, keys: str) -> str:
    """Return SQL selecting the latest quote per `keys`, in tick order."""
    return f"(FROM {quotes} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {QUOTE_ORDER} DESC) = 1)"


def trade_moving_average_sql(trades: str) -> str:
    """Return SQL adding a row number, the moving average and the forward-filled price and average to `trades`."""
    return f"""(
    SELECT *, last_value(trade_pr IGNORE NULLS) OVER w AS last_trade_pr,
        last_value(moving_avg IGNORE NULLS) OVER w AS last_moving_avg_pr
    FROM (
        SELECT *, row_number() OVER w AS place,
            (sum(trade_pr) OVER pair * if(count(trade_pr) OVER pair = 2, 0.5, 1.0))::DECIMAL(21,18) AS moving_avg
        FROM {trades}
        WINDOW w AS (PARTITION BY symbol, exchange ORDER BY {TRADE_ORDER}), pair AS (w ROWS 1 PRECEDING)
    )
    WINDOW w AS (PARTITION BY symbol, exchange ORDER BY place)
)"""


def enriched_quotes(trades: str, quotes: str) -> str:
    """Return SQL that deduplicates `quotes` and as-of joins the last price and moving average of `trades`."""
    return f"""
SELECT q.*, last_trade_pr, last_moving_avg_pr
FROM (SELECT DISTINCT * FROM {quotes}) q
ASOF LEFT JOIN (
    FROM {trade_moving_average_sql(trades)} QUALIFY place = max(place) OVER (PARTITION BY symbol, exchange, event_tm)
) t USING (symbol, exchange, event_tm)
"""


def earlier_day_prices_sql(trades: str) -> str:
    """Return SQL selecting the first and closing trade of each series on the earlier day (2020-08-05)."""
    return f"""
SELECT trade_dt, symbol, exchange,
    min(event_tm) AS first_tm, first(trade_pr ORDER BY event_tm, {TRADE_ORDER} DESC) AS first_pr,
    max(event_tm) AS closing_tm, last(trade_pr ORDER BY {TRADE_ORDER}) AS closing_pr
FROM {trades} WHERE trade_dt = DATE '2020-08-05' GROUP BY trade_dt, symbol, exchange
"""


TRADE_MOVING_AVERAGE = f"SELECT {EVENT_KEY}, arrival_tm, trade_pr, moving_avg FROM {trade_moving_average_sql('eod_trades')}"

EARLIER_DAY_PRICES = earlier_day_prices_sql("eod_trades")

QUOTE_TRADE_TAPE = f"""
SELECT DISTINCT {EVENT_KEY}, arrival_tm, trade_pr, moving_avg, bid_pr, bid_size, ask_pr, ask_size,
    rec_type, last_trade_pr, last_moving_avg_pr
FROM (
    SELECT *, 'T' AS rec_type FROM {trade_moving_average_sql("eod_trades")}
    UNION ALL BY NAME
    SELECT *, 'Q' AS rec_type FROM ({enriched_quotes("eod_trades", "eod_quotes")})
)
"""

QUOTES_WITH_LAST_TRADE = f"""
SELECT q.*, last_trade_pr, t.event_tm AS last_trade_tm,
    epoch_us(q.event_tm) - epoch_us(t.event_tm) AS trade_age_us
FROM (SELECT DISTINCT * FROM eod_quotes) q
ASOF LEFT JOIN (
    SELECT symbol, exchange, event_tm, last(trade_pr ORDER BY {TRADE_ORDER}) AS last_trade_pr
    FROM eod_trades WHERE trade_pr IS NOT NULL GROUP BY symbol, exchange, event_tm
) t ON q.symbol = t.symbol AND q.exchange = t.exchange AND q.event_tm >= t.event_tm
"""

MOVEMENT_AGAINST_CLOSE = f"""
SELECT {REPORT_COLUMNS} FROM (
    SELECT q.*, bid_pr - closing_pr AS bid_pr_movement, ask_pr - closing_pr AS ask_pr_movement
    FROM ({enriched_quotes("eod_trades", "eod_quotes")}) q
    LEFT JOIN ({EARLIER_DAY_PRICES}) USING (symbol, exchange)
)
"""

DAILY_PRICE_BARS = f"""
SELECT *, lag(close_pr) OVER (PARTITION BY symbol, exchange ORDER BY trade_dt) AS previous_close_pr,
    close_pr - previous_close_pr AS close_change
FROM (
    SELECT trade_dt, symbol, exchange, first(trade_pr ORDER BY {TRADE_ORDER}) AS open_pr,
        max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
        last(trade_pr ORDER BY {TRADE_ORDER}) AS close_pr, count(*) AS trade_count
    FROM {PRICED_TRADES} GROUP BY trade_dt, symbol, exchange
)
"""


def previous_close_sql(quotes: str) -> str:
    """Return SQL joining each quote to the date and price of its series' previous close."""
    return f"""(
    SELECT q.*, c.trade_dt AS close_dt, close_pr AS closing_pr
    FROM {quotes} q ASOF LEFT JOIN ({DAILY_PRICE_BARS}) c
        ON q.symbol = c.symbol AND q.exchange = c.exchange AND q.trade_dt > c.trade_dt
)"""


MOVEMENT_AGAINST_PREVIOUS_CLOSE = f"""
SELECT *, bid_pr - closing_pr AS bid_pr_movement, ask_pr - closing_pr AS ask_pr_movement
FROM {previous_close_sql("(SELECT DISTINCT * FROM eod_quotes)")}
"""

DAILY_MOVEMENT_SUMMARY = f"""
SELECT trade_dt, symbol, exchange, closing_pr, count(*) AS quote_count,
    min(bid_pr_movement) AS low_bid_movement, max(ask_pr_movement) AS high_ask_movement,
    count(*) FILTER (bid_pr > closing_pr) AS above_count, count(*) FILTER (ask_pr < closing_pr) AS below_count
FROM ({MOVEMENT_AGAINST_PREVIOUS_CLOSE})
WHERE bid_pr > 0 AND bid_pr <= ask_pr AND closing_pr IS NOT NULL
GROUP BY ALL
"""

TOP_DAILY_MOVERS = f"""
SELECT trade_dt, exchange, direction,
    row_number() OVER (
        PARTITION BY trade_dt, exchange, direction ORDER BY -sign(close_change) * round(price_ratio, 13), symbol
    )::INTEGER AS mover_rank,
    symbol, close_pr, previous_close_pr, price_ratio
FROM (
    SELECT *, if(close_change > 0, 'up', 'down') AS direction, close_pr / previous_close_pr AS price_ratio
    FROM ({DAILY_PRICE_BARS}) WHERE close_change != 0
)
QUALIFY mover_rank <= 5
"""

DAILY_RETURNS = f"""
WITH closes AS (
    SELECT symbol, dense_rank() OVER (ORDER BY trade_dt) AS day_nb, last(trade_pr ORDER BY {TRADE_ORDER}) AS price
    FROM {PRICED_TRADES} GROUP BY symbol, trade_dt
)
SELECT today.symbol, today.day_nb, ln(today.price / before.price) AS log_return
FROM closes today JOIN closes before ON today.symbol = before.symbol AND today.day_nb = before.day_nb + 1
"""

MARKET_BETA = f"""
SELECT symbol, count(*) AS day_count, covar_pop(log_return, market) / nullif(var_pop(market), 0) AS beta,
    covar_pop(log_return, market) / nullif(stddev_pop(log_return) * stddev_pop(market), 0) AS correlation
FROM (SELECT *, median(log_return) OVER (PARTITION BY day_nb) AS market FROM ({DAILY_RETURNS}))
GROUP BY symbol HAVING count(*) >= 10
"""

SETTLED_TRADES = f"""(
    FROM {IDENTIFIED_EVENTS} WHERE partition = 'T'
    QUALIFY trade_pr > 0 AND trade_size > 0 AND 1 = row_number() OVER (
        PARTITION BY {EVENT_KEY} ORDER BY arrival_tm DESC, trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST
    )
)"""

DAILY_VWAP = f"""
SELECT trade_dt, symbol, count(*) AS trade_count, sum(trade_size)::BIGINT AS volume,
    sum(trade_pr::DECIMAL(28,14) * trade_size) AS turnover, turnover / volume AS vwap
FROM {SETTLED_TRADES} GROUP BY trade_dt, symbol
"""

INTRADAY_VOLUME_PROFILE = f"""
SELECT *, volume / sum(volume) OVER w AS volume_share,
    sum(volume) OVER (w ORDER BY slot_start) / sum(volume) OVER w AS cumulative_share
FROM (
    SELECT symbol, strftime(time_bucket(INTERVAL 30 MINUTES, event_tm), '%H:%M') AS slot_start,
        sum(trade_size)::BIGINT AS volume
    FROM {SETTLED_TRADES} GROUP BY ALL
)
WINDOW w AS (PARTITION BY symbol)
"""

ACTIVITY_ROLLUP = """
SELECT CASE grouping(trade_dt, exchange, symbol)
        WHEN 0 THEN 'symbol' WHEN 1 THEN 'exchange' WHEN 3 THEN 'day' ELSE 'total'
    END AS group_level,
    trade_dt, exchange, symbol, count(is_trade) AS trade_count, count(*) - count(is_trade) AS quote_count,
    quote_count / nullif(trade_count, 0) AS quotes_per_trade
FROM (SELECT *, true AS is_trade FROM eod_trades UNION ALL BY NAME FROM eod_quotes)
GROUP BY ROLLUP (trade_dt, exchange, symbol) HAVING count(*) > 0
"""

HEAVY_QUOTE_SYMBOLS = """
SELECT trade_dt, symbol, count(*) AS approx_rows, sum(count(*)) OVER (PARTITION BY trade_dt)::BIGINT AS day_rows
FROM eod_quotes GROUP BY trade_dt, symbol QUALIFY approx_rows * 50 >= day_rows
"""

TRADE_MOVING_AVERAGE_30MIN = """
SELECT *, count(trade_pr) OVER w AS trade_count, sum(trade_pr) OVER w / trade_count AS moving_avg
FROM eod_trades
WINDOW w AS (PARTITION BY symbol, exchange ORDER BY event_tm RANGE INTERVAL 30 MINUTES PRECEDING)
"""

TRADE_PRICE_EMA = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY {TRADE_ORDER}) AS place
    FROM {PRICED_TRADES}
), averaged AS (
    SELECT *, trade_pr::DOUBLE AS ema FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, 0.1 * n.trade_pr::DOUBLE + 0.9 * a.ema
    FROM numbered n JOIN averaged a ON n.symbol = a.symbol AND n.exchange = a.exchange AND n.place = a.place + 1
)
SELECT * EXCLUDE (place) FROM averaged
"""

REALIZED_VOLATILITY = f"""
SELECT trade_dt, symbol, exchange, count(step) AS return_count, sqrt(sum(step * step)) AS volatility
FROM (
    SELECT *, ln((bid_pr + ask_pr) / lag(bid_pr + ask_pr) OVER w) AS step
    FROM {last_quotes_sql(USABLE_QUOTES, "trade_dt, symbol, exchange, time_bucket(INTERVAL 5 MINUTES, event_tm)")}
    WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm)
)
GROUP BY ALL
"""

QUOTE_SNAPSHOTS = f"""
SELECT g.*, event_tm AS quote_tm, bid_pr, bid_size, ask_pr, ask_size
FROM (
    SELECT *, unnest(generate_series(trade_dt + TIME '09:30', trade_dt + TIME '16:00', INTERVAL 5 MINUTES))
        AS snapshot_tm
    FROM (SELECT DISTINCT trade_dt, symbol, exchange FROM eod_quotes)
) g
ASOF LEFT JOIN {last_quotes_sql("eod_quotes", "trade_dt, symbol, exchange, event_tm")} q
    ON g.trade_dt = q.trade_dt AND g.symbol = q.symbol AND g.exchange = q.exchange AND snapshot_tm >= event_tm
"""

TIME_WEIGHTED_SPREAD = f"""
SELECT trade_dt, symbol, exchange, sum(weight)::BIGINT AS quoted_us,
    sum((ask_pr - bid_pr)::DOUBLE * weight) / quoted_us AS mean_spread,
    sum((bid_size::HUGEINT + ask_size) * weight) / quoted_us AS mean_depth
FROM (
    SELECT *, epoch_us(least(lead(event_tm) OVER w, trade_dt + TIME '16:00'))
        - epoch_us(greatest(event_tm, trade_dt + TIME '09:30')) AS weight
    FROM eod_quotes WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY {QUOTE_ORDER})
)
WHERE weight > 0 AND bid_pr > 0 AND bid_pr <= ask_pr
GROUP BY trade_dt, symbol, exchange
"""

TRADES_WITH_PREVAILING_QUOTE = f"""
SELECT t.*, unnest(CASE WHEN t.event_tm - q.event_tm <= INTERVAL 60 SECONDS
    THEN struct_pack(quote_tm := q.event_tm, bid_pr, bid_size, ask_pr, ask_size) END)
FROM eod_trades t ASOF LEFT JOIN {last_quotes_sql(USABLE_QUOTES, "symbol, exchange, event_tm")} q
    ON t.symbol = q.symbol AND t.exchange = q.exchange AND t.event_tm > q.event_tm
"""

PREVAILING_MIDS = f"""(
    SELECT row(trade_dt, symbol, exchange) AS series_day, event_tm, (bid_pr + ask_pr)::DECIMAL(25,14) * 0.5 AS mid
    FROM {last_quotes_sql(USABLE_QUOTES, "trade_dt, symbol, exchange, event_tm")}
)"""

TRADE_SIDE_FLOW = f"""
WITH trades AS MATERIALIZED (
    SELECT *, row(trade_dt, symbol, exchange) AS series_day, row_number() OVER (ORDER BY {TRADE_ORDER}) AS place
    FROM {PRICED_TRADES}
), sides AS (
    SELECT t.*, coalesce(nullif(sign(trade_pr - mid), 0), sign(trade_pr - (
        SELECT arg_max(e.trade_pr, e.place) FROM trades e
        WHERE e.series_day = t.series_day AND e.place < t.place AND e.trade_pr != t.trade_pr
    ))) AS side
    FROM trades t ASOF LEFT JOIN {PREVAILING_MIDS} q ON t.series_day = q.series_day AND t.event_tm > q.event_tm
)
SELECT trade_dt, symbol, exchange, count(*) FILTER (side = 1) AS buy_count,
    count(*) FILTER (side = -1) AS sell_count, count(*) FILTER (side IS NULL) AS unknown_count,
    buy_count - sell_count AS net_flow
FROM sides GROUP BY trade_dt, symbol, exchange
"""

EXECUTION_SPREADS = f"""
SELECT trade_dt, symbol, exchange, count(*) AS trade_count,
    avg(2 * sign(trade_pr - m.mid) * (trade_pr - m.mid)) AS effective_spread,
    avg(2 * sign(trade_pr - m.mid) * (trade_pr - n.mid)) AS realized_spread,
    avg(2 * sign(trade_pr - m.mid) * (n.mid - m.mid)) AS price_impact
FROM (SELECT *, row(trade_dt, symbol, exchange) AS series_day FROM {PRICED_TRADES}) t
ASOF JOIN {PREVAILING_MIDS} m ON t.series_day = m.series_day AND t.event_tm > m.event_tm
ASOF JOIN {PREVAILING_MIDS} n ON t.series_day = n.series_day AND t.event_tm + INTERVAL 5 MINUTES >= n.event_tm
GROUP BY ALL
"""

QUOTES_AROUND_TRADES = """
SELECT * FROM eod_trades t, LATERAL (
    SELECT count(*) FILTER (q.event_tm < t.event_tm) AS quotes_before,
        count(*) FILTER (q.event_tm >= t.event_tm) AS quotes_after,
        min(bid_pr) FILTER (bid_pr > 0) AS low_bid_pr, max(ask_pr) FILTER (ask_pr > 0) AS high_ask_pr
    FROM eod_quotes q
    WHERE q.symbol = t.symbol AND q.exchange = t.exchange
        AND q.event_tm BETWEEN t.event_tm - INTERVAL 5 SECONDS AND t.event_tm + INTERVAL 5 SECONDS
)
"""


def _prevailing_sides_sql(events: str, comparison: str) -> str:
    """Return SQL joining each event to each `venue`'s prevailing quote, with null for a stale or invalid bid or ask."""
    return f"""(
    SELECT p.*, bid_size, ask_size, p.event_tm - q.event_tm <= INTERVAL 60 SECONDS AS fresh,
        CASE WHEN fresh AND bid_pr > 0 AND bid_size > 0 THEN bid_pr END AS bid,
        CASE WHEN fresh AND ask_pr > 0 AND ask_size > 0 THEN ask_pr END AS ask
    FROM (
        FROM {events} JOIN (SELECT DISTINCT trade_dt, symbol, exchange AS venue FROM eod_quotes)
        USING (trade_dt, symbol)
    ) p
    ASOF JOIN {last_quotes_sql("eod_quotes", "trade_dt, symbol, exchange, event_tm")} q
        ON p.trade_dt = q.trade_dt AND p.symbol = q.symbol AND p.venue = q.exchange
        AND p.event_tm {comparison} q.event_tm
)"""


BEST_BID_OFFER = f"""
SELECT trade_dt, symbol, event_tm,
    max(bid) AS best_bid_pr, sum(bid_size) FILTER (is_best_bid)::BIGINT AS best_bid_size,
    min(ask) AS best_ask_pr, sum(ask_size) FILTER (is_best_ask)::BIGINT AS best_ask_size,
    CASE sign(max(bid) - min(ask))
        WHEN 1 THEN 'crossed' WHEN 0 THEN 'locked' WHEN -1 THEN 'normal' ELSE 'incomplete'
    END AS market_state
FROM (
    SELECT *, bid = max(bid) OVER w AS is_best_bid, ask = min(ask) OVER w AS is_best_ask
    FROM {_prevailing_sides_sql("(SELECT DISTINCT trade_dt, symbol, event_tm FROM eod_quotes)", ">=")}
    WINDOW w AS (PARTITION BY trade_dt, symbol, event_tm)
)
GROUP BY ALL
"""

TRADE_THROUGHS = f"""
SELECT {EVENT_KEY}, arrival_tm, trade_pr, max(bid) AS away_bid_pr, min(ask) AS away_ask_pr,
    greatest(away_bid_pr - trade_pr, trade_pr - away_ask_pr) AS shortfall
FROM {_prevailing_sides_sql(PRICED_TRADES, ">")} WHERE venue != exchange
GROUP BY {EVENT_KEY}, arrival_tm, trade_pr HAVING shortfall > 0
"""

_TRADABLE_QUOTES = f"(FROM {USABLE_QUOTES} WHERE bid_size > 0 AND ask_size > 0 AND ask_pr <= bid_pr + bid_pr)"

MOVING_AVERAGE_BACKTEST = f"""
WITH holdings AS (
    SELECT *, row_number() OVER w AS place, if(lead(event_tm) OVER w IS NULL, 0, coalesce(last_value(
        CASE WHEN last_trade_pr > last_moving_avg_pr THEN 1 WHEN last_trade_pr < last_moving_avg_pr THEN -1 END
        IGNORE NULLS) OVER w, 0)) AS holding
    FROM ({enriched_quotes("eod_trades", _TRADABLE_QUOTES)})
    WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY {QUOTE_ORDER})
), orders AS (
    SELECT *, holding - lag(holding, 1, 0) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY place) AS bought
    FROM holdings
), days AS (
    SELECT trade_dt, symbol, exchange, count(*) FILTER (bought != 0) AS order_count,
        sum(-bought * if(bought > 0, ask_pr, bid_pr)::DECIMAL(28,14)) AS profit
    FROM orders GROUP BY ALL
)
SELECT *,
    greatest(max(total_profit) OVER (PARTITION BY symbol, exchange ORDER BY trade_dt), 0) - total_profit AS drawdown
FROM (SELECT *, sum(profit) OVER (PARTITION BY symbol, exchange ORDER BY trade_dt) AS total_profit FROM days)
"""

MARKET_INDEX = f"""
WITH members AS (FROM ({DAILY_PRICE_BARS}) WHERE previous_close_pr IS NOT NULL),
bases AS (
    SELECT trade_dt, exchange, 100 * coalesce(product(geomean(close_pr / previous_close_pr)) OVER (
        PARTITION BY exchange ORDER BY trade_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS base
    FROM members GROUP BY trade_dt, exchange
), priced AS (
    SELECT m.*, coalesce(price, previous_close_pr) AS price
    FROM (SELECT *, trade_dt + TIME '09:30:00' + to_minutes(unnest(range(391))) AS mark_tm FROM members) m
    ASOF LEFT JOIN (
        SELECT trade_dt, symbol, exchange, event_tm AS mark_tm, last(trade_pr ORDER BY {TRADE_ORDER}) AS price
        FROM {PRICED_TRADES} GROUP BY ALL
    ) USING (trade_dt, symbol, exchange, mark_tm)
)
SELECT trade_dt, exchange, mark_tm, count(*) AS member_count,
    count(*) FILTER (price > previous_close_pr) AS advancing_count,
    count(*) FILTER (price < previous_close_pr) AS declining_count,
    base * geomean(price / previous_close_pr) AS index_level
FROM priced JOIN bases USING (trade_dt, exchange) GROUP BY trade_dt, exchange, mark_tm, base
"""
