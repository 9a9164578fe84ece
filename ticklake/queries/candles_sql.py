"""DuckDB reference SQL for the queries in `candles`."""

from ticklake.queries.shared_sql import HOURLY_RETURNS, SERIES_CANDLES

_SERIES_DAYS = f"""{SERIES_CANDLES},
days AS (
    SELECT symbol, exchange, sector, event_date, arg_min(open, window_start) AS day_open,
        arg_max(close, window_start) AS day_close,
        (day_close - day_open) / day_open * 100 AS pct_change
    FROM series
    GROUP BY symbol, exchange, sector, event_date
)"""

_PAIRS = f"""{HOURLY_RETURNS},
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_hours,
        if(least(stddev_pop(a.value), stddev_pop(b.value)) > 1e-15, corr(a.value, b.value), NULL)
            AS correlation
    FROM hourly AS a JOIN hourly AS b ON a.hour = b.hour AND a.symbol < b.symbol
    GROUP BY ALL
    HAVING count(*) >= 10
)"""

ROLLED_UP_CANDLES = """
SELECT width_minutes, time_bucket(to_minutes(width_minutes), window_start) AS bar_start,
    symbol, exchange, sector, arg_min(open, window_start) AS open, max(high) AS high,
    min(low) AS low, arg_max(close, window_start) AS close, sum(volume)::BIGINT AS volume,
    sum(turnover) AS turnover, sum(tick_count)::BIGINT AS tick_count, count(*) AS candles,
    avg(avg_spread) AS avg_spread
FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM (SELECT DISTINCT * FROM minute_candles))
GROUP BY ALL
"""

GAP_FILLED_CANDLES = f"""
WITH {SERIES_CANDLES},
grid AS (
    SELECT symbol, exchange, sector,
        unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
    FROM series
    GROUP BY symbol, exchange, sector, event_date
),
carried AS (
    SELECT grid.*, open, high, low, volume, tick_count, window_start IS NULL AS filled,
        last_value(close IGNORE NULLS)
            OVER (PARTITION BY grid.symbol, grid.exchange, grid.sector ORDER BY minute) AS close
    FROM grid LEFT JOIN series ON minute = window_start AND grid.symbol = series.symbol
        AND grid.exchange IS NOT DISTINCT FROM series.exchange
        AND grid.sector IS NOT DISTINCT FROM series.sector
)
SELECT symbol, exchange, sector, minute AS window_start, coalesce(open, close) AS open,
    coalesce(high, close) AS high, coalesce(low, close) AS low, close,
    if(filled, 0, volume) AS volume, if(filled, 0, tick_count) AS tick_count, filled
FROM carried
"""

TRAILING_STATISTICS = f"""
WITH {SERIES_CANDLES}
SELECT symbol, exchange, sector, window_start, count(*) OVER frame AS candles,
    avg(close) OVER frame AS mean_close,
    stddev_pop((close - open) / open * 100) OVER frame AS return_volatility_pct,
    max(high) OVER frame AS channel_high, min(low) OVER frame AS channel_low
FROM series
WINDOW frame AS (
    PARTITION BY symbol, exchange, sector ORDER BY window_start RANGE INTERVAL 29 MINUTE PRECEDING
)
"""

RETURNS_BY_DAY = f"""
WITH {_SERIES_DAYS}
SELECT * EXCLUDE (pct_change), lag(day_close) OVER history AS prev_close,
    (day_open - prev_close) / prev_close * 100 AS overnight_pct,
    (day_close - prev_close) / prev_close * 100 AS return_pct,
    if(row_number() OVER history >= 5, avg(day_close) OVER (history ROWS 4 PRECEDING), NULL)
        AS mean_close_5d
FROM days
WINDOW history AS (PARTITION BY symbol, exchange, sector ORDER BY event_date)
"""

WORST_DRAWDOWNS = f"""
WITH {SERIES_CANDLES},
falls AS (
    SELECT *, max(close) OVER (PARTITION BY symbol, exchange, sector ORDER BY window_start) AS peak,
        (peak - close) / peak * 100 AS fall
    FROM series
),
marked AS (
    SELECT *, first(if(fall > 0, window_start, NULL)) OVER deepest AS trough_time,
        first(if(fall > 0, peak, NULL)) OVER deepest AS lost_peak
    FROM falls
    WINDOW deepest AS (PARTITION BY symbol, exchange, sector ORDER BY fall DESC, window_start)
)
SELECT symbol, exchange, sector, max(fall) AS max_drawdown_pct,
    min(window_start) FILTER (close = lost_peak) AS peak_time, trough_time,
    min(window_start) FILTER (close >= lost_peak AND window_start > trough_time) AS recovery_time
FROM marked
GROUP BY ALL
"""

TOP_MOVERS = f"""
WITH {_SERIES_DAYS}
SELECT event_date, if(pct_change > 0, 'gainer', 'loser') AS direction,
    (row_number() OVER (
        PARTITION BY event_date, pct_change > 0
        ORDER BY abs(pct_change) DESC, symbol, exchange NULLS LAST, sector NULLS LAST
    ))::INT AS place,
    symbol, exchange, sector, pct_change
FROM days
WHERE pct_change <> 0
QUALIFY place <= 5
"""

SECTOR_BREADTH = f"""
WITH {_SERIES_DAYS}
SELECT sector, event_date, count(*) FILTER (day_close > day_open) AS advancers,
    count(*) FILTER (day_close < day_open) AS decliners,
    count(*) FILTER (day_close = day_open) AS unchanged, avg(pct_change) AS avg_pct_change,
    100 * product(1 + avg(pct_change) / 100) OVER (PARTITION BY sector ORDER BY event_date)
        AS index_level
FROM days
GROUP BY sector, event_date
"""

TURNOVER_SUBTOTALS = """
SELECT event_date, exchange, sector, grouping(event_date) = 1 AS all_dates,
    grouping(exchange) = 1 AS all_exchanges, grouping(sector) = 1 AS all_sectors,
    sum(turnover) AS turnover, sum(volume)::BIGINT AS volume, count(*) AS candles,
    count(DISTINCT symbol) AS symbols
FROM (SELECT DISTINCT * FROM minute_candles)
GROUP BY CUBE (event_date, exchange, sector)
HAVING count(*) > 0
"""

VOLUME_CURVE = """
WITH shares AS (
    SELECT *, ((hour(window_start) * 60 + minute(window_start)) // 15 * 15)::INT AS slot_minute,
        volume / sum(volume) OVER (PARTITION BY symbol, event_date)
            / count(DISTINCT event_date) OVER (PARTITION BY symbol) AS share
    FROM (SELECT DISTINCT * FROM minute_candles WHERE volume > 0)
)
SELECT symbol, slot_minute, sum(volume)::BIGINT AS volume,
    count(DISTINCT event_date) AS active_days, sum(share) AS mean_share,
    sum(sum(share)) OVER (PARTITION BY symbol ORDER BY slot_minute) AS cum_share
FROM shares
GROUP BY symbol, slot_minute
"""

MARKET_BETAS = f"""
WITH {SERIES_CANDLES},
minutes AS (
    SELECT symbol, avg((close - open) / open * 100) AS own,
        avg(own) OVER (PARTITION BY window_start) AS market
    FROM series
    GROUP BY symbol, window_start
)
SELECT symbol, count(*) AS observations, regr_slope(own, market) AS beta,
    regr_intercept(own, market) AS alpha,
    if(stddev_pop(own) > 1e-13, corr(own, market) ** 2, NULL) AS r_squared
FROM minutes
GROUP BY symbol
HAVING count(*) >= 30 AND stddev_pop(market) > 1e-13
"""

PAIR_CORRELATIONS = f"WITH {_PAIRS} SELECT * FROM pairs"

CORRELATED_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links(symbol, other) AS (
    SELECT symbol_a, symbol_b FROM pairs WHERE correlation >= 0.5
    UNION ALL SELECT symbol_b, symbol_a FROM pairs WHERE correlation >= 0.5
),
reached(symbol, other) AS (
    SELECT symbol, symbol FROM hourly
    UNION SELECT reached.symbol, links.other FROM reached JOIN links ON reached.other = links.symbol
)
SELECT symbol, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS links
FROM reached
GROUP BY symbol
"""

TAIL_LOSSES = f"""
WITH {SERIES_CANDLES},
losses AS (
    SELECT symbol, window_start, -avg((close - open) / open * 100) AS loss FROM series GROUP BY ALL
),
worst AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS minutes
    FROM losses
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY loss DESC) <= ceil(minutes / 100)
)
SELECT symbol, minutes, min(loss) AS value_at_risk_pct, avg(loss) AS expected_shortfall_pct,
    max(loss) AS worst_loss_pct, minutes >= 100 AS enough_history
FROM worst
GROUP BY ALL
"""

OPENING_BREAKOUTS = f"""
WITH {SERIES_CANDLES},
marked AS (
    SELECT *, window_start < min(window_start) OVER same_day + INTERVAL 15 MINUTE AS is_opening
    FROM series
    WINDOW same_day AS (PARTITION BY symbol, exchange, sector, event_date)
),
ranged AS (
    SELECT *, max(high) FILTER (is_opening) OVER same_day AS range_high,
        min(low) FILTER (is_opening) OVER same_day AS range_low,
        NOT is_opening AND close NOT BETWEEN range_low AND range_high AS is_outside
    FROM marked
    WINDOW same_day AS (PARTITION BY symbol, exchange, sector, event_date)
),
days AS (
    SELECT symbol, exchange, sector, event_date, range_high, range_low,
        min(window_start) FILTER (is_outside) AS breakout_time,
        arg_min(close, window_start) FILTER (is_outside) AS price,
        arg_max(close, window_start) AS day_close
    FROM ranged
    GROUP BY ALL
)
SELECT * EXCLUDE (price, day_close),
    CASE WHEN price > range_high THEN 'up' WHEN price < range_low THEN 'down' END AS direction,
    (day_close - price) / price * if(price > range_high, 100, -100) AS follow_through_pct
FROM days
"""

CROSSOVER_RESULTS = f"""
WITH {SERIES_CANDLES},
signals AS (
    SELECT *, row_number() OVER history >= slow
        AND slow * sum(close::DECIMAL(30, 12)) OVER (history ROWS fast - 1 PRECEDING)
            > fast * sum(close::DECIMAL(30, 12)) OVER (history ROWS slow - 1 PRECEDING) AS signal
    FROM series, (VALUES (5, 20), (15, 60), (50, 200)) settings(fast, slow)
    WINDOW history AS (PARTITION BY symbol, exchange, sector, fast ORDER BY window_start)
),
positions AS (
    SELECT *, lag(signal, 1, false) OVER history AS held, lag(signal, 2, false) OVER history AS had,
        held AND lead(window_start) OVER history IS NULL AS left_over
    FROM signals
    WINDOW history AS (PARTITION BY symbol, exchange, sector, fast ORDER BY window_start)
)
SELECT symbol, exchange, sector, fast, slow, count(*) FILTER (held AND NOT had) AS round_trips,
    sum(if(left_over, close, 0) + if(held = had, 0, if(had, open, -open))) AS gross_profit,
    sum((left_over::INT + (held <> had)::INT) * avg_spread / 2) AS costs,
    gross_profit - costs AS net_profit
FROM positions
GROUP BY symbol, exchange, sector, fast, slow
"""
