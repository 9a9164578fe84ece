"""DuckDB reference SQL for `estimates`: exact baselines and model inputs."""

from ticklake.queries.shared_sql import (
    CLEAN_TICKS,
    HOURLY_RETURNS,
    SERIES_CANDLES,
    VALID_TICK_CONDITION,
)

EXACT_ACTIVITY = f"""
SELECT CASE grouping(hour, day) WHEN 1 THEN 'hour' WHEN 2 THEN 'day' ELSE 'all' END AS grain,
    coalesce(hour, day) AS period_start, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
    count(DISTINCT (symbol, event_time, ltp, volume)) AS distinct_ticks
FROM (
    SELECT *, date_trunc('hour', event_time) AS hour, date_trunc('day', event_time) AS day
    FROM market_ticks
    WHERE {VALID_TICK_CONDITION} AND event_time IS NOT NULL
)
GROUP BY GROUPING SETS (hour, day, ())
"""

SORTED_LATENCIES = """
SELECT exchange, date_trunc('hour', received_at) AS hour_start,
    list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1000)) AS latencies
FROM market_ticks
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

EXACT_SYMBOL_TRAFFIC = """
SELECT *, (sum(symbol_rows) OVER (PARTITION BY data_date))::BIGINT AS day_rows
FROM (
    SELECT msg_time::DATE AS data_date, decode(msg_key) AS symbol, count(*) AS symbol_rows
    FROM tick_messages
    WHERE msg_key IS NOT NULL
    GROUP BY ALL
)
"""

RETURNS_BY_HOUR = f"WITH {HOURLY_RETURNS} SELECT * FROM hourly"

DAY_FEATURES = """
SELECT symbol, event_date, ln(sum(tick_count)) AS log_ticks,
    avg((high - low) / low * 100) AS range_pct, avg(avg_spread / close * 10000) AS spread_bps
FROM (SELECT DISTINCT * FROM minute_candles WHERE low > 0 AND close > 0 AND tick_count > 0)
GROUP BY ALL
"""

QUOTE_RULE_SIDES_OF_LAST_DAY = f"""
WITH {CLEAN_TICKS}
SELECT tick_id, symbol, side, if(ltp > mid, 'BUY', 'SELL') AS predicted_side
FROM clean
WHERE event_date = (SELECT max(event_date) FROM clean)
"""

RANGES_OF_LAST_DAY = """
SELECT symbol, exchange, sector, window_start, (high - low) / low * 100 AS range_pct,
    lag(range_pct) OVER (PARTITION BY symbol, exchange, sector ORDER BY window_start)
        AS previous_range_pct
FROM (SELECT DISTINCT * FROM minute_candles WHERE low > 0 AND high >= low)
QUALIFY previous_range_pct IS NOT NULL AND event_date = max(event_date) OVER ()
"""

SQUARED_RETURNS_OF_LONG_SERIES = f"""
WITH {SERIES_CANDLES}
SELECT symbol, exchange, sector,
    list(pow((close - open) / open * 100, 2) ORDER BY window_start) AS squares
FROM series
GROUP BY ALL
HAVING count(*) >= 50 AND bool_or(close <> open)
"""
