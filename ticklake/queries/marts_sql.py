"""DuckDB reference SQL for the queries in `marts`."""

from ticklake.queries.shared_sql import (
    CLEAN_TICKS,
    DAILY_SUMMARY,
    SPREAD,
    STORED_CANDLES,
    TRADE_VALUE,
)

STAGED_TICKS = f"""
SELECT symbol, exchange, sector, ltp, bid, ask, volume, {SPREAD} AS spread,
    {TRADE_VALUE} AS trade_value, side, event_time, event_time::DATE AS event_date
FROM market_ticks
WHERE ltp > 0 AND ask >= bid
"""

STAGED_CANDLES = "SELECT * FROM minute_candles"

SYMBOL_DAILY = f"WITH {STORED_CANDLES}, {DAILY_SUMMARY} SELECT * FROM daily"

SECTOR_PERFORMANCE = f"""
WITH {STORED_CANDLES}, {DAILY_SUMMARY}
SELECT event_date, sector, count(DISTINCT symbol) AS num_symbols,
    sum(day_turnover) AS sector_turnover, sum(day_volume)::BIGINT AS sector_volume,
    avg((day_close - day_open) / nullif(day_open, 0) * 100) AS avg_pct_change,
    avg(avg_spread) AS avg_spread
FROM daily
WHERE event_date = (SELECT max(event_date) FROM daily)
GROUP BY ALL
"""

SYMBOL_VOLATILITY = """
SELECT event_date, symbol, sector, count(*) AS minutes_traded,
    avg((high - low) / nullif(low, 0) * 100) AS avg_minute_range_pct,
    stddev_pop((close - open) / nullif(open, 0) * 100) AS return_volatility_pct,
    max(high) AS high, min(low) AS low, sum(volume)::BIGINT AS volume
FROM minute_candles
GROUP BY ALL
"""

REFRESHED_SYMBOL_DAILY = f"""
WITH {STORED_CANDLES}, {DAILY_SUMMARY},
outcomes AS (
    SELECT event_date, (symbol, exchange, sector) AS series,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS outcome
    FROM (SELECT *, window_end > max(window_end) OVER () - INTERVAL 15 MINUTE AS is_new FROM gold)
    GROUP BY ALL
)
SELECT daily.*, outcome
FROM daily JOIN outcomes ON daily.event_date = outcomes.event_date
    AND (symbol, exchange, sector) IS NOT DISTINCT FROM series
"""

RECENT_ACTIVITY = f"""
WITH {CLEAN_TICKS}
SELECT count(*) AS ticks, count(DISTINCT symbol) AS symbols
FROM clean
WHERE event_time > (SELECT max(received_at) FROM market_ticks) - INTERVAL 5 MINUTE
"""

CLOSE_SERIES = """
SELECT window_start AS time, symbol AS metric, close AS value
FROM minute_candles
WHERE window_start > (SELECT max(window_end) FROM minute_candles) - INTERVAL 1 HOUR
    AND symbol IN ('ZORVANEX', 'QUILMARA', 'VELDORIX', 'KESTRAVO', 'OMBRALUX')
"""

RECENT_SECTOR_TURNOVER = """
SELECT sector, sum(turnover) AS turnover
FROM minute_candles
WHERE window_start > (SELECT max(window_end) FROM minute_candles) - INTERVAL 2 MINUTE
GROUP BY sector
"""

LATEST_CANDLES = """
SELECT * FROM minute_candles
ORDER BY window_start DESC, symbol, exchange NULLS LAST, sector NULLS LAST
LIMIT 100
"""
