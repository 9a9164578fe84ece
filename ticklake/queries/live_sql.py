"""DuckDB reference SQL for the queries in `live`."""

from ticklake.queries.shared_sql import CLEAN_TICKS, TRADE_VALUE, VALID_TICK_CONDITION

SLIDING_ACTIVITY = f"""
WITH {CLEAN_TICKS},
counted AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM clean
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS ticks,
    count(DISTINCT symbol) AS symbols, sum(volume)::BIGINT AS volume
FROM counted
GROUP BY ALL
"""

FINALIZED_SECTOR_TURNOVER = f"""
WITH {CLEAN_TICKS}
SELECT date_trunc('minute', event_time) AS window_start, instruments.sector, count(*) AS ticks,
    sum({TRADE_VALUE}) AS turnover
FROM clean LEFT JOIN instruments USING (symbol)
WHERE date_trunc('minute', event_time) + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM clean)
GROUP BY ALL
"""

FINISHED_BURSTS = f"""
WITH {CLEAN_TICKS},
pauses AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
        OVER (PARTITION BY symbol ORDER BY event_time, tick_id) > 30000000 AS starts_burst
    FROM clean
),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst)
        OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS burst
    FROM pauses
)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS ticks,
    sum(volume)::BIGINT AS volume, max(ltp) AS high, min(ltp) AS low
FROM numbered
GROUP BY symbol, burst
HAVING last_time + INTERVAL 90 SECOND
    <= (SELECT date_trunc('millisecond', max(event_time)) FROM clean)
"""

PRICE_ALERTS = f"""
WITH {CLEAN_TICKS},
days AS (
    SELECT list([{{'tick_id': tick_id, 'cents': round(ltp * 100)}}] ORDER BY event_time, tick_id)
        AS ticks
    FROM clean
    GROUP BY symbol, event_date
),
level_setters AS (
    SELECT unnest(list_reduce(ticks, lambda kept, tick:
        if(abs(tick[1].cents - kept[-1].cents) * 100 >= kept[-1].cents, kept || tick, kept)
    )).tick_id AS tick_id
    FROM days
)
SELECT tick_id, symbol, event_time, ltp,
    lag(ltp) OVER (PARTITION BY symbol, event_date ORDER BY event_time, tick_id) AS previous_level,
    if(ltp > previous_level, 'up', 'down') AS direction
FROM clean JOIN level_setters USING (tick_id)
QUALIFY previous_level IS NOT NULL
"""

FEED_DEVIATIONS = f"""
WITH ticks AS (SELECT DISTINCT * FROM market_ticks WHERE {VALID_TICK_CONDITION}),
feed AS (SELECT DISTINCT * FROM feed_closes WHERE isfinite(close) AND close > 0)
SELECT tick_id, symbol, event_time, ltp, bar_time, fetched_at, close AS feed_close,
    (ltp - close) / close * 100 AS deviation_pct
FROM ticks JOIN instruments USING (symbol) JOIN feed USING (feed_symbol)
WHERE event_time >= bar_time AND event_time < bar_time + INTERVAL 1 MINUTE
    AND abs(ltp::DECIMAL(24, 8) - close::DECIMAL(24, 8)) * 50 > close::DECIMAL(24, 8)
"""

VIOLATIONS_PER_MINUTE = f"""
SELECT date_trunc('minute', received_at) AS window_start, count(*) AS row_count,
    count(*) FILTER (({VALID_TICK_CONDITION}) IS NOT TRUE) AS rejected,
    count(*) FILTER (event_time IS NULL) AS null_time,
    count(*) FILTER (volume < 1) AS bad_volume,
    count(*) FILTER (side NOT IN ('BUY', 'SELL')) AS bad_side,
    count(*) FILTER (exchange NOT IN ('NSE', 'BSE')) AS bad_exchange,
    count(symbol) FILTER (symbol NOT IN (SELECT symbol FROM instruments)) AS unknown_symbol
FROM market_ticks
GROUP BY 1
"""
