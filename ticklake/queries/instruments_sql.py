"""DuckDB reference SQL for the queries in `instruments`."""

STARTING_PRICES = """
WITH last_closes AS (
    SELECT * FROM feed_closes
    WHERE NOT isnan(close)
    QUALIFY row_number()
        OVER (PARTITION BY feed_symbol ORDER BY bar_time DESC, fetched_at DESC, close DESC) = 1
)
SELECT symbol, exchange, sector, if(close > 0, close, fallback_price) AS price,
    if(close > 0, 'feed', 'fallback') AS price_source, if(close > 0, bar_time, NULL) AS bar_time
FROM instruments LEFT JOIN last_closes USING (feed_symbol) LEFT JOIN fallback_prices USING (symbol)
WHERE price IS NOT NULL
"""

ENRICHED_TICKS = """
SELECT tick_id, symbol, event_time, ltp, volume, listed.exchange, listed.sector, feed_symbol,
    sent.exchange IS DISTINCT FROM listed.exchange OR sent.sector IS DISTINCT FROM listed.sector
        AS corrected
FROM market_ticks AS sent JOIN instruments AS listed USING (symbol)
"""

UNLISTED_SYMBOLS = """
SELECT symbol, count(DISTINCT tick_id) AS ticks, min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM market_ticks ANTI JOIN instruments USING (symbol)
WHERE symbol IS NOT NULL
GROUP BY symbol
"""

MODEL_QUOTES = """
WITH bands AS (
    SELECT *, greatest(ltp, 0.01)::DECIMAL(20, 2) AS exact_price,
        greatest(0.05, 0.0002 * exact_price) AS exact_band
    FROM market_ticks
    WHERE ltp IS NOT NULL
)
SELECT tick_id, symbol, exact_price::DOUBLE AS price, exact_band::DOUBLE AS band,
    round(exact_price - exact_band * 0.5, 2)::DOUBLE AS model_bid,
    round(exact_price + exact_band * 0.5, 2)::DOUBLE AS model_ask,
    if(volume < 1, 1, volume) AS trade_size
FROM bands
"""

SECTOR_VERSIONS = """
WITH days AS (
    SELECT symbol, sector, event_time::DATE AS day
    FROM (SELECT DISTINCT * FROM market_ticks)
    WHERE symbol IS NOT NULL AND sector IS NOT NULL AND event_time IS NOT NULL
    GROUP BY symbol, sector, day
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY count(*) DESC, sector) = 1
),
changes AS (
    SELECT * FROM days
    QUALIFY sector IS DISTINCT FROM lag(sector) OVER (PARTITION BY symbol ORDER BY day)
)
SELECT symbol, sector, day AS valid_from,
    lead(day) OVER (PARTITION BY symbol ORDER BY day) AS valid_to, valid_to IS NULL AS is_current
FROM changes
"""
