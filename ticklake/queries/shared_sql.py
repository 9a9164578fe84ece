"""DuckDB building blocks for the SQL beside the query modules.

That SQL reads the input tables as views of the same names, in a session whose time zone is UTC.
It says each result in the plainest way, with none of the queries' care for scale.
"""

VALID_TICK_CONDITION = "symbol IS NOT NULL AND ltp > 0 AND bid > 0 AND ask >= bid"

SPREAD = "round(ask - bid, 4)"
TRADE_VALUE = "round(ltp * volume, 2)"

CLEAN_TICKS = f"""
clean AS (
    SELECT *, event_time::DATE AS event_date, (bid + ask) / 2 AS mid
    FROM market_ticks
    WHERE {VALID_TICK_CONDITION} AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time, ltp, volume ORDER BY tick_id) = 1
)"""

DECODED_MESSAGES = r"""
objects AS (
    SELECT msg_partition, msg_offset, msg_time, decode(msg_value) AS payload,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM tick_messages
),
decoded AS (
    SELECT *,
        if(json_type(body, 'symbol') = 'VARCHAR', body ->> 'symbol', NULL) AS symbol,
        if(json_type(body, 'exchange') = 'VARCHAR', body ->> 'exchange', NULL) AS exchange,
        if(json_type(body, 'sector') = 'VARCHAR', body ->> 'sector', NULL) AS sector,
        TRY_CAST((body -> 'ltp')::VARCHAR AS DOUBLE) AS ltp,
        TRY_CAST((body -> 'bid')::VARCHAR AS DOUBLE) AS bid,
        TRY_CAST((body -> 'ask')::VARCHAR AS DOUBLE) AS ask,
        if(json_type(body, 'volume') LIKE '%BIGINT', TRY_CAST(body ->> 'volume' AS BIGINT), NULL)
            AS volume,
        if(json_type(body, 'side') = 'VARCHAR', body ->> 'side', NULL) AS side,
        if(regexp_matches(body ->> 'event_time', 'T.*(Z|[+-]\d\d:?\d\d)$'),
            TRY_CAST(body ->> 'event_time' AS TIMESTAMPTZ), NULL) AS event_time
    FROM objects
)"""

# These two take the name of the table that they read.
DEDUPLICATED_TICKS_TEMPLATE = f"""(
    SELECT symbol, exchange, sector, ltp, bid, ask, volume, side, event_time,
        {SPREAD} AS spread, {TRADE_VALUE} AS trade_value, event_time::DATE AS event_date,
        msg_time, msg_partition, msg_offset
    FROM {{0}}
    WHERE {VALID_TICK_CONDITION}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, event_time, ltp, volume ORDER BY msg_time, msg_partition, msg_offset
    ) = 1
)"""

FINALIZED_CANDLES_TEMPLATE = """(
    SELECT date_trunc('minute', event_time) AS window_start,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        symbol, exchange, sector,
        first(ltp ORDER BY event_time, msg_time, msg_partition, msg_offset) AS open,
        max(ltp) AS high, min(ltp) AS low,
        last(ltp ORDER BY event_time, msg_time, msg_partition, msg_offset) AS close,
        sum(volume)::BIGINT AS volume, sum(trade_value) AS turnover, count(*) AS tick_count,
        avg(spread) AS avg_spread, event_date
    FROM {0}
    WHERE date_trunc('minute', event_time) + INTERVAL 2 MINUTE
        <= (SELECT max(event_time) FROM {0})
    GROUP BY ALL
)"""

SILVER_TICKS = (
    f"{DECODED_MESSAGES}, silver AS {DEDUPLICATED_TICKS_TEMPLATE.format('decoded')}"
)

GOLD_CANDLES = f"{SILVER_TICKS}, gold AS {FINALIZED_CANDLES_TEMPLATE.format('silver')}"

STORED_CANDLES = "gold AS (SELECT * FROM minute_candles)"

DAILY_SUMMARY = """
daily AS (
    SELECT event_date, symbol, exchange, sector, min(low) AS day_low, max(high) AS day_high,
        arg_min(open, window_start) AS day_open, arg_max(close, window_start) AS day_close,
        sum(volume)::BIGINT AS day_volume, sum(turnover) AS day_turnover,
        sum(tick_count)::BIGINT AS day_ticks, avg(avg_spread) AS avg_spread
    FROM gold
    GROUP BY ALL
)"""

QUALITY_GATE_CHECKS = """
gate_counts AS (
    SELECT
        count(*) FILTER (event_time > (SELECT now FROM clock) - INTERVAL 60 MINUTE) AS rows_present,
        count(*) FILTER (symbol IS NULL) AS no_null_symbol,
        count(*) FILTER (ltp <= 0) AS no_nonpositive_ltp,
        count(*) FILTER (ask < bid) AS ask_ge_bid,
        count(*) FILTER (exchange NOT IN ('NSE', 'BSE')) AS known_exchanges
    FROM silver
),
gate AS (
    SELECT check_name, observed, (observed > 0) = (check_name = 'rows_present') AS passed
    FROM (UNPIVOT gate_counts ON * INTO NAME check_name VALUE observed)
)"""

MODEL_TESTS = """
sectors AS (
    SELECT DISTINCT sector FROM daily WHERE event_date = (SELECT max(event_date) FROM daily)
),
volatility AS (SELECT DISTINCT event_date, symbol, sector FROM daily),
test_counts AS (
    SELECT
        (SELECT count(*) FROM silver WHERE symbol IS NULL) AS silver_symbol_not_null,
        (SELECT count(*) FROM silver WHERE ltp IS NULL) AS silver_ltp_not_null,
        (SELECT count(*) FROM daily WHERE symbol IS NULL) AS daily_symbol_not_null,
        (SELECT count(*) FROM daily WHERE event_date IS NULL) AS daily_event_date_not_null,
        (SELECT count(*) FROM daily WHERE day_close IS NULL) AS daily_day_close_not_null,
        (SELECT count(*) FROM daily WHERE day_volume < 0) AS daily_day_volume_range,
        (SELECT count(*) FROM (SELECT 1 FROM daily GROUP BY event_date, symbol HAVING count(*) > 1))
            AS daily_unique_date_symbol,
        (SELECT count(*) FROM sectors WHERE sector IS NULL) AS sector_sector_not_null,
        (SELECT count(*) FROM volatility WHERE symbol IS NULL) AS volatility_symbol_not_null
),
tests AS (
    SELECT test_name, failures, failures = 0 AS passed
    FROM (UNPIVOT test_counts ON * INTO NAME test_name VALUE failures)
)"""

SERIES_CANDLES = (
    "series AS (SELECT DISTINCT * FROM minute_candles WHERE open > 0 AND close > 0)"
)

HOURLY_RETURNS = f"""{SERIES_CANDLES},
hourly AS (
    SELECT symbol, date_trunc('hour', window_start) AS hour, avg((close - open) / open) AS value
    FROM series
    GROUP BY ALL
)"""
