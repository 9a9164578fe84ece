"""DuckDB reference SQL for the queries in `quality`."""

from ticklake.queries.shared_sql import (
    CLEAN_TICKS,
    DAILY_SUMMARY,
    DECODED_MESSAGES,
    QUALITY_GATE_CHECKS,
    SPREAD,
    STORED_CANDLES,
    MODEL_TESTS,
    VALID_TICK_CONDITION,
)

QUALITY_GATE_REPORT = f"""
WITH silver AS (SELECT * FROM market_ticks),
clock AS (SELECT max(received_at) AS now FROM market_ticks),
{QUALITY_GATE_CHECKS}
SELECT *, bool_and(passed) OVER () AS gate_open FROM gate
"""

CHECKPOINT_REPORT = f"""
WITH counts AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (symbol IS NULL) AS "symbol not null",
        count(*) FILTER (ltp IS NULL) AS "ltp not null",
        count(*) FILTER (event_time IS NULL) AS "event_time not null",
        count(*) FILTER (ltp <= 0) AS "ltp positive",
        count(*) FILTER (bid <= 0) AS "bid positive",
        count(*) FILTER (volume < 1) AS "volume >= 1",
        count(*) FILTER ({SPREAD} < 0) AS "spread non-negative",
        count(*) FILTER (side NOT IN ('BUY', 'SELL')) AS "side in {{BUY,SELL}}",
        count(symbol) FILTER (symbol NOT IN (SELECT symbol FROM instruments))
            AS "symbol in known universe",
        count(*) FILTER (exchange NOT IN ('NSE', 'BSE')) AS "exchange in {{NSE,BSE}}",
        count(*) FILTER (ask < bid) AS "ask >= bid",
        0 AS "column present: symbol", 0 AS "column present: ltp", 0 AS "column present: bid",
        0 AS "column present: ask", 0 AS "column present: volume",
        0 AS "column present: event_time", 0 AS "column present: spread"
    FROM market_ticks
    WHERE event_time >= (SELECT max(received_at) FROM market_ticks) - INTERVAL 60 MINUTE
)
SELECT check_name, checked_rows, bad_rows, bad_rows = 0 AS passed,
    (max(bad_rows) OVER () > 0)::INT AS exit_code
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME check_name VALUE bad_rows)
WHERE checked_rows > 0
UNION ALL SELECT 'no data', 0, 0, false, 2 FROM counts WHERE checked_rows = 0
"""

MODEL_TEST_REPORT = f"""
WITH silver AS (SELECT * FROM market_ticks), {STORED_CANDLES}, {DAILY_SUMMARY},
{MODEL_TESTS}
SELECT * FROM tests
"""

THROUGHPUT = """
WITH windows AS (
    SELECT time_bucket(INTERVAL 5 SECOND, msg_time) AS window_start,
        count(DISTINCT (msg_partition, msg_offset)) AS events
    FROM tick_messages
    GROUP BY 1
)
SELECT *, events / 5 AS eps, (sum(events) OVER (ORDER BY window_start))::BIGINT AS total_events
FROM windows
"""

OFFSET_ANOMALIES = """
WITH positions AS (
    SELECT msg_partition, msg_offset, count(*) AS copies,
        lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS previous
    FROM tick_messages
    GROUP BY msg_partition, msg_offset
)
SELECT msg_partition, 'gap' AS kind, previous + 1 AS first_offset, msg_offset - 1 AS last_offset,
    msg_offset - previous - 1 AS messages
FROM positions WHERE msg_offset > previous + 1
UNION ALL
SELECT msg_partition, 'repeat', msg_offset, msg_offset, copies - 1 FROM positions WHERE copies > 1
"""

FIELD_USAGE = f"""
WITH {DECODED_MESSAGES},
fields AS (
    SELECT msg_time, field.key AS field_name, field.type
    FROM (SELECT DISTINCT * FROM objects), json_each(body) AS field
    QUALIFY row_number()
        OVER (PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
)
SELECT msg_time::DATE AS data_date, field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS messages, min(msg_time) AS first_seen,
    field_name IN
        ('symbol', 'exchange', 'sector', 'ltp', 'bid', 'ask', 'volume', 'side', 'event_time')
        AS in_schema
FROM fields
GROUP BY ALL
"""

ROW_RECONCILIATION = f"""
WITH {DECODED_MESSAGES},
fates AS (
    SELECT msg_time::DATE AS data_date,
        CASE WHEN ({VALID_TICK_CONDITION}) IS NOT TRUE THEN 'rejected'
            WHEN row_number() OVER (
                PARTITION BY {VALID_TICK_CONDITION}, symbol, event_time, ltp, volume
                ORDER BY msg_time, msg_partition, msg_offset) > 1 THEN 'duplicate'
            WHEN event_time IS NULL THEN 'untimed'
            WHEN date_trunc('minute', event_time) + INTERVAL 2 MINUTE
                > max(event_time) FILTER ({VALID_TICK_CONDITION}) OVER () THEN 'unsealed'
            ELSE 'in_gold' END AS fate
    FROM decoded
)
SELECT data_date, count(*) AS bronze_rows, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'duplicate') AS duplicates,
    count(*) FILTER (fate = 'untimed') AS untimed, count(*) FILTER (fate = 'unsealed') AS unsealed,
    count(*) FILTER (fate = 'in_gold') AS in_gold
FROM fates
GROUP BY data_date
"""

ARRIVAL_LAGS = """
WITH lags AS (
    SELECT received_at,
        (max(epoch_us(event_time)) OVER (ORDER BY received_at, tick_id) - epoch_us(event_time))
            / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM market_ticks WHERE event_time IS NOT NULL)
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS ticks,
    count(*) FILTER (seconds > 0) AS out_of_order, count(*) FILTER (seconds > 30) AS late_30s,
    count(*) FILTER (seconds > 60) AS late_60s, max(seconds) AS max_lag_seconds
FROM lags
GROUP BY 1
"""

DUPLICATE_TICKS = f"""
SELECT symbol, event_time, ltp, volume, min(tick_id) AS first_tick_id,
    count(DISTINCT tick_id) AS sends,
    count(DISTINCT (exchange, sector, bid, ask, side)) AS versions,
    (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS delay_seconds
FROM market_ticks
WHERE {VALID_TICK_CONDITION}
GROUP BY ALL
HAVING sends > 1
"""

FRESHNESS = f"""
WITH {CLEAN_TICKS},
gaps AS (
    SELECT symbol, event_time, epoch_us(event_time) - lag(epoch_us(event_time))
        OVER (PARTITION BY symbol, event_date ORDER BY event_time) AS micros
    FROM (SELECT DISTINCT symbol, event_date, event_time FROM clean)
)
SELECT symbol, max(event_time) AS last_event_time,
    CASE WHEN max(event_time) IS NULL THEN 'never'
        WHEN max(event_time) > (SELECT max(received_at) FROM market_ticks) - INTERVAL 5 MINUTE
        THEN 'live' ELSE 'stale' END AS status,
    max(micros) / 1e6 AS longest_gap_seconds
FROM instruments LEFT JOIN gaps USING (symbol)
GROUP BY symbol
"""

PRICE_SPIKES = f"""
WITH {CLEAN_TICKS},
judged AS (
    SELECT *, median(ltp) OVER quarter AS median_ltp, count(*) OVER quarter AS ticks,
        median(round(ltp * 100)) OVER quarter AS median_cents
    FROM clean
    WINDOW quarter AS (PARTITION BY symbol, time_bucket(INTERVAL 15 MINUTE, event_time))
)
SELECT tick_id, symbol, event_time, ltp, median_ltp,
    (ltp - median_ltp) / median_ltp * 100 AS deviation_pct
FROM judged
WHERE ticks >= 5 AND abs(round(ltp * 100) - median_cents) * 20 > median_cents
"""

INVALID_CANDLES = """
WITH judged AS (
    SELECT window_start, symbol, exchange, sector, copies > 1 AS repeated,
        open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS nonpositive_price,
        open < low OR open > high OR close < low OR close > high AS outside_range,
        volume IS NULL OR volume < 1 AS bad_volume,
        exchange IS NULL OR sector IS NULL AS missing_label
    FROM (SELECT *, count(*) AS copies FROM minute_candles GROUP BY ALL)
)
SELECT * EXCLUDE (broken)
FROM (
    UNPIVOT judged ON repeated, nonpositive_price, outside_range, bad_volume, missing_label
    INTO NAME rule_name VALUE broken
)
WHERE broken
"""

FEED_RECONCILIATION = """
WITH own AS (
    SELECT symbol, window_start AS minute, last(close ORDER BY tick_count, close) AS own_close
    FROM minute_candles JOIN instruments USING (symbol, exchange)
    GROUP BY ALL
),
fed AS (
    SELECT symbol, date_trunc('minute', bar_time) AS minute,
        last(close ORDER BY fetched_at, close) AS feed_close
    FROM feed_closes JOIN instruments USING (feed_symbol)
    WHERE isfinite(close) AND close > 0
    GROUP BY ALL
)
SELECT symbol, minute::DATE AS event_date, count(own_close + feed_close) AS both_minutes,
    count(*) FILTER (feed_close IS NULL) AS candle_only,
    count(*) FILTER (own_close IS NULL) AS feed_only,
    avg(abs(own_close - feed_close) / feed_close * 100) AS mean_diff_pct,
    max(abs(own_close - feed_close) / feed_close * 100) AS max_diff_pct
FROM own FULL JOIN fed USING (symbol, minute)
GROUP BY ALL
HAVING count(own_close) > 0 AND count(feed_close) > 0
"""

PARTITION_LOADS = """
WITH by_key AS (
    SELECT msg_time::DATE AS data_date, msg_partition, decode(msg_key) AS symbol, count(*) AS sent,
        coalesce(sum(octet_length(msg_value)), 0) AS size
    FROM (SELECT DISTINCT * FROM tick_messages)
    GROUP BY ALL
),
shards AS (
    SELECT data_date, msg_partition, sum(sent)::BIGINT AS messages,
        sum(size)::BIGINT AS payload_bytes, count(*) AS distinct_keys,
        first(symbol ORDER BY sent DESC, symbol NULLS FIRST) AS busiest_key,
        max(sent) / sum(sent) AS busiest_key_share
    FROM by_key
    GROUP BY ALL
)
SELECT *, messages / avg(messages) OVER (PARTITION BY data_date) AS load_factor FROM shards
"""

COLUMN_PROFILES = """
WITH cells AS (
    SELECT received_at::DATE AS data_date,
        unnest(['symbol', 'exchange', 'sector', 'side', 'ltp', 'bid', 'ask', 'volume']) AS name,
        unnest([symbol, exchange, sector, side, (ltp + 0)::TEXT, (bid + 0)::TEXT, (ask + 0)::TEXT,
            volume::TEXT]) AS value,
        unnest([NULL, NULL, NULL, NULL, ltp, bid, ask, volume::DOUBLE]) AS number
    FROM (SELECT DISTINCT * FROM market_ticks)
),
profiles AS (
    SELECT data_date, name, count(*) AS row_count, count(*) - count(value) AS null_rows,
        count(DISTINCT value) AS distinct_values, min(number) AS min_value,
        median(number) AS median_value, max(number) AS max_value,
        lag(data_date) OVER (PARTITION BY name ORDER BY data_date) AS day_before
    FROM cells GROUP BY data_date, name
),
counts AS (
    SELECT p.data_date, p.name, value, number, count(*) FILTER (c.data_date = p.data_date) AS now,
        count(*) FILTER (c.data_date = day_before) AS before
    FROM profiles p JOIN cells c ON c.name = p.name AND c.data_date IN (p.data_date, day_before)
    WHERE value IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, sum(gap) OVER (PARTITION BY data_date, name ORDER BY number) AS gap_so_far
    FROM (
        SELECT *, now / nullif(sum(now) OVER day, 0) - before / nullif(sum(before) OVER day, 0) gap
        FROM counts WINDOW day AS (PARTITION BY data_date, name)
    )
),
shifts AS (
    SELECT data_date, name, if(count(number) > 0, max(abs(gap_so_far)), sum(abs(gap)) / 2) AS shift
    FROM gaps GROUP BY ALL
)
SELECT * EXCLUDE (day_before) RENAME (name AS column_name)
FROM profiles LEFT JOIN shifts USING (data_date, name)
"""
