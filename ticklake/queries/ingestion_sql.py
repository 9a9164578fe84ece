"""DuckDB reference SQL for the queries in `ingestion`."""

from ticklake.queries.shared_sql import (
    DAILY_SUMMARY,
    DECODED_MESSAGES,
    QUALITY_GATE_CHECKS,
    GOLD_CANDLES,
    SILVER_TICKS,
    MODEL_TESTS,
    VALID_TICK_CONDITION,
)

BRONZE_WITHOUT_INGEST_DATE = """
SELECT decode(msg_key) AS msg_key, decode(msg_value) AS payload, topic, msg_partition, msg_offset,
    msg_time
FROM tick_messages
"""

SILVER_TRADES = f"""
WITH {SILVER_TICKS}
SELECT symbol, ltp, volume, event_time, trade_value, event_date FROM silver
"""

FINALIZED_CANDLES = f"WITH {GOLD_CANDLES} SELECT * FROM gold"

LAYER_SUMMARY = f"""
WITH {GOLD_CANDLES}
SELECT 'bronze' AS layer, msg_time::DATE AS data_date, count(*) AS row_count, NULL::BIGINT AS volume
FROM tick_messages GROUP BY 2
UNION ALL SELECT 'silver', event_date, count(*), sum(volume)::BIGINT FROM silver GROUP BY 2
UNION ALL SELECT 'gold', event_date, count(*), sum(volume)::BIGINT FROM gold GROUP BY 2
"""

DAILY_MART_OF_MESSAGES = f"WITH {GOLD_CANDLES}, {DAILY_SUMMARY} SELECT * FROM daily"

BATCH_STEPS = f"""
WITH {GOLD_CANDLES}, {DAILY_SUMMARY},
clock AS (SELECT max(msg_time) AS now FROM tick_messages),
{QUALITY_GATE_CHECKS}, {MODEL_TESTS},
amounts(step_no, step_name, amount) AS (
    SELECT 1, 'register', 3
    UNION ALL SELECT 2, 'gate', count(*) FROM gate WHERE NOT passed
    UNION ALL SELECT 3, 'models', (SELECT count(*) FROM daily) + (SELECT count(*) FROM sectors)
        + (SELECT count(*) FROM volatility)
    UNION ALL SELECT 4, 'tests', count(*) FROM tests WHERE NOT passed
    UNION ALL SELECT 5, 'compact', (SELECT count(*) FROM tick_messages)
        + (SELECT count(*) FROM silver) + (SELECT count(*) FROM gold)
),
steps AS (
    SELECT *, min(step_no) FILTER (step_name IN ('gate', 'tests') AND amount > 0) OVER () AS failed
    FROM amounts
)
SELECT step_no, step_name,
    CASE WHEN step_no = failed THEN 'failed' WHEN step_no > failed THEN 'skipped' ELSE 'ok' END
        AS status,
    if(step_no > failed, NULL, amount) AS amount
FROM steps
"""

REPLAYED_TICKS = f"WITH {SILVER_TICKS} SELECT * EXCLUDE (msg_time) FROM silver"

REJECTED_MESSAGES = f"""
WITH {DECODED_MESSAGES}
SELECT DISTINCT msg_partition, msg_offset, msg_time, payload,
    CASE WHEN body IS NULL THEN 'bad_payload'
        WHEN symbol IS NULL THEN 'null_symbol'
        WHEN ltp IS NULL OR ltp <= 0 THEN 'bad_ltp'
        WHEN bid IS NULL OR bid <= 0 THEN 'bad_bid'
        WHEN ask IS NULL THEN 'null_ask'
        WHEN ask < bid THEN 'crossed_quote'
    END AS reason
FROM decoded
WHERE reason IS NOT NULL
"""

PUBLISHED_TICKS_WITHOUT_PAYLOAD = """
SELECT 'market.ticks' AS topic, symbol AS msg_key, * EXCLUDE (tick_id, received_at)
FROM market_ticks
"""

MERGED_TICKS = f"""
SELECT * EXCLUDE (received_at), event_time::DATE AS event_date, received_at::DATE AS load_date
FROM market_ticks
WHERE {VALID_TICK_CONDITION}
QUALIFY row_number() OVER (
    PARTITION BY symbol, event_time, ltp, volume ORDER BY received_at::DATE, tick_id
) = 1
"""

DISTINCT_MESSAGES = """
SELECT DISTINCT msg_partition, msg_offset, msg_time, decode(msg_key) AS msg_key,
    decode(msg_value) AS payload
FROM tick_messages
"""
