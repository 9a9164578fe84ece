"""DuckDB reference SQL for the queries in `ticks`."""

from ticklake.queries.shared_sql import CLEAN_TICKS, SPREAD, TRADE_VALUE

_OHLC_AGGREGATES = """first(ltp ORDER BY event_time, tick_id) AS open, max(ltp) AS high, min(ltp) AS low,
    last(ltp ORDER BY event_time, tick_id) AS close"""

_DAY_WINDOW = "day AS (PARTITION BY symbol, event_date ORDER BY event_time, tick_id)"

MINUTE_AND_HOUR_CANDLES = f"""
WITH {CLEAN_TICKS}
SELECT width_minutes, time_bucket(to_minutes(width_minutes), event_time) AS window_start,
    symbol, exchange, sector, {_OHLC_AGGREGATES}, sum(volume)::BIGINT AS volume,
    sum({TRADE_VALUE}) AS turnover, count(*) AS tick_count, avg({SPREAD}) AS avg_spread
FROM (SELECT *, unnest([1, 60]) AS width_minutes FROM clean)
GROUP BY ALL
"""

REPAIRED_CANDLES = f"""
WITH {CLEAN_TICKS}
SELECT window_start, symbol, exchange, sector, {_OHLC_AGGREGATES}, sum(volume)::BIGINT AS volume,
    count(*) AS tick_count,
    count(*) FILTER (received_at > window_start + INTERVAL 2 MINUTE) AS late_ticks,
    if(late_ticks = tick_count, 'inserted', 'updated') AS outcome
FROM (SELECT *, date_trunc('minute', event_time) AS window_start FROM clean)
GROUP BY window_start, symbol, exchange, sector
HAVING late_ticks > 0
"""

AVERAGE_PRICES = f"""
WITH {CLEAN_TICKS},
weighted AS (
    SELECT *, if(volume > 0, volume, 0) AS traded,
        lead(epoch_us(event_time)) OVER day - epoch_us(event_time) AS held
    FROM clean WINDOW {_DAY_WINDOW}
)
SELECT symbol, event_date, count(*) AS ticks, sum(traded)::BIGINT AS volume,
    sum(ltp * traded) / nullif(sum(traded), 0) AS vwap,
    sum(ltp * held) / nullif(sum(held), 0) AS twap
FROM weighted
GROUP BY ALL
"""

INTRADAY_RUNNING_STATS = f"""
WITH {CLEAN_TICKS}
SELECT tick_id, symbol, event_time, ltp, (sum(volume) OVER day)::BIGINT AS cum_volume,
    sum(ltp * volume) OVER day / cum_volume AS running_vwap,
    max(ltp) OVER day AS running_high, min(ltp) OVER day AS running_low
FROM clean
WHERE volume > 0
WINDOW {_DAY_WINDOW}
"""

VOLUME_BARS = f"""
WITH {CLEAN_TICKS},
numbered AS (
    SELECT *, ((sum(volume) OVER day - volume) // 10000)::BIGINT AS bar_no
    FROM clean WHERE volume > 0 WINDOW {_DAY_WINDOW}
)
SELECT symbol, event_date, bar_no, min(event_time) AS first_time, max(event_time) AS last_time,
    {_OHLC_AGGREGATES}, sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM numbered
GROUP BY ALL
"""

REALIZED_VOLATILITY = f"""
WITH {CLEAN_TICKS},
moves AS (SELECT *, lag(ltp) OVER day AS previous FROM clean WINDOW {_DAY_WINDOW})
SELECT symbol, event_date, count(*) AS return_count, count(*) FILTER (ltp > previous) AS upticks,
    count(*) FILTER (ltp < previous) AS downticks,
    sqrt(sum(ln(ltp / previous) ** 2)) AS realized_vol,
    max(abs(ln(ltp / previous))) AS max_abs_return
FROM moves
WHERE previous IS NOT NULL
GROUP BY ALL
"""

ORDER_FLOW = f"""
WITH {CLEAN_TICKS},
windows AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        sum(if(side = 'BUY', volume, 0))::BIGINT AS buy_volume,
        sum(if(side = 'SELL', volume, 0))::BIGINT AS sell_volume,
        sum(if(side IN ('BUY', 'SELL'), 0, volume))::BIGINT AS other_volume
    FROM clean
    WHERE volume > 0
    GROUP BY ALL
)
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance,
    (sum(buy_volume - sell_volume)
        OVER (PARTITION BY symbol, window_start::DATE ORDER BY window_start))::BIGINT AS cum_delta
FROM windows
"""

PRICE_IMPACT = f"""
WITH {CLEAN_TICKS},
minutes AS (
    SELECT symbol,
        sum(if(volume > 0, CASE side WHEN 'BUY' THEN volume WHEN 'SELL' THEN -volume ELSE 0 END, 0))
            AS x,
        first(mid ORDER BY event_time, tick_id) AS first_mid,
        (last(mid ORDER BY event_time, tick_id) - first_mid) / first_mid * 10000 AS y
    FROM clean
    GROUP BY symbol, date_trunc('minute', event_time)
    HAVING count(*) >= 2
)
SELECT symbol, count(*) AS observations, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept
FROM minutes
GROUP BY symbol
HAVING count(*) >= 10 AND count(DISTINCT x) > 1
"""

SPREAD_COSTS = f"""
WITH {CLEAN_TICKS}
SELECT symbol, exchange, event_date, count(*) AS ticks, avg(quoted) AS mean_quoted_bps,
    quantile_cont(quoted, 0.5) AS median_quoted_bps, quantile_cont(quoted, 0.95) AS p95_quoted_bps,
    sum(2 * abs(ltp - mid) / mid * 10000 * volume) FILTER (volume > 0)
        / sum(volume) FILTER (volume > 0) AS effective_bps
FROM (SELECT *, (ask - bid) / mid * 10000 AS quoted FROM clean)
GROUP BY ALL
"""

MARKOUTS = f"""
WITH {CLEAN_TICKS},
quotes AS (
    SELECT * FROM clean QUALIFY tick_id = max(tick_id) OVER (PARTITION BY symbol, event_time)
)
SELECT trade.tick_id, trade.symbol, trade.side, quotes.tick_id AS quote_tick_id,
    quotes.mid AS later_mid,
    (quotes.mid - trade.ltp) / trade.ltp * 10000 * if(trade.side = 'BUY', 1, -1) AS markout_bps
FROM clean AS trade ASOF JOIN quotes
    ON trade.symbol = quotes.symbol AND trade.event_time + INTERVAL 60 SECOND >= quotes.event_time
WHERE trade.side IN ('BUY', 'SELL')
"""

BLOCK_CONTEXT = f"""
WITH {CLEAN_TICKS},
neighbours AS (
    SELECT block.tick_id, block.symbol, block.event_time, block.ltp, block.volume,
        near.event_time < block.event_time AS earlier, near.event_time > block.event_time AS later,
        near.volume AS shares, near.ltp * near.volume AS value
    FROM clean AS block JOIN clean AS near ON block.symbol = near.symbol
        AND abs(epoch_us(near.event_time) - epoch_us(block.event_time)) <= 60000000
    WHERE block.volume >= 10000 AND near.volume > 0
)
SELECT tick_id, symbol, event_time, ltp, volume,
    count(*) FILTER (earlier) AS ticks_before, count(*) FILTER (later) AS ticks_after,
    sum(if(earlier, shares, 0))::BIGINT AS volume_before,
    sum(if(later, shares, 0))::BIGINT AS volume_after,
    sum(value) FILTER (earlier) / sum(shares) FILTER (earlier) AS vwap_before,
    sum(value) FILTER (later) / sum(shares) FILTER (later) AS vwap_after
FROM neighbours
GROUP BY ALL
"""

EXCHANGE_GAPS = f"""
WITH {CLEAN_TICKS},
nse AS (
    SELECT * FROM clean WHERE exchange = 'NSE'
    QUALIFY tick_id = max(tick_id) OVER (PARTITION BY symbol, event_time)
)
SELECT bse.tick_id AS bse_tick_id, nse.tick_id AS nse_tick_id, bse.symbol, bse.event_time,
    (bse.mid - nse.mid) / nse.mid * 10000 AS gap_bps,
    bse.bid > nse.ask OR nse.bid > bse.ask AS crossed
FROM clean AS bse ASOF JOIN nse ON bse.symbol = nse.symbol AND bse.event_time >= nse.event_time
WHERE bse.exchange = 'BSE' AND epoch_us(bse.event_time) - epoch_us(nse.event_time) <= 5000000
"""

VALUE_AREAS = f"""
WITH {CLEAN_TICKS},
levels AS (
    SELECT symbol, event_date, ltp, sum(volume) AS traded FROM clean WHERE volume > 0 GROUP BY ALL
),
stacked AS (
    SELECT *, sum(traded) OVER (PARTITION BY symbol, event_date ORDER BY ltp) AS so_far,
        sum(traded) OVER (PARTITION BY symbol, event_date) AS whole
    FROM levels
)
SELECT symbol, event_date, sum(traded)::BIGINT AS volume, count(*) AS price_levels,
    first(ltp ORDER BY traded DESC, ltp) AS busiest_price,
    min(ltp) FILTER (100 * so_far >= 15 * whole) AS value_area_low,
    min(ltp) FILTER (100 * so_far >= 85 * whole) AS value_area_high
FROM stacked
GROUP BY ALL
"""

OFFICIAL_CLOSES = f"""
WITH {CLEAN_TICKS},
in_session AS (
    SELECT *, if(event_time >= event_date + TIME '09:30:00', volume, NULL) AS weight
    FROM clean
    WHERE volume > 0 AND event_time < event_date + TIME '10:00:00'
)
SELECT symbol, exchange, event_date,
    coalesce(sum(ltp * weight) / sum(weight), last(ltp ORDER BY event_time, tick_id))
        AS closing_price,
    if(count(weight) > 0, 'vwap', 'last_trade') AS method,
    last(ltp ORDER BY event_time, tick_id) AS last_price,
    coalesce(sum(weight), 0)::BIGINT AS closing_volume
FROM in_session
GROUP BY ALL
"""
