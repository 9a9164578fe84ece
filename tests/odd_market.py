"""Synthetic market data that covers rare edge cases in a few thousand rows.

Timestamps and prices use coarse, fixed increments, so ties and boundary values are common.
Sessions span midnight, and the data is skewed toward one symbol, one timestamp and one duplicate row.
"""

import random
from datetime import timedelta, timezone
from pathlib import Path

from tests.rows import (
    DAY,
    at,
    candle,
    instrument,
    make_message,
    payload,
    make_tick,
    write_table,
)
from ticklake.sources import inputs

HOT_SYMBOL = "ZORVANEX"
LISTED_SYMBOLS = [HOT_SYMBOL, "QUILMARA", "AAA", "BBB", "Ünï", "FLAT", "STEADY", "IDLE"]
UNLISTED_SYMBOLS = ["", "aaa", " AAA", "試験", "￮", "\U0001f4c8"]

_MIDNIGHT = 20 * 3600

# Synthetic payloads that are deliberately malformed or have the wrong field types.
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "heartbeat",
    '{"symbol": "AAA", "ltp": 10',
    '{"symbol": "AAA", "ltp": 1, "bid": 1, "ask": 1} trailing',
    '[{"symbol": "AAA", "ltp": 1, "bid": 1, "ask": 1}]',
    "{'symbol': 'AAA', 'ltp': 1, 'bid': 1, 'ask': 1}",
    '{"symbol": 7, "ltp": 1, "bid": 1, "ask": 1}',
    '{"symbol": "AAA", "LTP": 1, "bid": 1, "ask": 1}',
    '{"symbol": "AAA", "ltp": "1.5", "bid": 1, "ask": 1}',
    '{"symbol": "AAA", "ltp": 1, "bid": {"px": 1}, "ask": 1}',
    '{"symbol": "AAA", "ltp": 1, "bid": 1, "ask": true}',
    '{"symbol": "AAA", "ltp": 2, "bid": 1, "ask": 1, "volume": 2.5, "side": 1, "flags": [1]}',
    '{"symbol": "AAA", "ltp": 3, "bid": 1, "ask": 1, "event_time": 1749699900}',
    '{"symbol": "AAA", "ltp": 4, "bid": 1, "ask": 1, "event_time": "2025"}',
    '{"note": 1, "note": "twice"}',
]


def write_edge_case_market(output_dir: Path, seed: int = 7) -> str:
    """Write the six input tables and return their directory."""
    rng = random.Random(seed)
    tables = {
        inputs.TICKS: _with_duplicates(rng, _generate_ticks(rng, 3000)),
        inputs.MESSAGES: _with_duplicates(rng, _generate_messages(rng)),
        inputs.CANDLES: _with_duplicates(rng, _generate_candles(rng)),
        inputs.FEED_CLOSES: _with_duplicates(rng, _generate_feed(rng)),
        inputs.INSTRUMENTS: [
            instrument(symbol, sector=f"S{len(symbol) % 3}")
            for symbol in LISTED_SYMBOLS
        ],
        inputs.FALLBACK_PRICES: [
            {"symbol": symbol, "fallback_price": 50.0}
            for symbol in [*LISTED_SYMBOLS[::2], "GONE"]
        ],
    }
    for table, rows in tables.items():
        write_table(Path(table.path(str(output_dir))), rows, table.schema)
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 20) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.04):
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_ticks(rng: random.Random, count: int) -> list[dict]:
    ids = rng.sample(range(10 * count), count)
    ticks = [make_tick(ids[0], _MIDNIGHT, symbol=HOT_SYMBOL)]
    for tick_id in ids[1:]:
        delay = _maybe_edge_case(rng, 0.25, -1, 30, 60, 120, 121, 300, DAY, share=0.15)
        if rng.random() < 0.1:
            original = rng.choice(ticks)
            received_at = original["received_at"] + timedelta(seconds=min(delay, 300))
            overrides = rng.choice(
                [{}, {"ask": 150.0}, {"side": None}, {"exchange": "BSE"}]
            )
            ticks.append(
                {
                    **original,
                    **overrides,
                    "tick_id": tick_id,
                    "received_at": received_at,
                }
            )
            continue
        session_day = rng.choice([0, 1, 4])
        seconds = _MIDNIGHT + session_day * DAY + 5 * rng.randint(-240, 240)
        seconds = _maybe_edge_case(
            rng, seconds + _maybe_edge_case(rng, 0, 1e-6, -1e-6), _MIDNIGHT, share=0.2
        )
        bid = rng.randrange(9900, 10100, 25) / 100
        ticks.append(
            make_tick(
                tick_id,
                _maybe_edge_case(rng, seconds, None, share=0.02),
                _maybe_edge_case(
                    rng, rng.randrange(9800, 10201, 50) / 100, None, 0.0, 105.0, 94.99
                ),
                symbol=_maybe_edge_case(
                    rng,
                    rng.choice([HOT_SYMBOL] * 3 + LISTED_SYMBOLS[:5]),
                    None,
                    *UNLISTED_SYMBOLS,
                ),
                exchange=_maybe_edge_case(rng, rng.choice(["NSE", "BSE"]), None, "nse"),
                sector=_maybe_edge_case(
                    rng, ["Energy", "Metals"][session_day % 2], None, "", share=0.3
                ),
                bid=_maybe_edge_case(rng, bid, None, 0.0),
                ask=_maybe_edge_case(
                    rng, bid + rng.choice([0, 0.25, 0.5, 2]), None, bid - 1
                ),
                volume=_maybe_edge_case(
                    rng, rng.randrange(500, 10001, 500), None, 0, -5, 3 * 10**9
                ),
                side=_maybe_edge_case(rng, rng.choice(["BUY", "SELL"]), None, "buy"),
                received_at=at(
                    seconds + (delay if session_day < 4 else min(delay, 121))
                ),
            )
        )
    return ticks


def _generate_messages(rng: random.Random) -> list[dict]:
    india_tz = timezone(timedelta(hours=5, minutes=30))
    offsets = dict.fromkeys(range(3), 2**33)
    messages = []
    for tick in _generate_ticks(rng, 1500):
        if tick["event_time"] and rng.random() < 0.3:
            tick["event_time"] = tick["event_time"].astimezone(india_tz)
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += _maybe_edge_case(rng, 1, 2, 10**6)
        messages.append(
            make_message(
                0,
                _maybe_edge_case(rng, payload(tick), *_EDGE_CASE_PAYLOADS, share=0.08),
                msg_offset=offsets[partition],
                msg_partition=partition,
                msg_key=None if tick["symbol"] is None else tick["symbol"].encode(),
                msg_time=tick["received_at"],
            )
        )
    return messages


def _candle_minutes() -> list[int]:
    return [
        _MIDNIGHT // 60 + day * 1440 + offset
        for day in range(-8, 0)
        for offset in range(-35, 20)
    ]


def _generate_candles(rng: random.Random) -> list[dict]:
    series_keys = [
        (name, "NSE", f"S{len(name) % 3}")
        for name in LISTED_SYMBOLS[:-1] + UNLISTED_SYMBOLS[-2:]
    ]
    series_keys += [
        (HOT_SYMBOL, "BSE", "S2"),
        (HOT_SYMBOL, None, "S2"),
        ("AAA", None, None),
    ]
    market_moves = {minute: rng.randint(-2, 2) for minute in _candle_minutes()}
    candles = []
    for symbol, exchange, sector in series_keys:
        price = 100.0
        for minute in (minute for minute in market_moves if rng.random() < 0.7):
            price_change = 0.25 * (
                rng.randint(-1, 1) + market_moves[minute] * (len(symbol) % 2)
            )
            open_price = price
            price = max(price + price_change, 1.0)
            open_price, close_price = {"FLAT": (7.0, 7.0), "STEADY": (3.0, 3.1)}.get(
                symbol, (open_price, price)
            )
            candles.append(
                candle(
                    minute,
                    _maybe_edge_case(rng, open_price, 0.0),
                    close_price,
                    symbol=symbol,
                    exchange=exchange,
                    sector=sector,
                    high=_maybe_edge_case(
                        rng, max(open_price, close_price) + rng.random() / 4, 500.0, 0.5
                    ),
                    volume=_maybe_edge_case(rng, rng.randint(1, 900), None, 0, -9000),
                    turnover=_maybe_edge_case(rng, rng.random() * 1e5, None),
                    tick_count=rng.randint(1, 5 * len(symbol)),
                    avg_spread=rng.random(),
                )
            )
    return candles


def _generate_feed(rng: random.Random) -> list[dict]:
    minutes = [
        *_candle_minutes()[-110:],
        *range(_MIDNIGHT // 60 - 20, _MIDNIGHT // 60 + 20),
    ]
    invalid_closes = [None, float("nan"), 0.0, -1.0]
    return [
        {
            "feed_symbol": f"{rng.choice([*LISTED_SYMBOLS[:5], 'OTHER'])}.X",
            "bar_time": at(60 * rng.choice(minutes) + _maybe_edge_case(rng, 0, 20)),
            "close": _maybe_edge_case(
                rng, rng.choice([100.0, 99.5, 101.125]), *invalid_closes, share=0.4
            ),
            "fetched_at": at(2 * DAY + rng.randrange(3)),
        }
        for _ in range(1500)
    ]
