"""Tests for column expressions: JSON serialization, price arithmetic and UTC time handling."""

import json
import math
import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    at,
    create_bronze_df,
    make_message,
    payload,
    make_tick,
    create_ticks_df,
    values,
)
from ticklake.analytics.trading import compute_vwap_twap
from ticklake.functions import clock, prices
from ticklake.functions.tick_json import (
    encode_tick,
    infer_field_types,
    parse_tick,
    stub_payload_values,
)
from ticklake.operators.frames import create_small_df
from ticklake.operators.messages import find_rejected_messages
from ticklake.schemas import DOUBLE, LONG, STRING, TICK, TIMESTAMP, schema

VALID_TICK = {name: make_tick(1, 0.123456)[name] for name in TICK.names}


def parse_payloads(spark, payloads: list[str | None]) -> list[dict | None]:
    df = create_small_df(
        spark, ({"text": text} for text in payloads), schema(text=STRING)
    )
    return df.select(parse_tick(F.col("text"))).toArrow()[0].to_pylist()


def test_parsing_ignores_whitespace_field_order_and_extra_fields(spark):
    fields = json.loads(payload(VALID_TICK))
    payloads = [
        json.dumps(fields),
        json.dumps(fields, separators=(",", ":")),
        json.dumps(fields, indent=2),
        json.dumps(dict(reversed(fields.items()))),
        json.dumps({"note": {"ltp": -1, "text": "x" * 100_000}, **fields}),
        json.dumps({**fields, "event_time": "2025-06-12T09:30:00.123456+05:30"}),
        json.dumps({**fields, "event_time": "2025-06-12T04:00:00.123456Z", "ltp": 100}),
        json.dumps(fields).replace("100.0,", "1e2,").replace("AAA", "\\u0041AA"),
    ]
    assert parse_payloads(spark, payloads) == [VALID_TICK] * len(payloads)


def test_mistyped_field_parses_as_null_without_affecting_other_fields(spark):
    invalid_fields = [
        ("symbol", 7),
        ("side", ["BUY"]),
        ("ltp", "n/a"),
        ("ltp", "100.0"),
        ("ltp", "NaN"),
        ("bid", True),
        ("ask", {"price": 1}),
        ("volume", 12.5),
        ("volume", "12"),
        ("volume", 2**63),
        ("event_time", 1749700800),
        ("event_time", "2025-06-12T04:00:00"),
        ("event_time", "2025-02-30T04:00:00Z"),
        ("event_time", "now"),
    ]
    payloads = [payload({**VALID_TICK, name: value}) for name, value in invalid_fields]
    assert parse_payloads(spark, payloads) == [
        {**VALID_TICK, name: None} for name, _ in invalid_fields
    ]


def test_payload_parses_as_null_unless_single_json_object(spark):
    valid = payload(VALID_TICK)
    # Synthetic payloads that are deliberately malformed.
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid[:40],
    ]
    payloads += [
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]}}",
        valid.replace('"', "'"),
    ]
    payloads += [
        f'{valid}],"ended":true}}',
        f'{valid}],"x":[1',
        f'{valid}],"body":[{valid}',
    ]
    assert parse_payloads(spark, payloads) == [None] * len(payloads)


def strictly_loaded(text: str) -> dict | None:
    """Parse a JSON object, or return None. `parse_constant=int` rejects NaN and Infinity."""
    try:
        parsed = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def apply_strict_types(fields: dict) -> dict:
    def cast_or_none(value, data_type):
        if data_type == TIMESTAMP:
            return (
                VALID_TICK["event_time"]
                if value == VALID_TICK["event_time"].isoformat()
                else None
            )
        if data_type == DOUBLE:
            return (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            )
        return value if type(value) is {STRING: str, LONG: int}[data_type] else None

    return {
        field.name: cast_or_none(fields.get(field.name), field.dataType)
        for field in TICK
    }


@pytest.fixture(scope="module")
def mutated_payloads() -> list[str]:
    """Generate synthetic fuzzed payloads by randomly replacing and inserting JSON tokens."""
    rng = random.Random(8)
    fuzz_tokens = [
        "",
        " ",
        ",",
        ":",
        "{",
        "}",
        "[",
        "]",
        '"',
        "null",
        "true",
        "[1]",
        '{"ltp": 1}',
        "NaN",
    ]
    fuzz_tokens += [
        "0",
        "007",
        "-3",
        "1.",
        "2.50",
        "1e3",
        "1e999",
        '"7"',
        '"true"',
        '"a\\"b"',
        '"ltp"',
    ]
    payloads = []
    for _ in range(6000):
        tokens = re.findall(r'"[^"]*"|[\d.]+|\S', payload(VALID_TICK))
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.choice([rng.randrange(38), 3 + 4 * rng.randrange(9)])
            tokens[index : index + (rng.random() < 0.8)] = [rng.choice(fuzz_tokens)]
        payloads.append("".join(tokens))
    return payloads


def test_parsing_mutated_payloads_matches_strict_parser(spark, mutated_payloads):
    objects = map(strictly_loaded, mutated_payloads)
    expected = [
        None if fields is None else apply_strict_types(fields) for fields in objects
    ]
    assert 1000 < expected.count(None) < len(expected) - 1000
    for text, actual_tick, expected_tick in zip(
        mutated_payloads, parse_payloads(spark, mutated_payloads), expected
    ):
        assert actual_tick == expected_tick, text


def test_stubbing_payload_values_preserves_field_types(spark, mutated_payloads):
    df = create_small_df(
        spark, ({"text": text} for text in mutated_payloads), schema(text=STRING)
    )
    text = F.col("text")
    assert not df.where(
        ~infer_field_types(stub_payload_values(text)).eqNullSafe(
            infer_field_types(text)
        )
    ).collect()


def test_edge_case_ticks_round_trip_through_json(spark):
    symbols = [
        None,
        "",
        ' "quoted" \\ ',
        "line\nbreak\t\x00",
        "試験\U0001f4c8",
        "S" * 5000,
    ]
    ticks = [make_tick(1, 1e-6, symbol=symbol) for symbol in symbols]
    ticks += [
        make_tick(2, None, None, volume=None),
        make_tick(3, -0.5, 12345678.91, volume=-(2**63)),
    ]
    parsed = (
        create_ticks_df(spark, ticks).select(parse_tick(encode_tick())).toArrow()[0]
    )
    assert parsed.to_pylist() == [
        {name: tick[name] for name in TICK.names} for tick in ticks
    ]


def test_rejected_message_reports_first_matching_reason(spark):
    bodies = [
        "heartbeat",
        make_tick(0, 0, None, symbol=None),
        make_tick(0, 0, 0.0, bid=None),
        make_tick(0, 0, bid=0.0, ask=None),
        make_tick(0, 0, ask=None),
        make_tick(0, 0, ask=99.94),
        make_tick(0, None, symbol="", ask=99.95, volume=-1, side="HOLD"),
    ]
    messages = [make_message(offset, body) for offset, body in enumerate(bodies)]
    reasons = [
        "bad_payload",
        "null_symbol",
        "bad_ltp",
        "bad_bid",
        "null_ask",
        "crossed_quote",
    ]
    rejected_df = find_rejected_messages(create_bronze_df(spark, messages * 2))
    assert values(rejected_df, "msg_offset", "reason") == list(enumerate(reasons))


def test_fast_round_matches_spark_round(spark):
    rng = random.Random(1)
    numbers = [None, 1.005, 2.675, -0.125, -0.001, 1e15 + 0.25, 1e300]
    numbers += [rng.randint(-(10**7), 10**7) / 1000 for _ in range(5000)]
    df = create_small_df(spark, ({"x": number} for number in numbers), schema(x=DOUBLE))
    actual, expected = (
        df.select(prices.fast_round(F.col("x"), 2), F.round("x", 2)).toArrow().columns
    )
    assert actual.to_pylist() == expected.to_pylist()


def test_price_change_threshold_is_exclusive(spark):
    base_price = F.col("id") / 5

    def count_above_threshold(extra_cents: int) -> int:
        price = (F.col("id") * 21 + extra_cents) / 100
        return (
            spark.range(1, 2001)
            .where(prices.differs_by_more_than(5, base_price, price))
            .count()
        )

    assert (count_above_threshold(0), count_above_threshold(1)) == (0, 2000)


def test_vwap_and_twap_are_exact_for_constant_price(spark):
    ticks = [
        make_tick(n, n * 0.7, 0.07, symbol=str(n // 3), volume=3 + n)
        for n in range(300)
    ]
    assert set(
        values(compute_vwap_twap(create_ticks_df(spark, ticks)), "vwap", "twap")
    ) == {(0.07, 0.07)}


def test_days_and_windows_are_half_open_utc_intervals(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        at(72_000 - 1e-6),
        at(72_000),
    ]
    df = create_small_df(
        spark, ({"time": ts} for ts in timestamps), schema(time=TIMESTAMP)
    )
    truncated_df = df.select(
        clock.utc_date("time"), clock.floor_time("time", clock.MINUTE)
    )
    assert values(truncated_df.toDF("day", "minute"), "day", "minute") == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, 59, tzinfo=UTC)),
        (date(2025, 6, 12), at(71_940)),
        (date(2025, 6, 13), at(72_000)),
    ]
