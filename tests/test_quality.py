"""Test that a single invalid row fails exactly the expected data quality checks."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import (
    at,
    candle,
    create_candles_df,
    create_instruments_df,
    make_tick,
    create_ticks_df,
    values,
)
from ticklake.operators import marts
from ticklake.operators.ticks import with_silver_columns
from ticklake.quality import suites
from ticklake.quality.rules import ChecksFailed, Verdict


def create_silver_df(spark, **fields) -> DataFrame:
    return with_silver_columns(
        create_ticks_df(spark, [make_tick(1, 0), make_tick(2, 0, **fields)])
    )


def checkpoint(silver_df: DataFrame, as_of_seconds: float = 60) -> Verdict:
    instruments_df = create_instruments_df(silver_df.sparkSession, "AAA")
    return suites.checkpoint(silver_df, instruments_df, F.lit(at(as_of_seconds)))


@pytest.mark.parametrize(
    ("fields", "at_gate", "at_checkpoint"),
    [
        ({"ask": 99.95, "volume": 1}, [], []),
        (dict.fromkeys(["exchange", "bid", "ask", "volume", "side"]), [], []),
        ({"symbol": None}, ["no_null_symbol"], ["symbol not null"]),
        ({"symbol": "aaa"}, [], ["symbol in known universe"]),
        ({"ltp": None}, [], ["ltp not null"]),
        ({"ltp": 0.0}, ["no_nonpositive_ltp"], ["ltp positive"]),
        ({"bid": 0.0}, [], ["bid positive"]),
        ({"ask": 99.94}, ["ask_ge_bid"], ["spread non-negative", "ask >= bid"]),
        ({"volume": 0}, [], ["volume >= 1"]),
        ({"side": "buy"}, [], ["side in {BUY,SELL}"]),
        ({"exchange": "NSE "}, ["known_exchanges"], ["exchange in {NSE,BSE}"]),
    ],
    ids=str,
)
def test_invalid_tick_fails_only_expected_checks(spark, fields, at_gate, at_checkpoint):
    silver_df = create_silver_df(spark, **fields)
    assert list(suites.run_quality_gate(silver_df, F.lit(at(60))).failed) == at_gate
    result = checkpoint(silver_df)
    assert len(result.checks) == 18
    assert list(result.failed) == at_checkpoint
    assert suites.exit_code(result) == (1 if at_checkpoint else 0)


def test_ticks_exactly_one_hour_old_fail_quality_gate_but_pass_checkpoint(spark):
    silver_df = create_silver_df(spark)
    with pytest.raises(ChecksFailed, match="rows_present"):
        suites.run_quality_gate(silver_df, F.lit(at(3600))).require_passed()
    assert suites.exit_code(checkpoint(silver_df, 3600)) == suites.EXIT_PASSED


def test_checkpoint_reports_no_data_when_last_hour_is_empty(spark):
    report_df = checkpoint(create_silver_df(spark), 3601).report
    assert values(report_df, *report_df.columns) == [
        ("no data", 0, 0, False, suites.EXIT_NO_DATA)
    ]


def test_missing_column_fails_dependent_checks(spark):
    result = checkpoint(create_silver_df(spark).drop("bid"))
    assert result.failed == ("bid positive", "ask >= bid", "column present: bid")


@pytest.mark.parametrize(
    ("fields", "failed"),
    [
        ({"symbol": "BBB", "volume": None}, []),
        ({"symbol": None}, ["daily_symbol_not_null", "volatility_symbol_not_null"]),
        ({"event_date": None}, ["daily_event_date_not_null"]),
        ({"close": None}, ["daily_day_close_not_null"]),
        ({"volume": -101}, ["daily_day_volume_range"]),
        ({"exchange": "BSE"}, ["daily_unique_date_symbol"]),
        ({"symbol": "BBB", "sector": None}, ["sector_sector_not_null"]),
    ],
    ids=str,
)
def test_invalid_candle_fails_only_expected_model_tests(spark, fields, failed):
    candles_df = create_candles_df(spark, [candle(0), candle(1, **fields)])
    daily_df = marts.aggregate_symbol_daily(candles_df)
    mart_dfs = (
        daily_df,
        marts.aggregate_sector_performance(daily_df),
        marts.aggregate_symbol_volatility(candles_df),
    )
    result = suites.run_model_tests(create_silver_df(spark), *mart_dfs)
    assert len(result.checks) == 9
    assert sorted(result.failed) == failed
