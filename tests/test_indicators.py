"""Tests for candle series indicators against sequential, per-series reference implementations."""

import random

import pytest

from tests.compare import assert_matches_sql, run_sql
from tests.rows import at, candle, create_candles_df, values
from ticklake.analytics import correlation, indicators
from ticklake.queries import candles_sql, shared_sql
from ticklake.queries import candles as queries
from ticklake.sources.inputs import CANDLES

SERIES_KEY_COLUMNS = ["symbol", "exchange", "sector"]
INDICATORS = ["close", "ema_12", "ema_26", "macd", "macd_signal", "rsi"]


def reference_indicators(closes: list[float]) -> list[float | None]:
    """Compute the `INDICATORS` for each candle in order and return them as a flat list."""

    def update_ema(previous_ema: float | None, value: float, alpha: float) -> float:
        return (
            value
            if previous_ema is None
            else alpha * value + (1 - alpha) * previous_ema
        )

    results = []
    fast = slow = signal = avg_gain = avg_loss = previous_close = None
    for close in closes:
        fast = update_ema(fast, close, 2 / 13)
        slow = update_ema(slow, close, 2 / 27)
        signal = update_ema(signal, fast - slow, 2 / 10)
        if previous_close is not None:
            avg_gain = update_ema(avg_gain, max(close - previous_close, 0), 1 / 14)
            avg_loss = update_ema(avg_loss, max(previous_close - close, 0), 1 / 14)
        rsi = 100 * avg_gain / (avg_gain + avg_loss) if avg_gain or avg_loss else None
        results += [close, fast, slow, fast - slow, signal, rsi]
        previous_close = close
    return results


def collect_by_series(rows: list[dict], columns: list[str]) -> dict[tuple, list]:
    series = {}
    for row in sorted(rows, key=lambda row: row["window_start"]):
        key = tuple(row[name] for name in SERIES_KEY_COLUMNS)
        series.setdefault(key, []).extend(row[name] for name in columns)
    return series


def test_smoothed_indicators_match_reference(spark, market):
    candles = run_sql(
        market, f"WITH {shared_sql.SERIES_CANDLES} FROM series"
    ).to_pylist()
    actual = queries.smoothed_indicators(spark, market).toArrow().to_pylist()
    assert collect_by_series(actual, INDICATORS) == {
        key: pytest.approx(reference_indicators(closes), abs=1e-7)
        for key, closes in collect_by_series(candles, ["close"]).items()
    }


def test_smoothing_handles_full_days_and_single_candle_days(spark):
    rng = random.Random(2)
    minutes = [-5000, -3000, *range(-240, 2 * 1440 - 240), 9000]
    closes = [50_000.0, *(rng.randrange(49_000, 51_000) + 0.05 for _ in minutes[1:])]
    candles = [candle(minute, 1.0, close) for minute, close in zip(minutes, closes)]
    actual = (
        indicators.compute_ema_macd_rsi(create_candles_df(spark, candles + candles[:9]))
        .toArrow()
        .to_pylist()
    )
    (series,) = collect_by_series(actual, INDICATORS).values()
    assert series == pytest.approx(reference_indicators(closes), abs=1e-7)


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    day = 1440
    closes = {
        "overnight": {0: 10, 1: 10, day: 5, day + 1: 10, 2 * day: 5, 3 * day: 12},
        "rising": {0: 1, 1: 1, day: 9},
        "within a day": {0: 10, day: 8, 2 * day: 20, 2 * day + 1: 5, 3 * day: 19},
    }
    candles = (
        candle(minute, 1.0, float(close), symbol=symbol, exchange=None)
        for symbol, series in closes.items()
        for minute, close in series.items()
    )
    drawdowns_df = indicators.compute_max_drawdowns(
        create_candles_df(spark, candles)
    ).drop("exchange", "sector")
    assert values(drawdowns_df, *drawdowns_df.columns) == [
        ("overnight", 50.0, at(0), at(60 * day), at(60 * day + 60)),
        ("rising", 0.0, None, None, None),
        ("within a day", 75.0, at(120 * day), at(120 * day + 60), None),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (correlation.pair_correlations, candles_sql.PAIR_CORRELATIONS),
        (correlation.correlated_groups, candles_sql.CORRELATED_GROUPS),
    ],
    ids=["pairs", "groups"],
)
def test_correlations_do_not_depend_on_block_size(spark, odd_market, job, sql):
    assert_matches_sql(
        job(CANDLES.read(spark, odd_market), block_symbols=2), odd_market, sql
    )
