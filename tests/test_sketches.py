"""Test that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest

from tests.compare import run_sql
from tests.rows import DAY, make_tick, create_ticks_df, values
from ticklake.analytics.sketches import estimate_activity_by_period
from ticklake.plans.marts import store_activity_sketches
from ticklake.queries import estimates, estimates_sql


def index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_approx_and_exact(
    query, sql: str, spark, market: str, *key_columns: str
) -> tuple[dict, dict]:
    approx = query(spark, market).toArrow()
    exact = run_sql(market, sql)
    return index_by_key(approx.to_pylist(), *key_columns), index_by_key(
        exact.to_pylist(), *key_columns
    )


def test_distinct_counts_are_within_five_percent(spark, market):
    query = estimates.approx_distinct_activity
    sql = estimates_sql.EXACT_ACTIVITY
    approx, exact = run_approx_and_exact(
        query, sql, spark, market, "grain", "period_start"
    )
    assert approx.keys() == exact.keys()
    for period, expected in exact.items():
        assert approx[period]["row_count"] == expected["row_count"]
        for column in ("symbols", "distinct_ticks"):
            assert approx[period][column] == pytest.approx(
                expected[column], rel=0.05, abs=2
            )


def test_sketches_from_separate_loads_merge_without_raw_ticks(spark, lake):
    first_df = create_ticks_df(
        spark, [make_tick(1, 0), make_tick(2, 0), make_tick(3, 1, symbol="")]
    )
    second_df = create_ticks_df(
        spark, [make_tick(4, DAY), make_tick(5, DAY, volume=None), make_tick(6, None)]
    )
    for batch_df in (first_df, second_df, second_df):
        hourly_df = store_activity_sketches(lake, batch_df)
    overall_df = estimate_activity_by_period(hourly_df).where("grain = 'all'")
    assert values(overall_df, "row_count", "symbols", "distinct_ticks") == [(5, 2, 4)]


def test_latency_quantiles_are_within_rank_error_bound(spark, market):
    query = estimates.approx_latency_quantiles
    sql = estimates_sql.SORTED_LATENCIES
    approx, exact = run_approx_and_exact(
        query, sql, spark, market, "exchange", "hour_start"
    )
    assert approx.keys() == exact.keys()
    for group, row in approx.items():
        latencies = exact[group]["latencies"]
        count = len(latencies)
        assert row["row_count"] == count
        assert row["under_one_second"] == sum(latency < 1000 for latency in latencies)
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count + 1))
            assert latencies[min_rank - 1] <= row[column] <= latencies[max_rank - 1]


def test_heavy_hitters_include_all_frequent_symbols_and_exclude_rare_ones(
    spark, market
):
    query = estimates.approx_heavy_symbols
    sql = estimates_sql.EXACT_SYMBOL_TRAFFIC
    approx, exact = run_approx_and_exact(
        query, sql, spark, market, "data_date", "symbol"
    )
    heavy_hitters = {
        key
        for key, row in exact.items()
        if row["symbol_rows"] >= 0.01 * row["day_rows"]
    }
    assert heavy_hitters and heavy_hitters <= approx.keys()
    for key, row in approx.items():
        exact_count = exact[key]["symbol_rows"]
        tolerance = 0.005 * exact[key]["day_rows"]
        assert row["day_rows"] == exact[key]["day_rows"]
        assert abs(row["estimated_rows"] - exact_count) <= tolerance <= exact_count
