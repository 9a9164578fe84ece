"""Test the models against single-machine exhaustive searches and simple holdout baselines."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    DAY,
    at,
    candle,
    create_candles_df,
    make_tick,
    create_ticks_df,
    values,
)
from ticklake.models import anomalies, day_clusters, factors, range_forecast, trade_side
from ticklake.queries import estimates, estimates_sql
from ticklake.sources.inputs import CANDLES


def assert_first_component(loadings_df, market: str) -> None:
    hourly_pdf = run_sql(market, estimates_sql.RETURNS_BY_HOUR).to_pandas()
    returns = hourly_pdf.pivot(index="hour", columns="symbol", values="value").fillna(0)
    eigenvalues, eigenvectors = np.linalg.eigh(returns.cov())
    first_component = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    actual = loadings_df.collect()
    expected = pytest.approx(dict(zip(returns.columns, first_component)), abs=1e-6)
    assert {row.symbol: row.loading for row in actual} == expected
    assert actual[0].explained_share == pytest.approx(
        eigenvalues[-1] / eigenvalues.sum()
    )


def test_factor_loadings_match_leading_eigenvector(spark, market):
    assert_first_component(estimates.market_factor_loadings(spark, market), market)


def test_factor_loadings_converge_with_fewer_trial_vectors_than_hours(
    spark, odd_market
):
    loadings_df = factors.compute_factor_loadings(
        CANDLES.read(spark, odd_market), trial_vectors=5
    )
    assert_first_component(loadings_df, odd_market)


def test_factor_loadings_are_null_for_zero_variance_returns(spark):
    constant_df = create_candles_df(
        spark, (candle(60 * hour, 3.0, 3.1) for hour in range(5))
    )
    assert values(
        factors.compute_factor_loadings(constant_df), "loading", "explained_share"
    ) == [(None, None)]


def test_clusters_converge_with_inertia_no_worse_than_equal_size_groups(spark, market):
    actual = estimates.trading_day_clusters(spark, market).toArrow()
    assert_same_rows(
        actual.drop_columns("cluster_id"), run_sql(market, estimates_sql.DAY_FEATURES)
    )
    days_pdf = actual.to_pandas().sort_values(["log_ticks", "symbol", "event_date"])
    features = days_pdf[day_clusters.FEATURES].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [points[days_pdf["cluster_id"] == cluster_id] for cluster_id in range(4)]

    def compute_inertia(groups: list[np.ndarray]) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(days_pdf["cluster_id"]) == {0, 1, 2, 3}
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) == days_pdf["cluster_id"]).mean() >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))


@pytest.mark.parametrize("tick_counts", [[5], [5] * 8 + [9], [5] * 20 + [6, 7, 900]])
def test_few_distinct_feature_vectors_get_separate_clusters(spark, tick_counts):
    rows = (
        candle(1440 * day, tick_count=count) for day, count in enumerate(tick_counts)
    )
    clustered_df = day_clusters.cluster_days(create_candles_df(spark, rows))
    assignments = set(values(clustered_df, "log_ticks", "cluster_id"))
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(tick_counts))
    )


def test_side_classifier_holdout_accuracy_is_comparable_to_quote_rule(spark, market):
    def compute_accuracy(predictions: pa.Table) -> float:
        labelled_pdf = predictions.to_pandas().query("side in ('BUY', 'SELL')")
        return (labelled_pdf["side"] == labelled_pdf["predicted_side"]).mean()

    actual = estimates.trade_side_classifier(spark, market).toArrow()
    baseline = run_sql(market, estimates_sql.QUOTE_RULE_SIDES_OF_LAST_DAY)
    tick_columns = ["tick_id", "symbol", "side"]
    assert_same_rows(actual.select(tick_columns), baseline.select(tick_columns))
    assert all(
        0 <= probability <= 1 for probability in actual["buy_probability"].to_pylist()
    )
    assert compute_accuracy(actual) >= compute_accuracy(baseline) - 0.03


def test_side_classifier_trains_only_on_earlier_days(spark):
    def make_day_ticks(
        day: int, count: int, side_at_bid: str, side_at_ask: str
    ) -> list[dict]:
        trades = [(99.95, side_at_bid), (100.05, side_at_ask)] * count
        start = day * DAY
        return [
            make_tick(start + n, start + n, ltp, side=side)
            for n, (ltp, side) in enumerate(trades)
        ]

    ticks_df = create_ticks_df(
        spark,
        make_day_ticks(0, 100, "BUY", "SELL") + make_day_ticks(1, 500, "SELL", "BUY"),
    )
    predictions = values(trade_side.predict_sides(ticks_df), "side", "predicted_side")
    assert set(predictions) == {("SELL", "BUY"), ("BUY", "SELL")}


def test_side_classifier_falls_back_to_quote_rule_with_one_training_class(spark):
    prices = [99.95, 100.0, 100.05]
    holdout_ticks = [
        make_tick(tick_id, DAY, ltp, side=None) for tick_id, ltp in enumerate(prices)
    ]
    predictions_df = trade_side.predict_sides(
        create_ticks_df(spark, [make_tick(9, 0, 99.95), *holdout_ticks])
    )
    assert values(predictions_df, "tick_id", "predicted_side") == [
        (0, "SELL"),
        (1, "SELL"),
        (2, "BUY"),
    ]


def test_range_forecast_holdout_error_is_no_worse_than_naive_baseline(spark, market):
    forecast = estimates.minute_range_forecast(spark, market).toArrow()
    expected = run_sql(market, estimates_sql.RANGES_OF_LAST_DAY)
    assert_same_rows(forecast.drop_columns("predicted_range_pct"), expected)
    actual, previous, predicted = (
        column.to_numpy() for column in forecast.columns[-3:]
    )
    assert (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() <= np.abs(previous - actual).mean()


def test_range_forecast_has_no_lookahead_bias(spark, odd_market):
    candles_df = CANDLES.read(spark, odd_market)
    cutoff = at(-4 * 3600 + 600)
    is_future = F.col("window_start") >= cutoff
    perturbed_df = candles_df.withColumn(
        "high", F.when(is_future, F.col("high") * 2).otherwise(F.col("high"))
    )
    key_columns = ["symbol", "exchange", "sector", "window_start"]
    before, after = (
        set(
            values(
                forecast_df.where(F.col("window_start") <= cutoff),
                *key_columns,
                "predicted_range_pct"
            )
        )
        for forecast_df in map(
            range_forecast.forecast_ranges, (candles_df, perturbed_df)
        )
    )
    assert before and before <= after


def test_range_forecast_falls_back_to_previous_range_without_training_data(spark):
    single_day_rows = (candle(minute, 100.0, 100.0 + minute % 3) for minute in range(9))
    forecast_df = range_forecast.forecast_ranges(
        create_candles_df(spark, single_day_rows)
    )
    pairs = values(forecast_df, "previous_range_pct", "predicted_range_pct")
    assert len(pairs) == 8 and all(
        previous == predicted for previous, predicted in pairs
    )


def reference_garch(squared_returns: list[float], alpha, beta) -> tuple:
    """Return the GARCH(1,1) loss and next-period volatility for scalar or array parameters."""
    long_run_variance = variance = np.mean(squared_returns)
    loss = 0.0
    for squared_return in squared_returns:
        loss = loss + np.log(variance) + squared_return / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return loss / len(squared_returns), np.sqrt(variance)


def test_garch_fits_are_no_worse_than_grid_search(spark, market):
    rows = run_sql(market, estimates_sql.SQUARED_RETURNS_OF_LONG_SERIES).to_pylist()
    series = {
        (row["symbol"], row["exchange"], row["sector"]): row["squares"] for row in rows
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits = estimates.garch_volatility_fit(spark, market).collect()
    assert len(fits) == len(series) > 0
    for fit in fits:
        squared_returns = series[fit.symbol, fit.exchange, fit.sector]
        assert fit.candles == len(squared_returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        expected = reference_garch(squared_returns, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_volatility_pct) == pytest.approx(expected)
        assert fit.loss <= reference_garch(squared_returns, *grid)[0].min() + 1e-9


@pytest.fixture(scope="module")
def candles_with_anomalies() -> list[dict]:
    """Return normal candles with three injected anomalies and two symbols with degenerate data."""
    rng = random.Random(4)
    rows = []
    for minute in range(400):
        close = 100 + rng.gauss(0, 0.05)
        fields = {
            "volume": rng.randint(500, 1500),
            "avg_spread": rng.uniform(0.05, 0.1),
        }
        high = max(100, close) + rng.uniform(0.2, 0.4)
        rows.append(candle(minute, 100.0, close, high=high, **fields))
    rows[50]["volume"], rows[150]["high"], rows[250]["avg_spread"] = 10**7, 150.0, 9.0
    rows += [
        candle(minute, 0.0, 0.0, symbol="ZERO", volume=None) for minute in range(40)
    ]
    return [*rows, *rows[:20], candle(0, symbol="NEW")]


def test_injected_anomalies_rank_first_and_report_main_feature(
    spark, candles_with_anomalies
):
    ranked_df = anomalies.detect_anomalies(
        create_candles_df(spark, candles_with_anomalies)
    )
    assert values(ranked_df, "symbol", "place") == [("AAA", 1), ("AAA", 2), ("AAA", 3)]
    assert values(ranked_df, "window_start", "main_feature") == [
        (at(60 * 50), "volume"),
        (at(60 * 150), "range"),
        (at(60 * 250), "spread"),
    ]


def test_anomaly_scores_are_mahalanobis_distances(spark, candles_with_anomalies):
    candles_pdf = pa.Table.from_pylist(candles_with_anomalies[:400]).to_pandas()
    magnitudes = candles_pdf.eval("(high - low) / close * 1e4"), candles_pdf["volume"]
    magnitudes += (candles_pdf.eval("avg_spread / close * 1e4"),)
    points = np.column_stack(
        [candles_pdf.eval("(close - open) / open * 1e4"), *np.arcsinh(magnitudes)]
    )

    def compute_distances(training_points: np.ndarray) -> np.ndarray:
        precision = np.linalg.inv(
            np.cov(training_points.T, bias=True) + 0.01 * np.eye(4)
        )
        centered = points - training_points.mean(axis=0)
        return np.sqrt((centered @ precision * centered).sum(axis=1))

    scored_df = anomalies.score_candles(
        create_candles_df(spark, candles_with_anomalies)
    )
    scores = [
        score
        for _, score in values(
            scored_df.where("symbol = 'AAA'"), "window_start", "score"
        )
    ]
    assert scores == pytest.approx(
        compute_distances(
            points[compute_distances(points) <= anomalies.ANOMALY_THRESHOLD]
        )
    )


def test_all_candles_are_scored_and_all_anomalies_are_ranked(spark, market):
    candles_df = CANDLES.read(spark, market)
    scores = values(anomalies.score_candles(candles_df), "score")
    assert len(scores) == candles_df.distinct().count() and np.isfinite(scores).all()
    anomalous_scores = [
        score for score in scores if score > anomalies.ANOMALY_THRESHOLD
    ]
    ranked_scores = values(estimates.candle_anomaly_model(spark, market), "score")
    assert ranked_scores and ranked_scores == pytest.approx(anomalous_scores)


def test_clustering_logs_failure_to_converge(spark, odd_market, monkeypatch, caplog):
    monkeypatch.setattr(day_clusters, "_MAX_PASSES", 1)
    estimates.trading_day_clusters(spark, odd_market)
    assert "have not settled" in caplog.text
