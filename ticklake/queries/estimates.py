"""Queries based on approximate aggregations (sketches) and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.analytics import sketches
from ticklake.models import (
    anomalies,
    day_clusters,
    factors,
    garch,
    range_forecast,
    trade_side,
)
from ticklake.plans.marts import store_activity_sketches
from ticklake.sources.inputs import CANDLES, MESSAGES, TICKS
from ticklake.storage.lakehouse import Lakehouse


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and total distinct symbols and trades from stored hourly sketches."""
    hourly_sketches = store_activity_sketches(
        Lakehouse.scratch(spark), TICKS.read(spark, data_dir)
    )
    return sketches.estimate_activity_by_period(hourly_sketches)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per exchange and hour."""
    return sketches.estimate_latency_quantiles(TICKS.read(spark, data_dir))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for roughly 1% or more of a day's messages."""
    return sketches.find_frequent_symbols(MESSAGES.read(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of hourly returns."""
    return factors.compute_factor_loadings(CANDLES.read(spark, data_dir))


def trading_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol-day to one of four clusters.

    The features are tick count, mean one-minute range and mean spread.
    """
    return day_clusters.cluster_days(CANDLES.read(spark, data_dir))


def trade_side_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each trade on the latest day was buyer- or seller-initiated.

    The model is trained on earlier days only and can impute missing or invalid sides.
    """
    return trade_side.predict_sides(TICKS.read(spark, data_dir))


def minute_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the range of each candle on the latest day from the preceding candles."""
    return range_forecast.forecast_ranges(CANDLES.read(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per series and forecast the next minute's volatility."""
    return garch.fit_garch(CANDLES.read(spark, data_dir))


def candle_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous minutes, ranked per symbol, each with its top contributing feature."""
    return anomalies.detect_anomalies(CANDLES.read(spark, data_dir))
