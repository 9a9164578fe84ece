"""Anomaly detection for minute candles, using the Mahalanobis distance from each symbol's mean.

The distance also detects unusual combinations of individually normal values, such as a wide range
on very low volume. Each model is a mean vector and a covariance matrix, so it is fitted with a
simple aggregation. It is then refitted without the outliers from the first fit, which would
otherwise inflate the covariance enough to mask each other.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.prices import BASIS_POINTS, relative_change
from ticklake.operators.series import collect_series_days

FEATURES = ["return", "range", "volume", "spread"]

# The 99.9th percentile of the Mahalanobis distance for a four-dimensional normal distribution.
ANOMALY_THRESHOLD = 4.3

# Added to the covariance diagonal so that constant features still give finite distances.
_MIN_VARIANCE = 1e-2


def detect_anomalies(candles: DataFrame) -> DataFrame:
    """Return anomalous candles, ranked in `place` by descending score within each symbol."""
    rank_window = Window.partitionBy("symbol").orderBy(
        F.desc("score"), "window_start", "exchange", "sector"
    )
    anomalies_df = score_candles(candles).where("unusual").drop("unusual")
    return anomalies_df.withColumn("place", F.row_number().over(rank_window))


def score_candles(candles: DataFrame) -> DataFrame:
    """Compute the anomaly `score`, `unusual` flag and `main_feature` of each distinct candle.

    With fewer than twenty candles, none can be far enough from the mean to be flagged.
    """
    days_df = collect_series_days(
        candles.withColumns(_feature_columns()), *FEATURES
    ).select("series.*", "minutes")
    initial_model_df = _fit_gaussian(_explode_days(days_df))
    model_df = _fit_gaussian(
        _explode_days(days_df.join(initial_model_df, "symbol")).where(
            _mahalanobis_distance() <= ANOMALY_THRESHOLD
        )
    )
    contributions = (
        F.struct(contribution.alias("share"), F.lit(name).alias("name"))
        for contribution, name in zip(_feature_contributions(), FEATURES)
    )
    return _explode_days(days_df.join(model_df, "symbol")).select(
        "symbol",
        "exchange",
        "sector",
        "window_start",
        _mahalanobis_distance().alias("score"),
        (_mahalanobis_distance() > ANOMALY_THRESHOLD).alias("unusual"),
        F.greatest(*contributions)["name"].alias("main_feature"),
    )


def _explode_days(days_df: DataFrame) -> DataFrame:
    """Explode to one row per candle. Join models first to shuffle only one row per series-day."""
    return days_df.select("*", F.inline_outer("minutes"))


def _feature_columns() -> dict[str, Column]:
    """Build the features. Magnitudes use asinh, which is log-like but accepts values <= 0."""
    features = {
        "return": relative_change("open", "close", BASIS_POINTS),
        "range": F.asinh(
            F.try_divide(F.col("high") - F.col("low"), "close") * BASIS_POINTS
        ),
        "volume": F.asinh("volume"),
        "spread": F.asinh(F.try_divide("avg_spread", "close") * BASIS_POINTS),
    }
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}


def _fit_gaussian(features_df: DataFrame) -> DataFrame:
    covariances = (F.covar_pop(*sorted((a, b))) for a in FEATURES for b in FEATURES)
    moments_df = features_df.groupBy("symbol").agg(
        F.array(*map(F.avg, FEATURES)).alias("mean"),
        F.array(*covariances).alias("covariance"),
    )
    precision = F.pandas_udf(_invert_covariances, "array<double>")("covariance")
    return moments_df.select("symbol", "mean", precision.alias("precision"))


def _invert_covariances(covariances: pd.Series) -> pd.Series:
    num_features = len(FEATURES)
    matrices = np.stack(covariances).reshape(
        -1, num_features, num_features
    ) + _MIN_VARIANCE * np.eye(num_features)
    return pd.Series(
        list(
            np.linalg.pinv(matrices, hermitian=True).reshape(
                -1, num_features * num_features
            )
        )
    )


def _feature_contributions() -> list[Column]:
    """Return each feature's contribution to the squared Mahalanobis distance."""
    num_features = len(FEATURES)
    deviations = [
        F.col(name) - F.col("mean")[index] for index, name in enumerate(FEATURES)
    ]
    return [
        deviations[i]
        * sum(
            F.col("precision")[i * num_features + j] * deviations[j]
            for j in range(num_features)
        )
        for i in range(num_features)
    ]


def _mahalanobis_distance() -> Column:
    return F.sqrt(F.greatest(sum(_feature_contributions()), F.lit(0.0)))
