"""Market factor estimation, using the first principal component of hourly returns.

The symbol covariance matrix is never built. Instead, subspace iteration runs over the hour
dimension, whose size is bounded by the date range. Each iteration multiplies a few trial vectors
by the return histories on the executors and collects only the small product to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.analytics.correlation import build_history_matrix, build_return_histories
from ticklake.functions.prices import FLOAT_TOLERANCE
from ticklake.operators.frames import collect_distinct_values
from ticklake.storage.scratch import materialize

TRIAL_VECTORS = 128

# Limits the size of the broadcast trial vectors and of the dense history matrix held by each task.
_MAX_CELLS = 4_000_000

_TOLERANCE = 1e-10
_MAX_PASSES = 500


def compute_factor_loadings(
    candles: DataFrame, trial_vectors: int = TRIAL_VECTORS
) -> DataFrame:
    """Compute each symbol's factor `loading` and the factor's explained variance ratio."""
    histories_df = materialize(build_return_histories(candles))
    hours = np.sort(collect_distinct_values(histories_df, F.explode("hours")))
    factor = (
        _compute_leading_eigenvector(histories_df, hours, trial_vectors)
        if len(hours)
        else hours
    )

    def compute_exposures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for symbols, returns in _iter_centred_returns(batches, hours):
            yield pd.DataFrame(
                {
                    "symbol": symbols,
                    "exposure": returns @ factor,
                    "variance": (returns**2).sum(1),
                }
            )

    exposures_df = materialize(
        histories_df.mapInPandas(
            compute_exposures, "symbol string, exposure double, variance double"
        )
    )
    net_exposure, explained_variance, total_variance = exposures_df.select(
        F.sum("exposure"), F.sum(F.pow("exposure", 2)), F.sum("variance")
    ).first()
    scale = (
        (1 if net_exposure >= 0 else -1) / explained_variance**0.5
        if explained_variance
        else None
    )
    explained_ratio = (
        explained_variance / total_variance if explained_variance else None
    )
    return exposures_df.select(
        "symbol",
        (F.col("exposure") * scale).alias("loading"),
        F.lit(explained_ratio).cast("double").alias("explained_share"),
    )


def _compute_leading_eigenvector(
    histories_df: DataFrame, hours: np.ndarray, trial_vectors: int
) -> np.ndarray:
    """Compute the factor's unit-norm time series.

    With one trial vector per hour, the result is exact after a single iteration.
    """
    num_vectors = max(1, min(trial_vectors, len(hours), _MAX_CELLS // len(hours)))
    subspace = np.random.default_rng(0).standard_normal((len(hours), num_vectors))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(subspace)[0]
        subspace = _multiply_gram_matrix(histories_df, hours, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
        leading_vector = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            subspace @ eigenvectors[:, -1] - eigenvalues[-1] * leading_vector
        )
        if residual <= _TOLERANCE * eigenvalues[-1]:
            return leading_vector
    raise RuntimeError(
        f"The leading factor did not settle within {_MAX_PASSES} passes."
    )


def _multiply_gram_matrix(
    histories_df: DataFrame, hours: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `R.T @ R @ basis`, where `R` holds the centred returns of all symbols."""
    broadcast_basis = histories_df.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_products(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros(broadcast_basis.value.shape)
        for _, returns in _iter_centred_returns(batches, hours):
            product += returns.T @ (returns @ broadcast_basis.value)
        yield pd.DataFrame({"cell": np.arange(product.size), "value": product.ravel()})

    product_cells = (
        histories_df.mapInPandas(compute_partial_products, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    broadcast_basis.destroy()
    return product_cells.sort_by("cell")["value"].to_numpy().reshape(basis.shape)


def _iter_centred_returns(
    batches: Iterator[pd.DataFrame], hours: np.ndarray
) -> Iterator[tuple]:
    """Yield chunks of symbols and their mean-centred returns, zero-filling missing hours first."""
    chunk_size = max(1, _MAX_CELLS // max(1, len(hours)))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.iloc[start : start + chunk_size]
            returns = build_history_matrix(chunk, hours, missing=0.0)
            has_variation = np.ptp(returns, axis=1) > FLOAT_TOLERANCE * np.abs(
                returns
            ).max(axis=1)
            yield chunk["symbol"], (
                returns - returns.mean(axis=1)[:, None]
            ) * has_variation[:, None]
