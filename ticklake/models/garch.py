"""GARCH(1,1) with variance targeting, fitted to each candle series by grid search.

With `m = beta * m_prev + r_prev**2`, a candle's conditional variance is
`v * (1 - alpha / (1 - beta)) + alpha * m`. The memory term `m` is linear in the squared returns,
so it can be propagated across days using daily summaries. Each series-day is then scored
independently for all parameter candidates at once, so no task holds a series' full history.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.prices import relative_change
from ticklake.operators.running import propagate_block_state
from ticklake.operators.series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    filter_positive_prices,
    collect_series_days,
)

# Grid values in hundredths: steps of five, with finer resolution around typical fitted values.
_ALPHA_STEPS = sorted({*range(0, 100, 5), 1, 2, 3, 4, 7})
_BETA_STEPS = sorted({*range(0, 100, 5), 88, 92, 94, 96, 98})
_PARAM_GRID = [
    (a, b) for b in _BETA_STEPS for a in _ALPHA_STEPS if a + b < 100 and (a or not b)
]

_DECAYS = np.array(_BETA_STEPS) / 100
_ALPHAS, _BETAS = np.array(_PARAM_GRID).T / 100

# Weights of the series variance and per-decay memory terms in each candidate's conditional variance.
_VARIANCE_WEIGHTS = 1 - _ALPHAS / (1 - _BETAS)
_MEMORY_WEIGHTS = (_DECAYS[:, None] == _BETAS) * _ALPHAS


def fit_garch(candles: DataFrame, min_candles: int = 50) -> DataFrame:
    """Return each series' minimum-loss `alpha` and `beta` and next-minute volatility forecast."""
    returns_df = filter_positive_prices(candles).withColumn(
        "square", F.pow(relative_change("open", "close"), 2)
    )
    days_df = collect_series_days(returns_df, "square").select(
        *SERIES_DAY_KEY, F.col("minutes.square")
    )

    summaries_df = days_df.select(
        *SERIES_DAY_KEY,
        F.size("square").alias("steps"),
        F.aggregate("square", F.lit(0.0), lambda acc, x: acc + x).alias("total"),
        F.pandas_udf(_daily_memory_contribution, "array<double>")("square").alias(
            "left"
        ),
    )
    start_states_df = propagate_block_state(
        summaries_df, SERIES_KEY, "event_date", _initial_state(), _advance_state
    )
    can_fit = (F.col("candles") >= min_candles) & (F.col("variance") > 0)
    start_states_df = start_states_df.select(*SERIES_DAY_KEY, "state.*").where(can_fit)

    score_udf = F.pandas_udf(_score_days, "loss array<double>, next array<double>")
    total_losses = F.aggregate(
        F.collect_list("scores.loss"),
        F.array_repeat(F.lit(0.0), len(_PARAM_GRID)),
        lambda acc, day: F.zip_with(acc, day, lambda a, b: a + b),
    )
    best_index = F.array_position("losses", F.array_min("losses")) - 1
    return (
        days_df.join(start_states_df, SERIES_DAY_KEY)
        .select(
            *SERIES_DAY_KEY,
            "candles",
            score_udf("square", "variance", "memory").alias("scores"),
        )
        .groupBy(*SERIES_KEY, "candles")
        .agg(
            total_losses.alias("losses"),
            F.max_by("scores.next", "event_date").alias("next"),
        )
        .select(
            "series.*",
            "candles",
            F.lit(_ALPHAS)[best_index].alias("alpha"),
            F.lit(_BETAS)[best_index].alias("beta"),
            (F.array_min("losses") / F.col("candles")).alias("loss"),
            F.sqrt(F.col("next")[best_index]).alias("next_volatility_pct"),
        )
    )


def _initial_state() -> Column:
    """Aggregate an initial state that sets the first candle's variance to the mean squared return."""
    variance = F.sum("total") / F.sum("steps")
    return F.struct(
        F.sum("steps").alias("candles"),
        variance.alias("variance"),
        F.array(*(variance / (1 - decay) for decay in _DECAYS.tolist())).alias(
            "memory"
        ),
    )


def _advance_state(state: Column, day: Column) -> Column:
    decayed_memory = F.zip_with(
        state["memory"], F.lit(_DECAYS), lambda m, d: m * F.pow(d, day["steps"])
    )
    return state.withField(
        "memory", F.zip_with(decayed_memory, day["left"], lambda old, new: old + new)
    )


def _daily_memory_contribution(days: pd.Series) -> pd.Series:
    """Compute each day's exponentially weighted sum of squared returns for every decay factor."""
    return days.map(
        lambda squared_returns: np.vander(_DECAYS, len(squared_returns))
        @ squared_returns
    )


def _score_days(
    days: pd.Series, variances: pd.Series, memories: pd.Series
) -> pd.DataFrame:
    scores = [_score_day(*day) for day in zip(days, variances, memories)]
    return pd.DataFrame(scores, columns=["loss", "next"])


def _score_day(
    squared_returns: np.ndarray, variance: float, initial_memory: np.ndarray
) -> tuple:
    """Return each candidate's total loss for the day and variance forecast after the last candle."""
    memory = np.vstack(
        [initial_memory, np.repeat(squared_returns[:, None], len(_DECAYS), axis=1)]
    )
    # Prefix scan: each iteration doubles the lookback covered by the memory term.
    lag = 1
    while lag < len(memory):
        memory[lag:] += _DECAYS**lag * memory[:-lag]
        lag *= 2
    forecasts = memory @ _MEMORY_WEIGHTS
    forecasts += variance * _VARIANCE_WEIGHTS
    return (
        np.log(forecasts[:-1]).sum(axis=0) + squared_returns @ (1 / forecasts[:-1]),
        forecasts[-1].copy(),
    )
