"""Forecast the next candle's price range with a fitted blend of trailing medians.

Medians are robust to outlier highs caused by bad prints. A single-pass grid search finds the
weights with the lowest absolute error. The grid includes the naive previous-candle baseline.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.prices import relative_change
from ticklake.operators.series import SERIES_KEY, collect_series_days, with_series_key

# Intraday lookback of each trailing median, in candles.
LOOKBACK_WINDOWS = (1, 5, 15, 45)

_MEDIAN_COLUMNS = [f"median_{lookback}" for lookback in LOOKBACK_WINDOWS]

# All combinations of median weights that sum to 1, in steps of 0.25.
_BLEND_WEIGHT_GRID = [
    tuple(quarters / 4 for quarters in combination)
    for combination in product(range(5), repeat=len(LOOKBACK_WINDOWS))
    if sum(combination) == 4
]


def forecast_ranges(candles: DataFrame) -> DataFrame:
    """Forecast the range of each candle on the latest day, using a blend fitted to earlier days.

    The day's first candle is forecast from the series' previous candle, or omitted if there is none.
    """
    valid_df = candles.where((F.col("low") > 0) & (F.col("high") >= F.col("low")))
    # The range is never null here. Marking it non-nullable lets Spark use a primitive array sort.
    ranges_df = valid_df.withColumn(
        "range_pct", F.coalesce(relative_change("low", "high"), F.lit(0.0))
    )
    test_date = valid_df.select(F.max("event_date")).first()[0]
    train_df = ranges_df.where(F.col("event_date") < test_date)

    last_range = F.array(F.coalesce(F.max_by("range_pct", "window_start"), F.lit(0.0)))
    last_ranges_df = (
        with_series_key(train_df).groupBy(SERIES_KEY).agg(last_range.alias("lead_in"))
    )
    test_df = collect_series_days(
        ranges_df.where(F.col("event_date") == test_date), "range_pct"
    )
    lead_in = F.coalesce("lead_in", F.array())
    return _with_trailing_medians(
        test_df.join(last_ranges_df, SERIES_KEY, "left"), lead_in
    ).select(
        "series.*",
        "window_start",
        "range_pct",
        F.col("median_1").alias("previous_range_pct"),
        _select_best_blend(train_df).alias("predicted_range_pct"),
    )


def _select_best_blend(train_df: DataFrame) -> Column:
    features_df = _with_trailing_medians(
        collect_series_days(train_df, "range_pct"), lead_in=F.array()
    )
    error_exprs = (
        F.sum(F.abs(_blend_medians(weights) - F.col("range_pct")))
        for weights in _BLEND_WEIGHT_GRID
    )
    errors = features_df.select(*error_exprs).first()
    return (
        F.col("median_1")
        if errors[0] is None
        else _blend_medians(min(zip(errors, _BLEND_WEIGHT_GRID))[1])
    )


def _blend_medians(weights: tuple[float, ...]) -> Column:
    return sum(
        F.col(name) * weight for name, weight in zip(_MEDIAN_COLUMNS, weights) if weight
    )


def _with_trailing_medians(days_df: DataFrame, lead_in: Column) -> DataFrame:
    """Explode `collect_series_days` output into candles with medians of the preceding ranges.

    `lead_in` is an array of ranges from before the day. Candles with no predecessor are dropped.
    """
    num_preceding = F.col("position") + F.size(lead_in)

    def trailing_median(lookback: int) -> Column:
        window_size = F.least(num_preceding, F.lit(lookback))
        sorted_ranges = F.sort_array(
            F.slice("history", num_preceding - window_size + 1, window_size)
        )
        return sorted_ranges[F.shiftright(window_size - 1, 1)]

    return (
        days_df.withColumn("history", F.concat(lead_in, "minutes.range_pct"))
        .select("*", F.posexplode_outer("minutes").alias("position", "candle"))
        .where(num_preceding > 0)
        .select(
            "series",
            "candle.*",
            *(
                trailing_median(lookback).alias(name)
                for lookback, name in zip(LOOKBACK_WINDOWS, _MEDIAN_COLUMNS)
            ),
        )
    )
