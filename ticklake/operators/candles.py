"""Build open-high-low-close (OHLC) candles from ticks, resample them and fill gaps."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions.clock import DAY, MINUTE, floor_time, add_seconds, utc_date
from ticklake.functions.prices import spread, trade_value, weighted_mean
from ticklake.operators.series import (
    SERIES_DAY_KEY,
    filter_positive_prices,
    deduplicate_series_candles,
)
from ticklake.operators.ticks import TRADE_ORDER
from ticklake.storage.scratch import materialize

LISTING_KEY = schemas.LISTING.names
CANDLE_KEY = ["window_start", *LISTING_KEY]
SYMBOL_MINUTE_KEY = ["window_start", "symbol"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

# Tick columns required to build a candle, in addition to the tick key.
CANDLE_DETAIL_COLUMNS = ["exchange", "sector", "bid", "ask"]

_SUMMED_COLUMNS = ("turnover", "avg_spread")


def price_aggregates(order: Sequence[str]) -> list[Column]:
    """Return OHLC aggregates over ticks. Open and close follow `order`, not shuffle order."""
    sort_key = F.struct(*order)
    return [
        F.min_by("ltp", sort_key).alias("open"),
        F.max("ltp").alias("high"),
        F.min("ltp").alias("low"),
        F.max_by("ltp", sort_key).alias("close"),
    ]


def candle_aggregates(order: Sequence[str]) -> list[Column]:
    """Return all candle aggregates, shared by streaming and backfill jobs."""
    return [
        *price_aggregates(order),
        F.sum("volume").alias("volume"),
        F.sum(trade_value()).alias("turnover"),
        F.count("*").alias("tick_count"),
        F.avg(spread()).alias("avg_spread"),
    ]


def build_candles(
    clean_ticks_df: DataFrame,
    width_minutes: int = 1,
    extra: Sequence[Column] = (),
    order: Sequence[str] = TRADE_ORDER,
) -> DataFrame:
    """Build epoch-aligned candles of one width from clean ticks, with any `extra` aggregates."""
    window_start = floor_time("event_time", width_minutes * MINUTE).alias(
        "window_start"
    )
    candles = clean_ticks_df.groupBy(window_start, *LISTING_KEY).agg(
        *candle_aggregates(order), *extra
    )
    return candles.withColumns(
        {
            "window_end": add_seconds("window_start", width_minutes * MINUTE),
            "event_date": utc_date("window_start"),
        }
    )


def find_changed_minutes(rebuilt_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return all rebuilt candles for each `SYMBOL_MINUTE_KEY` that has a new or changed candle.

    A correction can move a trade to another exchange, so each symbol-minute is replaced as a whole.
    Sums are compared in single precision because their low-order bits depend on summation order.
    """
    rebuilt_df = materialize(rebuilt_df)
    exact_columns = [name for name in rebuilt_df.columns if name not in _SUMMED_COLUMNS]
    content = F.struct(
        *exact_columns,
        *(F.col(name).cast("float").alias(name) for name in _SUMMED_COLUMNS),
    )
    new_df, old_df = (
        df.select(*SYMBOL_MINUTE_KEY, content.alias("content"))
        for df in (rebuilt_df, stored_df)
    )
    return materialize(
        rebuilt_df.join(
            new_df.join(old_df, new_df.columns, "anti"), SYMBOL_MINUTE_KEY, "semi"
        )
    )


def build_candles_by_width(
    clean_ticks_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Build candles for several `widths` in minutes, aggregating ticks once at the widths' GCD."""
    base_candles_df = build_candles(clean_ticks_df, math.gcd(*_validate_widths(widths)))
    return (
        _explode_widths(base_candles_df, widths)
        .groupBy("width_minutes", "bar_start", *LISTING_KEY)
        .agg(
            *_rollup_aggregates(),
            weighted_mean("avg_spread", "tick_count").alias("avg_spread"),
        )
        .withColumnRenamed("bar_start", "window_start")
    )


def resample_candles(candles: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Resample stored minute candles to several widths. The spread is an unweighted mean."""
    deduplicated_df = deduplicate_series_candles(
        candles, *PRICE_COLUMNS, "volume", "turnover", "tick_count", "avg_spread"
    )
    # If no bar crosses a day boundary, reuse the series-day partitioning to avoid a shuffle.
    is_day_aligned = all(
        DAY % (width * MINUTE) == 0 for width in _validate_widths(widths)
    )
    bars_df = (
        _explode_widths(deduplicated_df, widths)
        .groupBy(
            "width_minutes",
            "bar_start",
            *(SERIES_DAY_KEY if is_day_aligned else ["series"]),
        )
        .agg(
            *_rollup_aggregates(),
            F.count("*").alias("candles"),
            F.avg("avg_spread").alias("avg_spread"),
        )
    )
    measure_columns = [
        *PRICE_COLUMNS,
        "volume",
        "turnover",
        "tick_count",
        "candles",
        "avg_spread",
    ]
    return bars_df.select("width_minutes", "bar_start", "series.*", *measure_columns)


def fill_gaps(candles: DataFrame) -> DataFrame:
    """Forward-fill the close into missing minutes between a series-day's first and last candles."""
    day_window = Window.partitionBy(*SERIES_DAY_KEY).orderBy("window_start")
    fill_end = F.greatest(
        add_seconds(F.lead("window_start").over(day_window), -MINUTE), "window_start"
    )
    minute_starts = F.sequence(
        F.unix_seconds("window_start"), F.unix_seconds("until"), F.lit(MINUTE)
    )
    is_gap = F.col("position") > 0

    def fill_column(fill_value: Column, name: str) -> Column:
        return F.when(is_gap, fill_value).otherwise(F.col(name)).alias(name)

    return (
        deduplicate_series_candles(
            filter_positive_prices(candles), *PRICE_COLUMNS, "volume", "tick_count"
        )
        .withColumn("until", fill_end)
        .select("*", F.posexplode(minute_starts).alias("position", "second"))
        .select(
            "series.*",
            F.timestamp_seconds("second").alias("window_start"),
            *(fill_column(F.col("close"), name) for name in PRICE_COLUMNS),
            *(fill_column(F.lit(0), name) for name in ("volume", "tick_count")),
            is_gap.alias("filled"),
        )
    )


def _validate_widths(widths: Sequence[int]) -> Sequence[int]:
    if not widths or min(widths) < 1 or len(set(widths)) < len(widths):
        raise ValueError(
            f"Widths must be different positive numbers of minutes, not {widths}."
        )
    return widths


def _explode_widths(candles: DataFrame, widths: Sequence[int]) -> DataFrame:
    bar_keys = (
        F.struct(
            F.lit(width).alias("width_minutes"),
            floor_time("window_start", width * MINUTE).alias("bar_start"),
        )
        for width in widths
    )
    return candles.select("*", F.inline(F.array(*bar_keys)))


def _rollup_aggregates() -> list[Column]:
    return [
        F.min_by("open", "window_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"),
        *(F.sum(name).alias(name) for name in ("volume", "turnover", "tick_count")),
    ]
