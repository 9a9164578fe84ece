"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, HOUR, floor_time, micros_between, utc_date
from ticklake.operators.ticks import TICK_KEY, filter_timestamped_ticks

# 2**14 registers give a standard error of about 0.8 %.
_HLL_BITS = 14

# Limits the relative rank error of a quantile to 1/10,000.
_QUANTILE_ACCURACY = 10_000


def build_hourly_activity_sketches(ticks: DataFrame) -> DataFrame:
    """Return the valid row count and HLL sketches of distinct symbols and ticks for each hour."""

    def hll_sketch(*columns: str):
        # Hash first to support composite keys and to count empty symbols, which sketches skip.
        return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS)

    return (
        filter_timestamped_ticks(ticks)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch("symbol").alias("symbols"),
            hll_sketch(*TICK_KEY).alias("distinct_ticks"),
        )
    )


def estimate_activity_by_period(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up `build_hourly_activity_sketches` output into hourly, daily and overall estimates."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": floor_time("hour_start", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("symbols", "distinct_ticks")
    )
    return (
        hourly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def estimate_latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 delivery latency in milliseconds per exchange and arrival hour."""
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    latency_ms = micros_between("event_time", "received_at") / 1000
    quantiles = F.percentile_approx(
        latency_ms, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        ticks.where(F.col("event_time").isNotNull())
        .groupBy("exchange", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(latency_ms < 1000).alias("under_one_second"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_frequent_symbols(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all symbols with at least `min_share` of a day's messages, and none below half that.

    The frequent-items sketch is sized to keep its error below an eighth of `min_share`, and the
    filter threshold is three quarters of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(32 / min_share)
    top_symbols = F.call_function(
        "approx_top_k",
        F.col("msg_key").cast("string"),
        F.lit(top_k),
        F.lit(max_items_tracked),
    )
    return (
        messages.where(F.col("msg_key").isNotNull())
        .groupBy(utc_date("msg_time").alias("data_date"))
        .agg(top_symbols.alias("frequent"), F.count("*").alias("day_rows"))
        .select(
            "data_date",
            F.inline("frequent").alias("symbol", "estimated_rows"),
            "day_rows",
        )
        .where(F.col("estimated_rows") >= 0.75 * min_share * F.col("day_rows"))
    )
