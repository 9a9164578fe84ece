"""Queries for the live dashboard panels. `now` is either the current time or a replay time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.operators.recency import filter_recent, since


def count_recent_activity(
    ticks: DataFrame, now: Column, lookback_minutes: int = 5
) -> DataFrame:
    """Return one row with the counts of recent ticks and their distinct symbols."""
    return filter_recent(ticks, "event_time", now, lookback_minutes).agg(
        F.count("*").alias("ticks"), F.count_distinct("symbol").alias("symbols")
    )


def get_recent_closes(
    candles: DataFrame, now: Column, symbols: Sequence[str], lookback_minutes: int = 60
) -> DataFrame:
    """Return recent close prices for `symbols` in long format for charting tools."""
    return (
        filter_recent(candles, "window_start", now, lookback_minutes)
        .where(F.col("symbol").isin(list(symbols)))
        .select("window_start", "symbol", "close")
        .toDF("time", "metric", "value")
        .orderBy("time")
    )


def sector_turnover(
    candles: DataFrame, now: Column, lookback_minutes: int = 2
) -> DataFrame:
    """Return recent turnover per sector, highest first."""
    return (
        filter_recent(candles, "window_start", now, lookback_minutes)
        .groupBy("sector")
        .agg(F.sum("turnover").alias("turnover"))
        .orderBy(F.desc_nulls_last("turnover"))
    )


def rank_sectors(sector_mart: DataFrame) -> DataFrame:
    """Sort the full sector mart by turnover, highest first."""
    return sector_mart.orderBy(F.desc_nulls_last("sector_turnover"))


def get_latest_candles(candles: DataFrame, limit: int = 100) -> DataFrame:
    """Return the `limit` most recent candles.

    An initial scan of just the timestamp column finds the cutoff, so that the remaining columns
    are read only from the newest files.
    """
    latest_times_df = (
        candles.select("window_start").orderBy(F.desc("window_start")).limit(limit)
    )
    cutoff_micros = latest_times_df.select(
        F.unix_micros(F.min("window_start"))
    ).first()[0]
    return (
        since(
            candles,
            "window_start",
            F.timestamp_micros(F.lit(cutoff_micros).cast("long")),
        )
        .orderBy(F.desc("window_start"), *map(F.asc_nulls_last, schemas.LISTING.names))
        .limit(limit)
    )
