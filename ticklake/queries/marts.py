"""Queries for the staging views, marts and live dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.clock import MINUTE, add_seconds
from ticklake.operators import boards, marts
from ticklake.operators.frames import join_null_safe
from ticklake.operators.recency import get_max_timestamp
from ticklake.operators.ticks import clean_ticks, with_silver_columns
from ticklake.plans.marts import (
    DAILY_MART,
    REFRESH_MINUTES,
    SECTOR_MART,
    VOLATILITY_MART,
    refresh_daily_mart,
)
from ticklake.sources.inputs import CANDLES, TICKS
from ticklake.storage.lakehouse import Lakehouse

WATCHED_SYMBOLS = ("ZORVANEX", "QUILMARA", "VELDORIX", "KESTRAVO", "OMBRALUX")


def stg_market_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the analyst-facing staging view of ticks with a positive price and uncrossed quote.

    The view is named but not materialized. The input ticks are used in place of silver, with no
    further cleaning.
    """
    return marts.STAGED_TICKS.create_in_session(
        with_silver_columns(TICKS.read(spark, data_dir))
    )


def stg_ohlc_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed staging view of one-minute candles that the marts read from."""
    return marts.STAGED_CANDLES.create_in_session(CANDLES.read(spark, data_dir))


def mart_symbol_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of daily prices, volume and turnover per symbol.

    One row per day, symbol, exchange and sector. The spread is an unweighted mean over the candles.
    """
    daily = marts.aggregate_symbol_daily(stg_ohlc_1min(spark, data_dir))
    return Lakehouse.scratch(spark).replace(DAILY_MART, daily)


def mart_sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sector mart for the latest day and return it sorted by descending turnover.

    It is derived from the daily mart, whose rows are weighted equally in the mean price change.
    """
    sectors = marts.aggregate_sector_performance(
        marts.aggregate_symbol_daily(stg_ohlc_1min(spark, data_dir))
    )
    return boards.rank_sectors(Lakehouse.scratch(spark).replace(SECTOR_MART, sectors))


def mart_symbol_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of one-minute ranges and return volatility per symbol and day.

    Aggregates across exchanges. Volatility is the population standard deviation of minute returns.
    """
    volatility = marts.aggregate_symbol_volatility(stg_ohlc_1min(spark, data_dir))
    return Lakehouse.scratch(spark).replace(VOLATILITY_MART, volatility)


def mart_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart without the last 15 minutes of candles, then refresh it incrementally.

    Each row's `outcome` is "kept", "updated" or "inserted". The values match a full rebuild.
    """
    lake = Lakehouse.scratch(spark)
    candles = CANDLES.read(spark, data_dir)
    cutoff = add_seconds(
        get_max_timestamp(candles, "window_end"), -REFRESH_MINUTES * MINUTE
    )
    initial_candles = candles.where(candles.window_end <= cutoff)
    lake.versioned(DAILY_MART).replace(marts.aggregate_symbol_daily(initial_candles))
    changes = refresh_daily_mart(lake, candles, cutoff)
    refreshed = lake.versioned(DAILY_MART).read()
    return join_null_safe(refreshed, changes, marts.DAILY_KEY, "left").fillna(
        {"outcome": "kept"}
    )


def board_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean ticks and distinct symbols in the five minutes before the latest arrival."""
    ticks = TICKS.read(spark, data_dir)
    return boards.count_recent_activity(
        clean_ticks(ticks, []), get_max_timestamp(ticks, "received_at")
    )


def board_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close prices for the watched symbols over the latest hour of candles."""
    candles = CANDLES.read(spark, data_dir)
    return boards.get_recent_closes(
        candles, get_max_timestamp(candles, "window_end"), WATCHED_SYMBOLS
    )


def board_sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by turnover in the most recent candles."""
    candles = CANDLES.read(spark, data_dir)
    return boards.sector_turnover(candles, get_max_timestamp(candles, "window_end"))


def board_latest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent candles."""
    return boards.get_latest_candles(CANDLES.read(spark, data_dir))
