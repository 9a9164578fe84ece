"""Candle, benchmark and execution quality queries over tick data.

All queries use clean ticks: valid, timestamped and deduplicated to the first record of each trade.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.analytics import execution, trading
from ticklake.operators.candles import CANDLE_KEY, PRICE_COLUMNS
from ticklake.plans import backfill
from ticklake.sources.inputs import TICKS
from ticklake.storage.lakehouse import Lakehouse


def tick_candles_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one-minute and one-hour candles from all ticks and return the stored rows.

    Unlike the streaming job, a backfill has no late ticks and no open windows.
    """
    lake = Lakehouse.scratch(spark)
    ticks = TICKS.read(spark, data_dir)
    return backfill.backfill_candles(lake, ticks, widths=[1, 60]).drop(
        "window_end", "event_date"
    )


def candle_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles updated or inserted by late ticks after their windows were finalized.

    A tick is late if it arrived more than a minute after its one-minute window ended. After the
    repair, the table matches a full rebuild from all ticks.
    """
    lake = Lakehouse.scratch(spark)
    ticks = TICKS.read(spark, data_dir)
    backfill.store_finalized_candles(lake, ticks)
    repaired = backfill.repair_candles(lake, ticks).where(F.col("late_ticks") > 0)
    outcome = F.when(F.col("late_ticks") == F.col("tick_count"), "inserted").otherwise(
        "updated"
    )
    return repaired.select(
        *CANDLE_KEY,
        *PRICE_COLUMNS,
        "volume",
        "tick_count",
        "late_ticks",
        outcome.alias("outcome")
    )


def daily_vwap_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume-weighted (VWAP) and time-weighted (TWAP) average prices per symbol.

    Both serve as benchmarks for order execution.
    """
    return trading.compute_vwap_twap(TICKS.read(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its running intraday volume, VWAP, high and low."""
    return trading.compute_running_daily_stats(TICKS.read(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume bars of about 10,000 shares each.

    High-volume periods produce more bars. A large trade can leave gaps in the bar numbers.
    """
    return trading.build_volume_bars(TICKS.read(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest-volume price and the value area (70% of volume) per symbol and day."""
    return trading.compute_value_areas(TICKS.read(spark, data_dir))


def closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing prices for valuation as the VWAP of the session's last 30 minutes."""
    return trading.compute_official_closes(TICKS.read(spark, data_dir))


def tick_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility per symbol from tick-to-tick returns."""
    return trading.compute_realized_volatility(TICKS.read(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy/sell volume imbalance per symbol in five-minute windows."""
    return trading.compute_order_flow(TICKS.read(spark, data_dir))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact of per-minute net buy volume for each symbol.

    `slope` is the mid-price change in basis points per share of net buy volume.
    """
    return trading.estimate_price_impact(TICKS.read(spark, data_dir))


def daily_spread_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quoted and effective spreads per symbol, exchange and day, with exact quantiles."""
    return execution.compute_spread_costs(TICKS.read(spark, data_dir))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the markout of each buy and sell against the mid-price one minute later.

    A positive markout means that the price moved in favor of the trade initiator.
    """
    return execution.compute_markouts(TICKS.read(spark, data_dir))


def block_trade_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trading in the minute before and after each trade of at least 10,000 shares."""
    return execution.compute_block_trade_context(TICKS.read(spark, data_dir))


def cross_exchange_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each BSE quote with the latest NSE quote from the preceding five seconds.

    Quotes are flagged as crossed when one exchange's bid exceeds the other's ask, which indicates
    an arbitrage opportunity or a stale feed.
    """
    return execution.compare_exchange_quotes(TICKS.read(spark, data_dir))
