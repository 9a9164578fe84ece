"""Chart data, indicators and market-wide metrics computed from the stored minute candles.

A series is the candles for one symbol, exchange and sector. Duplicate candles are counted once.
"""

from pyspark.sql import DataFrame, SparkSession

from ticklake.analytics import backtest, correlation, indicators, market
from ticklake.operators.candles import fill_gaps, resample_candles
from ticklake.sources.inputs import CANDLES


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the candles to 5, 15 and 60 minutes."""
    return resample_candles(CANDLES.read(spark, data_dir), widths=[5, 15, 60])


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill minutes without trades using the last close of each series.

    Nothing is filled before a day's first candle or after its last. Added rows are marked `filled`.
    """
    return fill_gaps(CANDLES.read(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candle with its 30-minute moving average, volatility and price channel."""
    return indicators.compute_rolling_statistics(CANDLES.read(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overnight gaps, daily returns and the five-day average close for each series."""
    return indicators.compute_daily_returns(CANDLES.read(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each series and when it recovered."""
    return indicators.compute_max_drawdowns(CANDLES.read(spark, data_dir))


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value at risk and expected shortfall per symbol from its worst 1% of minute returns.

    With fewer than 100 returns, only the worst one is used and `enough_history` is false.
    """
    return market.compute_tail_risk(CANDLES.read(spark, data_dir))


def opening_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' first breakout from its 15-minute opening range, and whether it held."""
    return indicators.find_opening_breakouts(CANDLES.read(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMA, MACD and RSI over the full history of each series."""
    return indicators.compute_ema_macd_rsi(CANDLES.read(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding one share while the fast moving average is above the slow one.

    One row per series and parameter set. Trades lag the signal one candle and pay half the spread.
    """
    return backtest.backtest_crossovers(CANDLES.read(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each day."""
    return market.find_top_movers(CANDLES.read(spark, data_dir))


def sector_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's daily advancers, decliners and compounded equal-weight index."""
    return market.compute_sector_breadth(CANDLES.read(spark, data_dir))


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover, volume and symbols by day, exchange and sector, with all subtotals."""
    return market.compute_turnover_subtotals(CANDLES.read(spark, data_dir))


def intraday_volume_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's intraday volume distribution in 15-minute buckets.

    A large order can be scheduled along `cum_share` to track market volume.
    """
    return market.compute_volume_curve(CANDLES.read(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta from minute returns."""
    return market.compute_betas(CANDLES.read(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of hourly returns, one row per entry above the diagonal.

    Only hours in which both symbols traded are used, and a pair needs at least ten of them.
    """
    return correlation.pair_correlations(CANDLES.read(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components of the return correlation graph.

    A correlation of 0.5 or more links two symbols. A group is named after its lowest symbol.
    """
    return correlation.correlated_groups(CANDLES.read(spark, data_dir))
