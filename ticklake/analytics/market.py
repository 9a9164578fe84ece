"""Market-wide analytics computed from stored minute candles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, MINUTE, floor_time
from ticklake.functions.prices import relative_change, has_variation
from ticklake.operators.candles import LISTING_KEY
from ticklake.operators.quantiles import (
    lower_tail_mean,
    with_cumulative_counts,
    discrete_percentile,
)
from ticklake.operators.series import (
    SERIES_DAY_KEY,
    filter_positive_prices,
    deduplicate_series_candles,
    aggregate_daily_open_close,
)


def find_top_movers(candles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local `top_n`."""
    pct_change = F.col("pct_change")
    rank_window = Window.partitionBy("event_date", "direction").orderBy(
        F.abs(pct_change).desc(), *map(F.asc_nulls_last, LISTING_KEY)
    )
    return (
        aggregate_daily_open_close(candles)
        .select(
            "event_date",
            "series.*",
            relative_change("day_open", "day_close").alias("pct_change"),
        )
        .where(pct_change != 0)
        .withColumn("direction", F.when(pct_change > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("event_date", "direction", "place", *LISTING_KEY, "pct_change")
    )


def compute_sector_breadth(candles: DataFrame) -> DataFrame:
    """Compute advancers, decliners and an equal-weight index (base 100) per sector and day."""
    day_open = F.col("day_open")
    day_close = F.col("day_close")
    sector_window = Window.partitionBy("sector").orderBy("event_date")
    cum_growth = F.product(1 + F.col("avg_pct_change") / 100).over(sector_window)
    return (
        aggregate_daily_open_close(candles)
        .groupBy("series.sector", "event_date")
        .agg(
            F.count_if(day_close > day_open).alias("advancers"),
            F.count_if(day_close < day_open).alias("decliners"),
            F.count_if(day_close == day_open).alias("unchanged"),
            F.avg(relative_change(day_open, day_close)).alias("avg_pct_change"),
        )
        .withColumn("index_level", 100 * cum_growth)
    )


def compute_turnover_subtotals(candles: DataFrame) -> DataFrame:
    """Compute subtotals for every combination of day, exchange and sector.

    The cube expands its input eightfold, so candles are pre-aggregated by series and day.
    """
    grouping_flags = {
        "event_date": "all_dates",
        "exchange": "all_exchanges",
        "sector": "all_sectors",
    }
    return (
        deduplicate_series_candles(candles, "turnover", "volume")
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.sum("turnover").alias("turnover"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("candles"),
        )
        .select("series.*", "event_date", "turnover", "volume", "candles")
        .cube(*grouping_flags)
        .agg(
            *(
                (F.grouping(column) == 1).alias(flag)
                for column, flag in grouping_flags.items()
            ),
            *(F.sum(name).alias(name) for name in ("turnover", "volume", "candles")),
            F.count_distinct("symbol").alias("symbols"),
        )
    )


def compute_volume_curve(candles: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Compute the mean share of each symbol's daily volume traded in each intraday slot."""
    second_of_day = F.unix_seconds("window_start") - F.unix_seconds(
        floor_time("window_start", DAY)
    )
    slot = F.floor(second_of_day / (slot_minutes * MINUTE)) * slot_minutes
    day_window = Window.partitionBy("symbol", "event_date")
    symbol_window = Window.partitionBy("symbol")
    # Each day's volume shares sum to one, so a symbol's total is its number of trading days.
    trading_days = F.round(F.sum("shares").over(symbol_window))
    return (
        deduplicate_series_candles(candles.where(F.col("volume") > 0), "volume")
        .groupBy("series.symbol", "event_date", slot.cast("int").alias("slot_minute"))
        .agg(F.sum("volume").alias("volume"))
        .withColumn("share", F.col("volume") / F.sum("volume").over(day_window))
        .groupBy("symbol", "slot_minute")
        .agg(
            F.sum("volume").alias("volume"),
            F.count("*").alias("active_days"),
            F.sum("share").alias("shares"),
        )
        .withColumn("mean_share", F.col("shares") / trading_days)
        .withColumn(
            "cum_share", F.sum("mean_share").over(symbol_window.orderBy("slot_minute"))
        )
        .drop("shares")
    )


def compute_mean_returns(
    candles: DataFrame, period_seconds: int, scale: float = 1.0
) -> DataFrame:
    """Compute the mean open-to-close candle return per `symbol` and `period`, as `value`."""
    returns = filter_positive_prices(candles).withColumn(
        "value", relative_change("open", "close", scale)
    )
    return (
        deduplicate_series_candles(returns, "value")
        .groupBy(
            "series.symbol", floor_time("window_start", period_seconds).alias("period")
        )
        .agg(F.avg("value").alias("value"))
    )


def compute_betas(candles: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit an OLS regression of each symbol's minute returns on the equal-weight market return."""
    returns = compute_mean_returns(candles, MINUTE, scale=100.0)
    market_returns = returns.groupBy("period").agg(F.avg("value").alias("market"))
    return (
        returns.join(market_returns, "period")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            F.regr_slope("value", "market").alias("beta"),
            F.regr_intercept("value", "market").alias("alpha"),
            F.when(has_variation("value"), F.regr_r2("value", "market")).alias(
                "r_squared"
            ),
            has_variation("market").alias("fits"),
        )
        .where(F.col("fits") & (F.col("observations") >= min_observations))
        .drop("fits")
    )


def compute_tail_risk(
    candles: DataFrame, tail_pct: float = 1, min_minutes: int = 100
) -> DataFrame:
    """Compute each symbol's one-minute historical value at risk and expected shortfall, in percent.

    Over the worst `tail_pct` percent of minutes, these are the smallest loss and the mean loss.
    Symbols with fewer than `min_minutes` observations are kept, with `enough_history` set to false.
    """
    histogram = (
        compute_mean_returns(candles, MINUTE, scale=100.0)
        .groupBy("symbol", "value")
        .count()
    )
    return (
        with_cumulative_counts(histogram, ["symbol"], "value", "count")
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("minutes"),
            (0 - discrete_percentile("value", tail_pct)).alias("value_at_risk_pct"),
            (0 - lower_tail_mean("value", "count", tail_pct)).alias(
                "expected_shortfall_pct"
            ),
            (0 - F.min("value")).alias("worst_loss_pct"),
        )
        .withColumn("enough_history", F.col("minutes") >= min_minutes)
    )
