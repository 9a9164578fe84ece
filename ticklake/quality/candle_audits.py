"""Audits of stored candles: rule validation and reconciliation against an external feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import MINUTE, floor_time, utc_date
from ticklake.functions.prices import relative_change
from ticklake.operators.candles import CANDLE_KEY, PRICE_COLUMNS
from ticklake.operators.instruments import filter_valid_closes


def find_candle_violations(candles: DataFrame) -> DataFrame:
    """Return one row per candle and violated rule."""
    body_low = F.least("open", "close")
    body_high = F.greatest("open", "close")
    violations = {
        "repeated": F.count("*") > 1,
        "nonpositive_price": F.bool_or(F.least(*PRICE_COLUMNS) <= 0),
        "outside_range": F.bool_or(
            (body_low < F.col("low")) | (body_high > F.col("high"))
        ),
        "bad_volume": F.bool_or(F.col("volume").isNull() | (F.col("volume") < 1)),
        "missing_label": F.col("exchange").isNull() | F.col("sector").isNull(),
    }
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return (
        candles.groupBy(*CANDLE_KEY)
        .agg(violated_rules.alias("names"))
        .select(*CANDLE_KEY, F.explode("names").alias("rule_name"))
        .where(F.col("rule_name").isNotNull())
    )


def compare_with_feed(
    candles: DataFrame, feed: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compare minute coverage and close prices for each symbol and day present in both sources.

    Candle closes come from the symbol's primary exchange. A single aggregation over the union
    selects each source's close per minute and pairs the two without a join.
    """
    candle_closes = candles.join(instruments, ["symbol", "exchange"], "semi").select(
        "symbol",
        F.col("window_start").alias("minute"),
        F.struct("tick_count", "close").alias("own"),
    )
    feed_closes = (
        filter_valid_closes(feed)
        .join(instruments, "feed_symbol")
        .select(
            "symbol",
            floor_time("bar_time", MINUTE).alias("minute"),
            F.struct("fetched_at", "close").alias("fed"),
        )
    )
    minute_closes = (
        candle_closes.unionByName(feed_closes, allowMissingColumns=True)
        .groupBy("symbol", "minute")
        .agg(F.max("own")["close"].alias("own"), F.max("fed")["close"].alias("fed"))
    )
    diff_pct = F.abs(relative_change("fed", "own"))
    daily_stats = minute_closes.groupBy(
        "symbol", utc_date("minute").alias("event_date")
    ).agg(
        F.count(diff_pct).alias("both_minutes"),
        F.count_if(F.col("fed").isNull()).alias("candle_only"),
        F.count_if(F.col("own").isNull()).alias("feed_only"),
        F.avg(diff_pct).alias("mean_diff_pct"),
        F.max(diff_pct).alias("max_diff_pct"),
    )
    return daily_stats.where(
        F.col("both_minutes") + F.least("candle_only", "feed_only") > 0
    )
