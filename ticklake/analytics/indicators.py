"""Technical indicators and risk metrics for each candle series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.clock import MINUTE, period_number, add_seconds, utc_date
from ticklake.functions.prices import FLOAT_TOLERANCE, relative_change
from ticklake.operators.series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    filter_positive_prices,
    deduplicate_series_candles,
    collect_series_days,
    aggregate_daily_open_close,
    with_series_key,
)
from ticklake.operators.smoothing import SmoothingSpec, with_exponential_smoothing
from ticklake.schemas import LISTING
from ticklake.storage.scratch import materialize

FAST_EMA_ALPHA = 2 / 13
SLOW_EMA_ALPHA = 2 / 27
SIGNAL_EMA_ALPHA = 2 / 10
RSI_ALPHA = 1 / 14


def compute_rolling_statistics(
    candles: DataFrame, window_minutes: int = 30
) -> DataFrame:
    """Compute each candle's moving average, volatility and price channel over a trailing window.

    Each series is partitioned by day. Candles near the end of a day are replicated into any later
    days whose trailing windows include them.
    """
    last_overlap_date = utc_date(
        add_seconds("window_start", (window_minutes - 1) * MINUTE)
    )
    days = F.sequence(F.unix_date("event_date"), F.unix_date(last_overlap_date))
    replicated = filter_positive_prices(candles).withColumn("day", F.explode(days))
    replicated = replicated.withColumn("event_date", F.date_from_unix_date("day"))
    rolling_window = (
        Window.partitionBy(*SERIES_DAY_KEY)
        .orderBy(period_number("window_start", MINUTE))
        .rangeBetween(1 - window_minutes, 0)
    )
    return (
        deduplicate_series_candles(replicated, "open", "high", "low", "close")
        .select(
            "series.*",
            "event_date",
            "window_start",
            F.count("*").over(rolling_window).alias("candles"),
            F.avg("close").over(rolling_window).alias("mean_close"),
            F.stddev_pop(relative_change("open", "close"))
            .over(rolling_window)
            .alias("return_volatility_pct"),
            F.max("high").over(rolling_window).alias("channel_high"),
            F.min("low").over(rolling_window).alias("channel_low"),
        )
        .where(F.col("event_date") == utc_date("window_start"))
        .drop("event_date")
    )


def compute_daily_returns(candles: DataFrame) -> DataFrame:
    """Compute each series' overnight gap, day-over-day return and five-day mean close."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("event_date")
    five_day_window = series_window.rowsBetween(-4, 0)
    has_full_window = F.count("*").over(five_day_window) == 5
    return (
        aggregate_daily_open_close(candles)
        .withColumn("prev_close", F.lag("day_close").over(series_window))
        .select(
            "series.*",
            "event_date",
            "day_open",
            "day_close",
            "prev_close",
            relative_change("prev_close", "day_open").alias("overnight_pct"),
            relative_change("prev_close", "day_close").alias("return_pct"),
            F.when(has_full_window, F.avg("day_close").over(five_day_window)).alias(
                "mean_close_5d"
            ),
        )
    )


def find_opening_breakouts(candles: DataFrame, range_minutes: int = 15) -> DataFrame:
    """Per series and day, find the first close outside the range of the opening `range_minutes`.

    `follow_through_pct` is the change from that close to the day's last, signed in the direction of
    the breakout. The breakout columns are null for days that stay within their opening range.
    """
    range_end = add_seconds(F.col("minutes")[0]["window_start"], range_minutes * MINUTE)
    opening_candles = F.filter(
        "minutes", lambda candle: candle.window_start < F.col("range_end")
    )
    high = F.col("range_high")
    low = F.col("range_low")

    def is_breakout(candle: Column) -> Column:
        return (candle.window_start >= F.col("range_end")) & ~candle.close.between(
            low, high
        )

    is_upward = F.col("breakout.close") > high
    pct_change = relative_change("breakout.close", F.element_at("minutes", -1)["close"])
    return (
        collect_series_days(filter_positive_prices(candles), "high", "low", "close")
        .withColumn("range_end", range_end)
        .withColumn("opening", opening_candles)
        .withColumn("range_high", F.array_max("opening.high"))
        .withColumn("range_low", F.array_min("opening.low"))
        .withColumn("breakout", F.get(F.filter("minutes", is_breakout), 0))
        .select(
            "series.*",
            "event_date",
            "range_high",
            "range_low",
            F.col("breakout.window_start").alias("breakout_time"),
            F.when(is_upward, "up").when(~is_upward, "down").alias("direction"),
            F.when(is_upward, pct_change)
            .otherwise(0 - pct_change)
            .alias("follow_through_pct"),
        )
    )


def compute_max_drawdowns(candles: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown of closes, with peak, trough and recovery times.

    Ties between drawdowns or peaks go to the earliest. The times are null if there is no drawdown.
    """
    closes = with_series_key(filter_positive_prices(candles))
    day_window = Window.partitionBy(*SERIES_DAY_KEY).orderBy("window_start")
    drawdown = _drawdown_pct("peak", "close").alias("max_drawdown_pct")
    tiebreaker = -F.unix_micros("window_start")
    max_drawdown = F.max(
        F.struct(drawdown, tiebreaker, F.col("window_start").alias("trough"), "peak")
    )
    candidates = closes.join(
        materialize(_find_trough_candidate_days(closes)), SERIES_DAY_KEY
    )
    troughs = materialize(
        deduplicate_series_candles(candidates, "close", "earlier_peak")
        .withColumn("peak", F.greatest("earlier_peak", F.max("close").over(day_window)))
        .groupBy(SERIES_KEY)
        .agg(
            *(
                max_drawdown[name].alias(name)
                for name in ("max_drawdown_pct", "trough", "peak")
            )
        )
    )

    def first_time_where(condition: Column) -> Column:
        return F.min(
            F.when(condition & (F.col("max_drawdown_pct") > 0), F.col("window_start"))
        )

    time = F.col("window_start")
    close = F.col("close")
    return (
        closes.join(troughs, SERIES_KEY)
        .groupBy(*LISTING.names, "max_drawdown_pct")
        .agg(
            first_time_where(close == F.col("peak")).alias("peak_time"),
            first_time_where(time == F.col("trough")).alias("trough_time"),
            first_time_where((time > F.col("trough")) & (close >= F.col("peak"))).alias(
                "recovery_time"
            ),
        )
    )


def compute_ema_macd_rsi(candles: DataFrame) -> DataFrame:
    """Compute the exact EMA, MACD and RSI for every candle over the series' full history.

    The RSI is null until the close first changes.
    """
    smoothed = with_exponential_smoothing(
        _with_gains_and_losses(filter_positive_prices(candles)),
        {
            "ema_12": SmoothingSpec("close", FAST_EMA_ALPHA),
            "ema_26": SmoothingSpec("close", SLOW_EMA_ALPHA),
            "ema_9": SmoothingSpec("close", SIGNAL_EMA_ALPHA),
            "gains": SmoothingSpec("gain", RSI_ALPHA),
            "losses": SmoothingSpec("loss", RSI_ALPHA),
        },
    )

    def signal_ema(ema_column: str, alpha: float) -> Column:
        """Return the signal EMA of an EMA, as a linear combination of the two single-pass EMAs."""
        weight = SIGNAL_EMA_ALPHA * (1 - alpha) / (SIGNAL_EMA_ALPHA - alpha)
        return F.col("ema_9") + weight * (F.col(ema_column) - F.col("ema_9"))

    signal = signal_ema("ema_12", FAST_EMA_ALPHA) - signal_ema("ema_26", SLOW_EMA_ALPHA)
    rsi = 100 * F.try_divide("gains", F.col("gains") + F.col("losses"))
    return smoothed.select(
        "series.*",
        "window_start",
        "close",
        "ema_12",
        "ema_26",
        (F.col("ema_12") - F.col("ema_26")).alias("macd"),
        signal.alias("macd_signal"),
        F.when(F.col("gain").isNotNull(), rsi).alias("rsi"),
    )


def _drawdown_pct(peak: Column | str, close: str) -> Column:
    return F.abs(relative_change(peak, close))


def _find_trough_candidate_days(closes: DataFrame) -> DataFrame:
    """Return the series-days that may contain the trough, with the `earlier_peak` of prior days.

    A day's drawdown is at most the drop from its high, or the earlier peak, to its low. To avoid
    sorting every day, prune those whose upper bound is below another day's lower bound.
    """
    series_window = Window.partitionBy(SERIES_KEY)
    prior_days_window = series_window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lower_bound = _drawdown_pct(F.greatest("earlier_peak", "low"), "low")
    upper_bound = _drawdown_pct(F.greatest("earlier_peak", "high"), "low")
    return (
        closes.groupBy(*SERIES_DAY_KEY)
        .agg(F.max("close").alias("high"), F.min("close").alias("low"))
        .withColumn("earlier_peak", F.max("high").over(prior_days_window))
        .withColumn("known_fall", F.max(lower_bound).over(series_window))
        .where(upper_bound >= F.col("known_fall") * (1 - FLOAT_TOLERANCE))
        .select(*SERIES_DAY_KEY, "earlier_peak")
    )


def _with_gains_and_losses(candles: DataFrame) -> DataFrame:
    """Deduplicate candles and add their `step` in the day and close-to-close `gain` and `loss`."""
    series_days = collect_series_days(candles, "close")
    prev_day_close = F.lag("day_close").over(
        Window.partitionBy(SERIES_KEY).orderBy("event_date")
    )
    daily_closes = series_days.select(
        *SERIES_DAY_KEY, F.element_at("minutes", -1)["close"].alias("day_close")
    )
    prev_close = F.coalesce(F.get("minutes", F.col("position") - 1)["close"], "lead_in")
    change = F.col("candle.close") - prev_close
    return (
        series_days.join(
            daily_closes.select(*SERIES_DAY_KEY, prev_day_close.alias("lead_in")),
            SERIES_DAY_KEY,
        )
        .select("*", F.posexplode_outer("minutes").alias("position", "candle"))
        .select(
            *SERIES_DAY_KEY,
            "candle.*",
            (F.col("position") + 1).alias("step"),
            ((F.abs(change) + change) / 2).alias("gain"),
            ((F.abs(change) - change) / 2).alias("loss"),
        )
    )
