"""Intraday trading metrics per symbol. All functions take raw ticks and clean them."""

from collections.abc import Mapping
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    add_seconds,
    utc_date,
    utc_midnight,
)
from ticklake.functions.prices import (
    BASIS_POINTS,
    relative_change,
    clamp_mean,
    mid_price,
    sum_where,
    traded_volume,
    weighted_mean,
)
from ticklake.operators.candles import price_aggregates
from ticklake.operators.quantiles import with_cumulative_counts, discrete_percentile
from ticklake.operators.running import (
    Measure,
    aggregate_consecutive_pairs,
    running_max,
    running_min,
    total,
)
from ticklake.operators.ticks import (
    SYMBOL_DAY_KEY,
    TRADE_ORDER,
    clean_ticks,
    scan_clean_ticks,
    filter_timestamped_ticks,
    with_event_date,
)

# 15:30 IST, expressed in UTC.
SESSION_END = time(10, 0)


def compute_vwap_twap(ticks: DataFrame) -> DataFrame:
    """Compute the volume-weighted and time-weighted average price per symbol and day.

    TWAP weights each price by the time until the next tick, so the day's last price has no weight.
    """
    duration_micros = micros_between("previous_event_time", "event_time")
    measures = {
        "ticks": total(F.lit(1)),
        "low": running_min("ltp"),
        "high": running_max("ltp"),
        "traded": total(traded_volume()),
        "price_by_volume": total(F.col("ltp") * traded_volume()),
        "held": total(duration_micros),
        "price_by_time": total(F.col("previous_ltp") * duration_micros),
    }
    return _aggregate_by_symbol_day(ticks, measures).select(
        *SYMBOL_DAY_KEY,
        "ticks",
        F.coalesce("traded", F.lit(0)).alias("volume"),
        clamp_mean(F.try_divide("price_by_volume", "traded"), "low", "high").alias(
            "vwap"
        ),
        clamp_mean(F.try_divide("price_by_time", "held"), "low", "high").alias("twap"),
    )


def compute_realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility per symbol and day from tick-to-tick log returns."""
    price = F.col("ltp")
    prev_price = F.col("previous_ltp")
    log_return = F.log(price / prev_price)
    measures = {
        "return_count": total(prev_price.isNotNull().cast("int")),
        "upticks": total((price > prev_price).cast("int")),
        "downticks": total((price < prev_price).cast("int")),
        "variance": total(log_return * log_return),
        "max_abs_return": running_max(F.abs(log_return)),
    }
    daily_stats = _aggregate_by_symbol_day(ticks, measures).where(
        F.col("return_count") > 0
    )
    return daily_stats.select(
        *SYMBOL_DAY_KEY,
        "return_count",
        "upticks",
        "downticks",
        F.sqrt("variance").alias("realized_vol"),
        "max_abs_return",
    )


def compute_running_daily_stats(ticks: DataFrame) -> DataFrame:
    """Compute the running volume, VWAP, high and low at each trade, per symbol and day."""
    measures = {
        "cum_volume": total("volume"),
        "cum_value": total(F.col("ltp") * F.col("volume")),
        "running_high": running_max("ltp"),
        "running_low": running_min("ltp"),
    }
    vwap = F.col("cum_value") / F.col("cum_volume")
    return scan_clean_ticks(ticks, measures, prepare=_filter_trades).select(
        "tick_id",
        "symbol",
        "event_time",
        "ltp",
        "cum_volume",
        clamp_mean(vwap, "running_low", "running_high").alias("running_vwap"),
        "running_high",
        "running_low",
    )


def build_volume_bars(ticks: DataFrame, bar_volume: int = 10_000) -> DataFrame:
    """Build bars of about `bar_volume` shares each. A trade is never split across bars."""
    measures = {"cum_volume": total("volume")}
    volume_before = F.col("cum_volume") - F.col("volume")
    bar_no = F.call_function("div", volume_before, F.lit(bar_volume))
    return (
        scan_clean_ticks(ticks, measures, prepare=_filter_trades)
        .groupBy(*SYMBOL_DAY_KEY, bar_no.alias("bar_no"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *price_aggregates(TRADE_ORDER),
            F.sum("volume").alias("volume"),
            F.count("*").alias("tick_count"),
        )
    )


def compute_value_areas(ticks: DataFrame, volume_pct: int = 70) -> DataFrame:
    """Compute the volume profile's value area and point of control per symbol and day.

    `busiest_price` is the price with the most volume, with ties going to the lower price. The value
    area is the price range covering the central `volume_pct` percent of the volume.
    """
    trades_by_price = _filter_trades(clean_ticks(ticks, [])).groupBy(
        *SYMBOL_DAY_KEY, "ltp"
    )
    histogram = trades_by_price.agg(F.sum("volume").alias("traded"))
    return (
        with_cumulative_counts(histogram, SYMBOL_DAY_KEY, "ltp", "traded")
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.sum("traded").alias("volume"),
            F.count("*").alias("price_levels"),
            F.max_by("ltp", F.struct("traded", -F.col("ltp"))).alias("busiest_price"),
            discrete_percentile("ltp", (100 - volume_pct) / 2).alias("value_area_low"),
            discrete_percentile("ltp", (100 + volume_pct) / 2).alias("value_area_high"),
        )
    )


def compute_official_closes(
    ticks: DataFrame, session_end: time = SESSION_END, window_minutes: int = 30
) -> DataFrame:
    """Compute the closing price per symbol, exchange and day, robust to an outlying last trade.

    Uses the VWAP of the last `window_minutes` before `session_end` (UTC), falling back to the
    session's last traded price if that window has no trades. `method` is "vwap" or "last_trade".
    """
    end = add_seconds(
        utc_midnight("event_date"),
        session_end.hour * HOUR + session_end.minute * MINUTE,
    )
    session_trades = _filter_trades(clean_ticks(ticks, ["exchange"])).where(
        F.col("event_time") < end
    )
    closing_volume = F.when(
        F.col("event_time") >= add_seconds(end, -window_minutes * MINUTE),
        F.col("volume"),
    )
    vwap = weighted_mean("ltp", closing_volume)
    last_price = F.max_by("ltp", F.struct(*TRADE_ORDER))
    return session_trades.groupBy("symbol", "exchange", "event_date").agg(
        F.coalesce(vwap, last_price).alias("closing_price"),
        F.when(vwap.isNull(), "last_trade").otherwise("vwap").alias("method"),
        last_price.alias("last_price"),
        F.coalesce(F.sum(closing_volume), F.lit(0)).alias("closing_volume"),
    )


def compute_order_flow(ticks: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute buy/sell volume, imbalance and intraday cumulative delta per symbol and window."""
    buy_volume = _side_volume("BUY")
    sell_volume = _side_volume("SELL")
    order_flow = (
        _filter_trades(clean_ticks(ticks, ["side"]))
        .groupBy(
            "symbol",
            floor_time("event_time", window_minutes * MINUTE).alias("window_start"),
        )
        .agg(
            buy_volume.alias("buy_volume"),
            sell_volume.alias("sell_volume"),
            (F.sum("volume") - buy_volume - sell_volume).alias("other_volume"),
            F.try_divide(buy_volume - sell_volume, buy_volume + sell_volume).alias(
                "imbalance"
            ),
        )
    )
    day_window = Window.partitionBy("symbol", utc_date("window_start")).orderBy(
        "window_start"
    )
    delta = F.col("buy_volume") - F.col("sell_volume")
    return order_flow.withColumn("cum_delta", F.sum(delta).over(day_window))


def estimate_price_impact(ticks: DataFrame, min_observations: int = 10) -> DataFrame:
    """Regress each symbol's one-minute mid-price change in basis points on net buy volume (OLS)."""
    sort_key = F.struct(*TRADE_ORDER)
    first_mid = F.min_by(mid_price(), sort_key)
    last_mid = F.max_by(mid_price(), sort_key)
    minute_stats = (
        clean_ticks(ticks, ["bid", "ask", "side"])
        .groupBy(floor_time("event_time", MINUTE), "symbol")
        .agg(
            F.count("*").alias("ticks"),
            (_side_volume("BUY") - _side_volume("SELL")).alias("net_buying"),
            relative_change(first_mid, last_mid, BASIS_POINTS).alias("move"),
        )
        .where(F.col("ticks") >= 2)
    )
    return (
        minute_stats.groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            F.regr_slope("move", "net_buying").alias("slope"),
            F.regr_intercept("move", "net_buying").alias("intercept"),
            (F.min("net_buying") < F.max("net_buying")).alias("fits"),
        )
        .where(F.col("fits") & (F.col("observations") >= min_observations))
        .drop("fits")
    )


def _aggregate_by_symbol_day(
    ticks: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    cleaned = with_event_date(clean_ticks(ticks, []))
    timestamped = with_event_date(filter_timestamped_ticks(ticks))
    return aggregate_consecutive_pairs(
        cleaned, SYMBOL_DAY_KEY, TRADE_ORDER, measures, like=timestamped
    )


def _filter_trades(ticks: DataFrame) -> DataFrame:
    return with_event_date(ticks.where(F.col("volume") > 0))


def _side_volume(side: str) -> Column:
    return sum_where(F.col("side") == side, traded_volume())
