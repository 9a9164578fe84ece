"""Execution costs and market activity around trades. All functions take raw ticks.

These are logically as-of and range joins, but a join would match each tick of a heavily traded
symbol to thousands of rows. Instead, probe rows are inserted into the symbol's timeline at the
lookup times, and a single cumulative scan resolves them all.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import MINUTE, seconds_between, add_seconds
from ticklake.functions.prices import (
    BASIS_POINTS,
    CENTS,
    to_cents,
    relative_change,
    mid_price,
    sum_where,
    traded_volume,
    weighted_mean,
)
from ticklake.functions.validity import SIDES
from ticklake.operators.quantiles import quantile, with_cumulative_counts
from ticklake.operators.running import running_last, total
from ticklake.operators.ticks import (
    TRADE_ORDER,
    clean_ticks,
    scan_clean_ticks,
    with_event_date,
)
from ticklake.storage.scratch import materialize

# Sort order of a timeline row relative to ticks with the same timestamp.
_BEFORE_TICKS, _TICK, _AFTER_TICKS = -1, 0, 1
_TIMELINE_ORDER = ["at", "phase", "tick_id"]


class _Probe(NamedTuple):
    """A lookup point on the timeline, as an offset from its source tick."""

    seconds: int
    phase: int

    def is_this(self) -> Column:
        return (F.col("seconds") == self.seconds) & (F.col("phase") == self.phase)


_SELF_PROBE = _Probe(0, _TICK)


def compute_spread_costs(ticks: DataFrame) -> DataFrame:
    """Compute quoted and effective spreads in basis points per symbol, exchange and day.

    The quoted spread is the bid-ask spread divided by the mid price. The effective spread is twice
    the relative distance between the trade price and the mid price, weighted by volume.
    """
    keys = ["symbol", "exchange", "event_date"]
    quoted_spread = (F.col("ask") - F.col("bid")) / mid_price() * BASIS_POINTS
    effective_spread = 2 * F.abs(relative_change(mid_price(), "ltp", BASIS_POINTS))
    histogram = (
        with_event_date(clean_ticks(ticks, ["exchange", "bid", "ask"]))
        .groupBy(*keys, quoted_spread.alias("quoted"))
        .agg(
            F.count("*").alias("count"),
            F.sum(effective_spread * traded_volume()).alias("cost"),
            F.sum(traded_volume()).alias("volume"),
        )
    )
    return (
        with_cumulative_counts(histogram, keys, "quoted", "count")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("ticks"),
            weighted_mean("quoted", "count").alias("mean_quoted_bps"),
            quantile("quoted", 0.5).alias("median_quoted_bps"),
            quantile("quoted", 0.95).alias("p95_quoted_bps"),
            F.try_divide(F.sum("cost"), F.sum("volume")).alias("effective_bps"),
        )
    )


def compute_markouts(ticks: DataFrame, horizon_seconds: int = MINUTE) -> DataFrame:
    """Compute each trade's markout in basis points against the mid price as of the horizon."""
    horizon_probe = _Probe(horizon_seconds, _AFTER_TICKS)
    quote_columns = {"quote_tick_id": F.col("tick_id"), "later_mid": mid_price()}
    scanned = scan_clean_ticks(
        ticks,
        {
            name: running_last(F.when(_SELF_PROBE.is_this(), value))
            for name, value in quote_columns.items()
        },
        details=["bid", "ask", "side"],
        prepare=lambda df: _build_timeline(
            df, F.col("side").isin(*SIDES), [horizon_probe]
        ),
        keys=["symbol"],
        order=_TIMELINE_ORDER,
    )
    change_bps = relative_change("ltp", "later_mid", BASIS_POINTS)
    markout = F.when(F.col("side") == "BUY", change_bps).otherwise(0 - change_bps)
    return scanned.where(horizon_probe.is_this()).select(
        "tick_id", "symbol", "side", *quote_columns, markout.alias("markout_bps")
    )


def compare_exchange_quotes(ticks: DataFrame, max_age_seconds: int = 5) -> DataFrame:
    """Compare each BSE quote with the symbol's latest NSE quote within `max_age_seconds`.

    Most symbols trade on only one exchange and are filtered out before the shuffle.
    """
    is_dual_listed = F.bool_or(F.col("exchange") == "NSE") & F.bool_or(
        F.col("exchange") == "BSE"
    )
    dual_listed = (
        ticks.groupBy("symbol").agg(is_dual_listed.alias("on_both")).where("on_both")
    )
    is_nse = F.col("phase") == _TICK

    def prepare_quotes(df: DataFrame) -> DataFrame:
        phase = F.when(F.col("exchange") == "NSE", _TICK).otherwise(_AFTER_TICKS)
        return df.where(F.col("exchange").isin("NSE", "BSE")).withColumn("phase", phase)

    scanned = scan_clean_ticks(
        ticks.join(materialize(dual_listed), "symbol", "semi"),
        {"nse": running_last(F.when(is_nse, F.struct(*TRADE_ORDER, "bid", "ask")))},
        details=["exchange", "bid", "ask"],
        prepare=prepare_quotes,
        keys=["symbol"],
        order=["event_time", "phase", "tick_id"],
    )
    is_recent = seconds_between("nse.event_time", "event_time") <= max_age_seconds
    return scanned.where(~is_nse & is_recent).select(
        F.col("tick_id").alias("bse_tick_id"),
        F.col("nse.tick_id").alias("nse_tick_id"),
        "symbol",
        "event_time",
        relative_change(
            mid_price("nse.bid", "nse.ask"), mid_price(), BASIS_POINTS
        ).alias("gap_bps"),
        ((F.col("bid") > F.col("nse.ask")) | (F.col("nse.bid") > F.col("ask"))).alias(
            "crossed"
        ),
    )


def compute_block_trade_context(
    ticks: DataFrame, block_volume: int = 10_000, window_seconds: int = MINUTE
) -> DataFrame:
    """Compute tick count, volume and VWAP for the windows before and after each block trade.

    Each window's sum is the difference of two running totals. Values are summed as decimals,
    because a double would lose a low-volume window to rounding in a large running total.
    """
    window_bounds = {
        "before": (_Probe(-window_seconds, _BEFORE_TICKS), _Probe(0, _BEFORE_TICKS)),
        "after": (_Probe(0, _AFTER_TICKS), _Probe(window_seconds, _AFTER_TICKS)),
    }
    probes = [probe for bounds in window_bounds.values() for probe in bounds]
    volume = F.col("volume")
    sum_exprs = {"ticks": F.lit(1), "volume": volume, "value": _value_in_cents()}
    scanned = scan_clean_ticks(
        ticks,
        {
            f"cum_{name}": total(F.when(_SELF_PROBE.is_this(), expr))
            for name, expr in sum_exprs.items()
        },
        prepare=lambda df: _build_timeline(
            df.where(volume > 0), volume >= block_volume, probes
        ),
        keys=["symbol"],
        order=_TIMELINE_ORDER,
    )

    def window_sum(window: str, name: str) -> Column:
        start, end = (
            sum_where(probe.is_this(), f"cum_{name}") for probe in window_bounds[window]
        )
        return end - start

    def vwap(window: str) -> Column:
        return F.try_divide(
            window_sum(window, "value").cast("double") / CENTS,
            window_sum(window, "volume"),
        )

    return (
        scanned.where(~_SELF_PROBE.is_this())
        .groupBy("tick_id", "symbol", "event_time", "ltp", "volume")
        .agg(
            *(
                window_sum(window, "ticks").alias(f"ticks_{window}")
                for window in window_bounds
            ),
            *(
                window_sum(window, "volume").alias(f"volume_{window}")
                for window in window_bounds
            ),
            *(vwap(window).alias(f"vwap_{window}") for window in window_bounds),
        )
    )


def _value_in_cents() -> Column:
    """Return trade value in cents as decimal(38,0), multiplying as longs unless that overflows."""
    price = to_cents("ltp")
    long_product = F.try_multiply(price.try_cast("long"), "volume")
    return F.coalesce(
        long_product.cast("decimal(38,0)"),
        price.cast("decimal(38,0)") * F.col("volume"),
    )


def _build_timeline(
    ticks: DataFrame, needs_probes: Column, probes: list[_Probe]
) -> DataFrame:
    """Emit each tick at its event time, plus one copy per probe where `needs_probes` is true."""

    def probe_array(*selected_probes: _Probe) -> Column:
        probe_fields = (
            (F.lit(probe.seconds).alias("seconds"), F.lit(probe.phase).alias("phase"))
            for probe in selected_probes
        )
        return F.array(*(F.struct(*fields) for fields in probe_fields))

    entries = F.when(needs_probes, probe_array(_SELF_PROBE, *probes)).otherwise(
        probe_array(_SELF_PROBE)
    )
    exploded = ticks.select("*", F.inline(entries))
    return exploded.withColumn("at", add_seconds("event_time", F.col("seconds")))
