"""Audits of raw ticks: late arrivals, duplicates, freshness and price spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    add_seconds,
    utc_date,
)
from ticklake.functions.prices import relative_change, differs_by_more_than, fast_round
from ticklake.operators.quantiles import quantile, with_cumulative_counts
from ticklake.operators.running import (
    aggregate_consecutive_pairs,
    running_max,
    with_running_measures,
)
from ticklake.operators.ticks import (
    SYMBOL_DAY_KEY,
    TICK_DETAIL_COLUMNS,
    TICK_KEY,
    clean_ticks,
    deduplicate_ticks,
    filter_timestamped_ticks,
    filter_valid_ticks,
    with_event_date,
)
from ticklake.storage.scratch import materialize


def compute_arrival_lags(ticks: DataFrame) -> DataFrame:
    """Summarize, per arrival hour, how far ticks lag behind the maximum event time seen so far.

    Watermarks use the same lag, so the counts show how many ticks each watermark delay could drop.
    """
    arrival_order = ["received_at", "tick_id"]
    arrivals = ticks.where(F.col("event_time").isNotNull()).select(
        *arrival_order, "event_time"
    )
    arrivals_with_max = with_running_measures(
        arrivals.distinct(),
        [],
        arrival_order,
        {"front": running_max("event_time")},
        arrivals,
    )
    lag_seconds = seconds_between("event_time", "front")
    return arrivals_with_max.groupBy(
        floor_time("received_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("ticks"),
        F.count_if(lag_seconds > 0).alias("out_of_order"),
        F.count_if(lag_seconds > 30).alias("late_30s"),
        F.count_if(lag_seconds > 60).alias("late_60s"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def find_duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Find trades that were sent more than once and count their conflicting versions.

    Duplicates are rare, so a lightweight first pass over trade key hashes selects the candidates.
    """
    hashed_ticks = filter_valid_ticks(ticks).withColumn(
        "trade_hash", F.xxhash64(*TICK_KEY)
    )
    has_multiple_ids = (F.min("tick_id") < F.max("tick_id")).alias("several_ids")
    candidate_hashes = (
        hashed_ticks.groupBy("trade_hash").agg(has_multiple_ids).where("several_ids")
    )
    versions = (
        hashed_ticks.join(materialize(candidate_hashes), "trade_hash", "semi")
        .groupBy(*TICK_KEY, *TICK_DETAIL_COLUMNS)
        .agg(
            F.count_distinct("tick_id").alias("sends"),
            F.min("tick_id").alias("first_tick_id"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return (
        versions.groupBy(*TICK_KEY)
        .agg(
            F.min("first_tick_id").alias("first_tick_id"),
            F.sum("sends").alias("sends"),
            F.count("*").alias("versions"),
            seconds_between(F.min("first_received"), F.max("last_received")).alias(
                "delay_seconds"
            ),
        )
        .where(F.col("sends") > 1)
    )


def check_freshness(
    ticks: DataFrame, instruments: DataFrame, now: Column, live_minutes: int = 5
) -> DataFrame:
    """Return each instrument's freshness status and longest intraday gap between ticks.

    `status` is "live" if there is a valid tick in the last `live_minutes`, "never" if there are
    no valid ticks at all, and "stale" otherwise.
    """
    event_times = (
        filter_timestamped_ticks(ticks)
        .join(instruments, "symbol", "semi")
        .select("symbol", "event_time")
    )
    last_event_time = F.col("last_event_time")
    is_live = last_event_time > add_seconds(now, -live_minutes * MINUTE)
    status = (
        F.when(last_event_time.isNull(), "never")
        .when(is_live, "live")
        .otherwise("stale")
    )
    return instruments.join(_compute_max_gaps(event_times), "symbol", "left").select(
        "symbol", "last_event_time", status.alias("status"), "longest_gap_seconds"
    )


def detect_price_spikes(
    ticks: DataFrame,
    window_minutes: int = 15,
    min_ticks: int = 5,
    threshold_pct: float = 5,
) -> DataFrame:
    """Return clean ticks more than `threshold_pct` percent from their window's exact median price.

    A symbol's window is skipped if it has fewer than `min_ticks`, as its median is unreliable.
    """
    keys = ["symbol", "window_start"]
    window_start = floor_time("event_time", window_minutes * MINUTE).alias(
        "window_start"
    )
    price_counts = clean_ticks(ticks, []).groupBy("symbol", window_start, "ltp").count()

    def is_spike(price_column: str) -> Column:
        return differs_by_more_than(threshold_pct, "median_ltp", price_column)

    windows_with_spikes = (
        with_cumulative_counts(price_counts, keys, "ltp", "count")
        .groupBy(*keys)
        .agg(
            # The midpoint of two prices has three decimals; any more are floating-point error.
            fast_round(quantile("ltp", 0.5), 3).alias("median_ltp"),
            F.sum("count").alias("ticks"),
            F.min("ltp").alias("low"),
            F.max("ltp").alias("high"),
        )
        .where((F.col("ticks") >= min_ticks) & (is_spike("low") | is_spike("high")))
        .select(*keys, "median_ltp")
    )
    # Duplicates of a trade are all flagged the same way, so only flagged ticks need deduplicating.
    windowed_ticks = filter_timestamped_ticks(ticks).select("*", window_start)
    flagged_ticks = windowed_ticks.join(materialize(windows_with_spikes), keys).where(
        is_spike("ltp")
    )
    return (
        deduplicate_ticks(flagged_ticks, ["median_ltp"])
        .select("tick_id", "symbol", "event_time", "ltp", "median_ltp")
        .withColumn("deviation_pct", relative_change("median_ltp", "ltp"))
    )


def _compute_max_gaps(event_times: DataFrame) -> DataFrame:
    """Return each symbol's last event time and longest intraday gap between consecutive ticks.

    For most symbols, the gaps between minute buckets determine the result. A symbol's ticks are
    sorted only if one of its buckets spans enough time to contain a longer gap.
    """
    symbol_day_window = Window.partitionBy("symbol", utc_date("first")).orderBy("first")
    symbol_stats = materialize(
        event_times.groupBy("symbol", floor_time("event_time", MINUTE))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn(
            "gap", seconds_between(F.lag("last").over(symbol_day_window), "first")
        )
        .groupBy("symbol")
        .agg(
            F.max("last").alias("last_event_time"),
            F.max("gap").alias("gap"),
            F.max(seconds_between("first", "last")).alias("widest_minute"),
        )
    )
    candidate_symbols = symbol_stats.where(
        F.col("widest_minute") > F.coalesce("gap", F.lit(0))
    )
    candidate_times = with_event_date(
        event_times.join(candidate_symbols, "symbol", "semi")
    )
    gap_measures = {
        "gap": running_max(seconds_between("previous_event_time", "event_time"))
    }
    daily_gaps = aggregate_consecutive_pairs(
        candidate_times.distinct(),
        SYMBOL_DAY_KEY,
        ["event_time"],
        gap_measures,
        like=candidate_times,
    )
    return (
        symbol_stats.unionByName(daily_gaps, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.max("last_event_time").alias("last_event_time"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )
