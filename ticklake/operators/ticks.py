"""Transform typed ticks to silver: validation, deduplication and derived columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ticklake.functions.clock import utc_date
from ticklake.functions.prices import spread, trade_value
from ticklake.functions.validity import is_valid
from ticklake.operators.running import Measure, with_running_measures

# Deduplication key: rows that match on these columns, including nulls, are the same trade.
TICK_KEY = ["symbol", "event_time", "ltp", "volume"]

# Non-key columns, which can differ between duplicates of a trade.
TICK_DETAIL_COLUMNS = ["exchange", "sector", "bid", "ask", "side"]

# `TICK_KEY` with the time first, since sorting on a nearly unique key is much faster.
TRADE_GROUP_KEY = ["event_time", "symbol", "ltp", "volume"]

TRADE_ORDER = ["event_time", "tick_id"]
SYMBOL_DAY_KEY = ["symbol", "event_date"]


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that pass the silver validation rules."""
    return ticks.where(is_valid())


def filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks that have an event time, which is required to build candles."""
    return ticks.where(is_valid() & F.col("event_time").isNotNull())


def group_by_trade(ticks: DataFrame) -> GroupedData:
    """Group ticks by the deduplication key, giving one group per trade."""
    return ticks.groupBy(*TRADE_GROUP_KEY)


def deduplicate_ticks(
    ticks: DataFrame, details: Sequence[str] = TICK_DETAIL_COLUMNS
) -> DataFrame:
    """Deduplicate ticks on `TICK_KEY`, keeping the lowest `tick_id` and that row's `details`.

    Uses an aggregation so that large numbers of duplicates are reduced before the shuffle.
    """
    if not details:
        return group_by_trade(ticks).agg(F.min("tick_id").alias("tick_id"))
    first_tick = F.min(F.struct("tick_id", *details)).alias("first")
    return group_by_trade(ticks).agg(first_tick).select(*TICK_KEY, "first.*")


def clean_ticks(
    ticks: DataFrame, details: Sequence[str] = TICK_DETAIL_COLUMNS
) -> DataFrame:
    """Keep valid, timestamped ticks and deduplicate them."""
    return deduplicate_ticks(filter_timestamped_ticks(ticks), details)


def with_event_date(ticks: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date of the trade."""
    return ticks.withColumn("event_date", utc_date("event_time"))


def with_silver_columns(ticks: DataFrame) -> DataFrame:
    """Add `spread`, `trade_value` and `event_date`."""
    return with_event_date(
        ticks.withColumns({"spread": spread(), "trade_value": trade_value()})
    )


def scan_clean_ticks(
    ticks: DataFrame,
    measures: Mapping[str, Measure],
    *,
    details: Sequence[str] = (),
    prepare: Callable[[DataFrame], DataFrame] = with_event_date,
    keys: Sequence[str] = SYMBOL_DAY_KEY,
    order: Sequence[str] = TRADE_ORDER,
) -> DataFrame:
    """Add running `measures` to `prepare(clean_ticks(ticks, details))`, by default per symbol-day.

    Slice boundaries are sampled before deduplication, which saves a shuffle in the sampling pass.
    """
    cleaned_ticks = prepare(clean_ticks(ticks, details))
    return with_running_measures(
        cleaned_ticks,
        keys,
        order,
        measures,
        like=prepare(filter_timestamped_ticks(ticks)),
    )
