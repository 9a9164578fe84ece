"""Helpers shared by the live streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.ticks import (
    TRADE_GROUP_KEY,
    group_by_trade,
    filter_timestamped_ticks,
)
from ticklake.storage.versioned import VersionedTable
from ticklake.streaming.state import aggregate_first_seen

WATERMARK_DELAY = "1 minute"


def select_new_trades(
    ticks: DataFrame, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Emit each valid, timestamped trade's key and `tick_id` on first arrival. Use update mode."""
    watermarked = filter_timestamped_ticks(ticks).withWatermark(
        "event_time", watermark_delay
    )
    return aggregate_first_seen(
        watermarked, TRADE_GROUP_KEY, F.min("tick_id").alias("tick_id")
    )


def select_finalized_trades(
    ticks: DataFrame, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Emit each valid, timestamped trade's key once the watermark passes it, for final results.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle.
    """
    return (
        group_by_trade(
            filter_timestamped_ticks(ticks).withWatermark("event_time", watermark_delay)
        )
        .count()
        .drop("count")
    )


def increment_counts(
    table: VersionedTable, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add `increments` to the stored counters with the same keys."""
    sums = (F.sum(name).alias(name) for name in table.schema.names if name not in keys)
    totals = (
        table.read_partitions_of(increments)
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*sums)
    )
    table.replace_partitions(totals, batch_id)
