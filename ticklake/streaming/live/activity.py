"""Sliding-window tick, symbol and volume metrics for the live dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    add_seconds,
    utc_date,
)
from ticklake.operators.frames import cached
from ticklake.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.streaming.live.shared import increment_counts, select_new_trades
from ticklake.streaming.runner import UPDATE, for_each_batch

MINUTE_ACTIVITY = TableSpec(
    "minute_activity",
    "live/minute_activity",
    schema(minute=TIMESTAMP, symbol=STRING, ticks=LONG, volume=LONG, epoch_hour=LONG),
    "epoch_hour",
)

SLIDING_ACTIVITY = TableSpec(
    "sliding_activity",
    "live/sliding_activity",
    schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        ticks=LONG,
        symbols=LONG,
        volume=LONG,
        event_date=DATE,
    ),
    "event_date",
)


def start_sliding_activity(
    ticks: DataFrame,
    lake: Lakehouse,
    trigger_seconds: float | None = 10,
    minutes: int = 5,
) -> StreamingQuery:
    """Maintain tick, symbol and volume totals over windows of `minutes` that slide every minute.

    Exact distinct symbol counts are not additive across batches, so ticks are pre-aggregated by
    symbol and minute, and the windows affected by a batch are recomputed from those aggregates.
    """
    minute_table = lake.versioned(MINUTE_ACTIVITY)
    sliding_table = lake.versioned(SLIDING_ACTIVITY)
    window = F.window("minute", f"{minutes} minutes", "1 minute").alias("window")
    overlap_seconds = (minutes - 1) * MINUTE
    affected_hours = F.sequence(
        *(
            period_number(add_seconds("minute", offset), HOUR)
            for offset in (-overlap_seconds, overlap_seconds)
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        minute_counts = (
            batch_df.groupBy(floor_time("event_time", MINUTE).alias("minute"), "symbol")
            .agg(F.count("*").alias("ticks"), F.sum("volume").alias("volume"))
            .withColumn("epoch_hour", period_number("minute", HOUR))
        )
        with cached(minute_counts) as increments:
            # count() consumes the whole batch, which deduplication needs to commit its state.
            if increments.count() == 0:
                return
            increment_counts(
                minute_table, increments, ["epoch_hour", "minute", "symbol"], batch_id
            )
            window_totals = (
                minute_table.read_partitions_of(
                    increments.select(F.explode(affected_hours).alias("epoch_hour"))
                )
                .select(window, "symbol", "ticks", "volume")
                .join(increments.select(window).distinct(), "window", "semi")
                .groupBy(
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                )
                .agg(
                    F.sum("ticks").alias("ticks"),
                    F.count_distinct("symbol").alias("symbols"),
                    F.sum("volume").alias("volume"),
                )
                .withColumn("event_date", utc_date("window_start"))
            )
            sliding_table.upsert(window_totals, ["window_start"], batch_id)

    trades = select_new_trades(ticks)
    return for_each_batch(
        trades, process_batch, lake, SLIDING_ACTIVITY, trigger_seconds, UPDATE
    )
