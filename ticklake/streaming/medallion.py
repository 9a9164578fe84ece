"""Streaming ingestion from a single message log into the bronze, silver and gold tables.

Each layer reads the log directly and has its own checkpoint, so it can lag, fail or be rebuilt
independently. Deduplication keeps the first arrival of each trade, as a replay does.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import utc_date
from ticklake.operators.candles import LISTING_KEY, candle_aggregates
from ticklake.operators.frames import cached
from ticklake.operators.messages import (
    ARRIVAL_ORDER,
    decode_ticks,
    first_arrival_aggregate,
    deduplicate_by_arrival,
    find_missing_ticks,
    to_bronze,
    find_untimed_ticks,
)
from ticklake.operators.ticks import (
    TRADE_GROUP_KEY,
    filter_timestamped_ticks,
    with_silver_columns,
)
from ticklake.sources.message_log import MessageLog
from ticklake.storage import files
from ticklake.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse, TableSpec
from ticklake.streaming.handover import PENDING_TICK, Handover
from ticklake.streaming.progress import observe_messages
from ticklake.streaming.runner import (
    AVAILABLE_NOW,
    UPDATE,
    MonitorCallback,
    append_stream,
    make_append_handler,
    for_each_batch,
    run_streams,
)
from ticklake.streaming.state import aggregate_first_seen

SILVER_WATERMARK_DELAY = "30 seconds"
GOLD_WATERMARK_DELAY = "1 minute"


class Triggers(NamedTuple):
    """Trigger interval for each layer in seconds, or `AVAILABLE_NOW`."""

    bronze: float | None = 5
    silver: float | None = 5
    gold: float | None = 10


LIVE_TRIGGERS = Triggers()
AVAILABLE_NOW_TRIGGERS = Triggers(AVAILABLE_NOW, AVAILABLE_NOW, AVAILABLE_NOW)


def build_silver_stream(
    messages: DataFrame, lake: Lakehouse, lateness: str = SILVER_WATERMARK_DELAY
) -> DataFrame:
    """Return the stream of valid ticks, deduplicating those that have an event time.

    A trade stays in state for the watermark delay `lateness`. Ticks without an event time would
    never expire, so they bypass the state and `start_silver` deduplicates them against the table.
    """
    watermarked = _build_watermarked_ticks(observe_messages(messages), lake, lateness)
    trades = aggregate_first_seen(
        watermarked, TRADE_GROUP_KEY, first_arrival_aggregate("streamed").alias("first")
    )
    untimed_ticks = find_untimed_ticks(to_bronze(messages))
    new_trades = trades.select(*TRADE_GROUP_KEY, "first.*").where("streamed")
    return new_trades.select(*PENDING_TICK.names).union(
        untimed_ticks.select(*PENDING_TICK.names)
    )


def gold_stream(
    messages: DataFrame, lake: Lakehouse, lateness: str = GOLD_WATERMARK_DELAY
) -> DataFrame:
    """Build one-minute candles, each emitted once after the watermark passes its window end."""
    return (
        _build_watermarked_ticks(observe_messages(messages), lake, lateness)
        .groupBy(*TRADE_GROUP_KEY)
        .agg(first_arrival_aggregate("streamed").alias("first"))
        .select(*TRADE_GROUP_KEY, "first.*")
        .groupBy(*LISTING_KEY, F.window("event_time", "1 minute"))
        .agg(*candle_aggregates(["event_time", *ARRIVAL_ORDER]))
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "event_date": utc_date("window.start"),
            }
        )
    )


def start_bronze(
    log: MessageLog,
    lake: Lakehouse,
    trigger_seconds: float | None = LIVE_TRIGGERS.bronze,
) -> StreamingQuery:
    """Append every raw message to the bronze table, including late and malformed ones."""

    def start(messages: DataFrame, trigger: float | None) -> StreamingQuery:
        return append_stream(
            to_bronze(observe_messages(messages)), lake, BRONZE, trigger
        )

    return _start_layer(log, lake, BRONZE, start, trigger_seconds)


def start_silver(
    log: MessageLog,
    lake: Lakehouse,
    trigger_seconds: float | None = LIVE_TRIGGERS.silver,
) -> StreamingQuery:
    """Append each trade from `build_silver_stream` to the silver table exactly once."""
    append_batch = make_append_handler(lake, SILVER)
    has_event_time = F.col("event_time").isNotNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as ticks:
            # Materialize the cache so that state is updated once, not by every later action.
            row_count, timestamped_count = ticks.select(
                F.count("*"), F.count_if(has_event_time)
            ).first()
            if timestamped_count < row_count:
                existing_untimed = lake.read(SILVER).where(F.col("event_date").isNull())
                new_untimed = find_missing_ticks(
                    deduplicate_by_arrival(ticks.where(~has_event_time)),
                    existing_untimed,
                )
                ticks = ticks.where(has_event_time).unionByName(new_untimed)
            if row_count:
                append_batch(with_silver_columns(ticks), batch_id)

    def start(messages: DataFrame, trigger: float | None) -> StreamingQuery:
        return for_each_batch(
            build_silver_stream(messages, lake),
            write_batch,
            lake,
            SILVER,
            trigger,
            UPDATE,
        )

    return _start_layer(log, lake, SILVER, start, trigger_seconds)


def start_gold(
    log: MessageLog, lake: Lakehouse, trigger_seconds: float | None = LIVE_TRIGGERS.gold
) -> StreamingQuery:
    """Append `gold_stream` to the gold table."""

    def start(messages: DataFrame, trigger: float | None) -> StreamingQuery:
        return append_stream(gold_stream(messages, lake), lake, GOLD, trigger)

    return _start_layer(log, lake, GOLD, start, trigger_seconds)


def run_medallion(
    log: MessageLog,
    lake: Lakehouse,
    triggers: Triggers = LIVE_TRIGGERS,
    monitor: MonitorCallback | None = None,
) -> None:
    """Run the three layers until all terminate or one fails. See `run_streams` for `monitor`."""
    query_starters = [
        partial(start_gold, log, lake, triggers.gold),
        partial(start_silver, log, lake, triggers.silver),
        partial(start_bronze, log, lake, triggers.bronze),
    ]
    run_streams(query_starters, monitor)


def _build_watermarked_ticks(
    messages: DataFrame, lake: Lakehouse, lateness: str
) -> DataFrame:
    """Watermark the valid, timestamped ticks. `streamed` is false for ticks from a rebuild."""
    ticks = filter_timestamped_ticks(decode_ticks(to_bronze(messages)))
    ticks = ticks.select(*PENDING_TICK.names, F.lit(True).alias("streamed"))
    if handover := Handover.of(lake):
        is_late = (F.col("event_time") <= handover.watermark(lateness)).eqNullSafe(True)
        rebuilt_ticks = handover.stream_open_ticks(lake).withColumn(
            "streamed", F.lit(False)
        )
        ticks = ticks.where(~is_late).union(rebuilt_ticks)
    return ticks.withWatermark("event_time", lateness)


def _start_layer(
    log: MessageLog,
    lake: Lakehouse,
    layer: TableSpec,
    start: Callable[[DataFrame, float | None], StreamingQuery],
    trigger_seconds: float | None,
) -> StreamingQuery:
    if handover := Handover.of(lake):
        return start(
            log.stream_from(lake.spark, handover.next_offsets), trigger_seconds
        )
    # The log's starting position applies only to the first run. Restarts use the checkpoint.
    marker_path = f"{lake.checkpoint(layer)}/positioned"
    if not files.exists(lake.spark, marker_path):
        backlog = log.backlog_to_skip(lake.spark)
        if backlog is not None:
            start(backlog, AVAILABLE_NOW).awaitTermination()
        files.write_text(lake.spark, marker_path, "")
    return start(log.stream(lake.spark), trigger_seconds)
