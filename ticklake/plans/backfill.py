"""Idempotent jobs that rebuild or backfill tables from stored data."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    add_seconds,
    utc_date,
    utc_midnight,
)
from ticklake.operators import frames
from ticklake.operators.candles import (
    CANDLE_DETAIL_COLUMNS,
    SYMBOL_MINUTE_KEY,
    build_candles,
    build_candles_by_width,
    find_changed_minutes,
)
from ticklake.operators.messages import find_rejected_messages, replay_ticks
from ticklake.operators.ticks import (
    TICK_KEY,
    clean_ticks,
    deduplicate_ticks,
    filter_valid_ticks,
    with_event_date,
)
from ticklake.schemas import (
    CANDLE,
    DATE,
    INT,
    LONG,
    SILVER_TICK,
    STRING,
    TICK,
    TIMESTAMP,
    schema,
)
from ticklake.storage.lakehouse import Lakehouse, TableSpec

log = logging.getLogger(__name__)

REPLAYED_SILVER = TableSpec(
    "silver_replayed_ticks",
    "silver/replayed_ticks",
    schema(SILVER_TICK, msg_partition=INT, msg_offset=LONG),
    "event_date",
)

MERGED_SILVER = TableSpec(
    "silver_merged_ticks",
    "silver/merged_ticks",
    schema(schema(tick_id=LONG), TICK, event_date=DATE, load_date=DATE),
    "event_date",
)

QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages",
    "quarantine/messages",
    schema(
        msg_partition=INT,
        msg_offset=LONG,
        msg_time=TIMESTAMP,
        payload=STRING,
        reason=STRING,
    ),
)

CANDLES_BY_WIDTH = TableSpec(
    "gold_ohlc_by_width",
    "gold/ohlc_by_width",
    schema(schema(width_minutes=INT), CANDLE),
    "event_date",
)

REPAIRED_CANDLES = TableSpec(
    "gold_ohlc_repaired",
    "gold/ohlc_repaired",
    schema(CANDLE, late_ticks=LONG),
    "event_date",
)

WATERMARK_DELAY_SECONDS = 60


def replay_bronze(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Rebuild silver from the raw payloads, including late ticks, and return the stored table."""
    return lake.replace(REPLAYED_SILVER, replay_ticks(bronze))


def quarantine_messages(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Quarantine the messages rejected from silver and return the stored table."""
    return lake.replace(QUARANTINED_MESSAGES, find_rejected_messages(bronze))


def backfill_candles(
    lake: Lakehouse, ticks: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Write candles of the given widths in minutes and return the stored table."""
    candles = build_candles_by_width(
        clean_ticks(ticks, CANDLE_DETAIL_COLUMNS), widths
    ).withColumns(
        {
            "window_end": add_seconds(
                "window_start", F.col("width_minutes").cast("long") * MINUTE
            ),
            "event_date": utc_date("window_start"),
        }
    )
    return lake.replace(CANDLES_BY_WIDTH, candles)


def list_delivery_dates(ticks: DataFrame) -> list[date]:
    """Return the UTC dates on which ticks were received, oldest first."""
    return sorted(frames.collect_distinct_values(ticks, utc_date("received_at")))


def merge_delivery(lake: Lakehouse, ticks: DataFrame, delivery_date: date) -> None:
    """Append the valid ticks received on `delivery_date` that are not yet in `MERGED_SILVER`.

    Reads only the key columns of the affected date partitions and rewrites no files.
    """
    silver = lake.versioned(MERGED_SILVER)
    start = utc_midnight(F.lit(delivery_date))
    in_delivery = (F.col("received_at") >= start) & (
        F.col("received_at") < add_seconds(start, DAY)
    )
    incoming_ticks = filter_valid_ticks(ticks.where(in_delivery))
    existing_keys = silver.read_partitions_of(with_event_date(incoming_ticks)).select(
        *TICK_KEY
    )
    # Existing trades get a null tick_id and sort before incoming duplicates, avoiding an anti join.
    deduplicated = deduplicate_ticks(
        incoming_ticks.unionByName(existing_keys, allowMissingColumns=True)
    )
    new_ticks = deduplicated.where(F.col("tick_id").isNotNull())
    silver.append(
        with_event_date(new_ticks).withColumn("load_date", F.lit(delivery_date))
    )
    log.info("Merged the delivery of %s", delivery_date)


def store_finalized_candles(lake: Lakehouse, ticks: DataFrame) -> None:
    """Overwrite `REPAIRED_CANDLES` with candles as the stream finalizes them, excluding late ticks."""
    on_time_candles = build_candles(_flag_late_trades(ticks).where(~F.col("late")))
    lake.versioned(REPAIRED_CANDLES).replace(
        on_time_candles.withColumn("late_ticks", F.lit(0))
    )


def repair_candles(lake: Lakehouse, ticks: DataFrame) -> DataFrame:
    """Upsert the candles changed by late or new ticks and return the full stored table.

    `ticks` must contain every tick for the minutes it covers, since candles are fully recomputed.
    """
    table = lake.versioned(REPAIRED_CANDLES)
    late_tick_count = F.count_if("late").alias("late_ticks")
    rebuilt_candles = build_candles(_flag_late_trades(ticks), extra=[late_tick_count])
    table.upsert(find_changed_minutes(rebuilt_candles, table.read()), SYMBOL_MINUTE_KEY)
    return lake.publish(REPAIRED_CANDLES)


def _flag_late_trades(ticks: DataFrame) -> DataFrame:
    """Return cleaned ticks, flagged as `late` if they arrived after their candle was finalized."""
    finalized_at = add_seconds(
        floor_time("event_time", MINUTE), MINUTE + WATERMARK_DELAY_SECONDS
    )
    flagged_ticks = ticks.withColumn("late", F.col("received_at") > finalized_at)
    return clean_ticks(flagged_ticks, [*CANDLE_DETAIL_COLUMNS, "late"])
