"""Backfill or rebuild the silver and gold tables from bronze, which holds every message.

Both jobs are idempotent and must run while the streams are stopped.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import MINUTE, floor_time
from ticklake.operators.candles import (
    SYMBOL_MINUTE_KEY,
    build_candles,
    find_changed_minutes,
)
from ticklake.operators.frames import collect_distinct_values
from ticklake.operators.messages import (
    ARRIVAL_ORDER,
    decode_ticks,
    deduplicate_by_arrival,
    find_missing_ticks,
)
from ticklake.operators.ticks import filter_valid_ticks, with_silver_columns
from ticklake.plans.marts import build_models
from ticklake.quality import suites
from ticklake.quality.rules import Verdict
from ticklake.storage import files
from ticklake.storage.lakehouse import BRONZE, GOLD, LAYERS, SILVER, Lakehouse
from ticklake.storage.layers import register_layers
from ticklake.storage.scratch import materialize, make_unique_name
from ticklake.streaming.handover import PENDING_TICK, Handover, get_handover_path
from ticklake.streaming.medallion import GOLD_WATERMARK_DELAY

log = logging.getLogger(__name__)


def recover_late_ticks(lake: Lakehouse, since: date | None = None) -> Verdict:
    """Backfill silver and gold with ticks the streams dropped, then build and test the marts.

    The streams must have caught up with bronze, or they would duplicate the backfilled rows.
    `since` skips earlier dates, and is required if bronze no longer retains them.
    Model test failures are reported in the returned `Verdict`; the marts are written regardless.
    """
    bronze = lake.read(BRONZE)
    if since is None:
        ticks = _replay_silver_ticks(bronze)
    else:
        # Clock skew can put a tick's event date after its ingest date.
        recent_messages = bronze.where(
            F.col("ingest_date") >= str(since - timedelta(days=1))
        )
        ticks = _replay_silver_ticks(recent_messages).where(
            F.col("event_date") >= since
        )
    _backfill_layers(lake, ticks)
    register_layers(lake)
    return suites.run_model_tests(
        lake.spark.table(lake.layer_name(SILVER)), *build_models(lake)
    )


def rebuild_layers(lake: Lakehouse) -> Handover:
    """Rebuild silver and gold after losing both tables and all checkpoints. Bronze is unchanged.

    On restart, the streams load the returned handover and resume from bronze's end offsets.
    """
    if any(files.exists(lake.spark, lake.checkpoint(layer)) for layer in LAYERS):
        raise FileExistsError(
            f"A stream of {lake.root} still has a checkpoint to resume from."
        )
    bronze = lake.read(BRONZE)
    end_offsets = dict(
        bronze.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    )
    next_offsets = [
        end_offsets.get(partition, 0)
        for partition in range(max(end_offsets, default=-1) + 1)
    ]
    if existing_handover := Handover.of(lake):
        if existing_handover.next_offsets != next_offsets:
            raise FileExistsError(
                f"{get_handover_path(lake)} is left from an earlier rebuild."
            )
        return existing_handover

    ticks = _replay_silver_ticks(bronze)
    pending_dir = make_unique_name("open_ticks")
    _backfill_layers(lake, ticks)
    pending_ticks = ticks.where(
        F.col("event_time") >= _finalized_window_end(ticks)
    ).select(*PENDING_TICK.names)
    pending_ticks.hint("rebalance").write.parquet(
        f"{get_handover_path(lake)}/{pending_dir}"
    )
    handover = Handover(next_offsets, _max_event_time_millis(ticks), pending_dir)
    handover.save(lake)
    return handover


def _replay_silver_ticks(bronze: DataFrame) -> DataFrame:
    return materialize(
        with_silver_columns(
            deduplicate_by_arrival(filter_valid_ticks(decode_ticks(bronze)))
        )
    )


def _backfill_layers(lake: Lakehouse, ticks: DataFrame) -> None:
    """Append missing ticks to silver and rewrite only the gold date partitions that changed."""
    missing_ticks = materialize(
        find_missing_ticks(ticks, lake.read(SILVER)).select(*SILVER.schema.names)
    )
    if missing_count := missing_ticks.count():
        lake.by_day(SILVER).append(missing_ticks, make_unique_name("recovery"), 0)

    finalized_ticks = ticks.where(F.col("event_time") < _finalized_window_end(ticks))
    candles = build_candles(finalized_ticks, order=["event_time", *ARRIVAL_ORDER])
    changed_candles = find_changed_minutes(
        candles.select(*GOLD.schema.names), lake.read(GOLD)
    )
    changed_dates = collect_distinct_values(changed_candles, "event_date")
    lake.by_day(GOLD).rewrite(
        changed_dates,
        lambda existing: changed_candles.unionByName(
            existing.join(changed_candles, SYMBOL_MINUTE_KEY, "anti")
        ),
    )
    log.info(
        "Added %d ticks to silver and corrected %d days of gold",
        missing_count,
        len(changed_dates),
    )


def _max_event_time_millis(ticks: DataFrame) -> int | None:
    return ticks.select(F.unix_millis(F.max("event_time"))).first()[0]


def _finalized_window_end(ticks: DataFrame) -> Column:
    """Return the end of the last minute window that the gold stream would have finalized."""
    max_event_time = F.timestamp_millis(
        F.lit(_max_event_time_millis(ticks)).cast("long")
    )
    return floor_time(
        max_event_time - F.expr(f"INTERVAL {GOLD_WATERMARK_DELAY}"), MINUTE
    )
