"""Price alerts: a tick that deviates enough from its symbol's reference level resets that level.

Each level depends on the previous one, which would normally force a symbol-day into a single
task. However, the first tick in a slice to change the level is always a running high or low of
that slice, and subsequent levels are independent of earlier history. Each slice of a skewed
symbol-day is therefore summarized as the exit level that each such candidate tick would produce.
Chaining these small summaries gives every slice's actual entry level, after which all slices are
scanned in parallel.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import prices
from ticklake.operators.running import propagate_block_state
from ticklake.operators.slicing import SLICE_COLUMN, RangeSlicer
from ticklake.operators.ticks import SYMBOL_DAY_KEY, TRADE_ORDER

# Sentinel level before a day's first tick. Any price meets the threshold relative to it.
_NO_LEVEL = 0.0

_BLOCK_KEYS = [*SYMBOL_DAY_KEY, SLICE_COLUMN]
_SUMMARY_SCHEMA = (
    f"symbol string, event_date date, {SLICE_COLUMN} int, opening double, "
    "firsts array<double>, ends array<double>"
)


def track_levels(
    deduplicated_df: DataFrame, levels_df: DataFrame, threshold_pct: float
) -> DataFrame:
    """Return the trades that set a new `level`, with `previous_level` (null at the start of a day).

    `deduplicated_df` must have one row per trade and include `event_date`. `levels_df` holds the
    last `level` set by earlier trades for each symbol and day.
    """
    opening_level = F.coalesce(prices.to_cents("level"), F.lit(_NO_LEVEL))
    trades_df = deduplicated_df.join(levels_df, SYMBOL_DAY_KEY, "left").select(
        *SYMBOL_DAY_KEY,
        *TRADE_ORDER,
        prices.to_cents("ltp").alias("cents"),
        opening_level.alias("opening"),
    )
    slicer = RangeSlicer(deduplicated_df, SYMBOL_DAY_KEY, TRADE_ORDER)
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(*TRADE_ORDER)
    blocks_df = slicer.all_rows(trades_df).withColumn(
        "before", F.lag("tick_id").over(block_window)
    )
    if slicer.has_cuts:
        # Safe to broadcast: one row per slice of a skewed day, so under 2 * MAX_BOUNDARIES rows.
        entry_levels_df = F.broadcast(
            _compute_entry_levels(slicer.heavy_rows(trades_df), threshold_pct)
        )
        blocks_df = blocks_df.join(entry_levels_df, _BLOCK_KEYS, "left")
        blocks_df = blocks_df.withColumn("opening", F.coalesce("state", "opening"))

    sorted_df = blocks_df.sortWithinPartitions(*_BLOCK_KEYS, *TRADE_ORDER).select(
        *SYMBOL_DAY_KEY,
        "tick_id",
        "cents",
        F.unix_micros("event_time").alias("micros"),
        F.when(F.col("before").isNull(), F.col("opening")).alias("entry"),
    )
    output_schema = f"{sorted_df.schema.toDDL()}, old double"
    return sorted_df.mapInArrow(
        lambda batches: _scan_level_changes(batches, threshold_pct), output_schema
    ).select(
        *SYMBOL_DAY_KEY,
        F.timestamp_micros("micros").alias("event_time"),
        "tick_id",
        (F.nullif("old", F.lit(_NO_LEVEL)) / prices.CENTS).alias("previous_level"),
        (F.col("cents") / prices.CENTS).alias("level"),
    )


def extract_alerts(level_changes_df: DataFrame) -> DataFrame:
    """Filter `track_levels` output to changes of an existing level and add their `direction`."""
    direction = F.when(F.col("ltp") > F.col("previous_level"), "up").otherwise("down")
    return (
        level_changes_df.where(F.col("level") != F.col("previous_level"))
        .withColumnRenamed("level", "ltp")
        .withColumn("direction", direction)
    )


def _compute_entry_levels(sliced_df: DataFrame, threshold_pct: float) -> DataFrame:
    """Return each slice's entry level, in cents, in the `state` column."""

    def compute_exit_level(level: Column, summary: Column) -> Column:
        meets_threshold = F.transform(
            summary["firsts"],
            lambda price: F.abs(price - level) * 100 >= level * threshold_pct,
        )
        first_move_index = F.array_position(meets_threshold, True).cast("int") - 1
        return F.coalesce(F.get(summary["ends"], first_move_index), level)

    slices = sliced_df.groupBy(*_BLOCK_KEYS)
    summaries_df = slices.applyInArrow(
        lambda table: _summarize_slice(table, threshold_pct), _SUMMARY_SCHEMA
    )
    return propagate_block_state(
        summaries_df, SYMBOL_DAY_KEY, SLICE_COLUMN, F.max("opening"), compute_exit_level
    )


def _summarize_slice(table: pa.Table, threshold_pct: float) -> pa.Table:
    """Return the candidate prices for a slice's first level change and the exit level of each."""
    cents = table.sort_by([(name, "ascending") for name in TRADE_ORDER])[
        "cents"
    ].to_numpy()
    high = np.maximum.accumulate(cents)
    low = np.minimum.accumulate(cents)
    candidates: list[int] = []
    exit_levels: dict[int, float] = {}
    for candidate in np.flatnonzero(np.diff(high - low, prepend=-1)).tolist():
        path = [candidate]
        while path[-1] not in exit_levels:
            if (
                move_index := _find_next_move(
                    cents, cents[path[-1]], path[-1] + 1, threshold_pct
                )
            ) is None:
                break
            path.append(move_index)
        exit_levels.update(
            dict.fromkeys(path, exit_levels.get(path[-1], cents[path[-1]]))
        )
        candidates.append(candidate)
        # No level is within the threshold of both extremes, so any entry level has changed by now.
        if (high[candidate] - low[candidate]) * 100 > (
            high[candidate] + low[candidate]
        ) * threshold_pct:
            break
    return (
        table.select([*_BLOCK_KEYS, "opening"])
        .slice(0, 1)
        .append_column("firsts", pa.array([cents[candidates]]))
        .append_column(
            "ends", pa.array([[exit_levels[candidate] for candidate in candidates]])
        )
    )


def _find_next_move(
    cents: np.ndarray, level: float, start: int, threshold_pct: float
) -> int | None:
    """Search from `start` in growing chunks for the first index that changes `level`, if any."""
    chunk_size = 64
    while start < len(cents):
        meets_threshold = (
            np.abs(cents[start : start + chunk_size] - level) * 100
            >= level * threshold_pct
        )
        if meets_threshold.any():
            return start + int(meets_threshold.argmax())
        start = start + chunk_size
        chunk_size = 4 * chunk_size
    return None


def _scan_level_changes(
    batches: Iterator[pa.RecordBatch], threshold_pct: float
) -> Iterator[pa.RecordBatch]:
    """Yield the level changes in complete blocks, each with its `entry` level on the first row."""
    level = _NO_LEVEL
    for batch in batches:
        cents = np.asarray(batch["cents"])
        entry_levels = np.asarray(batch["entry"])
        move_indices, previous_levels = [], []
        for start, end in pairwise(
            np.union1d(np.flatnonzero(entry_levels >= 0), [0, len(cents)])
        ):
            level = entry_levels[start] if entry_levels[start] >= 0 else level
            while (
                move_index := _find_next_move(cents[:end], level, start, threshold_pct)
            ) is not None:
                move_indices.append(move_index)
                previous_levels.append(level)
                level, start = cents[move_index], move_index + 1
        if move_indices:
            yield batch.take(move_indices).append_column(
                "old", pa.array(previous_levels, pa.float64())
            )
