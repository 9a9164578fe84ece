"""Backtest moving-average crossovers over the full history of every candle series.

The position at each candle depends only on a fixed lookback. Each series is therefore split into
blocks that overlap by that many candles, and all blocks are processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.prices import to_decimal
from ticklake.operators.series import (
    SERIES_KEY,
    filter_positive_prices,
    collect_series_days,
)
from ticklake.storage.scratch import materialize

SETTINGS = ((5, 20), (15, 60), (50, 200))
BLOCK_CANDLES = 8192

# For moving averages shorter than this, sum * length fits in a decimal without rounding.
_MAX_LENGTH = 1000


def backtest_crossovers(
    candles_df: DataFrame,
    window_pairs: Sequence[tuple[int, int]] = SETTINGS,
    block_candles: int = BLOCK_CANDLES,
) -> DataFrame:
    """Return the profit and costs of trading one share, per series and (`fast`, `slow`) pair.

    The share is held from a candle's open if the `fast` moving average of closes was above the
    `slow` one at the previous candle. A position still open at the end is sold at the last close.
    Each buy and sell costs half of its candle's average spread.
    """
    if not all(0 < fast < slow < _MAX_LENGTH for fast, slow in window_pairs):
        raise ValueError(
            f"Each setting needs 0 < fast < slow < {_MAX_LENGTH}, unlike {window_pairs}."
        )
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("number")

    def compute_position(fast: int, slow: int, lag: int) -> Column:
        def sum_prior_closes(length: int) -> Column:
            end_total, start_total = (
                F.lag("total", lag + n).over(block_window) for n in (1, length + 1)
            )
            return (end_total - F.coalesce(start_total, F.lit(0))).cast(
                "decimal(33,12)"
            )

        signal = sum_prior_closes(fast) * slow > sum_prior_closes(slow) * fast
        return ((F.col("number") - lag >= slow) & signal).eqNullSafe(True).cast("int")

    positions = (
        F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            compute_position(fast, slow, 0).alias("held"),
            (compute_position(fast, slow, 0) - compute_position(fast, slow, 1)).alias(
                "bought"
            ),
        )
        for fast, slow in window_pairs
    )
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position_change = F.col("bought")
    final_position = F.col("held") * F.col("is_last").cast("int")
    return (
        _split_into_blocks(
            candles_df,
            block_candles,
            borrowed=max(slow for _, slow in window_pairs) + 1,
        )
        .withColumn(
            "total",
            F.sum(to_decimal("close")).over(cumulative_window).cast("decimal(35,12)"),
        )
        .withColumn("positions", F.array(*positions))
        .where(F.col("block") == F.floor(F.col("number") / block_candles))
        .select(
            *SERIES_KEY, "open", "close", "avg_spread", "is_last", F.inline("positions")
        )
        .groupBy(*SERIES_KEY, "fast", "slow")
        .agg(
            F.count_if(position_change > 0).alias("round_trips"),
            F.sum(
                final_position * F.col("close") - position_change * F.col("open")
            ).alias("gross_profit"),
            F.sum(
                (F.abs(position_change) + final_position) * F.col("avg_spread") / 2
            ).alias("costs"),
        )
        .select("series.*", "fast", "slow", "round_trips", "gross_profit", "costs")
        .withColumn("net_profit", F.col("gross_profit") - F.col("costs"))
    )


def _split_into_blocks(
    candles_df: DataFrame, block_size: int, borrowed: int
) -> DataFrame:
    """Split deduplicated candles into blocks that overlap by `borrowed` candles.

    Each candle appears once per `block` that contains it, with its zero-based `number` in the series.
    """
    days_df = materialize(
        collect_series_days(
            filter_positive_prices(candles_df), "open", "close", "avg_spread"
        ).withColumn("candles", F.size("minutes"))
    )
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("event_date")
    day_offsets_df = days_df.select(
        *SERIES_KEY,
        "event_date",
        (F.sum("candles").over(date_window) - F.col("candles")).alias("earlier"),
        F.sum("candles").over(Window.partitionBy(*SERIES_KEY)).alias("length"),
    )
    candle_index = F.col("number")
    block_ids = F.sequence(
        F.floor(candle_index / block_size),
        F.floor((candle_index + borrowed) / block_size),
    )
    return (
        days_df.join(day_offsets_df, [*SERIES_KEY, "event_date"])
        .select(
            *SERIES_KEY,
            "earlier",
            "length",
            F.posexplode("minutes").alias("place", "candle"),
        )
        .withColumn("number", F.col("earlier") + F.col("place"))
        .select(
            *SERIES_KEY,
            "number",
            "candle.*",
            (candle_index == F.col("length") - 1).alias("is_last"),
        )
        .withColumn("block", F.explode(block_ids))
    )
