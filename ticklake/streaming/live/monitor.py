"""Streaming data quality monitoring: rule violation counts and a quarantine for invalid ticks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import MINUTE, floor_time, utc_date
from ticklake.functions.validity import EXCHANGES, SIDES, rejection_reason
from ticklake.operators.frames import cached
from ticklake.operators.instruments import with_listed_flag
from ticklake.quality import rules
from ticklake.schemas import DATE, LONG, RECEIVED_TICK, STRING, TIMESTAMP, schema
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.streaming.live.shared import increment_counts
from ticklake.streaming.runner import append_stream, for_each_batch, run_streams

QUALITY_COUNTS = TableSpec(
    "quality_counts",
    "monitoring/quality_counts",
    schema(
        window_start=TIMESTAMP,
        row_count=LONG,
        rejected=LONG,
        null_time=LONG,
        bad_volume=LONG,
        bad_side=LONG,
        bad_exchange=LONG,
        unknown_symbol=LONG,
        received_date=DATE,
    ),
    "received_date",
)

QUARANTINED_TICKS = TableSpec(
    "quarantined_ticks",
    "quarantine/ticks",
    schema(RECEIVED_TICK, reason=STRING, received_date=DATE),
    "received_date",
)


def start_quality_counts(
    ticks: DataFrame,
    instruments: DataFrame,
    lake: Lakehouse,
    trigger_seconds: float | None = 10,
) -> StreamingQuery:
    """Count rule violations per arrival minute. Stateless, so no rows are dropped as late."""
    counts_table = lake.versioned(QUALITY_COUNTS)
    quality_rules = {
        "null_time": rules.not_null("event_time"),
        "bad_volume": rules.at_least("volume", 1),
        "bad_side": rules.one_of("side", SIDES),
        "bad_exchange": rules.one_of("exchange", EXCHANGES),
        "unknown_symbol": rules.one_of("listed", [True]),
    }

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = (
            with_listed_flag(batch_df, instruments)
            .groupBy(floor_time("received_at", MINUTE).alias("window_start"))
            .agg(
                F.count("*").alias("row_count"),
                F.count(rejection_reason()).alias("rejected"),
                *(
                    F.count_if(rule.violated).alias(name)
                    for name, rule in quality_rules.items()
                ),
            )
            .withColumn("received_date", utc_date("window_start"))
        )
        with cached(batch_counts) as increments:
            increment_counts(
                counts_table, increments, ["received_date", "window_start"], batch_id
            )

    return for_each_batch(ticks, update_counts, lake, QUALITY_COUNTS, trigger_seconds)


def start_quarantine(
    ticks: DataFrame, lake: Lakehouse, trigger_seconds: float | None = 10
) -> StreamingQuery:
    """Append invalid ticks to the quarantine table with their rejection reason."""
    ticks_with_reason = ticks.withColumns(
        {"reason": rejection_reason(), "received_date": utc_date("received_at")}
    )
    rejected = ticks_with_reason.where(F.col("reason").isNotNull())
    return append_stream(rejected, lake, QUARANTINED_TICKS, trigger_seconds)


def run_quality_monitor(
    ticks: DataFrame,
    instruments: DataFrame,
    lake: Lakehouse,
    trigger_seconds: float | None = 10,
) -> None:
    """Run the quality count and quarantine queries concurrently."""
    run_streams(
        [
            partial(start_quality_counts, ticks, instruments, lake, trigger_seconds),
            partial(start_quarantine, ticks, lake, trigger_seconds),
        ]
    )
