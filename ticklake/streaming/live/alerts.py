"""Streaming price alerts. Levels are kept in a table so a hot symbol can be split across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.analytics.alerts import extract_alerts, track_levels
from ticklake.operators.frames import cached
from ticklake.operators.ticks import SYMBOL_DAY_KEY, TRADE_ORDER, with_event_date
from ticklake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.streaming.live.shared import select_new_trades
from ticklake.streaming.runner import UPDATE, make_append_handler, for_each_batch

PRICE_ALERTS = TableSpec(
    "price_alerts",
    "live/price_alerts",
    schema(
        tick_id=LONG,
        symbol=STRING,
        event_time=TIMESTAMP,
        ltp=DOUBLE,
        previous_level=DOUBLE,
        direction=STRING,
        event_date=DATE,
    ),
    "event_date",
)

PRICE_LEVELS = TableSpec(
    "price_levels",
    "live/price_levels",
    schema(symbol=STRING, level=DOUBLE, event_date=DATE),
    "event_date",
)


def start_price_alerts(
    ticks: DataFrame,
    lake: Lakehouse,
    trigger_seconds: float | None = 5,
    threshold_pct: float = 1,
    watermark_delay: str = "30 seconds",
) -> StreamingQuery:
    """Append an alert when a price moves `threshold_pct` from its symbol's level for the day.

    Each trade within `watermark_delay` is evaluated once, in the batch it arrives in, against the
    current reference level. Later trades are dropped and reported as `late_rows` in query progress.
    """
    append_alerts = make_append_handler(lake, PRICE_ALERTS)
    levels_table = lake.versioned(PRICE_LEVELS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as trades:
            # count() consumes the whole batch, which deduplication needs to commit its state.
            if trades.count() == 0:
                return
            with cached(
                track_levels(
                    trades, levels_table.read_partitions_of(trades), threshold_pct
                )
            ) as level_updates:
                append_alerts(extract_alerts(level_updates), batch_id)
                # Write levels last: until they are committed, a replay produces the same alerts.
                latest_level = F.max_by("level", F.struct(*TRADE_ORDER)).alias("level")
                levels_table.upsert(
                    level_updates.groupBy(*SYMBOL_DAY_KEY).agg(latest_level),
                    SYMBOL_DAY_KEY,
                    batch_id,
                )

    trades = with_event_date(select_new_trades(ticks, watermark_delay))
    return for_each_batch(
        trades, process_batch, lake, PRICE_ALERTS, trigger_seconds, UPDATE
    )
