"""Detect trading bursts by grouping each symbol's ticks into session windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import utc_date
from ticklake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from ticklake.session import settings
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.streaming.live.shared import select_finalized_trades
from ticklake.streaming.runner import append_stream

BURSTS = TableSpec(
    "trading_bursts",
    "live/trading_bursts",
    schema(
        symbol=STRING,
        first_time=TIMESTAMP,
        last_time=TIMESTAMP,
        ticks=LONG,
        volume=LONG,
        high=DOUBLE,
        low=DOUBLE,
        event_date=DATE,
    ),
    "event_date",
)

_MERGE_SESSIONS_EARLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_trading_bursts(
    ticks: DataFrame,
    lake: Lakehouse,
    trigger_seconds: float | None = 10,
    gap_duration: str = "30 seconds",
) -> StreamingQuery:
    """Append each symbol's trading bursts once inactivity longer than `gap_duration` ends them."""
    bursts = (
        select_finalized_trades(ticks)
        .groupBy(F.session_window("event_time", gap_duration), "symbol")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("ticks"),
            F.sum("volume").alias("volume"),
            F.max("ltp").alias("high"),
            F.min("ltp").alias("low"),
        )
        .withColumn("event_date", utc_date("first_time"))
    )
    # Merge sessions before the shuffle so a hot symbol's task receives sessions, not raw ticks.
    with settings(lake.spark, {_MERGE_SESSIONS_EARLY: "true"}):
        return append_stream(bursts, lake, BURSTS, trigger_seconds)
