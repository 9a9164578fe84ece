"""Turnover per minute and sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import utc_date
from ticklake.functions.prices import trade_value
from ticklake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.streaming.live.shared import select_finalized_trades
from ticklake.streaming.runner import append_stream

SECTOR_TURNOVER = TableSpec(
    "sector_turnover",
    "live/sector_turnover",
    schema(
        window_start=TIMESTAMP,
        sector=STRING,
        ticks=LONG,
        turnover=DOUBLE,
        event_date=DATE,
    ),
    "event_date",
)


def start_sector_turnover(
    ticks: DataFrame,
    instruments: DataFrame,
    lake: Lakehouse,
    trigger_seconds: float | None = 10,
) -> StreamingQuery:
    """Append turnover per sector for each finalized minute, looking up sectors in `instruments`."""
    turnover = (
        select_finalized_trades(ticks)
        .join(instruments.select("symbol", "sector"), "symbol", "left")
        .groupBy(F.window("event_time", "1 minute"), "sector")
        .agg(F.count("*").alias("ticks"), F.sum(trade_value()).alias("turnover"))
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "event_date": utc_date("window.start"),
            }
        )
    )
    return append_stream(turnover, lake, SECTOR_TURNOVER, trigger_seconds)
