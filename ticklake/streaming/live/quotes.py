"""A snapshot of each symbol's latest price and quote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.ticks import TRADE_ORDER, filter_timestamped_ticks
from ticklake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.streaming.runner import for_each_batch

LATEST_QUOTES = TableSpec(
    "latest_quotes",
    "live/latest_quotes",
    schema(
        symbol=STRING,
        tick_id=LONG,
        exchange=STRING,
        ltp=DOUBLE,
        bid=DOUBLE,
        ask=DOUBLE,
        volume=LONG,
        event_time=TIMESTAMP,
    ),
)


def start_latest_quotes(
    ticks: DataFrame, lake: Lakehouse, trigger_seconds: float | None = 5
) -> StreamingQuery:
    """Upsert the latest quote per symbol. A late tick never overwrites a newer stored quote."""
    snapshot = lake.versioned(LATEST_QUOTES)
    columns = LATEST_QUOTES.schema.names

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        latest = F.max_by(F.struct(*columns), F.struct(*TRADE_ORDER)).alias("latest")
        quotes = batch_df.unionByName(snapshot.read()).groupBy("symbol").agg(latest)
        snapshot.replace(quotes.select("latest.*"), batch_id)

    quotes = filter_timestamped_ticks(ticks).select(*columns)
    return for_each_batch(quotes, upsert, lake, LATEST_QUOTES, trigger_seconds)
