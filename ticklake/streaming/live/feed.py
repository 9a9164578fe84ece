"""Stream-stream join that detects trades whose price deviates from the external price feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, period_number
from ticklake.functions.prices import relative_change, differs_by_more_than
from ticklake.operators.instruments import filter_valid_closes
from ticklake.operators.ticks import filter_timestamped_ticks, with_event_date
from ticklake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from ticklake.session import settings
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.streaming.packs import PACK_ROWS, pack_rows
from ticklake.streaming.runner import append_stream
from ticklake.streaming.state import (
    drop_duplicates_salted,
    get_or_init_checkpoint_value,
    get_large_state_settings,
    get_salt_count,
)

HOLD = "30 minutes"

# Approximate number of listed symbols per group. Bounds the array search for a symbol's closes.
SYMBOLS_PER_GROUP = PACK_ROWS

_TRADE_COLUMNS = ("tick_id", "event_time", "ltp")
_BAR_COLUMNS = ("bar_time", "fetched_at", "feed_close")

FEED_DEVIATIONS = TableSpec(
    "feed_deviations",
    "live/feed_deviations",
    schema(
        tick_id=LONG,
        symbol=STRING,
        event_time=TIMESTAMP,
        ltp=DOUBLE,
        bar_time=TIMESTAMP,
        fetched_at=TIMESTAMP,
        feed_close=DOUBLE,
        deviation_pct=DOUBLE,
        event_date=DATE,
    ),
    "event_date",
)


def start_feed_deviations(
    ticks: DataFrame,
    feed: DataFrame,
    instruments: DataFrame,
    lake: Lakehouse,
    trigger_seconds: float | None = 10,
    hold: str = HOLD,
    threshold_pct: float = 2,
) -> StreamingQuery:
    """Append each pair of tick and same-minute feed close that differ by more than `threshold_pct`.

    `hold` is the watermark delay on both sides of the join. Spark stores every row of a batch
    before evicting any, so an entire backlog passes through the state store. State is therefore
    kept on disk, unless the session configures a provider, and rows are packed into arrays by
    symbol group and minute. A pack's latest timestamp determines when it is late or evicted.

    Each (group, minute) key is salted across several tasks, with its closes replicated to each.
    The state depends on the group and salt counts, so both are preserved across restarts.
    """
    num_salts = get_or_init_checkpoint_value(
        lake, FEED_DEVIATIONS, "salts", get_salt_count(lake.spark)
    )
    num_groups = get_or_init_checkpoint_value(
        lake, FEED_DEVIATIONS, "groups", instruments.count() // SYMBOLS_PER_GROUP + 1
    )
    join_conditions = [
        F.col("group") == F.col("bar_group"),
        F.col("minute") == F.col("bar_minute"),
        F.col("salt") == F.col("bar_salt"),
        # Always true for packs of the same minute. Spark needs the time range to evict state.
        F.expr("last_trade > last_bar - INTERVAL 1 MINUTE"),
        F.expr("last_trade < last_bar + INTERVAL 2 MINUTES"),
    ]
    packed_bars = _pack_bars(feed, instruments, hold, num_groups, num_salts)
    flagged = (
        _unpack_joined_rows(
            _pack_trades(ticks, hold, num_groups, num_salts).join(
                packed_bars, join_conditions
            )
        )
        .where("event_time >= bar_time AND event_time < bar_time + INTERVAL 1 MINUTE")
        .where(differs_by_more_than(threshold_pct, "feed_close", "ltp"))
        .withColumn("deviation_pct", relative_change("feed_close", "ltp"))
    )
    # Deduplicate after filtering, so that only the few flagged ticks are stored in state twice.
    dedup_keys = [
        "window",
        "tick_id",
        "event_time",
        "bar_time",
        "fetched_at",
        "feed_close",
    ]
    deviations = with_event_date(drop_duplicates_salted(flagged, dedup_keys, num_salts))
    with settings(lake.spark, get_large_state_settings(lake.spark)):
        return append_stream(deviations, lake, FEED_DEVIATIONS, trigger_seconds)


def _group(num_groups: int) -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(num_groups))


def _pack_trades(
    ticks: DataFrame, hold: str, num_groups: int, num_salts: int
) -> DataFrame:
    """Pack valid, timestamped ticks by symbol group and minute, and assign each pack a salt."""
    minute = period_number("event_time", MINUTE).alias("minute")
    trades = filter_timestamped_ticks(ticks).select(
        _group(num_groups).alias("group"), minute, "symbol", *_TRADE_COLUMNS
    )
    salt = F.pmod(F.hash("tick_id", F.spark_partition_id()), F.lit(num_salts))
    return (
        pack_rows(trades, ["group", "minute"], "symbol", "event_time", "last_trade")
        .withColumn("salt", salt)
        .withWatermark("last_trade", hold)
    )


def _pack_bars(
    feed: DataFrame, instruments: DataFrame, hold: str, num_groups: int, num_salts: int
) -> DataFrame:
    """Pack the distinct valid closes of listed symbols by group and minute, replicated per salt."""
    # A bar that is not aligned to a minute boundary also overlaps the next minute.
    bar_end = F.timestamp_micros(
        F.unix_micros("bar_time") + MINUTE * MICROS_PER_SECOND - 1
    )
    minutes = F.sequence(
        period_number("bar_time", MINUTE), period_number(bar_end, MINUTE)
    )
    closes = filter_valid_closes(feed).withWatermark("bar_time", hold)
    keys = ["bar_group", "bar_minute"]
    bars = (
        drop_duplicates_salted(closes, feed.columns, num_salts)
        .join(instruments.select("feed_symbol", "symbol"), "feed_symbol")
        .withColumn("bar_group", _group(num_groups))
        .withColumn("bar_minute", F.explode(minutes))
        .withColumnsRenamed({"symbol": "bar_symbol", "close": "feed_close"})
        .select(*keys, "bar_symbol", *_BAR_COLUMNS)
    )
    group_and_hour = ["bar_group", period_number("bar_time", HOUR)]
    packed_bars = pack_rows(
        bars, keys, "bar_symbol", "bar_time", "last_bar", gather_by=group_and_hour
    )
    exploded_salts = F.explode(F.lit(list(range(num_salts))))
    return packed_bars.withColumn("bar_salt", exploded_salts)


def _unpack_joined_rows(joined: DataFrame) -> DataFrame:
    """Explode packs into same-symbol (tick, close) pairs with a watermarked one-minute `window`."""
    trades_by_symbol = F.inline(F.arrays_zip("symbol", *_TRADE_COLUMNS))
    # A symbol with no closes gets position -1, for which `get` returns null.
    symbol_bars = F.arrays_zip(
        *(F.get(name, "position").alias(name) for name in _BAR_COLUMNS)
    )
    return (
        joined.select(
            F.window("last_trade", "1 minute"),
            "symbol",
            *_TRADE_COLUMNS,
            "bar_symbol",
            *_BAR_COLUMNS
        )
        .select("window", "bar_symbol", *_BAR_COLUMNS, trades_by_symbol)
        .withColumn(
            "position", F.array_position("bar_symbol", F.col("symbol")).cast("int") - 1
        )
        .select("window", "symbol", *_TRADE_COLUMNS, F.inline(symbol_bars))
        .select(
            "window", "symbol", *_BAR_COLUMNS, F.inline(F.arrays_zip(*_TRADE_COLUMNS))
        )
    )
