"""Conversions between log messages, bronze rows and typed ticks, shared by batch and streaming."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions.clock import utc_date
from ticklake.functions.columns import evaluate_once
from ticklake.functions.tick_json import encode_tick, is_missing_event_time, parse_tick
from ticklake.functions.validity import rejection_reason
from ticklake.operators.frames import join_null_safe
from ticklake.operators.ticks import (
    TICK_DETAIL_COLUMNS,
    TICK_KEY,
    group_by_trade,
    filter_valid_ticks,
    with_silver_columns,
)

LOG_POSITION = ["msg_partition", "msg_offset"]
ARRIVAL_ORDER = ["msg_time", *LOG_POSITION]

# Column names for a message's original position and time after it is replayed into another log.
ORIGIN_COLUMNS = {
    name: name.replace("msg", "origin") for name in [*LOG_POSITION, "msg_time"]
}

DEFAULT_SHARDS = 6
_MAX_SHARDS = 2**16


def to_messages(ticks: DataFrame) -> DataFrame:
    """Serialize ticks to binary `msg_key` (the symbol) and `msg_value` (the JSON payload)."""
    return ticks.select(
        F.col("symbol").cast("binary").alias("msg_key"),
        encode_tick().cast("binary").alias("msg_value"),
    )


def shard_by_key(bronze: DataFrame, num_shards: int) -> DataFrame:
    """Deduplicate stored messages and assign a `shard` by key hash, leaving the bytes unchanged.

    Messages with a null key are distributed across all shards by log position.
    """
    key = F.col("msg_key").cast("binary")
    value = F.col("payload").cast("binary")
    shard_hash = F.when(key.isNull(), F.hash(*LOG_POSITION)).otherwise(F.hash(key))
    messages = bronze.select(
        *ARRIVAL_ORDER, key.alias("msg_key"), value.alias("msg_value")
    )
    return messages.distinct().withColumn(
        "shard", F.pmod(shard_hash, F.lit(num_shards))
    )


def to_bronze(messages: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Convert messages to bronze rows, deriving `ingest_date` from `ingest_time` (default: now)."""
    ingest_time = F.current_timestamp() if ingest_time is None else ingest_time
    return messages.withColumns(
        {
            "msg_key": F.col("msg_key").cast("string"),
            "payload": F.col("msg_value").cast("string"),
            "ingest_date": utc_date(ingest_time).cast("string"),
        }
    ).select(*schemas.BRONZE_MESSAGE.names)


def decode_ticks(bronze: DataFrame) -> DataFrame:
    """Add the nine tick columns and a `readable` flag, true if the payload is a JSON object."""
    parsed = bronze.withColumn("_tick", _parsed_payload())
    return parsed.select(
        *bronze.columns, "_tick.*", F.col("_tick").isNotNull().alias("readable")
    )


def find_untimed_ticks(bronze: DataFrame) -> DataFrame:
    """Return valid ticks with no event time, decoding only payloads that pass a cheap prefilter."""
    # A plain filter would be pushed down to the scan, ahead of the shuffle that parallelizes it.
    flagged = bronze.withColumn(
        "_untimed", evaluate_once(is_missing_event_time(F.col("payload")))
    )
    decoded = decode_ticks(flagged.where("_untimed").drop("_untimed"))
    return filter_valid_ticks(decoded).where(F.col("event_time").isNull())


def to_received_ticks(bronze: DataFrame) -> DataFrame:
    """Convert bronze rows to the typed, uncleaned ticks used by the analytics and live jobs.

    `tick_id` is derived from the log position, so it is stable across replays.
    """
    tick_id = F.col("msg_offset") * _MAX_SHARDS + F.col("msg_partition")
    ticks = decode_ticks(bronze).withColumns(
        {"tick_id": tick_id, "received_at": F.col("msg_time")}
    )
    return ticks.select(*schemas.RECEIVED_TICK.names)


def first_arrival_aggregate(*priority_columns: str) -> Column:
    """Build an aggregate that selects the log position and details of a trade's first message.

    Any `priority_columns` take precedence over arrival order.
    """
    return F.min(F.struct(*priority_columns, *ARRIVAL_ORDER, *TICK_DETAIL_COLUMNS))


def deduplicate_by_arrival(ticks: DataFrame) -> DataFrame:
    """Deduplicate decoded messages, keeping the first to arrive for each trade."""
    return (
        group_by_trade(ticks)
        .agg(first_arrival_aggregate().alias("first"))
        .select(*TICK_KEY, "first.*")
    )


def replay_ticks(bronze: DataFrame) -> DataFrame:
    """Rebuild silver ticks from stored payloads, each with the log position of its first message."""
    ticks = with_silver_columns(
        deduplicate_by_arrival(filter_valid_ticks(decode_ticks(bronze)))
    )
    return ticks.select(*schemas.SILVER_TICK.names, *LOG_POSITION)


def find_missing_ticks(replayed: DataFrame, silver: DataFrame) -> DataFrame:
    """Return trades missing from silver, such as late arrivals recovered by `replay_ticks`."""
    return join_null_safe(replayed, silver.select(*TICK_KEY), TICK_KEY, "anti")


def find_rejected_messages(bronze: DataFrame) -> DataFrame:
    """Return the distinct messages rejected from silver, each with its first matching reason."""
    reason = F.when(F.col("readable"), rejection_reason()).otherwise("bad_payload")
    return (
        decode_ticks(bronze)
        .select(*LOG_POSITION, "msg_time", "payload", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


@cache
def _parsed_payload() -> Column:
    """Return the payload parsing expression, cached to save each stream half a second building it."""
    return evaluate_once(parse_tick(F.col("payload")))
