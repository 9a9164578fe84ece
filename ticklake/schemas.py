"""Explicit schemas for the input tables and the bronze, silver and gold layers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LISTING = schema(symbol=STRING, exchange=STRING, sector=STRING)

TICK = schema(
    LISTING,
    ltp=DOUBLE,
    bid=DOUBLE,
    ask=DOUBLE,
    volume=LONG,
    side=STRING,
    event_time=TIMESTAMP,
)

RECEIVED_TICK = schema(schema(tick_id=LONG), TICK, received_at=TIMESTAMP)

MESSAGE = schema(
    msg_offset=LONG,
    msg_partition=INT,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_time=TIMESTAMP,
)

REPLAYED_MESSAGE = schema(
    MESSAGE, origin_partition=INT, origin_offset=LONG, origin_time=TIMESTAMP
)

BRONZE_MESSAGE = schema(
    msg_key=STRING,
    payload=STRING,
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
    ingest_date=STRING,
)

SILVER_TICK = schema(TICK, spread=DOUBLE, trade_value=DOUBLE, event_date=DATE)

CANDLE = schema(
    schema(window_start=TIMESTAMP, window_end=TIMESTAMP),
    LISTING,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    turnover=DOUBLE,
    tick_count=LONG,
    avg_spread=DOUBLE,
    event_date=DATE,
)

FEED_CLOSE = schema(
    feed_symbol=STRING, bar_time=TIMESTAMP, close=DOUBLE, fetched_at=TIMESTAMP
)

INSTRUMENT = schema(symbol=STRING, feed_symbol=STRING, exchange=STRING, sector=STRING)

FALLBACK_PRICE = schema(symbol=STRING, fallback_price=DOUBLE)
