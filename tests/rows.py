"""Factories for small test inputs, with valid defaults for any field a test does not set."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklake import schemas
from ticklake.operators.frames import create_small_df
from ticklake.operators.messages import to_bronze

START = datetime(2025, 6, 12, 4, 0, tzinfo=UTC)
DAY = 86_400


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after `START`, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_tick(
    tick_id: int, seconds: float | None, ltp: float | None = 100.0, **fields
) -> dict:
    return {
        "tick_id": tick_id,
        "symbol": "AAA",
        "exchange": "NSE",
        "sector": "Energy",
        "ltp": ltp,
        "bid": 99.95,
        "ask": 100.05,
        "volume": 10,
        "side": "BUY",
        "event_time": at(seconds),
        "received_at": at(seconds or 0),
        **fields,
    }


def payload(tick: dict) -> str:
    return json.dumps(
        {name: tick[name] for name in schemas.TICK.names}, default=datetime.isoformat
    )


def make_message(offset: int, body: dict | str | None, **fields) -> dict:
    """Build a message whose payload is a tick from `make_tick` or raw text."""
    text = payload(body) if isinstance(body, dict) else body
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "market.ticks",
        "msg_key": b"AAA",
        "msg_value": None if text is None else text.encode(),
        "msg_time": at(offset),
        **fields,
    }


def make_messages(*ticks: dict) -> list[dict]:
    return [make_message(tick["tick_id"], tick) for tick in ticks]


def candle(minute: int, opened: float = 100.0, closed: float = 100.0, **fields) -> dict:
    return {
        "window_start": at(60 * minute),
        "window_end": at(60 * minute + 60),
        "symbol": "AAA",
        "exchange": "NSE",
        "sector": "Energy",
        "open": opened,
        "high": max(opened, closed),
        "low": min(opened, closed),
        "close": closed,
        "volume": 100,
        "turnover": 100 * closed,
        "tick_count": 5,
        "avg_spread": 0.1,
        "event_date": at(60 * minute).date(),
        **fields,
    }


def instrument(symbol: str, exchange: str = "NSE", sector: str = "Energy") -> dict:
    return {
        "symbol": symbol,
        "feed_symbol": f"{symbol}.X",
        "exchange": exchange,
        "sector": sector,
    }


def feed_close(
    minute: int, close: float | None, symbol: str = "AAA", fetched: float = 0
) -> dict:
    return {
        "feed_symbol": f"{symbol}.X",
        "bar_time": at(60 * minute),
        "close": close,
        "fetched_at": at(DAY + fetched),
    }


def create_ticks_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, rows, schemas.RECEIVED_TICK)


def create_candles_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, rows, schemas.CANDLE)


def create_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return to_bronze(create_small_df(spark, rows, schemas.MESSAGE))


def create_instruments_df(spark: SparkSession, *symbols: str) -> DataFrame:
    return create_small_df(spark, map(instrument, symbols), schemas.INSTRUMENT)


def write_table(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_stream_file(
    source_dir: Path, rows: Iterable[dict], schema: StructType
) -> None:
    """Atomically add a Parquet file to a stream's source directory."""
    filename = f"{uuid.uuid4().hex}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    write_table(source_dir / f".{filename}", rows, schema)
    (source_dir / f".{filename}").rename(source_dir / filename)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or several columns as sorted tuples."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))
