"""Input tables, stored as `<name>.parquet` files or directories under one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake import schemas


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source rejects a plain file path but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class InputTable:
    """A table that is always read with its declared schema to avoid schema inference."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        return stream_parquet(
            spark, self.path(data_dir), self.schema, max_files_per_batch
        )


TICKS = InputTable("market_ticks", schemas.RECEIVED_TICK)
MESSAGES = InputTable("tick_messages", schemas.MESSAGE)
CANDLES = InputTable("minute_candles", schemas.CANDLE)
FEED_CLOSES = InputTable("feed_closes", schemas.FEED_CLOSE)
INSTRUMENTS = InputTable("instruments", schemas.INSTRUMENT)
FALLBACK_PRICES = InputTable("fallback_prices", schemas.FALLBACK_PRICE)

INPUT_TABLES = (TICKS, MESSAGES, CANDLES, FEED_CLOSES, INSTRUMENTS, FALLBACK_PRICES)
