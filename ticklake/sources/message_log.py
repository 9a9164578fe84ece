"""The raw tick message log, backed by a Kafka topic or a directory of Parquet files.

Both backends return `schemas.MESSAGE` rows, so jobs can use them interchangeably.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ticklake import schemas
from ticklake.operators.frames import get_repartition_count
from ticklake.operators.messages import (
    ARRIVAL_ORDER,
    ORIGIN_COLUMNS,
    DEFAULT_SHARDS,
    shard_by_key,
)
from ticklake.operators.running import with_running_measures, total
from ticklake.sources.inputs import MESSAGES, stream_parquet
from ticklake.storage import files
from ticklake.storage.scratch import materialize

TOPIC = "market.ticks"

EARLIEST = "earliest"
LATEST = "latest"

_SERVERS = "kafka.bootstrap.servers"

# Sentinel for a partition's earliest offset in `startingOffsets`.
_KAFKA_EARLIEST = -2

_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_time",
}

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def _validate_start_position(start: str) -> None:
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}")


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic. Requires `spark-sql-kafka` on the classpath.

    `start` is the start position for a stream without a checkpoint. `min_tasks` splits the topic's
    partitions into at least that many offset ranges, so a hot partition is read by several tasks.
    """

    bootstrap_servers: str
    topic: str = TOPIC
    start: str = LATEST
    max_messages_per_batch: int = 200_000
    min_tasks: int | None = None

    def __post_init__(self):
        _validate_start_position(self.start)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the configured start position."""
        return self._stream(spark, self.start)

    def stream_from(self, spark: SparkSession, offsets: Sequence[int]) -> DataFrame:
        """Stream messages from the given per-shard offsets, ignoring `start`."""
        positions = {
            shard: offset or _KAFKA_EARLIEST for shard, offset in enumerate(offsets)
        }
        return self._stream(
            spark, json.dumps({self.topic: positions}) if positions else EARLIEST
        )

    def backlog_to_skip(self, spark: SparkSession) -> DataFrame | None:
        """Return None, since the Kafka source handles the start position natively."""
        return None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained in the topic."""
        return self._load(spark.read)

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of `msg_key` and `msg_value` to the topic."""
        self._send(messages)

    def publish_in_order(self, bronze: DataFrame, shards: int = DEFAULT_SHARDS) -> None:
        """Publish messages in arrival order, sharded by key, with `ORIGIN_COLUMNS` as headers.

        Kafka only preserves order among one producer's records, so one task writes each shard.
        """
        origin = [
            F.col(column).cast("string").cast("binary") for column in ORIGIN_COLUMNS
        ]
        headers = F.map_entries(
            F.map_from_arrays(F.lit(list(ORIGIN_COLUMNS.values())), F.array(*origin))
        )
        self._send(
            shard_by_key(bronze, shards)
            .repartitionById(shards, "shard")
            .sortWithinPartitions(*ARRIVAL_ORDER)
            .withColumn("msg_time", F.unix_micros("msg_time")),
            F.col("shard").alias("partition"),
            headers.alias("headers"),
        )

    def _send(self, messages: DataFrame, *extra_columns: Column) -> None:
        key = F.col("msg_key").alias("key")
        value = F.col("msg_value").alias("value")
        options = {"topic": self.topic, _SERVERS: self.bootstrap_servers}
        messages.select(key, value, *extra_columns).write.save(
            format="kafka", **options
        )

    def _stream(self, spark: SparkSession, start: str) -> DataFrame:
        options = {
            "startingOffsets": start,
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
        }
        return self._load(spark.readStream, **options)

    def _load(self, reader: DataFrameReader | DataStreamReader, **options) -> DataFrame:
        options |= {_SERVERS: self.bootstrap_servers, "subscribe": self.topic}
        if self.min_tasks:
            options["minPartitions"] = self.min_tasks
        records = reader.load(format="kafka", **options)
        return records.withColumnsRenamed(_KAFKA_COLUMNS).select(*schemas.MESSAGE.names)


@dataclass(frozen=True)
class FolderLog:
    """A message log backed by a directory of Parquet files.

    `start` is the start position for a stream without a checkpoint. `min_tasks` repartitions the
    messages across that many tasks, which helps when a batch has too few files to decode on all
    cores.
    """

    path: str
    topic: str = TOPIC
    start: str = LATEST
    max_files_per_batch: int | None = None
    min_tasks: int | None = None

    def __post_init__(self):
        _validate_start_position(self.start)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as their files arrive."""
        messages = stream_parquet(
            spark, self.path, schemas.MESSAGE, self.max_files_per_batch
        )
        return self._spread(messages)

    def stream_from(self, spark: SparkSession, offsets: Sequence[int]) -> DataFrame:
        """Stream messages from the given per-shard offsets, ignoring `start`."""
        start_offset = F.get(F.lit(list(offsets)).cast("array<long>"), "msg_partition")
        return self.stream(spark).where(
            ~(F.col("msg_offset") < start_offset).eqNullSafe(True)
        )

    def backlog_to_skip(self, spark: SparkSession) -> DataFrame | None:
        """Return a stream that skips existing files without opening them, if `start` is `LATEST`.

        Spark's file source has no start position. Running this stream once on a new checkpoint
        marks the backlog as consumed.
        """
        if self.start == EARLIEST:
            return None
        messages = stream_parquet(spark, self.path, schemas.MESSAGE)
        return messages.where(F.col("_metadata.file_size") < 0)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory."""
        return self._spread(self._stored(spark))

    def publish(self, messages: DataFrame) -> None:
        """Append rows of `msg_key` and `msg_value`. Each Spark partition maps to one log shard."""
        positions = {
            "msg_partition": F.spark_partition_id(),
            "msg_offset": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
        }
        records = self._after_log_end(messages.withColumns(positions))
        records.select(*schemas.MESSAGE.names).write.parquet(self.path, mode="append")

    def publish_in_order(self, bronze: DataFrame, shards: int = DEFAULT_SHARDS) -> None:
        """Append messages in arrival order, sharded by key, with their `ORIGIN_COLUMNS`.

        Offsets come from a running count, so even a hot key's shard is processed by multiple tasks.
        """
        messages = materialize(shard_by_key(bronze, shards))
        numbered = with_running_measures(
            messages, ["shard"], ARRIVAL_ORDER, {"number": total(F.lit(1))}
        )
        positions = {"msg_partition": F.col("shard"), "msg_offset": F.col("number") - 1}
        records = self._after_log_end(
            numbered.withColumnsRenamed(ORIGIN_COLUMNS).withColumns(positions)
        )
        ordered = records.select(*schemas.REPLAYED_MESSAGE.names).orderBy(*positions)
        ordered.write.parquet(self.path, mode="append")

    def read_with_origin(self, spark: SparkSession) -> DataFrame:
        """Read all messages, including `ORIGIN_COLUMNS` for those written by `publish_in_order`."""
        return spark.read.schema(schemas.REPLAYED_MESSAGE).parquet(self.path)

    def _after_log_end(self, df: DataFrame) -> DataFrame:
        """Set the topic and timestamp, and shift zero-based offsets by each shard's end offset."""
        spark = df.sparkSession
        df = df.withColumns(
            {"topic": F.lit(self.topic), "msg_time": F.current_timestamp()}
        )
        if not files.exists(spark, self.path):
            return df
        by_shard = self._stored(spark).groupBy("msg_partition")
        end_offsets = materialize(
            by_shard.agg((F.max("msg_offset") + 1).alias("log_end"))
        )
        return df.join(end_offsets, "msg_partition", "left").withColumn(
            "msg_offset", F.col("msg_offset") + F.coalesce("log_end", F.lit(0))
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGE).parquet(self.path)

    def _spread(self, messages: DataFrame) -> DataFrame:
        return messages.repartition(self.min_tasks) if self.min_tasks else messages


MessageLog = KafkaLog | FolderLog


def open_captured_log(spark: SparkSession, data_dir: str) -> FolderLog:
    """Open the `tick_messages` input table as a log that starts at the earliest offset."""
    min_tasks = get_repartition_count(MESSAGES.read(spark, data_dir))
    return FolderLog(MESSAGES.path(data_dir), start=EARLIEST, min_tasks=min_tasks)
