"""Skew-resistant streaming deduplication, and state settings that persist across restarts.

No query plan here depends on input size. Spark's checkpoint pins the state store provider and
partition count on a query's first run; `get_or_init_checkpoint_value` pins the remaining settings.
"""

import json
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.storage import files
from ticklake.storage.lakehouse import Lakehouse, TableSpec

Value = TypeVar("Value")

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Keep state off-heap, with changelog checkpointing so that each batch uploads only its changes.
ROCKSDB_SETTINGS = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

HEAP_SETTINGS = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
}

# All state stores on an executor share one memory budget, and a join uses one store, not four.
# RocksDB splits that budget into 64 shards. The index and filter blocks of a full SST file must
# each fit in a shard alongside its share of the write buffers, or every lookup reads them from disk.
_LARGE_STATE_SETTINGS = {
    _PROVIDER: ROCKSDB_SETTINGS[_PROVIDER],
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "512",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferCacheRatio": "0.25",
    "spark.sql.streaming.stateStore.rocksdb.blockSizeKB": "16",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Config key and default for the salt count: the number of tasks a single key is spread across.
SALT_COUNT_KEY = "spark.ticklake.streamSalts"
DEFAULT_SALT_COUNT = 4


def get_salt_count(spark: SparkSession) -> int:
    """Return the salt count configured under `SALT_COUNT_KEY`, or the default."""
    return int(spark.conf.get(SALT_COUNT_KEY, str(DEFAULT_SALT_COUNT)))


def get_large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state that may exceed the heap. Session settings take precedence."""
    if spark.conf.get(_PROVIDER, None):
        return {}
    return {
        key: spark.conf.get(key, value) for key, value in _LARGE_STATE_SETTINGS.items()
    }


def get_or_init_checkpoint_value(
    lake: Lakehouse, table: TableSpec, name: str, initial_value: Value
) -> Value:
    """Read `name` from the table's checkpoint, or save and return `initial_value` if absent."""
    path = f"{lake.checkpoint(table)}/layout/{name}.json"
    if files.exists(lake.spark, path):
        return json.loads(files.read_text(lake.spark, path))
    files.write_text(lake.spark, path, json.dumps(initial_value))
    return initial_value


def aggregate_first_seen(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, with `aggregates` computed over the micro-batch where it first appears.

    Partial aggregation combines duplicates before the shuffle. The query must run in update mode,
    and one of the keys must have a watermark, which bounds the state and drops late rows.
    """
    is_first_batch = F.min("_batch_time") == F.max("_batch_time")
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_first_batch.alias("_is_new"), *aggregates)
        .where("_is_new")
        .drop("_is_new")
    )


def drop_duplicates_salted(
    df: DataFrame, keys: Sequence[str], num_salts: int
) -> DataFrame:
    """Deduplicate by `keys` in append mode. A salted first pass spreads hot keys across tasks."""
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )
