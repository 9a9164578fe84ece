"""Queries that ingest raw messages into the medallion layers and marts, or publish to a log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.clock import utc_date
from ticklake.operators.frames import create_small_df, get_repartition_count, union_all
from ticklake.operators.messages import (
    ORIGIN_COLUMNS,
    decode_ticks,
    to_bronze,
    to_messages,
)
from ticklake.operators.recency import get_max_timestamp
from ticklake.plans import backfill
from ticklake.plans.batch import run_batch
from ticklake.plans.marts import build_models
from ticklake.schemas import INT, LONG, STRING, TICK, schema
from ticklake.sources.inputs import MESSAGES, TICKS
from ticklake.sources.message_log import FolderLog, open_captured_log
from ticklake.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from ticklake.storage.layers import register_layers
from ticklake.storage.scratch import make_scratch_folder
from ticklake.streaming import medallion
from ticklake.streaming.runner import AVAILABLE_NOW


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze stream and return its audit table: every message with its log position.

    Nothing is parsed, filtered or merged, so downstream layers can always be rebuilt from it.
    """
    lake = Lakehouse.scratch(spark)
    medallion.start_bronze(
        open_captured_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(BRONZE)


def stream_silver_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stream and return the typed, validated and deduplicated ticks.

    Malformed payloads and invalid ticks are dropped. Ticks with a null time or volume are kept.
    """
    lake = Lakehouse.scratch(spark)
    medallion.start_silver(
        open_captured_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(SILVER)


def stream_gold_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold stream to the end of the log and return the finalized one-minute candles.

    A candle is finalized once a tick's event time is at least one minute past its window end.
    """
    lake = Lakehouse.scratch(spark)
    medallion.start_gold(
        open_captured_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(GOLD)


def stream_medallion_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming application twice and return row count and volume per layer and day.

    The second run resumes from the three checkpoints and must not process any data.
    """
    lake = Lakehouse.scratch(spark)
    _run_streams_to_end(lake, data_dir)
    _run_streams_to_end(lake, data_dir)
    layers = {
        "bronze": lake.read(BRONZE).select(
            utc_date("msg_time"), F.lit(None).cast("long")
        ),
        "silver": lake.read(SILVER).select("event_date", "volume"),
        "gold": lake.read(GOLD).select("event_date", "volume"),
    }
    combined = union_all(
        df.toDF("data_date", "volume").withColumn("layer", F.lit(layer))
        for layer, df in layers.items()
    )
    return combined.groupBy("layer", "data_date").agg(
        F.count("*").alias("row_count"), F.sum("volume").alias("volume")
    )


def messages_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, register the layers, build the marts and return the stored daily mart.

    This runs the pipeline end to end. Only finalized candles are included.
    """
    lake = Lakehouse.scratch(spark)
    _run_streams_to_end(lake, data_dir)
    register_layers(lake)
    return build_models(lake).daily


def batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the streamed layers as of the last message and return step results.

    One row per step: register, gate, models, tests, compact. See `plans.batch.Step` for the
    meaning of `amount`.
    """
    lake = Lakehouse.scratch(spark)
    _run_streams_to_end(lake, data_dir)
    now = get_max_timestamp(MESSAGES.read(spark, data_dir), "msg_time")
    steps = run_batch(lake, now)
    rows = (
        {
            "step_no": step_no,
            "step_name": step.name,
            "status": step.status,
            "amount": step.amount,
        }
        for step_no, step in enumerate(steps, start=1)
    )
    result_schema = schema(step_no=INT, step_name=STRING, status=STRING, amount=LONG)
    return create_small_df(spark, rows, result_schema)


def bronze_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver in batch from raw payloads, with lineage from each tick to its message.

    A replay has no watermark, so it also recovers the late ticks that the stream dropped.
    """
    bronze = to_bronze(open_captured_log(spark, data_dir).read(spark))
    return backfill.replay_bronze(Lakehouse.scratch(spark), bronze)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages rejected from silver and return them with their rejection reasons.

    Lateness and duplication are not rejection reasons: every message is either quarantined or a
    valid tick.
    """
    bronze = to_bronze(open_captured_log(spark, data_dir).read(spark))
    return backfill.quarantine_messages(Lakehouse.scratch(spark), bronze)


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each tick as a keyed JSON message and read it back from the log.

    The decoded fields match the published ones, including timestamps to microsecond precision.
    """
    ticks = TICKS.read(spark, data_dir)
    log = FolderLog(
        make_scratch_folder(spark, "log"), min_tasks=get_repartition_count(ticks)
    )
    log.publish(to_messages(ticks))
    decoded = decode_ticks(to_bronze(log.read(spark)))
    return decoded.select("topic", "msg_key", "payload", *TICK.names)


def bronze_to_ordered_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze into a new six-partition log and read it back with old and new positions.

    Messages with the same key go to the same partition, in their original arrival order.
    """
    log = FolderLog(make_scratch_folder(spark, "log"))
    log.publish_in_order(to_bronze(MESSAGES.read(spark, data_dir)))
    return log.read_with_origin(spark).select(
        *(F.col(origin_col).alias(name) for name, origin_col in ORIGIN_COLUMNS.items()),
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string").alias("payload"),
        F.col("msg_partition").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"),
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily delivery into silver in order, rerun the last one and return the table.

    The merge is insert-only, and late trades go into their event date's partition. `load_date`
    identifies the delivery that inserted the row.
    """
    lake = Lakehouse.scratch(spark)
    ticks = TICKS.read(spark, data_dir)
    delivery_dates = backfill.list_delivery_dates(ticks)
    for delivery_date in delivery_dates + delivery_dates[-1:]:
        backfill.merge_delivery(lake, ticks, delivery_date)
    return lake.versioned(backfill.MERGED_SILVER).read()


def _run_streams_to_end(lake: Lakehouse, data_dir: str) -> None:
    """Run the bronze, silver and gold streams until they reach the end of the log."""
    medallion.run_medallion(
        open_captured_log(lake.spark, data_dir), lake, medallion.AVAILABLE_NOW_TRIGGERS
    )
