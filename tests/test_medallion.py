"""Tests for the medallion ingestion streams across batches, shutdowns, restarts and failures."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.rows import (
    at,
    create_bronze_df,
    write_stream_file,
    make_message,
    make_messages,
    make_tick,
    create_ticks_df,
    values,
)
from tests.streams import delete_last_commit
from ticklake.operators.frames import create_small_df
from ticklake.operators.messages import to_messages
from ticklake.plans.batch import OK, run_batch
from ticklake.plans.marts import build_models
from ticklake.schemas import MESSAGE
from ticklake.session import settings
from ticklake.sources.message_log import EARLIEST, FolderLog, KafkaLog
from ticklake.storage.lakehouse import BRONZE, GOLD, LAYERS, SILVER
from ticklake.storage.layers import register_layers
from ticklake.streaming import medallion, state
from ticklake.streaming.progress import PROGRESS, ProgressRecorder, summarize_progress
from ticklake.streaming.runner import AVAILABLE_NOW, run_streams


@pytest.fixture
def log(tmp_path) -> FolderLog:
    return FolderLog(str(tmp_path / "log"), start=EARLIEST)


def publish_ticks(log: FolderLog, *ticks: dict) -> None:
    write_stream_file(Path(log.path), make_messages(*ticks), MESSAGE)


def test_restart_restores_dedup_and_candle_state_and_drops_late_ticks(lake, log):
    recorder = ProgressRecorder(lake, replay=True)
    publish_ticks(log, make_tick(1, 0), make_tick(2, 130, 101.0), make_tick(3, None))
    medallion.run_medallion(log, lake, medallion.AVAILABLE_NOW_TRIGGERS, recorder)
    assert values(lake.read(GOLD), "window_start") == [at(0)]

    late_tick = make_tick(4, 10, 1.0)
    duplicate = make_tick(5, 130, 101.0)
    null_time_duplicate = make_tick(6, None)
    publish_ticks(
        log,
        late_tick,
        duplicate,
        null_time_duplicate,
        make_tick(7, 125, 102.0),
        make_tick(8, 240),
    )
    medallion.run_medallion(log, lake, medallion.AVAILABLE_NOW_TRIGGERS, recorder)

    assert values(lake.read(BRONZE), "msg_offset") == list(range(1, 9))
    assert values(lake.read(SILVER), "event_time") == [
        None,
        at(0),
        at(125),
        at(130),
        at(240),
    ]
    assert values(lake.read(GOLD), "window_start", "open", "close", "tick_count") == [
        (at(0), 100.0, 100.0, 1),
        (at(120), 102.0, 101.0, 2),
    ]
    progress_df = summarize_progress(lake.read(PROGRESS))
    assert values(progress_df, "table_name", "input_rows", "late_rows") == [
        (BRONZE.name, 8, 0),
        (GOLD.name, 8, 1),
        (SILVER.name, 8, 1),
    ]
    for layer in progress_df.collect():
        assert 0 < layer.max_delay_seconds < 600 and not layer.meets_target
        assert 8 / 600 < layer.events_per_second <= 8 / layer.longest_batch_seconds


def test_null_event_time_trades_are_deduplicated_without_growing_state(lake, log):
    for base_id in (0, 10, 20):
        new_tick = make_tick(base_id, None, volume=base_id)
        duplicate = make_tick(base_id + 1, None, volume=None)
        publish_ticks(
            log, new_tick, new_tick, duplicate, make_tick(base_id + 2, 100, volume=1)
        )
        query = medallion.start_silver(log, lake, AVAILABLE_NOW)
        query.awaitTermination()
        assert [
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        ] == [1]
    assert values(lake.read(SILVER), "volume") == [None, 0, 1, 10, 20]


def test_deduplication_keeps_first_arrival_regardless_of_row_order(lake, log):
    duplicates = [make_tick(8, 0, exchange="XXX"), make_tick(9, None, exchange="XXX")]
    publish_ticks(
        log, *duplicates, make_tick(1, 0), make_tick(2, None), make_tick(3, 120)
    )
    medallion.run_medallion(log, lake, medallion.AVAILABLE_NOW_TRIGGERS)
    assert [step.status for step in run_batch(lake, F.lit(at(120)))] == [OK] * 5


def test_gold_drops_late_tick_even_if_window_is_still_open(lake, log):
    for batch in (
        [make_tick(1, 90)],
        [make_tick(2, 30), make_tick(3, 30.001), make_tick(4, 120)],
    ):
        publish_ticks(log, *batch)
        medallion.start_gold(log, lake, AVAILABLE_NOW).awaitTermination()
    assert values(lake.read(GOLD), "window_start", "tick_count") == [(at(0), 1)]


def test_delay_is_measured_from_message_timestamp(lake, log):
    msg_time = datetime.now(UTC) - timedelta(seconds=1000)
    write_stream_file(
        Path(log.path), [make_message(1, make_tick(1, 0), msg_time=msg_time)], MESSAGE
    )
    run_streams(
        [partial(medallion.start_bronze, log, lake, AVAILABLE_NOW)],
        ProgressRecorder(lake),
    )
    (delay,) = values(lake.read(PROGRESS), "delay_seconds")
    assert 1000 < delay < (datetime.now(UTC) - msg_time).total_seconds()


def test_crash_before_commit_does_not_duplicate_rows(lake, log):
    publish_ticks(log, make_tick(1, 0), make_tick(2, 120))
    medallion.run_medallion(log, lake, medallion.AVAILABLE_NOW_TRIGGERS)
    for layer in LAYERS:
        delete_last_commit(lake, layer)
    medallion.run_medallion(log, lake, medallion.AVAILABLE_NOW_TRIGGERS)
    assert [lake.read(layer).count() for layer in LAYERS] == [2, 2, 1]


def test_failure_in_one_layer_stops_all_streams(spark, lake, log, monkeypatch):
    original_gold_stream = medallion.gold_stream

    def failing_gold_stream(df, lake):
        return original_gold_stream(
            df.where(F.raise_error(F.concat("topic", F.lit(" broke"))).isNull()), lake
        )

    monkeypatch.setattr(medallion, "gold_stream", failing_gold_stream)
    publish_ticks(log, make_tick(1, 0))
    with pytest.raises(StreamingQueryException, match="market.ticks broke"):
        medallion.run_medallion(log, lake, medallion.Triggers(0.2, 0.2, 0.2))
    assert not spark.streams.active


def test_consumer_skips_backlog_on_first_start_then_resumes_from_checkpoint(
    lake, tmp_path
):
    log = FolderLog(str(tmp_path / "log"))
    for offset in range(3):
        publish_ticks(log, make_tick(offset, offset))
        medallion.start_silver(log, lake, AVAILABLE_NOW).awaitTermination()
    assert values(lake.read(SILVER), "event_time") == [at(1), at(2)]


def test_max_files_per_batch_splits_backlog_into_batches(lake, tmp_path):
    log = FolderLog(str(tmp_path / "log"), start=EARLIEST, max_files_per_batch=2)
    for offset in range(5):
        publish_ticks(log, make_tick(offset, offset))
    query = medallion.start_bronze(log, lake, AVAILABLE_NOW)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 1]
    assert values(lake.read(BRONZE), "msg_offset") == list(range(5))


def test_running_stream_picks_up_new_messages(lake, log):
    publish_ticks(log, make_tick(1, 0))
    query = medallion.start_bronze(log, lake, trigger_seconds=0.2)
    try:
        query.processAllAvailable()
        publish_ticks(log, make_tick(2, 1))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(lake.read(BRONZE), "msg_offset") == [1, 2]


def test_deduplication_handles_many_duplicates_and_restart_with_new_config(
    spark, lake, log
):
    log = replace(log, min_tasks=8)
    publish_ticks(
        log,
        *(make_tick(offset, 100) for offset in range(200)),
        make_tick(200, 0),
        make_tick(201, None),
    )
    with settings(
        spark, state.ROCKSDB_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        medallion.start_silver(log, lake, AVAILABLE_NOW).awaitTermination()
    publish_ticks(
        log,
        make_tick(202, 100),
        make_tick(203, 70),
        make_tick(204, 71),
        make_tick(205, None),
    )
    query = medallion.start_silver(log, lake, AVAILABLE_NOW)
    query.awaitTermination()
    (operator,) = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in operator.customMetrics)
    assert values(lake.read(SILVER), "event_time") == [None, at(0), at(71), at(100)]


def test_output_file_count_does_not_depend_on_task_count(lake, log):
    publish_ticks(log, *(make_tick(offset, 30 * offset) for offset in range(100)))
    medallion.run_medallion(
        replace(log, min_tasks=8), lake, medallion.AVAILABLE_NOW_TRIGGERS
    )
    assert [len(lake.read(layer).inputFiles()) for layer in LAYERS] == [1, 1, 1]


def test_pipeline_from_messages_to_marts_is_idempotent(spark, lake, log):
    def run_pipeline() -> list[list]:
        medallion.run_medallion(log, lake, medallion.AVAILABLE_NOW_TRIGGERS)
        tables = [*map(spark.table, register_layers(lake)), *build_models(lake)]
        return [values(table, *table.columns) for table in tables]

    publish_ticks(
        log, make_tick(1, 0), make_tick(2, 1, 101.0, sector=None), make_tick(3, 120)
    )
    first_result = run_pipeline()
    assert [len(rows) for rows in first_result] == [3, 3, 2, 2, 2, 2]
    assert run_pipeline() == first_result


def test_offsets_stay_contiguous_per_partition_across_publishes(spark, log):
    messages_df = to_messages(
        create_ticks_df(spark, (make_tick(i, i) for i in range(40)))
    )
    log.publish(messages_df)
    log.publish(messages_df)
    partitions = (
        log.read(spark)
        .groupBy("msg_partition")
        .agg(F.collect_list("msg_offset"))
        .collect()
    )
    assert sum(len(offsets) for _, offsets in partitions) == 80
    assert all(
        sorted(offsets) == list(range(len(offsets))) for _, offsets in partitions
    )


def test_kafka_records_are_mapped_to_message_schema(spark):
    message = make_message(7, make_tick(1, 0))
    kafka_columns = ["offset", "partition", "topic", "key", "value", "timestamp"]
    kafka_df = create_small_df(spark, [message], MESSAGE).toDF(*kafka_columns)
    mock_spark = MagicMock()
    mock_load = mock_spark.readStream.load
    mock_load.return_value = kafka_df.withColumn("timestampType", F.lit(0))

    # Placeholder broker address; no connection is made.
    messages_df = KafkaLog("broker.invalid:9092", min_tasks=64).stream(mock_spark)

    assert messages_df.toArrow().to_pylist() == [message]
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "market.ticks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 200_000,
        "minPartitions": 64,
    }
    KafkaLog("broker.invalid:9092").stream_from(mock_spark, [7, 0])
    assert (
        mock_load.call_args.kwargs["startingOffsets"]
        == '{"market.ticks": {"0": 7, "1": -2}}'
    )


def test_kafka_replay_preserves_order_and_sets_origin_offset_header(spark, monkeypatch):
    sent_records = []

    def fake_send(_, df, *columns):
        sent_records.extend(df.select(*columns).collect())

    monkeypatch.setattr(KafkaLog, "_send", fake_send)
    bronze_df = create_bronze_df(
        spark, [make_message(offset, "text") for offset in (3, 1, 2, 1)]
    )
    # Placeholder broker address; no connection is made.
    KafkaLog("broker.invalid:9092").publish_in_order(bronze_df)
    assert len({record.partition for record in sent_records}) == 1
    assert [dict(record.headers)["origin_offset"] for record in sent_records] == [
        b"1",
        b"2",
        b"3",
    ]


def test_invalid_start_position_raises_value_error():
    with pytest.raises(ValueError, match="start must be"):
        FolderLog("anywhere", start="middle")
