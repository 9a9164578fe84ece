"""Test silver, gold and the marts after late-tick recovery and after a rebuild from bronze."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    at,
    create_bronze_df,
    write_stream_file,
    make_message,
    make_messages,
    make_tick,
    values,
)
from ticklake.operators.messages import find_missing_ticks, replay_ticks
from ticklake.plans.marts import DAILY_MART
from ticklake.plans.recovery import rebuild_layers, recover_late_ticks
from ticklake.schemas import MESSAGE
from ticklake.sources.message_log import EARLIEST, FolderLog
from ticklake.storage.lakehouse import BRONZE, GOLD, LAYERS, SILVER, Lakehouse
from ticklake.streaming.medallion import AVAILABLE_NOW_TRIGGERS, run_medallion


@pytest.fixture
def stream(lake, tmp_path):
    """Return a function that appends messages to a shared log and ingests it into all layers."""
    log = FolderLog(str(tmp_path / "log"), start=EARLIEST)

    def ingest_messages(messages: list[dict], into: Lakehouse = lake) -> None:
        write_stream_file(Path(log.path), messages, MESSAGE)
        run_medallion(log, into, AVAILABLE_NOW_TRIGGERS)

    return ingest_messages


def list_data_files(lake: Lakehouse) -> set[str]:
    return {file for layer in LAYERS for file in lake.read(layer).inputFiles()}


def test_late_tick_recovery_updates_marts_and_is_idempotent(spark, lake, stream):
    def read_daily_mart() -> list[tuple]:
        return values(
            spark.table(lake.analytics_name(DAILY_MART.name)), "day_low", "day_ticks"
        )

    stream(make_messages(make_tick(1, 0), make_tick(2, 300)))
    late_tick = make_tick(3, 10, 90.0)
    late_duplicate = make_tick(4, 0)
    late_in_empty_minute = make_tick(5, 70)
    stream(make_messages(late_tick, late_duplicate, late_in_empty_minute))
    missing_df = find_missing_ticks(replay_ticks(lake.read(BRONZE)), lake.read(SILVER))
    assert values(missing_df, "msg_offset") == [3, 5]

    assert recover_late_ticks(lake).failed == ()
    assert read_daily_mart() == [(90.0, 3)]
    files_after_recovery = list_data_files(lake)
    recover_late_ticks(lake, since=at(0).date())
    assert list_data_files(lake) == files_after_recovery and read_daily_mart() == [
        (90.0, 3)
    ]

    stream(make_messages(make_tick(6, -DAY), make_tick(7, 10, 90.0), make_tick(8, 900)))
    recover_late_ticks(lake)
    stream([], into=(reference_lake := Lakehouse.scratch(spark)))
    for layer in (SILVER, GOLD):
        assert_same_rows(
            lake.read(layer).toArrow(), reference_lake.read(layer).toArrow()
        )


def test_new_streams_resume_from_end_of_rebuild(spark, lake, stream):
    initial_messages = make_messages(
        make_tick(1, 0), make_tick(2, None), make_tick(3, 130, 101.0), make_tick(4, 150)
    )
    lake.by_day(BRONZE).append(create_bronze_df(spark, initial_messages), "lost", 0)
    initial_bronze_files = set(lake.read(BRONZE).inputFiles())
    assert rebuild_layers(lake) == rebuild_layers(lake)
    assert [lake.read(layer).count() for layer in LAYERS] == [4, 4, 1]

    earlier_duplicate = make_message(
        5, make_tick(5, 150, exchange="BSE"), msg_time=at(-1)
    )
    late_for_silver = make_tick(7, 120, 99.0)
    late_for_both = make_tick(8, 90)
    new_partition_message = make_message(0, make_tick(0, 170, 102.0), msg_partition=3)
    other_messages = make_messages(make_tick(6, None), late_for_silver, late_for_both)
    stream(
        [*initial_messages, earlier_duplicate, *other_messages, new_partition_message]
    )
    stream(make_messages(make_tick(9, 150), make_tick(10, 240)))

    assert initial_bronze_files < list_data_files(lake)
    assert values(lake.read(BRONZE), "msg_offset") == list(range(11))
    assert values(lake.read(SILVER), "event_time") == list(
        map(at, [None, 0, 130, 150, 170, 240])
    )
    assert values(
        lake.read(GOLD), "window_start", "exchange", "open", "close", "tick_count"
    ) == [
        (at(0), "NSE", 100.0, 100.0, 1),
        (at(120), "NSE", 99.0, 102.0, 4),
    ]
    with pytest.raises(FileExistsError, match="still has a checkpoint"):
        rebuild_layers(lake)
