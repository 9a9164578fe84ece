"""Tests for live streaming analytics, restarting from the checkpoint between input batches."""

import random
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import DAY, at, feed_close, create_instruments_df, make_tick, values
from tests.streams import FileStreamInput, delete_last_commit
from ticklake.schemas import FEED_CLOSE, RECEIVED_TICK
from ticklake.session import settings
from ticklake.storage.versioned import VersionedTable
from ticklake.streaming.live import (
    activity,
    alerts,
    bursts,
    feed,
    monitor,
    quotes,
    sectors,
)
from ticklake.streaming.progress import PROGRESS
from ticklake.streaming.runner import AVAILABLE_NOW
from ticklake.streaming.state import SALT_COUNT_KEY


@pytest.fixture
def ticks(spark, tmp_path) -> FileStreamInput:
    return FileStreamInput(spark, tmp_path / "ticks", RECEIVED_TICK)


def test_late_tick_does_not_overwrite_latest_quote(lake, ticks):
    batches = [
        [make_tick(5, 10, 101.0), make_tick(1, 10, symbol="BBB")],
        [
            make_tick(6, 5),
            make_tick(4, 10),
            make_tick(7, 20, 0.0),
            make_tick(2, 10, symbol="BBB", volume=None),
        ],
    ]
    for batch in batches:
        quotes.start_latest_quotes(
            ticks.after(*batch), lake, AVAILABLE_NOW
        ).awaitTermination()
    snapshot_df = lake.versioned(quotes.LATEST_QUOTES).read()
    assert values(snapshot_df, "symbol", "tick_id", "volume") == [
        ("AAA", 5, 10),
        ("BBB", 2, None),
    ]


def test_sliding_counters_recover_from_crash_between_writes(lake, ticks, monkeypatch):
    def process_batch(*batch: dict) -> None:
        stream_df = ticks.after(*batch)
        activity.start_sliding_activity(
            stream_df, lake, AVAILABLE_NOW, minutes=2
        ).awaitTermination()

    process_batch(make_tick(1, 3590))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(VersionedTable, "upsert")
        process_batch(
            make_tick(2, 3590),
            make_tick(3, 3595, symbol="BBB", volume=None),
            make_tick(4, 3600),
        )
    process_batch()

    counters_df = lake.versioned(activity.SLIDING_ACTIVITY).read()
    assert values(counters_df, "window_start", "ticks", "symbols", "volume") == [
        (at(3480), 2, 2, 10),
        (at(3540), 3, 2, 20),
        (at(3600), 1, 1, 10),
    ]


def test_sector_turnover_is_appended_after_window_closes(spark, lake, ticks):
    instruments_df = create_instruments_df(spark, "AAA")
    batches = [
        [make_tick(1, 0, sector="Wrong"), make_tick(2, 59, symbol="unlisted")],
        [make_tick(3, 59, symbol="unlisted"), make_tick(4, 30), make_tick(5, 120)],
    ]
    for batch in batches:
        stream_df = ticks.after(*batch)
        sectors.start_sector_turnover(
            stream_df, instruments_df, lake, AVAILABLE_NOW
        ).awaitTermination()
    actual = values(
        lake.read(sectors.SECTOR_TURNOVER), "window_start", "sector", "turnover"
    )
    assert actual == [(at(0), None, 1000.0), (at(0), "Energy", 2000.0)]


def test_open_burst_continues_after_restart(lake, ticks):
    batches = [
        [make_tick(1, 0), make_tick(2, 30)],
        [make_tick(3, 60), make_tick(4, 90.000001), make_tick(5, 300)],
    ]
    for batch in batches:
        bursts.start_trading_bursts(
            ticks.after(*batch), lake, AVAILABLE_NOW
        ).awaitTermination()
    assert values(lake.read(bursts.BURSTS), "first_time", "last_time", "ticks") == [
        (at(0), at(60), 3),
        (at(90.000001), at(90.000001), 1),
    ]


def test_feed_join_buffers_both_sides_across_restart(spark, lake, ticks, tmp_path):
    closes = FileStreamInput(spark, tmp_path / "feed", FEED_CLOSE)
    instruments_df = create_instruments_df(spark, "AAA")
    first_batch_match = make_tick(3, 70, 110.0)
    batches = [
        (
            [make_tick(1, 0, 102.01), make_tick(2, 1, 102.0), first_batch_match],
            [feed_close(1, 100.0)],
        ),
        (
            [first_batch_match, make_tick(4, 60, 97.99)],
            [feed_close(0, 100.0), feed_close(1, 100.0)],
        ),
    ]
    for new_ticks, new_closes in batches:
        streams = ticks.after(*new_ticks), closes.after(*new_closes)
        feed.start_feed_deviations(
            *streams, instruments_df, lake, AVAILABLE_NOW
        ).awaitTermination()
    deviations = values(lake.read(feed.FEED_DEVIATIONS), "tick_id", "bar_time")
    assert deviations == [(1, at(0)), (3, at(60)), (4, at(60))]


def test_feed_join_keeps_state_partitioning_after_config_change(
    spark, lake, ticks, tmp_path
):
    closes = FileStreamInput(spark, tmp_path / "feed", FEED_CLOSE)
    instruments_df = create_instruments_df(spark, "AAA")
    buffered_ticks = [make_tick(i, i, 110.0) for i in range(40)]
    for parallelism, new_ticks, new_closes in (
        ("5", buffered_ticks, []),
        ("1", [], [feed_close(0, 100.0)]),
    ):
        streams = ticks.after(*new_ticks), closes.after(*new_closes)
        with settings(
            spark,
            {SALT_COUNT_KEY: parallelism, "spark.sql.shuffle.partitions": parallelism},
        ):
            feed.start_feed_deviations(
                *streams, instruments_df, lake, AVAILABLE_NOW
            ).awaitTermination()
    assert values(lake.read(feed.FEED_DEVIATIONS), "tick_id") == list(range(40))


def test_unmatched_rows_are_evicted_after_retention_period(
    spark, lake, ticks, tmp_path
):
    closes = FileStreamInput(spark, tmp_path / "feed", FEED_CLOSE)
    old_ticks = (make_tick(i, i) for i in range(50))
    streams = ticks.after(*old_ticks, make_tick(99, 660)), closes.after(
        feed_close(2, 1.0), feed_close(10, 1.0)
    )
    instruments_df = create_instruments_df(spark, "AAA")
    query = feed.start_feed_deviations(
        *streams, instruments_df, lake, AVAILABLE_NOW, hold="5 minutes"
    )
    query.awaitTermination()
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    last_tick, last_close_for_each_salt = 1, 4
    assert state_row_counts["symmetricHashJoin"] == last_tick + last_close_for_each_salt


def test_feed_join_packs_many_symbols_into_few_state_rows(spark, lake, ticks, tmp_path):
    rng = random.Random(8)
    prices = {f"S{i}": 100.0 + 10 * i for i in range(200)}
    feed_symbols = list(prices)[:150]
    traded_symbols = rng.choices([*prices, *["S0"] * 200], k=6000)
    input_ticks = [
        make_tick(
            i, rng.randrange(120), prices[symbol] * (1 if i % 7 else 2), symbol=symbol
        )
        for i, symbol in enumerate(traded_symbols)
    ]
    feed_closes = [
        feed_close(minute, prices[symbol], symbol, fetch_offset)
        for minute, fetch_offset in ((0, 0), (1, 0), (1, 5), (1, 5))
        for symbol in feed_symbols
    ]
    streams = ticks.after(*input_ticks), FileStreamInput(
        spark, tmp_path / "feed", FEED_CLOSE
    ).after(*feed_closes)
    query = feed.start_feed_deviations(
        *streams, create_instruments_df(spark, *prices), lake, AVAILABLE_NOW
    )
    query.awaitTermination()

    assert values(
        lake.read(feed.FEED_DEVIATIONS), "tick_id", "feed_close", "fetched_at"
    ) == [
        (tick["tick_id"], prices[tick["symbol"]], at(DAY + fetch_offset))
        for tick in input_ticks[::7]
        if tick["symbol"] in feed_symbols
        for fetch_offset in ((0,) if tick["event_time"] < at(60) else (0, 5))
    ]
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_row_counts["symmetricHashJoin"] < len(prices) / 10


def test_replayed_batch_is_not_counted_twice(spark, lake, ticks):
    instruments_df = create_instruments_df(spark, "AAA")
    monitor.run_quality_monitor(
        ticks.after(make_tick(1, 0), make_tick(2, 1, 0.0)),
        instruments_df,
        lake,
        AVAILABLE_NOW,
    )
    for table in (monitor.QUALITY_COUNTS, monitor.QUARANTINED_TICKS):
        delete_last_commit(lake, table)
    stream_df = ticks.after(
        make_tick(3, 2, side="HOLD"), make_tick(4, DAY, symbol="unlisted")
    )
    monitor.run_quality_monitor(stream_df, instruments_df, lake, AVAILABLE_NOW)

    counts_df = lake.versioned(monitor.QUALITY_COUNTS).read()
    columns = ["window_start", "row_count", "rejected", "bad_side", "unknown_symbol"]
    assert values(counts_df, *columns) == [(at(0), 3, 1, 1, 0), (at(DAY), 1, 0, 0, 1)]
    assert values(lake.read(monitor.QUARANTINED_TICKS), "tick_id", "reason") == [
        (2, "bad_ltp")
    ]


def test_price_levels_are_preserved_across_restarts_and_slices(
    lake, ticks, tiny_slices
):
    rng = random.Random(6)
    prices = [Decimal(100)]
    for _ in range(3999):
        prices.append(prices[-1] + Decimal(rng.choice([-25, -5, 0, 5, 25])) / 100)
    level, expected = prices[0], []
    for i, price in enumerate(prices):
        if abs(price - level) * 100 >= level:
            expected.append((i, float(level), "up" if price > level else "down"))
            level = price

    input_ticks = [make_tick(i, i, float(price)) for i, price in enumerate(prices)]
    alerts.start_price_alerts(
        ticks.after(*input_ticks[:2000]), lake, AVAILABLE_NOW
    ).awaitTermination()
    delete_last_commit(lake, alerts.PRICE_ALERTS)
    overlapping_df = ticks.after(*input_ticks[1500:], make_tick(9999, DAY, 5.0))
    alerts.start_price_alerts(overlapping_df, lake, AVAILABLE_NOW).awaitTermination()

    alerts_df = lake.read(alerts.PRICE_ALERTS)
    assert len(expected) > 50
    assert values(alerts_df, "tick_id", "previous_level", "direction") == expected
