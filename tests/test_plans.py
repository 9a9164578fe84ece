"""Test physical plan properties that results and timings on small tables would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.rows import at
from ticklake.queries import candles, instruments, marts, ticks
from ticklake.session import settings
from ticklake.sources.inputs import MESSAGES
from ticklake.sources.message_log import EARLIEST, FolderLog
from ticklake.streaming.medallion import start_silver
from ticklake.streaming.runner import AVAILABLE_NOW


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_dashboard_time_filter_is_pushed_below_deduplication(
    spark, odd_market, plan_of
):
    assert "GreaterThan(event_time," in plan_of(
        marts.board_recent_activity(spark, odd_market)
    )


@pytest.mark.parametrize(
    "query",
    [
        ticks.running_vwap,
        ticks.volume_bars,
        ticks.trade_markouts,
        ticks.block_trade_context,
        ticks.cross_exchange_gaps,
        candles.smoothed_indicators,
        candles.market_beta,
    ],
)
def test_query_scans_source_once_and_avoids_expensive_operators(
    spark, odd_market, tiny_slices, plan_of, query
):
    plan = plan_of(query(spark, odd_market))
    assert len(re.findall(r"FileScan .*(market_ticks|minute_candles)", plan)) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan)


def test_instruments_are_broadcast_only_below_threshold(spark, odd_market, plan_of):
    assert "BroadcastHashJoin" in plan_of(instruments.enrich_ticks(spark, odd_market))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in plan_of(instruments.enrich_ticks(spark, odd_market))


def test_top_movers_applies_partial_group_limit_before_shuffle(
    spark, odd_market, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(candles.top_movers(spark, odd_market))
    )


def test_silver_reads_repartitioned_log_only_once(spark, lake, odd_market):
    log = FolderLog(MESSAGES.path(odd_market), start=EARLIEST, min_tasks=4)
    stream = start_silver(log, lake, AVAILABLE_NOW)
    stream.awaitTermination()
    assert (
        sum(batch.numInputRows for batch in stream.recentProgress)
        == log.read(spark).count()
    )
