"""Test that each built-in query returns the same rows as its reference SQL."""

import json
from datetime import date

import pytest

from tests.compare import assert_matches_sql, run_sql
from tests.rows import values
from ticklake.analytics.backtest import backtest_crossovers
from ticklake.queries import (
    candles,
    candles_sql,
    ingestion,
    ingestion_sql,
    instruments,
    instruments_sql,
    live,
    live_sql,
    marts,
    marts_sql,
    shared_sql,
    ticks,
    ticks_sql,
)
from ticklake.schemas import TICK
from ticklake.sources.inputs import CANDLES

SQL_BY_QUERY = {
    ingestion.stream_medallion_app: ingestion_sql.LAYER_SUMMARY,
    ingestion.stream_gold_candles: ingestion_sql.FINALIZED_CANDLES,
    ingestion.bronze_replay: ingestion_sql.REPLAYED_TICKS,
    ingestion.rejected_messages: ingestion_sql.REJECTED_MESSAGES,
    ingestion.silver_incremental_merge: ingestion_sql.MERGED_TICKS,
    ingestion.messages_to_marts: ingestion_sql.DAILY_MART_OF_MESSAGES,
    ingestion.batch_run: ingestion_sql.BATCH_STEPS,
    live.stream_sliding_activity: live_sql.SLIDING_ACTIVITY,
    live.stream_sector_turnover: live_sql.FINALIZED_SECTOR_TURNOVER,
    live.stream_trading_bursts: live_sql.FINISHED_BURSTS,
    live.stream_price_alerts: live_sql.PRICE_ALERTS,
    live.stream_feed_deviation: live_sql.FEED_DEVIATIONS,
    live.stream_quality_monitor: live_sql.VIOLATIONS_PER_MINUTE,
    marts.stg_market_ticks: marts_sql.STAGED_TICKS,
    marts.stg_ohlc_1min: marts_sql.STAGED_CANDLES,
    marts.mart_symbol_daily: marts_sql.SYMBOL_DAILY,
    marts.mart_sector_performance: marts_sql.SECTOR_PERFORMANCE,
    marts.mart_symbol_volatility: marts_sql.SYMBOL_VOLATILITY,
    marts.mart_daily_incremental: marts_sql.REFRESHED_SYMBOL_DAILY,
    marts.board_recent_activity: marts_sql.RECENT_ACTIVITY,
    marts.board_close_series: marts_sql.CLOSE_SERIES,
    marts.board_sector_turnover: marts_sql.RECENT_SECTOR_TURNOVER,
    marts.board_latest_candles: marts_sql.LATEST_CANDLES,
    instruments.seed_prices: instruments_sql.STARTING_PRICES,
    instruments.enrich_ticks: instruments_sql.ENRICHED_TICKS,
    instruments.unknown_symbols: instruments_sql.UNLISTED_SYMBOLS,
    instruments.quote_band: instruments_sql.MODEL_QUOTES,
    instruments.symbol_sector_history: instruments_sql.SECTOR_VERSIONS,
    ticks.tick_candles_by_width: ticks_sql.MINUTE_AND_HOUR_CANDLES,
    ticks.candle_late_repair: ticks_sql.REPAIRED_CANDLES,
    ticks.daily_vwap_twap: ticks_sql.AVERAGE_PRICES,
    ticks.running_vwap: ticks_sql.INTRADAY_RUNNING_STATS,
    ticks.volume_bars: ticks_sql.VOLUME_BARS,
    ticks.volume_profile: ticks_sql.VALUE_AREAS,
    ticks.closing_prices: ticks_sql.OFFICIAL_CLOSES,
    ticks.tick_realized_volatility: ticks_sql.REALIZED_VOLATILITY,
    ticks.order_flow_imbalance: ticks_sql.ORDER_FLOW,
    ticks.price_impact_fit: ticks_sql.PRICE_IMPACT,
    ticks.daily_spread_costs: ticks_sql.SPREAD_COSTS,
    ticks.trade_markouts: ticks_sql.MARKOUTS,
    ticks.block_trade_context: ticks_sql.BLOCK_CONTEXT,
    ticks.cross_exchange_gaps: ticks_sql.EXCHANGE_GAPS,
    candles.candle_rollup: candles_sql.ROLLED_UP_CANDLES,
    candles.candle_gap_fill: candles_sql.GAP_FILLED_CANDLES,
    candles.rolling_volatility: candles_sql.TRAILING_STATISTICS,
    candles.daily_returns: candles_sql.RETURNS_BY_DAY,
    candles.max_drawdown: candles_sql.WORST_DRAWDOWNS,
    candles.tail_risk: candles_sql.TAIL_LOSSES,
    candles.opening_range_breakouts: candles_sql.OPENING_BREAKOUTS,
    candles.crossover_backtest: candles_sql.CROSSOVER_RESULTS,
    candles.top_movers: candles_sql.TOP_MOVERS,
    candles.sector_breadth_index: candles_sql.SECTOR_BREADTH,
    candles.turnover_cube: candles_sql.TURNOVER_SUBTOTALS,
    candles.intraday_volume_curve: candles_sql.VOLUME_CURVE,
    candles.market_beta: candles_sql.MARKET_BETAS,
    candles.return_correlation: candles_sql.PAIR_CORRELATIONS,
    candles.comovement_groups: candles_sql.CORRELATED_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, market, query):
    assert_matches_sql(query(spark, market), market, SQL_BY_QUERY[query])


def test_bronze_keeps_all_messages_and_adds_ingest_date(spark, market):
    bronze_df = ingestion.stream_bronze_ingest(spark, market)
    assert_matches_sql(
        bronze_df.drop("ingest_date"), market, ingestion_sql.BRONZE_WITHOUT_INGEST_DATE
    )
    assert all(date.fromisoformat(day) for day in set(values(bronze_df, "ingest_date")))


def test_silver_deduplicates_to_one_source_record_per_trade(spark, market):
    silver_df = ingestion.stream_silver_ticks(spark, market)
    trades_df = silver_df.drop("exchange", "sector", "bid", "ask", "side", "spread")
    assert_matches_sql(trades_df, market, ingestion_sql.SILVER_TRADES)

    columns = f"{', '.join(TICK.names)}, {shared_sql.SPREAD}"
    decoded = run_sql(
        market, f"WITH {shared_sql.DECODED_MESSAGES} SELECT {columns} FROM decoded"
    )
    source_rows = {tuple(row.values()) for row in decoded.to_pylist()}
    assert set(values(silver_df, *TICK.names, "spread")) <= source_rows


def test_published_ticks_round_trip_unchanged(spark, market):
    published_df = ingestion.publish_ticks(spark, market)
    expected_sql = ingestion_sql.PUBLISHED_TICKS_WITHOUT_PAYLOAD
    assert_matches_sql(published_df.drop("payload"), market, expected_sql)
    assert all(
        json.loads(payload).keys() <= set(TICK.names)
        for payload in values(published_df, "payload")
    )


def test_replayed_log_keeps_each_key_ordered_in_one_partition(spark, market):
    replayed_df = ingestion.bronze_to_ordered_log(spark, market)
    original_df = replayed_df.drop("new_partition", "new_offset")
    assert_matches_sql(original_df, market, ingestion_sql.DISTINCT_MESSAGES)
    log_pdf = (
        replayed_df.toArrow()
        .to_pandas()
        .sort_values(["msg_time", "msg_partition", "msg_offset"])
    )
    assert set(log_pdf["new_partition"]) <= set(range(6))
    for _, partition_pdf in log_pdf.groupby("new_partition"):
        assert sorted(partition_pdf["new_offset"]) == list(range(len(partition_pdf)))
    for _, key_pdf in log_pdf.groupby("msg_key"):
        assert key_pdf["new_partition"].nunique() == 1
        assert key_pdf["new_offset"].is_monotonic_increasing


def test_backtest_matches_sql_with_blocks_shorter_than_moving_average_window(
    spark, medium_market
):
    results_df = backtest_crossovers(
        CANDLES.read(spark, medium_market), block_candles=150
    )
    assert_matches_sql(results_df, medium_market, candles_sql.CROSSOVER_RESULTS)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (marts.board_close_series, "time", False),
        (marts.board_sector_turnover, "turnover", True),
        (marts.board_latest_candles, "window_start", True),
        (marts.mart_sector_performance, "sector_turnover", True),
    ],
)
def test_dashboard_rows_are_sorted_in_display_order(
    spark, medium_market, query, column, descending
):
    actual = [row[column] for row in query(spark, medium_market).collect()]
    sorted_non_null = sorted(
        (value for value in actual if value is not None), reverse=descending
    )
    assert len(sorted_non_null) > 1
    assert actual[: len(sorted_non_null)] == sorted_non_null
