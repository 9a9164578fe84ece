"""Tests for step ordering and idempotency in the periodic batch job and the backfills."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    at,
    create_bronze_df,
    candle,
    create_candles_df,
    feed_close,
    create_instruments_df,
    make_messages,
    make_tick,
    create_ticks_df,
    values,
    write_table,
)
from ticklake.operators.candles import build_candles
from ticklake.operators.frames import create_small_df
from ticklake.operators.marts import aggregate_symbol_daily
from ticklake.operators.ticks import clean_ticks, with_silver_columns
from ticklake.plans import backfill, dimensions
from ticklake.plans.batch import FAILED, OK, SKIPPED, Step, run_batch
from ticklake.plans.dimensions import load_starting_prices
from ticklake.plans.marts import DAILY_MART, MARTS, refresh_daily_mart
from ticklake.schemas import CANDLE, FALLBACK_PRICE, FEED_CLOSE
from ticklake.sources.inputs import TICKS
from ticklake.storage.lakehouse import GOLD, SILVER, Lakehouse


def run_batch_with_rows(
    lake: Lakehouse, ticks: list[dict], candles: list[dict], **options
) -> list[Step]:
    """Overwrite silver and gold with the given rows, then run the batch job."""
    layers = {
        SILVER: with_silver_columns(create_ticks_df(lake.spark, ticks)),
        GOLD: create_candles_df(lake.spark, candles),
    }
    for layer, df in layers.items():
        df.write.parquet(
            lake.path(layer), mode="overwrite", partitionBy=layer.partition_by
        )
    return run_batch(lake, F.lit(at(60)), **options)


def read_daily_closes(lake: Lakehouse) -> list[float]:
    return values(lake.spark.table(lake.analytics_name(DAILY_MART.name)), "day_close")


def test_failed_quality_gate_skips_marts_until_silver_is_repaired(lake):
    valid_ticks = [make_tick(1, 0)]
    invalid_ticks = [make_tick(1, 0), make_tick(2, 0, 0.0, exchange="LSE")]
    first_run = run_batch_with_rows(lake, valid_ticks, [candle(0, closed=101.0)])
    assert [(step.status, step.amount) for step in first_run] == [
        (OK, n) for n in (3, 0, 3, 0, 2)
    ]

    blocked_run = run_batch_with_rows(lake, invalid_ticks, [candle(0, closed=102.0)])
    assert [step.status for step in blocked_run] == [
        OK,
        FAILED,
        SKIPPED,
        SKIPPED,
        SKIPPED,
    ]
    assert blocked_run[1].problems == ("no_nonpositive_ltp", "known_exchanges")
    assert read_daily_closes(lake) == [101.0]
    assert [len(lake.versioned(mart).versions()) for mart in MARTS] == [1, 1, 1]

    assert (
        run_batch_with_rows(lake, valid_ticks, [candle(0, closed=102.0)]) == first_run
    )
    assert read_daily_closes(lake) == [102.0]
    assert lake.spark.table(lake.analytics_name("stg_market_ticks")).count() == 1


def test_quality_gate_runs_validation_checkpoint_when_given_instruments(spark, lake):
    steps = run_batch_with_rows(
        lake,
        [make_tick(1, 0)],
        [candle(0)],
        instruments=create_instruments_df(spark, "BBB"),
    )
    assert steps[1] == Step("gate", FAILED, 1, ("symbol in known universe",))


def test_failed_model_tests_keep_marts_and_skip_compaction(lake):
    steps = run_batch_with_rows(lake, [make_tick(1, 0)], [candle(0, volume=-1)])
    assert [step.status for step in steps] == [OK, OK, OK, FAILED, SKIPPED]
    assert steps[3].problems == ("daily_day_volume_range",)
    assert read_daily_closes(lake) == [100.0]


def test_bronze_replay_is_idempotent(spark, lake):
    bronze_df = create_bronze_df(
        spark,
        make_messages(
            make_tick(1, DAY), make_tick(2, DAY), make_tick(3, 0), make_tick(4, None)
        ),
    )
    for _ in range(2):
        assert values(backfill.replay_bronze(lake, bronze_df), "msg_offset") == [
            1,
            3,
            4,
        ]


def test_merge_inserts_only_new_trades_without_rewriting_files(spark, lake):
    next_day = {"received_at": at(DAY)}
    first_delivery = [make_tick(5, 0), make_tick(6, None, volume=None)]
    redelivered = [
        make_tick(1, 0, **next_day),
        make_tick(2, None, volume=None, **next_day),
    ]
    ticks_df = create_ticks_df(
        spark,
        [*first_delivery, *redelivered, make_tick(7, 1, **next_day), make_tick(8, DAY)],
    )
    silver, (first_date, second_date) = lake.versioned(
        backfill.MERGED_SILVER
    ), backfill.list_delivery_dates(ticks_df)

    backfill.merge_delivery(lake, ticks_df, first_date)
    initial_files = set(silver.read().inputFiles())
    for _ in range(2):
        backfill.merge_delivery(lake, ticks_df, second_date)

    assert initial_files < set(silver.read().inputFiles())
    assert values(
        lake.publish(backfill.MERGED_SILVER), "tick_id", "event_date", "load_date"
    ) == [
        (5, first_date, first_date),
        (6, None, first_date),
        (7, first_date, second_date),
        (8, second_date, second_date),
    ]


def test_candle_repair_is_idempotent_and_matches_full_rebuild(spark, lake, odd_market):
    ticks_df = TICKS.read(spark, odd_market)
    expected = build_candles(clean_ticks(ticks_df)).select(*CANDLE.names).toArrow()
    backfill.store_finalized_candles(lake, ticks_df)
    for _ in range(2):
        assert_same_rows(
            backfill.repair_candles(lake, ticks_df).drop("late_ticks").toArrow(),
            expected,
        )


def test_candle_repair_after_new_ticks_matches_full_rebuild(spark, lake, odd_market):
    ticks_df = TICKS.read(spark, odd_market)
    backfill.repair_candles(lake, ticks_df.where("tick_id % 3 = 0"))
    expected = build_candles(clean_ticks(ticks_df)).select(*CANDLE.names).toArrow()
    assert_same_rows(
        backfill.repair_candles(lake, ticks_df).drop("late_ticks").toArrow(), expected
    )


def test_candle_backfill_handles_unaligned_window_widths(spark, lake, odd_market):
    ticks_df = TICKS.read(spark, odd_market)
    backfilled_df = backfill.backfill_candles(lake, ticks_df, widths=[14, 21])
    for width in (14, 21):
        expected_df = build_candles(clean_ticks(ticks_df), width).select(*CANDLE.names)
        actual_df = backfilled_df.where(F.col("width_minutes") == width).drop(
            "width_minutes"
        )
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    with pytest.raises(ValueError, match="Widths"):
        backfill.backfill_candles(lake, ticks_df, widths=[0])


def test_refresh_rewrites_only_partitions_with_new_candles(spark, lake):
    existing_candles = [candle(0), candle(1440)]
    candles_df = create_candles_df(
        spark, [*existing_candles, candle(1441, closed=7.0), candle(1441, sector=None)]
    )
    mart = lake.versioned(DAILY_MART)
    mart.replace(aggregate_symbol_daily(create_candles_df(spark, existing_candles)))
    first_day_files = {
        file for file in mart.read().inputFiles() if str(at(0).date()) in file
    }
    for _ in range(2):
        changes_df = refresh_daily_mart(
            lake, candles_df, built_until=F.lit(at(60 * 1441))
        )
        assert values(changes_df, "sector", "outcome") == [
            (None, "inserted"),
            ("Energy", "updated"),
        ]
        assert_same_rows(
            mart.read().toArrow(), aggregate_symbol_daily(candles_df).toArrow()
        )
    assert first_day_files and first_day_files <= set(mart.read().inputFiles())


def collect_starting_prices(spark, feed_path: Path | None) -> list[tuple]:
    instruments_df = create_instruments_df(spark, "AAA", "BBB", "CCC")
    fallback_rows = (
        {"symbol": symbol, "fallback_price": 50.0} for symbol in ("AAA", "BBB", "GONE")
    )
    fallback_df = create_small_df(spark, fallback_rows, FALLBACK_PRICE)
    prices_df = load_starting_prices(
        instruments_df, fallback_df, feed_path and str(feed_path)
    )
    return values(prices_df, "symbol", "price", "price_source")


def test_uses_fallback_price_when_latest_close_is_not_positive(spark, tmp_path):
    closes = [
        feed_close(0, 7.0),
        feed_close(0, 6.0, fetched=1),
        feed_close(1, float("nan")),
    ]
    closes += [
        feed_close(0, 9.0, "BBB"),
        feed_close(1, 0.0, "BBB"),
        feed_close(0, None, "CCC"),
    ]
    write_table(tmp_path / "feed", closes, FEED_CLOSE)
    expected = [("AAA", 6.0, "feed"), ("BBB", 50.0, "fallback")]
    assert collect_starting_prices(spark, tmp_path / "feed") == expected


def test_uses_fallback_prices_when_feed_is_disabled_missing_or_corrupt(spark, tmp_path):
    # Deliberately write an invalid Parquet file to simulate a corrupt feed.
    (tmp_path / "damaged").write_text("this is not Parquet")
    expected = [("AAA", 50.0, "fallback"), ("BBB", 50.0, "fallback")]
    for feed_path in (None, tmp_path / "missing", tmp_path / "damaged"):
        assert collect_starting_prices(spark, feed_path) == expected


def test_propagates_errors_unrelated_to_feed(spark, tmp_path, monkeypatch):
    write_table(tmp_path / "feed", [feed_close(0, 7.0)], FEED_CLOSE)
    monkeypatch.setattr(
        dimensions, "materialize", lambda df: df.write.parquet(str(tmp_path))
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        collect_starting_prices(spark, tmp_path / "feed")
