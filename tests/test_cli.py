"""Tests for the CLI, from publishing ticks to querying the marts."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tests.rows import DAY, at, feed_close, instrument, make_tick, values, write_table
from ticklake import cli
from ticklake.sources import inputs
from ticklake.sources.message_log import FolderLog
from ticklake.streaming.live.alerts import PRICE_ALERTS

NOW = at(200).isoformat()


@pytest.fixture
def data(tmp_path) -> Path:
    late_tick = make_tick(4, 10, 90.0, received_at=at(190))
    tables = {
        inputs.TICKS: [
            make_tick(1, 0),
            make_tick(2, 30, 102.0),
            make_tick(3, 180),
            late_tick,
        ],
        inputs.INSTRUMENTS: [instrument("AAA")],
        inputs.FEED_CLOSES: [feed_close(0, 100.0)],
        inputs.FALLBACK_PRICES: [{"symbol": "AAA", "fallback_price": 50.0}],
    }
    for table, rows in tables.items():
        write_table(Path(table.path(str(tmp_path))), rows, table.schema)
    return tmp_path


@pytest.fixture
def run(spark, monkeypatch):
    """Run a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def result_of(spark, run, tmp_path_factory):
    """Run a CLI command with `--output` and return the selected columns of its result."""

    def run_and_collect(columns: str, *args) -> list:
        output_path = tmp_path_factory.mktemp("result") / "rows"
        assert run(*args, "--output", output_path) == 0
        return values(spark.read.parquet(str(output_path)), *columns.split())

    return run_and_collect


@pytest.fixture
def in_lake(lake) -> list[str]:
    schema_args = [
        "--layer-schema",
        lake.layer_schema,
        "--analytics-schema",
        lake.analytics_schema,
    ]
    return ["--root", lake.root, *schema_args]


def test_published_ticks_reach_marts_and_dashboard(run, result_of, data, lake, in_lake):
    log_args = ["--log-folder", data / "log"]
    assert run("publish", *log_args, "--ticks", inputs.TICKS.path(data)) == 0
    assert run("stream", *in_lake, *log_args, "--start", "earliest", "--catch-up") == 0
    assert run("batch", *in_lake, "--now", at(DAY).isoformat()) == 1
    assert run("batch", *in_lake, "--now", NOW) == 0

    checkpoint_args = [
        "checkpoint",
        *in_lake,
        "--instruments",
        inputs.INSTRUMENTS.path(data),
    ]
    assert (run(*checkpoint_args, "--now", NOW), run(*checkpoint_args)) == (0, 2)

    board_args = [*in_lake, "--now", NOW]
    assert result_of("ticks symbols", "board", "activity", *board_args) == [(4, 1)]
    assert result_of("value", "board", "closes", *board_args, "--symbols", "AAA") == [
        102.0
    ]
    assert result_of("sector_turnover", "board", "sectors", *board_args) == [2920.0]

    for command in (
        f"refresh --now {NOW}",
        "replay",
        "recover",
        "compact",
        "superseded",
    ):
        assert run(*command.split(), *in_lake) == 0
    assert (
        run("republish", *in_lake, "--log-folder", data / "new log", "--shards", 2) == 0
    )
    assert values(FolderLog(str(data / "new log")).read(lake.spark), "msg_offset") == [
        0,
        1,
        2,
        3,
    ]
    statement = f"SELECT * FROM {lake.analytics_schema}.mart_symbol_daily"
    assert result_of("day_low day_close", "sql", *in_lake, statement) == [(90.0, 102.0)]


def test_live_and_backfill_outputs_are_registered_as_tables(
    spark, run, data, lake, in_lake
):
    source_args = [*in_lake, "--data", data]
    assert (
        run("live", "quotes", "feed", *source_args, "--catch-up", "--heap-state") == 0
    )
    for command in (["merge"], ["repair"], ["candles", "--widths", 5]):
        assert run(*command, *source_args) == 0
    assert run("register", *in_lake) == 0
    expected = {
        "latest_quotes": 1,
        "feed_deviations": 1,
        "silver_merged_ticks": 4,
        "gold_ohlc_repaired": 2,
        "gold_ohlc_by_width": 1,
    }
    assert {
        name: spark.table(lake.analytics_name(name)).count() for name in expected
    } == expected


def test_live_jobs_can_read_the_message_log(run, data, lake, in_lake):
    log_args = ["--log-folder", data / "log"]
    assert run("publish", *log_args, "--ticks", inputs.TICKS.path(data)) == 0
    assert run("live", "alerts", *in_lake, *log_args, "--data", data, "--catch-up") == 0
    alerts = values(lake.read(PRICE_ALERTS), "event_time", "direction")
    assert alerts == [(at(10), "down"), (at(30), "up"), (at(180), "down")]


def test_seed_uses_fallback_prices_without_feed(result_of, data):
    assert result_of("price", "seed", "--data", data) == [100.0]
    assert result_of("price", "seed", "--data", data, "--no-feed") == [50.0]


def test_predefined_query_runs_by_name(result_of, data):
    assert result_of("ticks vwap", "query", "daily_vwap_twap", "--data", data) == [
        (4, 98.0)
    ]


def test_table_format_determines_session_config(monkeypatch):
    monkeypatch.setattr(
        cli, "build_session", mock_build := MagicMock(side_effect=InterruptedError)
    )
    for table_format in ("parquet", "delta"):
        with pytest.raises(InterruptedError):
            cli.main(["register", "--root", "anywhere", "--format", table_format])
    assert [call.args[1] for call in mock_build.call_args_list] == [
        {},
        {
            "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
            "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
        },
    ]
