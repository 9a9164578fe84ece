"""CLI command handlers. Each takes a SparkSession and parsed args, and may return an exit code."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.clock import MINUTE, add_seconds
from ticklake.operators import boards
from ticklake.operators.messages import (
    find_missing_ticks,
    to_received_ticks,
    to_bronze,
    to_messages,
)
from ticklake.plans import backfill, dimensions, marts, recovery, registry
from ticklake.plans.batch import OK, run_batch
from ticklake.quality import suites
from ticklake.queries.index import all_queries
from ticklake.schemas import INSTRUMENT, TICK
from ticklake.session import settings
from ticklake.sources.inputs import FALLBACK_PRICES, FEED_CLOSES, INSTRUMENTS, TICKS
from ticklake.sources.message_log import EARLIEST, FolderLog, KafkaLog, MessageLog
from ticklake.storage.compaction import compact_layers
from ticklake.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse, TableSpec
from ticklake.storage.layers import register_layers
from ticklake.streaming import medallion
from ticklake.streaming.live import (
    activity,
    alerts,
    bursts,
    feed,
    monitor,
    quotes,
    sectors,
)
from ticklake.streaming.progress import ProgressRecorder
from ticklake.streaming.runner import AVAILABLE_NOW, run_streams
from ticklake.streaming.state import HEAP_SETTINGS, ROCKSDB_SETTINGS


def seed(spark: SparkSession, args: Namespace) -> None:
    """Load each instrument's starting price from the external feed or the static fallback."""
    instruments = INSTRUMENTS.read(spark, args.data)
    fallback_prices = FALLBACK_PRICES.read(spark, args.data)
    feed_path = None if args.no_feed else FEED_CLOSES.path(args.data)
    _write_or_show(
        dimensions.load_starting_prices(instruments, fallback_prices, feed_path), args
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of ticks to the message log."""
    _create_message_log(args).publish(
        to_messages(spark.read.schema(TICK).parquet(args.ticks))
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the message log into the bronze, silver and gold tables."""
    log = _create_rate_limited_log(args, args.start)
    lake = _create_lakehouse(spark, args)
    triggers = (
        medallion.AVAILABLE_NOW_TRIGGERS
        if args.catch_up
        else medallion.Triggers(*args.triggers)
    )
    with settings(spark, _state_store_settings(args)):
        medallion.run_medallion(
            log, lake, triggers, ProgressRecorder(lake, replay=args.catch_up)
        )


def live(spark: SparkSession, args: Namespace) -> None:
    """Run streaming analytics on the full message log, or the input ticks if no log is given."""
    lake = _create_lakehouse(spark, args)
    trigger = AVAILABLE_NOW if args.catch_up else args.trigger
    if args.kafka or args.log_folder:
        ticks = to_received_ticks(
            to_bronze(_create_rate_limited_log(args, EARLIEST).stream(spark))
        )
    else:
        ticks = TICKS.stream(spark, args.data, args.max_per_batch)

    def read_instruments() -> DataFrame:
        return INSTRUMENTS.read(spark, args.data)

    job_starters = {
        "quotes": lambda: quotes.start_latest_quotes(ticks, lake, trigger),
        "activity": lambda: activity.start_sliding_activity(ticks, lake, trigger),
        "sectors": lambda: sectors.start_sector_turnover(
            ticks, read_instruments(), lake, trigger
        ),
        "bursts": lambda: bursts.start_trading_bursts(ticks, lake, trigger),
        "alerts": lambda: alerts.start_price_alerts(ticks, lake, trigger),
        "feed": lambda: feed.start_feed_deviations(
            ticks,
            FEED_CLOSES.stream(spark, args.data),
            read_instruments(),
            lake,
            trigger,
            args.hold,
        ),
        "quality": lambda: monitor.start_quality_counts(
            ticks, read_instruments(), lake, trigger
        ),
        "quarantine": lambda: monitor.start_quarantine(ticks, lake, trigger),
    }
    with settings(spark, _state_store_settings(args)):
        run_streams([job_starters[job] for job in args.jobs], ProgressRecorder(lake))


def batch(spark: SparkSession, args: Namespace) -> int:
    """Register tables, run the quality gate, build and test marts, and compact. Exit 1 on failure."""
    steps = run_batch(_create_lakehouse(spark, args), _now(args), _listed(spark, args))
    for step in steps:
        print(step.name, step.status, *step.problems)
    return int(any(step.status != OK for step in steps))


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the medallion layers and all other existing tables in the catalog."""
    print(*registry.register_all(_create_lakehouse(spark, args)), sep="\n")


def checkpoint(spark: SparkSession, args: Namespace) -> int:
    """Validate recent ticks. Exit 0 on success, 1 on failure, or 2 if there is no data."""
    silver = spark.table(args.table) if args.table else _read_layer(spark, args, SILVER)
    result = suites.checkpoint(silver, _listed(spark, args), _now(args), args.minutes)
    result.report.show(truncate=False)
    return suites.exit_code(result)


def models(spark: SparkSession, args: Namespace) -> int:
    """Build and test the marts, skipping the quality gate. Exit 1 if a test fails."""
    lake = _create_lakehouse(spark, args)
    register_layers(lake)
    result = suites.run_model_tests(
        spark.table(lake.layer_name(SILVER)), *marts.build_models(lake)
    )
    result.report.show(truncate=False)
    return int(bool(result.failed))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the daily mart, rebuilding only dates with recent candles."""
    cutoff = add_seconds(_now(args), -args.minutes * MINUTE)
    marts.refresh_daily_mart(
        _create_lakehouse(spark, args), _read_layer(spark, args, GOLD), cutoff
    )


def compact(spark: SparkSession, args: Namespace) -> int:
    """Compact small files in all streaming tables. Exit 1 if any compaction fails."""
    lake = _create_lakehouse(spark, args)
    tables = registry.list_streaming_tables(lake)
    register_layers(lake, tables)
    return int(any(result.error for result in compact_layers(lake, tables)))


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List files and directories made obsolete by compaction or newer table versions."""
    for path in registry.find_obsolete_paths(_create_lakehouse(spark, args)):
        print(path)


def recover(spark: SparkSession, args: Namespace) -> int:
    """Propagate late-arriving ticks from bronze to the marts. Exit 1 if a test fails."""
    result = recovery.recover_late_ticks(_create_lakehouse(spark, args), args.since)
    result.report.show(truncate=False)
    return int(bool(result.failed))


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild lost silver and gold tables from bronze so new streams can resume from them."""
    print(
        "Next offsets:",
        *recovery.rebuild_layers(_create_lakehouse(spark, args)).next_offsets
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Replay bronze into another message log, sharding by key and preserving per-key order."""
    _create_message_log(args).publish_in_order(
        _read_layer(spark, args, BRONZE), args.shards
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay bronze into a separate table, compare it with silver, and quarantine rejects."""
    lake = _create_lakehouse(spark, args)
    bronze = _read_layer(spark, args, BRONZE)
    missing_ticks = find_missing_ticks(
        backfill.replay_bronze(lake, bronze), _read_layer(spark, args, SILVER)
    )
    print("Ticks that the stream does not have:", missing_ticks.count())
    print("Rejected messages:", backfill.quarantine_messages(lake, bronze).count())


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge daily deliveries of typed ticks into a silver table, deduplicating trades."""
    lake = _create_lakehouse(spark, args)
    ticks = TICKS.read(spark, args.data)
    for day in sorted(args.days or backfill.list_delivery_dates(ticks)):
        backfill.merge_delivery(lake, ticks, day)
        lake.publish(backfill.MERGED_SILVER)


def candles(spark: SparkSession, args: Namespace) -> None:
    """Backfill candles at the given intervals from typed ticks."""
    backfill.backfill_candles(
        _create_lakehouse(spark, args), TICKS.read(spark, args.data), args.widths
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Update the one-minute candles built from typed ticks with new and late-arriving ticks."""
    backfill.repair_candles(
        _create_lakehouse(spark, args), TICKS.read(spark, args.data)
    )


def board(spark: SparkSession, args: Namespace) -> None:
    """Show one panel of the live dashboard."""
    lake = _create_lakehouse(spark, args)
    now = _now(args)
    panels = {
        "activity": lambda: boards.count_recent_activity(
            _read_layer(spark, args, SILVER), now
        ),
        "closes": lambda: boards.get_recent_closes(
            _read_layer(spark, args, GOLD), now, args.symbols
        ),
        "turnover": lambda: boards.sector_turnover(_read_layer(spark, args, GOLD), now),
        "candles": lambda: boards.get_latest_candles(_read_layer(spark, args, GOLD)),
        "sectors": lambda: boards.rank_sectors(
            lake.versioned(marts.SECTOR_MART).read()
        ),
    }
    _write_or_show(panels[args.panel](), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the lakehouse tables."""
    registry.register_all(_create_lakehouse(spark, args))
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of input tables."""
    with settings(spark, _state_store_settings(args)):
        _write_or_show(all_queries()[args.name](spark, args.data), args)


def _create_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(
        spark, args.root, args.format, args.layer_schema, args.analytics_schema
    )


def _read_layer(spark: SparkSession, args: Namespace, layer: TableSpec) -> DataFrame:
    (table_name,) = register_layers(_create_lakehouse(spark, args), [layer])
    return spark.table(table_name)


def _listed(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        spark.read.schema(INSTRUMENT).parquet(args.instruments)
        if args.instruments
        else None
    )


def _create_message_log(args: Namespace, **options) -> MessageLog:
    if args.kafka:
        return KafkaLog(args.kafka, args.topic, **options)
    return FolderLog(args.log_folder, args.topic, **options)


def _create_rate_limited_log(args: Namespace, starting_offsets: str) -> MessageLog:
    limit_key = "max_messages_per_batch" if args.kafka else "max_files_per_batch"
    limit_options = {limit_key: args.max_per_batch} if args.max_per_batch else {}
    return _create_message_log(
        args, start=starting_offsets, min_tasks=args.min_tasks, **limit_options
    )


def _state_store_settings(args: Namespace) -> dict[str, str]:
    return HEAP_SETTINGS if args.heap_state else ROCKSDB_SETTINGS


def _now(args: Namespace) -> Column:
    return F.lit(args.now or datetime.now(UTC))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
