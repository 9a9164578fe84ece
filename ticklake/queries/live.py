"""Streaming queries that process all available typed ticks and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.sources.inputs import FEED_CLOSES, INSTRUMENTS, TICKS
from ticklake.storage.lakehouse import Lakehouse
from ticklake.streaming.live import activity, alerts, bursts, feed, monitor, sectors
from ticklake.streaming.runner import AVAILABLE_NOW


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick count, distinct symbols and volume per five-minute window, sliding every minute.

    These metrics feed the live dashboard, so windows that are still open are included.
    """
    lake = Lakehouse.scratch(spark)
    ticks = TICKS.stream(spark, data_dir)
    activity.start_sliding_activity(ticks, lake, AVAILABLE_NOW).awaitTermination()
    return lake.versioned(activity.SLIDING_ACTIVITY).read().drop("event_date")


def stream_sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick count and turnover per sector and finalized one-minute window.

    The sector comes from the instrument list, not the tick, and is null for unlisted symbols.
    """
    lake = Lakehouse.scratch(spark)
    ticks = TICKS.stream(spark, data_dir)
    instruments = INSTRUMENTS.read(spark, data_dir)
    sectors.start_sector_turnover(
        ticks, instruments, lake, AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(sectors.SECTOR_TURNOVER).drop("event_date")


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's finalized trading bursts: sessions split by gaps over 30 seconds.

    A burst is finalized once no tick within the watermark delay could extend it.
    """
    lake = Lakehouse.scratch(spark)
    ticks = TICKS.stream(spark, data_dir)
    bursts.start_trading_bursts(ticks, lake, AVAILABLE_NOW).awaitTermination()
    return lake.read(bursts.BURSTS).drop("event_date")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each move of at least 1% from a symbol's reference price.

    The day's first trade sets the reference price, and each alert resets it to the alert price.
    """
    lake = Lakehouse.scratch(spark)
    alerts.start_price_alerts(
        TICKS.stream(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(alerts.PRICE_ALERTS).drop("event_date")


def stream_feed_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that deviate more than 2% from the external feed's close for the same minute.

    This uses a stream-stream join. A feed bar downloaded twice can flag the same trade twice.
    """
    lake = Lakehouse.scratch(spark)
    ticks = TICKS.stream(spark, data_dir)
    closes = FEED_CLOSES.stream(spark, data_dir)
    instruments = INSTRUMENTS.read(spark, data_dir)
    feed.start_feed_deviations(
        ticks, closes, instruments, lake, AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(feed.FEED_DEVIATIONS).drop("event_date")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per arrival minute and write invalid ticks to a quarantine table.

    All rows are counted, including duplicate and late ones, and a row can violate several rules.
    """
    lake = Lakehouse.scratch(spark)
    ticks = TICKS.stream(spark, data_dir)
    instruments = INSTRUMENTS.read(spark, data_dir)
    monitor.run_quality_monitor(ticks, instruments, lake, AVAILABLE_NOW)
    return lake.versioned(monitor.QUALITY_COUNTS).read().drop("received_date")
