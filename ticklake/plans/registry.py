"""Registry of all lakehouse tables the jobs can write, for catalog registration and cleanup."""

from ticklake.plans import backfill, dimensions, marts
from ticklake.storage import files
from ticklake.storage.lakehouse import LAYERS, Lakehouse, TableSpec
from ticklake.storage.layers import register_layers
from ticklake.streaming import progress
from ticklake.streaming.live import (
    activity,
    alerts,
    bursts,
    feed,
    monitor,
    quotes,
    sectors,
)

# Streams append to these tables in the same way as to the three medallion layers.
LIVE_TABLES = (
    sectors.SECTOR_TURNOVER,
    bursts.BURSTS,
    feed.FEED_DEVIATIONS,
    monitor.QUARANTINED_TICKS,
    alerts.PRICE_ALERTS,
    progress.PROGRESS,
)

VERSIONED_TABLES = (
    *marts.MARTS,
    marts.ACTIVITY_SKETCHES,
    backfill.REPLAYED_SILVER,
    backfill.MERGED_SILVER,
    backfill.QUARANTINED_MESSAGES,
    backfill.CANDLES_BY_WIDTH,
    backfill.REPAIRED_CANDLES,
    dimensions.SECTOR_HISTORY,
    quotes.LATEST_QUOTES,
    activity.MINUTE_ACTIVITY,
    activity.SLIDING_ACTIVITY,
    monitor.QUALITY_COUNTS,
    alerts.PRICE_LEVELS,
)


def list_streaming_tables(lake: Lakehouse) -> list[TableSpec]:
    """Return the three medallion layers and the live tables that exist in storage."""
    return [
        *LAYERS,
        *(spec for spec in LIVE_TABLES if files.exists(lake.spark, lake.path(spec))),
    ]


def register_all(lake: Lakehouse) -> list[str]:
    """Register the staging views and all stored tables in the catalog and return their names."""
    names = register_layers(
        lake, list_streaming_tables(lake)
    ) + marts.create_staging_views(lake)
    for spec in VERSIONED_TABLES:
        if lake.versioned(spec).versions():
            lake.publish(spec)
            names.append(lake.analytics_name(spec.name))
    return names


def find_obsolete_paths(lake: Lakehouse) -> list[str]:
    """List files and directories that tables no longer need. Deletion is left to the caller."""
    tables = [
        *map(lake.by_day, list_streaming_tables(lake)),
        *map(lake.versioned, VERSIONED_TABLES),
    ]
    return [path for table in tables for path in table.superseded()]
