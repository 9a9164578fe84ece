"""Build the marts as catalog tables, with a full or incremental refresh."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.analytics.sketches import build_hourly_activity_sketches
from ticklake.functions.clock import MINUTE, add_seconds
from ticklake.operators import marts
from ticklake.operators.frames import collect_distinct_values, isin_null_safe
from ticklake.operators.recency import since
from ticklake.schemas import (
    BINARY,
    DATE,
    DOUBLE,
    LISTING,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from ticklake.session import run_concurrently
from ticklake.storage.lakehouse import GOLD, SILVER, Lakehouse, TableSpec

DAILY_MART = TableSpec(
    "mart_symbol_daily",
    "marts/symbol_daily",
    schema(
        schema(event_date=DATE),
        LISTING,
        day_low=DOUBLE,
        day_high=DOUBLE,
        day_open=DOUBLE,
        day_close=DOUBLE,
        day_volume=LONG,
        day_turnover=DOUBLE,
        day_ticks=LONG,
        avg_spread=DOUBLE,
    ),
    "event_date",
)

SECTOR_MART = TableSpec(
    "mart_sector_performance",
    "marts/sector_performance",
    schema(
        event_date=DATE,
        sector=STRING,
        num_symbols=LONG,
        sector_turnover=DOUBLE,
        sector_volume=LONG,
        avg_pct_change=DOUBLE,
        avg_spread=DOUBLE,
    ),
)

VOLATILITY_MART = TableSpec(
    "mart_symbol_volatility",
    "marts/symbol_volatility",
    schema(
        event_date=DATE,
        symbol=STRING,
        sector=STRING,
        minutes_traded=LONG,
        avg_minute_range_pct=DOUBLE,
        return_volatility_pct=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        volume=LONG,
    ),
)

MARTS = (DAILY_MART, SECTOR_MART, VOLATILITY_MART)

REFRESH_MINUTES = 15

ACTIVITY_SKETCHES = TableSpec(
    "hourly_activity_sketches",
    "marts/hourly_activity_sketches",
    schema(hour_start=TIMESTAMP, row_count=LONG, symbols=BINARY, distinct_ticks=BINARY),
)


class Marts(NamedTuple):
    """The three stored mart tables."""

    daily: DataFrame
    sectors: DataFrame
    volatility: DataFrame


def build_marts(lake: Lakehouse, candles: DataFrame) -> Marts:
    """Fully rebuild the three marts from `candles`."""

    def build_daily_and_sector_marts() -> tuple[DataFrame, DataFrame]:
        daily = lake.replace(DAILY_MART, marts.aggregate_symbol_daily(candles))
        return daily, lake.replace(
            SECTOR_MART, marts.aggregate_sector_performance(daily)
        )

    def build_volatility_mart() -> DataFrame:
        return lake.replace(VOLATILITY_MART, marts.aggregate_symbol_volatility(candles))

    lake.create_schema(lake.analytics_schema)
    daily_and_sectors, volatility = run_concurrently(
        lake.spark, [build_daily_and_sector_marts, build_volatility_mart]
    )
    return Marts(*daily_and_sectors, volatility)


def create_staging_views(lake: Lakehouse) -> list[str]:
    """Create typed views over the registered silver and gold tables and return their names."""
    lake.create_schema(lake.analytics_schema)
    sources = ((marts.STAGED_TICKS, SILVER), (marts.STAGED_CANDLES, GOLD))
    for view, layer in sources:
        view.create_in_catalog(
            lake.spark, lake.analytics_schema, lake.layer_name(layer)
        )
    return [lake.analytics_name(view.name) for view, _ in sources]


def build_models(lake: Lakehouse) -> Marts:
    """Create the staging views over the registered layers and build the marts from them."""
    _, candles_view = create_staging_views(lake)
    return build_marts(lake, lake.spark.table(candles_view))


def refresh_daily_mart(
    lake: Lakehouse, candles: DataFrame, built_until: Column
) -> DataFrame:
    """Overwrite only the date partitions that have candles ending after `built_until`.

    Each partition is recomputed from all of its candles, so the refresh is idempotent.
    Returns the keys of the changed rows with an `outcome` of "inserted" or "updated".
    """
    is_new = F.col("window_end") > built_until
    new_candles = since(
        candles, "window_start", add_seconds(built_until, -MINUTE)
    ).where(is_new)
    affected_dates = collect_distinct_values(new_candles, "event_date")
    affected_candles = candles.where(isin_null_safe("event_date", affected_dates))
    lake.versioned(DAILY_MART).replace_partitions(
        marts.aggregate_symbol_daily(affected_candles)
    )
    lake.publish(DAILY_MART)
    outcome = F.when(F.bool_and(is_new), "inserted").when(F.bool_or(is_new), "updated")
    outcomes = affected_candles.groupBy(*marts.DAILY_KEY).agg(outcome.alias("outcome"))
    return outcomes.where(F.col("outcome").isNotNull())


def store_activity_sketches(lake: Lakehouse, ticks: DataFrame) -> DataFrame:
    """Upsert hourly sketches and return the full table. `ticks` must cover complete hours."""
    lake.versioned(ACTIVITY_SKETCHES).upsert(
        build_hourly_activity_sketches(ticks), ["hour_start"]
    )
    return lake.publish(ACTIVITY_SKETCHES)
