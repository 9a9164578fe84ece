"""The staging views and the three analytics marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake import schemas
from ticklake.functions.prices import relative_change

DAILY_KEY = ["event_date", *schemas.LISTING.names]

_STAGED_TICK_COLUMNS = (
    "symbol",
    "exchange",
    "sector",
    "ltp",
    "bid",
    "ask",
    "volume",
    "spread",
    "trade_value",
    "side",
    "event_time",
    "event_date",
)


@dataclass(frozen=True)
class StagingView:
    """A view that casts a source layer to a stable schema for analysts and marts."""

    name: str
    schema: StructType
    condition: str = "true"

    def create_in_catalog(
        self, spark: SparkSession, schema_name: str, source_table: str
    ) -> None:
        """Create or replace a persistent view over a catalog table."""
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema_name}.{self.name} AS {self._select(source_table)}"
        )

    def create_in_session(self, source_df: DataFrame) -> DataFrame:
        """Create or replace a session-scoped temporary view over a DataFrame."""
        staged_df = source_df.where(self.condition).selectExpr(*self._typed_columns())
        staged_df.createOrReplaceTempView(self.name)
        return source_df.sparkSession.table(self.name)

    def _select(self, source_table: str) -> str:
        return f"SELECT {', '.join(self._typed_columns())} FROM {source_table} WHERE {self.condition}"

    def _typed_columns(self) -> list[str]:
        return [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]


STAGED_TICKS = StagingView(
    "stg_market_ticks",
    StructType([schemas.SILVER_TICK[name] for name in _STAGED_TICK_COLUMNS]),
    "ltp > 0 AND ask >= bid",
)
STAGED_CANDLES = StagingView("stg_ohlc_1min", schemas.CANDLE)


def aggregate_symbol_daily(candles: DataFrame) -> DataFrame:
    """Roll up minute candles to one row per day, symbol, exchange and sector."""
    return candles.groupBy(*DAILY_KEY).agg(
        F.min("low").alias("day_low"),
        F.max("high").alias("day_high"),
        F.min_by("open", "window_start").alias("day_open"),
        F.max_by("close", "window_start").alias("day_close"),
        F.sum("volume").alias("day_volume"),
        F.sum("turnover").alias("day_turnover"),
        F.sum("tick_count").alias("day_ticks"),
        F.avg("avg_spread").alias("avg_spread"),
    )


def aggregate_sector_performance(symbol_daily: DataFrame) -> DataFrame:
    """Aggregate turnover, volume and mean return per sector for the daily mart's latest date."""
    latest_date = symbol_daily.select(F.max("event_date")).first()[0]
    return (
        symbol_daily.where(F.col("event_date") == latest_date)
        .groupBy("event_date", "sector")
        .agg(
            F.count_distinct("symbol").alias("num_symbols"),
            F.sum("day_turnover").alias("sector_turnover"),
            F.sum("day_volume").alias("sector_volume"),
            F.avg(relative_change("day_open", "day_close")).alias("avg_pct_change"),
            F.avg("avg_spread").alias("avg_spread"),
        )
    )


def aggregate_symbol_volatility(candles: DataFrame) -> DataFrame:
    """Compute the mean minute range and minute-return volatility per day, symbol and sector."""
    return candles.groupBy("event_date", "symbol", "sector").agg(
        F.count("*").alias("minutes_traded"),
        F.avg(relative_change("low", "high")).alias("avg_minute_range_pct"),
        F.stddev_pop(relative_change("open", "close")).alias("return_volatility_pct"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
    )
