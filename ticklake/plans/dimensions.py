"""Jobs that build instrument reference data: starting prices and sector history."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.frames import create_empty_df
from ticklake.operators.instruments import get_latest_closes, resolve_starting_prices
from ticklake.operators.ticks import with_event_date
from ticklake.schemas import BOOLEAN, DATE, FEED_CLOSE, STRING, schema
from ticklake.session import SPARK_ERRORS
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.storage.scratch import materialize

log = logging.getLogger(__name__)

# Spark error classes for missing or corrupt input. Other errors are not caused by the feed.
_READ_ERROR_CLASSES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")

SECTOR_HISTORY = TableSpec(
    "symbol_sector_history",
    "dimensions/symbol_sector_history",
    schema(
        symbol=STRING, sector=STRING, valid_from=DATE, valid_to=DATE, is_current=BOOLEAN
    ),
)


def load_starting_prices(
    instruments: DataFrame, fallback_prices: DataFrame, feed_path: str | None
) -> DataFrame:
    """Load starting prices from `feed_path`, or use static prices if it is None or unreadable."""
    spark = instruments.sparkSession
    closes = create_empty_df(spark, FEED_CLOSE)
    if feed_path is not None:
        try:
            # Read eagerly so that a corrupt file fails here rather than in the caller's action.
            closes = materialize(
                get_latest_closes(spark.read.schema(FEED_CLOSE).parquet(feed_path))
            )
        except SPARK_ERRORS as error:
            if not any(
                error_class in str(error) for error_class in _READ_ERROR_CLASSES
            ):
                raise
            log.warning(
                "Using static prices, as %s is unreadable: %s", feed_path, error
            )
    return resolve_starting_prices(instruments, closes, fallback_prices)


def build_sector_history(ticks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each symbol's most frequent sector per day."""
    symbol_window = Window.partitionBy("symbol").orderBy("event_date")
    most_frequent_sector = F.min_by("sector", F.struct(-F.col("ticks"), "sector"))
    valid_to = F.lead("event_date").over(symbol_window)
    return (
        with_event_date(ticks.where("symbol IS NOT NULL AND sector IS NOT NULL"))
        .where(F.col("event_time").isNotNull())
        .groupBy("symbol", "event_date", "sector")
        .agg(F.count_distinct("tick_id").alias("ticks"))
        .groupBy("symbol", "event_date")
        .agg(most_frequent_sector.alias("sector"))
        .withColumn(
            "continues", F.lag("sector").over(symbol_window).eqNullSafe(F.col("sector"))
        )
        .where(~F.col("continues"))
        .select(
            "symbol",
            "sector",
            F.col("event_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def store_sector_history(lake: Lakehouse, ticks: DataFrame) -> DataFrame:
    """Overwrite the catalog table with the result of `build_sector_history` and return it."""
    return lake.replace(SECTOR_HISTORY, build_sector_history(ticks))
