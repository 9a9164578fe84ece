"""Group stored minute candles into time series, one per symbol, exchange and sector.

A series has at most 1,440 distinct candles per day, so a series-day is a bounded unit of work
regardless of history length or the number of duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import schemas

# The struct is never null and its null fields compare equal, so equi-joins on it keep every series.
# The hash comes first because sorting on a number is much faster than on a struct of strings.
SERIES_KEY = ["series_hash", "series"]
SERIES_DAY_KEY = ["series_hash", "event_date", "series"]


def filter_positive_prices(candles: DataFrame) -> DataFrame:
    """Keep candles with a positive open and close, for which a return is defined."""
    return candles.where((F.col("open") > 0) & (F.col("close") > 0))


def with_series_key(candles: DataFrame) -> DataFrame:
    """Add the `SERIES_KEY` columns."""
    listing_columns = schemas.LISTING.names
    return candles.withColumns(
        {
            "series_hash": F.xxhash64(*listing_columns),
            "series": F.struct(*listing_columns),
        }
    )


def collect_series_days(candles: DataFrame, *columns: str) -> DataFrame:
    """Collect `columns` of each series-day's distinct candles into a time-ordered `minutes` array.

    Partial aggregation removes duplicates before the shuffle.
    """
    minutes = F.sort_array(F.collect_set(F.struct("window_start", *columns)))
    dated_candles = with_series_key(candles).where(F.col("event_date").isNotNull())
    return dated_candles.groupBy(*SERIES_DAY_KEY).agg(minutes.alias("minutes"))


def deduplicate_series_candles(candles: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate candles and cluster them so that work per series-day needs no further shuffle."""
    return collect_series_days(candles, *columns).select(
        *SERIES_DAY_KEY, F.inline_outer("minutes")
    )


def aggregate_daily_open_close(candles: DataFrame) -> DataFrame:
    """Compute `day_open` and `day_close` per series-day from candles with positive prices."""
    return (
        with_series_key(filter_positive_prices(candles))
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.min_by("open", "window_start").alias("day_open"),
            F.max_by("close", "window_start").alias("day_close"),
        )
    )
