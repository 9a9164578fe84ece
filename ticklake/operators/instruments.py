"""Enrich and validate ticks and feed prices against the instrument list.

The joins have no hints: Spark broadcasts the list while it is below the session's broadcast
threshold, and falls back to a shuffle join with skew handling if it grows larger.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.prices import to_decimal

# Quote model parameters: minimum price, minimum spread, spread-to-price ratio and minimum size.
MIN_PRICE = 0.01
MIN_BAND = Decimal("0.05")
BAND_RATIO = Decimal("0.0002")
MIN_SIZE = 1


def enrich(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return listed ticks with the reference exchange and sector, flagging changes as `corrected`."""
    source_ticks = ticks.withColumnsRenamed(
        {"exchange": "sent_exchange", "sector": "sent_sector"}
    )
    matches_reference = F.col("sent_exchange").eqNullSafe(F.col("exchange"))
    matches_reference &= F.col("sent_sector").eqNullSafe(F.col("sector"))
    return source_ticks.join(instruments, "symbol").select(
        "tick_id",
        "symbol",
        "event_time",
        "ltp",
        "volume",
        "exchange",
        "sector",
        "feed_symbol",
        (~matches_reference).alias("corrected"),
    )


def with_listed_flag(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add `listed`: whether the symbol is in the instrument list, or null for a null symbol."""
    listed_symbols = instruments.select("symbol", F.lit(True).alias("listed"))
    is_listed = F.when(F.col("symbol").isNotNull(), F.col("listed").isNotNull())
    return ticks.join(listed_symbols, "symbol", "left").withColumn("listed", is_listed)


def find_unlisted_symbols(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return unlisted symbols with their tick counts and first and last arrival times."""
    return (
        ticks.where(F.col("symbol").isNotNull())
        .join(instruments, "symbol", "anti")
        .groupBy("symbol")
        .agg(
            F.count_distinct("tick_id").alias("ticks"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def filter_valid_closes(feed: DataFrame) -> DataFrame:
    """Keep feed rows with a finite, positive close. NaN is dropped as it sorts above infinity."""
    return feed.where((F.col("close") > 0) & (F.col("close") < float("inf")))


def get_latest_closes(feed: DataFrame) -> DataFrame:
    """Return the latest non-null, non-NaN close per feed symbol, even if it is not positive."""
    latest = F.max(F.struct("bar_time", "fetched_at", "close")).alias("latest")
    numeric_closes = feed.where(F.col("close").isNotNull() & ~F.isnan("close"))
    return (
        numeric_closes.groupBy("feed_symbol")
        .agg(latest)
        .select("feed_symbol", "latest.*")
    )


def resolve_starting_prices(
    instruments: DataFrame, closes: DataFrame, fallback_prices: DataFrame
) -> DataFrame:
    """Return each instrument's close from `get_latest_closes` if positive, else its fallback price."""
    has_feed_price = F.col("close").isNotNull()
    return (
        instruments.join(closes.where(F.col("close") > 0), "feed_symbol", "left")
        .join(fallback_prices, "symbol", "left")
        .select(
            "symbol",
            "exchange",
            "sector",
            F.coalesce("close", "fallback_price").alias("price"),
            F.when(has_feed_price, "feed").otherwise("fallback").alias("price_source"),
            "bar_time",
        )
        .where(F.col("price").isNotNull())
    )


def compute_model_quotes(ticks: DataFrame) -> DataFrame:
    """Compute a model bid and ask around each traded price, rounding in exact decimal arithmetic."""
    price = F.greatest("ltp", F.lit(MIN_PRICE))
    band = F.greatest(F.lit(MIN_BAND), to_decimal(price) * BAND_RATIO)

    def compute_quote(band_multiplier: str) -> Column:
        return F.round(to_decimal(price) + band * Decimal(band_multiplier), 2).cast(
            "double"
        )

    return ticks.where(F.col("ltp").isNotNull()).select(
        "tick_id",
        "symbol",
        price.alias("price"),
        band.cast("double").alias("band"),
        compute_quote("-0.5").alias("model_bid"),
        compute_quote("0.5").alias("model_ask"),
        F.when(F.col("volume") < MIN_SIZE, MIN_SIZE)
        .otherwise(F.col("volume"))
        .alias("trade_size"),
    )
