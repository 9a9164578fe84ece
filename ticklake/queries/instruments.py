"""Queries that match ticks and prices against instrument reference data."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import instruments
from ticklake.plans.dimensions import load_starting_prices, store_sector_history
from ticklake.sources.inputs import FALLBACK_PRICES, FEED_CLOSES, INSTRUMENTS, TICKS
from ticklake.storage.lakehouse import Lakehouse


def seed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's starting price: its latest feed close if positive, else a fallback.

    Instruments with neither are dropped. If the feed cannot be read, only the static fallback
    prices are used.
    """
    listings = INSTRUMENTS.read(spark, data_dir)
    fallback = FALLBACK_PRICES.read(spark, data_dir)
    return load_starting_prices(listings, fallback, FEED_CLOSES.path(data_dir))


def enrich_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks for listed symbols, enriched with the instrument's exchange and sector.

    `corrected` flags ticks whose original exchange or sector was missing or different.
    """
    return instruments.enrich(
        TICKS.read(spark, data_dir), INSTRUMENTS.read(spark, data_dir)
    )


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that occur in ticks but not in the instrument list.

    Matching is case- and whitespace-sensitive, so this finds misspellings as well as new listings.
    """
    ticks = TICKS.read(spark, data_dir)
    return instruments.find_unlisted_symbols(ticks, INSTRUMENTS.read(spark, data_dir))


def quote_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a model bid/ask around each trade price, with floors on price, spread and size."""
    return instruments.compute_model_quotes(TICKS.read(spark, data_dir))


def symbol_sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each symbol's sector, derived from its ticks.

    Each version is valid from its start date until the next version's start date, so historical
    ticks can be reported under the sector in effect at the time.
    """
    return store_sector_history(Lakehouse.scratch(spark), TICKS.read(spark, data_dir))
