"""Time filters that are pushed down to the scan to prune date partitions and skip row groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import MINUTE, add_seconds, utc_date


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Return a column's maximum timestamp as a literal, for use as "now" on stored data."""
    max_micros = df.select(F.unix_micros(F.max(column))).first()[0]
    return F.timestamp_micros(F.lit(max_micros).cast("long"))


def since(df: DataFrame, time_column: str, start: Column) -> DataFrame:
    """Keep rows at or after `start`. Also filters `event_date`, if present, to prune partitions."""
    if "event_date" in df.columns:
        df = df.where(F.col("event_date") >= utc_date(start))
    return df.where(F.col(time_column) >= start)


def filter_recent(
    df: DataFrame, time_column: str, now: Column, minutes: int
) -> DataFrame:
    """Keep rows that are less than `minutes` old as of `now`."""
    start = add_seconds(now, -minutes * MINUTE)
    return since(df, time_column, start).where(F.col(time_column) > start)
