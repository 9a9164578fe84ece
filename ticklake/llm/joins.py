"""Join narrow lookup tables to wide DataFrames, avoiding a shuffle of the wide side if possible."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.columns import as_column
from ticklake.storage.scratch import materialize_narrow, make_unique_name

# Session config key and default for the lookup table broadcast threshold, in bytes.
MAX_BROADCAST_SETTING = "spark.ticklake.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 2**20

_HASH_TABLE_BYTES_PER_ROW = 64


def materialize_lookup(lookup: DataFrame, extra_bytes: int = 0) -> DataFrame:
    """Materialize `lookup` and add a broadcast hint if its estimated size is within the threshold.

    Columns must be fixed-width: eight bytes each, plus a total of `extra_bytes` per row for arrays.
    Larger tables fall back to a shuffle join. Because they are read from a plain scan rather than
    an aggregation, adaptive query execution can split the join's skewed partitions.
    """
    materialized = materialize_narrow(lookup)
    max_bytes = int(
        lookup.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    row_bytes = _HASH_TABLE_BYTES_PER_ROW + 8 * len(materialized.columns) + extra_bytes
    return (
        F.broadcast(materialized)
        if materialized.count() * row_bytes <= max_bytes
        else materialized
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column | str,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup` without column name collisions and add the columns from `build_columns`.

    `build_columns` receives the `lookup` row whose first column equals `key` as a struct, or null
    if there is no match.
    """
    key_col = make_unique_name("key")
    struct_col = make_unique_name("fact")
    packed = lookup.select(lookup[0].alias(key_col), F.struct("*").alias(struct_col))
    joined = df.join(packed, as_column(key).eqNullSafe(F.col(key_col)), "left")
    return joined.withColumns(dict(build_columns(F.col(struct_col)))).drop(
        key_col, struct_col
    )


def semi_join(df: DataFrame, key: Column | str, keys: DataFrame) -> DataFrame:
    """Return rows whose `key` is in the first column of `keys`, using null-safe equality."""
    return _join_to_keys(df, key, keys, "left_semi")


def anti_join(df: DataFrame, key: Column | str, keys: DataFrame) -> DataFrame:
    """Return the rows that `semi_join` excludes."""
    return _join_to_keys(df, key, keys, "left_anti")


def _join_to_keys(
    df: DataFrame, key: Column | str, keys: DataFrame, how: str
) -> DataFrame:
    key_col = make_unique_name("key")
    return df.join(
        keys.select(keys[0].alias(key_col)),
        as_column(key).eqNullSafe(F.col(key_col)),
        how,
    )
