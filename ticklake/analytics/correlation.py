"""Correlations of hourly returns between symbols, computed by block matrix multiplication.

A self-join on the hour would emit every pair of symbols once per hour. Instead, symbols are hashed
into blocks, and a task multiplies the histories of two blocks to get one tile of the correlation
matrix. Pairs are never shuffled, and only those in the result are emitted as rows.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.analytics.market import compute_mean_returns
from ticklake.functions.clock import HOUR, period_number
from ticklake.functions.prices import FLOAT_TOLERANCE
from ticklake.operators.components import connected_components
from ticklake.session import get_shuffle_partitions
from ticklake.storage.scratch import materialize

MIN_COMMON_HOURS = 10
BLOCK_SYMBOLS = 512

# Target maximum block size (hours x symbols). Longer histories get fewer symbols per block.
_BLOCK_CELLS = 4_000_000

# A variance below this fraction of its sum of squares suffers from catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4


class _Tile(NamedTuple):
    """Symbol pairs from two blocks with enough common hours. `a` and `b` index into `symbols`."""

    symbols: np.ndarray
    a: np.ndarray
    b: np.ndarray
    common_hours: np.ndarray
    correlation: np.ndarray


def build_return_histories(candles: DataFrame) -> DataFrame:
    """Return one row per symbol, with hour numbers in `hours` and the matching mean `returns`."""
    hourly_return = F.struct(period_number("period", HOUR).alias("hour"), "value")
    return (
        compute_mean_returns(candles, HOUR)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(hourly_return)).alias("all"))
        .select(
            "symbol",
            F.col("all.hour").alias("hours"),
            F.col("all.value").alias("returns"),
        )
    )


def pair_correlations(
    candles: DataFrame,
    min_hours: int = MIN_COMMON_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol pair's correlation over its common hours, null if either is constant."""

    def tile_to_pairs(tile: _Tile) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "symbol_a": tile.symbols[tile.a],
                "symbol_b": tile.symbols[tile.b],
                "common_hours": tile.common_hours,
                "correlation": tile.correlation,
            }
        )

    schema = "symbol_a string, symbol_b string, common_hours long, correlation double"
    histories = materialize(build_return_histories(candles))
    return _map_tiles(histories, tile_to_pairs, schema, min_hours, block_symbols)


def correlated_groups(
    candles: DataFrame,
    threshold: float = 0.5,
    min_hours: int = MIN_COMMON_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Find connected components of symbols linked by correlations of at least `threshold`.

    Each tile computes its components locally and emits one row per symbol, so a fully connected
    group costs no more than a chain.
    """

    def find_local_components(tile: _Tile) -> pd.DataFrame:
        is_edge = tile.correlation >= threshold
        a = tile.a[is_edge]
        b = tile.b[is_edge]
        num_symbols = len(tile.symbols)
        return pd.DataFrame(
            {
                "symbol": tile.symbols,
                "local_root": tile.symbols[_label_components(num_symbols, a, b)],
                "links": np.bincount(np.concatenate([a, b]), minlength=num_symbols),
            }
        )

    schema = "symbol string, local_root string, links long"
    histories = materialize(build_return_histories(candles))
    local_components = materialize(
        _map_tiles(histories, find_local_components, schema, min_hours, block_symbols)
    )
    roots = connected_components(local_components, "symbol", "local_root").toDF(
        "symbol", "root"
    )
    members = (
        local_components.select("symbol", "links")
        .union(histories.select("symbol", F.lit(0)))
        .groupBy("symbol")
        .agg(F.sum("links").alias("links"))
        .join(roots, "symbol", "left")
        .withColumn("group_id", F.coalesce("root", "symbol"))
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("followers")
    )
    group_size = F.coalesce("followers", F.lit(0)) + 1
    return members.join(non_root_counts, "group_id", "left").select(
        "symbol", "group_id", group_size.alias("group_size"), "links"
    )


def build_history_matrix(
    histories: pd.DataFrame, hours: np.ndarray, missing: float
) -> np.ndarray:
    """Pivot `build_return_histories` rows into a symbol-by-hour matrix. `hours` must be sorted."""
    matrix = np.full((len(histories), len(hours)), missing)
    rows = np.repeat(np.arange(len(histories)), histories["hours"].map(len))
    columns = np.searchsorted(hours, np.concatenate(histories["hours"].to_list()))
    matrix[rows, columns] = np.concatenate(histories["returns"].to_list())
    return matrix


def _map_tiles(
    histories: DataFrame,
    tile_func: Callable[[_Tile], pd.DataFrame],
    schema: str,
    min_hours: int,
    block_symbols: int,
) -> DataFrame:
    """Apply `tile_func` to each tile, skipping symbols with too few hours to form a pair."""
    histories = histories.where(F.size("hours") >= min_hours)
    hour_span = F.max(F.element_at("hours", -1)) - F.min(F.element_at("hours", 1)) + 1
    num_symbols, num_hours = histories.select(
        F.count("*"), F.coalesce(hour_span, F.lit(1))
    ).first()
    block_symbols = max(1, min(block_symbols, _BLOCK_CELLS // num_hours))
    num_blocks = max(1, math.ceil(num_symbols / block_symbols))
    num_partitions = min(
        num_blocks * (num_blocks + 1) // 2,
        get_shuffle_partitions(histories.sparkSession),
    )
    return (
        histories.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(num_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInPandas(lambda pdf: tile_func(_correlate(pdf, min_hours)), schema)
    )


def _correlate(histories: pd.DataFrame, min_hours: int) -> _Tile:
    histories = histories.sort_values("symbol")
    hours = np.unique(np.concatenate(histories["hours"].to_list()))
    returns = build_history_matrix(histories, hours, missing=np.nan)
    left = np.flatnonzero(histories["block"] == histories["low"])
    right = np.flatnonzero(histories["block"] == histories["high"])

    observed = (~np.isnan(returns)).astype(float)
    values = np.nan_to_num(returns)
    common_hours = observed[left] @ observed[right].T
    pair_mask = common_hours >= min_hours
    if np.array_equal(left, right):
        pair_mask = np.triu(pair_mask, 1)
    rows, columns = np.nonzero(pair_mask)
    a = left[rows]
    b = right[columns]
    count = common_hours[pair_mask]

    def pairwise_dot(matrix_a: np.ndarray, matrix_b: np.ndarray) -> np.ndarray:
        return (matrix_a[left] @ matrix_b[right].T)[pair_mask]

    sum_a = pairwise_dot(values, observed)
    sum_b = pairwise_dot(observed, values)
    sum_sq_a = pairwise_dot(values**2, observed)
    sum_sq_b = pairwise_dot(observed, values**2)
    sum_sq_dev_a = sum_sq_a - sum_a**2 / count
    sum_sq_dev_b = sum_sq_b - sum_b**2 / count
    co_moment = pairwise_dot(values, values) - sum_a * sum_b / count
    is_stable = (sum_sq_dev_a > _ILL_CONDITIONED_THRESHOLD * sum_sq_a) & (
        sum_sq_dev_b > _ILL_CONDITIONED_THRESHOLD * sum_sq_b
    )

    correlation = np.full(len(count), np.nan)
    correlation[is_stable] = co_moment[is_stable] / np.sqrt(
        sum_sq_dev_a[is_stable] * sum_sq_dev_b[is_stable]
    )
    unstable_pairs = np.flatnonzero(~is_stable & (sum_sq_a > 0) & (sum_sq_b > 0))
    for start in range(0, len(unstable_pairs), len(returns)):
        batch = unstable_pairs[start : start + len(returns)]
        correlation[batch] = _stable_correlations(returns[a[batch]], returns[b[batch]])
    return _Tile(
        histories["symbol"].to_numpy(),
        np.minimum(a, b),
        np.maximum(a, b),
        count.astype(np.int64),
        np.clip(correlation, -1, 1),
    )


def _stable_correlations(returns_a: np.ndarray, returns_b: np.ndarray) -> np.ndarray:
    """Return row-wise correlations of mean-centred values, or NaN where either row is constant."""
    paired = np.where(np.isnan(returns_a + returns_b), np.nan, [returns_a, returns_b])
    row_max = np.nanmax(paired, axis=2)
    row_min = np.nanmin(paired, axis=2)
    has_variation = (
        row_max - row_min > FLOAT_TOLERANCE * np.maximum(row_max, -row_min)
    ).all(axis=0)
    centred = np.nan_to_num(paired - np.nanmean(paired, axis=2, keepdims=True))
    norm_products = np.where(
        has_variation, np.linalg.norm(centred, axis=2).prod(axis=0), np.nan
    )
    return centred.prod(axis=0).sum(axis=1) / norm_products


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its component. Edges are undirected."""
    labels = np.arange(num_nodes)
    while True:
        new_labels = labels[labels]
        np.minimum.at(new_labels, src, labels[dst])
        np.minimum.at(new_labels, dst, labels[src])
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
