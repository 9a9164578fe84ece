"""Kinds of trading days: k-means over each symbol-day's activity, range and spread.

The search starts from equal groups in order of activity rather than from random seeds. The
result is then never worse than that plain grouping, does not depend on the partitioning, and
keeps its numbering from quiet to busy between runs.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.prices import BASIS_POINTS, relative_change, has_variation
from ticklake.operators.running import WindowFrame, with_running_measures, total
from ticklake.operators.series import deduplicate_series_candles
from ticklake.storage.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ["log_ticks", "range_pct", "spread_bps"]

_SCALED_FEATURES = [f"scaled_{name}" for name in FEATURES]

# The search ends once no more than this share of the days would still change cluster.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_PASSES = 200

Centroids = dict[int, tuple[float, ...]]


def compute_day_features(candles: DataFrame) -> DataFrame:
    """The three `FEATURES` per symbol and day."""
    usable = candles.where(
        (F.col("low") > 0) & (F.col("close") > 0) & (F.col("tick_count") > 0)
    )
    spread = F.col("avg_spread") / F.col("close") * BASIS_POINTS
    minutes = usable.withColumns(
        {"range_pct": relative_change("low", "high"), "spread_bps": spread}
    )
    return (
        deduplicate_series_candles(minutes, "tick_count", "range_pct", "spread_bps")
        .groupBy("series.symbol", "event_date")
        .agg(
            F.log(F.sum("tick_count")).alias("log_ticks"),
            F.avg("range_pct").alias("range_pct"),
            F.avg("spread_bps").alias("spread_bps"),
        )
    )


def cluster_days(candles: DataFrame, clusters: int = 4) -> DataFrame:
    """`day_features` with the `cluster_id` that k-means gives them after standard scaling.

    If the search does not settle, it logs a warning and returns the clusters of its last pass.
    """
    days = _standardize_features(materialize(compute_day_features(candles)))
    centres, _ = _update_centroids(_assign_ntile_groups(days, clusters), F.col("group"))
    members = F.lit(None)
    for _ in range(_MAX_PASSES if centres else 0):
        nearest = _nearest_centroid(centres)["cluster"]
        centres, moved = _update_centroids(days, nearest, previous=members)
        if (
            not _reseed_empty_clusters(days, centres, clusters)
            and moved <= _CONVERGENCE_TOLERANCE
        ):
            break
        members = nearest
    else:
        if centres:
            log.warning("The clusters have not settled in %d passes.", _MAX_PASSES)
    return days.select(
        "symbol", "event_date", *FEATURES, members.cast("int").alias("cluster_id")
    )


def _standardize_features(days: DataFrame) -> DataFrame:
    moments = days.select(
        *(
            F.array(F.avg(name), F.when(has_variation(name), F.stddev_pop(name)))
            for name in FEATURES
        )
    ).first()
    return days.withColumns(
        {
            scaled: (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
            for scaled, name, (mean, deviation) in zip(
                _SCALED_FEATURES, FEATURES, moments
            )
        }
    )


def _assign_ntile_groups(days: DataFrame, groups: int) -> DataFrame:
    """Add `group` as `ntile` would, counted from zero, without sorting all days in one task."""
    counts = {"rank": total(F.lit(1)), "days": total(F.lit(1), WindowFrame.ALL_ROWS)}
    size = F.floor(F.col("days") / groups)
    larger = F.col("days") % groups
    starts = (
        group * size + F.least(F.lit(group), larger) for group in range(1, groups)
    )
    group = sum(((F.col("rank") > start).cast("int") for start in starts), F.lit(0))
    ranked = with_running_measures(
        days, [], ["log_ticks", "symbol", "event_date"], counts
    )
    return ranked.withColumn("group", group)


def _nearest_centroid(centres: Centroids) -> Column:
    """The squared `distance` to the nearest centre, and its `cluster`.

    The centres are one array value rather than many numbers, so a new pass compiles no new code.
    """
    options = ", ".join(
        f"struct({cluster} AS cluster, array({', '.join(f'{value!r}D' for value in centre)}) AS at)"
        for cluster, centre in centres.items()
    )
    distance = " + ".join(
        f"pow({name} - c.at[{index}], 2)" for index, name in enumerate(_SCALED_FEATURES)
    )
    rated = f"struct({distance} AS distance, c.cluster AS cluster)"
    return F.expr(f"array_min(transform(array({options}), c -> {rated}))")


def _update_centroids(
    days: DataFrame, members: Column, previous: Column | None = None
) -> tuple[Centroids, float]:
    """The mean of each cluster, and the share of the days whose cluster is not `previous`."""
    stayed = F.lit(False) if previous is None else members.eqNullSafe(previous)
    found = (
        days.groupBy(members.alias("cluster"))
        .agg(
            F.array(*map(F.avg, _SCALED_FEATURES)).alias("centre"),
            F.count("*").alias("days"),
            F.count_if(~stayed).alias("moved"),
        )
        .collect()
    )
    centres = {row.cluster: tuple(row.centre) for row in found}
    # A cluster that only now has members does not count as settled, however few they are.
    if not found or any(row.moved == row.days for row in found):
        return centres, 1.0
    return centres, sum(row.moved for row in found) / sum(row.days for row in found)


def _reseed_empty_clusters(days: DataFrame, centres: Centroids, clusters: int) -> bool:
    """Give each empty cluster the day farthest from all centres, and say if there was one."""
    reseeded = False
    for cluster in sorted(set(range(clusters)) - centres.keys()):
        farthest = F.max(
            F.array(_nearest_centroid(centres)["distance"], *_SCALED_FEATURES)
        )
        distance, *day = days.select(farthest).first()[0]
        if distance < 1e-20:
            break
        centres[cluster] = tuple(day)
        reseeded = True
    return reseeded
