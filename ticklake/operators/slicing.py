"""Mitigate skew by splitting large groups into ordered slices of roughly equal size.

A window partitioned by symbol would put a third of the table in one task, and fixed time buckets
only move the skew to the opening minute. Instead, range boundaries come from a fixed-size sample:
a group gets a boundary after each slice's worth of sampled rows. A low-volume symbol stays in one
slice, while a high-volume one is split as often as needed, even within a single timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.columns import evaluate_once
from ticklake.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Exclusive upper bound on the boundary count across all groups, which limits the broadcast size.
MAX_BOUNDARIES = 2**15

# Session config key and default for the minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.ticklake.minSliceRows"
MIN_SLICE_ROWS = 50_000

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16


class RangeSlicer:
    """Assign rows to range slices within groups of `keys`, sorted by the non-null `order` columns.

    Boundaries are computed in one pass over a few columns of `like`, which may be a cheaper proxy
    for the rows to be sliced, such as the ticks before deduplication. They affect only task
    balance, never results, and are materialized before any task uses them.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._group = _group_hash(keys)
        self._order = order
        boundaries = _compute_boundaries(like, keys, order)
        arrow_boundaries = boundaries.toArrow()
        self._most_cuts = max(arrow_boundaries["size"].to_pylist(), default=0)
        self._cuts = like.sparkSession.createDataFrame(
            arrow_boundaries, boundaries.schema
        ).drop("size")

    @property
    def has_cuts(self) -> bool:
        """Whether any group is large enough to be split."""
        return self._most_cuts > 0

    def all_rows(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, which increases in sort order within a split group and is 0 elsewhere."""
        return (
            self._numbered(df, "left")
            if self.has_cuts
            else df.withColumn(SLICE_COLUMN, F.lit(0))
        )

    def heavy_rows(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN` as `all_rows` does, keeping only the groups that are split."""
        return self._numbered(df, "inner")

    def _numbered(self, df: DataFrame, how: str) -> DataFrame:
        """Assign slices by binary search over the group's boundaries, unrolled to stay in codegen."""
        sliced_df = df.join(
            F.broadcast(self._cuts), self._group == F.col("_group"), how
        )
        sliced_df = sliced_df.withColumn(SLICE_COLUMN, F.lit(0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            reached_boundary = self._has_reached(cut=f"{SLICE_COLUMN} | {2**bit - 1}")
            slice_index = F.expr(
                f"if({reached_boundary}, {SLICE_COLUMN} | {2**bit}, {SLICE_COLUMN})"
            )
            sliced_df = sliced_df.withColumn(SLICE_COLUMN, slice_index)
        # Tracing a join key back through the search steps would take the optimizer exponential time.
        return sliced_df.select(
            *df.columns, evaluate_once(F.col(SLICE_COLUMN)).alias(SLICE_COLUMN)
        )

    def _has_reached(self, cut: str) -> str:
        """Build SQL testing if a row sorts at or after boundary `cut`, avoiding slow struct comparison."""
        *leading, last = (
            (f"get({_boundary_column_name(name)}, {cut})", name) for name in self._order
        )
        condition = "{} <= `{}`".format(*last)
        for boundary, name in reversed(leading):
            condition = (
                f"{boundary} <= `{name}` AND ({boundary} < `{name}` OR {condition})"
            )
        return condition


def _compute_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per large group, with an array of boundaries for each `order` column."""
    spark = df.sparkSession
    num_buckets = (
        min(_SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_BOUNDARIES)
        * _SAMPLES_PER_SLICE
    )
    sort_keys_df = df.select(_group_hash(keys).alias("_group"), *order)
    row_hash = F.xxhash64(*sort_keys_df.columns)
    samples = sort_keys_df.groupBy(F.pmod(row_hash, F.lit(num_buckets))).agg(
        F.count("*").alias("stands_for"),
        *(F.min_by(name, row_hash).alias(name) for name in sort_keys_df.columns),
    )

    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    step = F.greatest(F.lit(_SAMPLES_PER_SLICE), F.ceil(min_rows / F.avg("stands_for")))
    boundaries = F.filter(
        "draws", lambda _, index: (index > 0) & (index % F.col("step") == 0)
    )
    return (
        samples.groupBy("_group")
        .agg(
            F.sort_array(F.collect_list(F.struct(*order))).alias("draws"),
            step.alias("step"),
        )
        .where(F.size("draws") > 2 * F.col("step"))
        .select("_group", boundaries.alias("cuts"))
        .select(
            "_group",
            F.size("cuts").alias("size"),
            *(F.col("cuts")[name].alias(_boundary_column_name(name)) for name in order),
        )
    )


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless: the groups just share boundaries."""
    return F.xxhash64(*keys)


def _boundary_column_name(column: str) -> str:
    return f"_cuts_{column}"
