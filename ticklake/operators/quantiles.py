"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in a single task's memory. This module
instead ranks a histogram of the values with a distributed cumulative count, then selects the
values at the target ranks with a regular aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.prices import weighted_mean
from ticklake.operators.running import (
    Measure,
    WindowFrame,
    with_running_measures,
    total,
)
from ticklake.storage.scratch import materialize


def with_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    value_columns: str | Sequence[str],
    count_column: str,
    extra_measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Add the counts that `quantile` needs to a histogram with one row per group and value.

    Adds `_rank` (the cumulative count), `_of` (the group's total count) and any `extra_measures`.
    """
    measures = {
        "_rank": total(count_column),
        "_of": total(count_column, WindowFrame.ALL_ROWS),
        **(extra_measures or {}),
    }
    order = [value_columns] if isinstance(value_columns, str) else value_columns
    return with_running_measures(materialize(histogram), keys, order, measures)


def quantile(value_column: str, fraction: float) -> Column:
    """Aggregate a `with_cumulative_counts` group to its linearly interpolated quantile."""
    position = (F.col("_of") - 1) * fraction
    lower = F.min(F.when(F.col("_rank") > F.floor(position), F.col(value_column)))
    upper = F.min(F.when(F.col("_rank") > F.ceil(position), F.col(value_column)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def discrete_percentile(value_column: str, percent: float) -> Column:
    """Aggregate a `with_cumulative_counts` group to its nearest-rank percentile."""
    return F.min(
        F.when(
            F.col("_rank") * 100.0 >= F.col("_of") * float(percent), F.col(value_column)
        )
    )


def lower_tail_mean(value_column: str, count_column: str, percent: float) -> Column:
    """Average the lowest `percent` of a `with_cumulative_counts` group, rounding the row count up."""
    remaining_count = F.ceil(F.col("_of") * percent / 100) - (
        F.col("_rank") - F.col(count_column)
    )
    return weighted_mean(
        value_column,
        F.greatest(F.lit(0), F.least(F.col(count_column), remaining_count)),
    )
