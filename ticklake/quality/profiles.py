"""Exact daily column profiles and day-over-day distribution drift.

Static rules miss a feed that quotes in the wrong currency or drops an exchange, but both show up
as drift. All statistics are computed from a distributed histogram that no single task holds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from ticklake.functions.clock import utc_date
from ticklake.operators.frames import collect_distinct_values
from ticklake.operators.quantiles import quantile, with_cumulative_counts
from ticklake.operators.running import WindowFrame, total
from ticklake.storage.scratch import materialize

TICK_COLUMNS = ("symbol", "exchange", "sector", "side", "ltp", "bid", "ask", "volume")

_GROUP_KEY = ["data_date", "column_name"]

# Non-null columns that encode a value. `whole` distinguishes integers that are equal as doubles.
_VALUE_COLUMNS = ["number", "whole", "text"]


def profile_ticks(ticks: DataFrame) -> DataFrame:
    """Run `compute_daily_profiles` on the distinct ticks, valid or not, by arrival date."""
    dated_ticks = ticks.select(
        "tick_id", utc_date("received_at").alias("day"), *TICK_COLUMNS
    )
    return compute_daily_profiles(dated_ticks.distinct(), "day", TICK_COLUMNS)


def compute_daily_profiles(
    df: DataFrame, date_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and distinct counts, min, median, max and drift per day and column.

    `shift` measures drift from the previous day with data, from 0 (identical) to 1 (disjoint). It
    is the Kolmogorov-Smirnov distance for numbers and the total variation distance for strings,
    and is null if either day has no non-null values.
    """
    data_types = {name: df.schema[name].dataType for name in columns}
    unpivoted_values = F.inline(
        F.array(
            *(_value_struct(name, data_type) for name, data_type in data_types.items())
        )
    )
    histogram = materialize(
        df.select(F.col(date_column).alias("data_date"), unpivoted_values)
        .groupBy(*_GROUP_KEY, *_VALUE_COLUMNS)
        .agg(F.count("*").alias("rows"), F.count_if("filled").alias("now"))
    )
    previous_day_measures = {
        "before_so_far": total("before"),
        "all_before": total("before", WindowFrame.ALL_ROWS),
    }
    cumulative_counts = with_cumulative_counts(
        _with_previous_day_counts(histogram),
        _GROUP_KEY,
        _VALUE_COLUMNS,
        "now",
        previous_day_measures,
    )

    def proportion_diff(current_column: str, previous_column: str) -> Column:
        return F.abs(
            F.try_divide(current_column, "_of")
            - F.try_divide(previous_column, "all_before")
        )

    numeric_columns = [
        name
        for name, data_type in data_types.items()
        if isinstance(data_type, NumericType)
    ]
    is_numeric = F.col("column_name").isin(numeric_columns)
    is_present = F.col("now") > 0
    drift = F.when(is_numeric, F.max(proportion_diff("_rank", "before_so_far")))
    return (
        cumulative_counts.withColumn(
            "value", F.when(is_numeric & is_present, F.col("number"))
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("now")).alias("null_rows"),
            F.count_if(is_present).alias("distinct_values"),
            F.min("value").alias("min_value"),
            quantile("value", 0.5).alias("median_value"),
            F.max("value").alias("max_value"),
            drift.otherwise(F.sum(proportion_diff("now", "before")) / 2).alias("shift"),
        )
    )


def _value_struct(column: str, data_type: DataType) -> Column:
    def cast_or_default(
        matches_type: bool, default: Column, target_type: str
    ) -> Column:
        value = F.col(column) if matches_type else F.lit(None)
        return F.coalesce(value.cast(target_type), default)

    return F.struct(
        F.lit(column).alias("column_name"),
        F.col(column).isNotNull().alias("filled"),
        cast_or_default(isinstance(data_type, NumericType), F.lit(0), "double").alias(
            "number"
        ),
        cast_or_default(isinstance(data_type, IntegralType), F.lit(0), "long").alias(
            "whole"
        ),
        cast_or_default(
            not isinstance(data_type, NumericType), F.lit(""), "string"
        ).alias("text"),
    )


def _with_previous_day_counts(histogram: DataFrame) -> DataFrame:
    """Add each value's previous-day count as `before`, including values that no longer occur."""
    dates = F.lit(sorted(collect_distinct_values(histogram, "data_date"))).cast(
        "array<date>"
    )
    next_date = F.get(dates, F.array_position(dates, F.col("data_date")).cast("int"))
    previous_counts = histogram.withColumns(
        {
            "data_date": next_date,
            "before": F.col("now"),
            "now": F.lit(0),
            "rows": F.lit(0),
        }
    )
    return (
        histogram.withColumn("before", F.lit(0))
        .unionByName(previous_counts.dropna(subset="data_date"))
        .groupBy(*_GROUP_KEY, *_VALUE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in ("rows", "now", "before")))
    )
