"""Exponential smoothing over full histories, with each task processing one series-day at a time.

The recurrence `y = w * x + d * y_prev`, with `d = 1 - w`, is linear. Step `i` of a day that
starts in state `s` therefore gives `d**i * (s + sum(w * x_j / d**j for j <= i))`, which is a
running sum. The start states are derived from one summary row per day.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.running import propagate_block_state
from ticklake.operators.series import SERIES_KEY, SERIES_DAY_KEY

# Keeps d**-1440, for the last minute of a full day, well inside the range of a double.
MAX_WEIGHT = 1 / 3


class SmoothingSpec(NamedTuple):
    """A column to smooth and its smoothing factor, the weight of each new value.

    The column may have leading nulls in a series. The result is undefined for those rows.
    """

    column: str
    weight: float

    def decay(self, steps: Column | str) -> Column:
        """Return the decay factor after `steps` steps."""
        return F.pow(F.lit(1 - self.weight), steps)

    def inflated(self) -> Column:
        """Return the row's term in its day's running sum, `w * x / d**step`."""
        return F.coalesce(self.column, F.lit(0.0)) * self.weight / self.decay("step")


def with_exponential_smoothing(
    candles: DataFrame, outputs: Mapping[str, SmoothingSpec]
) -> DataFrame:
    """Add exponentially smoothed columns, each seeded with its first non-null input.

    `candles` must be deduplicated and have `step`, the 1-based row number within the series-day.
    """
    if not all(0 < output.weight <= MAX_WEIGHT for output in outputs.values()):
        raise ValueError(
            f"Smoothing weights must lie above 0 and not above {MAX_WEIGHT:.3f}."
        )

    def build_state(build_field: Callable[[str, SmoothingSpec], Column]) -> Column:
        return F.struct(
            *(build_field(name, output).alias(name) for name, output in outputs.items())
        )

    def update_state(state: Column, summary: Column) -> Column:
        return build_state(
            lambda name, output: output.decay(summary["steps"])
            * (state[name] + summary[name]["inflated"])
        )

    daily_summaries = candles.groupBy(*SERIES_DAY_KEY).agg(
        F.count("*").alias("steps"),
        *(_day_summary(output).alias(name) for name, output in outputs.items()),
    )
    start_states = propagate_block_state(
        daily_summaries,
        SERIES_KEY,
        "event_date",
        build_state(_initial_state),
        update_state,
    )

    day_window = Window.partitionBy(*SERIES_DAY_KEY).orderBy("step")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    smoothed = (
        (
            output.decay("step")
            * (F.col("state")[name] + F.sum(output.inflated()).over(running_window))
        )
        for name, output in outputs.items()
    )
    return (
        candles.join(start_states, SERIES_DAY_KEY)
        .withColumns(dict(zip(outputs, smoothed)))
        .drop("state")
    )


def _day_summary(output: SmoothingSpec) -> Column:
    has_input = F.col(output.column).isNotNull()
    return F.struct(
        F.sum(output.inflated()).alias("inflated"),
        F.min_by(output.column, F.when(has_input, F.col("step"))).alias("first"),
        F.count_if(~has_input).alias("idle_steps"),
    )


def _initial_state(name: str, output: SmoothingSpec) -> Column:
    """Aggregate daily summaries to the state that decays to the first input over the leading nulls."""
    summary = F.col(name)
    first_input = F.min_by(
        summary["first"], F.when(summary["first"].isNotNull(), F.col("event_date"))
    )
    return first_input / output.decay(F.sum(summary["idle_steps"]))
