"""Running totals, min/max and lagged values over groups that are too large for one task.

Each block of a group is scanned with a regular window. The contribution of the other blocks is
computed from one summary row per block and then combined with every row of the block.
"""

from collections.abc import Callable, Mapping, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.columns import as_column
from ticklake.operators.frames import join_null_safe
from ticklake.operators.slicing import SLICE_COLUMN, RangeSlicer

_GLOBAL_GROUP_KEY = "_whole_table"


class WindowFrame(Enum):
    """The upper bound of a window frame that starts at the first row of the group."""

    EARLIER_ROWS = -1
    ROWS_SO_FAR = Window.currentRow
    ALL_ROWS = Window.unboundedFollowing


class Measure(NamedTuple):
    """An aggregate that ignores nulls, with `combine` to merge earlier and later partial results."""

    value: Column | str
    over: WindowFrame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False

    def of_block(self, order: Sequence[str]) -> Column:
        """Build the aggregate for a block whose rows may be unsorted."""
        if not self.depends_on_order:
            return self.aggregate(self.value)
        return F.max_by(
            self.value, F.when(as_column(self.value).isNotNull(), F.struct(*order))
        )


def total(value: Column | str, frame: WindowFrame = WindowFrame.ROWS_SO_FAR) -> Measure:
    """Return a measure for the sum of `value`, which is null if there are no non-null values."""
    return Measure(value, frame, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.ROWS_SO_FAR
) -> Measure:
    """Return a measure for the maximum of `value`."""
    return Measure(value, frame, F.max, F.greatest)


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.ROWS_SO_FAR
) -> Measure:
    """Return a measure for the minimum of `value`."""
    return Measure(value, frame, F.min, F.least)


def running_last(
    value: Column | str, frame: WindowFrame = WindowFrame.ROWS_SO_FAR
) -> Measure:
    """Return a measure for the last non-null `value`."""
    return Measure(
        value,
        frame,
        lambda column: F.last(column, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
        depends_on_order=True,
    )


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `measures`, equivalent to a window partitioned by `keys` and ordered by `order`.

    `order` must be unique within each group. For `like`, see `RangeSlicer`.
    """
    like = df if like is None else like
    if not keys:
        # Use a constant key that is not a literal, since a literal would cause nested loop joins.
        global_key = {_GLOBAL_GROUP_KEY: F.col(order[0]).isNotNull()}
        df = df.withColumns(global_key)
        like = like.withColumns(global_key)
        return with_running_measures(
            df, [_GLOBAL_GROUP_KEY], order, measures, like
        ).drop(_GLOBAL_GROUP_KEY)
    slicer = RangeSlicer(like, keys, order)
    scan = _PrefixScan(keys, SLICE_COLUMN, order, measures)
    partial_df = scan.within_blocks(slicer.all_rows(df))
    if not slicer.has_cuts:
        return partial_df.drop(SLICE_COLUMN)
    # Safe to broadcast: one row per slice of a large group, so fewer than 2 * MAX_BOUNDARIES rows.
    carry_df = F.broadcast(scan.across_blocks(slicer.heavy_rows(df)))
    return scan.combined(
        join_null_safe(partial_df, carry_df, [*keys, SLICE_COLUMN], "left")
    ).drop(SLICE_COLUMN)


def aggregate_consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute per-group totals and min/max of expressions that compare consecutive rows.

    The expressions can reference each column of `df` and `previous_<column>`, which is null in a
    group's first row. This needs one pass fewer than `with_running_measures`: only a slice's first
    row lacks its predecessor, and it is deferred until each slice has been reduced to one row.
    """
    columns = [name for name in df.columns if name not in keys]
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    boundary_flags = {
        "_is_first": F.lag(order[0]).over(slice_window).isNull(),
        "_is_last": F.lead(order[0]).over(slice_window).isNull(),
    }
    is_first, is_last = map(F.col, boundary_flags)

    def aggregate_inner_rows(measure: Measure) -> Column:
        return measure.aggregate(F.when(~is_first, as_column(measure.value)))

    def aggregate_with_first_rows(name: str, measure: Measure) -> Column:
        return measure.aggregate(
            measure.combine(as_column(measure.value), F.col(f"_inner_{name}"))
        )

    return (
        RangeSlicer(df if like is None else like, keys, order)
        .all_rows(df)
        .withColumns(
            boundary_flags
            | {f"previous_{name}": F.lag(name).over(slice_window) for name in columns}
        )
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                aggregate_inner_rows(measure).alias(f"_inner_{name}")
                for name, measure in measures.items()
            ),
            *(F.max(F.when(is_first, F.col(name))).alias(name) for name in columns),
            *(
                F.max(F.when(is_last, F.col(name))).alias(f"_end_{name}")
                for name in columns
            ),
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(f"_end_{name}").over(group_window)
                for name in columns
            }
        )
        .groupBy(*keys)
        .agg(
            *(
                aggregate_with_first_rows(name, measure).alias(name)
                for name, measure in measures.items()
            )
        )
    )


def with_running_measures_by_block(
    df: DataFrame,
    keys: Sequence[str],
    block_column: str,
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add running `measures` to rows already split into bounded blocks, such as days of a series.

    `keys` and `block_column` must not be null. Rows already clustered by them are not reshuffled.
    """
    scan = _PrefixScan(keys, block_column, order, measures)
    partial_df = scan.within_blocks(df)
    return scan.combined(
        partial_df.join(scan.across_blocks(df), [*keys, block_column], "left")
    )


def propagate_block_state(
    summaries: DataFrame,
    keys: Sequence[str],
    block_column: str,
    initial_state: Column,
    update_state: Callable[[Column, Column], Column],
) -> DataFrame:
    """Propagate state across each group's blocks, for recurrences that are not plain aggregates.

    `summaries` has one row per block. `update_state(state, summary)` returns the state after a
    block. `initial_state` is the state before the first block and may be an aggregate of the
    summaries. The result has `keys`, `block_column` and `state`, the state at the block's start.
    """
    columns = [name for name in summaries.columns if name not in (*keys, block_column)]
    grouped_df = summaries.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(block_column, *columns))).alias("chain"),
        initial_state.alias("initial"),
    )
    states = F.aggregate(
        "chain",
        F.array("initial"),
        lambda acc, summary: F.array_append(
            acc, update_state(F.element_at(acc, -1), summary)
        ),
    )
    start_states = F.slice(states, 1, F.size("chain")).alias("state")
    return grouped_df.select(
        *keys,
        F.inline(
            F.arrays_zip(F.col("chain")[block_column].alias(block_column), start_states)
        ),
    )


class _PrefixScan(NamedTuple):
    """The three scan steps shared by `with_running_measures` and `with_running_measures_by_block`."""

    keys: Sequence[str]
    block: str
    order: Sequence[str]
    measures: Mapping[str, Measure]

    def within_blocks(self, df: DataFrame) -> DataFrame:
        """Compute the measures independently within each block."""
        window = Window.partitionBy(*self.keys, self.block).orderBy(*self.order)
        partial_columns = {}
        for name, measure in self.measures.items():
            frame = window.rowsBetween(Window.unboundedPreceding, measure.over.value)
            partial_columns[name] = measure.aggregate(measure.value).over(frame)
        return df.withColumns(partial_columns)

    def across_blocks(self, df: DataFrame) -> DataFrame:
        """Return one row per block with the measures over preceding blocks (all for `ALL_ROWS`)."""
        summaries = df.groupBy(self.block, *self.keys).agg(
            *(
                measure.of_block(self.order).alias(name)
                for name, measure in self.measures.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(self.block)
        carry_columns = []
        for name, measure in self.measures.items():
            frame_end = (
                WindowFrame.ALL_ROWS
                if measure.over is WindowFrame.ALL_ROWS
                else WindowFrame.EARLIER_ROWS
            )
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end.value)
            carry_columns.append(
                measure.aggregate(name).over(frame).alias(_carry_column_name(name))
            )
        return summaries.select(*self.keys, self.block, *carry_columns)

    def combined(self, joined_df: DataFrame) -> DataFrame:
        """Merge the joined within-block and across-block results into the final measures."""
        results = {}
        for name, measure in self.measures.items():
            combine = (
                F.coalesce if measure.over is WindowFrame.ALL_ROWS else measure.combine
            )
            results[name] = combine(F.col(_carry_column_name(name)), F.col(name))
        return joined_df.withColumns(results).drop(
            *map(_carry_column_name, self.measures)
        )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
