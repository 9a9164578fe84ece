"""Tests that operators which split skewed groups match single-task reference results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import values
from ticklake.operators import running as scans
from ticklake.operators.components import connected_components
from ticklake.operators.frames import create_small_df
from ticklake.operators.quantiles import quantile, with_cumulative_counts
from ticklake.operators.running import WindowFrame
from ticklake.operators.slicing import SLICE_COLUMN, RangeSlicer
from ticklake.schemas import LONG, STRING, schema
from ticklake.session import settings

ORDER_COLUMNS = ["time", "id"]

MEASURES = {
    "sum_so_far": scans.total("value"),
    "sum_of_all": scans.total("value", WindowFrame.ALL_ROWS),
    "earlier_high": scans.running_max("value", WindowFrame.EARLIER_ROWS),
    "low_so_far": scans.running_min("value"),
    "last_rare": scans.running_last("rare", WindowFrame.EARLIER_ROWS),
}


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Build a DataFrame with two hot keys (one null) and about half its rows at one timestamp."""
    rng = random.Random(3)
    rows = (
        {
            "key": rng.choice(
                ["hot"] * 4 + [None] * 2 + [f"quiet {rng.randrange(200)}"]
            ),
            "time": rng.choice([500, rng.randrange(1000)]),
            "id": row_id,
            "value": rng.choice([None, rng.randint(-999, 999)]),
            "rare": row_id if rng.random() < 0.003 else None,
        }
        for row_id in rng.sample(range(10**6), 6000)
    )
    return create_small_df(
        spark, rows, schema(key=STRING, time=LONG, id=LONG, value=LONG, rare=LONG)
    )


def group_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


def reference_window_scan(df: DataFrame) -> DataFrame:
    def apply_window(measure: scans.Measure):
        window = group_window().rowsBetween(
            Window.unboundedPreceding, measure.over.value
        )
        return measure.aggregate(measure.value).over(window)

    return df.withColumns(
        {name: apply_window(measure) for name, measure in MEASURES.items()}
    )


def test_slice_size_is_bounded_despite_tied_timestamps(skewed, tiny_slices):
    sliced_df = RangeSlicer(skewed, ["key"], ORDER_COLUMNS).all_rows(skewed)
    assert (
        max(Counter(values(sliced_df, "key", SLICE_COLUMN)).values())
        < skewed.count() / 40
    )


def test_groups_that_fit_in_one_task_are_not_sliced(skewed):
    assert not RangeSlicer(skewed, ["key"], ORDER_COLUMNS).has_cuts
    actual_df = scans.with_running_measures(skewed, ["key"], ORDER_COLUMNS, MEASURES)
    assert_same_rows(actual_df.toArrow(), reference_window_scan(skewed).toArrow())


def test_sliced_scan_matches_reference_window(skewed, tiny_slices):
    actual_df = scans.with_running_measures(skewed, ["key"], ORDER_COLUMNS, MEASURES)
    assert_same_rows(actual_df.toArrow(), reference_window_scan(skewed).toArrow())


def test_slice_boundaries_from_unrepresentative_data_do_not_change_results(
    skewed, tiny_slices
):
    proxy_df = skewed.withColumn("time", F.col("time") * 3 - 700)
    actual_df = scans.with_running_measures(
        skewed, ["key"], ORDER_COLUMNS, MEASURES, like=proxy_df
    )
    assert_same_rows(actual_df.toArrow(), reference_window_scan(skewed).toArrow())


def test_scan_plan_avoids_single_partition_at_high_parallelism(
    spark, tiny_slices, capsys
):
    df = spark.range(200_000).withColumns(
        {"time": F.col("id") % 977, "key": F.col("id") % 2}
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        scans.with_running_measures(
            df, ["key"], ORDER_COLUMNS, {"rank": scans.total(F.lit(1))}
        ).explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_scan_by_block_matches_reference_window(skewed):
    df = skewed.fillna({"key": ""}).withColumn("block", F.floor(F.col("time") / 50))
    actual_df = scans.with_running_measures_by_block(
        df, ["key"], "block", ORDER_COLUMNS, MEASURES
    )
    expected_df = reference_window_scan(df)
    assert_same_rows(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_pairs_across_slice_boundaries_are_counted_once(skewed, tiny_slices):
    diff = F.col("value") - F.col("previous_value")
    measures = {
        "rows": scans.total(F.lit(1)),
        "path": scans.total(F.abs(diff)),
        "jump": scans.running_max(diff),
    }
    lagged_df = skewed.withColumn("previous_value", F.lag("value").over(group_window()))
    expected_df = lagged_df.groupBy("key").agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    actual_df = scans.aggregate_consecutive_pairs(
        skewed, ["key"], ORDER_COLUMNS, measures
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_quantiles_match_numpy(skewed, tiny_slices):
    probabilities = [0, 0.05, 0.5, 0.95, 1]
    df = skewed.dropna(subset=["value"])
    histogram_df = with_cumulative_counts(
        df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    actual_df = histogram_df.groupBy("key").agg(
        F.array(*(quantile("value", p) for p in probabilities))
    )
    groups = {}
    for key, value in values(df, "key", "value"):
        groups.setdefault(key, []).append(value)
    assert dict(actual_df.collect()) == {
        key: pytest.approx(np.quantile(group, probabilities).tolist())
        for key, group in groups.items()
    }


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(1000), 300)
    chain, star = nodes[:150], nodes[150:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    edges_df = create_small_df(
        spark, ({"a": a, "b": b} for a, b in edges), schema(a=LONG, b=LONG)
    )
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert values(connected_components(edges_df, "a", "b"), "node", "root") == sorted(
        expected.items()
    )
