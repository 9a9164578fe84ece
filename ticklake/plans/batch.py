"""The periodic batch job: register, gate, models, tests, compact. Any scheduler can call it."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.operators.frames import count_all, create_empty_df, union_all
from ticklake.plans.marts import DAILY_MART, MARTS, build_models
from ticklake.quality import suites
from ticklake.quality.rules import ChecksFailed
from ticklake.storage.compaction import compact_layers, files_per_day
from ticklake.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from ticklake.storage.layers import register_layers

log = logging.getLogger(__name__)

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"

# A date partition below this size should be stored as a single file.
SMALL_DAY_BYTES = 32 * 2**20


class Step(NamedTuple):
    """The result of one batch step.

    `amount` counts the registered tables, the failed checks, or the rows of the built or
    compacted tables. `problems` lists failed checks, or tables that could not be compacted.
    """

    name: str
    status: str
    amount: int | None = None
    problems: tuple[str, ...] = ()


def run_batch(
    lake: Lakehouse, now: Column, instruments: DataFrame | None = None
) -> list[Step]:
    """Run the five steps in order. A failed check skips the remaining steps and needs no cleanup.

    `now` is the reference time for the quality gate's freshness check. If `instruments` is
    provided, the gate also requires the stricter quality checkpoint on recent ticks to pass.
    """
    read_table = lake.spark.table

    def register() -> Step:
        return Step("register", OK, len(register_layers(lake)))

    def gate() -> Step:
        silver = read_table(lake.layer_name(SILVER))
        suites.run_quality_gate(silver, now).require_passed()
        if instruments is not None:
            suites.checkpoint(silver, instruments, now).require_passed()
        return Step("gate", OK, 0)

    def models() -> Step:
        return Step("models", OK, count_all(build_models(lake)))

    def tests() -> Step:
        mart_dfs = (read_table(lake.analytics_name(mart.name)) for mart in MARTS)
        suites.run_model_tests(
            read_table(lake.layer_name(SILVER)), *mart_dfs
        ).require_passed()
        return Step("tests", OK, 0)

    def compact() -> Step:
        results = compact_layers(lake)
        row_count = count_all(
            [read_table(result.table) for result in results if not result.error]
        )
        failed_tables = tuple(result.table for result in results if result.error)
        return Step("compact", OK, row_count, failed_tables)

    step_results: list[Step] = []
    for step in (register, gate, models, tests, compact):
        upstream_failed = any(result.status == FAILED for result in step_results)
        try:
            step_results.append(
                Step(step.__name__, SKIPPED) if upstream_failed else step()
            )
        except ChecksFailed as error:
            step_results.append(
                Step(step.__name__, FAILED, len(error.failed), error.failed)
            )
        log.info("%s", step_results[-1])
    return step_results


def build_table_inventory(lake: Lakehouse) -> DataFrame:
    """Return the row count and volume of each layer and the daily mart, read from the catalog.

    `split_dates` counts a layer's small date partitions that still need compaction.
    """
    spark = lake.spark
    daily_name = lake.analytics_name(DAILY_MART.name)
    daily_exists = spark.catalog.tableExists(daily_name)
    daily = (
        spark.table(daily_name)
        if daily_exists
        else create_empty_df(spark, DAILY_MART.schema)
    )
    null_long = F.lit(None).cast("long")
    needs_compaction = (F.col("files") > 1) & (F.col("bytes") < SMALL_DAY_BYTES)

    stats_dfs = [
        daily.select(F.lit("daily"), F.count("*"), F.sum("day_volume"), null_long)
    ]
    for label, layer in {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}.items():
        layer_df = spark.table(lake.layer_name(layer))
        file_stats = files_per_day(lake, layer)
        volume = F.sum("volume") if "volume" in layer_df.columns else null_long
        stats_dfs.append(layer_df.select(F.lit(label), F.count("*"), volume, null_long))
        stats_dfs.append(
            file_stats.select(
                F.lit(label), null_long, null_long, F.count_if(needs_compaction)
            )
        )
    measures = ["row_count", "volume", "split_dates"]
    all_stats = union_all(df.toDF("layer", *measures) for df in stats_dfs)
    return all_stats.groupBy("layer").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
