"""Test versioned tables, catalog registration, compaction and shared scratch storage."""

import os
from pathlib import Path
from unittest.mock import DEFAULT, MagicMock

import pytest
from pyspark.sql import functions as F

from tests.rows import DAY, at, candle, create_candles_df, values
from ticklake.operators.frames import create_small_df
from ticklake.schemas import CANDLE, DATE, LONG, STRING, schema
from ticklake.session import SPARK_ERRORS
from ticklake.storage import catalog, days, files, scratch, versioned
from ticklake.storage.lakehouse import GOLD, Lakehouse, TableSpec
from ticklake.storage.layers import register_layers

COUNTS_SPEC = TableSpec(
    "counts", "counts", schema(name=STRING, number=LONG, day=DATE), "day"
)
MONDAY = at(4 * DAY).date()
TUESDAY = at(5 * DAY).date()


def create_counts_df(spark, *rows: tuple):
    return create_small_df(
        spark,
        (dict(zip(COUNTS_SPEC.schema.names, row)) for row in rows),
        COUNTS_SPEC.schema,
    )


def write_gold_candles(lake: Lakehouse, *minutes: int, mode: str = "append") -> None:
    """Write candles to the gold layer, one per file."""
    writer = create_candles_df(lake.spark, map(candle, minutes)).write.option(
        "maxRecordsPerFile", 1
    )
    writer.parquet(lake.path(GOLD), mode=mode, partitionBy=GOLD.partition_by)


def read_gold_minutes(lake: Lakehouse) -> list[int]:
    window_starts = values(lake.spark.table(lake.layer_name(GOLD)), "window_start")
    return [int((start - at(0)).total_seconds()) // 60 for start in window_starts]


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, lake):
    table = lake.versioned(COUNTS_SPEC)
    table.replace(
        create_counts_df(spark, ("a", 1, MONDAY), ("b", 2, None), (None, 3, None))
    )
    unaffected_files = {
        file for file in table.read().inputFiles() if str(MONDAY) in file
    }
    initial_df = lake.publish(COUNTS_SPEC)
    assert values(initial_df, "number") == [1, 2, 3]

    table.upsert(
        create_counts_df(spark, (None, 4, None), ("a", 5, TUESDAY)), ["name", "day"]
    )

    assert (
        values(lake.publish(COUNTS_SPEC), "number")
        == values(table.read(), "number")
        == [1, 2, 4, 5]
    )
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_replace_drops_partitions_missing_from_new_data(spark, lake):
    lake.replace(COUNTS_SPEC, create_counts_df(spark, ("a", 1, MONDAY), ("b", 2, None)))
    assert values(
        lake.replace(COUNTS_SPEC, create_counts_df(spark, ("c", 3, TUESDAY))), "number"
    ) == [3]
    assert lake.replace(COUNTS_SPEC, create_counts_df(spark)).count() == 0


def test_failed_write_leaves_table_unchanged(spark, lake):
    counts_df = create_counts_df(spark, ("a", 1, MONDAY), ("b", 0, TUESDAY))
    lake.replace(COUNTS_SPEC, counts_df)
    with pytest.raises(SPARK_ERRORS):
        lake.replace(
            COUNTS_SPEC, counts_df.withColumn("number", F.expr("7 div number"))
        )
    assert values(lake.publish(COUNTS_SPEC), "number") == [0, 1]


def test_append_with_explicit_version_is_idempotent(spark, lake):
    for number in (1, 2):
        lake.versioned(COUNTS_SPEC).append(
            create_counts_df(spark, ("a", number, MONDAY)), version=7
        )
    lake.versioned(COUNTS_SPEC).append(
        create_counts_df(spark, ("a", 3, MONDAY), ("a", 4, None))
    )
    assert values(lake.publish(COUNTS_SPEC), "number") == [1, 3, 4]


def test_writer_cleans_up_only_its_own_versions(spark, lake, monkeypatch):
    monkeypatch.setattr(versioned, "GRACE_VERSIONS", 1)
    lake.versioned(COUNTS_SPEC).replace(create_counts_df(spark, ("a", 0, MONDAY)))
    table = lake.versioned(COUNTS_SPEC)
    for number in range(1, 5):
        table.replace(create_counts_df(spark, ("a", number, MONDAY)))
    assert [version.number for version in table.versions()] == [0, 3, 4]
    assert table.superseded() == [version.folder for version in table.versions()[:2]]


def test_register_layers_is_idempotent_and_discovers_partitions_without_copying(
    spark, lake
):
    table_names = register_layers(lake)
    assert [spark.table(name).count() for name in table_names] == [0, 0, 0]
    for minute in (0, 1440):
        write_gold_candles(lake, minute)
        assert register_layers(lake) == table_names
    assert read_gold_minutes(lake) == [0, 1440]
    assert len(list(Path(lake.root).rglob("*.parquet"))) == 2


def test_replace_rejects_managed_table(spark, lake):
    lake.create_schema(lake.analytics_schema)
    spark.range(3).write.saveAsTable(lake.analytics_name(COUNTS_SPEC.name))
    with pytest.raises(ValueError, match="not an external table"):
        lake.replace(COUNTS_SPEC, create_counts_df(spark))
    assert spark.table(lake.analytics_name(COUNTS_SPEC.name)).count() == 3


def test_mart_is_swapped_with_single_alter_statement(spark, lake, monkeypatch):
    lake.replace(
        COUNTS_SPEC, create_counts_df(spark, ("a", 1, MONDAY), ("b", 2, TUESDAY))
    )
    monkeypatch.setattr(spark, "sql", sql_spy := MagicMock(wraps=spark.sql))
    swapped_df = lake.replace(
        COUNTS_SPEC, create_counts_df(spark, ("a", 3, MONDAY), ("b", 4, TUESDAY))
    )
    statements = [
        call.args[0] for call in sql_spy.call_args_list if "TABLE" in call.args[0]
    ]
    assert [statement.split()[0] for statement in statements] == ["DESCRIBE", "ALTER"]
    assert values(swapped_df, "number", "day") == [(3, MONDAY), (4, TUESDAY)]


def test_rewrite_preserves_concurrently_appended_batch(spark, lake):
    def filter_with_concurrent_append(df):
        lake.by_day(GOLD).append(create_candles_df(spark, [candle(2)]), "stream", 0)
        return df.where(F.col("window_start") > at(0))

    write_gold_candles(lake, 0, 1)
    lake.by_day(GOLD).rewrite([at(0).date()], filter_with_concurrent_append)
    register_layers(lake, [GOLD])
    assert read_gold_minutes(lake) == [1, 2]


def test_replay_completes_partially_committed_batch(spark, lake, monkeypatch):
    batch_df = create_candles_df(spark, map(candle, [0, 1440]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        failing_rename = MagicMock(
            wraps=files.rename, side_effect=[DEFAULT, InterruptedError]
        )
        patch.setattr(files, "rename", failing_rename)
        lake.by_day(GOLD).append(batch_df, "stream", 0)
    assert lake.read(GOLD).count() == 1
    lake.by_day(GOLD).append(batch_df, "stream", 0)
    assert values(lake.read(GOLD), "window_start") == [at(0), at(DAY)]


def test_delta_table_uses_expected_sql_and_write_options():
    mock_spark, mock_df = MagicMock(), MagicMock()
    table = Lakehouse(mock_spark, "lake", "delta").by_day(
        TableSpec("t", "t", MagicMock(), "day")
    )
    table.register("market.t")
    table.compact()
    table.append(mock_df, "stream", 7)
    table.rewrite([MONDAY], lambda _: mock_df)
    assert {
        "CREATE TABLE IF NOT EXISTS market.t USING delta LOCATION 'lake/t'",
        "OPTIMIZE delta.`lake/t`",
    } < {call.args[0] for call in mock_spark.sql.call_args_list}
    assert mock_df.hint().write.save.call_args.kwargs == {
        "txnAppId": "stream",
        "txnVersion": 7,
    }
    assert mock_df.write.save.call_args.kwargs == {"replaceWhere": f"day = '{MONDAY}'"}


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(mock_spark)
