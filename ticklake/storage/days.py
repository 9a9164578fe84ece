"""Date-partitioned tables that support streaming appends alongside batch partition rewrites.

Parquet tables use Hive-style partitioning and never delete data. Each partition has one *active
directory*: initially `column=day`, and after a rewrite a new `_generation_N` subdirectory. The
catalog points each partition at its active directory, so readers never list a replaced file. A
generation is committed once it has a `_replaces` manifest listing the files it supersedes.
"""

import math
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.operators.frames import create_empty_df
from ticklake.session import run_concurrently
from ticklake.storage import catalog, files
from ticklake.storage.scratch import make_unique_name

TARGET_FILE_BYTES = 128 * 2**20

_GENERATION_PREFIX = "_generation_"
_REPLACES = "_replaces"
_INCOMING = "_incoming"

Transform = Callable[[DataFrame], DataFrame]
FilesByDay = dict[str, list[str]]


class ParquetDailyTable:
    """A date-partitioned Parquet table.

    Supports one streaming and one batch writer at a time. File names must be unique per partition.
    """

    SETTINGS: dict[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self._receipt: files.ManagedFolder | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(self._homes().values(), self.schema)

    def register(self, name: str) -> None:
        """Register all stored data as external table `name`, reusing the table if it exists."""
        dirs_by_partition = self._folders()
        for partition_dirs in dirs_by_partition.values():
            self._gather(partition_dirs)
        if not catalog.is_registered_at(self.spark, name, self.path):
            schema = self._stored_schema()
            partition_cols = [self.partition_by]
            catalog.register_parquet(
                self.spark, name, self.path, schema, partition_cols
            )
        catalog.set_partition_locations(
            self.spark,
            name,
            {partition: dirs[-1] for partition, dirs in dirs_by_partition.items()},
        )

    def append(self, df: DataFrame, writer_id: str, batch_id: int) -> None:
        """Append `df`. Replaying the writer's last batch is idempotent.

        Files are staged and then moved into place. The emptied staging directory remains as a
        commit marker.
        """
        staging_prefix = f"{self.path}/{_INCOMING}/{writer_id}_{batch_id}"
        if success_markers := files.glob_paths(
            self.spark, f"{staging_prefix}_*/_SUCCESS"
        ):
            # Force evaluation: streaming state only advances if the batch is computed.
            df.write.save(format="noop", mode="append")
            staging_path = files.get_parent_path(success_markers[0])
        else:
            if self._receipt:
                self._receipt.remove()
            self._receipt = self._stage(
                df.hint("rebalance", self.partition_by), staging_prefix
            )
            staging_path = self._receipt.path
        for staged_dir in self._days_in(staging_path):
            partition = files.name_of(staged_dir)
            active_dir = self._homes(partition).get(
                partition, f"{self.path}/{partition}"
            )
            for file in files.list_data_files(self.spark, staged_dir):
                files.rename(self.spark, file, f"{active_dir}/{files.name_of(file)}")
            if (partition_dirs := self._folders(partition)[partition])[
                -1
            ] != active_dir:
                self._gather(partition_dirs)

    def rewrite(self, days: Collection[date], transform: Transform) -> None:
        """Rewrite the partitions for `days` by applying `transform`. Atomic per partition."""

        def stage_transformed(
            source_files: FilesByDay, prefix: str
        ) -> files.ManagedFolder:
            paths = [
                file
                for partition_files in source_files.values()
                for file in partition_files
            ]
            return self._stage(transform(self._read(paths, self.schema)), prefix)

        self._rewrite([f"{self.partition_by}={day}" for day in days], stage_transformed)

    def compact(self) -> None:
        """Compact partitions with at least twice the target file count for their size.

        Output from earlier compactions is included.
        """
        target_file_counts = {}
        for partition, active_dir in self._homes().items():
            if (file_count := len(files.list_data_files(self.spark, active_dir))) > 1:
                target_count = math.ceil(
                    files.get_total_bytes(self.spark, active_dir) / TARGET_FILE_BYTES
                )
                if file_count >= 2 * target_count:
                    target_file_counts[partition] = target_count
        if target_file_counts:
            self._rewrite(target_file_counts, partial(self._merged, target_file_counts))

    def superseded(self) -> list[str]:
        """Return the files and directories that a newer generation has fully replaced."""
        paths = []
        for partition_dirs in self._folders().values():
            paths += [
                file
                for file in self._gather(partition_dirs)
                if files.get_parent_path(file) == partition_dirs[0]
            ]
            paths += partition_dirs[1:-1]
        return paths

    def _rewrite(
        self,
        partitions: Iterable[str],
        stage: Callable[[FilesByDay, str], files.ManagedFolder],
    ) -> None:
        source_files, manifests, target_dirs = {}, {}, {}
        for partition in partitions:
            partition_dirs = self._folders(partition).get(
                partition, [f"{self.path}/{partition}"]
            )
            old_files = self._gather(partition_dirs)
            current_files = files.list_data_files(self.spark, partition_dirs[-1])
            source_files[partition] = current_files
            manifests[partition] = "\n".join(
                map(files.name_of, old_files + current_files)
            )
            generation = (
                1
                if len(partition_dirs) == 1
                else int(partition_dirs[-1].split("_")[-2]) + 1
            )
            target_dirs[partition] = (
                f"{partition_dirs[0]}/{make_unique_name(f'{_GENERATION_PREFIX}{generation:06}')}"
            )
        if not target_dirs:
            return
        staging_dir = stage(source_files, f"{self.path}/{_INCOMING}/days")
        for source_dir in self._days_in(staging_dir.path):
            files.rename(self.spark, source_dir, target_dirs[files.name_of(source_dir)])
        for partition, target_dir in target_dirs.items():
            files.write_text(
                self.spark, f"{target_dir}/{_REPLACES}", manifests[partition]
            )
            self._gather(self._folders(partition)[partition])
        staging_dir.remove()

    def _gather(self, partition_dirs: list[str]) -> list[str]:
        """Copy files that a rewrite missed into the partition's active directory.

        Checks the partition root and the previous generation for files written by other tools or
        by a batch that raced with a rewrite. Returns all data files in those two directories,
        which are now superseded.
        """
        *old_dirs, active_dir = partition_dirs
        if not old_dirs:
            return []
        old_files = [
            f
            for old_dir in {old_dirs[0], old_dirs[-1]}
            for f in files.list_data_files(self.spark, old_dir)
        ]
        replaced_names = set(
            files.read_text(self.spark, f"{active_dir}/{_REPLACES}").split("\n")
        )
        for file in old_files:
            name = files.name_of(file)
            if name not in replaced_names and not files.exists(
                self.spark, f"{active_dir}/{name}"
            ):
                files.copy(self.spark, file, f"{active_dir}/{name}")
        return old_files

    def _folders(self, partition: str | None = None) -> dict[str, list[str]]:
        """Map each `column=day` to its root directory and committed generations, oldest first."""
        pattern = f"{self.path}/{partition or f'{self.partition_by}=*'}"
        dirs_by_partition = {
            files.name_of(root): [root]
            for root in files.glob_paths(self.spark, pattern)
        }
        for manifest in files.glob_paths(
            self.spark, f"{pattern}/{_GENERATION_PREFIX}*/{_REPLACES}"
        ):
            generation_dir = files.get_parent_path(manifest)
            with suppress(KeyError):
                dirs_by_partition[
                    files.name_of(files.get_parent_path(generation_dir))
                ].append(generation_dir)
        return dirs_by_partition

    def _homes(self, partition: str | None = None) -> dict[str, str]:
        return {name: dirs[-1] for name, dirs in self._folders(partition).items()}

    def _days_in(self, directory: str) -> list[str]:
        return files.glob_paths(self.spark, f"{directory}/{self.partition_by}=*")

    def _read(self, paths: Collection[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _staging_folder(self, prefix: str) -> files.ManagedFolder:
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise PermissionError(
                f"{self.path} belongs to a file sink, whose log lists its files."
            )
        return files.ManagedFolder(self.spark, make_unique_name(prefix))

    def _stage(self, df: DataFrame, prefix: str) -> files.ManagedFolder:
        staging_dir = self._staging_folder(prefix)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(staging_dir.path, mode="append", partitionBy=self.partition_by)
        return staging_dir

    def _merged(
        self, target_file_counts: dict[str, int], source_files: FilesByDay, prefix: str
    ) -> files.ManagedFolder:
        """Stage a compacted copy of each partition, using one task per output file.

        The source files are already partitioned by date, so each task copies its input directly
        into one file with no shuffle or sort.
        """
        schema = self._stored_schema()
        staging_dir = self._staging_folder(prefix)

        def compact_partition(partition: str) -> None:
            df = self._read(source_files[partition], schema).drop(self.partition_by)
            df.coalesce(target_file_counts[partition]).write.parquet(
                f"{staging_dir.path}/{partition}"
            )

        parallelism = self.spark.sparkContext.defaultParallelism
        run_concurrently(
            self.spark,
            [partial(compact_partition, partition) for partition in source_files],
            at_once=parallelism,
        )
        return staging_dir

    def _stored_schema(self) -> StructType:
        """Infer the schema from the data files, or return the declared one if there are none."""
        for active_dir in reversed(self._homes().values()):
            if files.list_data_files(self.spark, active_dir):
                file_schema = (
                    self.spark.read.parquet(active_dir).drop(self.partition_by).schema
                )
                return StructType([*file_schema.fields, self.schema[self.partition_by]])
        return self.schema


class DeltaDailyTable:
    """The `ParquetDailyTable` interface, implemented with native Delta Lake operations."""

    # Required session configuration. The Delta package must also be on the classpath.
    SETTINGS = {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        return self.spark.table(self._created()).select(*self.schema.names)

    def register(self, name: str) -> None:
        self._created()
        catalog.register_delta(self.spark, name, self.path)

    def append(self, df: DataFrame, writer_id: str, batch_id: int) -> None:
        txn_options = {"txnAppId": writer_id, "txnVersion": batch_id}
        rebalanced_df = df.hint("rebalance", self.partition_by)
        rebalanced_df.write.save(
            self.path, "delta", "append", self.partition_by, **txn_options
        )

    def rewrite(self, days: Collection[date], transform: Transform) -> None:
        if predicate := " OR ".join(f"{self.partition_by} = '{day}'" for day in days):
            transformed_df = transform(self.read().where(predicate))
            transformed_df.write.save(
                self.path, "delta", "overwrite", replaceWhere=predicate
            )

    def compact(self) -> None:
        self.spark.sql(f"OPTIMIZE {self._created()}")

    def superseded(self) -> list[str]:
        """Return an empty list, since Delta's `VACUUM` handles obsolete files."""
        return []

    def _created(self) -> str:
        name = f"delta.`{self.path}`"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) "
            f"USING delta PARTITIONED BY ({self.partition_by})"
        )
        return name


DailyTable = ParquetDailyTable | DeltaDailyTable

TABLE_FORMATS: dict[str, type[DailyTable]] = {
    "parquet": ParquetDailyTable,
    "delta": DeltaDailyTable,
}
