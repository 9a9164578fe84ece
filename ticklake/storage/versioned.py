"""Copy-on-write Parquet tables in which every write creates a new version directory.

An in-place overwrite deletes before it renames, so an interrupted write loses data and a job
cannot read the table it is replacing. Instead, each write is a regular Spark write to
`version=<number>_<mode>_<token>`, which is committed once Spark adds the `_SUCCESS` marker.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.operators import frames
from ticklake.storage import files
from ticklake.storage.scratch import make_unique_name

UNPARTITIONED = ""

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REPLACE = "replace"
_REPLACE_PARTITIONS = "partitions"
_APPEND = "append"

# Number of superseded versions a writer retains for in-flight readers.
GRACE_VERSIONS = 20


class Version(NamedTuple):
    """A committed write."""

    number: int
    mode: str
    folder: str

    @property
    def is_full(self) -> bool:
        return self.mode == _REPLACE

    @property
    def is_append(self) -> bool:
        return self.mode == _APPEND


class VersionedTable:
    """A table with atomic writes. Supports one writer at a time.

    A write may specify its version, such as a micro-batch ID. If that version already exists, the
    write is a no-op, which makes batch replays idempotent. The partition column, if any, must hold
    dates or integers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self._written: list[files.ManagedFolder] = []
        self._listed: dict[Version, dict[str, str]] = {}

    def versions(self, number: int | None = None) -> list[Version]:
        """List committed versions, oldest first, optionally filtered by version number."""
        pattern = f"{self.path}/version={'*' if number is None else number}_*/_SUCCESS"
        committed = []
        for marker in files.glob_paths(self.spark, pattern):
            version_dir = marker.removesuffix("/_SUCCESS")
            number_str, mode, _ = version_dir.rpartition("=")[2].split("_")
            committed.append(Version(int(number_str), mode, version_dir))
        return sorted(committed)

    def folders(self) -> dict[str, list[str]]:
        """Return the current data directories, keyed by `column=value` or `UNPARTITIONED`."""
        active_dirs: dict[str, list[str]] = {}
        replaced_partitions: set[str] = set()
        for version in reversed(self.versions()):
            locations = self._partitions_of(version)
            for partition in locations.keys() - replaced_partitions:
                active_dirs.setdefault(partition, []).append(locations[partition])
            if version.is_full:
                break
            if not version.is_append:
                replaced_partitions.update(locations)
        return active_dirs

    def versions_in_use(self) -> list[Version]:
        """Return the versions that hold current rows, falling back to the latest version."""
        active_dirs = {
            path.removesuffix(f"/{partition}")
            for partition, partition_dirs in self.folders().items()
            for path in partition_dirs
        }
        versions = self.versions()
        return [
            version for version in versions if version.folder in active_dirs
        ] or versions[-1:]

    def superseded(self) -> list[str]:
        """Return the directories of versions with no current rows, oldest first."""
        versions = self.versions()
        # Retain the last full write even if it has no current rows, as it masks earlier versions.
        retained = (
            self.versions_in_use()
            + [version for version in versions if version.is_full][-1:]
        )
        return [version.folder for version in versions[:-1] if version not in retained]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read_folders(self.folders().values())

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in `rows`."""
        if self.partition_by is None or not self.versions():
            return self.read()
        partition_values = frames.collect_distinct_values(rows, self.partition_by)
        names = (
            NULL_PARTITION if value is None else value for value in partition_values
        )
        active_dirs = self.folders()
        return self._read_folders(
            active_dirs.get(f"{self.partition_by}={name}", []) for name in names
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the entire table with `rows`."""
        self._write(self._packed(rows), _REPLACE, version)

    def replace_partitions(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace only the partitions present in `rows` (dynamic partition overwrite)."""
        self._write(self._packed(rows), _REPLACE_PARTITIONS, version)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert `rows`, matching on `keys` with null-safe equality."""
        if not self.versions():
            self.replace_partitions(rows, version)
            return
        with frames.cached(rows.select(*self.schema.names)) as updates_df:
            existing_df = self.read_partitions_of(updates_df)
            unchanged_df = frames.join_null_safe(
                existing_df, updates_df.select(*keys), keys, "anti"
            )
            self.replace_partitions(unchanged_df.unionByName(updates_df), version)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows`, writing one file per task and partition."""
        self._write(rows, _APPEND, version)

    def _read_folders(self, partitions: Iterable[list[str]]) -> DataFrame:
        paths = sorted(path for partition_dirs in partitions for path in partition_dirs)
        if not paths:
            return frames.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _packed(self, rows: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones are split across tasks."""
        if self.partition_by is None:
            return rows
        return rows.hint("rebalance", self.partition_by)

    def _partitions_of(self, version: Version) -> dict[str, str]:
        if self.partition_by is None:
            return {UNPARTITIONED: version.folder}
        if version not in self._listed:
            partition_dirs = files.glob_paths(
                self.spark, f"{version.folder}/{self.partition_by}=*"
            )
            self._listed[version] = {
                path.rpartition("/")[2]: path for path in partition_dirs
            }
        return self._listed[version]

    def _write(self, rows: DataFrame, mode: str, version: int | None) -> None:
        if version is None:
            version = max(
                (committed.number + 1 for committed in self.versions()), default=0
            )
        elif self.versions(version):
            return
        name = make_unique_name(f"version={version}_{mode}")
        version_dir = files.ManagedFolder(self.spark, f"{self.path}/{name}")
        (
            rows.select(*self.schema.names)
            .to(self.schema)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(version_dir.path, mode="append", partitionBy=self.partition_by)
        )
        if mode != _APPEND:
            self._written.append(version_dir)
            self._remove_own_superseded_versions()

    def _remove_own_superseded_versions(self) -> None:
        """Delete this writer's expired versions so they do not accumulate in a long-running job.

        Versions written by other runs are never deleted.
        """
        if len(self._written) <= GRACE_VERSIONS:
            return
        expired_paths = set(self.superseded()[:-GRACE_VERSIONS])
        for folder in [
            folder for folder in self._written if folder.path in expired_paths
        ]:
            folder.remove()
            self._written.remove(folder)
        self._listed = {
            version: locations
            for version, locations in self._listed.items()
            if version.folder not in expired_paths
        }
