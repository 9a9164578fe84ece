"""Helpers for tests that stop and restart streams."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.rows import write_stream_file
from ticklake.sources.inputs import stream_parquet
from ticklake.storage.lakehouse import Lakehouse, TableSpec


class FileStreamInput:
    """A file-based streaming source that tests can append rows to."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: StructType):
        self._spark = spark
        self._folder = source_dir
        self._schema = schema

    def after(self, *rows: dict) -> DataFrame:
        """Write `rows` as a new file and return a streaming DataFrame over the source directory."""
        write_stream_file(self._folder, rows, self._schema)
        return stream_parquet(self._spark, str(self._folder), self._schema)


def delete_last_commit(lake: Lakehouse, table: TableSpec) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = Path(lake.checkpoint(table), "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)
