"""Lakehouse layout: table paths, checkpoint locations and catalog names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake import schemas
from ticklake.storage import catalog
from ticklake.storage.days import TABLE_FORMATS, DailyTable
from ticklake.storage.scratch import make_scratch_folder, make_scratch_schema_name
from ticklake.storage.versioned import VersionedTable


@dataclass(frozen=True)
class TableSpec:
    """A table's catalog name, path relative to the root, schema and partition column."""

    name: str
    folder: str
    schema: StructType
    partition_by: str | None = None


BRONZE = TableSpec(
    "bronze_market_ticks", "bronze/market_ticks", schemas.BRONZE_MESSAGE, "ingest_date"
)
SILVER = TableSpec(
    "silver_market_ticks", "silver/market_ticks", schemas.SILVER_TICK, "event_date"
)
GOLD = TableSpec("gold_ohlc_1min", "gold/ohlc_1min", schemas.CANDLE, "event_date")
LAYERS = (BRONZE, SILVER, GOLD)


@dataclass(frozen=True)
class Lakehouse:
    """A collection of tables under one root directory.

    Streams append to their tables in `table_format`, "parquet" or "delta". Tables that jobs
    replace or upsert are always Parquet; see `VersionedTable`.
    """

    spark: SparkSession
    root: str
    table_format: str = "parquet"
    layer_schema: str = "market"
    analytics_schema: str = "analytics"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch space, with its own catalog schema."""
        root = make_scratch_folder(spark, "lakehouse")
        schema_name = make_scratch_schema_name(spark)
        return cls(spark, root, layer_schema=schema_name, analytics_schema=schema_name)

    def path(self, spec: TableSpec) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{spec.folder}"

    def checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the stream that writes a table."""
        return f"{self.root}/checkpoints/{spec.name}"

    def layer_name(self, layer: TableSpec) -> str:
        """Return the qualified name of a streaming sink table."""
        return f"{self.layer_schema}.{layer.name}"

    def analytics_name(self, name: str) -> str:
        """Return the qualified name of a staging view or versioned table."""
        return f"{self.analytics_schema}.{name}"

    def create_schema(self, name: str) -> None:
        """Create a catalog schema if it does not exist."""
        catalog.create_schema(self.spark, name, f"{self.root}/schemas/{name}")

    def by_day(self, spec: TableSpec) -> DailyTable:
        """Return the date-partitioned streaming sink table for `spec`."""
        table_cls = TABLE_FORMATS[self.table_format]
        return table_cls(self.spark, self.path(spec), spec.schema, spec.partition_by)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a streaming sink table directly from its path."""
        return self.by_day(spec).read()

    def versioned(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path(spec), spec.schema, spec.partition_by
        )

    def publish(self, spec: TableSpec) -> DataFrame:
        """Publish a versioned table's current snapshot to the catalog and read it back by name."""
        name = self.analytics_name(spec.name)
        self.create_schema(self.analytics_schema)
        catalog.publish(self.versioned(spec), name)
        return self.spark.table(name).select(*spec.schema.names)

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replace a versioned table's contents with `df` and return the published table."""
        self.versioned(spec).replace(df)
        return self.publish(spec)
