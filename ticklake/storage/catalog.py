"""Register directories in the Spark catalog. Tables are external, so DDL never modifies files."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ticklake import schemas
from ticklake.storage import files
from ticklake.storage.versioned import NULL_PARTITION, VersionedTable


def create_schema(spark: SparkSession, name: str, path: str) -> None:
    """Create a schema if it does not exist."""
    location = _quote_literal(files.qualify_path(spark, path))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")


def is_registered_at(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether table `name` is registered with `path` as its location."""
    location = _describe_table(spark, name).get("Location")
    return bool(location) and _normalize_location(location) == _normalize_location(
        files.qualify_path(spark, path)
    )


def register_parquet(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Register an external Parquet table, replacing any view or external table of that name."""
    if details := _describe_table(spark, name):
        spark.sql(f"DROP {'VIEW' if details['Type'] == 'VIEW' else 'TABLE'} {name}")
    files.make_folder(spark, path := files.qualify_path(spark, path))
    partitioning = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    # Use a placeholder location: a table created on a file sink's path loses its declared schema.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        f"{partitioning} LOCATION {_quote_literal(f'{path}/_unplaced')}"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}")


def register_delta(spark: SparkSession, name: str, path: str) -> None:
    """Register an external Delta table. Its schema and partitioning come from the Delta log."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING delta LOCATION {_quote_literal(path)}"
    )


def set_partition_locations(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> None:
    """Sync a table's partitions to `locations`, keyed by `column=value`. Atomic per partition."""
    existing = _add_partitions(spark, name, locations)
    _drop_partitions(spark, name, existing - locations.keys())
    spark.catalog.refreshTable(name)
    input_dirs = {
        _normalize_location(files.get_parent_path(file))
        for file in existing and spark.table(name).inputFiles()
    }
    for partition in existing & locations.keys():
        if _normalize_location(location := locations[partition]) not in input_dirs:
            clause = _partition_clause(partition)
            spark.sql(
                f"ALTER TABLE {name} {clause} SET LOCATION {_quote_literal(location)}"
            )


def publish(table: VersionedTable, name: str) -> None:
    """Point `name` at the current snapshot of `table` in one statement, for consistent reads."""
    active_versions = table.versions_in_use()
    if len(active_versions) == 1:
        _publish_folder(table, name, active_versions[0].folder)
    else:
        _publish_versions_view(table, name)


def _publish_folder(table: VersionedTable, name: str, path: str) -> None:
    """Publish one directory as a table. With partition discovery, partitions follow its location."""
    if _describe_table(table.spark, name).get("Type") == "EXTERNAL":
        table.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}")
        return
    session, partition_by = table.spark, []
    if table.partition_by:
        session = session.newSession()
        partition_by = [table.partition_by]
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    register_parquet(session, name, path, table.schema, partition_by)


def _publish_versions_view(table: VersionedTable, name: str) -> None:
    """Publish a snapshot that spans several versions as a view over their current directories."""
    spark = table.spark
    versions_table = f"{name}_versions"
    if not is_registered_at(spark, versions_table, table.path):
        partition_by = (
            ["version", table.partition_by] if table.partition_by else ["version"]
        )
        versions_schema = schemas.schema(table.schema, version=schemas.STRING)
        register_parquet(
            spark, versions_table, table.path, versions_schema, partition_by
        )
    locations = {
        path.removeprefix(f"{table.path}/"): path
        for partition_dirs in table.folders().values()
        for path in partition_dirs
    }
    existing = _add_partitions(spark, versions_table, locations)

    path_expr = "concat('version=', version)"
    if table.partition_by:
        value_expr = f"coalesce(string({table.partition_by}), '{NULL_PARTITION}')"
        path_expr = f"concat({path_expr}, '/{table.partition_by}=', {value_expr})"
    if _describe_table(spark, name).get("Type") == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT * EXCEPT (version) FROM {versions_table} "
        f"WHERE {path_expr} IN ({', '.join(map(_quote_literal, locations))})"
    )
    _drop_partitions(spark, versions_table, existing - locations.keys())


def _add_partitions(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> set[str]:
    """Add missing `column=value` partitions and return those that were already registered."""
    existing = {row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    clauses = [
        f"{_partition_clause(partition)} LOCATION {_quote_literal(location)}"
        for partition, location in locations.items()
        if partition not in existing
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
    return existing


def _drop_partitions(spark: SparkSession, name: str, partitions: set[str]) -> None:
    if clauses := ", ".join(map(_partition_clause, partitions)):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clauses}")


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return catalog metadata for a view or external table, or `{}` if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    details = {row.col_name: row.data_type for row in rows}
    if details.get("Type") not in ("EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} exists and is not an external table, so it is not replaced."
        )
    return details


def _normalize_location(location: str) -> str:
    """Normalize a location for comparison, since Spark may report either a URI or a path."""
    return unquote(location).replace(":///", ":/")


def _partition_clause(partition: str) -> str:
    levels = (level.split("=", 1) for level in partition.split("/"))
    values = (
        f"{column} = {'null' if value == NULL_PARTITION else _quote_literal(unquote(value))}"
        for column, value in levels
    )
    return f"PARTITION ({', '.join(values)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
