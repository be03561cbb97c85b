"""Publish stored tables to SQL users: one schema per layer, tables with
comments, partitions registered so every partition's rows are visible."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Published:
    schema: str
    name: str
    location: str
    table_schema: StructType
    comment: str
    partition_by: str | None = None
    recursive: bool = False


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def publish(spark: SparkSession, table: Published) -> str:
    """Create the schema if missing and (re)register the table over its folder.
    Dropping an external table removes only the catalog entry, not the data."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{table.schema}`")
    qualified = f"`{table.schema}`.`{table.name}`"
    if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType == "MANAGED":
        raise ValueError(f"{qualified} is a managed table: dropping it would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    fields = [f for f in table.table_schema.fields if f.name != table.partition_by]
    if table.partition_by:
        fields.append(table.table_schema[table.partition_by])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    options = "OPTIONS (recursiveFileLookup 'true')" if table.recursive else ""
    partitioned = f"PARTITIONED BY (`{table.partition_by}`)" if table.partition_by else ""
    spark.sql(
        f"CREATE TABLE {qualified} ({columns}) USING parquet {options} {partitioned} "
        f"COMMENT '{_quote(table.comment)}' LOCATION '{_quote(table.location)}'"
    )
    if table.partition_by:
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return qualified
