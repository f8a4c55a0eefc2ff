"""Register data lake directories as external SQL tables and create views over them."""

import json

from pyspark.sql import SparkSession

from forecourt.schemas import to_ddl
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import Folder


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(*parts: str) -> str:
    """Build a qualified SQL identifier by quoting and joining its parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    location_literal = _sql_string_literal(Folder(spark, location).qualified())
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(database)} LOCATION {location_literal}"
    )


def register_table(table: ParquetTable, name: str) -> None:
    """Register `table` as the external table `name`, with typed, prunable partition columns.

    Call again after a write to sync added and removed partitions; the table remains queryable
    during the sync. The catalog does not own the files, so dropping the table does not delete them.
    """
    spark = table.spark
    location = Folder(table.spark, table.path).qualified()
    if spark.catalog.tableExists(name):
        metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
        is_external = metadata["type"] == "EXTERNAL"
        if (
            not is_external
            or Folder(spark, metadata["location"]).qualified() != location
        ):
            raise ValueError(
                f"{name} exists and is not an external table at {location}."
            )
        spark.catalog.refreshTable(name)
    else:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(table.stored_columns())}) USING parquet {partition_clause} "
            f"LOCATION {_sql_string_literal(location)}"
        )
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def replace_view(
    table: ParquetTable, table_name: str, view_name: str, state: str
) -> None:
    """Create or replace a view of a registered table, filtered to `state` if it has a `uf` column.

    The view lists all columns, including partition columns, in their declared order.
    """
    select_list = ", ".join(qualified(name) for name in table.columns)
    where_clause = (
        f"WHERE uf = {_sql_string_literal(state)}" if "uf" in table.columns else ""
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM {table_name} {where_clause}"
    )
