"""Readers for input tables, each stored in the data directory as a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.sources.storage import Folder

INPUT_TABLES = {
    "api_probes": schemas.API_PROBES_SCHEMA,
    "api_pages": schemas.API_PAGES_SCHEMA,
    "bronze_lines": schemas.BRONZE_LINES_SCHEMA,
    "station_records": schemas.STATION_RECORDS_SCHEMA,
    "station_products": schemas.STATION_PRODUCTS_SCHEMA,
    "state_bounds": schemas.STATE_BOUNDS_SCHEMA,
    "weekly_products": schemas.WEEKLY_PRODUCTS_SCHEMA,
    "weekly_rounds": schemas.WEEKLY_ROUNDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference pass."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(schemas.to_ddl(INPUT_TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, table_path(data_dir, name)).is_file():
        # The streaming file source requires a directory or glob, so match a single file by glob.
        return reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return reader.parquet(table_path(data_dir, name))
