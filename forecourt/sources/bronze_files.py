"""Bronze storage: JSON Lines files in `ingestion_date=YYYY-MM-DD` partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring, substring_index

from forecourt.sources.storage import Folder

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def replace_days(lines: DataFrame, root: str) -> None:
    """Write (ingestion_date, raw_line) rows, overwriting only the date partitions in `lines`."""
    _write(lines, root, ["ingestion_date"])


def replace_day(lines: DataFrame, root: str, day: date) -> None:
    """Overwrite the partition for `day`, even if `lines` is empty."""
    _write(lines, f"{root}/ingestion_date={day}", [])


def add_load(lines: DataFrame, root: str, load_id: str) -> None:
    """Write lines to a `load=<load_id>` subpartition of each ingestion date.

    Idempotent: rerunning a load overwrites it without creating duplicates.
    """
    _write(lines.withColumn("load", lit(load_id)), root, ["ingestion_date", "load"])


def read_days(
    spark: SparkSession, root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read (ingestion_date, raw_line) rows for `days` (default: all), listing only their files."""
    selected_days = list_days(spark, root) if days is None else days
    partition_paths = [f"{root}/ingestion_date={day}" for day in selected_days]
    return _with_ingestion_date(
        spark.read.options(**_READ_OPTIONS).text(partition_paths)
    )


def stream_days(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream (ingestion_date, raw_line) rows from all date partitions as files arrive."""
    reader = spark.readStream.options(**_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_ingestion_date(reader.text(root))


def list_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted ingestion dates that have a partition directory."""
    partitions = (name.partition("=") for name in Folder(spark, root).names())
    return sorted(
        date.fromisoformat(day) for key, _, day in partitions if key == "ingestion_date"
    )


def _write(lines: DataFrame, root: str, partition_cols: list[str]) -> None:
    # Replace newlines with tabs, which are equivalent JSON whitespace, to keep one record per line.
    single_line = replace("raw_line", lit("\n"), lit("\t"))
    writer = lines.select(
        *partition_cols, single_line.alias("value")
    ).write.partitionBy(*partition_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)


def _with_ingestion_date(df: DataFrame) -> DataFrame:
    day = substring(
        substring_index("_metadata.file_path", "/ingestion_date=", -1), 1, 10
    )
    return df.select(
        day.try_cast("date").alias("ingestion_date"), df.value.alias("raw_line")
    )
