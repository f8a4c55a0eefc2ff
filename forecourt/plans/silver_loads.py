"""Jobs that write silver: daily load, backfill, merge and single-snapshot reload."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from forecourt.functions.aggregates import station_count, total_capacity
from forecourt.layers.bronze import parse_lines
from forecourt.layers.sightings import OBSERVATION_KEY
from forecourt.layers.silver import (
    DEDUP_COLUMNS,
    dedup_sort_key,
    recency_sort_key,
    to_silver,
    with_dedup_columns,
    with_degrees,
)
from forecourt.operators.keyed import colocated_left_join
from forecourt.schemas import (
    CITY_KEY,
    SILVER_SCHEMA,
    SILVER_KEY,
    SILVER_PARTITIONS,
    SNAPSHOT_DATE,
)
from forecourt.sources import bronze_files
from forecourt.sources.lake import Lake
from forecourt.sources.merge import ChangeLog, upsert
from forecourt.sources.parquet_table import ParquetTable, in_partitions, list_partitions
from forecourt.sources.storage import cached, scratch_path
from forecourt.sources.tables import read_table

SUMMARY_COLUMNS = (
    *SILVER_KEY,
    *CITY_KEY,
    "distribuidora",
    "tancagem_volume",
    "quantidade_bicos",
    "latitude",
    "longitude",
    "ingestion_at",
)


def silver_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the silver table: Snappy Parquet partitioned by state and snapshot date.

    A station's rows share most column values, so sorting by station improves compression.
    """
    return ParquetTable(
        spark, path, SILVER_SCHEMA, SILVER_PARTITIONS, sort_by=("cnpj",), wide=True
    )


def silver_change_log(spark: SparkSession, path: str) -> ChangeLog:
    """Return the log of inserts and updates made by each `merge_into_silver` call.

    Its `table` is silver as every load writes it, including the `DEDUP_COLUMNS` that later loads
    use as tiebreakers.
    """
    table = replace(silver_table(spark, path), columns=SILVER_SCHEMA | DEDUP_COLUMNS)
    return ChangeLog(table, (*SILVER_KEY, *CITY_KEY))


def read_records(
    spark: SparkSession, bronze_root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the bronze lines for `days` (default: all) and parse them with the declared schema."""
    return parse_lines(bronze_files.read_days(spark, bronze_root, days))


def import_silver(rows: DataFrame, silver_path: str) -> None:
    """Write unpartitioned silver rows as a partitioned table, deriving decimal degrees."""
    change_log = silver_change_log(rows.sparkSession, silver_path)
    change_log.table.overwrite(with_dedup_columns(rows), derive=with_degrees)
    change_log.start_epoch()


def replace_silver(records: DataFrame, silver_path: str) -> None:
    """Overwrite all of silver with the deduplicated `records`."""
    change_log = silver_change_log(records.sparkSession, silver_path)
    with cached(to_silver(records)) as df:
        change_log.table.overwrite(df)
    change_log.start_epoch()


def bronze_to_silver(
    spark: SparkSession, bronze_root: str, day: date, silver_path: str
) -> DataFrame:
    """Overwrite all of silver with the records of one bronze day, and read it back."""
    replace_silver(read_records(spark, bronze_root, [day]), silver_path)
    return silver_table(spark, silver_path).read()


def keep_best_copies(
    records: DataFrame, silver_path: str, processed_at: datetime | None = None
) -> None:
    """Upsert and deduplicate records so the result is independent of batching and arrival order."""
    change_log = silver_change_log(records.sparkSession, silver_path)
    upsert(
        change_log.table, to_silver(records, processed_at), SILVER_KEY, dedup_sort_key()
    )
    change_log.start_epoch()


def backfill_silver(
    records: DataFrame,
    silver_path: str,
    first_day: date = date.min,
    last_day: date = date.max,
    days_per_step: int = 7,
) -> list[date]:
    """Load the ingestion days missing from silver within a date range (default: all days).

    Progress is checkpointed after each batch, so a restart resumes from there. Days are batched
    because each batch rewrites every partition it touches. Returns the days loaded.
    """
    date_col = col("ingestion_date")
    available_days = (
        row.ingestion_date for row in records.select(date_col).distinct().collect()
    )
    return _load_missing_days(
        silver_table(records.sparkSession, silver_path),
        (day for day in available_days if first_day <= day <= last_day),
        lambda days: records.filter(date_col.isin(days)),
        days_per_step,
    )


def backfill_from_bronze(
    spark: SparkSession,
    bronze_root: str,
    silver_path: str,
    first_day: date = date.min,
    last_day: date = date.max,
    days_per_step: int = 7,
) -> list[date]:
    """Like `backfill_silver`, but read bronze directly, skipping file listing for loaded days."""
    return _load_missing_days(
        silver_table(spark, silver_path),
        (
            day
            for day in bronze_files.list_days(spark, bronze_root)
            if first_day <= day <= last_day
        ),
        lambda days: read_records(spark, bronze_root, days),
        days_per_step,
    )


def _load_missing_days(
    table: ParquetTable,
    requested_days: Iterable[date],
    read_batch: Callable[[list[date]], DataFrame],
    days_per_step: int,
) -> list[date]:
    checkpoint = table.notes("loaded_days")
    pending_days = sorted(
        set(requested_days) - {date.fromisoformat(name) for name in checkpoint.names()}
    )
    started_at = datetime.now(timezone.utc)
    for offset in range(0, len(pending_days), days_per_step):
        batch = pending_days[offset : offset + days_per_step]
        keep_best_copies(read_batch(batch), table.path, started_at)
        for day in batch:
            checkpoint.mark(day.isoformat())
    return pending_days


def merge_into_silver(records: DataFrame, silver_path: str) -> None:
    """Upsert records into silver, and log the inserts and updates.

    Existing rows are updated only by newer downloads and are never deleted.
    """
    change_log = silver_change_log(records.sparkSession, silver_path)
    upsert(
        change_log.table, to_silver(records), SILVER_KEY, recency_sort_key(), change_log
    )


def reload_snapshot(records: DataFrame, silver_path: str, snapshot: date) -> set[str]:
    """Overwrite one snapshot date's partitions that appear in `records`, regardless of recency.

    Returns the labels of the overwritten partitions.
    """
    change_log = silver_change_log(records.sparkSession, silver_path)
    with cached(to_silver(records).filter(col(SNAPSHOT_DATE) == snapshot)) as incoming:
        change_log.table.replace_partitions(incoming)
        change_log.start_epoch()
        return list_partitions(incoming, SILVER_PARTITIONS)


def create_silver_working_copy(spark: SparkSession, data_dir: str) -> str:
    """Import the silver rows in `data_dir` into scratch space, and return the table's path."""
    path = scratch_path(spark, "silver")
    import_silver(read_table(spark, data_dir, "station_products"), path)
    return path


def query_bronze_to_silver(
    spark: SparkSession, data_dir: str, day: date = date(2025, 12, 31)
) -> DataFrame:
    """Export one day of `bronze_lines` as files, and load them into a scratch silver table."""
    lake = Lake(scratch_path(spark, "lake"))
    lines = read_table(spark, data_dir, "bronze_lines").filter(
        col("ingestion_date") == day
    )
    bronze_files.replace_day(lines, lake.bronze, day)
    return bronze_to_silver(spark, lake.bronze, day, lake.silver)


def query_silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a scratch silver table from all days of `station_records`."""
    path = scratch_path(spark, "silver")
    backfill_silver(read_table(spark, data_dir, "station_records"), path)
    return silver_table(spark, path).read().select(*SUMMARY_COLUMNS)


def query_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge `station_records` into a copy of silver, and return each row with its merge action."""
    path = create_silver_working_copy(spark, data_dir)
    merge_into_silver(read_table(spark, data_dir, "station_records"), path)
    change_log = silver_change_log(spark, path)
    actions = change_log.read(change_log.entries()).select(*SILVER_KEY, "action")
    df = change_log.table.read().select(*SUMMARY_COLUMNS)
    in_changed_snapshot = in_partitions(
        [SNAPSHOT_DATE], list_partitions(actions, [SNAPSHOT_DATE])
    )
    with_actions = colocated_left_join(
        df.filter(in_changed_snapshot), actions, SILVER_KEY, OBSERVATION_KEY
    )
    merged = with_actions.unionByName(
        df.filter(~in_changed_snapshot), allowMissingColumns=True
    )
    return merged.fillna({"action": "kept"})


def query_silver_partition_reload(
    spark: SparkSession, data_dir: str, snapshot: date = date(2025, 12, 1)
) -> DataFrame:
    """Reload one snapshot date in a copy of silver, and return per-partition totals."""
    path = create_silver_working_copy(spark, data_dir)
    replaced = reload_snapshot(
        read_table(spark, data_dir, "station_records"), path, snapshot
    )
    return (
        silver_table(spark, path)
        .read()
        .groupBy(*SILVER_PARTITIONS)
        .agg(
            in_partitions(SILVER_PARTITIONS, replaced).alias("replaced"),
            count("*").alias("row_count"),
            station_count().alias("qtd_postos"),
            total_capacity().alias("capacidade_total"),
        )
    )
