"""Compaction of the small files that successive loads leave in a table's partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, expr

from forecourt.functions.aggregates import station_count, total_capacity
from forecourt.functions.dates import utc_date
from forecourt.layers.silver import with_dedup_columns, with_degrees
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.regroup import repartition_by_group
from forecourt.plans.silver_loads import silver_change_log
from forecourt.schemas import SILVER_PARTITIONS
from forecourt.sources.parquet_table import (
    FILE_NUMBER,
    ParquetTable,
    in_partitions,
    list_partitions,
)
from forecourt.sources.storage import materialize, scratch_path
from forecourt.sources.tables import read_table

ROWS_PER_FILE = 500_000


def compact(table: ParquetTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite each partition into the fewest files that `rows_per_file` allows.

    Already compact partitions are skipped, and an interrupted run is safe to rerun. Each row's
    target file is derived from its source file and row index, which avoids ranking a whole
    partition in a single task. Returns each partition's original file count as `files_before`.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    table.recover()
    keys = table.partition_by
    df = table.read_with_origin()
    row_offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("file")) - col(
        "count"
    )
    file_stats = materialize(
        df.groupBy(*keys, "file").count().withColumn("earlier", row_offset)
    )
    min_files = ceil(F.sum("count") / rows_per_file)
    partition_stats = file_stats.groupBy(*keys).agg(
        count("*").alias("files_before"),
        ((count("*") == min_files) & (F.max("count") <= rows_per_file)).alias(
            "is_compact"
        ),
    )
    if partitions := list_partitions(partition_stats.filter("NOT is_compact"), keys):
        with_offsets = null_safe_join(
            df.filter(in_partitions(keys, partitions)), file_stats, [*keys, "file"]
        )
        file_number = expr(f"(earlier + row_index) DIV {rows_per_file}")
        table.rewrite_partitions(
            with_offsets.withColumn(FILE_NUMBER, file_number), partitions, rows_per_file
        )
    return partition_stats.drop("is_compact")


def compact_silver(
    spark: SparkSession, silver_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the silver table. No rows change, so downstream tables need no refresh."""
    return compact(silver_change_log(spark, silver_path).table, rows_per_file)


def import_by_load_day(df: DataFrame, table: ParquetTable) -> None:
    """Append unpartitioned silver rows in separate files per load day, simulating daily loads."""
    load_day = utc_date("processed_at")
    repartitioned = repartition_by_group(
        df, [load_day], ["cnpj"], share_tasks=False, rows_per_task=ROWS_PER_FILE
    )
    table.append(with_degrees(with_dedup_columns(repartitioned)))


def query_silver_compaction(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact a copy of silver written by load day, and return per-partition statistics."""
    table = silver_change_log(spark, scratch_path(spark, "silver")).table
    import_by_load_day(read_table(spark, data_dir, "station_products"), table)
    before = compact_silver(spark, table.path, rows_per_file)
    after = (
        table.read_with_origin()
        .groupBy(*SILVER_PARTITIONS)
        .agg(
            count("*").alias("row_count"),
            station_count().alias("qtd_postos"),
            total_capacity().alias("capacidade_total"),
            count_distinct(utc_date("processed_at")).alias("load_days"),
            count_distinct("file").alias("files_after"),
        )
    )
    joined = null_safe_join(after, before, SILVER_PARTITIONS)
    return joined.select(*after.columns[:-1], "files_before", "files_after")
