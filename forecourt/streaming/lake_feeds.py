"""Streaming jobs that incrementally update bronze, silver and the snapshot totals."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions import json_text
from forecourt.functions.cleaning import parse_date
from forecourt.functions.dates import utc_date
from forecourt.layers.bronze import parse_lines
from forecourt.layers.gold import snapshot_trend
from forecourt.layers.pages import (
    PAGE_KEY,
    explode_page_records,
    parse_responses,
    with_lineage,
)
from forecourt.layers.silver import DEDUP_COLUMNS, dedup_sort_key, to_silver
from forecourt.plans.ingest import trace_line_lineage
from forecourt.plans.silver_loads import SUMMARY_COLUMNS, keep_best_copies, silver_table
from forecourt.schemas import SILVER_SCHEMA, SILVER_KEY, SNAPSHOT_DATE
from forecourt.sources import bronze_files
from forecourt.sources.lake import Lake
from forecourt.sources.merge import upsert
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import scratch_path
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming import batches
from forecourt.streaming.repeats import deduplicate_stream

_RECORD_KEY = (*PAGE_KEY, "position", "cnpj")
_DATE_KEY = (SNAPSHOT_DATE,)
_TOTALS_SCHEMA = {
    SNAPSHOT_DATE: "date",
    "qtd_postos": "bigint",
    "capacidade_total": "double",
    "novos_postos": "bigint",
}


def start_pages_to_bronze(
    answers: DataFrame,
    bronze_root: str,
    checkpoint: str,
    interval: str | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Stream API response records into bronze, dropping duplicates from retries and replays.

    Each micro-batch is written as a separate load, partitioned by fetch date. Duplicates are
    detected however late they arrive, unless `max_delay` sets a watermark to bound the state.
    """
    records = explode_page_records(parse_responses(answers)).select(
        *PAGE_KEY,
        "position",
        json_text.member("record", "cnpj").alias("cnpj"),
        "fetched_at",
        "record",
    )
    deduplicated = deduplicate_stream(records, _RECORD_KEY, "fetched_at", max_delay)
    lines = with_lineage(deduplicated, source_request=struct("run_id", "position"))
    # Batch IDs start at 0 for every checkpoint, so they are not unique across streams.
    stream_name = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated_batch = batch.withColumn("ingestion_date", utc_date("fetched_at"))
        bronze_files.add_load(
            dated_batch, bronze_root, f"stream-{stream_name}-{batch_id}"
        )

    return batches.start(lines, write_batch, checkpoint, interval)


def start_bronze_to_silver(
    lines: DataFrame, silver_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert streamed bronze lines into silver. Late, older versions never overwrite newer ones."""
    return batches.start(
        lines,
        lambda batch, _: keep_best_copies(parse_lines(batch), silver_path),
        checkpoint,
        interval,
    )


def start_snapshot_trend(
    records: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `snapshot_totals_table` as records and corrections arrive.

    Deduplicated rows are stored partitioned by snapshot date, and each micro-batch recomputes
    totals only for the dates it contains.
    """
    spark = records.sparkSession
    rows_table = ParquetTable(
        spark, f"{root}/rows", SILVER_SCHEMA | DEDUP_COLUMNS, _DATE_KEY
    )

    def update_totals(batch: DataFrame, _: int) -> None:
        upsert(rows_table, to_silver(batch), SILVER_KEY, dedup_sort_key())
        dates = batch.select(parse_date(col("dataobtencao")).alias(SNAPSHOT_DATE))
        affected_rows = rows_table.read_partitions(dates)
        snapshot_totals_table(spark, root).replace_partitions(
            snapshot_trend(affected_rows)
        )

    return batches.start(records, update_totals, f"{root}/checkpoint", interval)


def snapshot_totals_table(spark: SparkSession, root: str) -> ParquetTable:
    """Return the table of station counts, capacity and new affiliations per snapshot date."""
    return ParquetTable(spark, f"{root}/totals", _TOTALS_SCHEMA, _DATE_KEY)


def query_stream_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `api_pages` into a scratch bronze layer and return each ingested record's key."""
    lake = Lake(scratch_path(spark, "lake"))
    responses = stream_table(spark, data_dir, "api_pages")
    start_pages_to_bronze(
        responses, lake.bronze, f"{lake.root}/checkpoint"
    ).awaitTermination()
    return trace_line_lineage(bronze_files.read_days(spark, lake.bronze)).select(
        *_RECORD_KEY
    )


def query_stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `bronze_lines` as files and stream them into a scratch silver table."""
    lake = Lake(scratch_path(spark, "lake"))
    bronze_files.replace_days(read_table(spark, data_dir, "bronze_lines"), lake.bronze)
    lines = bronze_files.stream_days(spark, lake.bronze)
    start_bronze_to_silver(
        lines, lake.silver, f"{lake.root}/checkpoint"
    ).awaitTermination()
    return silver_table(spark, lake.silver).read().select(*SUMMARY_COLUMNS)


def query_stream_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `station_records` and return the totals per snapshot date."""
    root = scratch_path(spark, "trend")
    start_snapshot_trend(
        stream_table(spark, data_dir, "station_records"), root
    ).awaitTermination()
    return snapshot_totals_table(spark, root).read()
