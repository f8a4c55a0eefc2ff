"""Approximate distinct station counts using sketches, which unlike exact counts can be merged."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from forecourt.functions.dates import month_start
from forecourt.layers.sightings import filter_observation_rows
from forecourt.schemas import SNAPSHOT_DATE
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import scratch_path
from forecourt.sources.tables import read_table

# Sketches have 2**14 buckets, which gives a standard error of about 0.8 percent.
_SKETCH_BITS = 14
_SUMMARY_SCHEMA = {
    SNAPSHOT_DATE: "date",
    "uf": "string",
    "distribuidora": "string",
    "row_count": "bigint",
    "sketch": "binary",
}


def store_station_summaries(silver: DataFrame, path: str) -> DataFrame:
    """Write a HyperLogLog sketch per date, state and distributor, and return the full table.

    Date partitions present in `silver` are overwritten; all others are preserved.
    """
    summaries = (
        silver.filter("cnpj IS NOT NULL")
        .groupBy(SNAPSHOT_DATE, "uf", "distribuidora")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(_station_hash(), _SKETCH_BITS).alias("sketch"),
        )
    )
    table = ParquetTable(silver.sparkSession, path, _SUMMARY_SCHEMA, (SNAPSHOT_DATE,))
    table.replace_partitions(summaries)
    return table.read()


def estimate_station_counts(summaries: DataFrame) -> DataFrame:
    """Estimate station counts from sketches at the 'brand' (per state), 'state' and 'all' grains."""
    grain = (
        when(grouping("uf") == 1, "all")
        .when(grouping("distribuidora") == 1, "state")
        .otherwise("brand")
    )
    counts = summaries.rollup("uf", "distribuidora").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_stations"),
    )
    return counts.select("grain", "uf", "distribuidora", "row_count", "approx_stations")


def estimate_station_turnover(silver: DataFrame) -> DataFrame:
    """Estimate month-over-month counts of retained, added and dropped stations per state.

    Uses Theta sketches because, unlike HyperLogLog, they support set intersection and difference.
    """
    sketches = (
        filter_observation_rows(silver)
        .groupBy("uf", month_start(SNAPSHOT_DATE).alias("month_start"))
        .agg(theta_sketch_agg(_station_hash(), _SKETCH_BITS).alias("later"))
    )
    window = Window.partitionBy("uf").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    paired = sketches.withColumn(
        "earlier", when(is_consecutive, lag("later").over(window))
    )
    return paired.filter("earlier IS NOT NULL").select(
        "uf",
        "month_start",
        theta_sketch_estimate(theta_intersection("earlier", "later")).alias("stayed"),
        theta_sketch_estimate(theta_difference("later", "earlier")).alias("appeared"),
        theta_sketch_estimate(theta_difference("earlier", "later")).alias("dropped"),
    )


def _station_hash() -> Column:
    """Hash the CNPJ, since sketches ignore empty strings that count as a station elsewhere."""
    return xxhash64("cnpj")


def query_approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of the stored silver table to scratch storage and estimate station counts."""
    silver = read_table(spark, data_dir, "station_products")
    return estimate_station_counts(
        store_station_summaries(silver, scratch_path(spark, "summaries"))
    )


def query_approx_station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly station turnover in the stored silver table."""
    return estimate_station_turnover(read_table(spark, data_dir, "station_products"))
