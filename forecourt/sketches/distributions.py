"""Single-pass distribution estimates: tank capacity quantiles and the most frequent coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
)

from forecourt.functions.cleaning import is_finite
from forecourt.schemas import RAW_COORDINATE_COLUMNS
from forecourt.sources.tables import read_table

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_COUNTERS_PER_ITEM = 12
_MERGE_GROUPS = 256


def capacity_quantiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of finite capacities per state and fuel, within a relative `rank_error`."""
    accuracy = round(1 / rank_error)
    estimates = percentile_approx(
        "tancagem_volume", list(_QUANTILES.values()), accuracy
    )
    return (
        silver.filter(is_finite("tancagem_volume"))
        .groupBy("uf", "produto_nome")
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("estimates")
    )


def find_placeholder_positions(
    silver: DataFrame, inverse_support: int = 2000
) -> DataFrame:
    """Find raw coordinate pairs frequent enough to be considered placeholders.

    Returns every pair found in at least 1 / `inverse_support` of the rows with coordinates, and
    none under half as frequent. Each task builds a frequent-items sketch with an error below 25%
    of that threshold, so a cutoff at 75% is safe. The sketches are merged in two stages.
    """
    num_counters = _COUNTERS_PER_ITEM * inverse_support
    pairs = silver.dropna(subset=list(RAW_COORDINATE_COLUMNS)).select(
        to_json(array(*RAW_COORDINATE_COLUMNS)).alias("pair"),
        (spark_partition_id() % _MERGE_GROUPS).alias("part"),
    )
    sketches = pairs.groupBy("part").agg(
        expr(f"approx_top_k_accumulate(pair, {num_counters}) AS sketch"),
        count("*").alias("total"),
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total").alias("total"),
    )
    counts = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))"
    )
    coordinates = from_json("item", "array<string>")
    return counts.filter(col("count") * inverse_support >= 0.75 * col("total")).select(
        coordinates[0].alias("latitude_anp4c"),
        coordinates[1].alias("longitude_anp4c"),
        col("count").alias("approx_rows"),
    )


def query_approx_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tank capacity quantiles for the stored silver table."""
    return capacity_quantiles(read_table(spark, data_dir, "station_products"))


def query_approx_placeholder_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder coordinates in the stored silver table."""
    return find_placeholder_positions(read_table(spark, data_dir, "station_products"))
