"""Deterministic stratified sampling of stations for field inspections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, concat, lit, sha2

from forecourt.layers.sightings import stations
from forecourt.operators.ordered import with_running_total
from forecourt.sources.tables import read_table


def sample_for_inspection(
    silver: DataFrame, sampling_interval: int = 20, seed: str = "audit:"
) -> DataFrame:
    """Sample one in every `sampling_interval` stations per state and class, rounding up.

    Selects the lowest SHA-256 hashes of `seed` and CNPJ, so the sample is reproducible and a new
    seed gives a new sample. `weight` is the number of stations each sampled station represents.
    """
    strata_cols = ("uf", "classe_posto")
    hashed_stations = stations(silver, *strata_cols).withColumn(
        "ticket", sha2(concat(lit(seed), "cnpj"), 256)
    )
    sample_size = ceil(col("total") / sampling_interval)
    sampled = with_running_total(
        hashed_stations, strata_cols, ["ticket"], lit(1)
    ).filter(col("before") < sample_size)
    return sampled.select(
        "cnpj",
        *strata_cols,
        col("total").alias("stratum_size"),
        (col("total") / sample_size).alias("weight"),
    )


def query_inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 5% stratified sample of the stations in the stored silver table."""
    return sample_for_inspection(read_table(spark, data_dir, "station_products"))
