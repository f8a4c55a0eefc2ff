"""Quality checks for silver tank capacities, which gold sums as reported."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lag, lead, when

from forecourt.functions import units
from forecourt.functions.aggregates import total_capacity
from forecourt.functions.cleaning import is_finite
from forecourt.layers.sightings import filter_observation_rows
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.ordered import exact_quantiles
from forecourt.schemas import SILVER_KEY, SNAPSHOT_DATE
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table


def capacity_in_cubic_metres(silver: DataFrame) -> DataFrame:
    """Sum capacity in cubic metres per date, state and fuel, alongside gold's unconverted sum."""
    has_volume = isnotnull("tancagem_volume")
    return silver.groupBy(SNAPSHOT_DATE, "uf", "produto_nome").agg(
        F.sum(units.cubic_metres()).alias("capacity_m3"),
        total_capacity().alias("capacity_as_reported"),
        count_if(has_volume & units.has_unit(units.LITRES)).alias("litre_rows"),
        count_if(has_volume & units.cubic_metres().isNull()).alias("unconverted_rows"),
    )


def find_capacity_outliers(silver: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find capacities more than `iqr_multiplier` IQRs outside their peer group's quartiles.

    A peer group contains the rows with the same fuel, unit and station class across all dates.
    """
    group_cols = ("produto_nome", "unidade_medida_tancagem", "classe_posto")
    volume = col("tancagem_volume")
    finite_rows = silver.filter(is_finite(volume))
    quartiles = exact_quantiles(
        finite_rows, group_cols, "tancagem_volume", {"q1": 0.25, "q3": 0.75}
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    side = when(volume < col("q1") - margin, "low").when(
        volume > col("q3") + margin, "high"
    )
    return (
        null_safe_join(finite_rows, materialize(quartiles), group_cols)
        .select(*SILVER_KEY, volume, "q1", "q3", side.alias("side"))
        .filter("side IS NOT NULL")
    )


def capacity_spikes(silver: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find isolated readings at least `factor` times above or below the tank's baseline.

    The previous and next readings must be equal, and provide the replacement value `usual_m3`.
    Unlike a peer comparison, this does not flag tanks that are legitimately large or were rebuilt.
    """
    reported = col("reported_m3")
    baseline = col("usual_m3")
    tank_window = Window.partitionBy("cnpj", "produto_nome").orderBy(SNAPSHOT_DATE)
    prev_m3 = lag(reported).over(tank_window)
    next_m3 = lead(reported).over(tank_window)
    return (
        filter_observation_rows(silver)
        .select(*SILVER_KEY, units.cubic_metres().alias("reported_m3"))
        .filter(isnotnull("produto_nome") & is_finite(reported))
        .withColumn("usual_m3", when(prev_m3 == next_m3, prev_m3))
        .filter(
            (baseline > 0)
            & ((reported >= baseline * factor) | (reported * factor <= baseline))
        )
    )


def query_capacity_in_cubic_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored silver table's capacity in cubic metres."""
    return capacity_in_cubic_metres(read_table(spark, data_dir, "station_products"))


def query_capacity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capacity outliers in the stored silver table."""
    return find_capacity_outliers(read_table(spark, data_dir, "station_products"))


def query_capacity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in each tank's capacity history in the stored silver table."""
    return capacity_spikes(read_table(spark, data_dir, "station_products"))
