"""Dashboard metrics that are not available in the gold tables."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping

from forecourt.functions.aggregates import (
    ratio_or_zero,
    station_count,
    total_capacity,
    total_nozzles,
)
from forecourt.schemas import SNAPSHOT_DATE
from forecourt.sources.tables import read_table


def state_capacity(silver: DataFrame) -> DataFrame:
    """Compute the station count and total capacity per state.

    Aggregates from silver because city-level distinct counts are not additive.
    """
    return silver.groupBy("uf").agg(
        station_count().alias("qtd_postos"), total_capacity().alias("capacidade_total")
    )


def market_share(silver: DataFrame) -> DataFrame:
    """Compute each distributor's station count, capacity and percentage shares per state."""

    def percent_of_state(column: str) -> Column:
        return ratio_or_zero(
            100 * col(column), F.sum(column).over(Window.partitionBy("uf"))
        )

    totals = silver.groupBy("uf", "distribuidora").agg(
        station_count().alias("qtd_postos"), total_capacity().alias("capacidade_total")
    )
    return totals.withColumns(
        {
            "share_postos": percent_of_state("qtd_postos"),
            "share_capacidade": percent_of_state("capacidade_total"),
        }
    )


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """Compute totals per date for every combination of the state, distributor and fuel filters.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for state, 2 for distributor, 1 for fuel.

    A plain cube would shuffle each row eight times for the distinct count. Silver has one row per
    station, fuel and date, so counts are additive in grouping sets that include fuel. Only the
    other half need distinct counts, and their input is pre-aggregated to one row per station.
    """
    dimensions = ("uf", "distribuidora")
    measures = (
        total_capacity().alias("tancagem_volume"),
        total_nozzles().alias("quantidade_bicos"),
    )

    def roll_up(
        df: DataFrame, station_count_expr: Column, exclude_fuel: bool
    ) -> DataFrame:
        base_keys = [SNAPSHOT_DATE] if exclude_fuel else [SNAPSHOT_DATE, "produto_nome"]
        grouping_sets = [
            [*base_keys, *subset]
            for size in range(3)
            for subset in combinations(dimensions, size)
        ]
        grouping_id = (
            4 * grouping("uf") + 2 * grouping("distribuidora") + int(exclude_fuel)
        )
        return df.groupingSets(grouping_sets, *base_keys, *dimensions).agg(
            grouping_id.alias("rolled_up"),
            station_count_expr.alias("qtd_postos"),
            total_capacity().alias("capacidade_total"),
            total_nozzles().alias("bicos_total"),
        )

    per_fuel = silver.groupBy(SNAPSHOT_DATE, *dimensions, "produto_nome").agg(
        count("cnpj").alias("stations"), *measures
    )
    per_station = silver.groupBy(SNAPSHOT_DATE, *dimensions, "cnpj").agg(*measures)
    cube = roll_up(per_fuel, F.sum("stations"), exclude_fuel=False).unionByName(
        roll_up(per_station, station_count(), exclude_fuel=True),
        allowMissingColumns=True,
    )
    return cube.select(
        SNAPSHOT_DATE,
        "rolled_up",
        *dimensions,
        "produto_nome",
        "qtd_postos",
        "capacidade_total",
        "bicos_total",
    )


def query_state_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and compute the station count and capacity per state."""
    return state_capacity(read_table(spark, data_dir, "station_products"))


def query_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and compute each distributor's market share per state."""
    return market_share(read_table(spark, data_dir, "station_products"))


def query_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and compute dashboard totals for every filter combination."""
    return dashboard_cube(read_table(spark, data_dir, "station_products"))
