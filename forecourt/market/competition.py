"""Distributor competition metrics within and across cities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from forecourt.functions.aggregates import total_capacity
from forecourt.functions.brands import brand
from forecourt.layers.sightings import get_latest_rows, stations
from forecourt.operators.keyed import join_in_blocks
from forecourt.schemas import CITY_KEY
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table


def market_concentration(silver: DataFrame) -> DataFrame:
    """Compute the largest market share and the Herfindahl-Hirschman index for each city.

    Each unbranded station counts as a separate competitor.
    """
    brand_counts = (
        stations(silver, *CITY_KEY, "distribuidora")
        .groupBy(*CITY_KEY, brand().alias("brand"))
        .count()
    )
    # A city's unbranded stations share one row, which represents `count` competitors of size 1.
    competitor_size = expr("if(brand IS NULL, 1, count)").cast("double")
    total = F.sum("count")
    return brand_counts.groupBy(*CITY_KEY).agg(
        total.alias("stations"),
        F.sum(expr("if(brand IS NULL, count, 1)")).alias("competitors"),
        (100 * F.max(competitor_size) / total).alias("top_share"),
        (10_000 * F.sum(competitor_size * col("count")) / total / total).alias("hhi"),
    )


def top_distributors_by_city(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` brands by station count for each city and fuel.

    Uses each station's latest snapshot. Ties are broken by name.
    """
    market_key = (*CITY_KEY, "produto_nome")
    # A station snapshot has one row per fuel, so the row count equals the station count.
    totals = (
        get_latest_rows(silver)
        .filter(brand().isNotNull())
        .groupBy(*market_key, "distribuidora")
        .agg(count("*").alias("stations"), total_capacity().alias("capacity"))
    )
    rank = row_number().over(
        Window.partitionBy(*market_key).orderBy(desc("stations"), "distribuidora")
    )
    ranked = totals.select(
        *market_key, rank.alias("place"), "distribuidora", "stations", "capacity"
    )
    return ranked.filter(col("place") <= top_n)


def distributor_overlap(silver: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of city sets for each pair of brands that share a city.

    Stations are deduplicated to one row per city and brand before the self-join, so the work per
    city depends on its number of brands and never exceeds the size of the result.
    """
    station_brands = stations(silver, *CITY_KEY, "distribuidora").select(
        *CITY_KEY, brand().alias("brand")
    )
    city_brands = materialize(
        station_brands.filter(
            "uf <> '' AND municipio <> '' AND brand IS NOT NULL"
        ).distinct()
    )
    left, right = (
        city_brands.withColumnRenamed("brand", f"brand_{side}") for side in "ab"
    )
    pairs = (
        join_in_blocks(left, right, CITY_KEY)
        .filter("brand_a < brand_b")
        .groupBy("brand_a", "brand_b")
        .agg(count("*").alias("shared_cities"))
    )
    for side in "ab":
        pairs = pairs.join(
            city_brands.groupBy("brand")
            .count()
            .toDF(f"brand_{side}", f"cities_{side}"),
            f"brand_{side}",
        )
    return pairs.selectExpr(
        "brand_a",
        "brand_b",
        "cities_a",
        "cities_b",
        "shared_cities",
        "shared_cities / (cities_a + cities_b - shared_cities) AS jaccard",
    )


def query_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and compute market concentration per city."""
    return market_concentration(read_table(spark, data_dir, "station_products"))


def query_top_distributors_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the top three distributors per city and fuel."""
    return top_distributors_by_city(read_table(spark, data_dir, "station_products"))


def query_distributor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and compute the city overlap between distributors."""
    return distributor_overlap(read_table(spark, data_dir, "station_products"))
