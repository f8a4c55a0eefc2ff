"""Fuel availability by city and market basket analysis of fuels sold together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    nullif,
    product,
    sort_array,
)

from forecourt.layers.sightings import stations
from forecourt.schemas import CITY_KEY
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table

# A fuel belongs to every family whose uppercased name is a substring of its product name.
LIQUID_FAMILIES = ("gasolina", "etanol", "diesel")
FAMILIES = (*LIQUID_FAMILIES, "gnv")


def product_availability(silver: DataFrame) -> DataFrame:
    """Count the stations per city that sell each fuel family, and those selling all liquid ones."""
    family_flags = {
        family: bool_or(col("produto_nome").contains(family.upper()))
        for family in FAMILIES
    }
    return (
        stations(silver, *CITY_KEY, **family_flags)
        .groupBy(*CITY_KEY)
        .agg(
            count("*").alias("stations"),
            *(count_if(family).alias(family) for family in FAMILIES),
            count_if(expr(" AND ".join(LIQUID_FAMILIES))).alias("all_liquid"),
        )
    )


def product_bundles(silver: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find itemsets of two or more fuels sold by at least `min_support` of all stations."""
    fuels = collect_set(nullif("produto_nome", lit("")))
    baskets = materialize(stations(silver, items=fuels).select("items"))
    basket_count = max(baskets.count(), 1)
    # Compute the threshold exactly, then lower it by half a basket to avoid float rounding errors.
    min_count = max(math.ceil(Fraction(str(min_support)) * basket_count), 1)
    frequent_itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    itemsets = frequent_itemsets.select(
        sort_array("items").alias("items"),
        "freq",
        (col("freq") / basket_count).alias("support"),
    )
    item_supports = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS item", "support AS item_support"
    )
    return (
        itemsets.filter("size(items) > 1")
        .withColumn("item", explode("items"))
        .join(item_supports, "item")
        .groupBy("items", "freq", "support")
        .agg(product("item_support").alias("by_chance"))
        .selectExpr(
            "array_join(items, ', ') AS bundle",
            "size(items) AS bundle_size",
            "freq AS stations",
            "support",
            "support / by_chance AS lift",
        )
    )


def query_product_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and compute fuel family availability per city."""
    return product_availability(read_table(spark, data_dir, "station_products"))


def query_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and find fuels that are frequently sold together."""
    return product_bundles(read_table(spark, data_dir, "station_products"))
