"""Station switches between distributors and their effect on market share."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    try_divide,
    when,
    year,
)

from forecourt.functions.aggregates import station_count, total_capacity
from forecourt.functions.dates import month_start
from forecourt.layers.sightings import (
    filter_observation_rows,
    monthly_observations,
    sightings,
    station_window,
)
from forecourt.operators.markov import project_shares
from forecourt.schemas import SNAPSHOT_DATE
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table


def observations_with_distributor(silver: DataFrame, **measures: Column) -> DataFrame:
    """Return the observations with a non-empty distributor."""
    return sightings(silver, "distribuidora", **measures).filter("distribuidora <> ''")


def brand_switch_flows(silver: DataFrame) -> DataFrame:
    """Aggregate switches, stations and capacity by month, previous brand and new brand."""
    transitions = observations_with_distributor(
        silver, capacity=total_capacity()
    ).select(
        "cnpj",
        "capacity",
        month_start(SNAPSHOT_DATE).alias("month_start"),
        lag("distribuidora").over(station_window()).alias("from_brand"),
        col("distribuidora").alias("to_brand"),
    )
    return (
        transitions.filter("from_brand <> to_brand")
        .groupBy("month_start", "from_brand", "to_brand")
        .agg(
            count("*").alias("switches"),
            station_count().alias("stations"),
            F.sum("capacity").alias("capacity_moved"),
        )
    )


def market_share_trend(silver: DataFrame) -> DataFrame:
    """Compute each distributor's market share and rank per state and month.

    Uses each station's latest observation in the month.
    """
    market_window = Window.partitionBy("month_start", "uf")
    trend_window = Window.partitionBy("uf", "distribuidora").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(trend_window), 1) == col(
        "month_start"
    )
    return (
        monthly_observations(silver, "uf", "distribuidora")
        .groupBy("month_start", "uf", "distribuidora")
        .agg(count("*").alias("stations"))
        .withColumn(
            "share", 100 * col("stations") / F.sum("stations").over(market_window)
        )
        .withColumn("share_rank", rank().over(market_window.orderBy(desc("stations"))))
        .withColumn(
            "previous_share", when(is_consecutive, lag("share").over(trend_window))
        )
    )


def brand_retention(silver: DataFrame, inactive_after_days: int = 90) -> DataFrame:
    """Count inactive (`gone`), retained and switched stations per cohort.

    Cohorts are defined by the first observed distributor and affiliation year.
    """
    lifecycles = (
        sightings(silver, "distribuidora", "data_vinculacao")
        .groupBy("cnpj")
        .agg(
            min_by("distribuidora", SNAPSHOT_DATE).alias("distribuidora"),
            year(min_by("data_vinculacao", SNAPSHOT_DATE)).alias("affiliation_year"),
            max_by("distribuidora", SNAPSHOT_DATE).alias("last_brand"),
            F.max(SNAPSHOT_DATE).alias("last_seen"),
        )
    )
    latest_date = filter_observation_rows(silver).agg(F.max(SNAPSHOT_DATE)).scalar()
    retention_status = (
        when(datediff(latest_date, "last_seen") > inactive_after_days, "gone")
        .when(expr("last_brand <=> distribuidora"), "retained")
        .otherwise("switched")
    )
    return (
        lifecycles.withColumn("fate", retention_status)
        .groupBy("distribuidora", "affiliation_year")
        .agg(
            count("*").alias("stations"),
            *(
                count_if(col("fate") == status).alias(status)
                for status in ("gone", "retained", "switched")
            ),
        )
    )


def brand_share_projection(silver: DataFrame, months_ahead: int = 24) -> DataFrame:
    """Project monthly national market shares, assuming the observed switch rates stay constant."""
    transitions = materialize(_count_monthly_transitions(silver))
    brands = transitions.groupBy("brand").agg(
        F.sum(expr("if(is_last, count, 0)")).alias("stations")
    )
    share = 100 * col("stations") / brands.agg(F.sum("stations")).scalar()
    initial_shares = brands.select(col("brand").alias("state"), share.alias("share"))
    projection = project_shares(
        initial_shares, _transition_probabilities(transitions), months_ahead
    )
    return projection.toDF("months_ahead", "distribuidora", "share")


def _count_monthly_transitions(silver: DataFrame) -> DataFrame:
    """Count station-months by brand, next month's brand and a flag for the station's last month."""
    observations = observations_with_distributor(silver).withColumn(
        "month", month_start(SNAPSHOT_DATE)
    )
    latest_per_month = observations.withColumn(
        "next_month", lead("month").over(station_window())
    ).filter("NOT next_month <=> month")
    next_brand = when(
        expr("next_month = add_months(month, 1)"),
        lead("distribuidora").over(station_window()),
    )
    transitions = latest_per_month.select(
        col("distribuidora").alias("brand"),
        next_brand.alias("successor"),
        isnull("next_month").alias("is_last"),
    )
    return transitions.groupBy(transitions.columns).count()


def _transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the transition probabilities between brands.

    Every brand has a self-transition, with probability 1 if no switch away from it was observed.
    """
    observed = transitions.filter("successor IS NOT NULL").select(
        "brand", "successor", "count"
    )
    self_transitions = transitions.selectExpr(
        "brand", "brand AS successor", "0 AS count"
    )
    counts = (
        observed.union(self_transitions)
        .groupBy("brand", "successor")
        .agg(F.sum("count").alias("moves"))
    )
    rate = try_divide("moves", F.sum("moves").over(Window.partitionBy("brand")))
    return counts.select(
        col("brand").alias("state"), "successor", coalesce(rate, lit(1.0)).alias("rate")
    )


def query_brand_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the monthly flows between distributors."""
    return brand_switch_flows(read_table(spark, data_dir, "station_products"))


def query_market_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the monthly market shares."""
    return market_share_trend(read_table(spark, data_dir, "station_products"))


def query_brand_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return station retention per distributor and affiliation year."""
    return brand_retention(read_table(spark, data_dir, "station_products"))


def query_brand_share_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and project national market shares for the following two years."""
    return brand_share_projection(read_table(spark, data_dir, "station_products"))
