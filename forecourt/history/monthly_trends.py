"""Monthly trends in station counts and installed capacity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    last_day,
    least,
    lit,
    max_by,
    month,
    regr_slope,
    sequence,
    year,
)

from forecourt.functions.aggregates import station_count, total_capacity, total_nozzles
from forecourt.functions.dates import month_start
from forecourt.layers.sightings import (
    filter_observation_rows,
    sightings,
    with_adjacent_dates,
)
from forecourt.schemas import SNAPSHOT_DATE
from forecourt.sources.tables import read_table


def _observed_months(silver: DataFrame) -> Column:
    """Collect the distinct observation months into an array, bounded in size by the date range."""
    months = (
        filter_observation_rows(silver)
        .select(month_start(SNAPSHOT_DATE).alias("month"))
        .distinct()
    )
    return months.agg(collect_list("month")).scalar()


def station_base_growth(silver: DataFrame) -> DataFrame:
    """Count first-seen, last-seen, active and cumulative stations per state and month.

    A station is assigned to its latest state and is active from its first to its last observation.
    """
    lifecycles = (
        sightings(silver, "uf")
        .groupBy("cnpj")
        .agg(
            max_by("uf", SNAPSHOT_DATE).alias("uf"),
            month_start(F.min(SNAPSHOT_DATE)).alias("opened"),
            month_start(F.max(SNAPSHOT_DATE)).alias("closed"),
        )
    )
    cohorts = (
        lifecycles.groupBy("uf", "opened", "closed")
        .count()
        .withColumn("months", _observed_months(silver))
    )
    conditions = {
        "first_seen": "month_start = opened",
        "last_seen": "month_start = closed",
        "active": "month_start BETWEEN opened AND closed",
        "ever_seen": "month_start >= opened",
    }
    return (
        cohorts.withColumn("month_start", explode("months"))
        .groupBy("uf", "month_start")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def installed_capacity_trend(silver: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Aggregate stations, capacity and nozzles per state and fuel as of each month end.

    An observation is valid until the station's next one, or until it is `max_age_days` old. Rows
    with the same validity interval are pre-aggregated, so only the totals are exploded by month.
    """
    valid_to = least(date_sub("next_date", 1), date_add(SNAPSHOT_DATE, max_age_days))
    # Silver has one row per observation and fuel, so the row count equals the station count.
    intervals = (
        with_adjacent_dates(filter_observation_rows(silver))
        .groupBy(SNAPSHOT_DATE, valid_to.alias("valid_to"), "uf", "produto_nome")
        .agg(
            count("*").alias("stations"),
            total_capacity().alias("capacity"),
            total_nozzles().alias("nozzles"),
        )
        .withColumn("months", _observed_months(silver))
    )
    return (
        intervals.withColumn("month", explode("months"))
        .withColumn("month_end", last_day("month"))
        .filter(f"month_end BETWEEN {SNAPSHOT_DATE} AND valid_to")
        .groupBy("month_end", "uf", "produto_nome")
        .agg(*(F.sum(name).alias(name) for name in ("stations", "capacity", "nozzles")))
    )


def station_base_forecast(silver: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast monthly station counts per state and fuel by least-squares linear regression.

    A series needs at least three months of data. Forecasts are clamped to a minimum of one station.
    """
    series_key = ("uf", "produto_nome")
    monthly_counts = (
        filter_observation_rows(silver)
        .groupBy(*series_key, month_start(SNAPSHOT_DATE).alias("month"))
        .agg(station_count().alias("y"))
    )
    regressions = (
        monthly_counts.withColumn("x", 12 * year("month") + month("month"))
        .groupBy(*series_key)
        .agg(
            count("*").cast("int").alias("points"),
            F.max("month").alias("last_month"),
            regr_slope("y", "x").alias("slope"),
            (avg("y") + regr_slope("y", "x") * (F.max("x") - avg("x"))).alias(
                "last_value"
            ),
        )
    )
    forecast_steps = regressions.filter("points >= 3").withColumn(
        "step", explode(sequence(lit(1), lit(months_ahead)))
    )
    return forecast_steps.selectExpr(
        *series_key,
        "add_months(last_month, step) AS month_start",
        "points",
        "greatest(last_value + slope * step, 1) AS forecast",
    )


def query_station_base_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return monthly station growth and churn per state."""
    return station_base_growth(read_table(spark, data_dir, "station_products"))


def query_installed_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the installed capacity as of each month end."""
    return installed_capacity_trend(read_table(spark, data_dir, "station_products"))


def query_station_base_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and forecast station counts for three months after each series ends."""
    return station_base_forecast(read_table(spark, data_dir, "station_products"))
