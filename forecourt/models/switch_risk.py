"""Estimate the probability that each station switches distributor.

Switches are modelled as a Poisson process with a hierarchical rate: brand size tier, then brand,
then station. Each level uses its parent's rate as a prior and updates it with its own observations.
The model is fitted on integer counts, so results are exactly reproducible.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    expr,
    floor,
    lead,
    lit,
    log,
    sequence,
    when,
    zeroifnull,
)

from forecourt.functions.cleaning import is_non_empty
from forecourt.layers.sightings import full_history_window, sightings, station_window
from forecourt.operators.keyed import null_safe_join
from forecourt.schemas import SNAPSHOT_DATE
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table

# Prior strength at each level, as a pseudo-count of switches.
_TIER_PRIOR = 5.0
_BRAND_PRIOR = 20.0
_STATION_PRIOR = 1.0
_TIER_RATIO = 4.0
_DAYS_PER_MONTH = 30


def estimate_brand_switch_risk(
    silver: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Estimate each station's `risk` of an observed switch within `horizon_days` after `cutoff`.

    The estimate uses only snapshots up to the cutoff. `switched` is the outcome in later snapshots.
    """
    observations = materialize(_build_observations(silver, cutoff))
    current = observations.filter("is_current")
    scored = null_safe_join(
        current, _estimate_brand_churn_rates(observations), ["distribuidora"]
    )
    scored = null_safe_join(
        scored, _estimate_return_probabilities(observations), ["months_away"]
    )
    rate = _posterior_rate(
        col("brand_rate"), _STATION_PRIOR, col("own_switches"), col("own_days")
    )
    risk = col("return_chance") * (1 - exp(-rate * horizon_days))
    return scored.select("cnpj", "distribuidora", "switched", risk.alias("risk"))


def _posterior_rate(
    prior_rate: Column, prior_switches: float, switches: Column, days: Column
) -> Column:
    """Return the posterior mean of a daily rate under a gamma prior."""
    return (prior_switches + switches) / (prior_switches / prior_rate + days)


def _build_observations(silver: DataFrame, cutoff: date) -> DataFrame:
    """Return observations with a known distributor and their transitions, up to the cutoff.

    Only the `switched` label uses data after the cutoff, and it is not used for fitting.
    """
    day = col(SNAPSHOT_DATE)
    brand = col("distribuidora")
    is_past = day <= cutoff
    future_brand = when(~is_past & is_non_empty(brand), brand)
    min_brand = F.min(future_brand).over(full_history_window())
    max_brand = F.max(future_brand).over(full_history_window())
    labelled = sightings(silver, "distribuidora").withColumns(
        {
            "is_current": day == F.max(when(is_past, day)).over(full_history_window()),
            "switched": coalesce(
                (min_brand != brand) | (max_brand != brand), lit(False)
            ),
        }
    )
    next_day = lead(day).over(station_window())
    next_brand = lead(brand).over(station_window())
    gap_days = datediff(coalesce(next_day, lit(cutoff)), day)
    transitions = labelled.filter(is_past & is_non_empty(brand)).withColumns(
        {
            "days": zeroifnull(datediff(next_day, day)),
            "switches": when(next_brand != brand, 1).otherwise(0),
            "returned": next_day.isNotNull(),
            "months_away": floor(gap_days / _DAYS_PER_MONTH),
        }
    )
    return transitions.withColumns(
        {
            f"own_{name}": F.sum(name).over(full_history_window())
            for name in ("days", "switches")
        }
    )


def _estimate_brand_churn_rates(observations: DataFrame) -> DataFrame:
    """Estimate each distributor's daily churn rate (`brand_rate`), with its tier's as the prior."""
    totals = (F.sum("switches").alias("switches"), F.sum("days").alias("days"))
    tier = floor(log(_TIER_RATIO, count("*"))).alias("tier")
    brand_stats = observations.groupBy("distribuidora").agg(tier, *totals)
    global_rate = brand_stats.agg(
        (F.sum("switches") + 1) / (F.sum("days") + 365)
    ).scalar()
    switches, days = col("switches"), col("days")
    tier_rates = (
        brand_stats.groupBy("tier")
        .agg(*totals)
        .select(
            "tier",
            _posterior_rate(global_rate, _TIER_PRIOR, switches, days).alias(
                "tier_rate"
            ),
        )
    )
    return null_safe_join(brand_stats, tier_rates, ["tier"]).select(
        "distribuidora",
        _posterior_rate(col("tier_rate"), _BRAND_PRIOR, switches, days).alias(
            "brand_rate"
        ),
    )


def _estimate_return_probabilities(observations: DataFrame) -> DataFrame:
    """Estimate the probability that a station reappears, by number of months absent.

    This accounts for closed stations, which never switch.
    """
    absences = observations.groupBy("months_away", "returned").count()
    absence_months = absences.withColumn(
        "reached", explode(sequence(lit(0), "months_away"))
    )
    # An ongoing absence is right-censored, so exclude it from the month it has just reached.
    outcome_count = F.sum(expr("if(returned OR months_away > reached, count, 0)"))
    probability = (F.sum(expr("if(returned, count, 0)")) + 0.1) / (outcome_count + 1)
    return (
        absence_months.groupBy("reached")
        .agg(probability.alias("return_chance"))
        .withColumnRenamed("reached", "months_away")
    )


def query_brand_switch_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 30)
) -> DataFrame:
    """Return each station's risk as of the cutoff and its actual outcome from the silver table."""
    return estimate_brand_switch_risk(
        read_table(spark, data_dir, "station_products"), cutoff
    )
