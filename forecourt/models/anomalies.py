"""Anomaly scoring of station registry entries, ranked for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    last,
    least,
    lit,
    log,
    max_by,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
)

from forecourt.functions import units
from forecourt.functions.aggregates import total_nozzles
from forecourt.functions.sphere import distance_km
from forecourt.geo.positions import median_positions
from forecourt.layers.sightings import sightings, station_window, with_coordinates
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.ordered import with_rank, with_running_total
from forecourt.schemas import CITY_KEY, RAW_COORDINATE_COLUMNS, SNAPSHOT_DATE
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table

# Compared within a station class. Two-tailed: both low and high values are anomalous.
_EQUIPMENT_FEATURES = (
    "largest_tank_m3",
    "smallest_tank_m3",
    "m3_per_nozzle",
    "nozzles",
)
# Compared across all stations. One-tailed: only high values are anomalous.
_BEHAVIOUR_FEATURES = (
    "km_from_city",
    "longest_move_km",
    "largest_capacity_change",
    "brand_changes",
)
_FEATURES = (*_EQUIPMENT_FEATURES, *_BEHAVIOUR_FEATURES)


def anomaly_scores(silver: DataFrame) -> DataFrame:
    """Score and rank every station, reporting its most anomalous feature as `main_reason`.

    A feature's surprisal is the negative log of the fraction of stations that are at least as
    extreme, as in ECOD (Li et al., 2022); this needs no thresholds or feature scaling. The score
    is the L2 norm of a station's surprisals, so one extreme outlier outweighs several mild
    ones. Null features do not contribute.
    """
    features = materialize(
        _with_distance_from_city(materialize(_summarize_station_history(silver)))
    )
    surprisal = col("surprise")
    top_feature = max_by("measure", when(surprisal > 0, struct(surprisal, "measure")))
    scores = (
        _compute_surprisal(features)
        .groupBy("cnpj")
        .agg(
            F.round(sqrt(F.sum(surprisal**2)), 6).alias("score"),
            top_feature.alias("main_reason"),
        )
    )
    ranked = with_rank(features.join(scores, "cnpj"), "score", "review_rank")
    return ranked.select(
        "cnpj",
        *CITY_KEY,
        "classe_posto",
        "score",
        "review_rank",
        "main_reason",
        *_FEATURES,
    )


def _compute_surprisal(features: DataFrame) -> DataFrame:
    """Return (cnpj, measure, surprise) for each non-null feature of each station."""
    is_equipment = col("measure").isin(*_EQUIPMENT_FEATURES)
    feature_values = (
        features.unpivot(["cnpj", "classe_posto"], list(_FEATURES), "measure", "value")
        .filter("value IS NOT NULL")
        .withColumn("peers", when(is_equipment, col("classe_posto")))
        .withColumn("value", F.round("value", 3))
    )
    group_keys = ["measure", "peers"]
    cumulative_counts = with_running_total(
        feature_values.groupBy(*group_keys, "value").count(),
        group_keys,
        ["value"],
        "count",
    )
    upper_tail = expr("total - before")
    lower_tail = expr("before + count")
    two_tailed = least(2 * upper_tail, 2 * lower_tail, "total")
    tail_count = when(is_equipment, two_tailed).otherwise(upper_tail)
    surprisals = cumulative_counts.select(
        *group_keys, "value", log(col("total") / tail_count).alias("surprise")
    )
    return null_safe_join(feature_values, surprisals, [*group_keys, "value"]).select(
        "cnpj", "measure", "surprise"
    )


def _summarize_station_history(silver: DataFrame) -> DataFrame:
    """Return each station's latest city, class, `point` and equipment, plus its change metrics."""
    volume = units.cubic_metres()
    snapshots = sightings(
        silver,
        *CITY_KEY,
        "classe_posto",
        "distribuidora",
        *RAW_COORDINATE_COLUMNS,
        largest_tank_m3=F.max(volume),
        smallest_tank_m3=F.min(volume),
        m3_per_nozzle=try_divide(F.sum(volume), total_nozzles()),
        nozzles=total_nozzles(),
        capacity=F.sum(volume),
    )
    # Changes are measured against the last non-null value in the preceding snapshots.
    tracked_columns = {
        "point": when(col("located"), struct("latitude", "longitude")),
        "brand": nullif("distribuidora", lit("")),
        "log_size": log("capacity"),
    }
    preceding_window = station_window().rowsBetween(Window.unboundedPreceding, -1)
    last_known = {
        f"last_{name}": last(name, ignorenulls=True).over(preceding_window)
        for name in tracked_columns
    }
    history = (
        with_coordinates(snapshots).withColumns(tracked_columns).withColumns(last_known)
    )
    move_km = distance_km(
        "last_point.latitude",
        "last_point.longitude",
        "point.latitude",
        "point.longitude",
    )
    latest = max_by(
        struct(*CITY_KEY, "classe_posto", "point", *_EQUIPMENT_FEATURES), SNAPSHOT_DATE
    )
    summaries = history.groupBy("cnpj").agg(
        latest.alias("latest"),
        F.max(move_km).alias("longest_move_km"),
        exp(F.max(expr("abs(log_size - last_log_size)"))).alias(
            "largest_capacity_change"
        ),
        count_if(expr("brand <> last_brand")).alias("brand_changes"),
    )
    return summaries.select("*", "latest.*").drop("latest")


def _with_distance_from_city(summaries: DataFrame) -> DataFrame:
    """Replace `point` with `km_from_city`, the distance to the city's median station position."""
    city_centres = median_positions(
        summaries.dropna(subset=[*CITY_KEY, "point"]).select(*CITY_KEY, "point.*"),
        CITY_KEY,
    )
    km_from_centre = distance_km(
        "point.latitude", "point.longitude", "latitude", "longitude"
    )
    joined = null_safe_join(summaries, city_centres, CITY_KEY, "left").withColumn(
        "km_from_city", km_from_centre
    )
    return joined.select("cnpj", *CITY_KEY, "classe_posto", *_FEATURES)


def query_registry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and rank all stations by anomaly score for manual review."""
    return anomaly_scores(read_table(spark, data_dir, "station_products"))
