"""Station-level views of silver used by downstream analyses.

An observation (sighting) is the data for one tax id in one snapshot. Its rows may conflict, so its
attributes come from the first row by fuel name. A station is the latest observation of a tax id.

Neither view shuffles all rows of a tax id into one task. A tax id has at most one observation per
day, so a window over its observations is bounded by the date range, regardless of its row count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    min_by,
    struct,
)

from forecourt.functions.dates import month_start
from forecourt.functions.sphere import has_valid_coordinates
from forecourt.layers.silver import with_degrees
from forecourt.operators.keyed import first_per_key, null_safe_join
from forecourt.schemas import RAW_COORDINATE_COLUMNS, SNAPSHOT_DATE

OBSERVATION_KEY = ("cnpj", SNAPSHOT_DATE)


def filter_observation_rows(silver: DataFrame) -> DataFrame:
    """Keep the rows with a non-null tax id and snapshot date."""
    return silver.filter(isnotnull("cnpj") & isnotnull(SNAPSHOT_DATE))


def sightings(silver: DataFrame, *attributes: str, **measures: Column) -> DataFrame:
    """Return one row per observation with its key, `attributes` and aggregated `measures`."""
    rows = filter_observation_rows(silver)
    if not measures:
        return first_per_key(rows, OBSERVATION_KEY, *_fuel_order()).select(
            *OBSERVATION_KEY, *attributes
        )
    summary = rows.groupBy(*OBSERVATION_KEY).agg(
        min_by(struct(*attributes), struct(*_fuel_order())).alias("lead"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return summary.select(*OBSERVATION_KEY, "lead.*", *measures)


def stations(silver: DataFrame, *attributes: str, **measures: Column) -> DataFrame:
    """Return the latest observation per station, with the same columns as `sightings`."""
    if measures:
        # Most rows are historical. Dropping them via a key-only scan is cheaper than aggregating.
        return sightings(get_latest_rows(silver), *attributes, **measures)
    # Without measures only one row per tax id is needed, which takes a single shuffle.
    latest = first_per_key(
        filter_observation_rows(silver), ["cnpj"], desc(SNAPSHOT_DATE), *_fuel_order()
    )
    return latest.select(*OBSERVATION_KEY, *attributes)


def monthly_observations(silver: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest observation per tax id and calendar month, with its `month_start`."""
    rows = filter_observation_rows(silver).withColumn(
        "month_start", month_start(SNAPSHOT_DATE)
    )
    latest = first_per_key(
        rows, ["cnpj", "month_start"], desc(SNAPSHOT_DATE), *_fuel_order()
    )
    return latest.select(*OBSERVATION_KEY, "month_start", *attributes)


def with_coordinates(observations: DataFrame) -> DataFrame:
    """Replace raw coordinate strings with `latitude`, `longitude` and a `located` validity flag."""
    parsed = with_degrees(observations).drop(*RAW_COORDINATE_COLUMNS)
    return parsed.withColumn(
        "located", has_valid_coordinates(col("latitude"), col("longitude"))
    )


def geolocated_stations(
    silver: DataFrame, *attributes: str, **measures: Column
) -> DataFrame:
    """Return the stations with valid coordinates, including their `latitude` and `longitude`."""
    all_stations = with_coordinates(
        stations(silver, *RAW_COORDINATE_COLUMNS, *attributes, **measures)
    )
    return all_stations.filter("located").drop("located")


def get_latest_rows(silver: DataFrame) -> DataFrame:
    """Return the silver rows of each tax id's latest observation."""
    rows = filter_observation_rows(silver)
    latest_dates = rows.groupBy("cnpj").agg(F.max(SNAPSHOT_DATE).alias(SNAPSHOT_DATE))
    return null_safe_join(rows, latest_dates, OBSERVATION_KEY, "semi")


def station_window() -> WindowSpec:
    """Return a window partitioned by tax id and ordered by snapshot date."""
    return Window.partitionBy("cnpj").orderBy(SNAPSHOT_DATE)


def full_history_window() -> WindowSpec:
    """Return an unbounded window per tax id, ordered like `station_window` so they share a sort."""
    return station_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_adjacent_dates(rows: DataFrame) -> DataFrame:
    """Add the tax id's adjacent snapshot dates to dated rows as `previous_date` and `next_date`."""
    station_dates = rows.select(*OBSERVATION_KEY).distinct()
    adjacent_dates = station_dates.select(
        *OBSERVATION_KEY,
        lag(SNAPSHOT_DATE).over(station_window()).alias("previous_date"),
        lead(SNAPSHOT_DATE).over(station_window()).alias("next_date"),
    )
    return null_safe_join(rows, adjacent_dates, OBSERVATION_KEY, "left")


def _fuel_order() -> list[Column]:
    """Return sort keys that order by fuel name ascending, with nulls last."""
    return [isnull("produto_nome"), col("produto_nome")]
